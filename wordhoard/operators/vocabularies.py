"""Small summaries of vocabularies (theta sketches) that can be combined at will.

A summary keeps the smallest hashes of a group's words, 8,192 at most, whatever the size of
its vocabulary. Sizes of unions and intersections come from summaries alone; up to that
many different words they are exact, beyond it usually within one or two percent of the
size of the union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_HASHES = 13


def summarize(words: DataFrame, group: str) -> DataFrame:
    """``group, summary`` for every value of the column `group` of a table with a column
    ``word``. Null words do not count, but their groups have a summary."""
    return words.groupBy(group).agg(F.theta_sketch_agg("word", LOG_HASHES).alias("summary"))


def combined_size(summaries: DataFrame, shared: bool = False) -> int:
    """How many different words the groups of these summaries have together, or, if
    `shared`, how many are in every group."""
    both = F.theta_intersection_agg("summary") if shared else F.theta_union_agg("summary", LOG_HASHES)
    return summaries.agg(F.theta_sketch_estimate(both)).first()[0] or 0


def overlaps(summaries: DataFrame, group: str) -> DataFrame:
    """``<group>_a, <group>_b, n_shared, n_either`` for every two groups, smaller name first.
    There is a row for each pair, so this is meant for groups that a reader can overlook."""
    a = summaries.select(F.col(group).alias(f"{group}_a"), F.col("summary").alias("a"))
    b = summaries.select(F.col(group).alias(f"{group}_b"), F.col("summary").alias("b"))
    return a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b")).select(
        f"{group}_a", f"{group}_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_shared"),
        F.theta_sketch_estimate(F.theta_union("a", "b", LOG_HASHES)).alias("n_either"),
    )
