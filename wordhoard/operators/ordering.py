"""Global row numbers without gathering the rows into one task.

A window with no PARTITION BY moves every row to a single task. Instead, rows are
range-partitioned on the order key and sorted within each partition; a row's
number is then the size of all earlier partitions plus its position in its own
partition. Only one count per partition meets in one place, a table bounded by
the number of partitions, which is broadcast for the final join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordhoard.sources.workspace import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row position


def with_global_rank(
    df: DataFrame,
    order: list[str],
    rank_col: str = "rank",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` numbering the rows from `start` in ascending `order`.

    The laid-out rows are checkpointed to the shared checkpoint folder, which fixes
    each row's partition and position (equal keys have no stable order otherwise)
    and cuts the lineage before the two passes that read it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = checkpointed(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    laid = (
        laid.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    )
    sizes = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"),
    )
    return (
        laid.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_start") + F.col("_pos") + F.lit(start)).cast("bigint"))
        .drop("_mid", "_part", "_pos", "_start")
    )
