"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.sources.workspace import checkpointed


def _roots(parent: DataFrame) -> DataFrame:
    """Follow ``a -> p`` links to their ends, doubling the distance each time."""
    while True:
        up = parent.select(F.col("a").alias("p"), F.col("p").alias("_up"))
        jumped = checkpointed(parent.join(up, "p").select("a", F.col("_up").alias("p"), (F.col("p") != F.col("_up")).alias("moved")))
        parent = jumped.select("a", "p")
        if jumped.where("moved").isEmpty():
            return parent


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex, component`` for every vertex that has a link to another one; the
    component is the smallest vertex reachable. Rows with a null end are ignored.

    Each pass hooks every vertex to its smallest neighbour, shrinks each of the trees
    that arise to its root and keeps only links between different roots, so at least
    half of the linked vertices go per pass, whatever the shape of the graph."""
    edges = edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))
    )
    edges = checkpointed(edges.distinct())
    labels = edges.select(F.col("a").alias("vertex"), F.col("a").alias("component")).limit(0)
    first = True
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = _roots(checkpointed(both.groupBy("a").agg(F.min("b").alias("p")).select("a", F.least("a", "p").alias("p"))))
        if first:
            labels, first = parent.toDF("vertex", "component"), False
        else:
            up = parent.toDF("component", "_up")
            labels = checkpointed(
                labels.join(up, "component", "left").select("vertex", F.coalesce("_up", "component").alias("component"))
            )
        ends = edges.join(parent.toDF("a", "_a"), "a").join(parent.toDF("b", "_b"), "b")
        edges = checkpointed(
            ends.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).where("a != b").distinct()
        )
    return labels
