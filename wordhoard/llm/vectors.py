"""Near-duplicate vectors through an index of nearest pivots.

Each vector is described by its nearest reference points (pivots), nearest first, and
is filed in the list of each. Vectors that share enough of them are candidates, and
their cosine is then worked out. Lists are compared block by block, so a crowded one
spreads over many tasks, and only counts and one link per vector leave a task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.llm.components import connected_components
from wordhoard.sources.workspace import checkpointed

BLOCK = 1024  # vectors compared with as many others at once
TASK_BYTES = 1 << 26  # vectors of one block of a pivot's list


def _unit(rows: list, size: int) -> np.ndarray:
    out = np.zeros((len(rows), size))
    for to, row in zip(out, rows):
        to[: len(row)] = row
    largest = np.abs(out).max(axis=1, keepdims=True, initial=0)
    out /= np.where(largest > 0, largest, 1)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def spread_out(pivots: np.ndarray, cosine: float) -> np.ndarray:
    """Leave out pivots that lie as near to an earlier one as duplicates do. A crowd of
    near-duplicates then has one pivot, and its members agree on the others."""
    kept = np.zeros_like(pivots)
    n = 0
    for p in pivots:
        if n == 0 or (kept[:n] @ p).max() < cosine:
            kept[n] = p
            n += 1
    return kept[:n]


def nearest_pivots(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """``id, n, unit, pivots``: the vector at length 1 and its nearest pivots in order."""
    rows = max(1, min(BLOCK, (1 << 22) // len(pivots)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                unit = _unit(part.column(2).to_pylist(), pivots.shape[1])
                near = unit @ pivots.T
                top = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
                order = np.argsort(-np.take_along_axis(near, top, axis=1), axis=1, kind="stable")
                top = np.take_along_axis(top, order, axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([u.tobytes() for u in unit], pa.binary()), pa.array(list(top), pa.list_(pa.int32()))],
                    ["id", "n", "unit", "pivots"],
                )

    return vectors.select("id", "n", "vector").mapInArrow(run, "id bigint, n bigint, unit binary, pivots array<int>")


def _compare(cosine: float, shared: int):
    """Links among the vectors of two blocks of a pivot's list, worked out tile by tile."""
    tile = _compare_tile(cosine, shared)

    def run(key: tuple, group: pa.Table) -> pa.Table:
        pivot, left, right = (k.as_py() for k in key)
        block = group["block"].to_numpy()
        tiles = [
            [group.take(at[i : i + BLOCK]) for i in range(0, len(at), BLOCK)]
            for at in (np.flatnonzero(block == left), np.flatnonzero(block == right))
        ]
        found = [pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "to")})]
        for i, a in enumerate(tiles[0]):
            for b in tiles[1][i + 1 :] if left == right else tiles[1]:
                found.append(tile(pivot, pa.concat_tables([a, b]), len(a)))
            if left == right:
                found.append(tile(pivot, a, 0))
        return pa.concat_tables(found)

    return run


def _compare_tile(cosine: float, shared: int):
    """Links between the first rows of a table and the rest, or among all rows if none are
    set apart as first. Each pair counts only in the list of the first pivot that both
    vectors have."""

    def run(pivot: int, group: pa.Table, first: int) -> pa.Table:
        left, right = 0, int(first > 0)
        ids, weight = group["id"].to_numpy(), group["n"].to_numpy()
        unit = np.frombuffer(b"".join(group["unit"].to_pylist()), float).reshape(len(ids), -1)
        lists = np.array(group["pivots"].to_pylist())
        names, column = np.unique(lists, return_inverse=True)
        has = np.zeros((len(ids), len(names)), np.float32)
        has[np.arange(len(ids))[:, None], column.reshape(lists.shape)] = 1
        before = has[:, names < pivot]
        block = (np.arange(len(ids)) >= first).astype(int) if first else np.zeros(len(ids), int)
        links, least = np.zeros(len(ids), np.int64), ids.copy()
        other = np.flatnonzero(block == right)
        for rows in np.array_split(np.flatnonzero(block == left), max(1, len(ids) // BLOCK)):
            hit = (has[rows] @ has[other].T >= shared) & (before[rows] @ before[other].T == 0)
            hit &= unit[rows] @ unit[other].T >= cosine
            hit &= ids[rows][:, None] != ids[other]
            links[rows] += hit @ weight[other]
            least[rows] = np.minimum(least[rows], np.where(hit, ids[other], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
            if left != right:
                links[other] += weight[rows] @ hit
                least[other] = np.minimum(least[other], np.where(hit, ids[rows][:, None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max))
        # A smallest neighbour links each vector to its part of the graph, but two parts
        # may meet only in a pair that is smallest for neither: keep such pairs as well.
        rest = _bridges(ids, unit, has, before, block, left, right, least, cosine, shared)
        found = np.flatnonzero(links)
        a, b = np.r_[ids[found], rest[0]], np.r_[least[found], rest[1]]
        count = np.r_[links[found], np.zeros(len(rest[0]), np.int64)]
        return pa.table({"id": a, "links": count, "to": b})

    return run


def _bridges(ids, unit, has, before, block, left, right, least, cosine, shared) -> tuple[np.ndarray, np.ndarray]:
    """Links between groups that links to smallest neighbours leave apart."""
    place = {v: i for i, v in enumerate(ids.tolist())}
    root = np.array([place[v] for v in least.tolist()])
    while (root[root] != root).any():
        root = root[root]
    a, b = [], []
    other = np.flatnonzero(block == right)
    for rows in np.array_split(np.flatnonzero(block == left), max(1, len(ids) // BLOCK)):
        apart = root[rows][:, None] != root[other]
        hit = apart & (unit[rows] @ unit[other].T >= cosine)
        x, y = np.nonzero(hit)
        if len(x):
            i, j = rows[x], other[y]
            true = ((has[i] * has[j]).sum(axis=1) >= shared) & ((before[i] * before[j]).sum(axis=1) == 0)
            pairs = np.unique(np.c_[root[i[true]], root[j[true]]], axis=0)
            a.append(ids[pairs[:, 0]])
            b.append(ids[pairs[:, 1]])
    return (np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, np.int64), np.empty(0, np.int64))


def near_duplicates(
    table: DataFrame, cosine: float, key: str = "vec_id", vector: str = "embedding", nearest: int | None = None, shared: int = 2
) -> DataFrame:
    """``key, n_links, component_id, kept`` of every row: how many other rows it is linked
    to, the smallest key it reaches over links, and whether that is its own.

    Rows are linked if their cosine, in double precision, is at least `cosine` and they
    have at least `shared` of their `nearest` pivots in common. The pivots are a sample
    of about twice the square root of the number of vectors, so both they and the lists
    grow with that root. By default a vector has as many nearest pivots as their number
    has binary digits, 8 at least: with a fixed number, ever fewer pairs would meet as the
    pivots get more. Equal
    vectors are compared once. Null and zero vectors and those with a null or
    non-finite component link with nothing; shorter vectors count as filled up with
    zeros."""
    rows = table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("vector").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("n"))
    distinct = checkpointed(distinct.withColumn("id", F.monotonically_increasing_id()))
    count, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not count:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("vector")).limit(math.ceil(2 * math.sqrt(count))).select("vector").collect()
    pivots = spread_out(_unit([r["vector"] for r in sample], size), cosine)
    nearest = min(nearest or max(8, math.ceil(math.log2(len(pivots)))), len(pivots))
    together = max(BLOCK, min(16 * BLOCK, TASK_BYTES // (8 * size)))
    described = checkpointed(nearest_pivots(distinct, pivots, nearest))
    lists = described.select("*", F.explode("pivots").alias("pivot"))
    sizes = lists.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("blocks"))
    dealt = lists.join(F.broadcast(sizes), "pivot").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tasks = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "pivot", F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"), "block", "id", "n", "unit", "pivots"
    )
    found = tasks.groupBy("pivot", "left", "right").applyInArrow(_compare(cosine, min(shared, nearest)), "id bigint, links bigint, to bigint")
    found = checkpointed(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = connected_components(found, "id", "to").toDF("id", "component")
    groups = distinct.select("vector", "id", "least", "n").join(links, "id", "left").join(labels, "id", "left")
    smallest = groups.where("component is not null").groupBy("component").agg(F.min("least").alias("smallest"))
    groups = groups.join(smallest, "component", "left").select(
        "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("smallest", "least").alias("component_id")
    )
    joined = rows.join(groups, "vector", "left")
    component = F.coalesce("component_id", "key")
    return joined.select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )
