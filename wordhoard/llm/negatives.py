"""Hard negatives for contrastive training: rows of another label that score nearly as high
against an anchor as a row of its own label.

Scores are exact whole numbers. Anchors and candidates are dealt into tiles that meet once
each, and a tile's scores come from Strassen's multiplication. Every tile leaves a short
heap per anchor, and the heaps of all tiles are merged: first those of the best rows of
the same label, then, within the score window that each of these opens, those of the
best rows of other labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordhoard.sources.workspace import checkpointed

ANCHORS, CANDIDATES = 2048, 16384
_LEAF = 32
_ABSENT = np.iinfo(np.int64).min


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The plain product. Doubles hold whole numbers up to 2**53 exactly, and sums that
    stay below come sooner that way."""
    largest = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices with seven products of halves instead of eight.
    Odd sides are filled up with zeros. Sums are taken modulo 2**64, so the result is
    exact whenever it fits 64 bits, even if a sum on the way does not."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return _leaf(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    whole = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return whole[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `count` highest allowed scores of each row (all, if fewer),
    ties to the smaller column."""
    masked = np.where(allowed, scores, _ABSENT)
    if masked.shape[1] > count:
        bound = np.partition(masked, masked.shape[1] - count, axis=1)[:, -count]
        allowed = allowed & (masked >= bound[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, ~masked[row, column], row))  # ~x falls as x grows, without overflow
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    out = np.zeros((len(column), size), np.int64)
    for to, row in zip(out, column.to_pylist()):
        to[: len(row)] = row
    return out


def _tiles(group: pa.Table, size: int):
    """The anchors of a tile, and its candidates in order of id with their scores against
    the anchors, a strip at a time."""
    anchor = np.array(group["is_anchor"].to_pylist(), bool)
    anchors, others = group.filter(pa.array(anchor)), group.filter(pa.array(~anchor)).sort_by("id")
    left = _matrix(anchors["vector"], size)
    for at in range(0, others.num_rows, 2048):
        strip = others.slice(at, 2048)
        yield anchors, strip, multiply(left, np.ascontiguousarray(_matrix(strip["vector"], size).T))


def _dealt(anchors: DataFrame, candidates: DataFrame, n_anchors: int, n_candidates: int) -> DataFrame:
    """Every anchor with every candidate in exactly one group ``left, right``."""
    left, right = max(1, -(-n_anchors // ANCHORS)), max(1, -(-n_candidates // CANDIDATES))

    def own(parts: int):
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def each(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    a = anchors.select("*", own(left).alias("left"), each(right).alias("right"), F.lit(True).alias("is_anchor"))
    b = candidates.select("*", each(left).alias("left"), own(right).alias("right"), F.lit(False).alias("is_anchor"))
    return a.unionByName(b, allowMissingColumns=True).groupBy("left", "right")


def hard_negatives(
    rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, share: int = 80,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose key is divisible by `every`; the score of another row is its
    inner product with the anchor after each component x became floor(256·x). For each of
    an anchor's `positives` best rows of its own label, the result has the `negatives` best
    rows of other labels that score at most as high and at least `share` percent of that.
    Equal scores go by the smaller key; pairs without negatives have no rows.

    Rows with a null key, label or vector, or with a null or non-finite component, take no
    part; shorter vectors count as filled up with zeros; of rows with one key, that with
    the smallest label and vector counts. Scores are exact as long as they fit 64 bits."""
    numbers = F.col(vector).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), numbers.alias("vector"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad)
    whole = F.transform("vector", lambda x: F.floor(256 * x).cast("bigint"))
    usable = usable.select("id", F.struct("label", whole.alias("vector")).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    usable = checkpointed(usable.select("id", F.col("row.label").cast("string").alias("label"), "row.vector"))
    anchor = F.col("id") % every == 0
    n, n_anchors, size = usable.agg(F.count("*"), F.count_if(anchor), F.max(F.size("vector"))).first()
    anchors, size = usable.where(anchor), size or 0

    def same(anchors: pa.Table, strip: pa.Table) -> np.ndarray:
        names: dict[str, int] = {}
        a, b = (np.array([names.setdefault(x, len(names)) for x in t["label"].to_pylist()], np.int64) for t in (anchors, strip))
        return a[:, None] == b

    def find_positives(group: pa.Table) -> pa.Table:
        found = []
        for own, strip, scores in _tiles(group, size):
            a, b = own["id"].to_numpy(), strip["id"].to_numpy()
            row, column = best(scores, same(own, strip) & (a[:, None] != b), positives)
            found.append(np.c_[a[row], b[column], scores[row, column]])
        table = np.concatenate([np.empty((0, 3), np.int64), *found])
        return pa.table(dict(zip(["anchor", "other", "score"], table.T)))

    def find_negatives(group: pa.Table) -> pa.Table:
        found = []
        for own, strip, scores in _tiles(group, size):
            a, b, other = own["id"].to_numpy(), strip["id"].to_numpy(), ~same(own, strip)
            pairs = own["positives"].to_pylist()
            for i in range(positives):
                has = np.array([j for j, p in enumerate(pairs) if p and len(p) > i], np.int64)
                if len(has):
                    positive, high = (np.array([pairs[j][i][x] for j in has], np.int64)[:, None] for x in ("other", "score"))
                    low = np.array([-(-share * int(s) // 100) for s in high[:, 0]], np.int64)[:, None]
                    part = scores[has]
                    row, column = best(part, other[has] & (part >= low) & (part <= high), negatives)
                    found.append(np.c_[a[has[row]], positive[row, 0], high[row, 0], b[column], part[row, column]])
        table = np.concatenate([np.empty((0, 5), np.int64), *found])
        return pa.table(dict(zip(["anchor", "positive", "high", "other", "score"], table.T)))

    def merged(heaps: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
        return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    heaps = _dealt(anchors, usable, n_anchors, n).applyInArrow(find_positives, "anchor bigint, other bigint, score bigint")
    paired = merged(heaps, ["anchor"], positives).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    paired = checkpointed(anchors.join(paired, "id"))
    kind = "anchor bigint, positive bigint, high bigint, other bigint, score bigint"
    windows = _dealt(paired, usable, n_anchors, n).applyInArrow(find_negatives, kind)
    return merged(windows, ["anchor", "positive", "high"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
