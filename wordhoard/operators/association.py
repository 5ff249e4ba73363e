"""Which tags go together more or less often than chance: Fisher's exact test on a table of
pair counts, with a correction for the number of pairs tested."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chance(count: int, row: int, column: int, total: int) -> float:
    """The probability, with `row` and `column` drawn independently from `total` places, of
    an overlap at least as large as `count` if that is no less than expected, else of one
    at most as large. Terms are added from `count` outwards until they no longer matter."""

    def ways(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    more = count * total >= row * column
    term = exp(ways(column, count) + ways(total - column, row - count) - ways(total, row))
    found, k, rest = term, count, total - row - column
    while term > found * 1e-17:
        if more:
            term *= (column - k) * (row - k) / ((k + 1) * (rest + k + 1)) if k < min(row, column) else 0
            k += 1
        else:
            term *= k * (rest + k) / ((column - k + 1) * (row - k + 1)) if k > max(0, -rest) else 0
            k -= 1
        found += term
    return min(found, 1.0)


def associations(counts: DataFrame, level: float = 0.05) -> DataFrame:
    """``pos, ner, count, expected, related`` for every combination of the tags in
    ``pos, ner, count``, absent ones included. `related` means that the count would be as
    far from the expected one by chance with a probability below `level` for the whole
    table, both directions counted.

    The totals of the entity tags, one for each different tag, go through Spark's driver."""
    columns = {r["ner"]: r["n"] for r in counts.groupBy("ner").agg(F.sum("count").alias("n")).collect()}
    rows = counts.groupBy("pos").agg(F.sum("count").alias("row"), F.map_from_entries(F.collect_list(F.struct("ner", "count"))).alias("own"))
    total, tests = sum(columns.values()), rows.count() * len(columns)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for pos, row, own in zip(*(c.to_pylist() for c in batch.columns)):
                own = dict(own)
                for ner, column in columns.items():
                    count = own.get(ner, 0)
                    out.append((pos, ner, count, row * column / total, 2 * chance(count, row, column, total) * tests < level))
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], kind)

    names = ["pos", "ner", "count", "expected", "related"]
    kind = pa.schema(list(zip(names, [pa.string(), pa.string(), pa.int64(), pa.float64(), pa.bool_()])))
    return rows.mapInArrow(judge, "pos string, ner string, count long, expected double, related boolean")
