"""Tag associations against exact binomial sums over every possible table."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import comb, isclose

from wordhoard.operators.association import associations, chance
from wordhoard.plans.tags import tag_pair_associations


def exact(count: int, row: int, column: int, total: int) -> Fraction:
    """Whole numbers of ways throughout; each follows exactly from the one before."""
    least, most = max(0, row + column - total), min(row, column)
    ways, found = comb(column, least) * comb(total - column, row - least), 0
    for k in range(least, most + 1):
        found += ways if (k >= count if count * total >= row * column else k <= count) else 0
        ways = ways * (column - k) * (row - k) // ((k + 1) * (total - row - column + k + 1))
    return Fraction(found, comb(total, row))


def test_chance_equals_the_sum_over_all_tables():
    for total in (1, 2, 7, 30):
        for row in range(1, total + 1, 1 + total // 9):
            for column in range(1, total + 1, 1 + total // 8):
                for count in range(max(0, row + column - total), min(row, column) + 1):
                    assert isclose(chance(count, row, column, total), exact(count, row, column, total), rel_tol=1e-9)
    assert isclose(chance(130, 600, 1_000, 5_000), exact(130, 600, 1_000, 5_000), rel_tol=1e-8)
    assert chance(100_000, 100_000, 100_000, 10**12) == 0


def check(found: list, counts: Counter) -> None:
    rows, columns, total = Counter(), Counter(), counts.total()
    for (pos, ner), n in counts.items():
        rows[pos] += n
        columns[ner] += n
    assert len(found) == len(rows) * len(columns)
    for x in found:
        assert x["count"] == counts[x.pos, x.ner]
        assert isclose(x.expected, rows[x.pos] * columns[x.ner] / total)
        assert x.related == (2 * exact(x["count"], rows[x.pos], columns[x.ner], total) * len(found) < Fraction(1, 20))


def test_related_tags_of_a_small_table(spark):
    counts = Counter({("NNP", "I-PER"): 40, ("NNP", "O"): 10, ("NN", "O"): 60, ("NN", "I-PER"): 9, ("XX", "i-per"): 1, ("VB", "O"): 30})
    found = associations(spark.createDataFrame([(*k, n) for k, n in counts.items()], "pos string, ner string, count long")).collect()
    check(found, counts)
    assert {x.related for x in found} == {True, False}
    assert associations(spark.createDataFrame([], "pos string, ner string, count long")).count() == 0


def test_copies_of_a_tagged_document_count_once(spark, sf001):
    rows = {(x.doc_id, x.tagger, x.tagged_at): x for x in spark.read.parquet(f"{sf001}/tagged_docs.parquet").collect()}
    counts = Counter()
    for x in rows.values():
        if x.pos_tags is not None and x.ner_tags is not None and len(x.pos_tags) == len(x.ner_tags):
            counts.update(p for p in zip(x.pos_tags, x.ner_tags) if None not in p)
    check(tag_pair_associations(spark, sf001).collect(), counts)
