"""Quotations worked out by hand, and author ranks against a dense solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wordhoard.operators.authors import author_lines, quotations, rank_authors

# made-up articles
FILES = [
    ("lost line without an author, long enough to quote\r\nFrom: ann@x (Ann)\r\nThe kettle sings at half past nine.\r\n",),
    ("From: bob@x\n> The kettle, sings: at half past nine!\n>> short\nshort\nFrom:  nobody\nThe kettle sings at half past nine.",),
    ("From: cyd@x\r> The kettle sings at half past nine\r> lost line without an author, long enough to quote\rno From: eve@x here",),
    ("From: ann@x\n> The kettle sings at half past nine.",),
    (None,),
    ("",),
    ("From: ",),
]


def test_quotations_follow_authors_within_files(spark):
    lines = author_lines(spark.createDataFrame(FILES + FILES[:2], "text string"))
    assert {r["author"] for r in lines.collect()} == {"ann@x", "bob@x", "cyd@x"}
    assert sorted(map(tuple, quotations(lines).collect())) == [("bob@x", "ann@x"), ("cyd@x", "ann@x")]


def dense_ranks(n: int, links: set[tuple[int, int]]) -> np.ndarray:
    passes = np.full((n, n), 1 / n)
    for a in {a for a, _ in links}:
        quoted = [b for x, b in links if x == a]
        passes[a] = 0
        passes[a, quoted] = 1 / len(quoted)
    return np.linalg.solve(np.eye(n) - 0.85 * passes.T, np.full(n, 0.15 / n))


@pytest.mark.parametrize("links", [
    set(),
    {(0, 1), (1, 0)},
    {(a, b) for a, b in (random.Random(7).choices(range(9), k=2) for _ in range(14)) if a != b},
])
def test_ranks_equal_a_dense_solution(spark, links):
    authors = spark.createDataFrame([(str(i),) for i in range(9)], "author string")
    quotes = spark.createDataFrame([(str(a), str(b)) for a, b in links], "author string, quoted string")
    found = sorted(rank_authors(authors, quotes, tolerance=1e-8).collect())
    assert [r["n_quoted_by"] for r in found] == [sum(b == i for _, b in links) for i in range(9)]
    assert [r["rank"] for r in found] == pytest.approx(list(dense_ranks(9, links)), rel=1e-6)


def test_no_authors_no_ranks(spark):
    none = spark.createDataFrame([], "text string")
    lines = author_lines(none)
    assert rank_authors(lines.select("author").distinct(), quotations(lines)).collect() == []
