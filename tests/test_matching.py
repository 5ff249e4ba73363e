"""Sets of words against blocks of documents, and what is shuffled for it."""

from __future__ import annotations

import random

import pytest
from wordhoard.operators.search import different_queries, format_matches, match_all_terms, match_counts, query_terms


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_queries_with_the_same_terms_share_one_answer(spark):
    texts = {1: "b a", 2: "A b a", 3: "c", 4: None, 5: "", 6: "a", 7: "B A"}
    queries = spark.createDataFrame(list(texts.items()), "query_id long, query_text string")
    postings = spark.createDataFrame([("a", "x"), ("b", "x"), ("a", "y"), ("a", "y")], "word string, doc string")
    few = match_all_terms(query_terms(different_queries(queries)), postings)
    assert sorted(map(tuple, few.collect())) == [(1, "x"), (6, "x"), (6, "y")]
    lines = format_matches(queries, few, keep_text=False).collect()
    assert dict(map(tuple, lines)) == {1: "x", 2: "x", 3: "", 4: "", 5: "", 6: "x, y", 7: "x"}
    counts = match_counts(queries, query_terms(queries), few).collect()
    assert sorted(map(tuple, counts)) == [(1, 2, 1), (2, 2, 1), (3, 1, 0), (4, 0, 0), (5, 0, 0), (6, 1, 2), (7, 2, 1)]
