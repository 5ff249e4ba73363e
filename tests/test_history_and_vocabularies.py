"""Search as of a moment on edited files, and vocabulary summaries against exact counts."""

from __future__ import annotations

import itertools
import random
from datetime import datetime
from wordhoard.operators.search import query_terms
from wordhoard.operators.vocabularies import combined_size, overlaps, summarize

START = datetime(2026, 3, 1)


def test_summaries_answer_for_any_groups(spark):
    groups = {"a": range(0, 30_000), "b": range(20_000, 50_000), "c": range(25_000, 26_000), "none": []}
    rows = [(g, str(i)) for g, numbers in groups.items() for i in numbers] + [("none", None), ("a", "5")]
    summaries = summarize(spark.createDataFrame(rows, "g string, word string"), "g")
    found = {(x.g_a, x.g_b): (x.n_shared, x.n_either) for x in overlaps(summaries, "g").collect()}
    assert found.keys() == set(itertools.combinations(sorted(groups), 2))
    for (a, b), (shared, either) in found.items():
        exact = len({*groups[a], *groups[b]})
        assert abs(either - exact) <= 0.05 * exact and abs(shared - len({*groups[a]} & {*groups[b]})) <= 0.05 * exact
    three = summaries.where("g != 'none'")
    assert abs(combined_size(three) - 50_000) < 2500 and abs(combined_size(three, shared=True) - 1000) < 2500
    assert combined_size(summaries.where("g = 'c'")) == 1000 and combined_size(summaries.limit(0)) == 0
