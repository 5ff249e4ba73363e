"""Ranking, spelling suggestions, newsgroup prediction and search trends against plain
Python versions on small rows."""

from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict
from datetime import datetime, timezone

from wordhoard.operators.newsgroups import NewsgroupModel, accuracy, article_words


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_words_of_an_article_are_counted_within_its_row(spark):
    texts = {"a": "The cat, the CAT: the end", "b": "one", "c": "12 !", "d": None, "e": ""}
    articles = spark.createDataFrame([(p, "pets", t) for p, t in texts.items()], "path string, newsgroup string, text string")
    found = article_words(articles)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("a", "pets", "cat", 2), ("a", "pets", "end", 1), ("a", "pets", "the", 3), ("b", "pets", "one", 1)]


def test_newsgroup_predictions(spark, tmp_path):
    older = [("1", "cats", "purr purr meow"), ("2", "cats", "meow sleep"), ("3", "dogs", "bark Bark sleep"), ("4", "empty", None)]
    newer = [("5", "cats", "Meow!"), ("6", "dogs", "bark, unheard-of"), ("7", "dogs", "sleep"), ("8", "fish", ""), ("9", "fish", None)]
    kind = "path string, newsgroup string, text string"
    counts = defaultdict(Counter)
    for _, group, text in older:
        counts[group].update((text or "").lower().split())
    files = Counter(group for _, group, _ in older)
    known = set().union(*counts.values())

    def likeliest(text):
        words = [w for w in "".join(c for c in (text or "").lower() if c.isalpha() or c == " ").split() if w in known]
        return min(files, key=lambda g: (-round(math.log(files[g] / 4) + sum(math.log((counts[g][w] + 1) / (counts[g].total() + len(known))) for w in words), 6), g))

    model = NewsgroupModel.learn(spark, spark.createDataFrame(older, kind), f"{tmp_path}/model")
    found = model.predict(spark.createDataFrame(newer, kind))
    assert {x.path: x.predicted for x in found.collect()} == {p: likeliest(t) for p, _, t in newer}
    assert {x.newsgroup: x.n_articles for x in accuracy(found).collect()} == {"cats": 1, "dogs": 2, "fish": 2}
    nothing = NewsgroupModel.learn(spark, spark.createDataFrame([], kind), f"{tmp_path}/nothing")
    assert {x.predicted for x in nothing.predict(spark.createDataFrame(newer, kind)).collect()} == {None}
