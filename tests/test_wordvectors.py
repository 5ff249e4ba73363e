"""Vectors learned for unknown words: neighbour counts against plain Python, and words kept
back from the vector table, which must land near the words they are used with."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from wordhoard.operators.wordvectors import near_words, vectors_for_unknown


def test_near_words_equal_a_plain_count(spark):
    r = random.Random(1)
    texts = ["", "a", "a a a", *(" ".join(r.choices("abcd", k=r.randrange(1, 12))) for _ in range(20))]
    expected = Counter()
    for words in map(str.split, texts):
        expected.update((a, b) for i, a in enumerate(words) for j, b in enumerate(words) if i != j and abs(i - j) <= 3)
    found = near_words(spark.createDataFrame([(t,) for t in texts], "cleaned string"), reach=3)
    assert {(x.word, x.near): x.n for x in found.collect()} == expected


def test_words_kept_back_land_near_their_neighbours(spark):
    r, size = random.Random(2), 10
    topics = np.random.default_rng(3).normal(size=(5, size))
    texts = []
    for _ in range(400):
        topic = r.randrange(5)
        texts.append(" ".join(r.choice(["the", "of", f"{'abcde'[topic]}{r.choice('klmnopqrstuv')}"]) for _ in range(30)))
    noise = np.random.default_rng(4)
    table = {f"{a}{b}": (topics[i] + noise.normal(size=size) * 0.1).tolist() for i, a in enumerate("abcde") for b in "klmnopqrst"}
    table |= {"the": [0.1] * size, "null": None, "short": [1.0], "odd": [None] * size}
    rows = spark.createDataFrame([*table.items(), ("the", [0.1] * size)], "word string, vector array<float>")
    found = vectors_for_unknown(spark.createDataFrame([(t,) for t in [*texts, "lonely", ""]], "cleaned string"), rows, size, reach=4)
    vectors = {x.word: np.array(x.vector) for x in found.collect()}
    assert vectors.keys() == {"of", "lonely", *(f"{a}{b}" for a in "abcde" for b in "uv")}
    for word in vectors.keys() - {"of", "lonely"}:
        own = topics @ vectors[word] / np.linalg.norm(topics, axis=1) / np.linalg.norm(vectors[word])
        assert own.argmax() == "abcde".index(word[0]) and own.max() > 0.9
    assert np.allclose(vectors["lonely"], np.mean([v for v in table.values() if v and len(v) == size and v[0] is not None], axis=0), atol=1e-5)
    none = vectors_for_unknown(spark.createDataFrame([("a b",)], "cleaned string"), rows.limit(0), size)
    assert {x.word: x.vector for x in none.collect()} == {"a": [0.0] * size, "b": [0.0] * size}
