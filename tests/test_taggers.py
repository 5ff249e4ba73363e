"""Learned taggers: decoding and probabilities against all tag sequences, learning on an
invented tag pattern, and the report against plain Python counts."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from wordhoard.operators.taggers import SLOTS, ChainTagger, best_tags, probabilities, with_tags
from wordhoard.plans import tags as jobs
from wordhoard.sources.tables import NLP_SAMPLES, TAGGED_DOCS


def all_paths(scores, links):
    for path in itertools.product(range(scores.shape[1]), repeat=len(scores)):
        yield path, sum(s[t] for s, t in zip(scores, path)) + sum(links[a, b] for a, b in itertools.pairwise(path))


def test_best_tags_equal_a_search_of_all_sequences():
    r = np.random.default_rng(1)
    lengths = np.array([1, 2, 3, 5, 5, 4])
    scores, links = r.normal(size=(6, 5, 3)), r.normal(size=(3, 3))
    found = best_tags(scores, links, lengths)
    for own, best, n in zip(scores, found, lengths):
        assert tuple(best[:n]) == max(all_paths(own[:n], links), key=lambda x: x[1])[0]
    assert best_tags(np.zeros((1, 4, 3)), np.zeros((3, 3)), np.array([4])).tolist() == [[0, 0, 0, 0]]


def test_probabilities_equal_sums_over_all_sequences():
    r = np.random.default_rng(2)
    scores, links = r.normal(size=(2, 4, 3)), r.normal(size=(3, 3))
    each, follow = probabilities(scores, links)
    expected, pairs = np.zeros_like(scores), np.zeros((3, 3))
    for i in range(2):
        paths = [(p, np.exp(s)) for p, s in all_paths(scores[i], links)]
        total = sum(w for _, w in paths)
        for path, weight in paths:
            expected[i, range(4), path] += weight / total
            for a, b in itertools.pairwise(path):
                pairs[a, b] += weight / total
    assert np.allclose(each, expected) and np.allclose(follow, pairs)


def sentence(r):
    """Made up for the test: a verb ends in -s; "run" is a noun after "the", else a verb."""
    words = [r.choice(["the", "run", f"{r.choice('abcdef')}{r.choice('mnop')}{r.choice(['s', 'o'])}"]) for _ in range(r.randrange(1, 50))]
    return words, ["DT" if w == "the" else "NN" if (w == "run" and b == "the") or w[-1] == "o" else "VB" for w, b in zip(words, [None, *words])]


def test_a_tagger_learns_words_endings_and_neighbours(spark, tmp_path):
    r = random.Random(3)
    rows = [sentence(r) for _ in range(300)]
    model = ChainTagger.learn(spark.createDataFrame(rows[:250], "tokens array<string>, tags array<string>").repartition(4))
    pairs = [(a, b) for t, own in rows[250:] for a, b in zip(model.tag([t])[0], own)]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.97
    model.save(spark, f"{tmp_path}/model")
    again = ChainTagger.load(spark, f"{tmp_path}/model")
    texts = [["the", "run"], [], ["unheard-of"], *(t for t, _ in rows[:100]), ["the"] * 3000]
    assert again.tags == ["DT", "NN", "VB"] and again.weights.shape == (SLOTS + 4, 3)
    assert again.tag(texts) == model.tag(texts)
    assert [again.tag([t])[0] for t in texts] == again.tag(texts)
    table = spark.createDataFrame([(1, ["the"], "x"), (2, None, "y"), (3, [], "z")], "id int, tokens array<string>, row string")
    assert [tuple(x) for x in with_tags(table, {"pos": model}).orderBy("id").collect()] == [(1, ["the"], "x", ["DT"]), (2, None, "y", []), (3, [], "z", [])]


def slow_report(rows, tags):
    train, test = [], []
    for row in {(x[0], x[1], x[5]): x for x in rows}.values():
        if row[tags] is not None and len(row[tags]) == len(row[2]):
            (test if row[0] % 5 == 0 else train).extend(p for p in zip(row[2], row[tags]) if None not in p)
    own = defaultdict(Counter)
    for token, tag in train:
        own[token][tag] += 1
    every = Counter(t for _, t in train)

    def first(counts):
        return min(counts, key=lambda t: (-counts[t], t))

    right = sum(first(own[token] if token in own else every) == tag for token, tag in test) if train else 0
    return len(train), len(test), right / len(test) if test and train else 0.0


def test_report_counts_and_tagged_samples(spark, tmp_path):
    r = random.Random(4)
    day, rows = datetime(2026, 3, 1), []
    for i in range(60):
        words, tags = sentence(r)
        ner = [None if r.random() < 0.1 else r.choice(["O", "I-PER", "i-per"]) for _ in words]
        rows.append((i, r.choice("ab"), [None if r.random() < 0.1 else w for w in words], tags if i % 7 else None, ner if i % 6 else ner[1:], day))
    rows += rows[:20]
    texts = [(1, "The run, the run.", None, day), (2, None, None, day), (3, " ", None, day), (4, "O'Neil-x 🙂!", None, day)]

    def folder(name, tagged):
        spark.createDataFrame(tagged, TAGGED_DOCS).write.parquet(f"{tmp_path}/{name}/tagged_docs.parquet")
        spark.createDataFrame(texts, NLP_SAMPLES).write.parquet(f"{tmp_path}/{name}/nlp_samples.parquet")
        return f"{tmp_path}/{name}"

    report = jobs.train_taggers(spark, folder("full", rows))
    found = {x.kind: x for x in report.collect()}
    for kind, place in (("pos", 3), ("ner", 4)):
        x = found[kind]
        n_train, n_test, baseline = slow_report(rows, place)
        assert (x.n_train, x.n_test, round(x.baseline, 9)) == (n_train, n_test, round(baseline, 9))
        assert x.accuracy == x.n_correct / x.n_test
    tokens = spark.read.parquet(report.inputFiles()[0].rsplit("/", 2)[0] + "/tokens")
    expected = jobs.tokenize(spark, f"{tmp_path}/full").select("sample_id", "idx", "token").collect()
    assert set(tokens.select("sample_id", "idx", "token").collect()) == set(expected) and tokens.count() == len(expected)
    assert tokens.where("pos is null or ner is null").isEmpty()
    nothing = jobs.train_taggers(spark, folder("empty", [])).collect()
    assert {tuple(x) for x in nothing} == {("pos", 0, 0, 0, 0.0, 0.0), ("ner", 0, 0, 0, 0.0, 0.0)}
    only_tests = jobs.train_taggers(spark, folder("tests", [x for x in rows if x[0] % 5 == 0])).collect()
    assert all(x.n_test > 0 and x.n_train == x.n_correct == x.accuracy == x.baseline == 0 for x in only_tests)


def test_taggers_do_better_than_the_commonest_tags(spark, sf001):
    for x in jobs.train_taggers(spark, sf001).collect():
        assert x.accuracy >= x.baseline - 0.01 - x.n_test**-0.5
