"""Token counts against the tokenizer library, phrases and hard negatives against plain
Python versions, on small rows with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordhoard.llm import negatives, phrases, tokencounts
from wordhoard.llm.queries import token_counts


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_of_every_prefix(spark, tokenizer):
    r = random.Random(1)
    bits = ["hello", " ", "  ", "\n", "'re", "'", "'ll", "don't", "ünï", "👩‍👩", "123", "!!", "<|endoftext|>", "<|endof", "supercalifragilistic", "\x85", "　", "\x1c", "的是", "\x00"]
    texts = [None, "", "a", "a", " ", "x  ", *("".join(r.choices(bits, k=r.randrange(1, 12))) for _ in range(200))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = tokencounts.count_tokens(spark.createDataFrame(rows, "id int, text string, prefix_tokens string"), tokenizer)
    assert df.columns == ["id", "text", "prefix_tokens"]
    library = Tokenizer.from_file(tokenizer)
    got = df.withColumn("whole", tokencounts.tokens_in()).withColumn("five", tokencounts.tokens_in(characters=5)).withColumn("fit", tokencounts.characters_within(3))
    for row in got.collect():
        text = row.text or ""
        expected = [len(e.ids) for e in library.encode_batch([text[: i + 1] for i in range(len(text))], add_special_tokens=False)]
        assert row.prefix_tokens == expected, text
        assert row.whole == len(library.encode(text, add_special_tokens=False).ids)
        assert row.five == ([0] + expected)[min(5, len(text))]
        assert row.fit == max([0, *(i + 1 for i, n in enumerate(expected) if n <= 3)])


def test_token_counts_of_long_words_and_no_rows(spark, tokenizer):
    text = "".join(random.Random(2).choices("abcdé", k=300_000))
    df = tokencounts.count_tokens(spark.createDataFrame([(text,)], "text string"), tokenizer)
    assert df.select(tokencounts.tokens_in()).first()[0] == len(Tokenizer.from_file(tokenizer).encode(text).ids)
    assert tokencounts.count_tokens(spark.createDataFrame([], "text string"), tokenizer).count() == 0


def test_documents_over_the_token_limit(spark, tmp_path):
    rows = [(1, None), (2, "hi " * 1024), (3, "hi" + " hi" * 1024), (4, "é")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(x) for x in token_counts(spark, str(tmp_path)).collect()}
    assert found == {(1, 0, 0, False), (2, 3072, 1025, True), (3, 3074, 1025, True), (4, 2, 1, False)}


def slow_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + n]) for n in range(1, 6) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least}
        swallowed = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        found = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in swallowed:
                score, _, left, right = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def texts_with_phrases() -> list[tuple]:
    r = random.Random(6)
    words = ["Ka", "lo", "mi", "É", "ne\tru", "x.", "su,", "to to to", "new york city"]
    rows = [(r.choice(["de", "en", None]), " ".join(r.choices(words, k=r.randrange(40)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " \n"), ("es", "a b c d e f " * 30), ("es", "a b c d e f " * 30), ("und", "ka lo")]
    return rows


@pytest.mark.parametrize("sample", [1, 3, 10**9])
def test_phrases_are_exact_whatever_the_sample_proposes(spark, sample):
    rows = texts_with_phrases()
    df = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1))
    counts = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").replace("K", "k")):
            w = re.findall("[^ \t]+", piece)
            counts.update((lang or "und", " ".join(w[i : i + n]), n) for n in range(1, 6) for i in range(len(w) - n + 1))
            counts[lang or "und", "", 0] += len(w)
    found = phrases.frequent_phrases(df, 12, sample=sample).collect()
    assert len(found) == len({(x.group, x.phrase) for x in found})
    assert {tuple(x) for x in found} == {(*p, n) for p, n in counts.items() if n >= 12 or p[2] == 0}


def test_collocations_equal_a_plain_version(spark):
    rows = texts_with_phrases()
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=10, top=15)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == slow_collocations(rows, 10, 15)
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_blocks_keep_whole_texts():
    import pyarrow as pa

    text = "one, two three. " * 50 + "no end " * 40
    batch = pa.record_batch({"group": ["a", "b", "c"], "text": [text, "", "x"]})
    blocks = list(phrases._blocks(iter([batch]), 100))
    assert len(blocks) > 5
    assert b"".join(b[0].tobytes() for b in blocks).replace(b"\n", b"").decode() == text + "x"


def test_strassen_multiplication_is_exact():
    r = np.random.default_rng(3)
    for shape in [(1, 1, 1), (33, 70, 129), (100, 64, 257), (0, 64, 5), (130, 131, 132)]:
        a, b = r.integers(-(1 << 20), 1 << 20, shape[:2]), r.integers(-(1 << 20), 1 << 20, shape[1:])
        assert (negatives.multiply(a, b) == a @ b).all()
    large = r.integers(-(1 << 62), 1 << 62, (70, 70))
    assert (negatives.multiply(large, np.eye(70, dtype=np.int64)) == large).all()


def slow_negatives(rows, every):
    best = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            best[i] = min(best.get(i, row), row)
    out = []
    for i, (label, v) in best.items():
        if i % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(v, w)), j, other == label) for j, (other, w) in best.items() if j != i)
            for p, j, _ in [s for s in scores if s[2]][:5]:
                near = [(k, -s) for s, k, same in scores if not same and -80 * p <= -100 * s <= -100 * p][:5]
                out += [(i, j, n, k, -p, s) for n, (k, s) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [(2048, 16384), (7, 40)])
def test_hard_negatives_equal_a_plain_version(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "ANCHORS", tile[0])
    monkeypatch.setattr(negatives, "CANDIDATES", tile[1])
    r = random.Random(7)
    rows = [(i, r.randrange(3), [round(r.uniform(-0.3, 1), 1) for _ in range(5)]) for i in range(260)]
    rows += [(1000 + i, r.randrange(3), [0.5] * 5) for i in range(80)]  # many equal scores
    rows += [rows[0], (10, 0, [1.0] * 5), (None, 1, [1.0]), (2000, None, [1.0]), (2010, 1, None), (2020, 1, [None, 1.0]), (2030, 1, [math.nan])]
    rows += [(2040, 1, [math.inf]), (2050, 1, []), (2060, 1, [0.5, 0.5]), (2070, 9, [0.5])]
    df = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumn("rank", F.lit("clash"))
    found = negatives.hard_negatives(df, every=10)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == slow_negatives(rows, 10)
    assert negatives.hard_negatives(df.limit(0)).count() == 0
