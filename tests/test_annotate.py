"""Tokenizer, taggers and the token table against brute-force Python versions."""

from __future__ import annotations

import regex

from wordhoard.operators import annotate as an

# Made-up texts for the test: prose with emoji, no-break and zero-width spaces,
# combining marks, tabs, hyphens, apostrophes, digits and repeated phrases.
TEXTS = [
    (1, "Apache Software Foundation said MIT is  great."),
    (2, "GNU General Public License v3 —\tCC BY 4.0 😀 don't re-use x-"),
    (3, "Ha Ha Ha\nErachtz Sur​Nd café naïve é O'Brien"),
    (4, ""),
    (5, None),
    (6, "  leading and trailing  "),
    (7, "A B C A B A B C"),
]
PHRASES = [
    ("Apache", "I-ORG"), ("Apache Software", "I-MISC"), ("Apache Software Foundation", "I-ORG"),
    ("MIT", "I-ORG"), ("GNU General Public License", "I-ORG"), ("CC BY", "I-MISC"), ("Ha", "I-PER"),
    ("Ha Ha", "I-LOC"), ("Erachtz", "I-PER"), ("Sur", "I-LOC"), ("Nd", "I-ORG"), ("Nd", "I-MISC"),
    ("A B", "I-ORG"), ("B C", "I-PER"), ("B A B", "I-LOC"), ("O'Brien", "I-PER"),
]
TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\n\x0B\f\r]")


def brute_tokens(text):
    if not text:
        return []
    return [(i, m.group(0), m.start(), m.end() - 1) for i, m in enumerate(TOKEN.finditer(text))]


def brute_ner(tokens, phrases):
    table = {}
    for p, n in phrases:
        key = tuple(m.group(0) for m in TOKEN.finditer(p))
        if key:
            table[key] = min(n, table.get(key, n))
    longest = max(len(k) for k in table)
    out, i = [], 0
    while i < len(tokens):
        for n in range(min(longest, len(tokens) - i), 0, -1):
            tag = table.get(tuple(tokens[i:i + n]))
            if tag:
                out += [tag] * n
                i += n
                break
        else:
            out.append("O")
            i += 1
    return out


def texts(spark):
    return spark.createDataFrame(TEXTS, "sample_id bigint, text string")


def test_tokenize_matches_brute_force(spark):
    got = sorted(tuple(r) for r in an.tokenize(texts(spark), "sample_id").collect())
    want = sorted((sid, *t) for sid, text in TEXTS for t in brute_tokens(text))
    assert got == want
    assert not [r for r in got if r[0] in (4, 5)]


def test_tag_ner_matches_greedy_scan(spark):
    tokens = an.tokenize(texts(spark), "sample_id")
    gaz = spark.createDataFrame(PHRASES, "phrase string, ner string")
    got = {}
    for r in an.tag_ner(tokens, gaz, "sample_id").collect():
        got.setdefault(r["sample_id"], {})[r["idx"]] = r["ner"]
    for sid, text in TEXTS:
        toks = [t[1] for t in brute_tokens(text)]
        if not toks:
            assert sid not in got
            continue
        assert [got[sid][i] for i in range(len(toks))] == brute_ner(toks, PHRASES), text
    # the scan resumes after a taken match: "A B C" takes A B, not B C
    assert [got[7][i] for i in range(3)] == ["I-ORG", "I-ORG", "O"]


def test_tag_pos_rules(spark):
    # made-up tokens covering each spelling rule
    words = ["the", "The", "2024", "...", "Notable", "Paris", "quickly", "running", "jumped", "table", "x", "Ünter", "ÉCOLE"]
    df = spark.createDataFrame([(1, i, w) for i, w in enumerate(words)], "sample_id bigint, idx bigint, token string")
    lex = spark.createDataFrame([("the", "DT"), ("the", "AA"), ("paris", None), ("The", "XX")], "word string, pos string")
    got = [r["pos"] for r in an.tag_pos(df, lex).orderBy("idx").collect()]
    assert got == ["AA", "AA", "CD", "SYM", "JJ", "NNP", "RB", "VBG", "VBD", "JJ", "NN", "NNP", "NNP"]


def test_embed_zero_for_unknown(spark):
    df = spark.createDataFrame([(1, 0, "The"), (1, 1, "zzz"), (1, 2, "Nul")], "sample_id bigint, idx bigint, token string")
    vec = spark.createDataFrame([("the", [1.5, 2.0]), ("nul", None), ("Zzz", [9.0, 9.0])], "word string, vector array<float>")
    got = [r["vector"] for r in an.embed(df, vec, dim=2).orderBy("idx").collect()]
    assert got == [[1.5, 2.0], [0.0, 0.0], [0.0, 0.0]]


def test_report_and_token_table_laws(spark, data_dir):
    import os

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from wordhoard.plans import tags

    folder = os.path.join(data_dir, "sf0.001")
    tokens = tags.annotate_tokens(spark, folder)
    per_sample = tokens.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"), F.max("idx").alias("top"))
    assert per_sample.where(F.col("top") != F.col("n") - 1).count() == 0
    w = Window.partitionBy("sample_id").orderBy("idx")
    overlaps = tokens.withColumn("prev_end", F.lag("end").over(w)).where(
        (F.col("begin") <= F.col("prev_end")) | (F.col("end") < F.col("begin")))
    assert overlaps.count() == 0
    assert tokens.where(F.size("vector") != 100).count() == 0
    counts = tags.pos_ner_report(spark, folder)
    total = counts.agg(F.sum("count")).first()[0]
    assert total == per_sample.agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    pos_only = {r["pos"] for r in tags.tag_pos(spark, folder).select("pos").distinct().collect()}
    assert {r["pos"] for r in counts.select("pos").distinct().collect()} == pos_only


def test_report_aligned_pairing_counts_tokens(spark, data_dir):
    import os

    import pytest
    from pyspark.sql import functions as F

    from wordhoard.plans import tags

    folder = os.path.join(data_dir, "sf0.001")
    aligned = tags.pos_ner_report(spark, folder, pairing="aligned")
    assert aligned.agg(F.sum("count")).first()[0] == tags.tokenize(spark, folder).count()
    with pytest.raises(ValueError):
        tags.pos_ner_report(spark, folder, pairing="other")


def test_tag_ner_on_long_overlapping_runs(spark):
    import random

    rng = random.Random(7)
    # made-up texts: long runs of a few words so that phrase matches overlap in chains
    texts = [(i, " ".join(rng.choice("A B C x".split()) for _ in range(400))) for i in range(5)]
    phrases = [("A B", "I-ORG"), ("B A", "I-PER"), ("B C", "I-LOC"), ("A", "I-MISC"), ("C A B", "I-ORG")]
    df = spark.createDataFrame(texts, "sample_id bigint, text string")
    got = {}
    for r in an.tag_ner(an.tokenize(df, "sample_id"), spark.createDataFrame(phrases, "phrase string, ner string"), "sample_id").collect():
        got.setdefault(r["sample_id"], {})[r["idx"]] = r["ner"]
    for sid, text in texts:
        toks = text.split()
        assert [got[sid][i] for i in range(len(toks))] == brute_ner(toks, phrases)
