"""POS-by-NER pair counts, views, crosstab and tag checks on small rows."""

from __future__ import annotations

from wordhoard.operators import tags as tg
from wordhoard.operators.validate import dictionary_record_problems, tagged_doc_problems

ROWS = [
    (1, ["NNP", "VBZ", "NNP"], ["I-PER", "O", "I-ORG"]),
    (2, ["JJ", "NNP"], ["O", "I-ORG"]),
    (3, [], []),
    (4, None, ["O"]),
    (5, ["NN", None], ["O"]),
]


def tagged(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, pos_tags array<string>, ner_tags array<string>")


def brute_cartesian(rows):
    out = {}
    for _, p, n in rows:
        for a in p or []:
            for b in n or []:
                out[(a, b)] = out.get((a, b), 0) + 1
    return out


def test_cartesian_equals_double_explode(spark):
    got = {(r["pos"], r["ner"]): r["count"] for r in tg.pair_counts(tagged(spark)).collect()}
    assert got == brute_cartesian(ROWS)
    assert sum(got.values()) == sum(len(p or []) * len(n or []) for _, p, n in ROWS)


def test_aligned(spark):
    got = {(r["pos"], r["ner"]): r["count"] for r in tg.aligned_pair_counts(tagged(spark)).collect()}
    assert got == {("NNP", "I-PER"): 1, ("VBZ", "O"): 1, ("NNP", "I-ORG"): 2, ("JJ", "O"): 1}


def test_crosstab_and_views(spark):
    counts = tg.pair_counts(tagged(spark).where("doc_id <= 3"))
    cells = {r["pos_ner"]: r.asDict() for r in tg.crosstab(counts).collect()}
    assert (cells["JJ"]["I-ORG"], cells["NNP"]["I-ORG"], cells["NNP"]["I-PER"], cells["VBZ"]["O"], cells["JJ"]["I-PER"]) == (1, 3, 2, 1, 0)
    top = [tuple(r) for r in tg.top_pairs(counts, 2).collect()]
    assert top == [(1, "NNP", "I-ORG", 3), (2, "NNP", "O", 3)]
    assert [tuple(r) for r in tg.filter_pairs(counts, "NNP", ["I-ORG"]).collect()] == [("NNP", "I-ORG", 3)]


def test_crosstab_names_differ_only_by_case(spark):
    counts = spark.createDataFrame([("NN", "I-ORG", 2), ("NN", "i-org", 1)], "pos string, ner string, count bigint")
    assert tg.crosstab(counts).columns == ["pos_ner", "I-ORG", "i-org#2"]


def test_token_pair_counts_equal_row_counts(spark):
    tokens = spark.createDataFrame(
        [(d, p, n) for d, ps, ns in ROWS[:2] for p, n in zip(ps, ns)], "doc bigint, pos string, ner string")
    got = {(r["pos"], r["ner"]): r["count"] for r in tg.token_pair_counts(tokens, "doc").collect()}
    assert got == brute_cartesian(ROWS[:2])


def test_tagged_doc_problems(spark):
    df = spark.createDataFrame(
        [(1, "t", ["a", "b"], ["NN", None], ["O", "O"]), (2, "t", ["a"], None, ["O", "O"]), (3, "t", ["a"], ["NN"], ["O"])],
        "doc_id bigint, tagger string, tokens array<string>, pos_tags array<string>, ner_tags array<string>",
    ).selectExpr("*", "timestamp'2026-01-01 00:00:00' AS tagged_at")
    got = sorted((r["doc_id"], r["problem"]) for r in tagged_doc_problems(df).collect())
    assert got == [(1, "null_tag"), (2, "length_mismatch"), (2, "missing_pos")]


def test_dictionary_record_problems(spark):
    df = spark.createDataFrame(
        [("r1", "w", 2, ["a", "b"]), ("r2", None, None, None), ("r3", "w", 3, ["b", "a"]), ("r4", "w", 2, ["a", "a"])],
        "record_id string, word string, count int, documents array<string>",
    )
    got = sorted((r["record_id"], r["problem"]) for r in dictionary_record_problems(df).collect())
    assert got == [("r2", "missing_count"), ("r2", "missing_documents"), ("r2", "missing_word"),
                   ("r3", "count_mismatch"), ("r3", "unsorted_documents"),
                   ("r4", "count_mismatch"), ("r4", "unsorted_documents")]


def test_raw_pairs_agree_with_counts(spark):
    df = tagged(spark)
    raw = {}
    for r in tg.explode_tag_pairs(df).collect():
        raw[(r["pos"], r["ner"])] = raw.get((r["pos"], r["ner"]), 0) + 1
    assert raw == {(r["pos"], r["ner"]): r["count"] for r in tg.pair_counts(df).collect()}
    aligned = tg.explode_tag_pairs(df, pairing="aligned").count()
    assert aligned == sum(r["count"] for r in tg.aligned_pair_counts(df).collect())


def test_totals_on_the_tagged_documents(spark, sf001):
    from pyspark.sql import functions as F

    from wordhoard.plans import tags as plans

    tagged = plans._tagged(spark, sf001)
    counts = tg.pair_counts(tagged)
    total = counts.agg(F.sum("count")).first()[0]
    expected = tagged.select(
        (F.coalesce(F.size("pos_tags"), F.lit(0)).cast("bigint") * F.coalesce(F.size("ner_tags"), F.lit(0))).alias("pq")
    ).where(F.col("pq") > 0).agg(F.sum("pq")).first()[0]
    assert total == expected
    cross = tg.crosstab(counts)
    cells = sum(sum(v for k, v in r.asDict().items() if k != "pos_ner") for r in cross.collect())
    assert cells == total
    aligned = tg.aligned_pair_counts(tagged).agg(F.sum("count")).first()[0]
    ok = F.col("pos_tags").isNotNull() & F.col("ner_tags").isNotNull() & (F.size("pos_tags") == F.size("ner_tags"))
    assert aligned == tagged.where(ok).agg(F.sum(F.size("pos_tags"))).first()[0]


def brute_mentions(tokens, tags):
    found, words, current = set(), [], None
    for token, tag in [*zip(tokens, tags), (None, None)]:
        kind = tag[2:] if token is not None and tag and tag[:2] in ("I-", "B-") and len(tag) > 2 else None
        if words and (kind != current or tag[0] == "B"):
            found.add((" ".join(words), current))
            words = []
        current = kind
        if kind:
            words.append(token)
    return found


def test_entity_index_equals_brute_force(spark, data_dir):
    rows = [
        (2, ["New", "York", "Acme", "Inc"], ["I-LOC", "I-LOC", "I-ORG", "B-ORG"]),
        (1, ["New", "York"], ["B-LOC", "I-LOC"]),
        (1, ["New", "York"], ["B-LOC", "I-LOC"]),
        (3, ["a", None, "b"], ["I-PER", "I-PER", "I-PER"]),
        (4, ["a", "b"], ["I-", None]),
        (5, ["a"], None),
        (6, ["a"], ["I-PER", "I-PER"]),
        (7, [], []),
    ]
    small = spark.createDataFrame(rows, "doc_id bigint, tokens array<string>, ner_tags array<string>")
    got = {(r["entity"], r["type"]): (r["count"], r["documents"]) for r in tg.entity_index(small).collect()}
    assert got == {
        ("New York", "LOC"): (2, [1, 2]), ("Acme", "ORG"): (1, [2]), ("Inc", "ORG"): (1, [2]),
        ("a", "PER"): (1, [3]), ("b", "PER"): (1, [3]),
    }
    for name in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{data_dir}/{name}/tagged_docs.parquet")
        expected = {}
        for r in table.select("doc_id", "tokens", "ner_tags").collect():
            if r["tokens"] is not None and r["ner_tags"] is not None and len(r["tokens"]) == len(r["ner_tags"]):
                for m in brute_mentions(r["tokens"], r["ner_tags"]):
                    expected.setdefault(m, set()).add(r["doc_id"])
        got = {(r["entity"], r["type"]): r["documents"] for r in tg.entity_index(table).collect()}
        assert got == {m: sorted(d) for m, d in expected.items()}
