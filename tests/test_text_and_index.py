"""Cleaning, index, text export and search on a small hand-made corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordhoard.functions.text import clean_document, clean_line, line_key, split_lines
from wordhoard.operators import index as ix
from wordhoard.operators import search as sr
from wordhoard.operators.words import cleaned_lines, line_keys, line_words
from wordhoard.sources.corpus import latest_files, text_lines
from wordhoard.sources.workspace import fresh_dir

CORPUS = [
    ("a.txt", "Let's PLAY soccer!\nPlay\tball 2day.\n"),
    ("b.txt", "soccer-ball, café; play\n\n"),
    ("c.txt", "Soccer  play\n   \n123\n"),
    ("d.txt", "42 ...\n"),
    ("list.csv", "newsgroup,document_id\n"),
    ("e.txt", None),
]


def files(spark):
    return spark.createDataFrame(CORPUS, "doc string, text string").withColumn("path", F.concat(F.lit("x/"), "doc"))


def test_cleaners(spark):
    df = files(spark).select(
        "doc", clean_document("text").alias("d"), clean_line("text").alias("l"), line_key("text").alias("k")
    )
    got = {r["doc"]: (r["d"], r["l"], r["k"]) for r in df.collect()}
    assert got["a.txt"][0] == "lets play soccer play ball day"
    assert got["b.txt"][0] == "soccerball caf play"
    assert got["c.txt"][0] == "soccer play"
    assert got["d.txt"][0] == ""
    assert got["list.csv"][0] == "newsgroupdocumentid"
    assert got["e.txt"][0] == ""
    # tab fuses the words around it; case is kept
    assert got["a.txt"][1] == "Lets PLAY soccerPlayball day"
    assert got["c.txt"][2] == "Soccerplay"


def test_lines_and_words(spark):
    lines = text_lines(files(spark))
    got = sorted((r["path"], r["line_no"], r["line"]) for r in lines.collect())
    assert ("x/b.txt", 1, "") in got and ("x/b.txt", 2, "") not in got
    assert [r for r in got if r[0] == "x/c.txt"] == [("x/c.txt", 0, "Soccer  play"), ("x/c.txt", 1, "   "), ("x/c.txt", 2, "123")]
    assert not [r for r in got if r[0] == "x/e.txt"]
    words = line_words(cleaned_lines(lines.where(F.col("path").endswith(".txt"))))
    a = [r["word"] for r in words.where("path = 'x/a.txt'").orderBy("line_no", "word_no").collect()]
    assert a == ["Lets", "PLAY", "soccer", "Playball", "day"]
    keys = {(r["path"], r["line_no"]): r["line_key"] for r in line_keys(lines).collect()}
    assert keys[("x/a.txt", 0)] == "LetsPLAYsoccer" and ("x/c.txt", 1) not in keys


def test_split_lines_edge_cases(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n",), ("\n",), ("",), (None,), ("x\n\n",)], "t string")
    got = [r[0] for r in df.select(split_lines("t")).collect()]
    assert got == [["a", "b", "c"], [""], None, None, ["x", ""]]


def test_search_queries(spark):
    cleaned = ix.clean_files(files(spark))
    postings = ix.file_words(cleaned).select("word", "doc")
    queries = spark.createDataFrame(
        [(1, "play soccer"), (2, "PLAY play"), (3, "play missing"), (4, "ball caf"), (5, "soccer!"),
         (6, ""), (7, "   "), (8, None), (9, "Soccer\tPLAY")],
        "query_id bigint, query_text string",
    )
    got = sorted((r["query_id"], r["doc"]) for r in sr.match_all_terms(sr.query_terms(queries), postings).collect())
    assert got == [(1, "a.txt"), (1, "c.txt"), (2, "a.txt"), (2, "b.txt"), (2, "c.txt"), (9, "a.txt"), (9, "c.txt")]
    cleaned_q = sr.match_all_terms(sr.cleaned_query_terms(queries), postings)
    assert sorted(r["doc"] for r in cleaned_q.where("query_id = 5").collect()) == ["a.txt", "c.txt"]
    one = sr.search_one(postings, sr.literal_terms(spark, "  SOCCER play soccer "))
    assert sorted(r["doc"] for r in one.collect()) == ["a.txt", "c.txt"]
    assert sr.search_one(postings, sr.literal_terms(spark, "   ")).count() == 0
    formatted = {r["query_id"]: r["matches"] for r in sr.format_matches(queries, sr.match_all_terms(sr.query_terms(queries), postings)).collect()}
    assert formatted[1] == "a.txt, c.txt" and formatted[3] == "" and formatted[8] == ""


def test_search_equals_brute_force(spark):
    cleaned = ix.clean_files(files(spark))
    postings = ix.file_words(cleaned).select("word", "doc")
    docs = {}
    for r in cleaned.collect():
        docs.setdefault(r["doc"], set()).update(w for w in r["cleaned"].split(" ") if w)
    texts = ["play", "play soccer", "ball", "soccer caf", "lets day ball", "x"]
    queries = spark.createDataFrame(list(enumerate(texts)), "query_id bigint, query_text string")
    got = sorted((r[0], r[1]) for r in sr.match_all_terms(sr.query_terms(queries), postings).collect())
    want = sorted((i, d) for i, t in enumerate(texts) for d, ws in docs.items() if set(t.split()) <= ws)
    assert got == want


def test_latest_version_wins(spark):
    rows = [
        ("g/1.txt", "old words", 1), ("g/1.txt", "new words", 3), ("g/1.txt", "new words", 3),
        ("h/1.txt", "other", 2), ("g/2.txt", None, 1),
    ]
    df = spark.createDataFrame(rows, "path string, content string, t long").select(
        "path", "content", F.timestamp_seconds("t").alias("landed_at"))
    got = {r["path"]: (r["doc"], r["text"]) for r in latest_files(df).collect()}
    assert got == {"g/1.txt": ("1.txt", "new words"), "h/1.txt": ("1.txt", "other"), "g/2.txt": ("2.txt", None)}


def test_refresh_equals_full_build_for_any_cutoff(spark, data_dir):
    import os
    from datetime import datetime, timezone

    from wordhoard.plans.corpus import corpus_index, refresh_index
    from wordhoard.sources.tables import read_table

    folder = os.path.join(data_dir, "odd")
    full = {(r["word"], r["count"], tuple(r["documents"])) for r in corpus_index(spark, folder).collect()}
    newsfiles = read_table(spark, folder, "newsfiles")
    for month in (2, 4, 7, 10):
        cutoff = datetime(2026, month, 1, tzinfo=timezone.utc)
        got = refresh_index(spark, newsfiles, cutoff, fresh_dir(spark, "test_refresh"))
        assert {(r["word"], r["count"], tuple(r["documents"])) for r in got.collect()} == full, cutoff


def test_only_files_that_share_a_name_are_compared(spark):
    texts = [("g/1.txt", "1.txt", "a b a"), ("h/1.txt", "1.txt", "b c"), ("g/2.txt", "2.txt", "a a"), ("g/3.txt", "3.txt", "")]
    many = [(f"g/{i}", f"{i}", " ".join(f"{chr(97 + i % 26)}{'x' * j}" for j in range(200))) for i in range(500)]
    files = spark.createDataFrame(texts + many, "path string, doc string, cleaned string")
    pairs = ix.distinct_postings(files)
    assert sorted(tuple(r) for r in pairs.where("doc like '%.txt'").collect()) == [("a", "1.txt"), ("a", "2.txt"), ("b", "1.txt"), ("c", "1.txt")]
    assert pairs.count() == 4 + 500 * 200
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Aggregate") == 1


def test_shared_names_are_found_without_sorting_texts(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(ix, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or df)
    pairs = [("x/a.txt", "a.txt", "cat dog"), ("y/a.txt", "a.txt", "dog"), ("x/b.txt", "b.txt", "dog"), ("x/c.txt", "c.txt", "")]
    found = ix.distinct_postings(spark.createDataFrame(pairs, "path string, doc string, cleaned string"))
    assert sorted((r["word"], r["doc"]) for r in found.collect()) == [("cat", "a.txt"), ("dog", "a.txt"), ("dog", "b.txt")]
    assert len(plans) == 1 and "ShuffledHashJoin" in plans[0]
