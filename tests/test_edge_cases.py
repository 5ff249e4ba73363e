"""Small hand-made inputs at the edges: very long texts, empty probe sets, odd names."""

from __future__ import annotations

import pytest

from wordhoard.operators import annotate, tags
from wordhoard.operators.words import first_n_keys
from wordhoard.plans import bloom, dictionary

NEWSFILES = "path string, newsgroup string, content string, size_bytes bigint, modified_at timestamp, landed_at timestamp"
EXPORTS = "export_file string, line_no bigint, value string"


def test_a_very_long_hyphenated_token(spark):
    df = spark.createDataFrame([(1, "-".join("a" * 100_000) + " b")], "id int, text string")
    assert [r["begin"] for r in annotate.tokenize(df, "id").orderBy("idx").collect()] == [0, 200_000]


def test_crosstab_of_a_tag_with_a_dot(spark):
    counts = spark.createDataFrame([("NN", "B.ORG", 2), ("JJ", "O", 1)], "pos string, ner string, count bigint")
    rows = {r["pos_ner"]: r.asDict() for r in tags.crosstab(counts).collect()}
    assert rows["NN"] == {"pos_ner": "NN", "B.ORG": 2, "O": 0}
    assert rows["JJ"] == {"pos_ner": "JJ", "B.ORG": 0, "O": 1}


@pytest.mark.parametrize("n", [0, 1, 3, 4, 50])
def test_first_keys_for_any_number(spark, n):
    keys = [("b", 0, "z"), ("a", 10, "y"), ("a", 2, "x"), ("b", 1, "z")]
    df = spark.createDataFrame(keys, "path string, line_no bigint, line_key string")
    found = [tuple(r) for r in first_n_keys(df, n).orderBy("rank").collect()]
    assert found == [(i + 1, *k) for i, k in enumerate(sorted(keys)[:n])]


def test_filter_reports_without_probes(spark, tmp_path):
    spark.createDataFrame([], NEWSFILES).write.parquet(f"{tmp_path}/newsfiles.parquet")
    (row,) = bloom.bloom_holdout_eval(spark, str(tmp_path)).collect()
    assert (row["total"], row["fp_rate"], row["fn_rate"]) == (0, 0.0, 0.0)
    assert [r["total"] for r in bloom.bloom_rate_sweep(spark, str(tmp_path)).collect()] == [0] * len(bloom.SWEEP_RATES)


def test_a_document_without_words_is_known(spark, tmp_path):
    files = [("archive/d/g/1.txt", "123"), ("archive/d/g/2.txt", "play")]
    spark.createDataFrame(files, "path string, content string").selectExpr(
        "path", "'g' newsgroup", "content", "1L size_bytes", "timestamp'2026-03-01' modified_at", "timestamp'2026-03-01' landed_at"
    ).write.parquet(f"{tmp_path}/newsfiles.parquet")
    spark.createDataFrame([("e", 0, "play, 2, 1.txt, 3.txt")], EXPORTS).write.parquet(f"{tmp_path}/index_exports.parquet")
    (row,) = dictionary.index_export_consistency(spark, str(tmp_path)).collect()
    assert (row["n_documents"], row["count_matches"], row["n_unknown_documents"]) == (2, True, 1)
