"""Plan shape: filters reach the scan, no Cartesian products, no Python
evaluation, and tables are read with only the columns a job needs."""

from __future__ import annotations

import os

import pytest

from wordhoard.plans import bloom, corpus, dictionary, tags


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_pushes_word_filter_to_scan(spark, sf001):
    text = plan(dictionary.lookup_term(spark, sf001))
    assert "PushedFilters: [In(word" in text or "PushedFilters: [IsNotNull(word), In(word" in text


def test_cutoff_filter_reaches_scan(spark, sf001):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from wordhoard.sources.tables import read_table

    df = read_table(spark, sf001, "newsfiles").where(F.col("landed_at") <= F.lit(datetime(2026, 6, 1, tzinfo=timezone.utc)))
    assert "LessThanOrEqual(landed_at" in plan(df)


@pytest.mark.parametrize(
    "job",
    [ tags.pos_ner_counts, tags.tag_ner,
     bloom.bloom_probe, dictionary.dictionary_drift, corpus.top_indexed_words],
)
def test_no_cartesian_or_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_pair_counts_read_only_tag_columns(spark, sf001):
    text = plan(tags.pos_ner_counts(spark, sf001))
    assert "ReadSchema: struct<pos_tags:array<string>,ner_tags:array<string>>" in text


def test_test_data_dir_is_given():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
