"""Every stage of the corpus pipeline on its own, with null, empty and repeated texts, and
on a table without rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from wordhoard.llm import convnet

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def document(i: int, text: str | None) -> tuple:
    return i, text, "en", None if i % 3 else "web", len(text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents of invented words; those with an odd id are full of symbols and labelled bad."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdefghij", k=r.randrange(2, 9))) for _ in range(3000)]
    rows = [document(i, " ".join(r.choices(words, k=150)) + (" #### |$ &&" * 30 if i % 2 else "")) for i in range(400)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def ids(df) -> list:
    return sorted((x.doc_id for x in df.select("doc_id").collect()), key=str)


def with_odd_rows(spark, rows):
    extra = [document(1000, None), document(1001, ""), document(1002, "too short"), document(0, rows[0][1])]
    return spark.createDataFrame([*rows, *extra], DOCS)


def test_rules_drop_bad_documents_and_keep_the_others(spark, corpus):
    folder, rows = corpus
    docs = with_odd_rows(spark, rows)
    kept = corpus_pipeline.keep_by_rules(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([*range(0, 400, 2), 0], key=str)


def test_the_classifier_keeps_what_scores_high_enough(spark, corpus, monkeypatch):
    folder, rows = corpus
    docs = with_odd_rows(spark, rows)
    net = convnet.fit_quality_model(docs.where("doc_id < 400").distinct(), spark.read.parquet(f"{folder}/labels.parquet"))
    scores = [(x.doc_id, x.score) for x in convnet.score_texts(docs, net).collect()]
    middle = sorted(s for _, s in scores)[len(scores) // 2]
    monkeypatch.setattr(corpus_pipeline, "KEEP_SCORE", middle)
    kept = corpus_pipeline.keep_by_classifier(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted((i for i, s in scores if s >= middle), key=str)


def test_one_of_each_group_stays_and_repeats_go(spark, corpus):
    folder, rows = corpus
    passage = " ".join(f"passage{i}" for i in range(60))
    texts = [rows[0][1], rows[0][1], f"{rows[2][1]} {passage}", f"{passage} {rows[4][1]}", None, ""]
    docs = spark.createDataFrame([document(i, t) for i, t in enumerate(texts)], DOCS)
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns
    assert ids(single) == [0, 2, 3, 4]
    cut = {x.doc_id: x for x in corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()}
    assert "passage30" in cut[2].text and "passage" not in cut[3].text and rows[4][1] in cut[3].text
    assert cut[0].text == rows[0][1] and not (cut[1].text or "").split() and cut[3].n_chars == len(cut[3].text)


def test_packing_places_every_document(spark, corpus):
    folder, rows = corpus
    docs = spark.createDataFrame([*rows[:40], document(1000, None), document(1001, "")], DOCS)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    sizes = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).collect()
    assert {x.doc_id for x in sizes} == {*range(40), 1000, 1001} and all(x.n == x["all"] for x in sizes)


def test_stages_without_documents(spark, corpus):
    folder, _ = corpus
    none = spark.createDataFrame([], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name


def test_all_stages_one_after_another(spark, corpus):
    folder, _ = corpus
    assert {x.doc_id for x in corpus_pipeline.run(spark, folder).collect()} == set(range(0, 400, 2))
