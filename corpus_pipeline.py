"""From raw documents to packed training sequences.

Five stages, each over all that the one before kept: fixed and learned quality rules, a
learned quality classifier, near-duplicates, repeated passages, and packing. Every
stage's result is written as Parquet and read again, so a lost executor costs one
stage's tasks and nothing before them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordhoard.llm import convnet, packing, rules, simhash, substring
from wordhoard.llm.queries import KEEP_SCORE
from wordhoard.sources.workspace import fresh_dir


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or rejected by the learned rules."""
    learned = rules.fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    counted = rules.text_statistics(docs, name="_counts")
    return counted.where(~rules.base_failed("_counts") & rules.verdict(learned, "_counts")).select(*map(_column, docs.columns))


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects. It learns from the unfiltered
    documents, where both labels still occur."""
    raw = spark.read.parquet(f"{sf_dir}/documents.parquet")
    net = convnet.fit_quality_model(raw, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return convnet.score_texts(docs, net, score="_score").where(F.col("_score") >= KEEP_SCORE).select(*map(_column, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, k=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and count the characters anew."""
    cut = substring.remove_repeats(docs, window=13)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _column(name: str):
    return F.col(f"`{name}`")


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
