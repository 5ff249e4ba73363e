"""Corpus-preparation jobs over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordhoard.llm import convnet, packing, phrases, rules, sharding, simhash, substring, subwords, tokencounts, urls, vectors, warc
from wordhoard.llm.labelled import held_out
from wordhoard.sources.workspace import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), k=3, distance=2)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return substring.remove_repeats(_table(spark, folder, "documents"), window=13, digest=True)


KEEP_SCORE = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, read from its bytes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    net = convnet.fit_quality_model(docs, _table(spark, folder, "labels"))
    scored = convnet.score_texts(docs.select("doc_id", "text"), net)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and what the quality rules say of it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    learned = rules.fit_rules(docs, _table(spark, folder, "labels"))
    counted = rules.text_statistics(docs)
    failed = rules.base_failed()
    return counted.select(
        "doc_id", *[f"counts.{c}" for c in rules.COUNTS[:5]], failed.alias("base_failed"), (~failed & rules.verdict(learned)).alias("kept")
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences. `tokenizers`
    is the folder with the tokenizer files, by default the one TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), path).drop("ids")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), 40)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from newly written WARC archives."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    page = "[0-9-]+"
    return warc.read_archives(spark, path).select(
        F.regexp_extract("id", page, 0).try_cast("bigint").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", page, 0).try_cast("bigint").alias("refers_to"),
    )


URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Words in the hosts of gambling, advertising, adult and spam sites.
UNWANTED_TERMS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam"]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, and the rule that says so, if any."""
    pages = _table(spark, folder, "pages")
    return urls.judge_urls(pages, URL_RULES, urls.label_by_terms(pages, UNWANTED_TERMS))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector among those with a cosine of 0.9 or more."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.9)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether they decode to
    its text. `tokenizers` is as for the packed sequences."""
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return subwords.encoding_digest(docs, model).select("doc_id", "encoded.*")


TOKEN_LIMIT = 1024


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context
    window of 1,024. `tokenizers` is as for the packed sequences."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    docs = _table(spark, folder, "documents").select("doc_id", "text", size.alias("n_bytes"))
    counted = tokencounts.count_tokens(docs, path).select("doc_id", "n_bytes", tokencounts.tokens_in().alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words keep together best."""
    return phrases.collocations(_table(spark, folder, "documents"), least=100, top=2000)
