"""Corpus and index jobs over a folder of tables.

Every job here takes a Spark session and the folder that holds the tables, reads
what it needs with fixed schemas, and returns a DataFrame. Jobs that must persist
a table write it under a fresh folder inside the session's shared checkpoint folder
and return the table read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordhoard.operators import index as ix
from wordhoard.operators.upsert import FILE_TABLE, file_table, merge_files, upsert_index
from wordhoard.sources.corpus import latest_files, text_lines
from wordhoard.sources.index_text import numbered_index_lines, write_index_text
from wordhoard.sources.tables import read_table
from wordhoard.sources.workspace import fresh_dir

INDEX_SCHEMA = "word string, count bigint, documents array<string>"


def corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every corpus path: ``path, doc, text, landed_at``."""
    return latest_files(read_table(spark, folder, "newsfiles"))


def corpus_index(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index of the latest corpus, not yet stored."""
    cleaned = ix.clean_files(corpus_files(spark, folder))
    return ix.inverted_index(ix.file_words(cleaned))


def corpus_postings(spark: SparkSession, folder: str) -> DataFrame:
    """``word, doc`` pairs of the latest corpus, repeated once per file."""
    return ix.file_words(ix.clean_files(corpus_files(spark, folder))).select("word", "doc")


def corpus_records(spark: SparkSession, folder: str) -> DataFrame:
    """The latest corpus as records for a dictionary store, common words in several."""
    return ix.index_records(corpus_postings(spark, folder))


def scan_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per path, its latest landed version: ``path, doc, text``."""
    return corpus_files(spark, folder).select("path", "doc", "text")


def corpus_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus file split into numbered lines: ``path, line_no, line``."""
    return text_lines(corpus_files(spark, folder))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus file cleaned for indexing: ``path, doc, cleaned``."""
    return ix.clean_files(corpus_files(spark, folder))


def explode_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence of every cleaned file: ``path, word_no, doc, word``."""
    return ix.explode_postings(clean_documents(spark, folder))


def distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``word, doc`` pairs behind the index."""
    return ix.distinct_postings(clean_documents(spark, folder))


def build_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index (``word, count, documents``), write it as a Parquet table
    sorted by word, and return the stored table."""
    out = fresh_dir(spark, "inverted_index")
    corpus_index(spark, folder).repartitionByRange("word").sortWithinPartitions("word").write.parquet(out)
    return spark.read.schema(INDEX_SCHEMA).parquet(out)


def top_indexed_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words in the most documents: ``rank, word, count``."""
    return ix.top_words(ix.document_frequency(clean_documents(spark, folder)), 20)


def colliding_document_names(spark: SparkSession, folder: str) -> DataFrame:
    """Base names standing for two or more paths: ``doc, n_paths, paths, n_contents``."""
    return ix.colliding_names(corpus_files(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths delivered more than once, with how many distinct contents they had."""
    return ix.redeliveries(read_table(spark, folder, "newsfiles"))


def late_landed_files(spark: SparkSession, folder: str, min_delay_hours: float = 168.0) -> DataFrame:
    """Deliveries that landed at least `min_delay_hours` (default one week) after
    the file's modification time: ``path, newsgroup, modified_at, landed_at,
    delay_hours``, copies of a delivery once. A refresh keyed by modification time
    would miss these files; the landing-time refresh does not."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("modified_at")) / F.lit(3_600_000_000.0)
    return (
        read_table(spark, folder, "newsfiles")
        .select("path", "newsgroup", "modified_at", "landed_at", delay.alias("delay_hours"))
        .where(F.col("delay_hours") >= F.lit(float(min_delay_hours)))
        .dropDuplicates(["path", "landed_at"])
    )


def export_index_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the index as text lines 'word, count, doc1, ...' in word order to a
    new folder, which then holds exactly this export, and return the lines with
    their numbers: ``line_no, value``."""
    run = fresh_dir(spark, "index_text")
    index_path = f"{run}/index"
    corpus_index(spark, folder).write.parquet(index_path)
    index = spark.read.schema(INDEX_SCHEMA).parquet(index_path)
    write_index_text(index, f"{run}/text")
    return numbered_index_lines(index)


DEFAULT_CUTOFF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def refresh_index(
    spark: SparkSession, newsfiles: DataFrame, cutoff: datetime, run: str
) -> DataFrame:
    """Build and store the index of files landed by `cutoff`, then upsert the
    files landed after it, keyed by path, and store the merged index."""
    at = F.lit(cutoff)
    base = file_table(latest_files(newsfiles.where(F.col("landed_at") <= at)))
    base.write.parquet(f"{run}/files_v0")
    files_v0 = spark.read.schema(FILE_TABLE).parquet(f"{run}/files_v0")
    ix.inverted_index(files_v0.select("doc", F.explode("words").alias("word"))).write.parquet(f"{run}/index_v0")
    index_v0 = spark.read.schema(INDEX_SCHEMA).parquet(f"{run}/index_v0")

    incoming = file_table(latest_files(newsfiles.where(F.col("landed_at") > at)))
    incoming.write.parquet(f"{run}/incoming")
    incoming = spark.read.schema(FILE_TABLE).parquet(f"{run}/incoming")
    merge_files(files_v0, incoming).write.parquet(f"{run}/files_v1")
    files_v1 = spark.read.schema(FILE_TABLE).parquet(f"{run}/files_v1")
    upsert_index(index_v0, files_v0, files_v1, incoming).write.parquet(f"{run}/index_v1")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{run}/index_v1")


def refresh_index_changed_files(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Index the files landed by the cut-off, then upsert later files into it."""
    run = fresh_dir(spark, "refresh_index")
    return refresh_index(spark, read_table(spark, folder, "newsfiles"), cutoff, run)
