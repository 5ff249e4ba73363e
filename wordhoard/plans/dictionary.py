"""Dictionary store jobs: load legacy index exports, check, compact and compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordhoard.functions.text import base_name
from wordhoard.operators import search as sr
from wordhoard.operators.validate import dictionary_record_problems
from wordhoard.operators.index import distinct_postings
from wordhoard.plans.corpus import clean_documents, corpus_records
from wordhoard.sources.dictionary import (
    RECORD_SCHEMA,
    DictionaryStore,
    duplicate_words,
    lookup_records,
    union_view,
)
from wordhoard.sources.index_text import bad_lines, loaded_records, parse_index_lines
from wordhoard.sources.tables import read_table
from wordhoard.sources.workspace import fresh_dir

LOADED_SCHEMA = "export_file string, line_no bigint, word string, count int, documents array<string>"
BAD_LINE_SCHEMA = "export_file string, line_no bigint, value string, reason string"
DEFAULT_TERMS = ("play", "soccer", "the")


def load_exports(spark: SparkSession, exports: DataFrame, store: DictionaryStore, run: str) -> DataFrame:
    """Parse legacy index lines once; quarantine lines that cannot be loaded, append
    the loaded records to `store`, and return the loaded records as stored."""
    parsed = parse_index_lines(exports)
    parsed.write.parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    bad_lines(parsed).write.mode("append").parquet(f"{run}/quarantine")
    loaded_records(parsed).write.parquet(f"{run}/loaded")
    loaded = spark.read.schema(LOADED_SCHEMA).parquet(f"{run}/loaded")
    store.append(loaded)
    return loaded


def load_index_export(spark: SparkSession, folder: str) -> DataFrame:
    """``export_file, line_no, word, count, documents`` for every loadable legacy
    index line, appended to a new dictionary store; bad lines go to quarantine."""
    run = fresh_dir(spark, "load_index_export")
    store = DictionaryStore.create(spark, f"{run}/store")
    return load_exports(spark, read_table(spark, folder, "index_exports"), store, run)


def index_export_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``export_file, line_no, value, reason`` for legacy lines the loader cannot
    use, written to a quarantine table and returned from it."""
    run = fresh_dir(spark, "index_export_bad_lines")
    bad_lines(parse_index_lines(read_table(spark, folder, "index_exports"))).write.parquet(f"{run}/quarantine")
    return spark.read.schema(BAD_LINE_SCHEMA).parquet(f"{run}/quarantine")


def load_index_export_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy exports into a store holding the dictionary records, stop
    after the first export file, rerun the whole load, and return the store's
    union view. Loading only appends, so the rerun duplicates records, which the
    union view absorbs."""
    run = fresh_dir(spark, "load_rerun")
    base = read_table(spark, folder, "dictionary_records")
    store = DictionaryStore.create(spark, f"{run}/store", base=base)
    exports = read_table(spark, folder, "index_exports")
    first_file = exports.agg(F.min("export_file")).first()[0]
    if first_file is not None:
        load_exports(spark, exports.where(F.col("export_file") == first_file), store, f"{run}/attempt1")
    load_exports(spark, exports, store, f"{run}/attempt2")
    return union_view(store.records())


def search_after_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, doc``: queries answered from the dictionary records plus every
    loadable legacy export line."""
    run = fresh_dir(spark, "search_after_load")
    store = DictionaryStore.create(spark, f"{run}/store", base=read_table(spark, folder, "dictionary_records"))
    load_exports(spark, read_table(spark, folder, "index_exports"), store, run)
    terms = sr.query_terms(read_table(spark, folder, "search_queries"))
    return sr.match_all_terms_in_records(terms, store.records())


def sink_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Append the corpus index's records to a new dictionary store, sorted by word,
    and return the store's records (``word, count, documents``). Very common words have
    several records."""
    store = DictionaryStore.create(spark, f"{fresh_dir(spark, 'sink_dictionary')}/store")
    store.append(corpus_records(spark, folder))
    return store.records()


def index_export_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """For every loadable legacy index line (copies of a line count once):
    ``export_file, line_no, word, count, n_documents, count_matches,
    n_unknown_documents``. n_documents counts distinct names; count_matches says
    whether the stored count equals it; n_unknown_documents counts distinct names
    that no file of the corpus has, with or without words."""
    lines = loaded_records(parse_index_lines(read_table(spark, folder, "index_exports"))).dropDuplicates(
        ["export_file", "line_no"]
    )
    corpus_docs = read_table(spark, folder, "newsfiles").select(base_name("path").alias("doc")).distinct()
    names = lines.select("export_file", "line_no", F.explode(F.array_distinct("documents")).alias("doc"))
    unknown = (
        names.join(corpus_docs, "doc", "left_anti")
        .groupBy("export_file", "line_no")
        .agg(F.count(F.lit(1)).alias("n_unknown"))
    )
    n_docs = F.size(F.array_distinct("documents")).cast("bigint")
    return lines.join(unknown, ["export_file", "line_no"], "left").select(
        "export_file",
        "line_no",
        "word",
        "count",
        n_docs.alias("n_documents"),
        (F.col("count").cast("bigint") == n_docs).alias("count_matches"),
        F.coalesce("n_unknown", F.lit(0)).cast("bigint").alias("n_unknown_documents"),
    )


def lookup_term(spark: SparkSession, folder: str, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """``record_id, word, count, documents`` of every record of the given words."""
    records = read_table(spark, folder, "dictionary_records")
    return lookup_records(records, list(terms)).select("record_id", "word", "count", "documents")


def compact_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """``word, count, documents``: the dictionary store after its records were replaced by
    one per word, the union of all its records."""
    run = fresh_dir(spark, "compact_dictionary")
    store = DictionaryStore.create(spark, f"{run}/store", base=read_table(spark, folder, "dictionary_records"))
    store.compact()
    return store.records().withColumn("count", F.col("count").cast("bigint"))


def validate_dictionary_records(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, problem`` for stored records with problems, via a quarantine table."""
    run = fresh_dir(spark, "validate_dictionary")
    dictionary_record_problems(read_table(spark, folder, "dictionary_records")).write.parquet(f"{run}/quarantine")
    return spark.read.schema("record_id string, problem string").parquet(f"{run}/quarantine")


def duplicate_dictionary_words(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n_records`` for words held by more than one record."""
    return duplicate_words(read_table(spark, folder, "dictionary_records"))


def dictionary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """``word, doc, side``: postings only the store has ('store_only') or only the
    corpus has ('corpus_only'). The comparison takes one shuffle: both sides are tagged, unioned and
    grouped by pair."""
    store = sr.store_postings(read_table(spark, folder, "dictionary_records")).select(
        "word", "doc", F.lit(True).alias("in_store"), F.lit(False).alias("in_corpus")
    )
    corpus = distinct_postings(clean_documents(spark, folder)).select(
        "word", "doc", F.lit(False).alias("in_store"), F.lit(True).alias("in_corpus")
    )
    both = store.unionByName(corpus).groupBy("word", "doc").agg(
        F.bool_or("in_store").alias("s"), F.bool_or("in_corpus").alias("c")
    )
    return both.where(F.col("s") != F.col("c")).select(
        "word", "doc", F.when(F.col("s"), "store_only").otherwise("corpus_only").alias("side")
    )


__all__ = [
    "RECORD_SCHEMA",
    "compact_dictionary",
    "dictionary_drift",
    "duplicate_dictionary_words",
    "index_export_bad_lines",
    "load_index_export",
    "load_index_export_rerun",
    "lookup_term",
    "search_after_export_load",
    "sink_dictionary",
    "validate_dictionary_records",
]
