"""Fixed schemas of the input tables and a reader that applies them.

Reading with an explicit schema keeps jobs independent of what a file happens to
declare, lets Spark skip schema inference, and gives every job the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NEWSFILES = (
    "path string, newsgroup string, content string, size_bytes bigint, "
    "modified_at timestamp, landed_at timestamp"
)
SEARCH_QUERIES = "query_id bigint, query_text string, session_id bigint, submitted_at timestamp"
INDEX_EXPORTS = "export_file string, line_no bigint, value string"
DICTIONARY_RECORDS = (
    "record_id string, word string, count int, documents array<string>, "
    "inserted_at timestamp, batch_no bigint"
)
NLP_SAMPLES = "sample_id bigint, text string, source string, collected_at timestamp"
TAGGED_DOCS = (
    "doc_id bigint, tagger string, tokens array<string>, pos_tags array<string>, "
    "ner_tags array<string>, tagged_at timestamp"
)
LEXICON = "word string, pos string"
GAZETTEER = "phrase string, ner string"
WORD_VECTORS = "word string, vector array<float>"

SCHEMAS = {
    "newsfiles": NEWSFILES,
    "search_queries": SEARCH_QUERIES,
    "index_exports": INDEX_EXPORTS,
    "dictionary_records": DICTIONARY_RECORDS,
    "nlp_samples": NLP_SAMPLES,
    "tagged_docs": TAGGED_DOCS,
    "lexicon": LEXICON,
    "gazetteer": GAZETTEER,
    "word_vectors": WORD_VECTORS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
