"""Inverted index operators.

The index maps each cleaned word to the sorted distinct names of the documents that
contain it; its ``count`` is that number (document frequency, not term frequency).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.functions.text import clean_document
from wordhoard.sources.workspace import checkpointed


def clean_files(files: DataFrame) -> DataFrame:
    """``path, doc, cleaned`` for every corpus file; null text cleans to ''."""
    return files.select("path", "doc", clean_document("text").alias("cleaned"))


def explode_postings(cleaned: DataFrame) -> DataFrame:
    """Every word occurrence of every cleaned file: ``path, word_no, doc, word``.

    The cleaned text has single spaces and no edge spaces, so splitting at ' ' gives
    empty pieces only for the empty text, which is skipped.
    """
    return (
        cleaned.where(F.col("cleaned") != "")
        .select("path", "doc", F.posexplode(F.split("cleaned", " ")).alias("word_no", "word"))
        .select("path", F.col("word_no").cast("bigint").alias("word_no"), "doc", "word")
    )


def file_words(cleaned: DataFrame) -> DataFrame:
    """Each file's distinct words: ``path, doc, word`` (deduplicated inside the row,
    so no shuffle is needed for it)."""
    return cleaned.where(F.col("cleaned") != "").select(
        "path", "doc", F.explode(F.array_distinct(F.split("cleaned", " "))).alias("word")
    )


def distinct_postings(cleaned: DataFrame) -> DataFrame:
    """Distinct ``word, doc`` pairs of the cleaned corpus.

    A file whose name no other file has gives each of its pairs once. So only the words of
    files that share a name are brought together, which takes much memory per word."""
    shared = cleaned.groupBy("doc").agg(F.count(F.lit(1)).alias("files")).where("files > 1").select("doc", F.lit(True).alias("shared"))
    # The names are few and small next to the texts, so only they are held in memory.
    files = checkpointed(cleaned.join(shared.hint("shuffle_hash"), "doc", "left"))
    alone = file_words(files.where("shared is null")).select("word", "doc")
    return alone.unionByName(file_words(files.where("shared")).select("word", "doc").distinct())


def inverted_index(postings: DataFrame, word: str = "word", doc: str = "doc") -> DataFrame:
    """``word, count, documents`` from postings that may repeat.

    One shuffle by word; ``collect_set`` merges repeated pairs map-side, so the
    postings need no separate ``distinct``. Names sort by code point.
    """
    return (
        postings.where(F.col(doc).isNotNull())
        .groupBy(F.col(word).alias("word"))
        .agg(F.sort_array(F.collect_set(doc)).alias("documents"))
        .select("word", F.size("documents").cast("bigint").alias("count"), "documents")
    )


def index_records(postings: DataFrame, longest: int = 100_000) -> DataFrame:
    """Index records for a store: ``word, count, documents``, count being the length of
    the record's list.

    A word with more than `longest` postings gets several records, each with the documents
    of one hash range, about `longest` or fewer. So no record and no task holds all
    documents of a very common word; the union that a store's readers take is the full
    list. The words are counted first, on the map side for the most part. Only the common
    ones are broadcast: at most one for every `longest` postings."""
    postings = postings.select("word", "doc").where(F.col("doc").isNotNull())
    counted = postings.groupBy("word").agg(F.ceil(F.count(F.lit(1)) / longest).alias("parts")).where("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("doc"), F.col("parts")), F.lit(0))
    return (
        postings.join(F.broadcast(counted), "word", "left")
        .groupBy("word", part.alias("part"))
        .agg(F.sort_array(F.collect_set("doc")).alias("documents"))
        .select("word", F.size("documents").cast("bigint").alias("count"), "documents")
    )


def index_postings(index: DataFrame) -> DataFrame:
    """The ``word, doc`` pairs of an index table."""
    return index.select("word", F.explode("documents").alias("doc"))


def document_frequency(cleaned: DataFrame) -> DataFrame:
    """``word, count``: the number of distinct documents per word of the cleaned corpus,
    without building the document lists."""
    return distinct_postings(cleaned).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(frequencies: DataFrame, k: int = 20) -> DataFrame:
    """The k words in the most documents, ties by word: ``rank, word, count``,
    from any frame with ``word, count`` (an index or `document_frequency`).

    ``orderBy().limit()`` plans as a top-k (each task keeps k rows), and the rank
    is numbered over those k rows only.
    """
    top = frequencies.select("word", "count").orderBy(F.desc("count"), F.asc("word")).limit(k)
    return _number(top, [F.desc("count"), F.asc("word")]).select("rank", "word", "count")


def _number(df: DataFrame, order: list) -> DataFrame:
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def colliding_names(latest: DataFrame) -> DataFrame:
    """Base names shared by two or more distinct paths: ``doc, n_paths, paths,
    n_contents`` where n_contents counts distinct non-null latest contents.

    Every path of the landing table has a latest version, so the latest table has
    exactly the same set of paths. Contents are compared through their SHA-256,
    which keeps the large texts out of the distinct-count shuffle.
    """
    return (
        latest.select("doc", "path", F.sha2(F.col("text"), 256).alias("digest"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set("path")).alias("paths"),
            F.count_distinct("digest").alias("n_contents"),
        )
        .select(
            "doc",
            F.size("paths").cast("bigint").alias("n_paths"),
            "paths",
            F.col("n_contents").cast("bigint"),
        )
        .where(F.col("n_paths") >= 2)
    )


def redeliveries(newsfiles: DataFrame) -> DataFrame:
    """Paths landed at two or more distinct times: ``path, n_deliveries,
    n_contents, first_landed_at, last_landed_at``. n_contents counts distinct
    non-null contents (compared by SHA-256); more than one means the file was
    edited, which an index refresh must replace."""
    return (
        newsfiles.select("path", "landed_at", F.sha2(F.col("content"), 256).alias("digest"))
        .groupBy("path")
        .agg(
            F.count_distinct("landed_at").alias("n_deliveries"),
            F.count_distinct("digest").alias("n_contents"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("n_deliveries") >= 2)
        .select(
            "path",
            F.col("n_deliveries").cast("bigint"),
            F.col("n_contents").cast("bigint"),
            "first_landed_at",
            "last_landed_at",
        )
    )
