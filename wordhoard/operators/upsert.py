"""Upserting file versions into an inverted index.

The index alone cannot drop one file's contribution, because a document name may
stand for several paths. So alongside the index a *file table* is kept, one row per
path with its latest version's distinct words: ``path, landed_at, doc, words``.

An upsert merges incoming versions into the file table (newest landed_at wins per
path) and compares, for the document names of the changed paths only, the words they
had with those they have now. The stored lists take on just these differences; a word
left without documents disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.functions.text import clean_document, split_words

FILE_TABLE = "path string, landed_at timestamp, doc string, words array<string>"


def file_table(files: DataFrame) -> DataFrame:
    """File-table rows from latest-version files (``path, doc, text, landed_at``)."""
    return files.select(
        "path",
        "landed_at",
        "doc",
        F.array_distinct(split_words(clean_document("text"))).alias("words"),
    )


def merge_files(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The file table after incoming versions: per path, the newest landed_at wins.
    Equal landed_at means an identical copy, so ties need no rule.

    Only the changed paths are grouped: rows of untouched paths pass through an
    anti-join with the changed path list (small per batch, broadcast when Spark
    measures it small), so the bulk of the table is never shuffled."""
    changed = incoming.select("path").distinct()
    untouched = current.join(changed, "path", "left_anti")
    contenders = current.join(changed, "path", "left_semi").unionByName(incoming)
    winners = (
        contenders.groupBy("path")
        .agg(F.max_by(F.struct("landed_at", "doc", "words"), "landed_at").alias("v"))
        .select("path", "v.landed_at", "v.doc", "v.words")
    )
    return untouched.unionByName(winners)


def posting_changes(current: DataFrame, merged: DataFrame, incoming: DataFrame) -> DataFrame:
    """``word, added, removed``: the document names that each word gains and loses.

    Only the words of files that share a name with a changed path are compared: a
    name keeps a word while any of its files has it."""
    names = incoming.select("doc").distinct()

    def pairs(files: DataFrame, now: bool) -> DataFrame:
        named = files.join(names, "doc", "left_semi")
        return named.select("doc", F.explode("words").alias("word"), F.lit(now).alias("now"))

    sides = pairs(current, False).unionByName(pairs(merged, True))
    moved = sides.groupBy("word", "doc").agg(F.bool_or("now").alias("has"), F.bool_and("now").alias("new"))
    return (
        moved.where(F.col("has") == F.col("new"))
        .groupBy("word")
        .agg(
            F.collect_list(F.when(F.col("new"), F.col("doc"))).alias("added"),
            F.collect_list(F.when(~F.col("has"), F.col("doc"))).alias("removed"),
        )
    )


def upsert_index(index: DataFrame, current: DataFrame, merged: DataFrame, incoming: DataFrame) -> DataFrame:
    """The index after the upsert: each word's stored list without the names it lost
    and with those it gained. Words without changes keep their row as it is."""
    changes = posting_changes(current, merged, incoming)
    stored = F.coalesce("documents", F.array().cast("array<string>"))
    updated = F.sort_array(F.array_union(F.array_except(stored, "removed"), "added"))
    return (
        index.select("word", "documents")
        .join(changes, "word", "full_outer")
        .select("word", F.when(F.col("added").isNull(), F.col("documents")).otherwise(updated).alias("documents"))
        .where(F.size("documents") > 0)
        .select("word", F.size("documents").cast("bigint").alias("count"), "documents")
    )
