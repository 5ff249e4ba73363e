"""Corpus scans over the landed-file table.

The landing table holds every delivery of every file; the corpus is the latest
version of each path. Documents are named by the base name of their path, so
several paths (crossposts, every manifest) can stand for one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.functions.text import base_name, split_lines


def latest_files(newsfiles: DataFrame) -> DataFrame:
    """One row per path: the version with the greatest ``landed_at``.

    Rows equal in path and landed_at are identical copies, so ties need no rule.
    A single hash aggregate with map-side partial aggregation: a path delivered
    many times is reduced in each map task before the shuffle, so a hot path does
    not pile up in one reducer.

    Returns ``path, doc, text, landed_at``.
    """
    return (
        newsfiles.groupBy("path")
        .agg(
            F.max_by("content", "landed_at").alias("text"),
            F.max("landed_at").alias("landed_at"),
        )
        .select("path", base_name("path").alias("doc"), "text", "landed_at")
    )


def text_lines(files: DataFrame, key: str = "path", text: str = "text") -> DataFrame:
    """Split each file into numbered lines (``key, line_no, line``), line_no from 0.

    Lines end at CRLF, CR or LF; other characters (tabs, form feeds) stay in the
    line. Null or empty text has no lines; empty lines are rows too.
    """
    return files.select(
        key, F.posexplode(split_lines(F.col(text))).alias("line_no", "line")
    ).select(key, F.col("line_no").cast("bigint").alias("line_no"), "line")


def text_file_lines(files: DataFrame) -> DataFrame:
    """Lines of the corpus text files only (paths ending in '.txt', manifests out)."""
    return text_lines(files.where(F.col("path").endswith(".txt")))
