"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most `rows` labelled documents that are not held out,
    whatever the length of their texts. The choice is by a hash of the id, so a rerun makes
    the same one; the ids, whose number is bounded, are broadcast."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()
    )
    chosen = known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id")


def collect_texts(texts: DataFrame, total: int) -> list[tuple[str, int]]:
    """Texts and labels of as many `labelled_texts` as have `total` bytes together, in the
    order of the ids' hashes. Long texts count by their length, like all others; one that
    no longer fits is passed over."""
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size")).collect()
    order = {r["doc_id"]: r["size"] for r in sizes}
    fits, left = [], total
    for key in sorted(order, key=lambda k: zlib.crc32(str(k).encode())):
        if order[key] <= left:
            fits.append(key)
            left -= order[key]
    found = texts.where(F.col("doc_id").isin(fits)).collect() if fits else []
    place = {key: i for i, key in enumerate(fits)}
    return [(r["text"], r["label"]) for r in sorted(found, key=lambda r: (place[r["doc_id"]], r["text"]))]
