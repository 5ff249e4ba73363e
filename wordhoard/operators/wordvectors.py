"""Vectors for words that a table of word vectors lacks, learned from the company they keep.

A word's associates are the words found near it more often than chance (positive pointwise
mutual information). The weighted mean of their vectors says what the word is about, but
means crowd together in the middle of the space. A linear map, fitted on words whose
vectors are known, takes means to where such words lie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.sources.workspace import checkpointed


def near_words(cleaned: DataFrame, reach: int = 4) -> DataFrame:
    """``word, near, n``: how often two words of the cleaned files (column ``cleaned``)
    stand at most `reach` words apart, in either order."""
    words = cleaned.where(F.col("cleaned") != "").select(F.split("cleaned", " ").alias("words"))
    rest = F.size("words")

    def apart(d: int):
        count = F.greatest(rest - d, F.lit(0))
        return F.arrays_zip(F.slice("words", 1, count).alias("word"), F.slice("words", d + 1, count).alias("near"))

    pairs = words.select(F.inline(F.flatten(F.array(*map(apart, range(1, reach + 1))))))
    counts = pairs.groupBy("word", "near").agg(F.count(F.lit(1)).alias("n"))
    return counts.unionByName(counts.select(F.col("near").alias("word"), F.col("word").alias("near"), "n")).groupBy("word", "near").agg(
        F.sum("n").alias("n")
    )


def associate_means(pairs: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """``word, mean``: for every word of `pairs`, the mean vector of its associates among
    ``word, vector``, weighted by how closely they go together; null without any."""
    totals = checkpointed(pairs.groupBy("word").agg(F.sum("n").alias("total")))
    every = totals.agg(F.sum("total")).first()[0] or 0
    known = vectors.join(totals, "word").select(F.col("word").alias("near"), "vector", F.col("total").alias("near_total"))
    # Rows of one word lie together before the vectors join them, so most sums are complete
    # before the last shuffle; the vectors themselves are never shuffled by word.
    own = pairs.join(totals, "word").repartition("word").sortWithinPartitions("word")
    weight = F.log(F.col("n") * F.lit(float(every)) / (F.col("total") * F.col("near_total")))
    tied = own.join(known, "near").select("word", weight.alias("weight"), "vector").where("weight > 0")
    columns = [f"c{i}" for i in range(size)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, weights = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
                vectors = batch.column(2).flatten().to_numpy().reshape(-1, size) * weights[:, None]
                order = np.argsort(words.indices.to_numpy(), kind="stable")
                first = np.searchsorted(words.indices.to_numpy()[order], np.arange(len(words.dictionary)))
                sums = np.add.reduceat(np.c_[weights, vectors][order], first)
                yield pa.RecordBatch.from_arrays([words.dictionary, *(pa.array(c) for c in np.ascontiguousarray(sums.T))], ["word", "weight", *columns])

    parts = tied.mapInArrow(add, ", ".join(["word string, weight double", *(f"{c} double" for c in columns)]))
    sums = parts.groupBy("word").agg(F.sum("weight").alias("weight"), *[F.sum(c).alias(c) for c in columns])
    means = sums.select("word", F.array(*[F.col(c) / F.col("weight") for c in columns]).alias("mean"))
    return totals.select("word").join(means, "word", "left")


def fitted_map(means: DataFrame, vectors: DataFrame, size: int, most: int = 20_000) -> np.ndarray:
    """The linear map, with a constant, that takes the means of known words nearest to their
    vectors, by ridge regression on at most `most` words chosen by hash."""
    both = means.where("mean is not null").join(vectors, "word").orderBy(F.xxhash64("word"), "word").limit(most).select("mean", "vector").collect()
    found = np.zeros((size + 1, size))
    if both:
        x = np.c_[np.array([r["mean"] for r in both]), np.ones(len(both))]
        y = np.array([r["vector"] for r in both], float)
        spread = max(float(x[:, :-1].var(axis=0).mean()), 1e-9)
        ridge = np.diag([spread * size] * size + [1e-9])
        found = np.linalg.solve(x.T @ x + ridge, x.T @ y)
    return found


def vectors_for_unknown(cleaned: DataFrame, vectors: DataFrame, size: int = 100, reach: int = 4) -> DataFrame:
    """``word, vector`` for every word of the cleaned files that has no vector among
    ``word, vector``. A word without associates gets the vector of a word about nothing
    in particular. Vectors that are null, of another size or hold nulls are not used."""
    usable = vectors.where((F.size("vector") == size) & ~F.exists("vector", lambda x: x.isNull())).select("word", "vector")
    usable = checkpointed(usable.groupBy("word").agg(F.min("vector").alias("vector")))
    means = checkpointed(associate_means(checkpointed(near_words(cleaned, reach)), usable, size))
    linear = fitted_map(means, usable, size)
    every = cleaned.where(F.col("cleaned") != "").select(F.explode(F.array_distinct(F.split("cleaned", " "))).alias("word")).distinct()
    unknown = every.join(usable.select("word"), "word", "left_anti").join(means, "word", "left")
    middle = usable.agg(*[F.avg(F.get("vector", F.lit(i))) for i in range(size)]).first()
    middle = np.array([x or 0.0 for x in middle], np.float32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            x = np.array([r or [0.0] * size for r in rows]).reshape(-1, size)
            found = (np.c_[x, np.ones(len(x))] @ linear).astype(np.float32)
            found[[r is None for r in rows]] = middle
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float32()))], ["word", "vector"])

    return unknown.select("word", "mean").mapInArrow(place, "word string, vector array<float>")
