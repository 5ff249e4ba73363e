"""Line-level word operators used for counting and membership tests.

These keep case: 'Play' and 'play' are different words here. Words come from the
lines of the corpus text files after keeping only ASCII letters and spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.functions.text import clean_line, line_key, split_words
from wordhoard.operators.ordering import with_global_rank


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, cleaned`` for every line, empty results kept."""
    return lines.select("path", "line_no", clean_line("line").alias("cleaned"))


def line_words(cleaned: DataFrame, keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Every non-empty word of each cleaned line, numbered from 0 within the line:
    ``*keys, word_no, word``."""
    return cleaned.select(
        *keys, F.posexplode(split_words("cleaned", " +")).alias("word_no", "word")
    ).select(*keys, F.col("word_no").cast("bigint").alias("word_no"), "word")


def prose_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Words of arbitrary text lines read as prose: ``word`` (duplicates kept)."""
    return lines.select(F.explode(split_words(clean_line(value), " +")).alias("word"))


def vocabulary(words: DataFrame, word: str = "word") -> DataFrame:
    """Distinct words, compared exactly."""
    return words.select(word).where(F.col(word).isNotNull()).distinct()


def line_keys(lines: DataFrame) -> DataFrame:
    """``path, line_no, line_key`` for lines whose letters-only key is not empty."""
    return lines.select("path", "line_no", line_key("line").alias("line_key")).where(
        F.col("line_key") != ""
    )


def first_n_keys(keys: DataFrame, n: int) -> DataFrame:
    """The first n keys in (path, line_no) order: ``rank, path, line_no, line_key``.

    The keys are ranked by range partitioning, so no task holds more than its own
    range, whatever n is."""
    ranked = with_global_rank(keys, ["path", "line_no"], rank_col="rank", start=1)
    return ranked.where(F.col("rank") <= n).select("rank", "path", "line_no", "line_key")


def split_parts(
    occurrences: DataFrame,
    seed: int,
    weights: tuple[float, float] = (0.7, 0.3),
    keys: tuple[str, ...] = ("path", "line_no", "word_no"),
) -> DataFrame:
    """Adds ``part``: 'train' or 'test', chosen per occurrence with probability
    weights[0] / sum(weights) for 'train'.

    The draw is a hash of the seed and the occurrence's position, so the same seed
    gives the same split however the data are partitioned or retried. u is the
    first 32 bits of MD5 scaled to [0, 1)."""
    w_train, w_test = (float(w) for w in weights)
    if w_train < 0 or w_test < 0 or w_train + w_test <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    threshold = w_train / (w_train + w_test)
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(float(2**32))
    return occurrences.withColumn("part", F.when(u < F.lit(threshold), "train").otherwise("test"))
