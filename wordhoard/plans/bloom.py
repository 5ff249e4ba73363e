"""Word-level jobs and Bloom filter evaluations.

An evaluation reports how a filter compares with exact membership on a set of
probes: outcome counts (true/false positives and negatives), their total and the
empirical rates. The filter is sized from the exact number of distinct words.

Tables read more than once (the vocabulary, per-word split statistics) are
checkpointed to the shared checkpoint folder: one action sizes the filter from
them, later ones build and probe it without recomputing their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordhoard.operators import words as wd
from wordhoard.operators.bloom import BloomFilter, classify, filter_family_flags, outcome_report, size_columns, size_table
from wordhoard.operators.search import query_terms
from wordhoard.plans.corpus import corpus_files, corpus_index
from wordhoard.sources.corpus import text_file_lines
from wordhoard.sources.index_text import read_text_lines, write_index_text
from wordhoard.sources.tables import read_table
from wordhoard.sources.workspace import checkpointed, fresh_dir

HOLDOUT_RATE = 0.001
EXTERNAL_RATE = 0.005
SWEEP_RATES = (0.1, 0.05, 0.01, 0.005, 0.001)
DEFAULT_SEED = 42
PROBE_NEWSGROUP = "comp.lang.quill"


# ---- word tables -------------------------------------------------------------


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line_no, cleaned`` for every line of the corpus text files."""
    return wd.cleaned_lines(text_file_lines(corpus_files(spark, folder)))


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line_no, word_no, word`` for every word of the cleaned lines."""
    return wd.line_words(clean_lines(spark, folder))


def line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line_no, line_key`` for lines with a non-empty letters-only key."""
    return wd.line_keys(text_file_lines(corpus_files(spark, folder)))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct case-sensitive words of the corpus text files."""
    return wd.vocabulary(explode_words(spark, folder))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``n``: the exact number of distinct words."""
    return vocabulary(spark, folder).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def train_test_split(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every word occurrence with ``part`` 'train' (70%) or 'test' (30%)."""
    return wd.split_parts(explode_words(spark, folder), seed).select(
        "path", "line_no", "word_no", "word", "part"
    )


def first_n_keys(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first n probe keys of the probe newsgroup in path and line order."""
    return wd.first_n_keys(_probe_keys(spark, folder), n)


def _probe_keys(spark: SparkSession, folder: str) -> DataFrame:
    files = corpus_files(spark, folder)
    under = files.where(F.col("path").contains(f"/{PROBE_NEWSGROUP}/"))
    return wd.line_keys(text_file_lines(under))


# ---- sizing, building, probing -------------------------------------------------


def _sized(words: DataFrame, p: float) -> tuple[int, int, int]:
    """(n, num_bits, num_hashes) for the distinct values of column ``word``."""
    n = words.agg(F.count(F.lit(1)).alias("n"))
    bits, hashes = size_columns(F.col("n"), p)
    row = n.select("n", bits.alias("b"), hashes.alias("k")).first()
    return int(row["n"]), int(row["b"]), int(row["k"])


def bloom_size(spark: SparkSession, folder: str, rates: tuple[float, ...] = (HOLDOUT_RATE, EXTERNAL_RATE)) -> DataFrame:
    """``p, n, num_bits, num_hashes`` for the corpus vocabulary at each rate."""
    return size_table(vocabulary_size(spark, folder), list(rates))


def bloom_build(spark: SparkSession, folder: str, p: float = HOLDOUT_RATE) -> DataFrame:
    """The bit table of a filter over the corpus vocabulary: ``slot, bits`` plus
    the filter's ``num_bits`` and ``num_hashes``."""
    vocab = checkpointed(vocabulary(spark, folder))
    _, m, k = _sized(vocab, p)
    bf = BloomFilter.build(vocab, "word", m, k)
    return bf.bits.select("slot", "bits", F.lit(m).alias("num_bits"), F.lit(k).alias("num_hashes"))


def bloom_merge(spark: SparkSession, folder: str, p: float = HOLDOUT_RATE, parts: int = 4) -> DataFrame:
    """Filters built separately on `parts` hash-disjoint parts of the vocabulary,
    merged into one; equal to the filter built on the whole vocabulary."""
    vocab = checkpointed(vocabulary(spark, folder))
    _, m, k = _sized(vocab, p)
    part = F.pmod(F.xxhash64("word"), F.lit(parts))
    merged = None
    for i in range(parts):
        bf = BloomFilter.build(vocab.where(part == i), "word", m, k)
        merged = bf if merged is None else merged.merge(bf)
    return merged.bits.select("slot", "bits", F.lit(m).alias("num_bits"), F.lit(k).alias("num_hashes"))


def bloom_probe(spark: SparkSession, folder: str, p: float = HOLDOUT_RATE) -> DataFrame:
    """``query_id, term, in_filter``: logged query terms probed against a filter
    over the dictionary store's distinct words."""
    members = checkpointed(
        read_table(spark, folder, "dictionary_records").where(F.col("word").isNotNull()).select("word").distinct()
    )
    _, m, k = _sized(members, p)
    bf = BloomFilter.build(members, "word", m, k)
    terms = query_terms(read_table(spark, folder, "search_queries"))
    flags = bf.might_contain(terms, "term")
    return terms.join(flags, "term").select("query_id", "term", "in_filter")


# ---- evaluations ----------------------------------------------------------------


def _word_stats(occurrences: DataFrame, seed: int) -> DataFrame:
    """Per distinct word: occurrences in each part (one pass for vocabulary,
    members, probes and truth)."""
    split = wd.split_parts(occurrences, seed)
    return split.groupBy("word").agg(
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"),
    )


def _holdout_filter(stats: DataFrame, n_vocabulary: int, p: float) -> tuple[DataFrame, int, int]:
    """Held-out probes flagged by a filter on the training words, with m and k."""
    bits, hashes = size_columns(F.lit(n_vocabulary), p)
    sized = stats.sparkSession.range(1).select(bits.alias("b"), hashes.alias("k")).first()
    m, k = int(sized["b"]), int(sized["k"])
    bf = BloomFilter.build(stats.where(F.col("n_train") > 0), "word", m, k)
    probes = stats.where(F.col("n_test") > 0).select("word", (F.col("n_train") > 0).alias("present"))
    return probes.join(bf.might_contain(probes, "word"), "word"), m, k


def _holdout(spark: SparkSession, folder: str, rates: tuple[float, ...], seed: int) -> DataFrame:
    """Holdout reports for several rates over one split: the filters for all rates
    are built by one aggregate and probed by one join."""
    stats = checkpointed(_word_stats(explode_words(spark, folder), seed))
    summary = stats.agg(
        F.count(F.lit(1)).alias("n_vocabulary"),
        F.coalesce(F.sum("n_train"), F.lit(0)).alias("train"),
        F.coalesce(F.sum("n_test"), F.lit(0)).alias("test"),
    )
    sized = summary.select(
        "n_vocabulary", "train", "test",
        *[c.alias(f"{name}{i}") for i, p in enumerate(rates) for name, c in zip(("m", "k"), size_columns(F.col("n_vocabulary"), p))],
    ).first()
    sizes = [(int(sized[f"m{i}"]), int(sized[f"k{i}"])) for i in range(len(rates))]
    members = stats.where(F.col("n_train") > 0).select("word")
    probes = stats.where(F.col("n_test") > 0).select("word", (F.col("n_train") > 0).alias("present"))
    flags = filter_family_flags(members, probes, "word", sizes)
    flagged = probes.join(flags, "word")
    params = spark.createDataFrame(
        [(i, float(p), m, k) for i, (p, (m, k)) in enumerate(zip(rates, sizes))],
        "f int, p double, num_bits bigint, num_hashes bigint",
    )
    # without probes no rate has a group: its counts and rates are 0
    per_rate = outcome_report(flagged, by=["f"])
    return params.join(per_rate, "f", "left").fillna(0, [c for c in per_rate.columns if c != "f"]).select(
        "p",
        F.lit(int(sized["n_vocabulary"])).cast("bigint").alias("n_vocabulary"),
        "num_bits",
        "num_hashes",
        F.lit(int(sized["train"])).cast("bigint").alias("train_occurrences"),
        F.lit(int(sized["test"])).cast("bigint").alias("test_occurrences"),
        "true_positives", "false_positives", "true_negatives", "false_negatives",
        "total", "fp_rate", "fn_rate", "fp_rate_negatives",
    )


def classify_outcomes(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, p: float = HOLDOUT_RATE) -> DataFrame:
    """``word, in_filter, present, outcome`` for every distinct held-out word of the
    holdout evaluation: truePositives, falsePositives, trueNegatives or
    falseNegatives."""
    stats = checkpointed(_word_stats(explode_words(spark, folder), seed))
    flagged, _, _ = _holdout_filter(stats, stats.count(), p)
    return classify(flagged).select("word", "in_filter", "present", "outcome")


def bloom_holdout_eval(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Filter on a random 70% of word occurrences, probed with the distinct
    held-out words, at rate 0.001: one report row."""
    return _holdout(spark, folder, (HOLDOUT_RATE,), seed).drop("p")


def bloom_rate_sweep(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The holdout evaluation at several rates over one split: one row per rate."""
    return _holdout(spark, folder, SWEEP_RATES, seed)


def _external(spark: SparkSession, member_lines: DataFrame, folder: str, p: float) -> DataFrame:
    members = checkpointed(wd.vocabulary(wd.prose_words(member_lines)))
    n, m, k = _sized(members, p)
    bf = BloomFilter.build(members, "word", m, k)
    probes = wd.first_n_keys(_probe_keys(spark, folder), n)
    truth = members.select(F.col("word").alias("line_key"), F.lit(True).alias("hit"))
    probes = probes.join(truth, "line_key", "left").select(
        "rank", "line_key", F.coalesce("hit", F.lit(False)).alias("present")
    )
    flagged = probes.join(bf.might_contain(probes, "line_key"), "line_key")
    report = outcome_report(flagged)
    return report.select(
        F.lit(n).cast("bigint").alias("n_vocabulary"),
        F.lit(m).cast("bigint").alias("num_bits"),
        F.lit(k).cast("bigint").alias("num_hashes"),
        *report.columns,
    )


def bloom_external_eval(spark: SparkSession, folder: str, p: float = EXTERNAL_RATE) -> DataFrame:
    """Filter over the words of the legacy index files read as prose, probed with
    the first n line keys of the probe newsgroup (n = the member count)."""
    exports = read_table(spark, folder, "index_exports").select("value")
    return _external(spark, exports, folder, p)


def bloom_external_eval_own_index(spark: SparkSession, folder: str, p: float = EXTERNAL_RATE) -> DataFrame:
    """As the external evaluation, with the corpus's own index text file as the
    member source: the export is written first and read back as prose."""
    run = fresh_dir(spark, "own_index_text")
    write_index_text(corpus_index(spark, folder), f"{run}/text")
    return _external(spark, read_text_lines(spark, f"{run}/text"), folder, p)


__all__ = [
    "bloom_build",
    "bloom_external_eval",
    "bloom_external_eval_own_index",
    "bloom_holdout_eval",
    "bloom_merge",
    "bloom_probe",
    "bloom_rate_sweep",
    "bloom_size",
    "classify_outcomes",
    "clean_lines",
    "explode_words",
    "first_n_keys",
    "line_keys",
    "train_test_split",
    "vocabulary",
    "vocabulary_size",
]
