"""Filter sizing, building, merging and probing, the outcome report and the split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wordhoard.operators.bloom import BloomFilter, outcome_report, size_columns, size_table
from wordhoard.operators.words import split_parts


def sized(spark, n, p):
    bits, hashes = size_columns(F.lit(n), p)
    row = spark.range(1).select(bits.alias("b"), hashes.alias("k")).first()
    return row["b"], row["k"]


def test_sizing_examples(spark):
    assert sized(spark, 1000, 0.001) == (14378, 10)
    assert sized(spark, 1000, 0.005) == (11028, 8)
    assert sized(spark, 0, 0.5) == sized(spark, 1, 0.5)
    big = sized(spark, 10**12, 0.001)[0]
    assert big == math.ceil(-(10**12) * math.log(0.001) / math.log(2) ** 2) and big > 2**31
    for bad in (0.0, 1.0, -0.1, 2.0):
        with pytest.raises(ValueError):
            size_columns(F.lit(10), bad)


def test_size_table(spark):
    counts = spark.createDataFrame([(1000,)], "n bigint")
    rows = sorted(tuple(r) for r in size_table(counts, [0.001, 0.005]).collect())
    assert rows == [(0.001, 1000, 14378, 10), (0.005, 1000, 11028, 8)]


def keys(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_no_false_negatives_and_rate(spark):
    members = [f"m{i}" for i in range(3000)]
    others = [f"o{i}" for i in range(3000)]
    m, k = sized(spark, len(members), 0.01)
    bf = BloomFilter.build(keys(spark, members), "word", m, k)
    flags = {r["word"]: r["in_filter"] for r in bf.might_contain(keys(spark, members + others), "word").collect()}
    assert all(flags[w] for w in members)
    fp = sum(flags[w] for w in others)
    assert fp <= 2 * 0.01 * len(others) + 5


def test_merge_equals_build_on_union(spark):
    words = [f"w{i}" for i in range(500)]
    m, k = 5000, 4
    whole = BloomFilter.build(keys(spark, words), "word", m, k)
    left = BloomFilter.build(keys(spark, words[:200]), "word", m, k)
    right = BloomFilter.build(keys(spark, words[150:]), "word", m, k)
    merged = left.merge(right)
    assert sorted(map(tuple, merged.bits.collect())) == sorted(map(tuple, whole.bits.collect()))
    with pytest.raises(ValueError):
        left.merge(BloomFilter.build(keys(spark, words), "word", m + 1, k))


def test_outcome_report(spark):
    probes = spark.createDataFrame(
        [("a", True, True), ("b", True, False), ("c", False, False), ("c", False, False), ("d", False, True)],
        "word string, in_filter boolean, present boolean",
    )
    r = outcome_report(probes).first().asDict()
    assert (r["true_positives"], r["false_positives"], r["true_negatives"], r["false_negatives"], r["total"]) == (1, 1, 2, 1, 5)
    assert r["fp_rate"] == pytest.approx(0.2) and r["fn_rate"] == pytest.approx(0.2)
    assert r["fp_rate_negatives"] == pytest.approx(1 / 3)
    empty = outcome_report(probes.limit(0)).first().asDict()
    assert empty == {k: (0.0 if "rate" in k else 0) for k in empty}


def test_split_is_repeatable_and_partition_free(spark):
    occ = spark.range(20000).select(
        F.lit("p").alias("path"), (F.col("id") % 97).alias("line_no"), F.col("id").alias("word_no"), F.lit("w").alias("word"))
    a = {r["word_no"]: r["part"] for r in split_parts(occ, 7).collect()}
    b = {r["word_no"]: r["part"] for r in split_parts(occ.repartition(13), 7).collect()}
    c = {r["word_no"]: r["part"] for r in split_parts(occ, 8).collect()}
    assert a == b and a != c
    n = len(a)
    train = sum(1 for v in a.values() if v == "train")
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
