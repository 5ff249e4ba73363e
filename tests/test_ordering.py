"""Global ranks computed by range partitioning equal a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordhoard.operators.ordering import with_global_rank
from wordhoard.operators.words import first_n_keys


def test_global_rank_equals_sorted_order(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"), "id").repartition(11)
    got = [(r["rank"], r["k"]) for r in with_global_rank(df, ["k"], start=1).collect()]
    want = list(enumerate(sorted(r["k"] for r in df.collect()), 1))
    assert sorted(got) == want


def test_first_n_keys_in_path_and_line_order(spark):
    rows = [(f"p{p}", line, f"k{p}{line}") for p in (3, 1, 2) for line in (2, 0, 1)]
    keys = spark.createDataFrame(rows, "path string, line_no bigint, line_key string")
    got = [tuple(r) for r in first_n_keys(keys, 4).orderBy("rank").collect()]
    assert got == [(1, "p1", 0, "k10"), (2, "p1", 1, "k11"), (3, "p1", 2, "k12"), (4, "p2", 0, "k20")]
    assert first_n_keys(keys, 100).count() == 9
    assert first_n_keys(keys, 0).count() == 0


def test_first_n_keys_large_n_uses_ranks(spark):
    from wordhoard.operators import words

    rows = [(f"p{p:03d}", line, "k") for p in range(40) for line in range(400)]
    keys = spark.createDataFrame(rows, "path string, line_no bigint, line_key string").repartition(7)
    n = 10_005
    got = [(r["rank"], r["path"], r["line_no"]) for r in words.first_n_keys(keys, n).collect()]
    want = [(i + 1, p, line) for i, (p, line, _) in enumerate(sorted(rows)[:n])]
    assert sorted(got) == want


def test_global_rank_with_ties_is_a_permutation(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("k"), "id").repartition(5)
    ranked = with_global_rank(df, ["k"], start=1).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 3001))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["k"] for r in by_rank] == sorted(r["k"] for r in ranked)
