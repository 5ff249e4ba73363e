"""Bloom filters as bit tables, built and probed with DataFrame joins.

A filter of ``num_bits`` bits is a table ``slot bigint, bits bigint``: slot s holds
bits 32·s to 32·s+31 of the filter in the low 32 bits of ``bits``. Only slots with a
set bit have a row. Building explodes each key into its ``num_hashes`` bit
positions and ORs the masks per slot (partial aggregation merges them map-side, the
way per-partition filters are OR-ed together). Probing joins each distinct key's
positions with the bit table; the filter is never collected or broadcast by force,
so its size is limited only by storage, and Spark broadcasts it when it is small.

Positions use double hashing on MD5: with a and b the integers of hex digits 1-15
and 16-30 of ``md5(key)``, position i is ``(a mod m + i·(b mod m)) mod m`` for i in
0..k-1. The 60-bit halves keep every intermediate below 2^63 for any m < 2^57.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 32
LN2 = math.log(2.0)


def check_rate(p: float) -> float:
    p = float(p)
    if not (0.0 < p < 1.0):
        raise ValueError(f"false-positive rate must lie strictly between 0 and 1, got {p}")
    return p


def size_columns(n: Column, p: float) -> tuple[Column, Column]:
    """``num_bits, num_hashes`` for n keys at rate p, as 64-bit columns:
    bits = ceil(-m·ln p / (ln 2)^2) and hashes = max(1, round(bits / m · ln 2)),
    halves rounding up, with m = max(n, 1)."""
    p = check_rate(p)
    m = F.greatest(n.cast("bigint"), F.lit(1).cast("bigint"))
    num_bits = F.ceil(-m.cast("double") * F.lit(math.log(p)) / F.lit(LN2 * LN2)).cast("bigint")
    num_hashes = F.greatest(
        F.lit(1).cast("bigint"),
        F.round(num_bits.cast("double") / m.cast("double") * F.lit(LN2)).cast("bigint"),
    )
    return num_bits, num_hashes


def size_table(counts: DataFrame, rates: list[float], n_col: str = "n") -> DataFrame:
    """One row per rate: ``p, n, num_bits, num_hashes`` from a one-row count table."""
    rows = None
    for p in rates:
        bits, hashes = size_columns(F.col(n_col), p)
        one = counts.select(
            F.lit(float(p)).alias("p"),
            F.col(n_col).cast("bigint").alias("n"),
            bits.alias("num_bits"),
            hashes.alias("num_hashes"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def _slot(x: str) -> Column:
    return F.expr(f"{x} div {SLOT_BITS}")


def _mask(x: str) -> Column:
    return F.expr(f"shiftleft(1L, cast(pmod({x}, {SLOT_BITS}) as int))")


def positions(key: Column, num_bits: int, num_hashes: int) -> Column:
    """The distinct bit positions of a key, as array<bigint>."""
    h = F.md5(key)
    m = F.lit(int(num_bits)).cast("bigint")
    a = F.pmod(F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint"), m)
    b = F.pmod(F.conv(F.substring(h, 16, 15), 16, 10).cast("bigint"), m)
    seq = F.sequence(F.lit(0).cast("bigint"), F.lit(int(num_hashes) - 1).cast("bigint"))
    return F.array_distinct(F.transform(seq, lambda i: F.pmod(a + i * b, m)))


@dataclass(frozen=True)
class BloomFilter:
    bits: DataFrame
    num_bits: int
    num_hashes: int

    @classmethod
    def build(cls, keys: DataFrame, key: str, num_bits: int, num_hashes: int) -> "BloomFilter":
        """Insert every non-null value of column `key`."""
        if num_bits < 1 or num_hashes < 1:
            raise ValueError("a filter needs at least one bit and one hash")
        pos = keys.where(F.col(key).isNotNull()).select(
            F.explode(positions(F.col(key), num_bits, num_hashes)).alias("x")
        )
        bits = pos.groupBy(_slot("x").alias("slot")).agg(F.bit_or(_mask("x")).alias("bits"))
        return cls(bits, int(num_bits), int(num_hashes))

    def merge(self, other: "BloomFilter") -> "BloomFilter":
        """The union of two filters with equal parameters."""
        if (self.num_bits, self.num_hashes) != (other.num_bits, other.num_hashes):
            raise ValueError("only filters with equal num_bits and num_hashes can be merged")
        bits = self.bits.unionByName(other.bits).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
        return BloomFilter(bits, self.num_bits, self.num_hashes)

    def might_contain(self, keys: DataFrame, key: str, out: str = "in_filter") -> DataFrame:
        """Distinct non-null values of `key` with a boolean `out`: true when every bit
        of the key is set (possibly present), false when one is clear (surely
        absent)."""
        distinct = keys.where(F.col(key).isNotNull()).select(key).distinct()
        pos = distinct.select(key, F.explode(positions(F.col(key), self.num_bits, self.num_hashes)).alias("x"))
        pos = pos.select(key, _slot("x").alias("slot"), _mask("x").alias("mask"))
        hit = F.coalesce((F.col("bits").bitwiseAND(F.col("mask"))) != 0, F.lit(False))
        return (
            pos.join(self.bits, "slot", "left")
            .groupBy(key)
            .agg(F.bool_and(hit).alias(out))
        )


def _family_positions(df: DataFrame, key: str, filters: Column, keep: list[str]) -> DataFrame:
    """``*keep, f, x``: every key's distinct bit positions in every filter (f, m, k)
    of `filters`. The hash halves are taken once per key, then each key row is
    repeated per filter and its positions generated as for a single filter."""
    h = F.md5(F.col(key))
    halves = df.select(
        *keep,
        F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint").alias("_a"),
        F.conv(F.substring(h, 16, 15), 16, 10).cast("bigint").alias("_b"),
    )
    per_filter = halves.select(*keep, "_a", "_b", F.inline(filters))
    m = F.col("m")
    am, bm = F.pmod(F.col("_a"), m), F.pmod(F.col("_b"), m)
    seq = F.sequence(F.lit(0).cast("bigint"), F.col("k") - 1)
    xs = F.array_distinct(F.transform(seq, lambda i: F.pmod(am + i * bm, m)))
    return per_filter.select(*keep, "f", F.explode(xs).alias("x"))


def filter_family_flags(
    members: DataFrame, probes: DataFrame, key: str, sizes: list[tuple[int, int]], out: str = "in_filter"
) -> DataFrame:
    """Build one filter per (num_bits, num_hashes) in `sizes` over the same members
    and probe them all in one pass: ``f, <key>, <out>`` with f the index in `sizes`.

    Positions carry their filter index, so a single aggregate builds every bit table
    (keyed by filter and slot) and a single join probes them."""
    filters = F.array(
        *[F.struct(F.lit(i).alias("f"), F.lit(int(m)).cast("bigint").alias("m"), F.lit(int(k)).cast("bigint").alias("k"))
          for i, (m, k) in enumerate(sizes)]
    )
    member_pos = _family_positions(members.where(F.col(key).isNotNull()), key, filters, [])
    bits = member_pos.groupBy("f", _slot("x").alias("slot")).agg(F.bit_or(_mask("x")).alias("bits"))
    distinct = probes.where(F.col(key).isNotNull()).select(key).distinct()
    probe_pos = _family_positions(distinct, key, filters, [key])
    probe_pos = probe_pos.select("f", key, _slot("x").alias("slot"), _mask("x").alias("mask"))
    hit = F.coalesce((F.col("bits").bitwiseAND(F.col("mask"))) != 0, F.lit(False))
    return probe_pos.join(bits, ["f", "slot"], "left").groupBy("f", key).agg(F.bool_and(hit).alias(out))


def classify(probes: DataFrame, flagged: str = "in_filter", present: str = "present") -> DataFrame:
    """Adds ``outcome``: truePositives, falsePositives, trueNegatives, falseNegatives."""
    f, p = F.col(flagged), F.col(present)
    return probes.withColumn(
        "outcome",
        F.when(f & p, "truePositives")
        .when(f & ~p, "falsePositives")
        .when(~f & ~p, "trueNegatives")
        .otherwise("falseNegatives"),
    )


def outcome_report(
    probes: DataFrame, flagged: str = "in_filter", present: str = "present", by: list[str] | None = None
) -> DataFrame:
    """One row (per group of `by`, if given): the four outcome counts (0 when
    absent), their total and the rates.

    fp_rate and fn_rate divide by the total number of probes; fp_rate_negatives
    divides false positives by all absent probes. Each rate is 0.0 when its
    denominator is 0."""
    f, p = F.col(flagged), F.col(present)
    keys = list(by or [])
    grouped = probes.groupBy(*keys) if keys else probes
    counts = grouped.agg(
        F.count_if(f & p).alias("true_positives"),
        F.count_if(f & ~p).alias("false_positives"),
        F.count_if(~f & ~p).alias("true_negatives"),
        F.count_if(~f & p).alias("false_negatives"),
    )
    tp, fp, tn, fn = (F.col(c).cast("bigint") for c in
                      ("true_positives", "false_positives", "true_negatives", "false_negatives"))
    total = tp + fp + tn + fn

    def rate(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    return counts.select(
        *keys,
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        tn.alias("true_negatives"),
        fn.alias("false_negatives"),
        total.alias("total"),
        rate(fp, total).alias("fp_rate"),
        rate(fn, total).alias("fn_rate"),
        rate(fp, fp + tn).alias("fp_rate_negatives"),
    )
