"""SimHash near-duplicates, found by the general pigeonhole principle.

Each text becomes a 64-bit fingerprint; texts whose fingerprints differ in at most a
few bits are linked. The 64 bits are split into parts, correlated bits together, and
each part gets its own threshold, so that any two fingerprints within the distance
agree on some part within that part's threshold. The thresholds are those with the
least estimated work. Candidates come from equality joins on the parts and are
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.llm.components import connected_components
from wordhoard.llm.words import text_bytes
from wordhoard.sources.workspace import checkpointed

BITS = 64
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: bytes, k: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the XXH64
    hashes (seed 42) of its k-word shingles, repeats included. A-Z are lower-cased.
    A text of fewer than k words is one shingle; one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(k, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLE_BLOCK):
        cut = map(slice, starts[at : at + SHINGLE_BLOCK].tolist(), ends[at : at + SHINGLE_BLOCK].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cut), repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 3) -> DataFrame:
    """``key, fingerprint`` (the 64 bits as a signed bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x, k) for x in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(run, f"key {kind}, fingerprint bigint")
    return found.withColumnRenamed("key", key)


def bit_agreement(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints set both bit i and bit j, a 64 x 64 table, and their
    number: summed in the tasks, so 4,096 sums are all that reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        cells = np.append(total.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found = dict(sums.collect())
    cells = np.array([found.get(i, 0) for i in range(BITS * BITS + 1)], float)
    return cells[:-1].reshape(BITS, BITS), int(cells[-1])


def correlated_parts(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from one free bit by the free bit
    that correlates most with those already in it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for left in range(parts, 0, -1):
        part = [free.pop(0)]
        for _ in range((len(free) + 1) // left - 1):
            part.append(free.pop(int(np.argmax(tie[np.ix_(free, part)].sum(axis=1)))))
        out.append(sorted(part))
    return out


def allocate_thresholds(costs: list[list[float]], distance: int) -> list[int]:
    """Thresholds t of at least -1 (part unused) that sum to distance - parts + 1 and
    have the least total cost; costs[i][t + 1] is that of threshold t on part i.
    Two values within the distance then agree on some part within its threshold."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                new = (cost + part[t + 1], [*chosen, t])
                if total + t not in step or new < step[total + t]:
                    step[total + t] = new
        best = step
    return best[distance - len(costs) + 1][1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The bits set in a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(part: list[int], threshold: int) -> list[int]:
    return [_mask(c) for t in range(threshold + 1) for c in combinations(part, t)]


def _estimated_costs(prints: DataFrame, parts: list[list[int]], both: np.ndarray, n: int, distance: int) -> list[list[float]]:
    """Candidates and probes that each threshold on each part would take. Pairs that
    agree on a part are counted; from these, pairs that differ in t of its bits are
    estimated by how often each bit differs."""
    share = np.diag(both) / max(n, 1)
    odds = 2 * share * (1 - share) / np.maximum(1 - 2 * share * (1 - share), 1e-9)
    keys = prints.select(F.explode(_part_keys(parts, range(len(parts)), "fingerprint")).alias("k"))
    sizes = keys.groupBy("k").count().groupBy("k.part").agg(F.sum(F.col("count") * F.col("count")).alias("pairs"))
    agree = {r["part"]: float(r["pairs"]) for r in sizes.collect()}
    out = []
    for i, part in enumerate(parts):
        differ = np.array([1.0])
        for b in part:
            differ = np.convolve(differ, [1, odds[b]])[: distance + 1]
        differ = np.pad(differ, (0, distance + 1 - len(differ)))
        out.append([0.0, *(agree.get(i, 0.0) * differ[: t + 1].sum() + n * len(_flips(part, t)) for t in range(distance + 1))])
    return out


def _part_keys(parts: list[list[int]], which, column: str):
    return F.array(*[
        F.struct(F.lit(i).alias("part"), F.col(column).bitwiseAND(F.lit(_mask(parts[i]))).alias("bits")) for i in which
    ])


def near_links(prints: DataFrame, distance: int = 2, parts: int = 2, dense: int = 512) -> DataFrame:
    """``a, b``: links between the distinct fingerprints of `prints` that differ in at
    most `distance` bits, enough of them to connect every such pair.

    Keys that over `dense` fingerprints share would make too many candidates. The
    fingerprints that reach such a key are linked exactly by other means: each is
    filed under all values within half the distance of it, where any two that belong
    together meet, and each file is linked to its smallest member."""
    both, n = bit_agreement(prints)
    groups = correlated_parts(both, n, parts)
    thresholds = allocate_thresholds(_estimated_costs(prints, groups, both, n, distance), distance)
    used = [i for i, t in enumerate(thresholds) if t >= 0]
    stored = prints.select(F.col("fingerprint").alias("b"), F.explode(_part_keys(groups, used, "fingerprint")).alias("k")).select("b", "k.*")
    probes = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(groups[i]))).bitwiseXOR(F.lit(flip)).alias("bits"))
        for i in used for flip in _flips(groups[i], thresholds[i])
    ])).alias("k")).select("a", "k.*")
    full = checkpointed(stored.groupBy("part", "bits").count().where(F.col("count") > dense).select("part", "bits"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    if full.isEmpty():
        return probes.join(stored, ["part", "bits"]).where((F.col("a") != F.col("b")) & near).select("a", "b")
    links = (
        probes.join(stored.join(full, ["part", "bits"], "left_anti"), ["part", "bits"])
        .where((F.col("a") != F.col("b")) & near).select("a", "b")
    )
    crowd = probes.join(full, ["part", "bits"], "left_semi").select("a").distinct()
    return links.unionByName(half_way_links(crowd, distance))


def half_way_links(prints: DataFrame, distance: int) -> DataFrame:
    """``a, b`` links that connect all values ``a`` within an even `distance`: two such
    values have a common value half-way, under which at most 65 are filed for 2 bits."""
    flips = F.array(*[F.lit(x) for x in _flips(list(range(BITS)), (distance + 1) // 2)])
    filed = prints.select(F.col("a").alias("b"), F.explode(flips).alias("flip")).select("b", F.col("b").bitwiseXOR(F.col("flip")).alias("middle"))
    members = filed.groupBy("middle").agg(F.collect_list("b").alias("bs")).where(F.size("bs") > 1)
    pairs = members.select(F.array_min("bs").alias("a"), F.explode("bs").alias("b")).where("a != b")
    if distance % 2 == 0:
        return pairs
    pairs = members.select(F.explode("bs").alias("a"), "bs").select("a", F.explode("bs").alias("b"))
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 3, distance: int = 2) -> DataFrame:
    """``key, fingerprint, component_id`` of every row: the fingerprint in 16 hex
    digits, and the smallest key reachable over links, the row's own included.

    Null and blank texts share fingerprint 0 and are linked like any others. Equal
    texts are one fingerprint and never paired up. A row with a null key keeps it and
    takes its component from the others (null if there are none). Other columns are
    not read; an empty table gives an empty result."""
    prints = checkpointed(fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text", k))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    labels = connected_components(near_links(distinct, distance)).toDF("fingerprint", "component")
    linked = labels.join(distinct, "fingerprint")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = distinct.join(labels, "fingerprint", "left").join(least, "component", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id")
    )
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), hexed.alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 3, distance: int = 2) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group the row with the smallest
    key stays (of several texts with that key, one; of repeated rows, one)."""
    packed = docs.select(
        F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text).cast("string")).alias("hash")).alias("id"),
        F.col(text).cast("string").alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    groups = near_duplicates(packed, "id", "text", k, distance)
    first = groups.where("id = component_id").select("id").distinct()
    kept = packed.join(first, "id", "left_semi").dropDuplicates(["id"])
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
