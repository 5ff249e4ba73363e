"""Cut a corpus into shards of nearly equal bytes that never part equal texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordhoard.operators.ordering import with_global_rank

GROUPS = 1 << 16
ROW_BYTES = 16


def _reach(sums: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where each shard ends if all take as many groups as fit into `capacity`."""
    ends, at = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(sums, sums[at] + capacity, "right")) - 1
        ends.append(at)
    return ends


def contiguous_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard ends in a row of group sizes, so that the largest shard is as
    small as any contiguous cut can make it.

    The smallest capacity is found by binary search, each checked by filling shards
    greedily. Of the cuts it allows, those nearest to equal shares are taken."""
    sums = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])
    low, high = int(max([0, *sizes])), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if _reach(sums, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    latest = _reach(sums, low, shards)
    back = _reach(np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64)[::-1])]), low, shards)
    cuts, at = [], 0
    for k in range(1, shards):
        earliest = max(at, len(sizes) - back[shards - k - 1])
        last = min(latest[k - 1], int(np.searchsorted(sums, sums[at] + low, "right")) - 1)
        goal = int(sums[at] + (sums[-1] - sums[at]) / (shards - k + 1))
        near = int(np.searchsorted(sums, goal))
        near -= near > 0 and goal - sums[near - 1] < sums[min(near, len(sizes))] - goal
        at = int(min(max(near, earliest), last))
        cuts.append(at)
    return [*cuts, len(sizes)]


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", groups: int = GROUPS) -> DataFrame:
    """``key, size, text_crc32, shard, slot``: the shard of every row and its place in it,
    counted from 0. Size is the text's UTF-8 bytes plus 16.

    Equal texts have one hash and share an atomic group; the hashes fall into `groups`
    groups, whose sizes are all that reaches the driver. Null texts count as empty;
    repeated rows each take a slot. An empty table gives an empty result."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(body), F.lit(groups)).cast("int").alias("group"),
    )
    laid = with_global_rank(rows, ["group", "key"], rank_col="rank", start=0)
    sizes, counts = np.zeros(groups, np.int64), np.zeros(groups, np.int64)
    for r in laid.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect():
        sizes[r["group"]], counts[r["group"]] = r["size"], r["n"]
    cuts = contiguous_cuts(sizes, shards)
    before = np.concatenate([[0], np.cumsum(counts)])
    first = F.array(*[F.lit(int(before[c])) for c in [0, *cuts[:-1]]])
    shard = sum((F.col("group") >= c).cast("int") for c in cuts[:-1]) if shards > 1 else F.lit(0)
    placed = laid.withColumn("shard", shard.cast("int"))
    slot = F.col("rank") - F.element_at(first, F.col("shard") + 1)
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard", slot.cast("bigint").alias("slot"))
