"""Taggers that learn: a linear-chain model gives every token of a sequence one tag.

A sequence of tags scores the sum of what each token and its neighbours say about its tag
and what each tag says about the next one. Training raises the probability of the tags in
the examples (a conditional random field); the best sequence is then found by Viterbi's
algorithm. Token features are hashed into a fixed number of slots, so a model has the same
size however many different words it has seen.

Each pass over the examples trains one copy of the model per partition, side by side, and
averages the changes, slot by slot, over the copies that made any. Spark's driver holds one
number per slot and tag."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 16
CHUNK = 32
_BATCH = 64


@lru_cache(maxsize=100_000)
def _token_slots(token: str) -> tuple[list[int], int, int]:
    """Slots of a token's own features, and of the token as a neighbour before and after."""
    small = token.lower()
    kind = "".join("X" if c.isupper() else "x" if c.isalpha() else "9" if c.isdigit() else c for c in token[:20])
    shape = "".join(c for c, before in zip(kind, " " + kind) if c != before)
    own = [f"word {token}", f"small {small}", f"end {small[-3:]}", f"shape {shape}"]
    return [crc32(x.encode()) % SLOTS for x in own], crc32(f"before {small}".encode()) % SLOTS, crc32(f"after {small}".encode()) % SLOTS


def feature_slots(tokens: list[str]) -> np.ndarray:
    """The slots of each token's features, a row per token."""
    known = [_token_slots(t) for t in tokens]
    before, after = [SLOTS - 1, *(k[1] for k in known[:-1])], [*(k[2] for k in known[1:]), SLOTS - 2]
    return np.array([[*k[0], b, a] for k, b, a in zip(known, before, after)], np.int64).reshape(len(tokens), 6)


def probabilities(scores: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each tag is at each place, and how often each tag is expected to follow
    each, for sequences of one length (scores by sequence, place and tag)."""
    n, length, _ = scores.shape
    step = np.exp(links - links.max())
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = local.copy(), np.ones_like(local)
    for t in range(length):
        if t:
            ahead[:, t] *= ahead[:, t - 1] @ step
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    follow = np.zeros_like(links)
    for t in range(length - 2, -1, -1):
        after = local[:, t + 1] * back[:, t + 1]
        back[:, t] = after @ step.T
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
        total = np.einsum("ni,ij,nj->n", ahead[:, t], step, after, optimize=True)
        follow += step * ((ahead[:, t] / total[:, None]).T @ after)
    each = ahead * back
    return each / each.sum(axis=2, keepdims=True), follow


def best_tags(scores: np.ndarray, links: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The highest-scoring tags of each sequence (Viterbi's algorithm), ties to the tag that
    comes first. Places from a sequence's length on do not count."""
    n, length, tags = scores.shape
    total, came = scores[:, 0].copy(), np.zeros((n, length, tags), np.int16)
    for t in range(1, length):
        paths = total[:, :, None] + links
        inside = (t < lengths)[:, None]
        came[:, t] = np.where(inside, paths.argmax(axis=1), np.arange(tags))
        total = np.where(inside, paths.max(axis=1) + scores[:, t], total)
    found = np.empty((n, length), np.int64)
    found[:, -1] = total.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        found[:, t - 1] = came[np.arange(n), t, found[:, t]]
    return found


@dataclass
class ChainTagger:
    """`weights` has a row per slot, then one for the tags themselves, then one per tag for
    what it says about the next; a column per tag."""

    tags: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, passes: int = 3) -> ChainTagger:
        """Learn from ``tokens, tags``, two arrays of one length without nulls. The distinct
        tags and the summed changes of a pass, whose number does not depend on the
        examples, are all that Spark's driver gets. Without examples there are no tags."""
        tags = sorted(r["tag"] for r in examples.select(F.explode("tags").alias("tag")).distinct().collect())
        model = cls(tags, np.zeros((SLOTS + 1 + len(tags), len(tags)), np.float32))
        columns = [f"c{i}" for i in range(len(tags))]
        kind = ", ".join(["slot int", *(f"{c} float" for c in columns)])
        for i in range(passes if tags else 0):
            changes = examples.select("tokens", "tags").mapInArrow(model._trained(0.5 / (1 + i)), kind)
            means = changes.groupBy("slot").agg(*[F.avg(c).alias(c) for c in columns]).toArrow()
            model.weights[means["slot"].to_numpy()] += np.stack([means[c].to_numpy() for c in columns], axis=1).astype(np.float32)
        return model

    def _trained(self, rate: float):
        """One pass over a partition with steps that get shorter the more a weight has moved
        (AdaGrad); returns the rows that changed."""
        tags, start = {t: i for i, t in enumerate(self.tags)}, self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, moved = start.copy(), np.full(start.shape, 1.0, np.float32)

            def step(rows: np.ndarray, change: np.ndarray) -> None:
                change = change - 0.02 * weights[rows]
                moved[rows] += change**2
                weights[rows] += rate * change / np.sqrt(moved[rows])

            def learn(chunks: list[tuple[np.ndarray, np.ndarray]]) -> None:
                slots, right = np.stack([c[0] for c in chunks]), np.stack([c[1] for c in chunks])
                links = weights[SLOTS + 1 :]
                each, follow = probabilities(weights[slots].sum(axis=2) + weights[SLOTS], links)
                wrong = -each
                np.put_along_axis(wrong, right[:, :, None], np.take_along_axis(wrong, right[:, :, None], 2) + 1, 2)
                rows, at = np.unique(slots, return_inverse=True)
                change = np.zeros((len(rows), len(tags)), np.float32)
                np.add.at(change, at.reshape(slots.shape), wrong[:, :, None, :])
                step(rows, change)
                step(np.array([SLOTS]), wrong.sum(axis=(0, 1))[None])
                seen = np.zeros_like(links)
                np.add.at(seen, (right[:, :-1], right[:, 1:]), 1)
                step(np.arange(SLOTS + 1, len(weights)), seen - follow)

            waiting: dict[int, list] = {}  # chunks by length
            for batch in batches:
                for tokens, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    slots, right = feature_slots(tokens), np.array([tags[t] for t in own], np.int64)
                    for at in range(0, len(tokens), CHUNK):
                        chunk = slots[at : at + CHUNK], right[at : at + CHUNK]
                        same = waiting.setdefault(len(chunk[1]), [])
                        same.append(chunk)
                        if len(same) == _BATCH:
                            learn(waiting.pop(len(chunk[1])))
            for chunks in waiting.values():
                learn(chunks)
            change = weights - start
            rows = np.flatnonzero(change.any(axis=1))
            columns = [pa.array(rows.astype(np.int32)), *(pa.array(c) for c in np.ascontiguousarray(change[rows].T))]
            yield pa.RecordBatch.from_arrays(columns, ["slot", *(f"c{i}" for i in range(len(tags)))])

        return run

    def tag(self, tokens: list[list[str]]) -> list[list[str]]:
        """The best tags of each list of tokens."""
        out: list[list[str]] = [[] for _ in tokens]
        order = sorted((i for i, t in enumerate(tokens) if t), key=lambda i: len(tokens[i]))
        at = 0
        while at < len(order):
            some = order[at : at + max(1, min(_BATCH, 20_000 // len(tokens[order[min(at + _BATCH, len(order)) - 1]])))]
            lengths = np.array([len(tokens[i]) for i in some])
            scores = np.zeros((len(some), lengths.max(), len(self.tags)), np.float32)
            for row, i in zip(scores, some):
                row[: len(tokens[i])] = self.weights[feature_slots(tokens[i])].sum(axis=1) + self.weights[SLOTS]
            for i, best in zip(some, best_tags(scores, self.weights[SLOTS + 1 :], lengths)):
                out[i] = [self.tags[b] for b in best[: len(tokens[i])]]
            at += len(some)
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new folder `path`."""
        rows = np.flatnonzero(self.weights.any(axis=1))
        table = pa.table({"slot": pa.array(rows), "weights": pa.array(list(self.weights[rows]), pa.list_(pa.float32()))})
        spark.createDataFrame(table).write.parquet(f"{path}/weights")
        spark.createDataFrame(list(enumerate(self.tags)), "place int, tag string").write.parquet(f"{path}/tags")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChainTagger:
        tags = [r["tag"] for r in spark.read.parquet(f"{path}/tags").orderBy("place").collect()]
        weights = np.zeros((SLOTS + 1 + len(tags), len(tags)), np.float32)
        for row in spark.read.parquet(f"{path}/weights").collect():
            weights[row["slot"]] = row["weights"]
        return cls(tags, weights)


def with_tags(rows: DataFrame, taggers: dict[str, ChainTagger], tokens: str = "tokens") -> DataFrame:
    """`rows` with an array column of tags for each of the named taggers. A tagger that has
    learned no tags gives nulls."""
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    place = rows.columns.index(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                row = batch.column(0).slice(at, 1000)
                lists = [x or [] for x in row.field(place).to_pylist()]
                found = [t.tag(lists) if t.tags else [[None] * len(x) for x in lists] for t in taggers.values()]
                yield pa.RecordBatch.from_arrays([row, *(pa.array(f, pa.list_(pa.string())) for f in found)], ["row", *taggers])

    packed = rows.select(kept)
    kind = ", ".join([f"row {packed.schema['row'].dataType.simpleString()}", *(f"{name} array<string>" for name in taggers)])
    return packed.mapInArrow(run, kind).select("row.*", *taggers)


def tag_examples(tagged: DataFrame, tags: str) -> DataFrame:
    """``doc_id, tokens, tags`` of the tagged documents whose array `tags` lines up with
    their tokens, copies counted once, without the places where either is null."""
    rows = tagged.dropDuplicates(["doc_id", "tagger", "tagged_at"]).where(F.size("tokens") == F.size(tags))
    pairs = F.filter(F.arrays_zip(F.col("tokens").alias("token"), F.col(tags).alias("tag")), lambda p: p["token"].isNotNull() & p["tag"].isNotNull())
    return rows.select("doc_id", pairs.alias("pairs")).select("doc_id", F.col("pairs.token").alias("tokens"), F.col("pairs.tag").alias("tags"))


def score_tagger(train: DataFrame, test: DataFrame) -> DataFrame:
    """``n_train, n_test, n_correct, accuracy, baseline`` of the column `predicted` of `test`.
    The baseline answers each token with the tag it has most often in `train`, and unseen
    ones with the most frequent tag of all; ties go to the smallest."""
    seen = train.select(F.explode(F.arrays_zip("tokens", "tags")).alias("p")).groupBy("p.tokens", "p.tags").agg(F.count(F.lit(1)).alias("n"))
    commonest = F.min(F.struct((-F.col("n")).alias("rarity"), "tags"))["tags"]
    usual = seen.groupBy("tokens").agg(commonest.alias("usual"))
    overall = seen.groupBy("tags").agg(F.sum("n").alias("n")).agg(commonest.alias("any"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_train")).first()
    asked = test.select(F.explode(F.arrays_zip("tokens", "tags", "predicted")).alias("p")).select("p.*")
    right = asked.join(usual, "tokens", "left").agg(
        F.lit(overall["n_train"]).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("predicted") == F.col("tags")).alias("n_correct"),
        F.count_if(F.coalesce("usual", F.lit(overall["any"])) == F.col("tags")).alias("n_usual"),
    )
    rated = (F.col("n_test") > 0) & (F.col("n_train") > 0)
    return right.select(
        "n_train", "n_test", "n_correct",
        *[F.when(rated, F.col(c) / F.col("n_test")).otherwise(0.0).alias(name) for c, name in (("n_correct", "accuracy"), ("n_usual", "baseline"))],
    )
