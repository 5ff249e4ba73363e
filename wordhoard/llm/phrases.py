"""Phrases whose words stand together more often than chance, mined from a whole corpus.

A phrase can only be frequent if the same phrase without its first and without its last
word is. A sample of the documents proposes the frequent phrases. One pass over all
documents then counts what was proposed and its border: every phrase with both shorter
ones proposed. If a border phrase turns out to be frequent, the sample has missed it, and
longer phrases around it may be missing too. The second pass therefore goes on from the
phrases that are frequent: it counts them again by their spelling, since the first pass
told them apart by hashes only, and with them every longer phrase that the misses open
up, whatever its length. Nothing frequent is then left out, whatever the sample holds.

Sets of phrases are kept as filters of fixed size. A false hit only means a phrase that is
counted in vain, and a corpus with far more proposals than a filter was made for gets
closer to counting every phrase, still exactly."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordhoard.llm.words import BLOCK_BYTES, mix, text_bytes, word_hashes
from wordhoard.sources.workspace import checkpointed

LONGEST = 5
FILTER_BITS = 1 << 25
_PROBES = 3
_MANY = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that end a word, and those that end a piece of text that phrases do not cross.
_BLANKS, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LETTER = ~np.isin(np.arange(256), list(_BLANKS + _BREAKS))
_BREAK = np.isin(np.arange(256), list(_BREAKS))
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Small-letter bytes, where each text begins in them and its group, about `size` bytes
    at a time. A longer text is cut where one of its pieces ends."""
    texts, groups, total = [], [], 0
    for batch in batches:
        for text, group in zip(text_bytes(batch.column(1)), batch.column(0).to_pylist()):
            while text:
                end = len(text)
                if end > size:
                    found = [text.find(b, size) for b in (b".", b",", b"\n")]
                    end = min((x + 1 for x in found if x >= 0), default=end)
                texts.append(text[:end])
                groups.append(group)
                total, text = total + end, text[end:]
                if total >= size:
                    yield _joined(texts, groups)
                    texts, groups, total = [], [], 0
    if texts:
        yield _joined(texts, groups)


def _joined(texts: list[bytes], groups: list) -> tuple[np.ndarray, np.ndarray, list]:
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    return _SMALL[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)], starts, groups


class _Block:
    """The words of a block: ``word`` numbers each occurrence's group and word exactly."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, groups: list) -> None:
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = _LETTER[data]
        edges = np.diff(inside)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.piece = np.cumsum(_BREAK[data], dtype=np.int64)[start]
        offsets = np.r_[0, np.cumsum(end - start)].astype(np.int32)
        letters = data[_LETTER[data]]
        spelled = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        self.groups = pa.array(groups, pa.string()).dictionary_encode()
        self.group = self.groups.indices.to_numpy()[np.searchsorted(starts, start, "right") - 1].astype(np.int64)
        self.spelling, spelling = spelled.dictionary, spelled.indices.to_numpy()
        self.word, self.first = _numbered(self.group << 32 | spelling)
        self.spelled = spelling
        seeds = np.frombuffer(b"\n".join(x.encode() for x in self.groups.dictionary.to_pylist()) + b"\n", np.uint8)
        ends = np.flatnonzero(seeds == 10)
        seed = mix(word_hashes(seeds, np.r_[0, ends[:-1] + 1], ends) + _MANY)
        self.hash = mix(word_hashes(data, start[self.first], end[self.first]) + seed[self.group[self.first]])

    def phrases(self, n: int, at: np.ndarray) -> pa.Array:
        """The `n` words from each of these places on, with single spaces."""
        words = [self.spelling.take(pa.array(self.spelled[at + i])) for i in range(n)]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string()) if n > 1 else words[0].cast(pa.string())


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys get equal numbers from 0 on; also where each number occurs first."""
    at = pa.array(keys).dictionary_encode().indices.to_numpy()
    first = np.empty(int(at.max(initial=-1)) + 1, np.int64)
    first[at[::-1]] = np.arange(len(at) - 1, -1, -1)
    return at, first


class _Phrases:
    """A set of phrases by their hashes, in a fixed number of bits."""

    def __init__(self, hashes: DataFrame) -> None:
        """The values of a column of hashes. They are put together in Spark: however many
        there are, at most one number for each 64 bits comes back."""

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = np.concatenate(_places(batch.column(0).to_numpy().view(np.uint64)))
                bit = np.uint64(1) << (place & np.uint64(63))
                yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int64)), pa.array(bit.view(np.int64))], ["word", "bits"])

        found = hashes.mapInArrow(places, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.bits = np.zeros(FILTER_BITS // 64, np.uint64)
        self.bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in _places(hashes):
            found &= (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def _places(hashes: np.ndarray) -> list[np.ndarray]:
    return [mix(hashes + np.uint64(i)) % np.uint64(FILTER_BITS) for i in range(1, _PROBES + 1)]


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``hash, n``: how often each phrase occurs in a block."""
    for data, starts, groups in _blocks(batches, BLOCK_BYTES):
        block = _Block(data, starts, groups)
        word = block.hash[block.word]
        total, found = word, [word]
        for n in range(2, LONGEST + 1):
            total = mix(total[:-1] * _MANY + word[n - 1 :])
            found.append(total[block.piece[: len(total)] == block.piece[n - 1 :]])
        hashes, count = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(count, pa.int64())], ["hash", "n"])


class _Level(NamedTuple):
    """Phrases of one length in a block: ``at`` has the places where they begin, ``number``
    which phrase begins there; the other two have a value for each phrase."""

    at: np.ndarray
    number: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def among(self, chosen: np.ndarray) -> _Level:
        """Only the places where one of the chosen phrases begins."""
        stay = chosen[self.number]
        return self._replace(at=self.at[stay], number=self.number[stay])

    def longer(self, block: _Block, n: int) -> tuple[_Level, np.ndarray]:
        """The phrases of `n` words made up of two of these, and at which of these places
        they begin."""
        go_on = np.flatnonzero(np.diff(self.at) == 1)
        go_on = go_on[block.piece[self.at[go_on]] == block.piece[self.at[go_on] + n - 1]]
        keys = self.number[go_on].astype(np.int64) << 32 | block.word[self.at[go_on] + n - 1]
        number, first = _numbered(keys)
        hashes = mix(self.hash[keys[first] >> 32] * _MANY + block.hash[keys[first] & 0xFFFFFFFF])
        return _Level(self.at[go_on], number, first, hashes), go_on


def _border_counts(proposed: _Phrases):
    """``hash, n``: how often each phrase occurs in a block whose two shorter ones are
    proposed; single words always count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, starts, groups in _blocks(batches, BLOCK_BYTES):
            block = _Block(data, starts, groups)
            level = _Level(np.arange(len(block.word)), block.word, block.first, block.hash)
            for n in range(1, LONGEST + 1):
                if n > 1:
                    level, _ = level.among(proposed.has(level.hash)).longer(block, n)
                count = np.bincount(level.number, minlength=len(level.first))
                yield pa.RecordBatch.from_arrays([pa.array(level.hash.view(np.int64)), pa.array(count, pa.int64())], ["hash", "n"])

    return run


def _spelled_counts(proposed: _Phrases, frequent: _Phrases):
    """``group, phrase, size, n`` of the phrases in a block that the first pass found to be
    frequent or could not count for want of a proposal. A row of size 0 has the number
    of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, starts, groups in _blocks(batches, BLOCK_BYTES):
            block = _Block(data, starts, groups)
            names = block.groups.dictionary
            words = np.bincount(block.group, minlength=len(names))
            yield _counted(names, pa.array([""] * len(names)), 0, words)
            level = _Level(np.arange(len(block.word)), block.word, block.first, block.hash)
            chosen = frequent.has(level.hash)
            for n in range(1, LONGEST + 1):
                if n > 1:
                    shorter = level.among(chosen)
                    known = proposed.has(shorter.hash)[shorter.number]
                    level, go_on = shorter.longer(block, n)
                    counted = (known[go_on] & known[go_on + 1])[level.first]
                    chosen = frequent.has(level.hash) | ~counted
                out = np.flatnonzero(chosen)
                place = level.at[level.first[out]]
                count = np.bincount(level.number, minlength=len(level.first))[out]
                yield _counted(names.take(pa.array(block.group[place])), block.phrases(n, place), n, count)

    return run


def _counted(group: pa.Array, phrase: pa.Array, size: int, count: np.ndarray) -> pa.RecordBatch:
    columns = [group, phrase, pa.array(np.full(len(count), size, np.int32)), pa.array(count, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["group", "phrase", "size", "n"])


def frequent_phrases(texts: DataFrame, least: int, group: str = "lang", text: str = "text", sample: int = 16) -> DataFrame:
    """``group, phrase, size, n``: every phrase of 1 to 5 words that occurs at least `least`
    times in the texts of its group, with its number of words and of occurrences. A row
    of size 0 for each group with an empty phrase has its number of words.

    One text in `sample`, chosen by its hash, proposes phrases: those found there at least
    half as often as a phrase with `least` occurrences would be on average."""
    rows = texts.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).cast("string").alias("text"))
    rows = rows.where(F.col("text").isNotNull())
    chosen = rows.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(sample)) == 0)

    def hashes(counts: DataFrame, bound: float) -> DataFrame:
        return counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= bound).select("hash")

    proposed = _Phrases(hashes(chosen.mapInArrow(_sample_counts, "hash bigint, n bigint"), 0.5 * least / sample))
    frequent = _Phrases(hashes(rows.mapInArrow(_border_counts(proposed), "hash bigint, n bigint"), least))
    spelled = rows.mapInArrow(_spelled_counts(proposed, frequent), "group string, phrase string, size int, n bigint")
    return spelled.groupBy("group", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def _words(phrase: str, first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(texts: DataFrame, least: int = 100, top: int = 2000, group: str = "lang", text: str = "text") -> DataFrame:
    """``group, rank, phrase, a, l, r, n, score``: in each group of texts, the `top` phrases
    of 2 to 5 words that occur at least `least` times and keep together best.

    A phrase that occurs a times is cut in two where its parts, found l and r times among
    the group's n words, make it least surprising; its score is 1000·a·n/(l·r), rounded
    down, ties to the earliest cut. Phrases that only occur inside a longer one are left
    out. Words are small-letter runs without blanks; phrases do not cross punctuation or
    line ends. Null texts have no words, a null group is ``und``, repeated rows count each
    time, and an empty table gives no rows."""
    counts = checkpointed(frequent_phrases(texts, least, group, text))
    sizes = counts.where("size = 0").select("group", F.col("n").alias("words"))
    frequent = counts.where("size > 0")
    phrases = frequent.where("size > 1")
    # A phrase is as frequent as a longer one around it only if it is also as frequent as
    # one with a single further word, and that one is in the table too.
    inner = phrases.where("size > 2").select(
        "group", "n", F.explode(F.array(_words("phrase", 1, F.col("size") - 1), _words("phrase", 2, F.col("size") - 1))).alias("phrase")
    )
    own = phrases.join(inner.distinct(), ["group", "phrase", "n"], "left_anti")
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", _words("phrase", 1, F.col("k")).alias("left"), _words("phrase", F.col("k") + 1, F.col("size")).alias("right")
    )
    parts = frequent.select("group", F.col("phrase").alias("left"), F.col("n").alias("l"))
    scored = cuts.join(parts, ["group", "left"]).join(parts.toDF("group", "right", "r"), ["group", "right"]).join(sizes, "group")

    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(17,0)")

    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (whole("n") * whole("words")), whole("l") * whole("r"))
    best = scored.withColumn("score", score).groupBy("group", "phrase").agg(
        F.min(F.struct("score", "k", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"))).alias("cut")
    )
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("group").alias(group), F.col("rank").cast("bigint").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
