"""SentencePiece encoding and decoding of whole columns of texts.

The distinct words of a batch are laid end to end and indexed by a suffix array. Every
piece of the vocabulary is looked up there by binary search, which gives all places
where it occurs: the edges of a lattice over the words. The edges, sorted by position,
are then relaxed in rounds: each word joins the two neighbouring symbols whose edge has
the best score, the leftmost first, until no edge joins two symbols. Long words take their
edges from a queue instead, in the same order, so that time grows with their length only."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wordhoard.llm.words import text_bytes

SPACE = "▁"
#: Words of more letters are relaxed one at a time.
LONG_WORD = 200
_WORDS = re.compile(rb" +[^ ]*")


class PieceCodec:
    """Encodes and decodes with the pieces of a byte-pair model that has byte fallback,
    no normalization rules and no piece that goes on after a word's end."""

    def __init__(self, model: bytes, most: int = 600_000, block: int = 400_000) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.bytes = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i)}
        self.pieces = {processor.id_to_piece(i): i for i in ids if i not in special}
        self.order = np.zeros(len(ids), np.int64)  # 0 for the best score
        self.order[np.argsort([-processor.get_score(i) for i in ids], kind="stable")] = np.arange(len(ids))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("the model has pieces that go beyond a word's end")
        self.text = [b"" if i in special else processor.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        self.length = max(map(len, self.pieces))
        self.joint = [(p, i) for p, i in self.pieces.items() if len(p) > 1]
        self.sizes_of, self.ids_of = np.array([(len(p), i) for p, i in self.joint]).T
        self.spelled = np.array([[*map(ord, p), *[0] * (self.length - len(p))] for p, _ in self.joint], np.uint32)
        self.most, self.block = most, block
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.flat, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def occurrences(self, codes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of a piece of two letters or more,
        by position. `codes` are the text's letters as places in `letters`, from 1 on."""
        kind = np.dtype("u1") if len(letters) < 255 else np.dtype(">u4")
        padded = np.append(codes, np.zeros(self.length, np.int64)).astype(kind)
        rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.length)[: len(codes)])
        keys = rows.view(f"S{self.length * kind.itemsize}").ravel()
        suffixes = np.argsort(keys, kind="stable")
        keys = keys[suffixes]
        place = np.zeros(0x110000, np.int64)
        place[letters] = np.arange(len(letters)) + 1
        place[0] = 0
        spelled = place[self.spelled]
        usable = (spelled > 0).sum(axis=1) == self.sizes_of
        low = spelled[usable].astype(kind)
        sizes, ids = self.sizes_of[usable], self.ids_of[usable]
        high = np.where(np.arange(self.length) < sizes[:, None], low, np.iinfo(kind).max).astype(kind)
        first = np.searchsorted(keys, low.view(keys.dtype).ravel(), "left")
        count = np.searchsorted(keys, high.view(keys.dtype).ravel(), "right") - first
        begin = np.cumsum(count) - count
        start = suffixes[np.arange(int(count.sum())) + np.repeat(first - begin, count)]
        order = np.argsort(start, kind="stable")
        return start[order], np.repeat(sizes, count)[order], np.repeat(ids, count)[order]

    def _relax_long(self, start: np.ndarray, length: np.ndarray, piece: np.ndarray, symbol: np.ndarray, begins: np.ndarray) -> None:
        """Relax the edges of one word, best score first, then leftmost. Updates which
        letters begin a symbol, and which one."""
        n = len(begins)
        edges = np.searchsorted(start, np.arange(n + 1)).tolist()  # where those of each letter begin
        score = self.order[piece]
        pairs = length == 2
        queue = (score[pairs] * n + start[pairs]).tolist()
        heapify(queue)
        sizes, scores = length.tolist(), score.tolist()
        end = list(range(1, n + 1))  # of the symbol that begins at a letter, 0 if none does
        before = list(range(-1, n - 1))  # where the symbol in front begins
        while queue:
            best, at = divmod(heappop(queue), n)
            middle = end[at]
            if not 0 < middle < n:
                continue
            edge = next(e for e in range(edges[at], edges[at + 1]) if scores[e] == best)
            if end[middle] != at + sizes[edge]:
                continue
            end[at], end[middle] = end[middle], 0
            symbol[at] = piece[edge]
            if end[at] < n:
                before[end[at]] = at
            for left in (before[at], at):
                if left >= 0 and end[left] < n:
                    both = end[end[left]] - left
                    for e in range(edges[left], edges[left + 1]):
                        if sizes[e] == both:
                            heappush(queue, scores[e] * n + left)
        begins[:] = np.array(end) > 0

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after the other, and how many each has."""
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(size + 1) - size - 1
        inside = np.ones(len(text), bool)
        inside[first + size] = False
        letters, codes = np.unique(text, return_inverse=True)
        start, length, piece = self.occurrences(np.where(inside, codes + 1, 0), letters)
        word = np.searchsorted(first, start, "right") - 1
        symbol = np.array([self.pieces.get(chr(c), -1) for c in letters])[codes]  # that begins here
        begins = np.ones(len(text) + 1, bool)
        for w in np.flatnonzero(size > LONG_WORD).tolist():
            own = slice(*np.searchsorted(start, [first[w], first[w] + size[w]]))
            self._relax_long(start[own] - first[w], length[own], piece[own], symbol[first[w] :], begins[first[w] : first[w] + size[w]])
        short = size[word] <= LONG_WORD
        start, length, piece, word = start[short], length[short], piece[short], word[short]
        while len(start):
            alive = begins[start] & begins[start + length]
            start, length, piece, word = start[alive], length[alive], piece[alive], word[alive]
            before = np.cumsum(begins)
            ready = np.flatnonzero(before[start + length] - before[start] == 2)
            if not len(ready):
                break
            group = np.flatnonzero(np.r_[True, np.diff(word[ready]) != 0])
            rank = self.order[piece[ready]] * len(text) + start[ready]
            best = np.minimum.reduceat(rank, group)
            chosen = ready[rank == np.repeat(best, np.diff(np.append(group, len(ready))))]
            at, inner = start[chosen], length[chosen] - 1
            symbol[at] = piece[chosen]
            begins[np.arange(int(inner.sum())) + np.repeat(at + 1 - (np.cumsum(inner) - inner), inner)] = False
        at = np.flatnonzero(begins[:-1] & inside)
        ids, owner = symbol[at], np.searchsorted(first, at, "right") - 1
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # a letter without a piece becomes its bytes
            raw = [chr(c).encode() for c in text[at[unknown]].tolist()]
            copies = np.ones(len(ids), np.int64)
            copies[unknown] = [len(r) for r in raw]
            ids, owner = np.repeat(ids, copies), np.repeat(owner, copies)
            ids[ids < 0] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        return ids.astype(np.int32), np.bincount(owner, minlength=len(words))

    def learn(self, words: list[bytes]) -> None:
        """Encode words that have not been met before, a block at a time."""
        flat, sizes, at = [self.flat], [self.sizes], 0
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        while at < len(words):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + self.block)))
            whole = [(w if w[:2] == b"  " else b" " + w).decode("utf-8").replace(" ", SPACE) for w in words[at:to]]
            ids, count = self.segment(whole)
            flat.append(ids)
            sizes.append(count)
            at = to
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.flat, self.sizes = np.concatenate(flat), np.concatenate(sizes)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each begins and the last
        ends. An empty text has none."""
        if len(self.known) > self.most:
            self._forget()
        words: list[bytes] = []
        ends = [0]
        for t in texts:
            if b"  " in t or t[:1] == b" ":
                words += [w if w[:2] == b"  " else w[1:] for w in _WORDS.findall(b" " + t)]
            elif t:
                words += t.split(b" ")
            ends.append(len(words))
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0).tolist()
        if new:
            self.learn(list({words[i] for i in new}))
            at[new] = [self.known[words[i]] for i in new]
        size = self.sizes[at]
        begin = np.r_[0, np.cumsum(size)]
        first = (np.cumsum(self.sizes) - self.sizes)[at]
        ids = self.flat[np.arange(int(begin[-1])) + np.repeat(first - begin[:-1], size)]
        return ids, begin[ends]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model; a worker process keeps it, and the words it has met, from
    one task to the next."""
    return PieceCodec(model)


def _id_lists(codec: PieceCodec, texts: list[bytes]) -> pa.Array:
    ids, bounds = codec.encode(texts)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` with a column `ids`, an array of piece ids, which replaces one of that
    name. `model` is the content of a SentencePiece model file. Null texts give null,
    empty ones an empty array."""
    return _per_text(docs, model, text, ids, "array<int>", _id_lists)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """`docs` with a column `text`, what the piece ids stand for; null for null ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            texts = [None if x is None else codec.decode(np.array(x, np.int64)).decode("utf-8", "replace") for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(texts, pa.string())], ["row", "value"])

    return _with_value(docs, run, ids, text, "string")


def encoding_digest(docs: DataFrame, model: bytes, text: str = "text", name: str = "encoded") -> DataFrame:
    """`docs` with a struct column `name`: the number of pieces, the CRC-32 of the ids as
    little-endian 32-bit numbers, and whether decoding them gives the text back."""
    def digest(codec: PieceCodec, texts: list[bytes]) -> pa.Array:
        ids, bounds = codec.encode(texts)
        found = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.StructArray.from_arrays(
            [
                pa.array([len(x) for x in found], pa.int64()),
                pa.array([zlib.crc32(x.astype("<i4").tobytes()) for x in found], pa.int64()),
                pa.array([codec.decode(x) == t for x, t in zip(found, texts)], pa.bool_()),
            ],
            ["n_pieces", "ids_crc32", "restored"],
        )

    return _per_text(docs, model, text, name, "struct<n_pieces: bigint, ids_crc32: bigint, restored: boolean>", digest)


def _per_text(docs: DataFrame, model: bytes, text: str, name: str, kind: str, work) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                values = work(codec, text_bytes(part.column(0)))
                yield pa.RecordBatch.from_arrays([part.column(1), values], ["row", "value"])

    return _with_value(docs, run, text, name, kind)


def _with_value(docs: DataFrame, run, source: str, name: str, kind: str) -> DataFrame:
    kept = [c for c in docs.columns if c != name]
    packed = docs.select(F.col(f"`{source}`").alias("source"), F.struct(F.col(f"`{source}`").isNotNull().alias("known"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")).alias("row"))
    done = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, value {kind}")
    return done.select(*[F.col(f"row.row.`{c}`").alias(c) for c in kept], F.when(F.col("row.known"), F.col("value")).alias(name))
