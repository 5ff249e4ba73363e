"""Pack tokenized documents into sequences of one length along a space-filling curve.

Each document's tokens are projected to a point in a few dimensions; the points are
ordered along a Hilbert curve, so documents with similar tokens become neighbours. The
documents are laid end to end in that order and cut at every full sequence, so only
the last sequence of all has padding."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordhoard.llm.words import text_bytes
from wordhoard.sources.workspace import checkpointed, fresh_dir

DIMENSIONS, BITS = 4, 8
#: Texts encoded at a time. More take more memory and no less time.
_AT_ONCE = 250
#: How the tokenizer cuts a word before it merges.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters that normalization leaves as they are but for their case.
_PLAIN = regex.compile("[!-~¡-˿]*")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Token ids of words, worked out when a word is first met. The tokenizer drops
    white space and never merges across it, so a text's ids are those of its words.

    Added tokens, such as an end-of-text mark, are cut out of a text as it is written,
    before its letters become small; each stands for its own id."""

    def __init__(self, tokenizer: str, most: int = 300_000) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.letters, self.most = _byte_letters(), most
        self.merge = self.tokenizer.model.tokenize
        # A word has no white space, so a space in front keeps these apart from words.
        self.added = {b" " + t.content.encode(): i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        longest = sorted((t[1:] for t in self.added), key=len, reverse=True)
        self.cut = re.compile(b"(" + b"|".join(map(re.escape, longest)) + b")") if longest else None
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.parts: dict[str, list[int]] = {}
        self.new: list[int] = []  # ids and sizes of words met since the arrays were last extended
        self.new_sizes: list[int] = []
        self.flat, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _part(self, part: str) -> list[int]:
        ids = self.parts.get(part)
        if ids is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = [t.id for t in self.merge(letters)]
        return ids

    def _words(self, text: bytes) -> list[bytes]:
        if not self.cut or not self.cut.search(text):
            return text.lower().split()
        words = []
        for i, part in enumerate(self.cut.split(text)):
            words += [b" " + part] if i % 2 else part.lower().split()
        return words

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        if word in self.added:
            ids = [self.added[word]]
        elif text.isalpha() and text.isascii():
            ids = [t.id for t in self.merge(text)]
        elif _PLAIN.fullmatch(text):
            ids = [i for part in _PARTS.findall(text.lower()) for i in self._part(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.new += ids
        self.new_sizes.append(len(ids))
        self[word] = at = len(self)
        return at

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, `end` after each, and where each text begins."""
        if len(self) > self.most:
            self._forget()
        words, count = [], []
        for text in texts:
            own = self._words(text)
            count.append(len(own))
            words += own
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self.flat = np.concatenate([self.flat, np.array(self.new, np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.array(self.new_sizes, np.int64)])
        self.new, self.new_sizes = [], []
        size = self.sizes[at]
        first = (np.cumsum(self.sizes) - self.sizes)[at]
        ends = np.cumsum(count)
        begin = np.r_[0, np.cumsum(size)]
        ids = self.flat[np.arange(int(begin[-1])) + np.repeat(first - begin[:-1], size)]
        return np.insert(ids, begin[ends], end), np.r_[0, begin[ends] + np.arange(1, len(ends) + 1)]


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The table of a tokenizer; a worker process keeps it from one task to the next."""
    return WordIds(tokenizer)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position along the Hilbert curve of each row of whole coordinates below
    2**bits (the axes-to-index transform by John Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _tokenize(tokenizer: str, end: int, vocabulary: int):
    kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        directions = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (max(vocabulary, end + 1), DIMENSIONS))
        for batch in batches:
            for rows in (slice(i, i + _AT_ONCE) for i in range(0, batch.num_rows, _AT_ONCE)):
                ids, bounds = table.encode(text_bytes(batch.column(1)[rows]), end)
                size = np.diff(bounds)
                means = np.add.reduceat(directions[ids], bounds[:-1], axis=0, dtype=np.int64) / size[:, None]
                points = ((0.5 + np.arctan(10 * means) / np.pi) * ((1 << BITS) - 1)).astype(np.int64)
                packed = ids.astype(kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array([packed[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()), pa.array(size), pa.array(hilbert_keys(points))],
                    ["key", "ids", "n", "curve"],
                )

    return run


def running_start(df: DataFrame, order: list[str], amount: str, start: str = "begin") -> DataFrame:
    """`df` with the sum of `amount` over all rows before each row in `order`. Rows are
    range-partitioned and summed within partitions; one sum per partition is combined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sums = total + np.cumsum(batch.column(amount).to_numpy())
            before = sums - batch.column(amount).to_numpy()
            total = int(sums[-1]) if len(sums) else total
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before, pa.int64())], [*batch.schema.names, "_before"])

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    laid = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    laid = checkpointed(laid.mapInArrow(run, f"{fields}, _part int, _before bigint"))
    sums = laid.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    offsets = sums.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_offset"))
    return laid.join(F.broadcast(offsets), "_part").withColumn(start, F.col("_before") + F.col("_offset")).drop("_part", "_before", "_offset")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 4096, end: int = 2) -> DataFrame:
    """One row per piece of a document: ``key, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, ids``. Pieces fill each sequence of `length` tokens without
    gaps; `tokenizer` is the path of a tokenizers file whose words never merge across
    white space, and `end` follows the ids of every document. Null and blank texts are
    documents of that one token; repeated rows are packed one by one."""
    spark = docs.sparkSession
    rules = Path(tokenizer).read_text(encoding="utf-8")
    vocabulary = Tokenizer.from_str(rules).get_vocab_size()
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    tokens = texts.mapInArrow(_tokenize(rules, end, vocabulary), f"key {kind}, ids binary, n bigint, curve bigint")
    tokens = tokens.withColumn("row", F.monotonically_increasing_id())
    path = fresh_dir(spark, "tokens")
    tokens.write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(tokens.schema).parquet(path)
    places = running_start(tokens.select("row", "curve", "n"), ["curve", "row"], "n").select("row", "begin")
    stored = np.uint16 if vocabulary <= 1 << 16 else np.uint32

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows, pieces = [], [], []
            for i, (begin, packed) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                ids = np.frombuffer(packed.as_buffer(), stored).astype("<u4")
                at = 0
                while at < len(ids):
                    sequence, offset = divmod(begin + at, length)
                    piece = ids[at : at + length - offset].tobytes()
                    owner.append(i)
                    rows.append((at, len(piece) // 4, zlib.crc32(piece), len(ids), sequence, offset))
                    pieces.append(piece)
                    at += len(piece) // 4
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *(pa.array(c) for c in columns), pa.array(pieces, pa.binary())],
                ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    longs = ", ".join(f"{c} bigint" for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
    joined = tokens.join(places, "row").select("key", "begin", "ids")
    return joined.mapInArrow(cut, f"key {kind}, {longs}, ids binary").withColumnRenamed("key", key)
