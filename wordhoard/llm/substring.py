"""Repeated passages across documents, found on a de Bruijn graph of words.

Every k consecutive words (a window) are an edge of the graph; a passage that several
documents share is a path that several documents walk. Edges are dealt to tasks by
their anchor, the m-word piece inside the window with the smallest hash. Neighbouring
windows mostly share their anchor, so a task sees whole stretches of a path and
compacts those without a branch into one row: so many windows of this document, from
this word on, equal those of that source document from that word on. Stretches that go on
side by side, here and at their source, are joined into long spans. A span counts only if
its words are those at its source coordinates, which are read again for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordhoard.llm.words import text_blocks, text_bytes, window_hashes, word_bounds, word_hashes
from wordhoard.sources.workspace import fresh_dir

BLOCK_BYTES = 4 << 20  # of text whose windows are compared at once, in about 27 times that memory
BUCKET_BYTES = 16 << 20  # of text per task that compares windows
PARTS = 32  # tasks that a passage in very many documents is checked in
_BUCKET = "bucket bigint, docs binary, marks binary, doc binary, start binary, size binary, hashes binary, source binary, source_mark binary, source_start binary"
_STRETCH = "doc_id bigint, mark bigint, start bigint, size bigint, source_id bigint, source_mark bigint, source_start bigint"



def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run, given where runs begin."""
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for size[0] values, then the same for the next."""
    begin = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(first - begin, size)


def _repeated(key: np.ndarray) -> np.ndarray:
    """The rows, in order, whose key occurs more than once."""
    order = np.argsort(key)
    key = key[order]
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[1:] == key[:-1]
    return np.sort(order[same[1:] | same[:-1]])


def _earliest(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose key also occurs with a smaller doc, and the row where the smallest has it."""
    order = np.argsort(key, kind="stable")
    first, size = _runs(np.r_[True, np.diff(key[order]) != 0] if len(key) else np.empty(0, bool))
    many = size > 1
    rows = order[_spread(first[many], size[many])]
    rows = rows[np.lexsort((at[rows], doc[rows], key[rows]))]
    first = np.cumsum(size[many]) - size[many]
    source = np.repeat(rows[first], size[many])
    late = doc[rows] > doc[source]
    return rows[late], source[late]


def _stretches(rows, source, piece, doc, mark, at) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join repeated windows that follow each other, here and at their source, within
    a piece: the row of the first window, number of windows, row of the first one's source."""
    order = np.argsort(rows)
    rows, source = rows[order], source[order]
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(at[rows]) != 1) | (np.diff(piece[rows]) != 0) | (np.diff(at[source]) != 1)
    new[1:] |= (np.diff(doc[source]) != 0) | (np.diff(mark[source]) != 0)
    first, size = _runs(new)
    return rows[first], size, source[first]


def _pack(x: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their next ones: small numbers compress well so."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _mark(hashes: np.ndarray) -> int:
    """Tells apart different texts that have the same document id."""
    return int(np.bitwise_xor.reduce(hashes * (2 * np.arange(len(hashes), dtype=np.uint64) + np.uint64(1)))) & 0xFFFFFFFF if len(hashes) else 0


def _deal(buckets: int, window: int, anchor_words: int):
    """Windows of each block of texts, dealt by anchor. A window that several texts of
    the block have goes on once, from the smallest document; the others are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                hashes = word_hashes(block.data, block.start, block.end)
                if len(hashes) < window:
                    continue
                words = np.diff(block.first)
                docs = ids[block.rows].astype(np.int64)
                marks = np.array([_mark(hashes[a:b]) for a, b in zip(block.first[:-1], block.first[1:])], np.uint32)
                text = np.repeat(np.arange(len(words)), words)
                whole = text[: len(text) - window + 1] == text[window - 1 :]
                grams = window_hashes(hashes, anchor_words)
                anchor = grams[: len(whole)].copy()
                for j in range(1, window - anchor_words + 1):
                    np.minimum(anchor, grams[j : j + len(whole)], out=anchor)
                full = window_hashes(hashes, window)
                at = np.flatnonzero(whole)
                anchor, full, text = anchor[at], full[at], text[at]
                at = at - block.first[text]
                if not len(at):
                    continue
                new = np.r_[True, (np.diff(anchor) != 0) | (np.diff(text) != 0)]
                piece = np.cumsum(new) - 1
                late, source = _earliest(full, docs[text], at)
                found, size, source = _stretches(late, source, piece, docs[text], marks[text], at)
                yield _rows(np.arange(len(found)) % buckets, docs, marks, text[found], at[found], size,
                            source=(docs[text[source]], marks[text[source]], at[source].astype(np.uint32)))
                left = np.ones(len(at), bool)
                left[late] = False
                at, text, anchor, full, piece = at[left], text[left], anchor[left], full[left], piece[left]
                if len(at):
                    first, size = _runs(np.r_[True, (np.diff(piece) != 0) | (np.diff(at) != 1)])
                    yield _rows((anchor[first] % np.uint64(buckets)).astype(np.int64), docs, marks, text[first], at[first], size, hashes=full)

    return run


def _rows(route, docs, marks, text, start, size, hashes=None, source=None) -> pa.RecordBatch:
    """One row per bucket with its share of the stretches, packed: either the hashes of
    their windows, or the source of each."""
    order = np.argsort(route, kind="stable")
    first, count = _runs(np.r_[True, np.diff(route[order]) != 0] if len(order) else np.empty(0, bool))
    begin = np.cumsum(size) - size
    columns: list[list] = [[] for _ in range(10)]
    for a, n in zip(first, count):
        own = order[a : a + n]
        used, doc = np.unique(text[own], return_inverse=True)
        packed = [_pack(x) for x in (docs[used], marks[used], doc.astype(np.uint32), start[own].astype(np.uint32), size[own].astype(np.uint32))]
        packed.append(None if hashes is None else hashes[_spread(begin[own], size[own])].tobytes())
        packed += [None] * 3 if source is None else [_pack(x[own]) for x in source]
        for column, x in zip(columns, [int(route[own[0]]), *packed]):
            column.append(x)
    names = [x.split()[0] for x in _BUCKET.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(x, pa.binary()) for x in columns[1:])], names)


def _compare(group: pa.Table) -> pa.Table:
    """The repeated stretches among all windows of a bucket, and those settled before."""
    out, parts = [], []
    for r in group.to_pylist():
        docs, marks = _unpack(r["docs"], np.int64), _unpack(r["marks"], np.uint32)
        doc, start, size = (_unpack(r[x], np.uint32).astype(np.int64) for x in ("doc", "start", "size"))
        own = [docs[doc], marks[doc], start, size]
        if r["hashes"] is None:
            out.append([*own, _unpack(r["source"], np.int64), _unpack(r["source_mark"], np.uint32), _unpack(r["source_start"], np.uint32)])
        else:
            parts.append([*own, np.frombuffer(r["hashes"], np.uint64)])
    if parts:
        docs, marks, start, size, hashes = (np.concatenate(x) for x in zip(*parts))
        # Most windows are found once. Only the others get a document and a place each.
        rows = _repeated(hashes)
        begin = np.cumsum(size) - size
        piece = np.searchsorted(begin, rows, "right") - 1
        docs, marks, at = docs[piece], marks[piece], start[piece] + rows - begin[piece]
        late, source = _earliest(hashes[rows], docs, at)
        found, size, source = _stretches(late, source, piece, docs, marks, at)
        out.append([docs[found], marks[found], at[found], size, docs[source], marks[source], at[source]])
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*out)]
    return pa.table(columns, names=[x.split()[0] for x in _STRETCH.split(", ")])


def repeated_stretches(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13, anchor_words: int = 6) -> DataFrame:
    """``doc_id, mark, start, size, source_id, source_mark, source_start``: `size` windows
    of a document from word `start` on (counted from 0) also start, one by one, in a
    document with a smaller id from word `source_start` on. Every window that has such
    a source is in exactly one row. `mark` tells apart texts that share an id.

    Windows are taken as equal if the 64-bit hashes of all their words are; see
    `confirmed_spans`. Rows without an id take no part."""
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    dealt = docs.mapInArrow(_deal(buckets, window, anchor_words), _BUCKET)
    return dealt.groupBy("bucket").applyInArrow(_compare, _STRETCH)


def long_spans(stretches: DataFrame) -> DataFrame:
    """Stretches of which one goes on where another ends, here and at the source, as one."""
    same = ["doc_id", "mark", "source_id", "source_mark", "shift"]
    before = Window.partitionBy(*same).orderBy("start", "size")
    laid = stretches.withColumn("shift", F.col("source_start") - F.col("start")).withColumn("end", F.col("start") + F.col("size"))
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    laid = laid.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    laid = laid.withColumn("span", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    spans = laid.groupBy(*same, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.select("doc_id", "mark", "start", (F.col("end") - F.col("start")).alias("size"), "source_id", "source_mark", (F.col("start") + F.col("shift")).alias("source_start"))


class _Words:
    """The words of one text, and the mark that tells it from others with its id."""

    def __init__(self, raw: bytes) -> None:
        self.raw, self.data = raw, np.frombuffer(raw, np.uint8)
        self.start, self.end = word_bounds(self.data)
        self.mark = _mark(word_hashes(self.data, self.start, self.end))

    def digest(self, first: int, n: int) -> bytes:
        """A cryptographic digest of n words; empty if the text ends before."""
        if first + n > len(self.start):
            return b""
        words = self.raw[self.start[first] : self.end[first + n - 1]].split()
        return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def confirmed_spans(packed: DataFrame, spans: DataFrame, text: int, window: int) -> DataFrame:
    """``doc_id, spans``: the spans of each document, each with the digest of the words at
    its source coordinates. `packed` has ``row, doc_id``, and `text` is the text's place in
    the row."""
    spans = spans.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    place = ["source_id", "source_mark", "source_start", "size", "part"]
    asked = spans.groupBy(F.col("source_id").alias("doc_id")).agg(F.collect_set(F.struct(*place)).alias("asked"))
    # Left, and with whole rows, so that this shuffle of the documents also serves the next join.
    sources = packed.join(asked, "doc_id", "left").select(F.when(F.col("asked").isNotNull(), F.col("row")).alias("row"), "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(1).is_valid())
            found = []
            for raw, asked in zip(text_bytes(batch.column(0).field(text)), batch.column(1).to_pylist()):
                words, known = _Words(raw), {}
                for a in asked:
                    if a["source_mark"] == words.mark:
                        at = a["source_start"], a["size"]
                        if at not in known:
                            known[at] = words.digest(at[0], at[1] + window - 1)
                        found.append((*(a[c] for c in place), known[at]))
            columns = list(zip(*found)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())], [*place, "words"])

    answers = sources.mapInArrow(run, ", ".join(f"{c} bigint" for c in place) + ", words binary")
    return spans.join(answers, place).groupBy("doc_id").agg(F.collect_set(F.struct("mark", "start", "size", "words")).alias("spans"))


def covered_words(words: _Words, spans: list[dict], window: int) -> np.ndarray:
    """Which of a text's words lie in a span whose words are those at its source."""
    edge = np.zeros(len(words.start) + 1, np.int64)
    for s in spans:
        n = s["size"] + window - 1
        if s["mark"] == words.mark and s["words"] and s["words"] == words.digest(s["start"], n):
            edge[s["start"]] += 1
            edge[s["start"] + n] -= 1
    return np.cumsum(edge[:-1]) > 0


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13, digest: bool = False) -> DataFrame:
    """Remove every word that lies in a window of `window` words which also starts in a
    document with a smaller id; windows are judged on the texts as given.

    Returns the rows of `docs` with the text cut: a removed word goes with the white
    space before it, and a text that loses nothing stays as it is. With `digest`,
    returns ``key, n_words, n_removed, kept_sha256`` instead, the last over the kept
    words joined by single spaces. Repeated rows, null and blank texts and null ids
    lose nothing to each other; other columns may have any name."""
    path = fresh_dir(docs.sparkSession, "spans")
    spans = long_spans(repeated_stretches(docs, key, text, window))
    spans.write.parquet(path)
    return cut_spans(docs, docs.sparkSession.read.schema(spans.schema).parquet(path), key, text, window, digest)


def cut_spans(docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13, digest: bool = False) -> DataFrame:
    """`docs` without the words of those spans that equal the words at their source; see
    `remove_repeats` for the columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(key).cast("bigint").alias("doc_id"))
    if digest:
        packed = docs.select(F.struct(F.col(key), F.col(text)).alias("row"), F.col(key).cast("bigint").alias("doc_id"))
    confirmed = confirmed_spans(packed, spans, 1 if digest else docs.columns.index(text), window)
    joined = packed.join(confirmed, "doc_id", "left").select(F.col(f"row.`{text}`").alias("text"), "spans", "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut, words, removed, digests = [], [], [], []
            for raw, spans in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                gone = np.empty(0, bool)
                if spans:
                    own = _Words(raw)
                    data, end, gone = own.data, own.end, covered_words(own, spans, window)
                if digest:
                    kept = raw.split()
                    words.append(len(kept))
                    removed.append(int(gone.sum()))
                    if gone.any():
                        kept = [kept[i] for i in np.flatnonzero(~gone)]
                    digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
                elif gone.any():
                    before = np.r_[0, end[:-1]]
                    keep = np.ones(len(data) + 1, np.int64)
                    edge = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edge, before[gone], 1)
                    np.add.at(edge, end[gone], -1)
                    keep = np.cumsum(edge)[:-1] == 0
                    cut.append(data[keep].tobytes().decode("utf-8", "replace"))
                else:
                    cut.append(None)
            if digest:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).field(0), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                    ["key", "n_words", "n_removed", "kept_sha256"],
                )
            else:
                yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(cut, pa.string())], ["row", "cut"])

    kind = docs.schema[key].dataType.simpleString()
    if digest:
        return joined.mapInArrow(run, f"key {kind}, n_words bigint, n_removed bigint, kept_sha256 string").withColumnRenamed("key", key)
    row = packed.schema["row"].dataType.simpleString()
    done = joined.mapInArrow(run, f"row {row}, cut string")
    return done.select(*[
        (F.coalesce("cut", F.col(f"row.`{c}`")) if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns
    ])
