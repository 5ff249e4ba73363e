"""Words of raw UTF-8 texts, split and hashed a block at a time with numpy.

A word is a longest run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), so texts never
have to be decoded. All functions run inside Spark tasks on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.empty(n, np.uint64)
    out[0] = 1
    filled = 1
    while filled < n:
        step = np.uint64(pow(base, filled, 1 << 64))
        more = min(filled, n - filled)
        out[filled : filled + more] = out[:more] * step
        filled += more
    return out


class _Rolling:
    """Polynomial hashes of every slice of an array from running sums."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def prepare(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(1 << 12, 1 << int(n).bit_length())
            self.up = _powers(_BASE, size)
            self.down = _powers(pow(_BASE, -1, 1 << 64), size)

    def slices(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        self.prepare(len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self.down[start])


_rolling = _Rolling()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a byte array."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, worked out over blocks of about a megabyte."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + BLOCK_BYTES, "right")))
        block = data[base : end[to - 1]].astype(np.uint64) + np.uint64(1)
        out[at:to] = _rolling.slices(block, start[at:to] - base, end[at:to] - base)
        at = to
    return out


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every k consecutive values; empty if there are fewer than k."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + hashes[j : j + n]
    return mix(total)


class Texts(NamedTuple):
    """Texts laid end to end, a line feed after each, and their words."""

    rows: slice  # which rows of the batch
    data: np.ndarray  # bytes
    bounds: np.ndarray  # of text i: bounds[i] to bounds[i + 1] - 1
    start: np.ndarray  # of each word
    end: np.ndarray
    first: np.ndarray  # words of text i: first[i] to first[i + 1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def text_blocks(column: pa.Array, block_bytes: int = 4 * BLOCK_BYTES) -> Iterator[Texts]:
    """Whole texts in groups of about `block_bytes`; a longer text is a group of its own."""
    texts = text_bytes(column)
    at = 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) < block_bytes):
            size += len(texts[to]) + 1
            to += 1
        data = np.frombuffer(b"\n".join(texts[at:to]) + b"\n", np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts[at:to]])])
        start, end = word_bounds(data)
        yield Texts(slice(at, to), data, bounds, start, end, np.searchsorted(start, bounds))
        at = to
