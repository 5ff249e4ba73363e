"""A quality classifier that reads raw bytes: a small convolutional network in numpy.

Every byte has a learned vector. Learned filters slide over all bytes of a text, which
is read in overlapping chunks so that no position is skipped; each filter keeps its
largest response over the whole text, and a logistic layer combines these into one
probability. It is fitted on a bounded sample and applied by Arrow batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordhoard.llm.attach import attach_from_text
from wordhoard.llm.labelled import collect_texts, labelled_texts
from wordhoard.llm.words import text_bytes

CHUNK = 1 << 15


@dataclass
class ByteConvNet:
    embed: np.ndarray  # 256 bytes x size
    filters: np.ndarray  # width * size x filters
    bias: np.ndarray  # of each filter
    weights: np.ndarray  # of each pooled response
    offset: np.ndarray  # one value

    @classmethod
    def new(cls, size: int = 4, width: int = 5, filters: int = 16, seed: int = 7) -> ByteConvNet:
        r = np.random.default_rng(seed)
        scale = (2 / (size * width)) ** 0.5
        arrays = r.normal(size=(256, size)), r.normal(size=(width * size, filters)) * scale, np.zeros(filters), r.normal(size=filters) * 0.1, np.zeros(1)
        return cls(*(x.astype(np.float32) for x in arrays))

    @property
    def width(self) -> int:
        return len(self.filters) // self.embed.shape[1]

    def windows(self, data: np.ndarray) -> np.ndarray:
        """The byte vectors under the filters at each position."""
        size = self.embed.shape[1]
        flat = self.embed[data].ravel()
        return np.lib.stride_tricks.as_strided(flat, (len(data) - self.width + 1, self.width * size), (flat.strides[0] * size, flat.strides[0]))

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response over the whole text, and its position."""
        data = np.frombuffer(text + bytes(self.width - 1 + (not text)), np.uint8)
        top = np.full(self.filters.shape[1], -np.inf, np.float32)
        where = np.zeros(len(top), np.int64)
        for at in range(0, len(data) - self.width + 1, CHUNK):
            response = self.windows(data[at : at + CHUNK + self.width - 1]) @ self.filters
            best = response.argmax(axis=0)
            value = response[best, np.arange(len(top))]
            where = np.where(value > top, best + at, where)
            top = np.maximum(top, value)
        return np.maximum(top + self.bias, 0), where

    def score(self, text: bytes) -> float:
        """Probability of label 1."""
        return float(1 / (1 + np.exp(-np.clip(self.pooled(text)[0] @ self.weights + self.offset[0], -30, 30))))

    def fit(self, texts: list[bytes], labels: list[int], epochs: int = 12, batch: int = 32, rate: float = 0.01) -> ByteConvNet:
        """Adam on the logistic loss, both classes weighted alike. Only the windows with
        the largest responses carry a gradient."""
        y = np.array(labels, np.float32)
        share = np.clip(y.mean(), 0.02, 0.98) if len(y) else 0.5
        weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
        parameters = [self.embed, self.filters, self.bias, self.weights, self.offset]
        first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        r, step = np.random.default_rng(1), 0
        for epoch in range(epochs):
            for rows in np.array_split(r.permutation(len(texts)), max(1, len(texts) // batch)):
                grads = [np.zeros_like(p) for p in parameters]
                for i in rows:
                    features, where = self.pooled(texts[i])
                    miss = weight[i] * (1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset[0], -30, 30))) - y[i])
                    grads[3] += miss * features
                    grads[4] += miss
                    back = miss * self.weights * (features > 0)
                    data = np.frombuffer(texts[i] + bytes(self.width), np.uint8)
                    seen = data[where[:, None] + np.arange(self.width)]
                    grads[1] += self.embed[seen].reshape(len(where), -1).T * back
                    grads[2] += back
                    np.add.at(grads[0], seen, (self.filters * back).T.reshape(*seen.shape, -1))
                step += 1
                for p, g, m, v in zip(parameters, grads, first, second):
                    g /= max(len(rows), 1)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (0.3 if epoch * 3 >= epochs * 2 else 1) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 2000, total_bytes: int = 16_000_000
) -> ByteConvNet:
    """Fit on at most `rows` labelled documents with `total_bytes` of text together, none
    held out. Without both labels among them the network stays as it starts, near one half."""
    sample = collect_texts(labelled_texts(docs, labels, label, rows), total_bytes)
    net = ByteConvNet.new()
    if len({label for _, label in sample}) == 2:
        net.fit([text.encode() for text, _ in sample], [label for _, label in sample])
    return net


def score_texts(docs: DataFrame, net: ByteConvNet, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with a column `score`, which replaces one of that name. Null texts score
    like empty ones."""

    def scores(column: pa.Array) -> pa.Array:
        return pa.array([net.score(x) for x in text_bytes(column)], pa.float64())

    return attach_from_text(docs, text, score, "double", scores)
