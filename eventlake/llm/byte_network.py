"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters slide over every byte of the text.  The text is cut into chunks
that overlap by one filter width, so no window is lost; each filter's strongest
response in a chunk is kept, and the chunks' responses are combined by mean and
by maximum into one probability.  Since bytes take 256 values, a filter is a
table of one weight for each byte and offset, and its response a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 5
CHUNK = 256
#: Chunks held at a time, which bounds the memory for a text of any length.
BLOCK = 512


def chunks(text: str | None) -> np.ndarray:
    """The text's bytes as rows of ``CHUNK + WIDTH - 1``, each running into the next; empty texts are one row of zeros."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    n = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(n * CHUNK + WIDTH - 1, dtype=np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.as_strided(padded, (n, CHUNK + WIDTH - 1), (CHUNK, 1), writeable=False)


@dataclass
class ByteNetwork:
    filters: np.ndarray  # WIDTH x 256 x filters
    weights: np.ndarray  # for the mean, then for the maximum of each filter
    bias: float

    @classmethod
    def untrained(cls, filters: int, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32), np.zeros(2 * filters, np.float32), 0.0)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's response at every position: rows x CHUNK x filters."""
        total = self.filters[0][rows[:, :CHUNK]]
        for k in range(1, WIDTH):
            total += self.filters[k][rows[:, k : k + CHUNK]]
        return total

    def probability(self, text: str | None) -> float:
        rows = chunks(text)
        best = np.concatenate([self.responses(rows[i : i + BLOCK]).max(axis=1) for i in range(0, len(rows), BLOCK)])
        pooled = np.tanh(best)
        z = np.concatenate([pooled.mean(axis=0), pooled.max(axis=0)]) @ self.weights + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(texts: list[str | None], labels: list[int], filters: int = 16, epochs: int = 6, batch: int = 32, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit by gradient descent (Adam) on the log loss; a filter learns from the window that answered most."""
    net = ByteNetwork.untrained(filters, seed)
    values = [net.filters, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    rows = [chunks(t) for t in texts]
    target = np.asarray(labels, dtype=np.float32)
    draw, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        for part in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // batch)):
            grads = [np.zeros_like(v) for v in values]
            for d in part:
                # Each chunk's best window, found block by block.
                blocks = [net.responses(rows[d][i : i + BLOCK]) for i in range(0, len(rows[d]), BLOCK)]
                at = np.concatenate([b.argmax(axis=1) for b in blocks])
                pooled = np.tanh(np.concatenate([b.max(axis=1) for b in blocks]))
                top, n = pooled.argmax(axis=0), len(pooled)
                features = np.concatenate([pooled.mean(axis=0), pooled.max(axis=0)])
                error = 1 / (1 + np.exp(-np.clip(features @ values[1] + values[2][0], -30, 30))) - target[d]
                grads[1] += error * features
                grads[2] += error
                back = np.repeat(error * values[1][None, :filters] / n, n, axis=0)
                back[top, np.arange(filters)] += error * values[1][filters:]
                back *= 1 - pooled**2
                for k in range(WIDTH):
                    seen = np.take_along_axis(rows[d], at + k, axis=1).astype(np.int64) * filters + np.arange(filters)
                    grads[0][k] += np.bincount(seen.ravel(), back.ravel(), 256 * filters).reshape(256, filters)
            step += 1
            for value, grad, (mean, square) in zip(values, grads, moments, strict=True):
                grad /= len(part)
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(values[0], values[1], float(values[2][0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``(text, label)``: up to ``per_class`` labelled texts of each class, picked by a hash of the id."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("__label"))
    order = F.xxhash64(id_col)
    picked = [known.where(F.col("__label") == c).orderBy(order, id_col).limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))
    return docs.select(id_col, text_col).join(chosen, id_col).select(F.col(text_col).alias("text"), F.col("__label").alias("label"))


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_class: int = 600, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> ByteNetwork:
    """Train on at most ``per_class`` texts of each class, so the sample has a fixed bound.

    Without any labelled text the network is left untrained and scores every text 0.5.
    """
    rows = sorted(
        labelled_sample(docs, labels, per_class, id_col, text_col, label_col).collect(), key=lambda r: (r["label"], r["text"] or "")
    )
    if not rows:
        return ByteNetwork.untrained(1, 0)
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_quality(docs: DataFrame, network: ByteNetwork, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the probability that a text is good.  Null texts score as empty ones do; a column of that name is replaced."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([network.probability(t) for t in batch], dtype="float64")

    return docs.withColumn(out, score(text_col))
