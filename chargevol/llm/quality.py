"""Scoring the quality of texts with a small convolutional network over bytes.

The network reads a whole text as UTF-8 bytes.  Learned filters look at five bytes at a
time; within each chunk of the text every filter keeps its strongest response.  Chunks
overlap by half.  A small layer turns each chunk's responses into features, whose mean
over all chunks gives one probability.

The network is written in numpy.  It is trained on the driver with a bounded sample of
labelled texts, and applied by Spark's tasks to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm.tables import released, runs, table, texts

WIDTH, FILTERS, HIDDEN = 5, 16, 16

# Half a chunk, in bytes.
HALF = 256

# Texts and characters scored together.
SCORED_TEXTS, SCORED_CHARACTERS = 200, 400_000

# The sample a model learns from: so many texts of at most so many characters.
TRAINING_TEXTS, TRAINING_CHARS = 3000, 50_000
EPOCHS, BATCH, RATE = 12, 32, 0.01

# Bytes whose responses are held at a time.
BLOCK_HALVES = 1024

# Score from which a text counts as good.
GOOD = 0.7


@dataclass
class Layout:
    """Texts as rows of half chunks, with the first bytes of the next half at each row's end."""

    rows: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts_: list[str]) -> Layout:
        data = [t.encode("utf-8", "replace") for t in texts_]
        count = np.array([max(1, -(-len(d) // HALF)) for d in data])
        flat = np.frombuffer(b"".join(d.ljust(n * HALF, b"\0") for d, n in zip(data, count)), "uint8").reshape(-1, HALF)
        first = np.cumsum(count) - count
        after = np.vstack([flat[1:, : WIDTH - 1], np.zeros((1, WIDTH - 1), "uint8")])
        after[first + count - 1] = 0
        return cls(np.hstack([flat, after]), first, count)

    def chunks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The halves of each chunk, and each chunk's text.  A text of one half is one chunk."""
        owner = np.repeat(np.arange(len(self.count)), np.maximum(self.count - 1, 1))
        starts = np.cumsum(np.maximum(self.count - 1, 1)) - np.maximum(self.count - 1, 1)
        left = np.arange(len(owner)) - starts[owner] + self.first[owner]
        return left, np.minimum(left + 1, self.first[owner] + self.count[owner] - 1), owner


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ByteNetwork:
    """``weights``: filters by place and byte, their bias, the chunk layer and the output layer.

    ``trained`` tells whether these were fitted to any text.
    """

    def __init__(self, seed: int = 0):
        self.trained = False
        random = np.random.default_rng(seed)
        shapes = [(WIDTH, 256, FILTERS), (FILTERS,), (FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        scales = [0.1, 0, FILTERS**-0.5, 0, HIDDEN**-0.5, 0]
        self.weights = [(random.standard_normal(s) * k).astype("float32") for s, k in zip(shapes, scales)]

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's response at each place of each half."""
        filters = self.weights[0]
        out = filters[0][rows[:, :HALF]]
        for place in range(1, WIDTH):
            out += filters[place][rows[:, place:place + HALF]]
        return out

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        parts = [self.responses(rows[i:i + BLOCK_HALVES]).max(axis=1) for i in range(0, len(rows), BLOCK_HALVES)]
        return np.concatenate(parts)

    def _head(self, strongest: np.ndarray, owner: np.ndarray, texts_: int):
        _, bias, inner, inner_bias, outer, outer_bias = self.weights
        active = np.maximum(strongest + bias, 0)
        hidden = np.maximum(active @ inner + inner_bias, 0)
        share = 1 / np.bincount(owner, minlength=texts_)
        mean = np.zeros((texts_, HIDDEN))
        np.add.at(mean, owner, hidden * share[owner, None])
        return active, hidden, share, mean, sigmoid(mean @ outer + outer_bias)

    def scores(self, texts_: list[str]) -> np.ndarray:
        if not texts_:
            return np.zeros(0)
        layout = Layout.of(texts_)
        left, right, owner = layout.chunks()
        pooled = self.pooled(layout.rows)
        return self._head(np.maximum(pooled[left], pooled[right]), owner, len(texts_))[-1]

    def gradients(self, texts_: list[str], labels: np.ndarray) -> list[np.ndarray]:
        layout = Layout.of(texts_)
        left, right, owner = layout.chunks()
        responses = self.responses(layout.rows)
        places = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, places[:, None], axis=1)[:, 0]
        active, hidden, share, mean, score = self._head(np.maximum(pooled[left], pooled[right]), owner, len(texts_))
        _, _, inner, _, outer, _ = self.weights
        error = (score - labels) / len(texts_)
        to_hidden = error[owner, None] * share[owner, None] * outer * (hidden > 0)
        to_active = to_hidden @ inner.T * (active > 0)
        half = np.where(pooled[left] >= pooled[right], left[:, None], right[:, None])
        which = np.broadcast_to(np.arange(FILTERS), half.shape)
        at = places[half, which]
        to_filters = np.zeros_like(self.weights[0])
        for place in range(WIDTH):
            np.add.at(to_filters[place], (layout.rows[half, at + place], which), to_active)
        return [to_filters, to_active.sum(axis=0), active.T @ to_hidden, to_hidden.sum(axis=0), mean.T @ error, error.sum(keepdims=True)]

    def fit(self, texts_: list[str], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> ByteNetwork:
        """Trains with Adam on the logistic loss."""
        self.trained = self.trained or len(texts_) > 0
        random = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = random.permutation(len(texts_))
            for start in range(0, len(order), BATCH):
                some, step = order[start:start + BATCH], step + 1
                rate = RATE * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for w, m, v, g in zip(self.weights, first, second, self.gradients([texts_[i] for i in some], labels[some])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= (rate * m / (np.sqrt(v) + 1e-8)).astype("float32")
        return self


def held_out() -> Column:
    """A quarter of all documents, told by id, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network fitted to ``labels`` (``doc_id, quality``) outside the held-out quarter.

    The sample takes the texts whose ids have the smallest hashes.  Without labelled
    texts the network stays untrained.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    sample = usable.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_TEXTS)
    known = texts(docs).where(F.length("text") <= TRAINING_CHARS).join(F.broadcast(sample), "doc_id").toPandas()
    known = known.sort_values(["doc_id", "text"])
    return ByteNetwork().fit(known["text"].tolist(), known["quality"].to_numpy("float64"))


def score(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The documents with their ``score`` from 0 to 1, in place of any column of that name.

    Nothing but the text enters the score; a missing text counts as an empty one.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            some = batch.tolist()
            parts = [network.scores(some[part]) for part in runs(some, SCORED_TEXTS, SCORED_CHARACTERS)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0), dtype="float64")

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return released(run)(batches)

    return docs.withColumn("score", scores(F.coalesce("text", F.lit(""))))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document, and whether it counts as good."""
    docs = table(spark, folder, "documents")
    found = score(docs.select("doc_id", "text"), train(docs, table(spark, folder, "labels")))
    good = (F.col("score") >= GOOD).cast("int")
    return found.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))
