"""A small convolutional network over bytes that scores the quality of texts.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned
filters slide over each chunk, and each keeps its strongest answer there. The mean and
the maximum of these over all chunks go through one hidden layer into one probability.
Numpy does the arithmetic: a text of any length takes a pass over its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.llm.worker_cache import kept

CHUNK, OVERLAP = 512, 64
WIDTH, STRIDE = 8, 4      # of a filter
DEPTH, FILTERS, HIDDEN = 6, 32, 16
CHUNKS_AT_ONCE = 512


def chunks_of(text: str | None) -> np.ndarray:
    """Overlapping chunks of a text's bytes, the last one padded with zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), "u1")
    step = CHUNK - OVERLAP
    n = max(1, math.ceil((len(data) - OVERLAP) / step))
    padded = np.zeros(n * step + OVERLAP, "u1")
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    letters: np.ndarray    # 256 x DEPTH: what a byte means
    filters: np.ndarray    # WIDTH * DEPTH x FILTERS
    biases: np.ndarray
    hidden: np.ndarray     # 2 * FILTERS + 1 x HIDDEN
    output: np.ndarray     # HIDDEN + 1

    @classmethod
    def new(cls, seed: int = 5) -> ByteNetwork:
        r = np.random.default_rng(seed)
        shapes = ((256, DEPTH, 1.0), (WIDTH * DEPTH, FILTERS, (WIDTH * DEPTH) ** -0.5), (1, FILTERS, 0.0),
                  (2 * FILTERS + 1, HIDDEN, (2 * FILTERS) ** -0.5), (1, HIDDEN + 1, HIDDEN ** -0.5))
        made = [(r.normal(size=(a, b)) * scale).astype("f4") for a, b, scale in shapes]
        return cls(made[0], made[1], made[2][0], made[3], made[4][0])

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each chunk, and the window it came from."""
        places = (CHUNK - WIDTH) // STRIDE + 1
        best, where = np.empty((len(chunks), FILTERS), "f4"), np.empty((len(chunks), FILTERS), "i8")
        for start in range(0, len(chunks), CHUNKS_AT_ONCE):
            meant = self.letters[chunks[start:start + CHUNKS_AT_ONCE]].reshape(-1, CHUNK * DEPTH)
            windows = np.lib.stride_tricks.sliding_window_view(meant, WIDTH * DEPTH, axis=1)[:, ::STRIDE * DEPTH]
            answers = (windows.reshape(-1, WIDTH * DEPTH) @ self.filters).reshape(-1, places, FILTERS)
            rows = slice(start, start + len(answers))
            where[rows] = answers.argmax(axis=1)
            best[rows] = np.take_along_axis(answers, where[rows][:, None], axis=1)[:, 0]
        return np.maximum(best + self.biases, 0), where

    def pool(self, chunks: list[np.ndarray]) -> tuple[np.ndarray, tuple]:
        """Per text the mean and maximum over its chunks, and a constant."""
        sizes = np.array([*map(len, chunks)])
        starts = np.cumsum(sizes) - sizes
        every = np.concatenate(chunks)
        best, where = self.strongest(every)
        mean = np.add.reduceat(best, starts, axis=0) / sizes[:, None].astype("f4")
        most = np.maximum.reduceat(best, starts, axis=0)
        pooled = np.hstack([mean, most, np.ones((len(sizes), 1), "f4")])
        return pooled, (sizes, every, best, where, most)

    def logits(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(pooled @ self.hidden, 0)
        return inner @ self.output[:-1] + self.output[-1], inner

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of label 1 for every text."""
        found = []
        for start in range(0, len(texts), 500):
            pooled, _ = self.pool([chunks_of(t) for t in texts[start:start + 500]])
            found.append(self.logits(pooled)[0])
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *found]), -30, 30)))

    def slopes(self, chunks: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of :meth:`parts`."""
        pooled, (sizes, every, best, where, most) = self.pool(chunks)
        logits, inner = self.logits(pooled)
        error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)).astype("f4")
        output = np.append(error @ inner, error.sum())
        back = np.outer(error, self.output[:-1]) * (inner > 0)
        hidden = pooled.T @ back
        into = back @ self.hidden.T
        text = np.repeat(np.arange(len(sizes)), sizes)
        is_most = best == most[text]
        # overlapping chunks may share the strongest window, and then share its slope
        is_most = is_most / np.add.reduceat(is_most, np.cumsum(sizes) - sizes, axis=0, dtype="f4")[text]
        slope = (into[text, :FILTERS] / sizes[text, None] + into[text, FILTERS:-1] * is_most) * (best > 0)
        # only the strongest windows take part
        first = where * STRIDE
        seen = every[np.arange(len(every))[:, None, None], first[:, :, None] + np.arange(WIDTH)]
        meant = self.letters[seen].reshape(len(every), FILTERS, -1)
        filters = np.einsum("cf,cfk->kf", slope, meant)
        per_letter = (slope[:, :, None] * self.filters.T).reshape(-1, DEPTH)
        letters = np.stack([np.bincount(seen.ravel(), per_letter[:, d], 256) for d in range(DEPTH)], axis=1)
        return [letters, filters, slope.sum(axis=0), hidden, output]

    def parts(self) -> list[np.ndarray]:
        return [self.letters, self.filters, self.biases, self.hidden, self.output]


def train(texts: Sequence[str | None], labels: Sequence[int], steps: int = 900, batch: int = 48,
          rate: float = 0.004, seed: int = 5) -> ByteNetwork:
    """Fit by Adam on random batches of whole texts."""
    net, r = ByteNetwork.new(seed), np.random.default_rng(seed)
    chunks, y = [chunks_of(t) for t in texts], np.asarray(labels, "f4")
    share = min(max(float(y.mean()) if len(y) else 0.5, 0.01), 0.99)
    net.output[-1] = math.log(share / (1 - share))
    if len({*labels}) < 2:
        net.output[:-1] = 0
        return net
    moments = [(np.zeros(p.shape), np.zeros(p.shape)) for p in net.parts()]
    for step in range(1, steps + 1):
        rows = r.choice(len(y), min(batch, len(y)), replace=False)
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for part, slope, (m, v) in zip(net.parts(), net.slopes([chunks[i] for i in rows], y[rows]), moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            part -= (now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype("f4")
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> ByteNetwork:
    """Learn from labelled documents (``doc_id``, ``quality`` 0 or 1).

    At most ``sample`` of them are used, picked by a hash of their id. Labels that are
    null, or of no document, are left out; without any label every score is 0.5.
    """
    picked = (labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text IS NOT NULL").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], [r.quality for r in rows])


def score_quality(docs: DataFrame, network: ByteNetwork, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Null texts are scored like empty ones. Columns of the added names are replaced.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(network), uuid4().hex

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # frees what the worker has kept for an earlier step
        own = kept(("quality", name), lambda: shared.value)
        for texts in batches:
            yield pd.Series(own.score(texts.tolist()), dtype=float)

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)))
