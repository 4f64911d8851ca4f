"""Quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Every feature has a weight and a short vector; a pair of features adds the
product of their vectors.  All pairs together cost linear time, because

    sum over pairs <v_i, v_j> x_i x_j = ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, punctuation
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BUCKETS = 1 << 16  # hashed words
LEVELS = 12  # steps of each statistic
FACTORS = 8
# The machine is fitted on at most this many labelled documents, so that the sample fits the driver.
SAMPLE = 10_000
EPOCHS, BATCH, RATE, DECAY = 8, 256, 0.1, 1e-5
BLOCK = 500

EVERY = bytes(range(256))
GROUPS = [bytes(set(EVERY) - set(kept.encode())) for kept in (ascii_uppercase, digits, punctuation, ascii_letters)]
STATISTICS = len(GROUPS) + 5
FEATURES = BUCKETS + STATISTICS * LEVELS


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; ``n_chars`` is its recorded length, if known."""
    data = (text or "").encode()
    words = data.lower().split()
    different = set(words)
    size, many = max(1, len(data)), max(1, len(words))
    shares = [len(data.translate(None, others)) / size for others in GROUPS]
    shares += [len(different) / many, min(1.0, size / many / 24), min(1.0, 20 * data.count(b"\n") / size)]
    levels = [int(s * (LEVELS - 1)) for s in shares]
    known = n_chars is not None and n_chars == n_chars and n_chars > 0
    levels += [min(LEVELS - 1, int(np.log2(n) / 2)) for n in (many, n_chars if known else 1)]
    ids = np.fromiter((crc32(w) & (BUCKETS - 1) for w in different), np.int32, len(different))
    steps = BUCKETS + LEVELS * np.arange(STATISTICS) + levels
    values = np.full(len(ids) + STATISTICS, 1 / np.sqrt(STATISTICS), np.float32)
    values[: len(ids)] = 1 / np.sqrt(max(1, len(ids)))
    return np.concatenate([ids, steps]).astype(np.int32), values


@dataclass
class Machine:
    bias: float
    weights: np.ndarray  # (features,)
    vectors: np.ndarray  # (features, factors)

    def parts(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
        """Raw scores, and what the gradient needs again."""
        ids, x = (np.concatenate(c) for c in zip(*rows))
        sizes = np.array([len(r[0]) for r in rows])
        starts = np.cumsum(sizes) - sizes
        scaled = self.vectors[ids] * x[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2).sum(1) - np.add.reduceat((scaled**2).sum(1), starts)
        return self.bias + np.add.reduceat(self.weights[ids] * x, starts) + pairs / 2, ids, x, sizes, scaled, sums

    def predict(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(rows)[0], -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 3) -> Machine:
    """Fit by AdaGrad on the logistic loss; both labels weigh the same in total."""
    draw = np.random.default_rng(seed)
    machine = Machine(0.0, np.zeros(FEATURES, np.float32), draw.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the known label's share, smoothed
        machine.vectors[:] = 0
        machine.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        return machine
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    past_w, past_v = np.full(FEATURES, 1e-6, np.float32), np.full((FEATURES, FACTORS), 1e-6, np.float32)
    for _ in range(EPOCHS):
        order = draw.permutation(len(rows))
        for chosen in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            raw, ids, x, sizes, scaled, sums = machine.parts([rows[i] for i in chosen])
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * weight[chosen] / len(chosen)
            pull = np.repeat(error, sizes).astype(np.float32) * x
            used, where = np.unique(ids, return_inverse=True)
            slope_w = np.bincount(where, pull, len(used)) + DECAY * machine.weights[used]
            slope_v = DECAY * machine.vectors[used]
            np.add.at(slope_v, where, pull[:, None] * (np.repeat(sums, sizes, 0) - scaled))
            past_w[used] += slope_w**2
            past_v[used] += slope_v**2
            machine.weights[used] -= RATE * slope_w / np.sqrt(past_w[used])
            machine.vectors[used] -= RATE * slope_v / np.sqrt(past_v[used])
            machine.bias -= RATE * float(error.sum())
    return machine


def _with_length(docs: DataFrame) -> Column:
    return docs["n_chars"].cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def train(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on up to ``SAMPLE`` documents with a 0 or 1 in ``labels.quality``, chosen by a hash of their id."""
    chosen = (
        labels.where(labels["quality"].isin(0, 1) & labels["doc_id"].isNotNull()).groupBy("doc_id")
        .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    )

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [features(t, n) for t, n in zip(frame["text"], frame["size"])]
            yield pd.DataFrame({"quality": frame["quality"], "ids": [r[0].tobytes() for r in rows],
                                "x": [r[1].tobytes() for r in rows]})

    texts = docs.select("doc_id", "text", _with_length(docs).alias("size")).join(F.broadcast(chosen), "doc_id")
    found = texts.mapInPandas(batches, "quality int, ids binary, x binary").collect()
    rows = [(np.frombuffer(r.ids, np.int32), np.frombuffer(r.x, np.float32)) for r in found]
    return fit(rows, np.array([r.quality for r in found], np.float64))


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """Per document row: ``doc_id`` and ``score``, from 0 to 1; higher means that quality 1 is likelier.

    The whole text counts.  NULL and empty texts are scored by their
    statistics.  A missing or NULL ``n_chars`` counts as unknown; copies get
    equal scores; all other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), BLOCK):
                part = frame.iloc[i : i + BLOCK]
                rows = [features(t, n) for t, n in zip(part["text"], part["size"])]
                yield part[["doc_id"]].assign(score=shared.value.predict(rows).astype(float))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _with_length(docs).alias("size")).mapInPandas(
        batches, f"doc_id {kind}, score double")
