"""Quality classifier: random-indexing word vectors, pooled per text, and a small neural network.

Every word has a sparse random index vector; its word vector is the sum of the index vectors of
the words around all its occurrences in the corpus, so words used alike have similar vectors. A
text is the mean of its word vectors. A two-layer network learns from labelled texts, and its
logits are divided by a temperature fitted on texts kept out of the training, so that scores can be
read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from locusforge import session
from locusforge.llm.hashing import (SYMBOL_CLASSES, doc_slices, mix, substring_hashes, text_buffers,
                                    token_bounds)
from locusforge.llm.tables import labelled_texts, sum_over_tasks

WORD_BITS = 14
DIMENSIONS = 32
WINDOW = 2
HIDDEN = 16
TRAINING_TEXTS = 20_000
EPOCHS = 60


def words_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary slots and text numbers of the words of a slice. Runs of punctuation are words."""
    data, offsets = text_buffers(part.column("text"))
    starts, ends, docs = token_bounds(data, offsets, SYMBOL_CLASSES)
    return (substring_hashes(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64), docs


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit context vectors of all vocabulary slots, from every text."""
    # Two signed places of the index vector of each slot.
    bits = mix(np.arange(1, (1 << WORD_BITS) + 1, dtype=np.uint64))
    places = [(bits >> np.uint64(s) & np.uint64(DIMENSIONS - 1)).astype(np.int64) for s in (8, 24)]
    signs = [1.0 - 2.0 * (bits >> np.uint64(s) & np.uint64(1)) for s in (40, 48)]
    width = (1 << WORD_BITS) * DIMENSIONS

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for part in doc_slices(batch):
            words, docs = words_of(part)
            for step in range(1, WINDOW + 1):
                near = docs[step:] == docs[:-step]
                left, right = words[:-step][near], words[step:][near]
                for word, other in ((left, right), (right, left)):
                    for place, sign in zip(places, signs, strict=True):
                        total[:width] += np.bincount(word * DIMENSIONS + place[other], sign[other], width)

    sums = sum_over_tasks(texts.select("text"), width, add).reshape(-1, DIMENSIONS)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(part: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of every text, and the mean inner product of neighbouring words, which is
    high where a text repeats itself. A text without words has zeros."""
    words, docs = words_of(part)
    counts = np.bincount(docs, minlength=part.num_rows)
    out = np.zeros((part.num_rows, vectors.shape[1] + 1))
    full = np.flatnonzero(counts)
    if len(full):
        first = np.cumsum(counts)[full] - counts[full]
        near = docs[1:] == docs[:-1]
        likeness = np.zeros(len(near), np.float32)
        for low in range(0, vectors.shape[1], 8):  # few columns at a time keep the gathered rows small
            own = vectors[words, low:low + 8]
            out[full, low:low + 8] = np.add.reduceat(own, first, axis=0, dtype=np.float64)
            likeness += np.einsum("ij,ij->i", own[1:], own[:-1])
        out[:, -1] = np.bincount(docs[1:][near], likeness[near], part.num_rows)
        out[full] /= counts[full, None]
    return out


@dataclass
class Network:
    """Two layers with tanh between them, on standardised inputs."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def train(x: np.ndarray, y: np.ndarray, seed: int = 3) -> Network:
    """Fit the network by Adam on four fifths of the rows, and the temperature on the rest. With
    one label only, or none, every score is that label's share."""
    rng = np.random.default_rng(seed)
    d = x.shape[1]
    net = Network(x.mean(0) if len(x) else np.zeros(d), x.std(0) + 1e-6 if len(x) else np.ones(d),
                  [rng.normal(0, d ** -0.5, (d, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    if len(np.unique(y)) < 2:
        net.weights[3][0] = 4.0 * (2 * y[0] - 1) if len(y) else 0.0
        return net
    held = rng.random(len(y)) < 0.2
    fit, m, v, step = np.flatnonzero(~held), [0.0] * 4, [0.0] * 4, 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 64)):
            w1, b1, w2, b2 = net.weights
            z = (x[rows] - net.mean) / net.spread
            h = np.tanh(z @ w1 + b1)
            error = (1 / (1 + np.exp(-(h @ w2 + b2[0]))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - h * h)
            slopes = [z.T @ back + 1e-3 * w1, back.sum(0), h.T @ error + 1e-3 * w2, np.array([error.sum()])]
            step += 1
            for i, g in enumerate(slopes):
                m[i] = 0.9 * m[i] + 0.1 * g
                v[i] = 0.999 * v[i] + 0.001 * g * g
                net.weights[i] = net.weights[i] - 0.005 * (m[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    if held.any():
        logits, sign = net.logits(x[held]), 2 * y[held] - 1
        temperatures = np.geomspace(0.25, 8, 41)
        net.temperature = float(temperatures[np.argmin(
            [np.logaddexp(0, -sign * logits / t).mean() for t in temperatures])])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit(texts: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Word vectors from all of ``texts`` (doc_id, text); the network from about ``training_texts`` of those
    in ``labels`` (doc_id, label 0 or 1), whose pooled vectors alone reach the driver."""
    vectors = word_vectors(texts)
    shared = texts.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array([*pool(part, shared.value)], pa.list_(pa.float64()))],
                    ["label", "x"])

    rows, _ = labelled_texts(texts, labels, training_texts)
    found = rows.mapInArrow(pooled, "label int, x array<double>").toArrow()
    table = np.column_stack([found["x"].combine_chunks().flatten().to_numpy().reshape(len(found), DIMENSIONS + 1),
                             found["label"].to_numpy()])
    table = table[np.lexsort(table.T[::-1])]  # whatever the order of the tasks
    return QualityModel(vectors, train(table[:, :-1], table[:, -1]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` with a column quality_score (0 to 1). A null or empty text gets the
    score of a text without words; repeated rows stay."""
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                p = shared.value.network.probability(pool(part, shared.value.vectors))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(p)], [*part.schema.names, "quality_score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))
