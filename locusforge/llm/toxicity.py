"""Toxicity classifier: subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, so a misspelt word shares most vectors with the word
it hides. The n-gram vectors of a text are averaged, word by word, and a softmax layer reads the
mean; vectors and layer are trained together. Trained once, each n-gram contributes a fixed number
to the log odds, so scoring needs no vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from locusforge import session
from locusforge.llm.hashing import doc_slices, mix, substring_hashes, text_buffers, token_bounds
from locusforge.llm.language import LETTER_CLASSES
from locusforge.llm.tables import labelled_texts

SLOT_BITS = 16
SIZES = (3, 5, 7)       # bytes of an n-gram; a word's first and last n-grams are marked as such
DIMENSIONS = 8
TRAINING_TEXTS = 8000
EPOCHS = 6
LEAST_STEPS = 800       # few texts are passed more often
LEAST_TEXTS = 8         # n-grams in fewer training texts teach nothing general
RATE = 0.4              # step of the n-gram vectors
SCALE = 30.0            # a mean over many words is small; the softmax reads it enlarged


def subwords(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Slots of the n-grams of a slice's distinct words with the word each is in; and for every
    word occurrence its distinct word and text number. Digits and signs that stand for letters in
    hidden words count as letters."""
    data, offsets = text_buffers(pc.utf8_lower(part.column("text")))
    starts, ends, docs = token_bounds(data, offsets, CLASSES)
    hashes, first, word = np.unique(substring_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    slots, owner = [hashes], [np.arange(len(hashes))]
    for size in SIZES:
        n = np.maximum(ends - starts - size + 1, 0)
        order = np.argsort(starts)
        own = np.repeat(order, n[order])
        step = np.arange(len(own)) - np.repeat(np.cumsum(n[order]) - n[order], n[order])
        at = starts[own] + step
        edge = (step == 0) + 2 * (at + size == ends[own])
        slots.append(mix(substring_hashes(data, at, at + size) + edge.astype(np.uint64)))
        owner.append(own)
    return (np.concatenate(slots) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.concatenate(owner), word, docs


CLASSES = LETTER_CLASSES.copy()
CLASSES[[*range(48, 58), ord("@"), ord("$")]] = 1


def bags(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text as (text number, slot, weight) with the weights of a text adding up to 1."""
    slots, owner, word, docs = subwords(part)
    grams = np.bincount(owner, minlength=int(owner.max(initial=-1)) + 1)
    order = np.argsort(owner, kind="stable")
    first = np.cumsum(grams) - grams
    pairs, times = np.unique(docs * max(1, len(grams)) + word, return_counts=True)  # word counts of each text
    doc, word = np.divmod(pairs, max(1, len(grams)))
    n = grams[word]
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[word], n)
    words = np.bincount(docs, minlength=part.num_rows)
    weight = np.repeat(times / np.maximum(n, 1) / np.maximum(words[doc], 1), n)
    cell, where = np.unique(np.repeat(doc, n) * (1 << SLOT_BITS) + slots[order][at], return_inverse=True)
    doc, slot = np.divmod(cell, 1 << SLOT_BITS)
    return doc, slot, np.bincount(where, weight, len(cell))


@dataclass
class ToxicityModel:
    contribution: np.ndarray  # of each slot to the log odds
    bias: float

    def probability(self, part: pa.RecordBatch) -> np.ndarray:
        slots, owner, word, docs = subwords(part)
        n = int(owner.max(initial=-1)) + 1
        per_word = np.bincount(owner, self.contribution[slots], n) / np.maximum(np.bincount(owner, minlength=n), 1)
        words = np.maximum(np.bincount(docs, minlength=part.num_rows), 1)
        odds = self.bias + np.bincount(docs, per_word[word], part.num_rows) / words
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit n-gram vectors and softmax together by Adagrad. ``rows`` holds the slots and weights of
    each text. A fifth of the texts is kept out to calibrate the log odds."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, (1 << SLOT_BITS, DIMENSIONS))
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    if len(np.unique(y)) < 2:
        return ToxicityModel(np.zeros(1 << SLOT_BITS), 4.0 * (2 * float(y[0]) - 1) if len(y) else 0.0)
    seen_v, seen_l, seen_b = np.full(len(vectors), 1e-6), np.full(layer.shape, 1e-6), np.full(2, 1e-6)
    texts_with = np.bincount(np.concatenate([s for s, _ in rows]), minlength=len(vectors))
    vectors[texts_with < min(LEAST_TEXTS, len(y) // 10)] = 0
    rows = [(s[keep], w[keep]) for s, w in rows for keep in [vectors[s].any(1)]]
    held = rng.random(len(y)) < 0.2
    fit = np.flatnonzero(~held)
    batches = max(1, len(fit) // 32)
    for _ in range(max(EPOCHS, LEAST_STEPS // batches)):
        for batch in np.array_split(rng.permutation(fit), batches):
            slots = np.concatenate([rows[i][0] for i in batch])
            weights = SCALE * np.concatenate([rows[i][1] for i in batch])
            doc = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            distinct, where = np.unique(slots, return_inverse=True)
            own = vectors[distinct]
            bag = np.zeros((len(batch), len(distinct)))
            bag[doc, where] = weights
            mean = bag @ own
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True)
            error[np.arange(len(batch)), y[batch].astype(int)] -= 1
            error /= len(batch)
            slope = bag.T @ (error @ layer.T)
            slope_l, slope_b = mean.T @ error + 1e-4 * layer, error.sum(0)
            seen_v[distinct] += (slope ** 2).mean(1)
            seen_l += slope_l ** 2
            seen_b += slope_b ** 2
            vectors[distinct] = own - RATE * slope / np.sqrt(seen_v[distinct])[:, None]
            layer -= 0.1 * slope_l / np.sqrt(seen_l)
            bias -= 0.1 * slope_b / np.sqrt(seen_b)
    contribution = SCALE * vectors @ (layer[:, 1] - layer[:, 0])
    odds = np.array([contribution[s] @ w for s, w in rows]) + bias[1] - bias[0]
    scale, shift = calibrate(odds[held], y[held])
    return ToxicityModel(scale * contribution, float(scale * (bias[1] - bias[0]) + shift))


def calibrate(odds: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift of log odds under which they fit the labels best."""
    if len(np.unique(y)) < 2:
        return 1.0, 0.0
    sign = 2 * y - 1
    options = [(a, b) for a in np.geomspace(0.1, 4, 25) for b in np.linspace(-4, 4, 33)]
    return min(options, key=lambda o: np.logaddexp(0, -sign * (o[0] * odds + o[1])).mean())


def fit(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on about ``training_texts`` rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or
    1) covers, half of each label where there are enough; the bias is then set back to the labels' true shares. Tasks turn
    whole texts into bags of a bounded size, and the driver gets only those."""
    session.ship_package(docs.sparkSession)

    def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                doc, slot, weight = bags(part)
                ends = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(slot.astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(weight.astype(np.float32)))],
                    ["label", "slots", "weights"])

    rows, share = labelled_texts(docs, labels, training_texts, balanced=True)
    table = rows.mapInArrow(bagged, "label int, slots array<int>, weights array<float>").toArrow()
    y = table["label"].to_numpy().astype(float)
    bag = [(s.values.to_numpy(), w.values.to_numpy()) for s, w in zip(table["slots"], table["weights"], strict=True)]
    order = sorted(range(len(y)), key=lambda i: (len(bag[i][0]), y[i], bag[i][0][:50].tolist(), bag[i][1][:50].tolist()))
    model = train([bag[i] for i in order], y[order])
    if 0 < y.sum() < len(y):
        model.bias += float(np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean())))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text: doc_id, score (0 to 1). A null or empty text gets the score of
    a text without words; repeated rows stay; other columns are not read."""
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.probability(part))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
