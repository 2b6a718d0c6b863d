"""Language identification by word frequencies, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language. An unseen word is scored
by its longest character n-grams that were seen, down to single letters. Words are counted one by
one, by their 64-bit hashes, so that an unseen word is known as such in any vocabulary; n-grams are
counted in hashed tables of a fixed size per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge import session
from locusforge.llm.hashing import doc_slices, substring_hashes, text_buffers, token_bounds
from locusforge.llm.tables import sum_over_tasks

GRAM_BITS = 15
GRAM_SIZES = (4, 3, 2, 1)
WIDTH = len(GRAM_SIZES) << GRAM_BITS  # n-gram counters of one language
SMOOTHING = 0.5
CERTAIN_WORDS = 20.0  # evidence counts as that of at most so many words

# Letters are one class: ASCII letters and every byte of other characters. All else separates.
LETTER_CLASSES = np.zeros(256, np.uint8)
LETTER_CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def distinct_words(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Lower-cased text bytes of a slice, bounds and hashes of its distinct words, and for every
    word occurrence its text number and its distinct word."""
    data, offsets = text_buffers(pc.utf8_lower(part.column("text")))
    starts, ends, docs = token_bounds(data, offsets, LETTER_CLASSES)
    hashes, first, word = np.unique(substring_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return data, starts[first], ends[first], hashes, docs, word


def gram_slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counter numbers of the words' n-grams of ``size`` characters, and the words they are in."""
    order = np.argsort(starts)
    is_start = np.append((data & 0xC0) != 0x80, True)
    chars = np.flatnonzero(is_start)
    low, high = np.searchsorted(chars, starts[order]), np.searchsorted(chars, ends[order])
    counts = np.maximum(high - low - size + 1, 0)
    word = np.repeat(np.arange(len(order)), counts)
    at = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + low[word]
    slots = substring_hashes(data, chars[at], chars[at + size]) >> np.uint64(64 - GRAM_BITS)
    return slots.astype(np.int64) + (GRAM_SIZES.index(size) << GRAM_BITS), order[word]


@dataclass
class LanguageModel:
    languages: list[str]
    known: np.ndarray        # hash of a word for each language that has it, ascending
    known_in: np.ndarray     # that language
    known_score: np.ndarray  # and the word's log frequency in it
    absent: np.ndarray       # log frequency in each language of a word that only others have
    scores: np.ndarray       # log frequency by n-gram counter and language
    seen: np.ndarray         # whether training met the counter

    def words(self, data, starts, ends, hashes) -> np.ndarray:
        """Log frequency of each word in each language."""
        low = np.searchsorted(self.known, hashes)
        entries = np.searchsorted(self.known, hashes, "right") - low
        of = np.repeat(np.arange(len(hashes)), entries)
        at = np.arange(len(of)) - np.repeat(np.cumsum(entries) - entries, entries) + low[of]
        out = np.tile(self.absent, (len(hashes), 1))
        out[of, self.known_in[at]] = self.known_score[at]
        open_ = entries == 0
        for size in GRAM_SIZES:
            left = np.flatnonzero(open_)
            if not len(left):
                break
            grams, word = gram_slots(data, starts[left], ends[left], size)
            known = self.seen[grams]
            grams, word = grams[known], left[word[known]]
            n = np.bincount(word, minlength=len(hashes))
            hit = n > 0
            for j in range(len(self.languages)):
                total = np.bincount(word, self.scores[grams, j], len(hashes))
                out[hit, j] = total[hit] / n[hit]
            open_ &= ~hit
        out[open_] = 0.0
        return out

    def predict(self, part: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
        rows = part.num_rows
        has_letter = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        if not self.languages:
            return ["und"] * rows, np.zeros(rows)
        data, starts, ends, hashes, docs, word = distinct_words(part)
        per_word = self.words(data, starts, ends, hashes)
        counts = np.bincount(docs, minlength=rows)
        sums = np.stack([np.bincount(docs, per_word[word, j], rows) for j in range(len(self.languages))], 1)
        sums = sums * (np.minimum(counts, CERTAIN_WORDS) / np.maximum(counts, 1))[:, None]
        best = sums.argmax(1)
        odds = np.exp(sums - sums.max(1, keepdims=True))
        score = np.where(has_letter, 1 / odds.sum(1), 0.0)
        return [self.languages[b] if ok else "und" for b, ok in zip(best, has_letter, strict=True)], score


def fit(labelled: DataFrame) -> LanguageModel:
    """Count the words and n-grams of every text (columns text, lang) with a language."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 6)
    number = {name: i for i, name in enumerate(languages)}

    def by_language(batch: pa.RecordBatch) -> Iterator[tuple]:
        """For each slice and language: the language, and count, bounds and hashes of its words."""
        for part in doc_slices(batch):
            lang = np.array([number[x] for x in part.column("lang").to_pylist()])
            data, starts, ends, hashes, docs, word = distinct_words(part)
            for j in np.unique(lang):
                n = np.bincount(word[lang[docs] == j], minlength=len(hashes))
                own = np.flatnonzero(n)
                yield j, n[own], data, starts[own], ends[own], hashes[own]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for j, n, _, _, _, hashes in by_language(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(n), j, np.int32)), pa.array(n)],
                    ["word", "lang", "n"])

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for j, n, data, starts, ends, _ in by_language(batch):
            for size in GRAM_SIZES:
                grams, w = gram_slots(data, starts, ends, size)
                total[j * WIDTH:(j + 1) * WIDTH] += np.bincount(grams, n[w], WIDTH)

    session.ship_package(labelled.sparkSession)
    words = (labelled.mapInArrow(count_words, "word bigint, lang int, n bigint")
             .groupBy("word", "lang").agg(F.sum("n").alias("n")).toArrow())
    known, known_in, n = (words[c].to_numpy() for c in ("word", "lang", "n"))
    order = np.argsort(known.view(np.uint64))
    known, known_in, n = known.view(np.uint64)[order], known_in[order].astype(np.int16), n[order]
    distinct = np.count_nonzero(np.diff(known)) + 1
    totals = np.bincount(known_in, n, len(languages)) + SMOOTHING * distinct

    counts = sum_over_tasks(labelled, len(languages) * WIDTH, add).reshape(len(languages), WIDTH).T
    tables = counts.reshape(len(GRAM_SIZES), -1, len(languages)) + SMOOTHING
    scores = np.log(tables / tables.sum(1, keepdims=True)).reshape(counts.shape).astype(np.float32)
    return LanguageModel(
        languages, known, known_in, np.log((n + SMOOTHING) / totals[known_in]).astype(np.float32),
        np.log(SMOOTHING / totals).astype(np.float32), scores, counts.sum(1) > 0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every text: doc_id, lang_pred, score (0 to 1).

    A text that is null or has no letter is "und" with score 0, as is every text where the model
    has no language. Repeated rows stay; other columns are not read.
    """
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                names, scores = shared.value.predict(part)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
