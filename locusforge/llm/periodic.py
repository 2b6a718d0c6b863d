"""Periodic runs: stretches of words that repeat themselves with a fixed period, as looping generators
and broken scrapers leave them.

Seed and extend on diagonals. A run of period q is a stretch of words that equal the words q places on,
so it lies on the diagonal of lag q, over at least max(12 - q, q) words. All k-grams of the shortest
overlap that a range of lags guarantees are indexed: 6 words for lags 1 to 7, then k for lags k to
2k - 1 with k = 8, 16, 32 and so on. Two places of one text with the same k-gram at such a lag are a
seed. Seeds are extended along their diagonal as far as the words agree; a table of the furthest word
covered on each lag skips seeds that an earlier extension has passed.

Where k-grams repeat within k / 2 words they sit in a run of shorter period, and only the last of them
is paired: the text before it holds no run of the longer period that this pair or a k-gram without such
a repeat doesn't find. That keeps the seeds of a text in proportion to its words.

Each text is handled in its own task, with numpy over all texts of a slice, so nothing is shuffled.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusforge import session
from locusforge.llm.hashing import (BASE_INVERSE, BYTE_CODES, U64, doc_slices, mix, powers, substring_hashes,
                                    text_buffers, token_bounds)

SHORTEST = 12  # words of a run, and it holds its period twice at least


def _seeds(sums: np.ndarray, docs: np.ndarray, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags (from ``low``, below ``high``) of k-grams that occur again in their text."""
    at = np.flatnonzero(docs[:len(docs) - k + 1] == docs[k - 1:])
    grams = mix((sums[at + k] - sums[at]) * powers(len(docs) + 1, BASE_INVERSE)[at]) ^ mix(docs[at].astype(U64) + U64(1))
    order = np.argsort(grams, kind="stable")
    at, grams = at[order], grams[order]
    same = grams[1:] == grams[:-1]
    # Equal grams lie together in order of place; groups are set so far apart that lags can't cross them.
    line = np.concatenate([[0], np.cumsum(~same)]) * (len(docs) + high) + at if len(at) else at
    first = np.arange(len(at))
    if k >= 8:
        crowded = np.zeros(len(at), bool)
        crowded[:-1] = same & (at[1:] - at[:-1] <= k // 2)
        first = first[~crowded]
    begin = np.searchsorted(line, line[first] + low)
    partners = np.searchsorted(line, line[first] + high) - begin
    first, begin, partners = (x[partners > 0] for x in (first, begin, partners))
    second = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(begin, partners)
    places = at[np.repeat(first, partners)]
    return places, at[second] - places


def _agreeing(words: np.ndarray, a: int, b: int, most: int, step: int) -> int:
    """How many words from places a and b on agree, going up (step 1) or down (step -1)."""
    done, size = 0, 16
    while done < most:
        size = min(2 * size, most - done)
        if step > 0:
            differ = words[a + done:a + done + size] != words[b + done:b + done + size]
        else:
            differ = (words[a - done - size + 1:a - done + 1] != words[b - done - size + 1:b - done + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done += size
    return done


def _prime_factors(n: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return found + [n] * (n > 1)


def find_runs(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, start, length, period) of every run. ``words`` holds hashes of the words of all texts, those
    of text i from ``first[i]`` to ``first[i + 1]``; start counts from the text's own first word."""
    counts = np.diff(first)
    docs = np.repeat(np.arange(len(counts)), counts)
    places, lags = [], []
    k, low = 6, 1
    while len(words) and counts.max() >= max(SHORTEST, 2 * low):
        high = max(8, 2 * k) if low > 1 else 8
        long_enough = np.repeat(counts >= max(SHORTEST, 2 * low), counts)
        part = np.flatnonzero(long_enough)
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(words[part] * powers(len(part)), out=sums[1:])
        at, lag = _seeds(sums, docs[part], k, low, high)
        places.append(part[at])
        lags.append(lag)
        k = low = high
    if not places:
        return []
    at, lag = np.concatenate(places), np.concatenate(lags)
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (lag[1:] != lag[:-1]) | (at[1:] > at[:-1] + 1) | (docs[at[1:]] != docs[at[:-1]])
    runs = []
    covered: dict[int, int] = {}  # per lag, the end of the furthest extension
    for i, q in zip(at[fresh].tolist(), lag[fresh].tolist()):
        if i < covered.get(q, 0):
            continue
        text = int(docs[i])
        begin, end = int(first[text]), int(first[text + 1])
        start = i - _agreeing(words, i - 1, i - 1 + q, i - begin, -1)
        overlap = i - start + _agreeing(words, i, i + q, end - q - i, 1)
        covered[q] = start + overlap
        length = overlap + q
        if length < max(SHORTEST, 2 * q):
            continue
        # A shorter period of the whole stretch would divide q.
        shorter = (q // factor for factor in _prime_factors(q))
        if not any(_agreeing(words, start, start + p, length - p, 1) == length - p for p in shorter):
            runs.append((text, start - begin, length, q))
    return sorted(runs, key=lambda run: (run[0], run[1], run[3]))


def _join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray, n_docs: int) -> pa.Array:
    """The given words of each text, joined by one space."""
    spaced = np.zeros(len(docs), np.int64)
    spaced[1:] = docs[1:] == docs[:-1]
    sizes = ends - starts
    upto = np.cumsum(sizes + spaced)
    out = np.full(upto[-1] if len(upto) else 0, 32, np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(upto - sizes, sizes) + within] = data[np.repeat(starts, sizes) + within]
    offsets = np.concatenate([[0], upto])[np.searchsorted(docs, np.arange(n_docs + 1))]
    return pa.Array.from_buffers(pa.large_string(), n_docs, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)]) \
        .cast(pa.string())


def collapse(docs: DataFrame) -> DataFrame:
    """doc_id, the runs of the text (start and length in words, period; by start, then period) and the text
    with each run reduced to its first period, its words joined by one space.

    Words are longest stretches without ASCII white space. A run is as long as its period allows, has no
    shorter period, and holds at least 12 words and two periods; runs may overlap, and a word goes if any
    run holds it after its first period. Null and blank texts have no runs and an empty result. Rows
    with the same doc_id are treated one by one; other columns are left out.
    """
    session.ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in doc_slices(whole)):
            data, offsets = text_buffers(batch.column("text"))
            starts, ends, docs_of = token_bounds(data, offsets)
            first = np.searchsorted(docs_of, np.arange(batch.num_rows + 1))
            runs = find_runs(substring_hashes(data, starts, ends, BYTE_CODES), first)
            repeats = np.zeros(len(starts) + 1, np.int64)
            for text, start, length, period in runs:
                repeats[first[text] + start + period] += 1
                repeats[first[text] + start + length] -= 1
            kept = np.cumsum(repeats[:-1]) == 0
            texts = np.array([r[0] for r in runs], np.int64)
            structs = pa.StructArray.from_arrays(
                [pa.array([r[c] for r in runs], pa.int64()) for c in (1, 2, 3)], ["start", "length", "period"])
            of_text = pa.array(np.searchsorted(texts, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(of_text, structs),
                 _join_words(data, starts[kept], ends[kept], docs_of[kept], batch.num_rows)], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
