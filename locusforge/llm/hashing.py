"""Vectorised hashing of the words and substrings of Arrow text columns.

Texts are read as UTF-8 bytes straight from Arrow buffers. A prefix polynomial over the bytes
gives the hash of any substring by one subtraction, so words, shingles and fixed-length windows
of a batch are hashed by a few array operations and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
BASE_INVERSE = U64(pow(int(BASE), -1, 1 << 64))
SLICE_BYTES = 1 << 19

# A random 64-bit value for each byte; the second table reads A-Z as a-z.
BYTE_CODES = np.random.default_rng(20240501).integers(0, 1 << 64, 256, dtype=U64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

# Classes of bytes for cutting texts into tokens: 0 separates, a change of class cuts.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[[32, 9, 10, 11, 12, 13]] = 0
SYMBOL_CLASSES = WORD_CLASSES.copy()
SYMBOL_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2

_powers = {}


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1024), base, U64)
        have[0] = 1
        _powers[int(base)] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of the result is evenly distributed."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def doc_slices(batch: pa.RecordBatch, column: str = "text",
               most: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each, so that the memory
    of a task follows this limit and the longest text rather than the batch."""
    if not batch.num_rows:
        return
    _, offsets = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def token_bounds(data: np.ndarray, offsets: np.ndarray,
                 classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every token: a longest run of bytes of one class."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = classes[data]
    cut = np.empty(len(data), bool)
    cut[0] = True
    np.not_equal(kind[1:], kind[:-1], out=cut[1:])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    keep = kind[starts] > 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                     codes: np.ndarray = LOWER_CODES) -> np.ndarray:
    """Hashes of data[start:end] for ascending starts; equal strings have equal hashes."""
    out = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        upto = max(at + 1, int(np.searchsorted(starts, first + SLICE_BYTES)))
        last = int(ends[at:upto].max())
        sums = np.zeros(last - first + 1, U64)
        np.cumsum(codes[data[first:last]] * powers(last - first), out=sums[1:])
        s, e = starts[at:upto] - first, ends[at:upto] - first
        out[at:upto] = (sums[e] - sums[s]) * powers(last - first + 1, BASE_INVERSE)[s]
        at = upto
    return mix(out)


def shingle_hashes(words: np.ndarray, docs: np.ndarray, n_docs: int,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and their text numbers. A text with
    fewer words gives one hash of its whole sequence; a text without words gives none."""
    counts = np.bincount(docs, minlength=n_docs)
    out = np.zeros(max(0, len(words) - size + 1), U64)
    if len(out):
        for j in range(size):
            out += words[j:j + len(out)] * powers(size + 1)[j + 1]
        inside = docs[:len(out)] == docs[size - 1:]
        out, owner = out[inside], docs[:len(inside)][inside]
    else:
        owner = np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        whole = np.zeros(len(short), U64)
        for j in range(size - 1):
            has = counts[short] > j
            whole[has] += words[first[short[has]] + j] * powers(size + 1)[j + 1]
        out = np.concatenate([out, whole ^ counts[short].astype(U64)])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        out, owner = out[order], owner[order]
    return mix(out), owner


def distinct_per_doc(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text, sorted by text and hash."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], owner[keep]
