"""Genotype calls at two bits each, and LD from them.

A packed variant is two bit planes in person order: the first holds the ones of each dosage, the second
the twos, and a missing call has both bits set. LD jobs copy each variant to many tasks, so they shuffle
these bytes (a quarter of one byte per call) and never whole dosage arrays. All sums are exact integers,
so r depends neither on how variants are tiled nor on how people are sliced, and r(a, b) = r(b, a).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from locusforge.session import ship_package

MISSING = 3
# Bytes of a plane unpacked at a time (eight people each): bounds the memory of a task for any panel, and
# keeps sums of squares below 2^24, where 32-bit floats are exact.
SLICE = 1024


def pack_calls(calls: np.ndarray) -> np.ndarray:
    """(variants, 2 x bytes) planes of a (variants, people) array of 0, 1, 2 and 3 for a missing call.
    People are filled up to a multiple of eight with missing ones."""
    if calls.size and calls.max() > MISSING:
        raise ValueError("a genotype dosage is not 0, 1 or 2")
    spare = -calls.shape[1] % 8
    calls = np.pad(calls, ((0, 0), (0, spare)), constant_values=MISSING)
    return np.hstack([np.packbits(calls & 1, axis=1), np.packbits(calls >> 1, axis=1)])


def from_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed variants of a binary column as one array, a row each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 0), np.uint8)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def unpack_slices(planes: np.ndarray, dtype=np.float32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(dosages with 0 for missing calls, called or not) of some people at a time."""
    width = planes.shape[1] // 2
    for start in range(0, width, SLICE):
        end = min(start + SLICE, width)
        ones, twos = planes[:, start:end], planes[:, width + start:width + end]
        missing = ones & twos
        dosage = np.unpackbits(ones ^ missing, axis=1).astype(dtype)
        dosage += 2 * np.unpackbits(twos ^ missing, axis=1).astype(dtype)
        yield dosage, np.unpackbits(~missing, axis=1).astype(dtype)


def _pearson(n, sx, sy, sxx, syy, sxy) -> np.ndarray:
    va, vb = n * sxx - sx * sx, n * syy - sy * sy
    ok = (n >= 2) & (va > 0) & (vb > 0)
    r = np.full(n.shape, np.nan)
    r[ok] = (n * sxy - sx * sy)[ok] / (np.sqrt(va[ok]) * np.sqrt(vb[ok]))
    return np.clip(r, -1.0, 1.0, out=r)


def pearson_block(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """r between every row of ``a`` and every row of ``b`` over people called in both; NaN where fewer
    than two are, or without variance. The sums are matrix products over slices of people."""
    sums = np.zeros((6, len(a), len(b)))
    for (x, m), (y, k) in zip(unpack_slices(a), unpack_slices(b)):
        for total, left, right in zip(sums, (m, x, m, x * x, m, x), (k, k, y, k, y * y, y)):
            total += left @ right.T
    return _pearson(*sums)


def pearson_rows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """r between row i of ``a`` and row i of ``b``, by counting bits."""
    width = a.shape[1] // 2
    a1, a2, b1, b2 = a[:, :width], a[:, width:], b[:, :width], b[:, width:]
    called = ~((a1 & a2) | (b1 & b2))
    count = lambda bits: np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    n = count(called)
    a1, a2, b1, b2 = a1 & called, a2 & called, b1 & called, b2 & called
    ones_a, twos_a, ones_b, twos_b = map(count, (a1, a2, b1, b2))
    product = count(a1 & b1) + 2 * (count(a1 & b2) + count(a2 & b1)) + 4 * count(a2 & b2)
    return _pearson(*(s.astype(np.float64) for s in (
        n, ones_a + 2 * twos_a, ones_b + 2 * twos_b, ones_a + 4 * twos_a, ones_b + 4 * twos_b, product)))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dosages = batch.column("dosages")
        calls = dosages.flatten().fill_null(MISSING).to_numpy(zero_copy_only=False).view(np.uint8)
        planes = pack_calls(calls.reshape(len(dosages), -1)) if len(dosages) else np.zeros((0, 0), np.uint8)
        offsets = np.arange(len(dosages) + 1, dtype=np.int32) * planes.shape[1]
        packed = pa.Array.from_buffers(pa.binary(), len(dosages), [None, pa.py_buffer(offsets), pa.py_buffer(planes.tobytes())])
        yield batch.drop_columns(["dosages"]).append_column("calls", packed)


def with_packed_calls(variants: DataFrame) -> DataFrame:
    """``variants`` with ``calls``, the packed form, in place of ``dosages`` (arrays of equal length)."""
    ship_package(variants.sparkSession)
    rest = variants.drop("dosages")
    return variants.select(*rest.columns, "dosages").mapInArrow(
        _pack_batches, T.StructType(rest.schema.fields + [T.StructField("calls", T.BinaryType())]))
