"""Exact removal of long substrings that repeat anywhere in the corpus.

A byte goes if a string of 200 bytes that covers it also starts at another place. The search does
not sort all suffixes of the corpus, but those at anchors that equal strings share:

1. Every 200-byte window picks the 32-byte gram with the smallest hash in it as its anchor. Equal
   windows pick equal anchors, and about one byte in 85 is one. The windows of one anchor form a
   context; contexts found twice repeat as a whole.
2. Where an anchor has different contexts, these are cut out and sorted as suffixes from the anchor
   on, by a merge sort whose comparisons find the common extension of two suffixes by binary search
   over prefix polynomial hashes. Suffixes that start earlier take over that order by one more
   leading byte. Equal windows are then neighbours, and their bytes are compared to rule out
   hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from locusforge import session
from locusforge.llm.hashing import (BASE_INVERSE, BYTE_CODES, SLICE_BYTES, U64, doc_slices, mix, powers,
                                    text_buffers)
from locusforge.llm.tables import filter_slots, key_filter

LENGTH = 200
GRAM = 32
PLACE_BITS = 20
SORTED = 1000  # contexts that are sorted together, more only for an anchor that has more


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_CODES[data] * powers(len(data)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * powers(len(sums), BASE_INVERSE)[start]


def anchored_contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Contexts of all windows of the texts: text number, first and last window start, anchor start
    (all within the text), anchor hash and context hash."""
    out = []
    low_bits = U64((1 << PLACE_BITS) - 1)
    for begin in range(0, max(0, len(data) - LENGTH + 1), SLICE_BYTES):
        part = data[begin:begin + SLICE_BYTES + LENGTH - 1]
        n = len(part) - LENGTH + 1
        sums = prefix_hashes(part)
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(len(sums), BASE_INVERSE)[:-GRAM])
        # Smallest hash of each window; among equal ones the last, which the low bits decide.
        least = (grams & ~low_bits) | (low_bits - np.arange(len(grams), dtype=U64))
        span, wide = 1, LENGTH - GRAM + 1
        while span * 2 <= wide:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:n], least[wide - span:wide - span + n])
        anchor = (low_bits - (least & low_bits)).astype(np.int64)
        doc = np.searchsorted(offsets, np.arange(begin, begin + n), "right") - 1
        inside = np.flatnonzero(offsets[doc + 1] - np.arange(begin, begin + n) >= LENGTH)
        if not len(inside):
            continue
        anchor, doc = anchor[inside], doc[inside]
        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
        first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
        at, doc = anchor[new], doc[new]
        context = mix(hash_between(sums, first, last + LENGTH) + (at - first).astype(U64))
        shift = begin - offsets[doc]
        out.append((doc, first + shift, last + shift, at + shift, grams[at], context))
    if not out:
        return (*(np.zeros(0, np.int64),) * 4, *(np.zeros(0, U64),) * 2)
    return tuple(map(np.concatenate, zip(*out)))


def suffix_order(text: bytes, sums: list[int], starts: list[int], ends: list[int], group: list[int]) -> list[int]:
    """Suffixes [start, end) in lexicographic order within their groups."""
    mask = (1 << 64) - 1
    inverse = powers(len(sums), BASE_INVERSE)[starts].tolist()

    def compare(i: int, j: int) -> int:
        if group[i] != group[j]:
            return group[i] - group[j]
        a, b = starts[i], starts[j]
        most = min(ends[i] - a, ends[j] - b)
        same, high = 0, most
        while same < high:  # longest common extension
            mid = (same + high + 1) // 2
            if ((sums[a + mid] - sums[a]) * inverse[i] - (sums[b + mid] - sums[b]) * inverse[j]) & mask:
                high = mid - 1
            else:
                same = mid
        if same == most:
            return ends[i] - a - ends[j] + b
        return text[a + same] - text[b + same]

    # Python's sort is a merge sort; groups are in order already.
    return sorted(range(len(starts)), key=cmp_to_key(compare))


def repeated_windows(group: np.ndarray, contexts: list[bytes], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context number and start of every window that another context of its group also holds.
    ``at`` is the place of the anchor in each context; groups are ascending."""
    size = np.array([len(c) for c in contexts])
    text = b"".join(contexts)
    data = np.frombuffer(text, np.uint8)
    base = np.cumsum(size) - size
    sums = prefix_hashes(data)
    order = np.array(suffix_order(text, sums.tolist(), (base + at).tolist(), (base + size).tolist(), group.tolist()))
    found = []
    for back in range(int(at.max()) + 1):  # windows that start ``back`` bytes before their anchor
        if back:
            order = order[at[order] >= back]
            lead = data[(base + at)[order] - back]
            order = order[np.argsort(group[order] * 256 + lead, kind="stable")]
        active = order[at[order] - back + LENGTH <= size[order]]
        start = (base + at)[active] - back
        hashes = hash_between(sums, start, start + LENGTH)
        same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (group[active[1:]] == group[active[:-1]]))
        for low in range(0, len(same), 4096):
            pair = same[low:low + 4096]
            places = np.arange(LENGTH)
            equal = (data[start[pair][:, None] + places] == data[start[pair + 1][:, None] + places]).all(1)
            both = np.unique(np.concatenate([pair[equal], pair[equal] + 1]))
            found.append((active[both], at[active[both]] - back))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    which, start = map(np.concatenate, zip(*found))
    return which, start


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, as sorted intervals that do not touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:], len(ends)) - 1]


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans to remove of each distinct text: key, start, end. ``texts`` has key (a 64-bit hash
    of the text) and text."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                doc, first, last, at, anchor, context = anchored_contexts(*text_buffers(part.column("text")))
                # One row stands for all equal contexts of the slice. The others repeat for certain, so
                # they get anchors of their own and no key gathers more than one row per slice.
                _, one, times = np.unique(context, return_index=True, return_counts=True)
                count = np.full(len(doc), 2)
                count[one] = times
                stands = np.zeros(len(doc), bool)
                stands[one] = True
                keys = part.column("key").to_numpy()[doc]
                alone = mix(context + mix(keys.view(U64)) + first.astype(U64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(stands, anchor, alone).view(np.int64)), pa.array(context.view(np.int64)),
                     pa.array(keys), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(at, pa.int32()),
                     pa.array(count, pa.int32())], ["anchor", "context", "key", "first", "last", "at", "times"])

    by_anchor, by_context = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    found = session.checkpoint(
        texts.mapInArrow(contexts, "anchor bigint, context bigint, key bigint, first int, last int, at int, times int")
        .withColumns({"low": F.min("context").over(by_anchor), "high": F.max("context").over(by_anchor)})
        .withColumn("times", F.sum("times").over(by_context)).where("times > 1 or low < high")
        .withColumn("mixed", F.col("low") < F.col("high")).drop("low", "high"), "contexts")
    whole = found.where("times > 1").select("key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    # Anchors with a context that no other place has as a whole: compare their contexts' windows.
    unsettled = found.where("mixed and times = 1").select("anchor").distinct()
    pieces = session.checkpoint(found.where("mixed").dropDuplicates(["anchor", "context"]).join(unsettled, "anchor")
                                .groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last", "at")).alias("cuts")), "cuts")
    cuts = only_keys(texts, key_filter(pieces, "key"), distinct=True).join(pieces, "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch, most=1 << 20):
                rows = [(c["anchor"], key, c["first"], c["at"] - c["first"], text[c["first"]:c["last"] + LENGTH])
                        for key, text, own in zip(part.column("key").to_pylist(),
                                                  map(str.encode, part.column("text").to_pylist()),
                                                  part.column("cuts").to_pylist(), strict=True) for c in own]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(SUFFIXES.names, r, strict=True)) for r in rows], SUFFIXES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = SUFFIXES.empty_table()
        for batch in batches:
            table = pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(SUFFIXES)]).combine_chunks()
            anchors = table["anchor"].to_numpy()
            ready = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0  # the last may go on
            at = 0
            while at < ready:  # whole anchors, about SORTED contexts at a time
                upto = int(np.searchsorted(anchors, anchors[min(at + SORTED, ready) - 1], "right"))
                yield from spans(table.slice(at, upto - at))
                at = upto
            rest = table.slice(ready)
        yield from spans(rest)

    def spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table) < 2:
            return
        anchors = table["anchor"].to_numpy()
        group = np.cumsum(np.append(0, anchors[1:] != anchors[:-1]))
        which, start = repeated_windows(group, table["piece"].to_pylist(), table["at"].to_numpy().astype(np.int64))
        if len(which):
            keys, first = table["key"].to_numpy()[which], table["first"].to_numpy()[which] + start
            order = np.lexsort((first, keys))
            keys, first = keys[order], first[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (first[1:] > first[:-1] + LENGTH))
            last = np.append(np.flatnonzero(new)[1:], len(first)) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new]), pa.array(first[new], pa.int32()), pa.array(first[last] + LENGTH, pa.int32())],
                ["key", "start", "end"])

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (cuts.mapInArrow(cut, "anchor bigint, key bigint, first int, at int, piece binary")
             .repartition(tasks, "anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, "key bigint, start int, end int"))
    return whole.union(parts)


SUFFIXES = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("first", pa.int32()), ("at", pa.int32()),
                      ("piece", pa.binary())])


def only_keys(texts: DataFrame, passes: np.ndarray, distinct: bool = False, inside: bool = True) -> DataFrame:
    """Rows whose key passes a filter (or, with ``inside`` false, those whose key does not). With
    ``distinct``, repeats of a key within a task are left out."""
    shared = texts.sparkSession.sparkContext.broadcast(passes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("key").to_numpy()
            keep = shared.value[filter_slots(keys)] == inside
            if distinct:
                for i in np.flatnonzero(keep):
                    keep[i] = int(keys[i]) not in seen
                    seen.add(int(keys[i]))
            yield batch.filter(pa.array(keep))

    return texts.mapInArrow(run, texts.schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated strings of 200 bytes and more out of every text.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining
    bytes joined). All copies of a string go, the first one too; matches do not reach across texts.
    A null text counts as empty; repeated rows stay, and count as repeats of each other; other
    columns are not read.
    """
    session.ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    spans = session.checkpoint(repeated_spans(texts.select("key", "text"))
                               .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")
    passes = key_filter(spans, "key")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                out = []
                for text, own in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                    data = text.encode()
                    if not own:
                        out.append((len(data), 0, 0, data))
                        continue
                    start, end = merged(np.array([s["start"] for s in own]), np.array([s["end"] for s in own]))
                    left = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)], strict=True))
                    out.append((len(data), len(data) - len(left), len(start), left))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    none = F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")
    touched = only_keys(texts, passes).join(spans, "key", "left").select("doc_id", "text", "spans")
    others = only_keys(texts, passes, inside=False).select("doc_id", "text", none)
    return touched.union(others).mapInArrow(
        kept, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def removal_digests(docs: DataFrame) -> DataFrame:
    """remove_repeats with the digest of the remaining bytes in place of these."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
