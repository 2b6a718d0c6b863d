"""Near-duplicate texts: a self-join by Jaccard similarity of word shingles.

Two texts link when their sets of distinct 5-word shingles have a similarity of at least 75 %. The
join is a T-occurrence search: a text's partners are those that occur in at least T of the inverted
lists of its shingles, where T is the overlap that the similarity asks for.

1. A sketch of fixed size counts shingles over the corpus. Texts sort their shingles by it, rarest
   first, and only the short lists that any partner must occur in become rows. Equal sets are one
   node from here on, and a node that shares too few of its short lists with others is dropped.
2. Every node goes to that node of its lists which shares most of its own shingles, as an original
   does with its edited copies, and blocks of bounded size are searched by DivideSkip: a heap
   merges the short lists of a block, and long ones are probed by binary search.
3. Where a list still has nodes of several components that could link by their sizes and number of
   common lists, all but the largest component's are searched against that component and each
   other, again block by block. So no link between components is
   missed, and groups of copies never become all their pairs.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from locusforge import session
from locusforge.llm.hashing import (distinct_per_doc, doc_slices, mix, shingle_hashes, substring_hashes,
                                    text_buffers, token_bounds)
from locusforge.llm.tables import connected_components, filter_slots, key_filter, sum_over_tasks

SHINGLE_WORDS = 5
PERCENT = 75
SKETCH_BITS = 18
MORE = 10          # texts list a tenth more of their shingles than one common one would need
BLOCK_NODES = 256


def shingle_sets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text of a slice, sorted by text and value, and their text numbers."""
    data, offsets = text_buffers(part.column("text"))
    starts, ends, docs = token_bounds(data, offsets)
    return distinct_per_doc(*shingle_hashes(substring_hashes(data, starts, ends), docs, part.num_rows, SHINGLE_WORDS))


def set_keys(shingles: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, equal for equal sets."""
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5DEECE66D)))])
    ends = np.cumsum(sizes)
    return mix(totals[ends] - totals[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def overlap_needed(a: int, b: int) -> int:
    """Least number of common shingles of two linked sets with these sizes."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def occurring(lists: list[list[int]], least: int) -> dict[int, int]:
    """Members of at least ``least`` of the sorted lists, with their number of lists (DivideSkip)."""
    lists = sorted(filter(None, lists), key=len)
    if len(lists) < least:
        return {}
    skipped = min(least - 1, int(least / (0.1 * math.log2(len(lists[-1])) + 1)))
    short, long_ = lists[:len(lists) - skipped], lists[len(lists) - skipped:]
    found = {}
    for member, run in groupby(heapq.merge(*short)):
        count = sum(1 for _ in run)
        left = len(long_)
        if count + left < least:
            continue
        for members in long_:
            at = bisect_left(members, member)
            count += at < len(members) and members[at] == member
            left -= 1
            if count + left < least:
                break
        if count >= least:
            found[member] = count
    return found


class Index:
    """Inverted lists of a block of sets: for each shingle, the numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = [len(s) for s in sets]
        shingles, members = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((members, shingles))
        self.shingles, self.members = shingles[order], members[order]

    def partners(self, own: np.ndarray, but: int = -1) -> list[int]:
        """Sets other than ``but`` that are similar enough to ``own``."""
        n = len(own)
        fitting = [m for i, m in enumerate(self.sizes) if i != but and 100 * min(m, n) >= PERCENT * max(m, n)]
        if not fitting:
            return []
        low, high = np.searchsorted(self.shingles, own), np.searchsorted(self.shingles, own, "right")
        lists = [[m for m in self.members[a:b].tolist() if m != but]
                 for a, b in zip(low.tolist(), high.tolist(), strict=True) if b > a]
        found = occurring(lists, overlap_needed(n, min(fitting)))
        return [i for i, common in found.items() if 100 * common >= PERCENT * (n + self.sizes[i] - common)]


def links_among(asking: dict[int, np.ndarray], others: dict[int, np.ndarray]) -> list[tuple[int, int]]:
    """Links of the asking sets with the others, by their node numbers, without those that earlier
    links make needless."""
    names = list(others)
    index, root, out = Index(list(others.values())), {n: n for n in [*asking, *names]}, []
    parts = len(root)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for node, own in asking.items():
        if parts == 1:
            break
        for j in index.partners(own, but=names.index(node) if node in others else -1):
            if find(node) != find(names[j]):
                root[find(names[j])] = find(node)
                parts -= 1
                out.append((node, names[j]))
    return out


def search(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) within blocks. ``groups`` has group, node and asks: rows that ask are searched
    against those that do not, and against the asking ones of their own block. Each side is dealt to
    blocks of about BLOCK_NODES, and every asking block meets every other one."""
    count = lambda asks: F.ceil(F.count_if(F.col("asks") == asks) / BLOCK_NODES).cast("int")
    sized = groups.groupBy("group").agg(count(True).alias("rows"), count(False).alias("columns"))
    own = lambda n: F.pmod(F.xxhash64("node"), F.greatest(n, F.lit(1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)) - 1))
    dealt = groups.join(sized, "group")
    # The node that names a group is in all its blocks, so that these link up.
    rows = F.explode(F.when(F.col("node") == F.col("group"), F.sequence(F.lit(0), F.greatest("rows", F.lit(1)) - 1))
                     .otherwise(F.array(own(F.col("rows")))))
    dealt = dealt.where("asks").select("group", "node", "asks", "columns", rows.alias("row")).select(
        "group", "node", "asks", "row", every("columns").alias("column")).union(
        dealt.where("not asks").select("group", "node", "asks", every("rows").alias("row"), own(F.col("columns")).alias("column")))

    def links(table: pa.Table) -> pa.Table:
        shingles = table["shingles"].combine_chunks()
        sides: tuple[dict[int, np.ndarray], ...] = ({}, {})
        for i, (node, asks) in enumerate(zip(table["node"].to_pylist(), table["asks"].to_pylist(), strict=True)):
            sides[asks][node] = shingles[i].values.to_numpy().view(np.uint64)
        others, asking = sides
        found = links_among(asking, asking | others) if asking else []
        return pa.table({"a": pa.array([i for i, _ in found], pa.int64()), "b": pa.array([j for _, j in found], pa.int64())})

    return dealt.join(sets, "node").groupBy("group", "row", "column").applyInArrow(links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every text under links of at least 75 % shingle similarity.

    Words are runs of characters other than space, tab and line breaks, with A-Z lower-cased. A
    text with fewer than five words is one shingle. Returns doc_id, n_shingles and component_id,
    the smallest doc_id that links reach. A null text or one without words has no shingles and is
    its own component. Repeated rows stay and link with each other; other columns are not read.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    docs = docs.select("doc_id", "text")

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for part in doc_slices(batch):
            total += np.bincount(buckets(shingle_sets(part)[0], SKETCH_BITS), minlength=len(total))

    sketch = spark.sparkContext.broadcast(sum_over_tasks(docs.select("text"), 1 << SKETCH_BITS, count).astype(np.float32))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in doc_slices(batch):
                shingles, owner = shingle_sets(part)
                sizes = np.bincount(owner, minlength=part.num_rows)
                keys = set_keys(shingles, owner, sizes)
                order = np.lexsort((shingles, sketch.value[buckets(shingles, SKETCH_BITS)], owner))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                new = np.zeros(part.num_rows, bool)
                for i, k in enumerate(keys.tolist()):
                    if sizes[i] and k not in seen:
                        seen.add(k)
                        new[i] = True
                short = sizes - -(-PERCENT * sizes // 100) + 1 + sizes // MORE
                keep = new[owner] & (place < short[owner])
                ends = np.append(0, np.cumsum(np.where(new, short, 0))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles[order][keep].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, mask=sizes == 0), lists],
                    ["doc_id", "n_shingles", "node", "rare"])

    id_type = dict(docs.dtypes)["doc_id"]
    texts = session.checkpoint(docs.mapInArrow(
        keyed, f"doc_id {id_type}, n_shingles bigint, node bigint, rare array<bigint>"), "shingled")

    # Inverted lists of two nodes or more. Lists of the same nodes say the same, so one of them stays.
    owners = Window.partitionBy("shingle")
    shared = session.checkpoint(
        texts.select(F.explode("rare").alias("shingle"), "node", F.col("n_shingles").alias("n"))
        .withColumns({"least": F.min("node").over(owners), "most": F.max("node").over(owners)})
        .where("least < most").select("shingle", "node", "n").distinct(), "lists")
    # Two linked texts share a tenth of the smaller one's shingles, and one more, in these lists.
    enough = f"c > floor(floor({PERCENT} * n / 100) / {MORE})"
    able = shared.groupBy("node").agg(F.count("*").alias("c"), F.first("n").alias("n")).where(enough).select(
        "node", (F.col("c") / F.col("n")).alias("share"))
    shared = session.checkpoint(shared.join(able, "node"), "lists")
    kept = (shared.groupBy("shingle").agg(F.count("*").alias("c"), F.bit_xor(F.xxhash64("node")).alias("x"))
            .where("c > 1").groupBy("c", "x").agg(F.min("shingle").alias("shingle"), F.count("*").alias("stands_for"))
            .select("shingle", "stands_for"))
    lists = session.checkpoint(shared.join(kept, "shingle"), "lists")

    wanted = spark.sparkContext.broadcast(key_filter(lists, "node"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in doc_slices(batch):
                shingles, owner = shingle_sets(part)
                sizes = np.bincount(owner, minlength=part.num_rows)
                keys = set_keys(shingles, owner, sizes)
                mine = (sizes > 0) & wanted.value[filter_slots(keys)]
                for i in np.flatnonzero(mine):
                    mine[i] = int(keys[i]) not in seen
                    seen.add(int(keys[i]))
                ends = np.append(0, np.cumsum(sizes[mine])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[mine]), pa.ListArray.from_arrays(
                        pa.array(ends), pa.array(shingles[mine[owner]].view(np.int64)))], ["node", "shingles"])

    sets = session.checkpoint(docs.select("text").mapInArrow(whole, "node bigint, shingles array<bigint>"), "sets")

    # Every node meets the one of its lists that shares the most.
    heads = lists.groupBy("shingle").agg(F.max(F.struct("share", "node")).alias("head"))
    meeting = lists.join(heads, "shingle").groupBy("node").agg(F.max("head").alias("head")).select(
        F.col("head.node").alias("group"), "node")
    meeting = meeting.union(meeting.select("group", F.col("group").alias("node"))).distinct()
    links = search(meeting.withColumn("asks", F.lit(True)), sets)
    joined = session.checkpoint(connected_components(links), "components")

    # A link between components joins two nodes of like size that share enough lists, so only lists
    # where a node meets one of another component within its size band or the next ones count for it.
    band = F.floor(F.log("n") / (1.01 * math.log(100 / PERCENT)))
    named = session.checkpoint(lists.join(joined, "node", "left").select(
        "shingle", "node", "n", "stands_for", F.coalesce("component", "node").alias("component"), band.alias("band")), "named")
    mixed = (named.withColumn("band", F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))))
             .groupBy("shingle", "band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("shingle", "band"))
    named = named.join(mixed, ["shingle", "band"])
    able = named.groupBy("node").agg(F.sum("stands_for").alias("c"), F.first("n").alias("n")).where(enough).select("node")
    named = named.join(able, "node").select("shingle", "node", "component")
    # In lists that still have several components, the nodes outside the largest ask it and each other.
    largest = (named.groupBy("shingle", "component").agg(F.count("*").alias("c")).groupBy("shingle")
               .agg(F.max(F.struct("c", "component")).alias("m"), F.count("*").alias("parts"))
               .where("parts > 1").select("shingle", F.col("m.component").alias("group")))
    apart = session.checkpoint(named.join(largest, "shingle").select(
        "group", "node", (F.col("component") != F.col("group")).alias("asks")).distinct(), "apart")
    # Asking nodes that fill more than one block also stand on the other side, to meet each other.
    asking = apart.where("asks")
    many = asking.groupBy("group").count().where(F.col("count") > BLOCK_NODES)
    more = search(apart.union(asking.join(many, "group", "left_semi").withColumn("asks", F.lit(False))), sets)
    final = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    # Components are named by nodes; their texts give them the smallest id.
    member = texts.join(final, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    member = session.checkpoint(member, "members")
    names = member.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
