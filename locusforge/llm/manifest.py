"""Merkle manifest of a dataset: one digest for all of it, and a short proof for every record.

The records of a source, in order of their id, are the leaves of its tree. While more than one node
remains, every three in a row (the last run may have fewer, even one) become the hash of their digests,
written in hexadecimal one after the other. What remains is the source's subroot, and the subroots, in
order of the source's name, become the root by the same rule.

SHA midstates: a parent keeps a copy of the hash state before each of its children. To fold a record
that may have changed up to the root, each parent resumes the state before the changed child, takes in
the replacement and then the siblings to its right. Those to its left are never hashed again.

Blocks of 3^7 neighbouring nodes are whole subtrees of seven levels, so a tree rises by seven levels at
once, each block in a task of its own. The lowest blocks fold their records on the spot; the few nodes
above store the states and siblings of their path, which their records are joined with. No task
holds a whole source, however large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusforge import session
from locusforge.llm import sha256

CHILDREN = 3
LEVELS = 7  # of a block
STEP = np.dtype([("slot", "u1"), ("children", "u1"), ("before", "u1", 32), ("siblings", "u1", (CHILDREN - 1, 32))])


def record_digest(*columns: str | F.Column) -> F.Column:
    """Hash of a record: each value as its length in bytes, a colon and itself; ``-`` for NULL."""
    text = lambda c: (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-"))
                             for c in columns)), 256)


# -- one block of nodes, inside a task ---------------------------------------------------------


def _rise(digests: np.ndarray, levels: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The digest on top of a block after ``levels`` levels, and for each level the step of every node
    that lay there: its slot, its parent's state before it, and its siblings from left to right."""
    steps = []
    for _ in range(levels):
        n = len(digests)
        parents = -(-n // CHILDREN)
        children = np.full(parents, CHILDREN)
        children[-1] = n - CHILDREN * (parents - 1)
        texts, raw = sha256.as_text(digests), sha256.to_bytes(digests)
        step = np.zeros(n, STEP)
        slot = np.arange(n) % CHILDREN
        step["slot"], step["children"] = slot, np.repeat(children, children)
        state = sha256.fresh(parents)
        for c in range(CHILDREN):
            own = np.arange(c, n, CHILDREN)
            step["before"][own] = sha256.to_bytes(state)[:len(own)]
            state[:len(own)] = sha256.take_in(state[:len(own)], texts[own])
            for other in range(CHILDREN):   # this child is a sibling of the others of its run
                if other != c:
                    sees = np.arange(other, n, CHILDREN)[:len(own)]
                    step["siblings"][sees, c - (c > other)] = raw[own[:len(sees)]]
        steps.append(step)
        digests = sha256.finish(state, children)
    return digests, steps


def _fold(digest: np.ndarray, proof: np.ndarray, length: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, ...]:
    """Take each node's digest up one level, and its siblings there into the hash of its proof. Nodes
    whose step has no children have arrived already."""
    moving = np.flatnonzero(step["children"])
    digest, proof, length, step = digest.copy(), proof.copy(), length.copy(), step[moving]
    state = sha256.take_in(sha256.from_bytes(step["before"]), sha256.as_text(digest[moving]))
    for k in range(CHILDREN - 1):
        has = np.flatnonzero(step["children"] > k + 1)
        texts = sha256.as_text(sha256.from_bytes(step["siblings"][has, k]))
        proof[moving[has]] = sha256.take_in(proof[moving[has]], texts)
        right = k >= step["slot"][has]
        state[has[right]] = sha256.take_in(state[has[right]], texts[right])
    length[moving] += step["children"] - 1
    digest[moving] = sha256.finish(state, step["children"])
    return digest, proof, length


def _binary(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """A binary column whose values all have one length, as an array of ``dtype`` records."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].view(dtype).reshape(len(column), -1) \
        if len(column) and offsets[-1] > offsets[0] else np.zeros((len(column), 0), dtype)


def _words(column: pa.Array) -> np.ndarray:
    return sha256.from_bytes(_binary(column, np.uint8))


def _to_binary(values: np.ndarray) -> pa.Array:
    """Rows of an array as a binary column."""
    size = values[:1].nbytes
    offsets = np.arange(len(values) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _height(nodes: int, most: int) -> int:
    """Levels until one node is left, at most those of a block."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // CHILDREN), levels + 1
    return levels


def _record_block(table: pa.Table, levels: int) -> pa.Table:
    """Fold the records of one lowest block to its top."""
    table = table.take(pa.array(np.argsort(table["place"].to_numpy(), kind="stable")))
    top, steps = _rise(_words(table["leaf"]), _height(table["nodes"][0].as_py(), levels))
    n = len(table)
    digest, proof, length = _words(table["candidate"]), sha256.fresh(n), np.zeros(n, np.int64)
    where = np.arange(n)
    for step in steps:
        digest, proof, length = _fold(digest, proof, length, step[where])
        where //= CHILDREN
    out = table.select(["record", "tree", "block", "nodes", "leaf"])
    for name, words in (("folded", digest), ("proof", proof), ("top", np.repeat(top, n, axis=0))):
        out = out.append_column(name, _to_binary(sha256.to_bytes(words)))
    return out.append_column("length", pa.array(length))


def _node_block(table: pa.Table, levels: int) -> pa.Table:
    """The path of each node of one upper block to its top, as ``levels`` steps; those not needed are empty."""
    table = table.take(pa.array(np.argsort(table["place"].to_numpy(), kind="stable")))
    top, steps = _rise(_words(table["digest"]), _height(table["nodes"][0].as_py(), levels))
    path = np.zeros((len(table), levels), STEP)
    where = np.arange(len(table))
    for level, step in enumerate(steps):
        path[:, level] = step[where]
        where //= CHILDREN
    return (table.select(["tree", "place"]).append_column("path", _to_binary(path))
            .append_column("top", _to_binary(sha256.to_bytes(np.repeat(top, len(table), axis=0)))))


# -- Spark operators ---------------------------------------------------------------------------


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within each ``tree``) and ``nodes`` (rows of the tree).

    Rows are dealt to tasks by ranges of tree and order, so a large tree is spread over many; each task's
    rows are counted and the counts summed before it are added.
    """
    parts = session.checkpoint(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)), "ordered")
    spans = parts.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("_size").over(of_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_size").over(of_tree).alias("nodes"))
    return (parts.join(session.maybe_broadcast(spans), ["tree", "_part"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))


def paths_to_top(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Full paths of nodes (tree, place, nodes, digest) to the top of their trees: tree, place, path, top."""
    block = CHILDREN ** levels
    paths, at, reach = None, nodes, 1
    while True:
        risen = session.checkpoint(
            at.withColumn("block", F.floor(F.col("place") / block)).groupBy("tree", "block").applyInArrow(
                lambda table: _node_block(table, levels), f"tree {dict(nodes.dtypes)['tree']}, place long, path binary, top binary"), "paths")
        if paths is None:
            paths = risen
        else:
            upper = risen.select("tree", F.col("place").alias("above"), F.col("path").alias("further"), "top")
            paths = (paths.drop("top").withColumn("above", F.floor(F.col("place") / reach))
                     .join(upper, ["tree", "above"]).select("tree", "place", F.concat("path", "further").alias("path"), "top"))
        reach *= block
        if at.where(F.col("nodes") > block).isEmpty():
            return paths
        above = risen.groupBy("tree", F.floor(F.col("place") / block).alias("place")).agg(F.first("top").alias("digest"))
        at = above.join(at.select("tree", "nodes").distinct(), "tree").withColumn(
            "nodes", F.ceil(F.col("nodes") / block)).select("tree", "place", "nodes", "digest")


def manifest(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Root of a dataset and, for every record, its proof and whether a candidate for it fits.

    ``records`` has doc_id, source, leaf (the hexadecimal digest of the record as it was signed) and
    candidate (that of the record as found). Returns doc_id, leaf, subroot, root, proof_sha256 (hash of all
    siblings from leaf to root, left to right), folded_root (the root that the candidate leads to) and
    verified. A NULL source is a source of its own and comes first, as does a NULL doc_id within its source;
    records with the same id are ordered by leaf and candidate. An empty table gives an empty result.
    """
    session.ship_package(records.sparkSession)
    block = CHILDREN ** levels
    id_type = records.schema["doc_id"].dataType.simpleString()
    # A name that is never NULL and sorts NULL first.
    leaves = session.checkpoint(records.select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"), F.col("doc_id").alias("record"),
        F.unhex("leaf").alias("leaf"), F.unhex("candidate").alias("candidate")), "leaves")
    lowest = (numbered(leaves, ["record", "leaf", "candidate"]).withColumn("block", F.floor(F.col("place") / block))
              .groupBy("tree", "block").applyInArrow(lambda table: _record_block(table, levels), f"record {id_type}, tree string, block long, nodes long, "
                                                     "leaf binary, folded binary, proof binary, top binary, length long"))
    lowest = session.checkpoint(lowest, "folded")
    blocks = lowest.groupBy("tree", "block").agg(F.first("top").alias("digest"), F.first("nodes").alias("nodes"))
    of_blocks = paths_to_top(blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / block).alias("nodes"), "digest"), levels)
    subroots = of_blocks.select("tree", F.col("top").alias("digest")).distinct()
    named = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    of_sources = (paths_to_top(named.select("tree", "place", "nodes", "digest"), levels).join(named.select("place", "name"), "place")
                  .select(F.col("name").alias("tree"), F.col("path").alias("further"), F.col("top").alias("root")))
    above = of_blocks.join(of_sources, "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "further").alias("path"), F.col("top").alias("subroot"), "root")

    def to_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 4096):
                batch = whole.slice(k, 4096)
                digest, proof, length = _words(batch.column("folded")), _words(batch.column("proof")), batch.column("length").to_numpy()
                path = _binary(batch.column("path"), STEP)
                for level in range(path.shape[1]):
                    digest, proof, length = _fold(digest, proof, length, path[:, level])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("record", "leaf", "subroot", "root")), _to_binary(sha256.to_bytes(sha256.finish(proof, length))),
                     _to_binary(sha256.to_bytes(digest))], ["doc_id", "leaf", "subroot", "root", "proof", "folded"])

    found = lowest.join(session.maybe_broadcast(above, row_bytes=4096), ["tree", "block"]).mapInArrow(
        to_root, f"doc_id {id_type}, leaf binary, subroot binary, root binary, proof binary, folded binary")
    text = lambda c: F.lower(F.hex(c))
    return found.select("doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
                        text("proof").alias("proof_sha256"), text("folded").alias("folded_root"),
                        (F.col("folded") == F.col("root")).alias("verified"))
