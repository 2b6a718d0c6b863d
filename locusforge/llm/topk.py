"""Exact top-k search by inner product, pruned block by block.

Vectors are cut into blocks of consecutive ids. A block keeps the largest and smallest value of
every component, which bound any score in it, and its vectors as a forward index. For each query
the blocks are visited by falling bound and scored whole, until no bound left can reach the k-th
best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from locusforge import session

BLOCK = 256          # vectors of a block
CHUNK = 16_384       # vectors of an index chunk: what one task holds and searches at a time
QUERIES = 4096       # queries of a group that is searched together


def quantised(vectors: DataFrame) -> DataFrame:
    """vec_id and floor(256 * x) of every component. Vectors that are null, empty, or hold a null
    or non-finite component are left out, as are rows without an id."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * 256).cast("long")).alias("terms"))


def search_block(ids: np.ndarray, index: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query row, id, score) of one chunk, whose rows are sorted by id. A query never
    finds its own id; ties go to the smaller id."""
    first = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(index, first), np.minimum.reduceat(index, first)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    low = -np.iinfo(np.int64).max  # its negation must fit
    top_score = np.full((len(queries), k), low)
    top_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    open_ = np.arange(len(queries))
    for turn in range(len(first)):
        # A block whose bound equals the k-th score may still hold an equal score with a smaller id.
        open_ = open_[bounds[open_, order[open_, turn]] >= top_score[open_, -1]]
        if not len(open_):
            break
        for block in np.unique(order[open_, turn]):
            own = open_[order[open_, turn] == block]
            rows = slice(first[block], first[block] + BLOCK)
            scores = np.rint(queries[own] @ index[rows].T).astype(np.int64)
            scores[query_ids[own][:, None] == ids[rows][None, :]] = low
            scores = np.concatenate([top_score[own], scores], 1)
            names = np.concatenate([top_id[own], np.broadcast_to(ids[rows], (len(own), len(ids[rows])))], 1)
            best = np.lexsort((names, -scores), axis=1)[:, :k]
            top_score[own] = np.take_along_axis(scores, best, 1)
            top_id[own] = np.take_along_axis(names, best, 1)
    query, place = np.nonzero(top_score > low)
    return query, top_id[query, place], top_score[query, place]


def top_k(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """The k best-scoring other vectors of every vector whose id ``every`` divides.

    Returns query_id, rank (from 1), vec_id and score, ties by smaller vec_id, and fewer rows where
    there are fewer vectors. A vector of another length than the query's scores by the components
    that both have. Of repeated ids one row takes part. Queries are dealt to groups of a bounded
    size, and every index chunk meets every group, so that neither has to fit in one task.
    """
    session.ship_package(vectors.sparkSession)
    index = session.checkpoint(
        quantised(vectors.select("vec_id", "embedding")).groupBy("vec_id").agg(F.min("terms").alias("terms")), "vectors")
    asked = F.col("vec_id") % every == 0
    count, last, queries = index.agg(F.count("*"), F.max(F.size("terms")), F.count_if(asked)).first()
    groups, chunks = -(-queries // QUERIES), max(1, -(-count // CHUNK))
    size = last or 1
    # Chunks are ranges of ids with about equally many vectors.
    edges = index.approxQuantile("vec_id", [i / chunks for i in range(1, chunks)], 0.1 / chunks) if chunks > 1 else []
    chunk = F.lit(0)
    if edges:
        chunk = F.aggregate(F.lit(edges), F.lit(0), lambda n, e: n + (F.col("vec_id") > e).cast("int"))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, groups))).cast("int")
    parts = (index.withColumn("chunk", chunk).withColumn("query", F.lit(False))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(0, groups - 1))))))
    asks = (index.where(asked).withColumn("group", group).withColumn("query", F.lit(True))
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))

    def search(table: pa.Table) -> pa.Table:
        is_query = table["query"].to_numpy()
        terms = table["terms"].combine_chunks()
        lengths = np.diff(terms.offsets.to_numpy())
        matrix = np.zeros((len(table), size))  # whole numbers, exact in double precision
        matrix[np.repeat(np.arange(len(table)), lengths),
               np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = terms.flatten().to_numpy()
        ids = table["vec_id"].to_numpy()
        rows = np.flatnonzero(~is_query)
        rows, asks = rows[np.argsort(ids[rows])], np.flatnonzero(is_query)
        if not len(rows) or not len(asks):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        query, found, score = search_block(ids[rows], matrix[rows], ids[asks], matrix[asks], k)
        return pa.table({"query_id": ids[asks][query], "vec_id": found, "score": score})

    columns = ["group", "chunk", "query", "vec_id", "terms"]
    found = parts.select(columns).union(asks.select(columns)).groupBy("group", "chunk").applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
