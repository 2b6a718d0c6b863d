"""Spark helpers of the text operators: sums of fixed-size arrays over all tasks, connected
components, and the tables they read."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge import session
from locusforge.llm.hashing import mix

BLOCK = 4096


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def unlabelled_share(doc_id: str, parts: int, held: int) -> F.Column:
    """True for rows held out of training: crc32 of the id as text leaves ``held`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == held, F.lit(False))


def sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, picked by a hash of the whole row."""
    share = size / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)) < int(share * (1 << 40)))


def labelled_texts(docs: DataFrame, labels: DataFrame, size: int, balanced: bool = False) -> tuple[DataFrame, float]:
    """text and label of about ``size`` labelled rows of ``docs``, and the share of label 1 among all labels.

    Rows are chosen from ``labels`` (doc_id, label 0 or 1) alone, by a hash of doc_id. The chosen ids are
    few enough to send to every task, so each text is read once, where it lies, and none is shuffled. With
    ``balanced`` both labels get half of the rows, as far as there are as many. Labels that are neither
    0 nor 1 and ids that are NULL take no part.
    """
    labels = labels.selectExpr("doc_id", "cast(label as int) as label").where("label in (0, 1) and doc_id is not null")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    every = max(1, sum(counts.values()))
    ticket = F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(1 << 40))
    chosen = F.lit(False)
    for label, count in counts.items():
        part = size / 2 / count if balanced else size / every
        chosen |= (F.col("label") == label) & (ticket < int(min(part, 1) * (1 << 40)))
    rows = docs.select("doc_id", "text").join(F.broadcast(labels.where(chosen).distinct()), "doc_id")
    return rows.select("text", "label"), counts.get(1, 0) / every


def sum_over_tasks(rows: DataFrame, width: int,
                   add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """Sum arrays of ``width`` numbers over all rows of a table.

    Every task adds its batches to one array with ``add(batch, total)``; the arrays are cut into
    blocks, and blocks with the same number are added in tasks of their own. The driver gets only
    the final array, whose size does not depend on the table.
    """
    session.ship_package(rows.sparkSession)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-width // BLOCK) * BLOCK)
        for batch in batches:
            if batch.num_rows:
                add(batch, total)
        yield from blocks({i: b for i, b in enumerate(total.reshape(-1, BLOCK)) if b.any()})

    def blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = list(sums)
        for i in range(0, len(keys), 64):
            part = keys[i:i + 64]
            values = pa.ListArray.from_arrays(
                pa.array(np.arange(len(part) + 1, dtype=np.int32) * BLOCK),
                pa.array(np.concatenate([sums[k] for k in part])))
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), values], ["block", "sums"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column("sums").flatten().to_numpy(zero_copy_only=False).reshape(-1, BLOCK)
            for k, v in zip(batch.column("block").to_pylist(), values, strict=True):
                sums[k] = sums[k] + v if k in sums else v.copy()
        yield from blocks(sums)

    schema = "block int, sums array<double>"
    tasks = min(-(-width // BLOCK), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    total = np.zeros(-(-width // BLOCK) * BLOCK)
    summed = rows.mapInArrow(partial, schema).repartition(tasks, "block").mapInArrow(combine, schema).toArrow()
    if len(summed):
        total.reshape(-1, BLOCK)[summed["block"].to_numpy()] = \
            summed["sums"].combine_chunks().flatten().to_numpy().reshape(-1, BLOCK)
    return total[:width]


FILTER_BITS = 20


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size that every key of a bigint column passes, and few others do while the
    keys are fewer than its slots. It only spares work: what passes is joined with the keys."""
    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total += np.bincount(filter_slots(batch.column(0).to_numpy()), minlength=len(total))

    return sum_over_tasks(keys.select(column).where(F.col(column).isNotNull()).distinct(), 1 << FILTER_BITS, add) > 0


def filter_slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node of ``links`` (columns a, b of one ordered type).

    Large-star and small-star steps (Kiveris et al. 2014) alternate until no link changes. Each
    step is one aggregation and one join, and is written to the shared folder, so no group of
    neighbours is held in memory and lost executors cost one step.
    Returns columns node and component; nodes without links do not appear.
    """
    edges = session.checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("u"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lower = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        small = (large.join(lower, F.col("a") == F.col("u"))
                 .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("m").alias("b")).where("a <> b").distinct())
        edges = session.checkpoint(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
