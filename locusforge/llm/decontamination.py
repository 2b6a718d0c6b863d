"""Benchmark decontamination: which training texts hold a test item, word for word or edited.

All 4-word grams of the test items are seeds, as an edited copy may keep any of them. Passages of
training texts around such grams are joined to the items that share a seed, and a Smith-Waterman
alignment over words scores each pair, so that reworded or shortened copies count by how much of
the item they keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge import session
from locusforge.llm.hashing import doc_slices, shingle_hashes, substring_hashes, text_buffers, token_bounds
from locusforge.llm.tables import filter_slots, key_filter

SEED_WORDS = 4
LEAST_SCORE = 0.5     # share of the best possible score from which a text counts as contaminated
MATCH, MISMATCH, GAP = 2, -1, -1
CELLS = 1 << 20       # cells of a row of alignments that are computed together


def words_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes (A-Z lower-cased) and text numbers of a slice."""
    data, offsets = text_buffers(part.column("text"))
    starts, ends, docs = token_bounds(data, offsets)
    return substring_hashes(data, starts, ends).view(np.int64), docs


def grams_of(words: np.ndarray, docs: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    grams, owner = shingle_hashes(words.view(np.uint64), docs, n_docs, SEED_WORDS)
    return grams.view(np.int64), owner


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item with its passage, by rows of the item's words."""
    out = np.zeros(len(items))
    wide = np.array([len(p) for p in passages])
    order, at = np.argsort(wide, kind="stable"), 0
    while at < len(order):
        width = int(wide[order[at]])
        upto = at + 1
        while upto < len(order) and (upto - at + 1) * wide[order[upto]] <= CELLS:
            width = int(wide[order[upto]])
            upto += 1
        own = order[at:upto]
        text = np.zeros((len(own), width), np.int64)
        valid = np.zeros((len(own), width), bool)
        for row, i in enumerate(own):
            text[row, :wide[i]] = passages[i]
            valid[row, :wide[i]] = True
        rise = -GAP * np.arange(width + 1)
        above, best = np.zeros((len(own), width + 1), np.int32), np.zeros(len(own), np.int32)
        for step in range(max(len(items[i]) for i in own)):
            word = np.array([items[i][step] if step < len(items[i]) else 0 for i in own])
            live = np.array([step < len(items[i]) for i in own])
            gain = np.where((text == word[:, None]) & valid & live[:, None], MATCH, MISMATCH)
            here = np.zeros_like(above)
            here[:, 1:] = np.maximum(0, np.maximum(above[:, :-1] + gain, above[:, 1:] + GAP))
            # A gap along the passage costs the same per word, so one running maximum covers all lengths.
            above = np.maximum.accumulate(here + rise, axis=1) - rise
            best = np.maximum(best, above.max(1))
        out[own] = best
        at = upto
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Texts that hold at least half of a test item, by alignment score.

    Reads doc_id and text of ``docs``, item_id and text of ``benchmark``. Returns doc_id, item_id and
    score (1 for an exact copy), one row for each pair. A copy is found if it keeps four words of the
    item in a row. Items with equal words count as the one with the smallest id. Null and empty texts
    and items match nothing; repeated rows count once.
    """
    spark = docs.sparkSession
    session.ship_package(spark)

    def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                words, docs_ = words_of(part)
                grams, owner = grams_of(words, docs_, part.num_rows)
                rows = np.arange(part.num_rows + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), *(pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(of, rows).astype(np.int32)), pa.array(values))
                        for values, of in ((words, docs_), (grams, owner)))], ["item_id", "words", "grams"])

    id_type = dict(benchmark.dtypes)["item_id"]
    items = session.checkpoint(
        benchmark.select("item_id", "text").mapInArrow(item_rows, f"item_id {id_type}, words array<bigint>, grams array<bigint>")
        .where(F.size("words") > 0).groupBy("words").agg(F.min("item_id").alias("item_id"), F.first("grams").alias("grams")), "items")
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    grams = items.select("item_id", F.explode(F.array_distinct("grams")).alias("seed"))
    passes = spark.sparkContext.broadcast(key_filter(grams, "seed"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages around grams that the filter knows: as far as the longest item reaches."""
        for batch in batches:
            for part in doc_slices(batch):
                words, owner = words_of(part)
                found, of = grams_of(words, owner, part.num_rows)
                hits = np.flatnonzero(passes.value[filter_slots(found)])
                if not len(hits):
                    continue
                first = np.searchsorted(owner, np.arange(part.num_rows + 1))
                place = first[of[hits]] + hits - np.searchsorted(of, of[hits])
                new = np.append(True, (of[hits][1:] != of[hits][:-1]) | (np.diff(place) > reach))
                cluster = np.cumsum(new) - 1
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(hits)) - 1
                doc = of[hits][begin]
                low = np.maximum(place[begin] - reach, first[doc])
                high = np.minimum(place[end] + reach + SEED_WORDS, first[doc + 1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)),
                     pa.array([words[a:b] for a, b in zip(low, high, strict=True)], pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(cluster, np.arange(len(begin) + 1)).astype(np.int32)),
                                              pa.array(found[hits]))], ["doc_id", "passage", "seeds"])

    near = session.checkpoint(docs.select("doc_id", "text").mapInArrow(
        passages, f"doc_id {dict(docs.dtypes)['doc_id']}, passage array<bigint>, seeds array<bigint>")
        .withColumn("key", F.xxhash64("passage")), "passages")

    # Equal passages are aligned once.
    seen = near.select("key", F.explode(F.array_distinct("seeds")).alias("seed")).distinct()
    pairs = (seen.join(grams, "seed").select("key", "item_id").distinct()
             .join(near.select("key", "passage").dropDuplicates(["key"]), "key")
             .join(items.select("item_id", F.col("words").alias("item")), "item_id"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                item, passage = ([x.values.to_numpy() for x in part.column(c)] for c in ("item", "passage"))
                scores = alignment_scores(item, passage) / (MATCH * np.array([len(i) for i in item]))
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("item_id"), pa.array(scores)],
                                                 ["key", "item_id", "score"])

    scored = pairs.select("key", "item_id", "item", "passage").mapInArrow(
        align, f"key bigint, item_id {id_type}, score double").where(F.col("score") >= least_score)
    return near.select("doc_id", "key").join(scored, "key").groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
