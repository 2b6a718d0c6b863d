"""Linkage disequilibrium from panel genotypes.

Signed Pearson r of two variants' alt-allele dosages over the people called in both; zero variance, or
fewer than two shared calls, gives NULL. Genotypes travel as packed calls (see ``genotypes``).

Layout: a locus is cut into tiles of ``tile_size`` consecutive variants (by idx). Each member
row is copied once to each tile pair it takes part in, and one Arrow UDF call per
(locus, tile_a <= tile_b) computes the block. The work of one locus is thus spread over up to
K(K+1)/2 tasks, and no task holds more than 2 x tile_size variants. Nearby pairs of a whole panel are
found the same way, with tiles cut from the order of positions on each chromosome.

LD grows with the square of a locus and its genotypes don't, so only genotypes are shuffled. Whole rows of
LD come from one call per tile, which reads the genotypes of the locus, and jobs that need the matrix of a
locus in one task compute it there (``locus_ld``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusforge.operators.genotypes import from_bytes, pearson_block, pearson_rows, with_packed_calls
from locusforge.operators.loci import range_join
from locusforge.session import DEFAULT_BROADCAST_BYTES, checkpoint, maybe_broadcast

DEFAULT_TILE = 512

LD_PAIRS_SCHEMA = T.StructType([
    T.StructField("locus_id", T.StringType()),
    T.StructField("id_a", T.StringType()),
    T.StructField("id_b", T.StringType()),
    T.StructField("r", T.DoubleType()),
])

LD_ROWS_SCHEMA = T.StructType([
    T.StructField("locus_id", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("variant_id", T.StringType()),
    T.StructField("r", T.ArrayType(T.DoubleType())),
])


# ---------------------------------------------------------------------------------------------
# Blocks of LD (run inside tasks)


def _double_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.float64(), mask=np.isnan(values))


def ld_pairs_block(table: pa.Table) -> pa.Table:
    """Arrow UDF: long (locus_id, id_a, id_b, r) rows of one tile pair, both orders."""
    ta, tb = table.column("ta")[0].as_py(), table.column("tb")[0].as_py()
    tile = table.column("tile").to_numpy()
    calls = from_bytes(table.column("calls"))
    a, b = np.flatnonzero(tile == ta), np.flatnonzero(tile == tb)
    r = pearson_block(calls[a], calls[b])
    if ta == tb:
        np.fill_diagonal(r, np.where(np.isnan(np.diag(r)), np.nan, 1.0))
    first, second, values = np.repeat(a, len(b)), np.tile(b, len(a)), r.ravel()
    if ta != tb:
        first, second, values = np.concatenate([first, second]), np.concatenate([second, first]), np.tile(values, 2)
    names = table.column("variant_id").combine_chunks()
    return pa.table({
        "locus_id": pa.repeat(table.column("locus_id")[0], len(values)),
        "id_a": names.take(pa.array(first)),
        "id_b": names.take(pa.array(second)),
        "r": _double_array(values),
    })


def ld_of_rows(calls: np.ndarray, start: int, end: int, tile_size: int = DEFAULT_TILE) -> np.ndarray:
    """r of variants ``start`` to ``end`` (exclusive) of a locus with all of its packed variants, NaN where
    undefined. Computed by tiles, so that nothing but the result grows with the locus."""
    r = np.empty((end - start, len(calls)))
    for at in range(0, len(calls), tile_size):
        r[:, at:at + tile_size] = pearson_block(calls[start:end], calls[at:at + tile_size])
    own = np.arange(end - start), np.arange(start, end)
    r[own] = np.where(np.isnan(r[own]), np.nan, 1.0)
    return r


def locus_ld(calls: np.ndarray, tile_size: int = DEFAULT_TILE) -> np.ndarray:
    """The LD matrix of a locus from its packed variants; NaN where undefined."""
    r = np.empty((len(calls), len(calls)))
    for start in range(0, len(calls), tile_size):
        end = min(start + tile_size, len(calls))
        # r(a, b) = r(b, a), so what earlier tiles found is mirrored.
        r[start:end, start:] = ld_of_rows(calls[start:], 0, end - start, tile_size)
        r[end:, start:end] = r[start:end, end:].T
    return r


def _rows_of_tile(tile_size: int):
    """Arrow UDF body: the LD rows of one tile of a locus, from the genotypes of the whole locus."""
    def run(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table.column("idx").to_numpy(), kind="stable")))
        start = table.column("tile")[0].as_py() * tile_size
        end = min(start + tile_size, len(table))
        r = ld_of_rows(from_bytes(table.column("calls")), start, end, tile_size)
        offsets = np.arange(end - start + 1, dtype=np.int32) * len(table)
        own = table.slice(start, end - start)
        return pa.table({
            "locus_id": own.column("locus_id"),
            "idx": own.column("idx"),
            "variant_id": own.column("variant_id"),
            "r": pa.ListArray.from_arrays(pa.array(offsets), _double_array(r.ravel())),
        })
    return run


def _pair_r(batches):
    """mapInArrow body: r between the packed calls ``calls`` and ``other_calls`` of each row."""
    for batch in batches:
        r = pearson_rows(from_bytes(batch.column("calls")), from_bytes(batch.column("other_calls")))
        yield batch.drop_columns(["calls", "other_calls"]).append_column("r", _double_array(r))


def with_pair_r(pairs: DataFrame) -> DataFrame:
    """``pairs`` with r in place of their columns ``calls`` and ``other_calls``."""
    rest = pairs.drop("calls", "other_calls")
    return pairs.mapInArrow(_pair_r, T.StructType(rest.schema.fields + [T.StructField("r", T.DoubleType())]))


# ---------------------------------------------------------------------------------------------
# Spark operators


def locus_members(lv: DataFrame, panel: DataFrame) -> DataFrame:
    """(locus_id, idx, variant_id, _size, calls): each locus variant with its packed alt-allele
    calls and the number of variants of its locus (a window over the locus, which shares
    the partitioning that numbered the variants)."""
    sized = lv.select("locus_id", "idx", "variant_id",
                      F.count("*").over(Window.partitionBy("locus_id")).alias("_size"))
    return sized.join(with_packed_calls(panel.select("variant_id", "dosages")), "variant_id", "inner")


def _tile_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Copy each member to every tile pair (ta <= tb) of its locus that involves its tile."""
    df = members.withColumn("_k", (F.floor((F.col("_size") - 1) / tile_size) + 1).cast("int"))
    df = df.withColumn("tile", (F.floor(F.col("idx") / tile_size)).cast("int"))
    df = df.withColumn("_u", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    return df.select("locus_id", F.least("tile", "_u").alias("ta"),
                     F.greatest("tile", "_u").alias("tb"), "tile", "idx", "variant_id", "calls")


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition compute-heavy groups over a fixed number of tasks (the shuffle partition
    count), which adaptive execution will not coalesce: their bytes are small but each group
    costs much CPU. Tile pairs are all of bounded size, so hashing balances them."""
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return df.repartition(n, *keys)


def ld_matrix(members: DataFrame, tile_size: int = DEFAULT_TILE) -> DataFrame:
    """Long LD: (locus_id, id_a, id_b, r) for every ordered pair of a locus, diagonal included."""
    pairs = spread(_tile_pairs(members, tile_size), ["locus_id", "ta", "tb"])
    return pairs.groupBy("locus_id", "ta", "tb").applyInArrow(ld_pairs_block, LD_PAIRS_SCHEMA)


def ld_rows(members: DataFrame, tile_size: int = DEFAULT_TILE) -> DataFrame:
    """One row per locus variant: r with every locus variant, as an array in idx order."""
    tiles = F.sequence(F.lit(0), F.floor((F.col("_size") - 1) / tile_size).cast("int"))
    copies = members.select("locus_id", F.explode(tiles).alias("tile"), "idx", "variant_id", "calls")
    return (spread(copies, ["locus_id", "tile"]).groupBy("locus_id", "tile")
            .applyInArrow(_rows_of_tile(tile_size), LD_ROWS_SCHEMA))


def lead_ld(loci: DataFrame, panel: DataFrame, kb: int = 1000, max_variants: int | None = None,
            min_r2: float = 0.0) -> DataFrame:
    """LD of each locus's lead with every panel variant within ``kb`` kilobases (lead included).

    No frequency filter. Keeps the ``max_variants`` nearest by distance then variant_id, and,
    when ``min_r2`` > 0, only rows with R2 >= min_r2. The nearest-variant ranking runs on a
    projection without dosages, and only when a count of panel variants per position block
    shows that some window could hold more than ``max_variants``.
    """
    span = kb * 1000
    calls = with_packed_calls(panel.select("variant_id", "chrom", "pos", "dosages"))
    leads = loci.select("locus_id", "lead_id").join(
        calls.select(F.col("variant_id").alias("lead_id"), "chrom", F.col("pos").alias("lead_pos"),
                     F.col("calls").alias("other_calls")), "lead_id", "inner")
    windows = leads.select("locus_id", "lead_id", "chrom", "lead_pos",
                           (F.col("lead_pos") - span).alias("start"),
                           (F.col("lead_pos") + span).alias("end"))
    pts = range_join(calls, windows, window_cols=["locus_id", "lead_id", "lead_pos"])
    if max_variants is not None:
        blocks = panel.select("chrom", F.floor(F.col("pos") / span).cast("bigint").alias("blk"))
        if _most_partners(blocks, 1) > max_variants:
            w = Window.partitionBy("locus_id").orderBy(
                F.abs(F.col("pos") - F.col("lead_pos")), "variant_id")
            nearest = (pts.select("locus_id", "variant_id", "pos", "lead_pos")
                       .withColumn("_rank", F.row_number().over(w))
                       .where(F.col("_rank") <= max_variants))
            pts = pts.join(nearest.select("locus_id", "variant_id"), ["locus_id", "variant_id"],
                           "left_semi")
    of_leads = leads.select("locus_id", "other_calls")
    n_leads, widest = of_leads.agg(F.count("*"), F.max(F.octet_length("other_calls"))).first()
    if (n_leads or 0) * (64 + (widest or 0)) <= DEFAULT_BROADCAST_BYTES:
        of_leads = F.broadcast(of_leads)
    r = with_pair_r(pts.join(of_leads, "locus_id").select(
        "locus_id", "variant_id", "lead_id", "calls", "other_calls")).withColumnRenamed("r", "r_lead")
    # The lead with itself is exactly 1 whenever its variance is not zero.
    r = r.withColumn("r_lead", F.when((F.col("variant_id") == F.col("lead_id"))
                                      & F.col("r_lead").isNotNull(), F.lit(1.0))
                     .otherwise(F.col("r_lead")))
    r = r.select("locus_id", "variant_id", "r_lead",
                 (F.col("r_lead") * F.col("r_lead")).alias("R2"))
    if min_r2 and min_r2 > 0:
        r = r.where(F.col("R2") >= min_r2)
    return r


def attach_lead_ld(lv: DataFrame, lead: DataFrame) -> DataFrame:
    """Every locus variant with its lead LD; NULL where the lead LD table has no row."""
    return lv.join(lead.select("locus_id", "variant_id", "r_lead", "R2"),
                   ["locus_id", "variant_id"], "left")


# ---------------------------------------------------------------------------------------------
# Nearby pairs among a variant subset

PAIR_R2_SCHEMA = T.StructType([
    T.StructField("id_a", T.StringType()),
    T.StructField("id_b", T.StringType()),
    T.StructField("pos_a", T.LongType()),
    T.StructField("pos_b", T.LongType()),
    T.StructField("R2", T.DoubleType()),
])

# Width of the position bins in which variants are counted before they are numbered.
COUNT_BIN = 100_000


def position_tiles(variants: DataFrame, tile_size: int) -> DataFrame:
    """``variants`` with ``tile``: consecutive runs of at most ``tile_size`` variants of a chromosome, by
    position and id. Variants are numbered within position bins, and only the bins' counts are summed
    along the chromosome, so no task sorts a chromosome."""
    binned = variants.withColumn("_bin", F.floor(F.col("pos") / COUNT_BIN))
    counts = binned.groupBy("chrom", "_bin").agg(F.count("*").alias("_n"))
    along = Window.partitionBy("chrom").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("chrom", "_bin", F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("chrom", "_bin").orderBy("pos", "variant_id"))
    return (binned.withColumn("_at", within).join(maybe_broadcast(before), ["chrom", "_bin"])
            .withColumn("tile", F.floor((F.col("_before") + F.col("_at") - 1) / tile_size))
            .drop("_bin", "_at", "_before"))


def _near_block(span: int, min_r2: float):
    """Arrow UDF body for the pairs of one (chrom, ta, tb)."""
    def run(table: pa.Table) -> pa.Table:
        ta, tb = table.column("ta")[0].as_py(), table.column("tb")[0].as_py()
        tile, pos = table.column("tile").to_numpy(), table.column("pos").to_numpy()
        ids = np.array(table.column("variant_id").to_pylist(), dtype=object)
        calls = from_bytes(table.column("calls"))
        a, b = np.flatnonzero(tile == ta), np.flatnonzero(tile == tb)
        r2 = pearson_block(calls[a], calls[b]) ** 2
        keep = (np.abs(pos[a][:, None] - pos[b]) <= span) & (r2 >= min_r2)
        if ta == tb:
            keep &= ids[a][:, None] < ids[b]
        i, j = np.nonzero(keep)
        swap = ids[a[i]] > ids[b[j]]
        lo, hi = np.where(swap, b[j], a[i]), np.where(swap, a[i], b[j])
        return pa.table({
            "id_a": pa.array(ids[lo].tolist(), type=pa.string()),
            "id_b": pa.array(ids[hi].tolist(), type=pa.string()),
            "pos_a": pa.array(pos[lo], type=pa.int64()),
            "pos_b": pa.array(pos[hi], type=pa.int64()),
            "R2": pa.array(r2[i, j], type=pa.float64()),
        })
    return run


def pairwise_ld(variants: DataFrame, kb: int = 1000, min_r2: float = 0.2,
                max_variants: int | None = None, tile_size: int = DEFAULT_TILE) -> DataFrame:
    """R2 of every unordered pair (id_a < id_b) of ``variants`` on one chromosome within
    ``kb`` kilobases, kept when R2 >= ``min_r2``; pairs with NULL r are dropped.

    ``variants`` holds (variant_id, chrom, pos, dosages) with alt-coded dosages. Each chromosome is cut
    into tiles of ``tile_size`` variants, and every two tiles that come within the distance meet in one
    grouped Arrow call, so a task's memory does not depend on how dense the variants are.
    ``max_variants`` caps each variant's partners: a pair stays when it is among the ``max_variants``
    nearest (by distance, then id) of both its variants. The ranking only runs when a position count
    shows that some variant could have more partners than that.
    """
    span = kb * 1000
    plain = variants.select("variant_id", "chrom", "pos", "dosages")
    tiled = checkpoint(position_tiles(with_packed_calls(plain), tile_size), "position-tiles")
    reach = tiled.groupBy("chrom", "tile").agg(F.min("pos").alias("pos"), F.max("pos").alias("last"))
    # A later tile is near if it starts within the distance of this one's end.
    near = range_join(reach.select("chrom", "pos", F.col("tile").alias("tb")),
                      reach.select("chrom", F.col("tile").alias("ta"), F.col("pos").alias("start"),
                                   (F.col("last") + span).alias("end")), window_cols=["ta"]).where("ta <= tb")
    pairs_of = near.select("chrom", "ta", "tb", F.explode(F.array_distinct(F.array("ta", "tb"))).alias("tile"))
    copies = spread(tiled.join(maybe_broadcast(pairs_of), ["chrom", "tile"]), ["chrom", "ta", "tb"])
    pairs = copies.groupBy("chrom", "ta", "tb").applyInArrow(_near_block(span, min_r2), PAIR_R2_SCHEMA)
    blocks = plain.select("chrom", F.floor(F.col("pos") / span).alias("blk"))
    if max_variants is not None and _most_partners(blocks, 1) > max_variants:
        ends = (pairs.select(F.col("id_a").alias("v"), F.col("id_b").alias("o"),
                             F.abs(F.col("pos_a") - F.col("pos_b")).alias("dist"))
                .unionByName(pairs.select(F.col("id_b").alias("v"), F.col("id_a").alias("o"),
                                          F.abs(F.col("pos_a") - F.col("pos_b")).alias("dist"))))
        w = Window.partitionBy("v").orderBy("dist", "o")
        ranked = ends.withColumn("_rank", F.row_number().over(w)).where(
            F.col("_rank") <= max_variants)
        # A pair stays when it is among the nearest of both its variants, so no variant keeps
        # more than max_variants partners.
        kept = (ranked.select(F.least("v", "o").alias("id_a"), F.greatest("v", "o").alias("id_b"))
                .groupBy("id_a", "id_b").count().where(F.col("count") == 2))
        pairs = pairs.join(kept.select("id_a", "id_b"), ["id_a", "id_b"], "left_semi")
    return pairs.select("id_a", "id_b", "R2")


def _most_partners(blocks: DataFrame, reach: int) -> int:
    """An upper bound on any variant's number of partners, from counts of the ``reach`` blocks
    on either side of its own."""
    counts = blocks.groupBy("chrom", "blk").agg(F.count("*").alias("c"))
    near = counts.withColumn("_d", F.explode(F.sequence(F.lit(-reach), F.lit(reach)))).select(
        "chrom", (F.col("blk") + F.col("_d")).alias("blk"), "c")
    bound = near.groupBy("chrom", "blk").agg(F.sum("c").alias("n")).agg(F.max("n")).first()[0]
    return int(bound or 0)


def pair_ld(pairs: DataFrame, panel: DataFrame) -> DataFrame:
    """R2 (and signed r) for a named list of pairs (id_a, id_b) of panel variants, each pair
    computed from the calls of its two variants; pairs with a variant missing from
    the panel are dropped."""
    calls = with_packed_calls(panel.select("variant_id", "dosages"))
    both = (pairs.select("id_a", "id_b").distinct()
            .join(calls.withColumnRenamed("variant_id", "id_a"), "id_a")
            .join(calls.select(F.col("variant_id").alias("id_b"), F.col("calls").alias("other_calls")), "id_b"))
    return with_pair_r(both).select("id_a", "id_b", "r", (F.col("r") * F.col("r")).alias("R2"))


def filter_lead_pairs(pairs: DataFrame, loci: DataFrame) -> DataFrame:
    """Pairs with a locus's lead on either side; ``variant_id`` names the other side."""
    lead = maybe_broadcast(loci.select("locus_id", "lead_id"), row_bytes=96)
    a = pairs.join(lead, pairs["id_a"] == lead["lead_id"]).select(
        "locus_id", F.col("id_b").alias("variant_id"), "R2")
    b = pairs.join(lead, pairs["id_b"] == lead["lead_id"]).select(
        "locus_id", F.col("id_a").alias("variant_id"), "R2")
    return a.unionByName(b)
