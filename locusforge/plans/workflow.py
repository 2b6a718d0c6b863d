"""The shared front half of every job: canonical tables defined once per data folder.

``Workflow`` holds lazy DataFrames (plans, not data) for the cleaned inputs and the per-locus
variant sets, so that each job composes them without re-deriving definitions. Nothing here
collects data; the only driver-side values are small scalars such as the number of panel
people.

The loci and the per-locus variant table are read by many stages of one job (range joins, LD
tiles, QC windows, fit inputs, reports), so they are persisted (memory, spilling to disk) and
computed once; both are bounded by the number of loci times the window, never by the whole
summary-statistics table, which is scanned once per job and cut to the loci before it is shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from locusforge.operators import ld as ld_ops
from locusforge.operators import loci as loci_ops
from locusforge.operators import panel as panel_ops
from locusforge.operators import qc as qc_ops
from locusforge.operators import sumstats as ss_ops
from locusforge.session import ship_package
from locusforge.sources.tables import Tables


class Workflow:
    """Cleaned inputs and per-locus frames of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, window: int = loci_ops.DEFAULT_WINDOW,
                 min_maf: float = loci_ops.MIN_MAF, tile_size: int = ld_ops.DEFAULT_TILE,
                 raw_sumstats: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.window = window
        self.min_maf = min_maf
        self.tile_size = tile_size
        self.raw_sumstats = self.tables.gwas_sumstats if raw_sumstats is None else raw_sumstats
        ship_package(spark)

    # -- canonical inputs ---------------------------------------------------------------------
    @cached_property
    def sumstats(self) -> DataFrame:
        return ss_ops.ingest_sumstats(self.raw_sumstats)

    @cached_property
    def sumstats_near_loci(self) -> DataFrame:
        """Canonical sumstats near the loci of their study: raw rows elsewhere are dropped before the
        shuffle that picks one row per variant."""
        return ss_ops.ingest_sumstats(loci_ops.near_loci(self.raw_sumstats, self.loci))

    @cached_property
    def loci(self) -> DataFrame:
        return loci_ops.ingest_locus_list(self.tables.study_loci, self.tables.studies,
                                          self.window).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def n_people(self) -> int:
        return panel_ops.count_people(self.tables.panel_samples)

    @cached_property
    def panel(self) -> DataFrame:
        good, _ = panel_ops.ingest_panel(self.tables.panel_variants, self.n_people)
        return good

    # -- per-locus frames ---------------------------------------------------------------------
    @cached_property
    def extracted(self) -> DataFrame:
        return loci_ops.extract_loci(self.loci, self.sumstats_near_loci, self.panel)

    @cached_property
    def locus_variants(self) -> DataFrame:
        return loci_ops.locus_variants(self.loci, self.sumstats_near_loci, self.panel,
                                       self.min_maf).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def members(self) -> DataFrame:
        return ld_ops.locus_members(self.locus_variants, self.panel)

    @cached_property
    def lead_ld(self) -> DataFrame:
        return ld_ops.lead_ld(self.loci, self.panel)

    @cached_property
    def lead_context(self) -> DataFrame:
        lv_ld = ld_ops.attach_lead_ld(self.locus_variants, self.lead_ld)
        return qc_ops.with_lead_context(lv_ld, self.loci)

    def ld_rows(self) -> DataFrame:
        return ld_ops.ld_rows(self.members, self.tile_size)

    def ld_matrix(self) -> DataFrame:
        return ld_ops.ld_matrix(self.members, self.tile_size)
