"""Results do not depend on row order, partitioning, LD tiling, the panel's allele coding or
the presence of other loci."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_frames_match
from locusforge.operators import ld as ld_ops
from locusforge.operators import loci as loci_ops
from locusforge.operators import panel as panel_ops
from locusforge.operators import qc as qc_ops
from locusforge.operators import sumstats as ss_ops
from locusforge.plans.workflow import Workflow
from locusforge.sources.tables import read_table


def test_ingest_ignores_row_order_and_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "gwas_sumstats")
    shuffled = raw.orderBy(F.rand(7)).repartition(13)
    a = ss_ops.ingest_sumstats(raw).toPandas()
    b = ss_ops.ingest_sumstats(shuffled).toPandas()
    assert_frames_match(b, a, ["study_id", "variant_id"], rel=0, abs_=0)


def test_ld_does_not_depend_on_tile_size(spark, sf001):
    a = Workflow(spark, sf001).ld_matrix().toPandas()
    b = Workflow(spark, sf001, tile_size=7).ld_matrix().toPandas()
    assert_frames_match(b, a, ["locus_id", "id_a", "id_b"], rel=1e-12, abs_=1e-12)


def test_panel_coding_of_the_counted_allele_does_not_matter(spark, sf001):
    pv = read_table(spark, sf001, "panel_variants")
    other = F.when(F.upper(F.col("counted_allele")) == F.upper(F.col("ref")), F.col("alt")) \
        .otherwise(F.col("ref"))
    recoded = pv.withColumn("dosages", F.transform(
        "dosages", lambda x: F.when(x.isNotNull(), (F.lit(2) - x).cast("tinyint")))) \
        .withColumn("counted_allele", other)
    n = panel_ops.count_people(read_table(spark, sf001, "panel_samples"))
    a = panel_ops.ingest_panel(pv, n)[0].toPandas()
    b = panel_ops.ingest_panel(recoded, n)[0].toPandas()
    assert_frames_match(b, a, ["variant_id"], rel=0, abs_=0)


def test_a_locus_alone_gives_the_same_qc(spark, sf001):
    wf = Workflow(spark, sf001)
    full = qc_ops.qc_table(wf.lead_context, "pipeline")
    one = wf.loci.select("locus_id").orderBy("locus_id").first()["locus_id"]
    loci = wf.loci.where(F.col("locus_id") == one)
    lv = loci_ops.locus_variants(loci, wf.sumstats, wf.panel)
    ctx = qc_ops.with_lead_context(ld_ops.attach_lead_ld(lv, ld_ops.lead_ld(loci, wf.panel)), loci)
    alone = qc_ops.qc_table(ctx, "pipeline").toPandas()
    want = full.where(F.col("locus_id") == one).toPandas()
    assert len(want) > 0
    assert_frames_match(alone, want, ["locus_id", "variant_id"], rel=1e-12, abs_=1e-12)
