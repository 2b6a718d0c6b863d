"""Whole jobs: restart without refitting, laws of the combined results, scenario labels."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from locusforge.plans import finemap_jobs


def test_rerun_of_the_panel_job_refits_nothing_and_repeats_no_row(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = finemap_jobs.run_finemap_from_panel(spark, sf001, out)
    n1 = first["results"].count()
    fitted = first["status"].where(F.col("status") == "fitted").count()
    second = finemap_jobs.run_finemap_from_panel(spark, sf001, out)
    assert second["results"].count() == n1
    assert second["results"].groupBy("locus_id", "variant_id").count().where("count > 1").count() == 0
    assert second["status"].where(F.col("status") == "fitted").count() == fitted
    assert second["status"].select("run").distinct().collect() == first["status"].select("run").distinct().collect()


def test_combined_probability_bounds(spark, sf001):
    from locusforge.operators import finemap as fm
    from locusforge.plans.workflow import Workflow

    eff = finemap_jobs.Finemap(Workflow(spark, sf001)).fits()
    eff = eff.where(F.col("effect").isNotNull())
    comb = fm.combine_effects(eff)
    top = eff.groupBy("locus_id", "variant_id").agg(F.max("pip").alias("m"))
    bad = comb.join(top, ["locus_id", "variant_id"]).where(
        (F.col("prob") < F.col("m") - 1e-12) | (F.col("prob") > 1 + 1e-12))
    assert bad.count() == 0


def test_lead_ld_cap_keeps_the_nearest_variants(spark, sf001):
    from locusforge.operators import ld as ld_ops
    from locusforge.plans.workflow import Workflow

    wf = Workflow(spark, sf001)
    full = (ld_ops.lead_ld(wf.loci, wf.panel)
            .join(wf.panel.select("variant_id", "pos"), "variant_id")
            .join(wf.loci.select("locus_id", F.col("pos").alias("lead_pos")), "locus_id")
            .toPandas())
    capped = ld_ops.lead_ld(wf.loci, wf.panel, max_variants=7).toPandas()
    assert len(capped) > 0
    for locus, g in full.groupby("locus_id"):
        g = g.assign(d=(g["pos"] - g["lead_pos"]).abs()).sort_values(["d", "variant_id"])
        assert set(capped.loc[capped["locus_id"] == locus, "variant_id"]) == set(g["variant_id"][:7])


def test_pairwise_ld_cap_against_brute_force(spark, sf001):
    from locusforge.operators import ld as ld_ops
    from locusforge.plans.workflow import Workflow

    wf = Workflow(spark, sf001)
    subset = wf.panel.join(wf.locus_variants.select("variant_id").distinct(), "variant_id",
                           "left_semi").select("variant_id", "chrom", "pos", "dosages")
    pos = dict(subset.select("variant_id", "pos").toPandas().values)
    full = ld_ops.pairwise_ld(subset, kb=1000, min_r2=0.0, max_variants=None).toPandas()
    k = 5
    capped = ld_ops.pairwise_ld(subset, kb=1000, min_r2=0.0, max_variants=k).toPandas()
    partners = {}
    for a, b in zip(full["id_a"], full["id_b"]):
        partners.setdefault(a, []).append(b)
        partners.setdefault(b, []).append(a)
    near = {v: set(sorted(ps, key=lambda o: (abs(pos[o] - pos[v]), o))[:k])
            for v, ps in partners.items()}
    want = {(a, b) for a, b in zip(full["id_a"], full["id_b"]) if b in near[a] and a in near[b]}
    assert set(zip(capped["id_a"], capped["id_b"])) == want
    per = capped["id_a"].value_counts().add(capped["id_b"].value_counts(), fill_value=0)
    assert per.max() <= k


def test_named_pairs_agree_with_the_banded_search(spark, sf001):
    from locusforge.operators import ld as ld_ops
    from locusforge.plans.workflow import Workflow

    wf = Workflow(spark, sf001)
    subset = wf.panel.join(wf.locus_variants.select("variant_id").distinct(), "variant_id",
                           "left_semi").select("variant_id", "chrom", "pos", "dosages")
    banded = ld_ops.pairwise_ld(subset, min_r2=0.0).toPandas()
    named = ld_ops.pair_ld(spark.createDataFrame(banded[["id_a", "id_b"]].head(200)),
                           wf.panel).toPandas()
    want = {(a, b): r2 for a, b, r2 in banded[["id_a", "id_b", "R2"]].head(200).values}
    got = {(a, b): r2 for a, b, r2 in named[["id_a", "id_b", "R2"]].values}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_fits_from_stored_eigenpairs_equal_fits_from_ld(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    from_eigen = finemap_jobs.run_finemap_from_eigen(spark, sf001, f"{out}/e")["fits"]
    from locusforge.plans.workflow import Workflow

    direct = finemap_jobs.Finemap(Workflow(spark, sf001)).fits()
    a = from_eigen.where(F.col("effect").isNotNull()).select(
        "locus_id", "effect", "variant_id", F.col("pip").alias("pa"))
    b = direct.where(F.col("effect").isNotNull()).select(
        "locus_id", "effect", "variant_id", F.col("pip").alias("pb"))
    j = a.join(b, ["locus_id", "effect", "variant_id"], "full_outer")
    assert j.count() == a.count() == b.count() > 0
    assert j.where(F.abs(F.col("pa") - F.col("pb")) > 1e-6).count() == 0


def test_fits_read_eigenpairs_in_place(spark, sf001):
    from locusforge.operators import finemap as fm
    from locusforge.plans.workflow import Workflow

    wf = Workflow(spark, sf001)
    stored = finemap_jobs.run_finemap_from_eigen(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/e")["eigen"]
    plan = fm.susie_inf_from_eigen(stored, wf.locus_variants, wf.loci)._jdf.queryExecution().executedPlan().toString()
    # Only the side with z is shuffled.
    assert "Bucketed: true" in plan and "hashpartitioning(locus_id" not in plan.split("FileScan parquet spark_catalog")[0].split("FlatMapCoGroups")[1]
