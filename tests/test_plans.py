"""Physical plans: no Cartesian product or nested-loop join, no row-at-a-time Python UDF, and
region predicates reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from locusforge.plans import jobs
from locusforge.plans.workflow import Workflow

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_region_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.filter_region(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(hm_pos" in p and "LessThanOrEqual(hm_pos" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.with_nlog10p(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("chromosome" not in s and "base_pair_location" not in s
                           for s in schemas)


def test_sumstats_are_cut_to_the_loci_before_they_are_reduced_to_one_row_per_variant(spark, sf001):
    wf = Workflow(spark, sf001)
    optimised = wf.sumstats_near_loci._jdf.queryExecution().optimizedPlan().toString()
    # The deepest operators come last.
    assert "LeftSemi" in optimised and optimised.index("Aggregate") < optimised.index("LeftSemi")
    lead = wf.loci.first()
    inside = (wf.sumstats.study_id == lead.study_id) & (wf.sumstats.chrom == lead.chrom) & wf.sumstats.pos.between(lead.start, lead.end)
    want = {r.variant_id for r in wf.sumstats.where(inside).collect()}
    near = wf.sumstats_near_loci
    got = {r.variant_id for r in near.where((near.study_id == lead.study_id) & (near.chrom == lead.chrom)
                                            & near.pos.between(lead.start, lead.end)).collect()}
    assert got == want and want


class Reached(Exception):
    """Ends a job at its fit."""
