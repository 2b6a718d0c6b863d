"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from helpers import _norm, assert_frames_match, run_sql, to_pandas
from locusforge.plans import (jobs, jobs_sql
                              )


def _sql(name: str) -> str:
    return getattr(jobs_sql, f"{name.upper()}_SQL")


@pytest.mark.parametrize("name", ["ingest_sumstats", "locus_variants", "qc_loci_from_panel"])
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    got = to_pandas(getattr(jobs, name)(spark, odd))
    want = run_sql(odd, _sql(name))
    key = ["study_id", "variant_id"] if name == "ingest_sumstats" else ["locus_id", "variant_id"]
    assert_frames_match(got, want, key)
