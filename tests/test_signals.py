"""Leads and colocalisation against plain sequential versions, on random rows made up here."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from locusforge.operators.colocalise import colocalise
from locusforge.operators.leads import lead_list, thin_by_distance

SUMSTATS = "study_id string, variant_id string, chrom string, pos long, ref string, alt string, p double, beta double, se double, z double"


def _one_by_one(rows, distance):
    leads = []
    for r in sorted(rows, key=lambda r: (r[6], -abs(r[9]), r[1])):
        if all(r[0] != o[0] or r[2] != o[2] or abs(r[3] - o[3]) > distance for o in leads):
            leads.append(r)
    return {(r[0], r[1]) for r in leads}


@pytest.mark.parametrize("seed", range(3))
def test_leads_equal_the_sequential_choice(spark, seed):
    dice = random.Random(seed)
    rows = []
    for _ in range(400):
        pos, study, chrom = dice.randrange(0, 6000), dice.choice("ST"), dice.choice("12")
        # Few distinct values, so that p and |z| tie often.
        rows.append((study, f"{chrom}_{pos}_A_{dice.choice('CG')}", chrom, pos, "A", "C", dice.choice([0.0, 1e-9, 1e-8]),
                     0.1, 0.01, float(dice.choice([-7, 6, 7]))))
    rows = list({(r[0], r[1]): r for r in rows}.values())
    got = thin_by_distance(spark.createDataFrame(rows, SUMSTATS), distance=500).collect()
    assert {(r.study_id, r.variant_id) for r in got} == _one_by_one(rows, 500)
    assert len(got) == len({(r.study_id, r.variant_id) for r in got})


def test_ends_count_as_near_and_gaps_take_no_part(spark):
    rows = [("S", "1_1000_A_C", "1", 1000, "A", "C", 1e-9, 0.1, 0.1, 6.0), ("S", "1_1500_A_C", "1", 1500, "A", "C", 1e-8, 0.1, 0.1, 6.0),
            ("S", "1_1501_A_C", "1", 1501, "A", "C", 1e-8, None, None, 5.0), ("S", "1_9000_A_C", "1", 9000, "A", "C", 1e-8, 0.1, 0.1, None),
            ("S", None, "1", None, "A", "C", 1e-30, 0.1, 0.1, 9.0)]
    leads = lead_list(thin_by_distance(spark.createDataFrame(rows, SUMSTATS), distance=500))
    assert sorted(r.variant_id for r in leads.collect()) == ["1:1000:A:C", "1:1501:A:C"]
    assert thin_by_distance(spark.createDataFrame([], SUMSTATS)).collect() == []


def test_found_leads_serve_as_a_locus_list(spark, sf001):
    from locusforge.operators.loci import ingest_locus_list
    from locusforge.plans.signal_jobs import find_lead_variants
    from locusforge.sources.tables import read_table

    leads = find_lead_variants(spark, sf001)
    loci = ingest_locus_list(leads, read_table(spark, sf001, "studies"))
    assert loci.count() == leads.count() > 0


def _plainly(a, b, priors=(1e-4, 1e-4, 1e-5)):
    shared = sorted(set(a) & set(b))
    weights = [1.0, priors[0] * sum(math.exp(a[v]) for v in shared), priors[1] * sum(math.exp(b[v]) for v in shared),
               priors[0] * priors[1] * sum(math.exp(a[v] + b[w]) for v in shared for w in shared if v != w),
               priors[2] * sum(math.exp(a[v] + b[v]) for v in shared)]
    return len(shared), [w / sum(weights) for w in weights]


def _effects(spark, loci):
    return spark.createDataFrame(
        [(name, name[0], "1", v * 40, f"v{v}", lbf) for name, of in loci.items() for v, lbf in of.items()],
        "locus_id string, study_id string, chrom string, pos long, variant_id string, lbf double")


@pytest.mark.parametrize("tile_loci", [1, 3, 100])
def test_colocalisation_equals_the_plain_sums(spark, tile_loci):
    dice = random.Random(tile_loci)
    loci = {f"{study}{k}": {v: dice.uniform(-2, 20) for v in range(60) if dice.random() < 0.3}
            for study in "RST" for k in range(3)}
    got = {(r.locus_a, r.locus_b): r for r in colocalise(_effects(spark, loci), block_bases=500, tile_loci=tile_loci).collect()}
    want = {(a, b) for a, b in itertools.combinations(sorted(loci), 2) if a[0] != b[0] and set(loci[a]) & set(loci[b])}
    assert set(got) == want
    for a, b in want:
        n, probabilities = _plainly(loci[a], loci[b])
        r = got[a, b]
        assert r.n_shared == n
        assert [r.pp_h0, r.pp_h1, r.pp_h2, r.pp_h3, r.pp_h4] == pytest.approx(probabilities, abs=1e-9)


def test_huge_bayes_factors_and_single_variants(spark):
    r = colocalise(_effects(spark, {"R": {1: 5000.0, 2: 1.0}, "S": {1: 4000.0, 2: 2.0}})).first()
    assert r.pp_h4 > 0.999 and abs(r.pp_h0 + r.pp_h1 + r.pp_h2 + r.pp_h3 + r.pp_h4 - 1) < 1e-12
    # The strongest variant of R is not shared, so only the weak one counts.
    r = colocalise(_effects(spark, {"R": {1: 5000.0, 2: 0.0}, "S": {2: 0.0}})).first()
    assert r.n_shared == 1 and r.pp_h3 == 0 and r.pp_h1 == pytest.approx(1e-4, rel=1e-3)
