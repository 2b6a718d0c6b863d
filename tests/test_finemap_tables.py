"""Credible sets and result tables on hand-made effects."""

from __future__ import annotations

import numpy as np

from locusforge.operators import finemap as fm
from locusforge.operators.genotypes import pack_calls
from locusforge.operators.ld import locus_ld


def _effects(spark):
    """One fitted locus: effect 1 with pips 0.5, 0.25, 0.125, 0.125, and effect 2 all on variant c."""
    rows = []
    for effect, pips in ((1, [0.5, 0.25, 0.125, 0.125]), (2, [0.0, 0.0, 1.0, 0.0])):
        for i, (v, pip) in enumerate(zip("abcd", pips)):
            rows.append(("L1", effect, v, i, pip, 0.1 * i, 1.0, 0.0, 0.2, 0.01, 0.9, 0.001, 3, True, "fitted", 0.5))
    return spark.createDataFrame(rows, fm.EFFECTS_SCHEMA)


def test_wide_results_keep_variants_of_loci_that_were_not_fitted(spark):
    lv = spark.createDataFrame([("L1", v, i) for i, v in enumerate("abcd")] + [("L2", "x", 0)],
                               "locus_id string, variant_id string, idx int")
    sets = spark.createDataFrame([("L1", "c", 2)], "locus_id string, variant_id string, cs int")
    rows = {(r.locus_id, r.variant_id): r for r in
            fm.wide_results(lv, _effects(spark), sets, 2, fitted_only=False).collect()}
    assert len(rows) == 5
    assert rows["L2", "x"].prob is None and rows["L2", "x"].cs == -1
    assert rows["L1", "c"].cs == 2 and rows["L1", "c"].prob == 1.0
    assert abs(rows["L1", "a"].prob - 0.5) < 1e-12 and rows["L1", "b"].alpha1 == 0.25
    assert fm.wide_results(lv, _effects(spark), sets, 2).count() == 4


def test_credible_sets_are_the_shortest_that_reach_the_coverage(spark):
    sets = fm.credible_sets(_effects(spark), 0.75)
    found = {}
    for r in sets.collect():
        found.setdefault(r.effect, set()).add(r.variant_id)
    assert found == {1: {"a", "b"}, 2: {"c"}}


def _locus(spark, z, ld, n=1000):
    """LD rows and fit variants of one locus "L" with variants a, b, c, ... at rows 0, 1, 2, ..."""
    rows = spark.createDataFrame([("L", i, r) for i, r in enumerate(ld)], "locus_id string, idx int, r array<double>")
    variants = spark.createDataFrame(
        [("L", "", i, i, "abcdefgh"[i], v, n) for i, v in enumerate(z)],
        "locus_id string, scenario string, idx int, ld_row int, variant_id string, z double, n_sample long")
    return rows, variants


def test_eigenpairs_need_neither_z_nor_a_sample_size(spark):
    rows, variants = _locus(spark, [None, 2.0], [[1.0, 0.5], [0.5, 1.0]], n=None)
    assert sorted(round(r.eigenvalue, 9) for r in fm.ld_eigen(rows, variants).collect()) == [0.5, 1.5]
    assert fm.ld_shrinkage_test(rows, variants.fillna({"z": 1.0})).first().status == "fitted"


def test_eigenpairs_and_shrinkage_refuse_gaps(spark):
    rows, variants = _locus(spark, [1.0, 2.0], [[1.0, None], [None, 1.0]])
    assert fm.ld_eigen(rows, variants).first().status == "failed: non-finite LD"
    rows, variants = _locus(spark, [None, 2.0], [[1.0, 0.5], [0.5, 1.0]])
    assert fm.ld_shrinkage_test(rows, variants).first().status == "failed: non-finite z"


def test_a_fit_leaves_out_variants_without_z_and_reads_undefined_ld_as_none(spark):
    gaps = _locus(spark, [None, 6.0, 1.0, float("inf"), 2.0],
                  [[None] * 5, [None, None, 0.3, 0.1, None], [None, 0.3, 1.0, 0.1, 0.2], [0.1] * 5, [None, None, 0.2, 0.1, 1.0]])
    whole = _locus(spark, [6.0, 1.0, 2.0], [[1.0, 0.3, 0.0], [0.3, 1.0, 0.2], [0.0, 0.2, 1.0]])
    for fits in (fm.susie_inf_fits, fm.susie_rss_fits):
        got = sorted(fits(*gaps).collect(), key=lambda r: (r.asDict().get("effect", 0), r.idx))
        want = sorted(fits(*whole).collect(), key=lambda r: (r.asDict().get("effect", 0), r.idx))
        assert [r.pip for r in got] == [r.pip for r in want]
        assert [r.variant_id for r in got][:3] == ["b", "c", "e"] and [r.idx for r in got][:3] == [1, 2, 4]


def test_loci_with_nothing_to_fit_get_a_status(spark):
    assert fm.susie_inf_fits(*_locus(spark, [None], [[1.0]])).first().status == "skipped: no variants with a z"
    assert fm.susie_inf_fits(*_locus(spark, [1.0], [[1.0]], n=None)).first().status == "skipped: no sample size"


def test_purity_is_the_least_ld_within_each_set(spark):
    ld = [[1.0, 0.9, -0.4, 0.0], [0.9, 1.0, 0.7, 0.0], [-0.4, 0.7, 1.0, 0.0], [0.0, 0.0, 0.0, 1.0]]
    fits = fm.susie_inf_fits(*_locus(spark, [5.0, 5.0, 4.9, 0.0], ld), L=3)
    sets = fm.credible_sets(fits, 0.9)
    members = {}
    for r in sets.collect():
        members.setdefault(r.effect, []).append(r.idx)
    found = {r.effect: r for r in fm.set_purity(sets, 0.1).collect()}
    assert set(found) == set(members) == {1, 2, 3}
    for effect, idx in members.items():
        want = min((abs(ld[i][j]) for i in idx for j in idx if i != j), default=1.0)
        assert found[effect].purity == want and found[effect].n_members == len(idx)
        assert found[effect].passed == (want > 0.1)


def test_repeated_sets_merge_and_are_numbered_by_first_effect(spark):
    sets = spark.createDataFrame(
        [("L", e, v, 0.5) for e, vs in ((1, "x"), (2, "ab"), (3, "ba"), (5, "c")) for v in vs],
        "locus_id string, effect int, variant_id string, pip double")
    purity = spark.createDataFrame([("L", 1, False), ("L", 2, True), ("L", 3, True), ("L", 5, True)],
                                   "locus_id string, effect int, passed boolean")
    got = sorted((r.cs, r.variant_id, r.effect) for r in fm.dedup_sets(sets, purity).collect())
    assert got == [(1, "a", 2), (1, "b", 2), (2, "c", 5)]


def test_scenarios_are_fitted_apart_and_a_copy_shares_the_ld_of_its_original(spark):
    ld = [[1.0, 0.2, 0.0], [0.2, 1.0, 0.1], [0.0, 0.1, 1.0]]
    rows, plain = _locus(spark, [7.0, 1.0, 0.5], ld)
    copied = spark.createDataFrame([("L", "copy", i, row, v, z, 1000) for i, (row, v, z) in enumerate(
        [(0, "a", 7.0), (1, "b", 1.0), (2, "c", 0.5), (0, "a_dup", 7.0)])], plain.schema)
    pips = {(r.scenario, r.variant_id): r.pip for r in fm.susie_rss_fits(rows, plain.union(copied)).collect()}
    assert pips["", "a"] > 0.99
    assert abs(pips["copy", "a"] - 0.5) < 0.05 and abs(pips["copy", "a"] - pips["copy", "a_dup"]) < 1e-6


def test_fits_from_genotypes_or_stored_pairs_equal_those_from_the_matrix(spark):
    calls = np.random.default_rng(3).integers(0, 4, (5, 40)).astype(np.uint8)
    matrix = locus_ld(pack_calls(calls), tile_size=2)
    rows, variants = _locus(spark, [6.0, 1.0, 2.0, 0.5, -3.0], matrix.tolist())
    genotypes = spark.createDataFrame([("L", i, bytearray(c)) for i, c in enumerate(pack_calls(calls))],
                                      "locus_id string, idx int, calls binary")
    pairs = spark.createDataFrame([("L", j, i, float(matrix[i, j])) for i in range(5) for j in range(i + 1, 5)],
                                  "locus_id string, idx int, other_idx int, r double")
    want = sorted((r.effect, r.idx, r.pip) for r in fm.susie_inf_fits(rows, variants, L=2).collect())
    assert len(want) == 10
    for ld in (genotypes, pairs):
        assert sorted((r.effect, r.idx, r.pip) for r in fm.susie_inf_fits(ld, variants, L=2).collect()) == want


def test_annotation_keeps_every_variant(spark):
    lv = spark.createDataFrame([("L1", v) for v in "abcd"] + [("L2", "x")], "locus_id string, variant_id string")
    sets = spark.createDataFrame([("L1", "c", 1), ("L1", "c", 2)], "locus_id string, variant_id string, cs int")
    rows = {r.variant_id: r for r in fm.annotate_with_sets(lv, fm.combine_effects(_effects(spark)), sets).collect()}
    assert len(rows) == 5 and rows["x"].prob is None and not rows["x"].in_set
    assert rows["c"].cs == 2 and rows["c"].in_set and rows["a"].cs is None


def test_report_lists_members_by_falling_z_with_their_place_in_the_locus(spark):
    fits = spark.createDataFrame([("L", "a", 0, 0.4, 1), ("L", "b", 3, 0.6, 1), ("L", "c", 4, 0.1, None)],
                                 "locus_id string, variant_id string, idx int, pip double, cs int")
    lv = spark.createDataFrame([("L", "a", 0.01, -5.0), ("L", "b", 0.02, 4.5), ("L", "c", 0.5, 0.1)],
                               "locus_id string, variant_id string, p double, z double")
    flags = spark.createDataFrame([("L", "a", 1)], "locus_id string, variant_id string, dentist_outlier int")
    got = sorted(fm.credible_set_report(fits, lv, flags).collect(), key=lambda r: r.report_rank)
    assert [(r.ID, r.position, r.Z, r.dentist_outlier) for r in got] == [("b", 4, 4.5, 0), ("a", 1, -5.0, 1)]
    assert {r.z_vector for r in got} == {"4.5,-5.0"}


def test_study_summary_counts_loci_sets_and_likely_variants(spark):
    results = spark.createDataFrame(
        [("L1", "a", 0.9, 1), ("L1", "b", 0.2, 1), ("L1", "c", 0.6, 2), ("L2", "a", 0.1, -1)],
        "locus_id string, variant_id string, prob double, cs int")
    loci = spark.createDataFrame([("L1", "S"), ("L2", "S")], "locus_id string, study_id string")
    assert tuple(fm.finemap_study_summary(results, loci).first()) == ("S", 2, 2, 1, 2)
