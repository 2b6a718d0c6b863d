"""Components, signal catalogue, meta-analysis, conditional signals, imputation and polygenic scores
against plain versions, on small random data made up here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from locusforge.operators import genotypes, imputation, meta, scores
from locusforge.operators import ld as ld_ops
from locusforge.operators.catalogue import signal_catalogue, signals_of_sets
from locusforge.operators.components import connected_components


def _components(links):
    parent = {}
    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_components_of_a_long_chain_a_star_and_random_links(spark):
    dice = random.Random(1)
    order = dice.sample(range(1000), 300)
    links = list(zip(order, order[1:])) + [(2000, k) for k in range(2001, 2050)]
    links += [(dice.randrange(3000, 3200), dice.randrange(3000, 3200)) for _ in range(90)] + [(5000, 5000)]
    got = connected_components(spark.createDataFrame(links + [(None, 7)], "a long, b long"))
    assert dict(got.collect()) == _components(links) | {7: 7}
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_sets_joined_by_a_chain_are_one_signal(spark):
    members = spark.createDataFrame([
        ("S_1", 1, "v3", 0.5, "S"), ("S_1", 1, "v4", 0.4, "S"), ("T_1", 1, "v4", 0.9, "T"), ("T_1", 1, "v7", 0.1, "T"),
        ("S_2", 2, "v7", 0.6, "S"), ("S_2", 1, "v9", 1.0, "S")], "locus_id string, cs int, variant_id string, prob double, study_id string")
    sets = signals_of_sets(members)
    assert {tuple(r) for r in sets.collect()} == {("S_1", 1, "v3"), ("T_1", 1, "v3"), ("S_2", 2, "v3"), ("S_2", 1, "v9")}
    assert {tuple(map(str, r)) for r in signal_catalogue(members, sets).collect()} == {
        ("v3", "['S', 'T']", "3", "3", "3", "v4", "0.9"), ("v9", "['S']", "1", "1", "1", "v9", "1.0")}


EFFECTS = "trait string, study_id string, n_samples long, chrom string, pos long, ref string, alt string, beta double, se double"


def test_meta_analysis_equals_plain_sums_and_ignores_the_allele_order(spark):
    dice = random.Random(2)
    rows = [("t", f"s{k}", 10 + k, "1", pos, "A", "C", dice.gauss(0, 1), dice.uniform(0.1, 1)) for k in range(4) for pos in (5, 9) if k or pos == 9]
    turned = [(*r[:5], "C", "A", -r[7], r[8]) if r[1] in ("s2", "s3") else r for r in rows]
    # Study s1 also reports a variant the other way round; its row in text order counts.
    both = [*turned, ("t", "s1", 11, "1", 5, "C", "A", 40.0, 0.1), ("t", "s9", 1, "1", 5, "A", "C", None, 0.1)]
    odd = [("t", "s8", 1, "1", 5, "A", "C", 1.0, 0.0), ("t", "s8", 1, "1", 5, "A", "C", math.inf, 1.0)]
    for given in (rows, both + odd):
        got = {r.pos: r for r in meta.combine_studies(spark.createDataFrame(given, EFFECTS)).collect()}
        assert set(got) == {5, 9}
        for pos, r in got.items():
            of = [(x[7], 1 / x[8] ** 2, x[2]) for x in rows if x[4] == pos]
            total = sum(w for _, w, _ in of)
            beta = sum(b * w for b, w, _ in of) / total
            assert (r.variant_id, r.n_studies, r.n_samples) == (f"1_{pos}_A_C", len(of), sum(n for *_, n in of))
            assert [r.beta, r.se, r.q] == pytest.approx([beta, total ** -0.5, sum(w * (b - beta) ** 2 for b, w, _ in of)])
            assert r.nlog10p == pytest.approx(-math.log10(math.erfc(abs(r.z) / math.sqrt(2))))
    assert meta.combine_studies(spark.createDataFrame(rows[:1], EFFECTS)).first().q == 0


def _panel(seed, variants, people):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 3, size=(1, people))
    calls = np.where(rng.random((variants, people)) < 0.5, base, rng.integers(0, 3, size=(variants, people))).astype(np.uint8)
    calls[rng.random(calls.shape) < 0.1] = 3
    calls[-1] = 1  # no variance
    return calls


def _panel_rows(spark, calls):
    rows = [(f"v{k:02}", "1", 100 + k, 0.3, [None if c == 3 else int(c) for c in of]) for k, of in enumerate(calls)]
    return spark.createDataFrame(rows, "variant_id string, chrom string, pos long, maf double, dosages array<tinyint>")


@pytest.mark.parametrize("people", [1, 13, 64])
def test_packed_calls_unpack_in_any_slices(monkeypatch, people):
    monkeypatch.setattr(genotypes, "SLICE", 3)
    calls = _panel(people, 5, people)
    parts = list(genotypes.unpack_slices(genotypes.pack_calls(calls)))
    dosage, called = (np.hstack(p)[:, :people] for p in zip(*parts))
    assert np.array_equal(dosage, np.where(calls == 3, 0, calls)) and np.array_equal(called, calls != 3)
    assert not np.hstack([c for _, c in parts])[:, people:].any()
    with pytest.raises(ValueError):
        genotypes.pack_calls(calls + 4)


def _filled(calls):
    x = np.where(calls == 3, np.nan, calls.astype(float))
    x = np.where(np.isnan(x), np.nanmean(x, axis=1, keepdims=True), x)
    return x - x.mean(axis=1, keepdims=True)


def test_imputation_equals_the_formula(spark):
    calls = _panel(3, 12, 50)
    known = {k: z for k, z in zip(range(0, 12, 3), (5.0, -2.0, 0.5, 7.0))}
    loci = spark.createDataFrame([("S_a", "1", 100, 111), ("S_b", "1", 100, 111)], "locus_id string, chrom string, start long, end long")
    reported = spark.createDataFrame([("S_a", f"v{k:02}", z) for k, z in known.items()] + [("S_a", "v01", None)],
                                     "locus_id string, variant_id string, z double")
    got = {r.variant_id: r for r in imputation.impute_missing(loci, reported, _panel_rows(spark, calls)).collect()}
    x = _filled(calls)
    norm = np.sqrt((x * x).sum(axis=1))
    r = x @ x.T / np.where(norm > 0, norm, 1)[:, None] / np.where(norm > 0, norm, 1)
    ids = list(known)
    inverse = np.linalg.inv(r[np.ix_(ids, ids)] + 0.1 * np.eye(4))
    assert set(got) == {f"v{k:02}" for k in range(12) if k not in known}
    for k in set(range(12)) - set(ids):
        row, c = got[f"v{k:02}"], r[ids, k]
        assert row.n_known == 4 and row.locus_id == "S_a" and row.r2 == pytest.approx(c @ inverse @ c, abs=1e-9)
        if k == 11:
            assert row.z_imputed is None
        else:
            assert row.z_imputed == pytest.approx(c @ inverse @ np.array(list(known.values())) / math.sqrt(row.r2))


def test_scores_equal_the_formula_and_add_up_to_nothing(spark, monkeypatch):
    monkeypatch.setattr(scores, "BLOCK", 3)
    calls = _panel(4, 10, 21)
    loci = spark.createDataFrame([("S_a", "S", 100), ("S_b", "S", 108), ("T_a", "T", 100)], "locus_id string, study_id string, pos long")
    effects = spark.createDataFrame(
        [("S_a", f"v{k:02}", 100 + k, 1.0 + k) for k in range(10)] + [("S_b", f"v{k:02}", 100 + k, -2.0 - k) for k in range(10)]
        + [("T_a", "v02", 102, 3.0), ("T_a", "v03", 103, None)], "locus_id string, variant_id string, pos long, post_mean double")
    weights = scores.nearest_weights(effects, loci)
    people = spark.createDataFrame([(k, f"p{k}") for k in range(21)], "sample_idx int, iid string")
    got = scores.score_people(weights, _panel_rows(spark, calls), people).collect()
    assert len(got) == 42
    x = np.where(calls == 3, np.nan, calls.astype(float))
    std = np.nanstd(x, axis=1, keepdims=True)
    unit = np.nan_to_num((x - np.nanmean(x, axis=1, keepdims=True)) / np.where(std > 0, std, 1))
    of = {"S": np.array([1.0 + k if k <= 4 else -2.0 - k for k in range(10)]), "T": np.array([0, 0, 3.0] + [0] * 7)}
    for r in got:
        assert r.score == pytest.approx(of[r.study_id] @ unit[:, r.sample_idx], abs=1e-6)
        assert r.n_missing == np.sum((calls[:, r.sample_idx] == 3) & (of[r.study_id] != 0)) and r.iid == f"p{r.sample_idx}"
    assert abs(sum(r.score for r in got)) < 1e-4


@pytest.mark.parametrize("tile_size", [1, 4, 100])
def test_nearby_pairs_do_not_depend_on_the_tiles(spark, tile_size):
    dice = random.Random(tile_size)
    calls = _panel(5, 30, 40)
    at = {f"v{k:02}": dice.choice([0, 99_999, 100_000, 2000, 2999, 3000, 103_500]) for k in range(30)}
    rows = _panel_rows(spark, calls).drop("pos").join(spark.createDataFrame(list(at.items()), "variant_id string, pos long"), "variant_id")
    tiles = ld_ops.position_tiles(rows, tile_size).groupBy("tile").count().collect()
    assert all(t["count"] <= tile_size for t in tiles) and len(tiles) == -(-30 // tile_size)
    got = ld_ops.pairwise_ld(rows, kb=1, min_r2=0.0, tile_size=tile_size).collect()
    assert {(r.id_a, r.id_b) for r in got} == {
        (f"v{a:02}", f"v{b:02}") for a in range(29) for b in range(a + 1, 29) if abs(at[f"v{a:02}"] - at[f"v{b:02}"]) <= 1000}
    packed = genotypes.pack_calls(calls)
    want = genotypes.pearson_block(packed, packed) ** 2
    assert all(r.R2 == want[int(r.id_a[1:]), int(r.id_b[1:])] for r in got)


def test_pairs_with_a_lead_name_the_other_variant(spark):
    pairs = spark.createDataFrame([("a", "b", 0.5), ("b", "c", 0.2), ("c", "d", 0.9)], "id_a string, id_b string, R2 double")
    loci = spark.createDataFrame([("L", "b")], "locus_id string, lead_id string")
    assert {tuple(r) for r in ld_ops.filter_lead_pairs(pairs, loci).collect()} == {("L", "a", 0.5), ("L", "c", 0.2)}
