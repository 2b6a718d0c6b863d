"""Numerical properties of the per-locus kernels on small matrices built here."""

from __future__ import annotations

import math

import numpy as np
from locusforge.operators.kernels import susie_inf as inf
from locusforge.operators.kernels.optimize import minimize_bounded, minimize_box2
from locusforge.operators.genotypes import pack_calls, pearson_block, pearson_rows


def _locus(p=40, people=300, seed=7, causal=(12,), effect=0.25):
    """A block-correlated genotype matrix, its LD and z for a planted causal variant."""
    rng = np.random.default_rng(seed)
    base = rng.binomial(2, 0.3, size=(p // 10, people)).astype(float)
    X = np.repeat(base, 10, axis=0)
    flip = rng.random(X.shape) < 0.15
    X = np.where(flip, rng.binomial(2, 0.3, size=X.shape), X).astype(float)
    Xs = (X - X.mean(1, keepdims=True)) / X.std(1, keepdims=True)
    R = np.corrcoef(X)
    y = effect * Xs[list(causal)].sum(0) + rng.normal(size=people)
    y = (y - y.mean()) / y.std()
    z = Xs @ y / math.sqrt(people)
    return X, R, z, people


def test_brent_finds_interior_and_edge_minima():
    x, fx, ok = minimize_bounded(lambda t: (t - 0.3) ** 2, 0.0, 1.0)
    assert ok and abs(x - 0.3) < 1e-5
    x, _, ok = minimize_bounded(lambda t: t, 0.0, 1.0)
    assert ok and x < 1e-4
    (a, b), _, ok = minimize_box2(lambda s, t: (s - 1) ** 2 + (t - 2) ** 2 + 0.5 * s * t,
                                  (0.5, 0.5), ((0, 3), (0, 3)))
    # Stationary point of the convex quadratic: 2(s-1)+0.5t=0, 2(t-2)+0.5s=0.
    assert ok and abs(a - (1 - 0.25 * b)) < 1e-4 and abs(b - (2 - 0.25 * a)) < 1e-4


def test_pearson_block_matches_numpy_with_missing_calls():
    rng = np.random.default_rng(1)
    X = rng.integers(0, 3, size=(6, 50)).astype(float)
    X[0, :5] = np.nan
    X[3, 10:20] = np.nan
    X[5] = 1.0  # zero variance
    packed = pack_calls(np.where(np.isnan(X), 3, X).astype(np.uint8))
    r = pearson_block(packed, packed)
    for i in range(6):
        for j in range(6):
            m = ~(np.isnan(X[i]) | np.isnan(X[j]))
            a, b = X[i][m], X[j][m]
            if a.std() == 0 or b.std() == 0:
                assert np.isnan(r[i, j])
            else:
                assert abs(r[i, j] - np.corrcoef(a, b)[0, 1]) < 1e-12
    assert np.array_equal(np.nan_to_num(r), np.nan_to_num(r.T))
    rr = pearson_rows(packed[:3], packed[3:])
    assert abs(rr[0] - r[0, 3]) < 1e-12


def test_susie_inf_effect_pips_sum_to_one_and_find_planted_signal():
    X, R, z, n = _locus()
    fit = inf.fit(inf.Spectrum.of(R, n), z, effects=5)
    assert np.allclose(fit.pip.sum(axis=1), 1.0)
    assert int(np.argmax(1 - np.prod(1 - fit.pip, axis=0))) in range(10, 20)
    assert fit.noise > 0 and fit.background >= 0


def _people(n=60, p=8, seed=11):
    """Made-up genotypes and a trait, scaled as z and LD assume: columns and trait of square n."""
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p)) @ (np.eye(p) + 0.4)
    X *= np.sqrt(n) / np.linalg.norm(X, axis=0)
    y = X @ rng.normal(0, 0.2, p) + X[:, 2] * 0.5 + rng.normal(size=n)
    return X, y * np.sqrt(n) / np.linalg.norm(y)


def test_susie_inf_one_effect_equals_marginal_likelihoods_of_the_data():
    X, y = _people()
    n, p = X.shape
    fit = inf.fit(inf.Spectrum.of(X.T @ X / n, n), X.T @ y / np.sqrt(n), effects=1, variances=None,
                  estimate_prior=False, noise=0.7, background=0.03, most_rounds=1)

    def log_density(cov):
        return -0.5 * (np.linalg.slogdet(cov)[1] + y @ np.linalg.solve(cov, y))

    around = 0.03 * X @ X.T + 0.7 * np.eye(n)
    bf = np.array([log_density(around + 0.2 * np.outer(x, x)) - log_density(around) for x in X.T])
    assert np.allclose(fit.log_bf[0], bf, atol=1e-8)
    assert np.allclose(fit.pip[0], np.exp(bf - bf.max()) / np.exp(bf - bf.max()).sum(), atol=1e-10)


def test_susie_inf_variances_without_sparse_effects_match_the_data():
    X, y = _people()
    n, p = X.shape
    ld, z = inf.Spectrum.of(X.T @ X / n, n), X.T @ y / np.sqrt(n)
    null = dict(effects=1, estimate_prior=False, prior_variance=1e-12, most_rounds=3, tolerance=0)
    gram = X.T @ X
    expected = np.linalg.solve([[n, np.trace(gram)], [np.trace(gram), np.trace(gram @ gram)]],
                               [y @ y, np.sum((X.T @ y) ** 2)])
    assert (expected > 0).all()
    fit = inf.fit(ld, z, variances="moments", **null)
    assert np.allclose([fit.noise, fit.background], expected, rtol=1e-6)

    def loss(noise, background):
        cov = background * X @ X.T + noise * np.eye(n)
        return 0.5 * (np.linalg.slogdet(cov)[1] + y @ np.linalg.solve(cov, y))

    fit = inf.fit(ld, z, variances="likelihood", **null)
    best = min(loss(a, b) for a in np.linspace(0.2, 1.2, 51) for b in np.linspace(1e-12, 1.2 / p, 51))
    assert loss(fit.noise, fit.background) <= best + 1e-3
