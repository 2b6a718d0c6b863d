"""SuSiE-inf: sparse effects on an infinitesimal background (Cui et al. 2024), from z and LD.

The model is y = X(beta + alpha) + noise, where beta is a sum of single effects and every entry of
alpha is normal with variance tau^2. In the eigenbasis of X'X the background and the noise are
independent, so everything a fit needs is kept there: the strength d of each direction, the
data's coordinates q = V'X'y, and the coordinates of every single effect. One decomposition
serves any number of z vectors of the same locus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from locusforge.operators.kernels.optimize import logsumexp, minimize_bounded, minimize_box2


@dataclass
class Spectrum:
    """Eigenvectors of a locus's LD (columns) and the strengths d = n * eigenvalue."""

    vectors: np.ndarray
    strengths: np.ndarray
    n: float

    @classmethod
    def of(cls, ld: np.ndarray, n: float) -> Spectrum:
        values, vectors = np.linalg.eigh((ld + ld.T) / 2)
        return cls(vectors, n * np.maximum(values, 0.0), n)


@dataclass
class Fit:
    """Posterior of one z vector. Arrays have one row per effect and one column per variant."""

    pip: np.ndarray
    mean: np.ndarray           # of an effect at a variant, given that it sits there
    precision: np.ndarray
    log_bf: np.ndarray
    prior_variance: np.ndarray
    noise: float               # sigma^2
    background: float          # tau^2
    background_mean: np.ndarray
    rounds: int
    converged: bool


class Posterior:
    """The state of one fit while it runs."""

    def __init__(self, ld: Spectrum, z: np.ndarray, effects: int, prior_variance: float, mean_square: float):
        p = len(z)
        self.ld, self.squares = ld, ld.vectors ** 2
        self.data = np.sqrt(ld.n) * (ld.vectors.T @ z)
        self.total = ld.n * mean_square
        self.pip = np.full((effects, p), 1.0 / p)
        self.mean, self.log_bf = np.zeros((effects, p)), np.zeros((effects, p))
        self.precision = np.ones((effects, p))
        self.prior_variance = np.full(effects, prior_variance)
        self.parts = np.zeros((effects, p))  # each effect's posterior mean in the eigenbasis

    def set_variances(self, noise: float, background: float) -> None:
        self.noise, self.background = noise, background
        self.spread = background * self.ld.strengths + noise
        self.information = self.squares @ (self.ld.strengths / self.spread)

    def score(self, without: int | None = None) -> np.ndarray:
        """Each variant's covariance with what the effects (but one) leave unexplained."""
        fitted = self.parts.sum(0) - (0 if without is None else self.parts[without])
        return self.ld.vectors @ ((self.data - self.ld.strengths * fitted) / self.spread)

    def update_effect(self, k: int, estimate_prior: bool) -> None:
        score, info = self.score(without=k), self.information
        evidence = lambda s: 0.5 * (s * score ** 2 / (1 + s * info) - np.log1p(s * info))
        if estimate_prior:
            best, _, found = minimize_bounded(lambda s: -logsumexp(evidence(s)), 0.0, 1.0)
            if found:
                self.prior_variance[k] = best
        self.precision[k] = info + 1 / self.prior_variance[k]
        self.mean[k] = score / self.precision[k]
        self.log_bf[k] = evidence(self.prior_variance[k])
        self.pip[k] = np.exp(self.log_bf[k] - logsumexp(self.log_bf[k]))
        self.parts[k] = self.ld.vectors.T @ (self.pip[k] * self.mean[k])

    def sparse_moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Posterior mean of the sparse part in each direction, and its variance there."""
        second = (self.pip * (self.mean ** 2 + 1 / self.precision)).sum(0)
        return self.parts.sum(0), self.squares.T @ second - (self.parts ** 2).sum(0)

    def variances_by_moments(self) -> tuple[float, float]:
        """Match the residual's expected square, before and after projection on X, to the model's:
        |r|^2 = n sigma^2 + tr(D) tau^2 and |X'r|^2 = tr(D) sigma^2 + tr(D^2) tau^2."""
        d = self.ld.strengths
        mean, variance = self.sparse_moments()
        plain = self.total - 2 * mean @ self.data + d @ (mean ** 2 + variance)
        projected = np.sum((self.data - d * mean) ** 2) + d ** 2 @ variance
        first, second = d.sum(), d @ d
        determinant = self.ld.n * second - first ** 2
        if determinant != 0:
            noise = (plain * second - projected * first) / determinant
            background = (self.ld.n * projected - first * plain) / determinant
            if noise > 0 and background > 0:
                return float(noise), float(background)
        return float(plain / self.ld.n), 0.0

    def variances_by_likelihood(self) -> tuple[float, float]:
        """Maximise the expected log likelihood over bounded variances; a failed search keeps the
        present ones."""
        d, p, n = self.ld.strengths, len(self.ld.strengths), self.ld.n
        mean, variance = self.sparse_moments()
        linear, square = mean * self.data, d * (mean ** 2 + variance)

        def loss(noise: float, background: float) -> float:
            spread = background * d + noise
            if noise <= 0 or spread.min() <= 0:
                return np.inf
            unexplained = (self.total - background * np.sum(self.data ** 2 / spread)) / noise
            return float(0.5 * ((n - p) * np.log(noise) + np.log(spread).sum() + unexplained
                                + np.sum((square - 2 * linear) / spread)))

        scale = self.total / n
        best, _, found = minimize_box2(loss, (self.noise, self.background),
                                       ((0.2 * scale, 1.2 * scale), (1e-12, 1.2 * scale / p)))
        return (float(best[0]), float(best[1])) if found else (self.noise, self.background)


def fit(ld: Spectrum, z: np.ndarray, effects: int = 10, variances: str | None = "moments",
        estimate_prior: bool = True, prior_variance: float = 0.2, noise: float = 1.0,
        background: float = 0.0, mean_square: float = 1.0, most_rounds: int = 100,
        tolerance: float = 1e-3) -> Fit:
    """Fit one z vector. ``variances`` is "moments", "likelihood", or None to keep them fixed. The
    fit has converged when no inclusion probability moves by ``tolerance`` in a round."""
    choose = {"moments": Posterior.variances_by_moments, "likelihood": Posterior.variances_by_likelihood,
              None: None}[variances]
    state = Posterior(ld, np.asarray(z, float), effects, prior_variance, mean_square)
    state.set_variances(noise, background)
    rounds, converged = 0, False
    while rounds < most_rounds and not converged:
        before = state.pip.copy()
        for k in range(effects):
            state.update_effect(k, estimate_prior)
        if choose:
            state.set_variances(*choose(state))
        rounds += 1
        converged = bool(np.abs(state.pip - before).max() < tolerance)
    return Fit(state.pip, state.mean, state.precision, state.log_bf, state.prior_variance, state.noise,
               state.background, state.background * state.score(), rounds, converged)
