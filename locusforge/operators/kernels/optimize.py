"""Small numerical helpers for the per-locus fits (no SciPy dependency).

* :func:`minimize_bounded` is Brent's method for a scalar function on a closed interval
  (golden-section steps with parabolic interpolation; Brent 1973, ch. 5).
* :func:`logsumexp` is the stable log of a sum of exponentials.
"""

from __future__ import annotations

import math

import numpy as np

_GOLDEN = 0.5 * (3.0 - math.sqrt(5.0))
_SQRT_EPS = math.sqrt(2.2e-16)


def logsumexp(x: np.ndarray) -> float:
    m = float(np.max(x))
    if not math.isfinite(m):
        return m
    return m + math.log(float(np.sum(np.exp(x - m))))


def minimize_bounded(f, lo: float, hi: float, xatol: float = 1e-5, maxfun: int = 500):
    """Minimise ``f`` on [lo, hi]; returns (x, f(x), converged)."""
    a, b = float(lo), float(hi)
    v = w = x = a + _GOLDEN * (b - a)
    fv = fw = fx = f(x)
    d = e = 0.0
    nfev = 1
    while True:
        m = 0.5 * (a + b)
        tol1 = _SQRT_EPS * abs(x) + xatol / 3.0
        tol2 = 2.0 * tol1
        if abs(x - m) <= tol2 - 0.5 * (b - a):
            return x, fx, True
        if nfev >= maxfun:
            return x, fx, False
        use_golden = True
        if abs(e) > tol1:
            # Try a parabola through x, w and v.
            r = (x - w) * (fx - fv)
            q = (x - v) * (fx - fw)
            p = (x - v) * q - (x - w) * r
            q = 2.0 * (q - r)
            if q > 0.0:
                p = -p
            q = abs(q)
            e_prev = e
            e = d
            if abs(p) < abs(0.5 * q * e_prev) and q * (a - x) < p < q * (b - x):
                d = p / q
                u = x + d
                if (u - a) < tol2 or (b - u) < tol2:
                    d = tol1 if m >= x else -tol1
                use_golden = False
        if use_golden:
            e = (a - x) if x >= m else (b - x)
            d = _GOLDEN * e
        u = x + (d if abs(d) >= tol1 else (tol1 if d > 0 else -tol1))
        fu = f(u)
        nfev += 1
        if fu <= fx:
            if u >= x:
                a = x
            else:
                b = x
            v, fv, w, fw, x, fx = w, fw, x, fx, u, fu
        else:
            if u < x:
                a = u
            else:
                b = u
            if fu <= fw or w == x:
                v, fv, w, fw = w, fw, u, fu
            elif fu <= fv or v == x or v == w:
                v, fv = u, fu


def minimize_box2(f, x0: tuple[float, float], bounds, tol: float = 1e-10, max_rounds: int = 50):
    """Minimise ``f(x, y)`` over a box by alternating bounded scalar searches.

    Returns ((x, y), value, converged). Coordinate descent is enough for the smooth two-variance
    objective of the fits; each sweep never increases the objective.
    """
    (lx, hx), (ly, hy) = bounds
    x = min(max(x0[0], lx), hx)
    y = min(max(x0[1], ly), hy)
    fx = f(x, y)
    for _ in range(max_rounds):
        x_new, _, _ = minimize_bounded(lambda t: f(t, y), lx, hx, xatol=max(abs(hx - lx) * 1e-9, 1e-14))
        y_new, f_new, _ = minimize_bounded(lambda t: f(x_new, t), ly, hy,
                                           xatol=max(abs(hy - ly) * 1e-9, 1e-16))
        if not math.isfinite(f_new):
            return (x, y), fx, False
        done = abs(fx - f_new) <= tol * (1.0 + abs(fx))
        if f_new <= fx:
            x, y, fx = x_new, y_new, f_new
        if done:
            return (x, y), fx, True
    return (x, y), fx, True
