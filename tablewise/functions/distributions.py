"""Scalar distribution functions computed on the driver (no SciPy needed)."""

from __future__ import annotations

import math

import numpy as np

NODES, WEIGHTS = np.polynomial.legendre.leggauss(100)


def _gamma_ratio(a: float) -> float:
    """gamma(a + 1/2) / gamma(a); for large a by its series, which loses no digits."""
    if a < 100.0:
        return math.exp(math.lgamma(a + 0.5) - math.lgamma(a))
    return math.sqrt(a) * (1.0 - 1.0 / (8.0 * a) + 1.0 / (128.0 * a**2) + 5.0 / (1024.0 * a**3))


def student_t_cdf(t: float, df: float) -> float:
    """Chance of a value up to t, for df of 1 or more.

    With t = sqrt(df) tan(u) the density is a power of cos(u), a smooth
    function that is integrated at Gauss-Legendre points.
    """
    angle = math.atan(abs(t) / math.sqrt(df))
    area = angle / 2.0 * float(WEIGHTS @ np.cos(angle * (NODES + 1.0) / 2.0) ** (df - 1.0))
    side = _gamma_ratio(df / 2.0) / math.sqrt(math.pi) * area
    return 0.5 + side if t >= 0 else 0.5 - side


def student_t_quantile(p: float, df: float) -> float:
    """Inverse of the Student t distribution function, by bisection."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie strictly between 0 and 1")
    if p < 0.5:
        return -student_t_quantile(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while student_t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def chi_square_tail(x: float, df: int) -> float:
    """Chance that a chi-square variable with a whole number of degrees of freedom is at least x.

    Two more degrees add one term to the tail, which starts from nothing for an
    even number and from that of a squared normal variable for an odd one.
    """
    if x <= 0:
        return 1.0
    half = x / 2.0
    terms = (math.exp(a * math.log(half) - half - math.lgamma(a + 1.0)) for a in np.arange(df % 2 / 2.0, df / 2.0))
    return math.fsum(terms) + (math.erfc(math.sqrt(half)) if df % 2 else 0.0)
