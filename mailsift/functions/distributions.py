"""Tail probabilities of the t, chi-square, normal and Kolmogorov distributions.

Spark computes the test statistics; these small functions turn one statistic
per feature into a p-value on the driver (no SciPy is required). The
incomplete beta and gamma functions are continued fractions, evaluated from
the innermost term outwards.
"""

from __future__ import annotations

import math


def _settled(fraction) -> float:
    """Value of a continued fraction of rising depth, once doubling the depth no longer changes it."""
    depth, last = 32, fraction(16)
    while depth <= 1 << 20:
        value = fraction(depth)
        if math.isclose(value, last, rel_tol=1e-14):
            break
        depth, last = 2 * depth, value
    return value


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if not 0.0 < x < 1.0:
        return float(x >= 1.0)
    if x * (a + b + 2.0) > a + 1.0:  # the fraction converges fast on the other side
        return 1.0 - betainc(b, a, 1.0 - x)

    def fraction(depth: int) -> float:
        tail = 1.0
        for m in range(depth, -1, -1):
            even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
            odd = (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            tail = 1.0 - odd / (1.0 + even / tail)
        return 1.0 / tail

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * _settled(fraction) / a


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return None
    return min(1.0, betainc(df / 2.0, 0.5, df / (df + t * t)))


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1.0:
        total, term, k = 0.0, 1.0 / a, 0
        while term > 1e-17 * total:
            total, k = total + term, k + 1
            term *= x / (a + k)
        return max(0.0, 1.0 - scale * total)

    def fraction(depth: int) -> float:
        tail = x
        for k in range(depth, 0, -1):
            tail = x + (k - a) / (1.0 + k / tail)
        return 1.0 / tail

    return scale * _settled(fraction)


def chi2_sf(x: float, dof: int) -> float:
    if x is None or dof is None or dof <= 0:
        return None
    return gammaincc(dof / 2.0, x / 2.0)


def norm_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def kolmogorov_sf(x: float) -> float:
    """P(K > x) of the limiting Kolmogorov distribution."""
    if x <= 0:
        return 1.0
    s = 0.0
    for k in range(1, 101):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * x * x)
        s += term
        if abs(term) < 1e-16:
            break
    return max(0.0, min(1.0, s))
