"""Tail probabilities against closed forms and known quantiles."""

from __future__ import annotations

import math

import pytest

from mailsift.functions.distributions import betainc, chi2_sf, gammaincc, norm_sf, t_two_sided


@pytest.mark.parametrize("x", [0.01, 0.3, 0.5, 0.9, 0.999])
def test_incomplete_beta_of_whole_numbers_is_a_binomial_tail(x):
    a, b = 4, 7
    tail = sum(math.comb(a + b - 1, j) * x**j * (1 - x) ** (a + b - 1 - j) for j in range(a, a + b))
    assert betainc(a, b, x) == pytest.approx(tail, rel=1e-11)


@pytest.mark.parametrize("x", [0.1, 2.0, 4.9, 5.1, 30.0])
def test_incomplete_gamma_of_whole_numbers_is_a_poisson_sum(x):
    assert gammaincc(5, x) == pytest.approx(math.exp(-x) * sum(x**k / math.factorial(k) for k in range(5)), rel=1e-11)


def test_known_tails():
    assert t_two_sided(1.0, 1) == pytest.approx(0.5)
    assert t_two_sided(2.0, 2) == pytest.approx(1 - 2 / math.sqrt(6))
    assert t_two_sided(1.96, 1e7) == pytest.approx(2 * norm_sf(1.96), rel=1e-5)
    assert chi2_sf(3.0, 2) == pytest.approx(math.exp(-1.5))
    assert chi2_sf(0.0, 1) == 1.0
