"""F probabilities against simulation-free identities and summed densities."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelkit.functions.stats import f_upper_p, t_two_sided_p


@pytest.mark.parametrize("t", [0.0, 0.3, 1.7, 6.0, 40.0])
@pytest.mark.parametrize("df", [1, 2, 30, 5000])
def test_one_numerator_degree_is_a_squared_t(t, df):
    assert math.isclose(f_upper_p(t * t, 1, df), t_two_sided_p(t, df), rel_tol=1e-9, abs_tol=1e-300)


@pytest.mark.parametrize("f,df2", [(0.0, 7), (0.2, 7), (1.0, 40), (3.5, 40), (9.0, 2), (12.0, 3000)])
def test_two_numerator_degrees_have_a_closed_form(f, df2):
    assert math.isclose(f_upper_p(f, 2, df2), (1 + 2 * f / df2) ** (-df2 / 2), rel_tol=1e-9)


def test_four_numerator_degrees_match_a_summed_density():
    d1, d2, f = 4, 60, 2.2
    x = np.linspace(0, f, 400_001)
    log = (math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2) + d1 / 2 * math.log(d1 / d2)
           + (d1 / 2 - 1) * np.log(np.maximum(x, 1e-300)) - (d1 + d2) / 2 * np.log1p(d1 * x / d2))
    assert abs(f_upper_p(f, d1, d2) - (1 - np.trapezoid(np.exp(log), x))) < 1e-8
