"""Box statistics and the Welch test against direct formulas."""

from __future__ import annotations

import math

import numpy as np

from panelkit.functions.stats import t_cdf


def _quantile(sorted_vals, p):
    h = (len(sorted_vals) - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, len(sorted_vals) - 1)
    return sorted_vals[lo] + (h - lo) * (sorted_vals[hi] - sorted_vals[lo])


def _arms():
    rng = np.random.default_rng(9)
    rows = [(1, float(v)) for v in rng.normal(60, 8, 80)] + [(0, float(v)) for v in rng.normal(55, 12, 120)]
    rows += [(1, 200.0), (0, -50.0), (1, None), (None, 40.0), (None, 41.0)]
    return rows


def test_t_distribution_tail():
    # Two-sided 5% critical value of t with 10 degrees of freedom is 2.228139.
    assert abs(2 * (1 - t_cdf(2.228139, 10)) - 0.05) < 1e-6
