"""Absorbed fixed-effects fits against dense dummy-variable least squares."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.operators.fixed_effects import feols


def _panel(seed: int = 3):
    # Made-up unbalanced panel: 40 units, years 1..8, some years missing, a few nulls;
    # ``prov`` is a third effect that varies within units.
    rng = np.random.default_rng(seed)
    rows = []
    for unit in range(40):
        alpha = rng.normal()
        years = [t for t in range(1, 9) if rng.random() > 0.15]
        for t in years:
            x1 = rng.normal() + 0.3 * alpha
            x2 = float(rng.integers(0, 2))
            y = 0.5 * x1 - 0.25 * x2 + alpha + 0.1 * t + rng.normal()
            rows.append((unit, t, int(rng.integers(0, 4)), y + 0.2 * (t % 3), x1, x2))
    rows.append((99, 1, 0, None, 1.0, 0.0))
    rows.append((98, 2, 1, 1.0, None, 1.0))
    return rows


def _dense(rows, regs, effects, cluster_col):
    data = [r for r in rows if all(v is not None for v in r)]
    cols = {"unit": 0, "year": 1, "prov": 2, "y": 3, "x1": 4, "x2": 5}
    y = np.array([r[3] for r in data])
    blocks = [np.array([[r[cols[c]] for c in regs] for r in data])]
    blocks.append(np.ones((len(data), 1)))
    k_fe = 0
    for e in effects:
        levels = sorted({r[cols[e]] for r in data})
        d = np.array([[1.0 if r[cols[e]] == lv else 0.0 for lv in levels[1:]] for r in data])
        blocks.append(d)
        if e != cluster_col:
            k_fe += len(levels) - 1
    z = np.hstack(blocks)
    bread = np.linalg.inv(z.T @ z)
    beta = bread @ z.T @ y
    resid = y - z @ beta
    g_ids = np.array([r[cols[cluster_col]] for r in data])
    meat = np.zeros((z.shape[1], z.shape[1]))
    for g in np.unique(g_ids):
        s = z[g_ids == g].T @ resid[g_ids == g]
        meat += np.outer(s, s)
    n, g_count = len(data), len(np.unique(g_ids))
    k = len(regs) + 1 + k_fe
    vcov = bread @ meat @ bread * g_count / (g_count - 1) * (n - 1) / (n - k)
    p = len(regs)
    return beta[:p], vcov[:p, :p], n


@pytest.mark.parametrize("effects", [["unit", "year"], ["unit"], ["unit", "year", "prov"]])
def test_feols_matches_dummy_regression(spark, effects):
    rows = _panel()
    df = spark.createDataFrame(rows, "unit long, year int, prov int, y double, x1 double, x2 double")
    fit = feols(df, "y", ["x1", "x2"], [(e,) for e in effects], "unit")
    beta, vcov, n = _dense(rows, ["x1", "x2"], effects, "unit")
    assert fit.n_obs == n
    assert fit.terms == ["x1", "x2"]
    np.testing.assert_allclose(fit.coef, beta, rtol=1e-8, atol=1e-10)
    np.testing.assert_allclose(fit.vcov, vcov, rtol=1e-6, atol=1e-12)


def test_regressor_constant_within_units_is_dropped(spark):
    rows = [(u, t, u % 5, float(u + t), float(u % 3), float(t % 2)) for u in range(12) for t in range(1, 6)]
    df = spark.createDataFrame(rows, "unit long, year int, prov int, y double, x1 double, x2 double")
    fit = feols(df, "y", ["x1", "x2"], [("unit",), ("year",)], "unit")
    # x1 is fixed within each unit and x2 within each year: both are absorbed.
    assert fit.terms == []
    assert fit.dropped == ["x1", "x2"]
    assert fit.n_obs == 60 and fit.n_clusters == 12


def test_effects_with_many_levels_match_dummy_regression(spark):
    # Made-up workers who change firms: both effects have many levels and few rows each.
    rng = np.random.default_rng(8)
    rows = [(w, int(rng.integers(0, 60)), 0, float(rng.normal() + w % 7), float(rng.normal()), float(rng.normal()))
            for w in range(150) for _ in range(4)]
    df = spark.createDataFrame(rows, "unit long, year int, prov int, y double, x1 double, x2 double")
    fit = feols(df, "y", ["x1", "x2"], [("unit",), ("year",)], "unit")
    beta, vcov, _ = _dense(rows, ["x1", "x2"], ["unit", "year"], "unit")
    np.testing.assert_allclose(fit.coef, beta, rtol=1e-8, atol=1e-10)
    np.testing.assert_allclose(fit.vcov, vcov, rtol=1e-6, atol=1e-12)
