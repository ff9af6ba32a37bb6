"""ROC, regression fits and the seeded split against direct computations."""

from __future__ import annotations

import math

import numpy as np

from panelkit.operators.models import logistic_irls, ols
from panelkit.operators.roc import roc_auc, roc_curve
from panelkit.operators.split import exact_split
from tests.helpers import rows_of


def _brute_roc(pairs):
    kept = [(y, s) for y, s in pairs if y is not None and s is not None]
    pos = sum(1 for y, _ in kept if y == 1)
    neg = len(kept) - pos
    scores = sorted({s for _, s in kept})
    cuts = [-math.inf] + [(a + b) / 2 for a, b in zip(scores, scores[1:])] + [math.inf]
    curve = []
    for h in cuts:
        tp = sum(1 for y, s in kept if y == 1 and s > h)
        fp = sum(1 for y, s in kept if y != 1 and s > h)
        curve.append((h, fp / neg, tp / pos))
    wins = sum((sp > sn) + 0.5 * (sp == sn) for yp, sp in kept if yp == 1
               for yn, sn in kept if yn != 1)
    return sorted(curve), wins / (pos * neg), len(kept), pos, neg


def test_roc_matches_brute_force_with_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    pairs = [(int(rng.integers(0, 2)), float(round(rng.random(), 1))) for _ in range(200)]
    pairs += [(None, 0.5), (1, None)]
    df = spark.createDataFrame(pairs, "y int, s double")
    curve, auc, n, pos, neg = _brute_roc(pairs)
    got = sorted(rows_of(roc_curve(df, "y", "s")))
    assert len(got) == len(curve)
    for (h1, f1, t1), (h2, f2, t2) in zip(got, curve):
        assert h1 == h2 or abs(h1 - h2) < 1e-12
        assert abs(f1 - f2) < 1e-12 and abs(t1 - t2) < 1e-12
    (a, n_obs, n_pos, n_neg), = rows_of(roc_auc(df, "y", "s"))
    assert abs(a - auc) < 1e-12 and (n_obs, n_pos, n_neg) == (n, pos, neg)
    # The area equals the trapezoid area under the curve.
    pts = sorted((f, t) for _, f, t in got)
    trap = sum((f2 - f1) * (t1 + t2) / 2 for (f1, t1), (f2, t2) in zip(pts, pts[1:]))
    assert abs(trap - a) < 1e-12


def test_auc_is_null_when_a_class_is_empty(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "y int, s double")
    assert rows_of(roc_auc(df, "y", "s")) == [(None, 2, 2, 0)]


def _data(n=400, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    eta = 0.3 + x @ np.array([1.0, -0.5, 0.25])
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(int(y[i]), *map(float, x[i]), float(2 * x[i, 0])) for i in range(n)]
    rows.append((1, None, 0.0, 0.0, 0.0))
    return rows, x, y


def test_ols_matches_lstsq_and_drops_collinear(spark):
    rows, x, y = _data()
    df = spark.createDataFrame(rows, "y int, a double, b double, c double, d double")
    fit = ols(df, "y", ["a", "b", "c", "d"])
    # d is twice a, so it is dropped and not reported.
    assert fit.terms == ["(Intercept)", "a", "b", "c"] and fit.n_obs == len(y)
    z = np.column_stack([np.ones(len(y)), x])
    np.testing.assert_allclose(fit.coef, np.linalg.lstsq(z, y, rcond=None)[0], rtol=1e-9)


def test_logit_gradient_vanishes_at_the_fit(spark):
    rows, x, y = _data()
    df = spark.createDataFrame(rows, "y int, a double, b double, c double, d double")
    fit = logistic_irls(df, "y", ["a", "b", "c"])
    z = np.column_stack([np.ones(len(y)), x])
    mu = 1 / (1 + np.exp(-(z @ fit.coef)))
    assert np.max(np.abs(z.T @ (y - mu))) < 1e-6
    scored = rows_of(df.select(fit.probability().alias("p")))
    assert sum(1 for (p,) in scored if p is None) == 1


def test_logit_reports_separation(spark):
    rows = [(int(v > 0), float(v)) for v in np.linspace(-2, 2, 40)]
    fit = logistic_irls(spark.createDataFrame(rows, "y int, a double"), "y", ["a"])
    assert fit.coef is None and fit.status.startswith("separated")


def test_exact_split_size_and_stability(spark):
    rows = [(c, t) for c in range(37) for t in range(2003, 2011)]
    df = spark.createDataFrame(rows, "city_code long, year int")
    first = dict(((c, t), s) for c, t, s in rows_of(exact_split(df, ["city_code", "year"], 6511, 0.7)))
    assert sum(1 for s in first.values() if s == "train") == math.floor(0.7 * len(rows))
    again = exact_split(df.repartition(5), ["city_code", "year"], 6511, 0.7)
    assert dict(((c, t), s) for c, t, s in rows_of(again)) == first
