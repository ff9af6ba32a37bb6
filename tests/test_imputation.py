"""Filled copies against a plain version that treats one column after the other, and the pooled fit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelkit.functions.randomness import normal_draws
from panelkit.operators import imputation
from panelkit.operators.imputation import Draw, _apply, _regression, fill_missing
from panelkit.operators.models import logistic_irls, pooled_logit

COLUMNS = ["y", "a", "b", "c", "d", "e", "f"]


def _table(spark, share: float, n: int = 240):
    """Made-up correlated columns with values missing at random; ``y`` is a complete label."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((n, 6)) @ (np.eye(6) + 0.4) + 10
    y = (x[:, 0] - x[:, 1] + rng.logistic(size=n) > 0).astype(float)
    x[rng.random(x.shape) < share] = np.nan
    rows = [(k, float(y[k]), *(None if np.isnan(v) else float(v) for v in x[k]), None) for k in range(n)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in COLUMNS) + ", empty double")


def _values(filled):
    """All copies' values, ``(copies, rows, columns)``, rows in the order of their seeds."""
    rows = sorted(filled.rows.collect(), key=lambda r: np.uint64(r["seed"] % 2**64))
    out = np.repeat(np.array([r["known"] for r in rows])[None], filled.copies, axis=0)
    for k, r in enumerate(rows):
        out[:, k, np.isnan(r["known"])] = np.array(r["filled"]).reshape(-1, filled.copies).T
    return np.array([r["seed"] for r in rows]).view(np.uint64), out


def test_blocks_of_columns_equal_one_column_at_a_time(spark):
    copies, rounds, seed = 3, 2, 11
    filled = fill_missing(_table(spark, 0.3), [*COLUMNS, "empty"], ["id"], copies, rounds, seed)
    assert filled.columns == COLUMNS
    seeds, got = _values(filled)
    filled.release()

    start = fill_missing(_table(spark, 0.3), COLUMNS, ["id"], copies, 0, seed)
    missing = np.isnan(np.array([r["known"] for r in sorted(start.rows.collect(), key=lambda r: np.uint64(r["seed"] % 2**64))]))
    _, values = _values(start)
    start.release()
    present = np.where(missing, np.nan, values[0])
    centre, scale = np.nanmean(present, axis=0), np.nanstd(present, axis=0)
    values, rng, step = (values - centre) / scale, np.random.default_rng(seed), 6
    for _ in range(rounds):
        for column in range(1, 7):
            full = np.concatenate([np.ones((copies, len(seeds), 1)), values], axis=2)[:, ~missing[:, column]]
            drawn = [_regression(v.T @ v, 1 + column, rng) for v in full]
            _apply([Draw(column, step, np.stack([d[0] for d in drawn]), np.array([d[1] for d in drawn]))], seeds, missing, values)
            step += 1
    np.testing.assert_allclose(got, values * scale + centre, rtol=1e-6)


def test_random_numbers_are_normal_and_differ_between_copies():
    draws = normal_draws(np.arange(20_000, dtype=np.uint64), 7, 2)
    assert np.all(np.abs(draws.mean(axis=1)) < 0.03) and np.all(np.abs(draws.std(axis=1) - 1) < 0.03)
    assert abs(np.corrcoef(draws)[0, 1]) < 0.03


def test_pooled_fit_equals_the_plain_fit_without_missing_values(spark):
    table = _table(spark, 0.0)
    filled = fill_missing(table, COLUMNS, ["id"], copies=4)
    fit = pooled_logit(filled, "y")
    plain = logistic_irls(table, "y", COLUMNS[1:])
    assert fit.terms == plain.terms and np.allclose(fit.estimates, plain.coef, rtol=1e-6)
    assert np.allclose(fit.between, 0) and np.allclose(fit.std_error**2, fit.within)
    filled.release()


def test_missing_values_widen_the_errors_and_spare_rows(spark):
    table = _table(spark, 0.15)
    filled = fill_missing(table, COLUMNS, ["id"], copies=10, rounds=5)
    fit, whole = pooled_logit(filled, "y"), logistic_irls(_table(spark, 0.0), "y", COLUMNS[1:])
    filled.release()
    assert filled.n_rows == 240 and np.all(fit.between > 0)
    assert np.all(np.abs(fit.estimates - whole.coef) < 2.5 * fit.std_error)


def test_separable_classes_have_no_estimates(spark):
    rows = [(k, float(k > 20), float(k)) for k in range(40)]
    filled = fill_missing(spark.createDataFrame(rows, "id long, y double, a double"), ["y", "a"], ["id"], copies=2)
    fit = pooled_logit(filled, "y")
    filled.release()
    assert fit.terms == ["(Intercept)", "a"] and fit.estimates is None


def test_random_numbers_are_drawn_for_missing_values_only(monkeypatch):
    known = np.arange(300, dtype=float).reshape(100, 3)
    known[:7, 0] = known[5:9, 2] = np.nan
    lists = [pa.array(list(known)), pa.array([[1.0] * (2 * k) for k in np.isnan(known).sum(axis=1)], pa.list_(pa.float64()))]
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(100)), *lists], names=["seed", "known", "filled"])
    drawn, draws = [], imputation.normal_draws
    monkeypatch.setattr(imputation, "normal_draws", lambda seeds, step, copies: drawn.append(len(seeds)) or draws(seeds, step, copies))
    imputation._BlockSums([0, 2], 0, [], np.zeros(3), np.ones(3), 2)(batch)
    assert drawn == [7, 4]
