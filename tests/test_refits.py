"""Bootstrapped, left-out and split estimates against a dense fit for every draw, unit and pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelkit.functions.randomness import sign_draws
from panelkit.operators.comparisons import history_comparisons
from panelkit.operators.fixed_effects import feols
from panelkit.operators.unit_blocks import leave_one_unit_out, sign_bootstrap

_SCHEMA = "unit long, year int, prov int, y double, d int, x double, z double"


def _panel(gaps: bool):
    """A made-up panel of 24 units in 3 provinces and 6 years; ``z`` repeats ``x``."""
    rng, rows = np.random.default_rng(6), []
    for unit in range(24):
        start = rng.integers(1, 9)
        for year in range(6):
            x = float(rng.normal())
            if not gaps or rng.random() > 0.15:
                d = int(year >= start)
                rows.append((unit, year, unit % 3, 0.4 * d + 0.3 * x + unit % 5 + float(rng.normal()), d, x, 2 * x))
    return rows + ([(77, 3, 1, 1.0, 1, 0.5, 1.0), (78, 2, 1, None, 0, 0.5, 1.0)] if gaps else [])


def _dummies(values):
    return np.array([[float(v == u) for u in sorted(set(values))] for v in values])


def _fit(rows, controls, effects, y=None):
    """Estimate and clustered t statistic of ``d`` from dummy variables."""
    at = {"unit": 0, "year": 1, "prov": 2, "x": 5}
    y = np.array([r[3] for r in rows]) if y is None else y
    sets = [[tuple(r[at[c]] for c in e) for r in rows] for e in effects]
    z = np.column_stack([[r[4] for r in rows], *[[r[at[c]] for r in rows] for c in controls], *[_dummies(s) for s in sets]]).astype(float)
    bread = np.linalg.pinv(z.T @ z, rcond=1e-10, hermitian=True)
    beta = bread @ z.T @ y
    left, units = y - z @ beta, np.array([r[0] for r in rows])
    scores = np.stack([z[units == u].T @ left[units == u] for u in np.unique(units)])
    k = 1 + len(controls) + 1 + sum(len(set(s)) - 1 for s, e in zip(sets, effects) if e != ("unit",))
    g, n = len(scores), len(rows)
    error = math.sqrt((bread @ scores.T @ scores @ bread)[0, 0] * g / (g - 1) * (n - 1) / (n - k))
    return beta[0], beta[0] / error


@pytest.mark.parametrize("effects", [[("year",), ("unit",)], [("prov", "year"), ("year",), ("unit",)], [("prov", "year"), ("year",)]])
def test_each_draw_equals_a_fit_to_its_own_outcome(spark, effects):
    rows = _panel(gaps=True)
    found = sign_bootstrap(spark.createDataFrame(rows, _SCHEMA), "y", "d", ["x", "z"], effects, "unit", draws=60, seed=3)
    rows = [r for r in rows if r[3] is not None]
    estimate, t = _fit(rows, ["x"], effects)
    assert math.isclose(found.estimate, estimate, rel_tol=1e-8) and math.isclose(found.t_stat, t, rel_tol=1e-8)

    at = {"unit": 0, "year": 1, "prov": 2}
    z = np.column_stack([[r[5] for r in rows], *[_dummies([tuple(r[at[c]] for c in e) for r in rows]) for e in effects]])
    y = np.array([r[3] for r in rows])
    fitted = z @ np.linalg.lstsq(z, y, rcond=None)[0]
    units = sorted({r[0] for r in rows})
    seeds = [r[0] for r in spark.createDataFrame([(u,) for u in units], "unit long").selectExpr("xxhash64(unit, 3)").collect()]
    signs = dict(zip(units, sign_draws(np.array(seeds).view(np.uint64), 60)))
    sizes = [abs(_fit(rows, ["x"], effects, fitted + np.array([signs[r[0]][k] for r in rows]) * (y - fitted))[1]) for k in range(60)]
    assert math.isclose(found.p_value, np.mean(np.array(sizes) >= abs(t))) and math.isclose(found.critical_t, np.quantile(sizes, 0.95), rel_tol=1e-6)


def test_collinear_or_missing_treatment_has_no_bootstrap(spark):
    rows = [(u, t, 0, float(u + t % 2), u % 2, 0.0, 0.0) for u in range(6) for t in range(4)]
    table = spark.createDataFrame(rows, _SCHEMA)
    assert sign_bootstrap(table, "y", "d", [], [("unit",)], "unit").estimate is None
    assert sign_bootstrap(table.filter("false"), "y", "d", [], [("year",), ("unit",)], "unit").t_stat is None


def test_signs_are_even_and_fixed():
    signs = sign_draws(np.arange(500, dtype=np.uint64), 1999)
    assert signs.shape == (500, 1999) and set(np.unique(signs)) == {-1.0, 1.0}
    assert abs(signs.mean()) < 0.01 and np.array_equal(signs[7:9], sign_draws(np.array([7, 8], dtype=np.uint64), 1999))


def test_left_out_units_equal_refits(spark):
    rows = _panel(gaps=True)
    effects = [("year",), ("unit",)]
    found = {r["unit"]: r for r in leave_one_unit_out(spark.createDataFrame(rows, _SCHEMA), "y", "d", effects, "unit").collect()}
    rows = [r for r in rows if r[3] is not None]
    assert set(found) == {r[0] for r in rows} and math.isclose(sum(r["weight"] for r in found.values()), 1.0)
    assert abs(found[77]["weight"]) < 1e-12 and math.isclose(found[77]["estimate_without"], _fit(rows, [], effects)[0], rel_tol=1e-9)
    for unit in list(found)[::5]:
        others = [r for r in rows if r[0] != unit]
        assert math.isclose(found[unit]["estimate_without"], _fit(others, [], effects)[0], rel_tol=1e-9)


def test_estimate_is_null_without_the_only_treated_unit(spark):
    rows = [(u, t, 0, float((u * t) % 3), int(u == 0 and t > 1), 0.0, 0.0) for u in range(4) for t in range(4)]
    found = {r["unit"]: r["estimate_without"] for r in leave_one_unit_out(
        spark.createDataFrame(rows, _SCHEMA), "y", "d", [("year",), ("unit",)], "unit").collect()}
    assert found[0] is None and all(found[u] is not None for u in (1, 2, 3))


def test_histories_split_the_two_way_estimate(spark):
    rows = _panel(gaps=False)
    gone = (5, 2)  # one unit misses a year and does not count
    table = spark.createDataFrame([r for r in rows if r[:2] != gone], _SCHEMA)
    found = history_comparisons(table, "y", "d", "unit", "year").collect()
    full = [r for r in rows if r[0] != 5]
    whole = feols(spark.createDataFrame(full, _SCHEMA), "y", ["d"], [("year",), ("unit",)], "unit")
    assert math.isclose(sum(r["weight"] for r in found), 1.0)
    assert math.isclose(sum(r["weight"] * r["estimate"] for r in found), whole.coef[0], rel_tol=1e-9)
    history = {u: "".join(str(r[4]) for r in full if r[0] == u) for u in {r[0] for r in full}}
    counts = {h: list(history.values()).count(h) for h in history.values()}
    for r in found:
        assert r["history_a"] < r["history_b"] and (r["n_a"], r["n_b"]) == (counts[r["history_a"]], counts[r["history_b"]])
        pair = [x for x in full if history[x[0]] in (r["history_a"], r["history_b"])]
        assert math.isclose(r["estimate"], _fit_two(pair), rel_tol=1e-8)


def _fit_two(rows):
    z = np.column_stack([[r[4] for r in rows], _dummies([r[1] for r in rows]), _dummies([r[0] for r in rows])]).astype(float)
    return np.linalg.lstsq(z, np.array([r[3] for r in rows]), rcond=None)[0][0]
