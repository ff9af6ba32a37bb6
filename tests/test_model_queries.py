"""Model comparison, attribution, forecast, link reports and alias suggestions against plain computations."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from panelkit.operators.link import suggest_aliases
from panelkit.operators.roc import auc_by_group
from panelkit.plans import did, linking, predict
from panelkit.plans.study import PREDICTORS, eligible_lagged, linked_panel


@pytest.fixture(scope="module")
def linked(spark, sf01):
    return linked_panel(spark, sf01).toPandas()


def _dense_fit(rows: pd.DataFrame, regressors, effects) -> tuple[float | None, float | None, int]:
    """The approval effect by least squares on explicit dummies, with errors clustered by city."""
    rows = rows.dropna(subset=["mayor_promotion3y", *regressors])
    blocks, k = [np.ones((len(rows), 1))], 1
    for effect in effects:
        level = rows[list(effect)].astype(str).agg("^".join, axis=1)
        blocks.append(pd.get_dummies(level).to_numpy(float))
        k += 0 if effect == ("city_code",) else level.nunique() - 1
    dummies = np.hstack(blocks)
    x = rows[list(regressors)].to_numpy(float)
    y = rows["mayor_promotion3y"].to_numpy(float)
    basis, size, _ = np.linalg.svd(dummies, full_matrices=False)
    basis = basis[:, size > size[0] * 1e-10]
    left = x - basis @ (basis.T @ x)
    left /= x.std(axis=0) + 1e-300
    kept = np.linalg.matrix_rank(left, tol=1e-6 * np.sqrt(len(rows)))
    inverse = np.linalg.pinv(left.T @ left, rcond=1e-10)
    y = y - basis @ (basis.T @ y)
    beta = inverse @ left.T @ y
    scores = pd.DataFrame(left * (y - left @ beta)[:, None]).groupby(rows["city_code"].to_numpy()).sum().to_numpy()
    g, n, k = len(scores), len(rows), k + kept
    scale = x[:, 0].std()
    error = np.sqrt(g / (g - 1) * (n - 1) / (n - k) * (inverse @ scores.T @ scores @ inverse)[0, 0]) / scale if n > k else None
    return beta[0] / scale, error, n


def _same(got: float | None, want: float | None) -> bool:
    return got is None if want is None else got is not None and abs(got - want) < 1e-6


def test_model_comparison_matches_dummy_regressions(spark, sf01, linked):
    got = {r["model"]: r for r in did.did_model_comparison(spark, sf01).collect()}
    assert len(got) == len(did.SPECS)
    for spec in did.SPECS.values():
        estimate, error, n = _dense_fit(linked, spec.regressors, spec.effects)
        row = got[spec.label]
        assert row["n_obs"] == n
        assert _same(row["estimate"], estimate) and _same(row["std_error"], error)


def test_attribution_changes_one_thing_per_step(spark, sf01, linked):
    before, after = did.SPECS["did_province_year"], did.SPECS["did_walk_score"]
    scored = linked.dropna(subset=["ws_mean"])
    want = [_dense_fit(linked, before.regressors, before.effects), _dense_fit(scored, before.regressors, before.effects),
            _dense_fit(scored, before.regressors, after.effects), _dense_fit(scored, after.regressors, after.effects)]
    got = sorted(did.approval_effect_attribution(spark, sf01).collect())
    assert [r["step"] for r in got] == [1, 2, 3, 4]
    for row, (estimate, error, n) in zip(got, want):
        assert row["n_obs"] == n and _same(row["estimate"], estimate) and _same(row["std_error"], error)


def test_backtest_counts_rows_by_year(spark, sf01):
    rows = eligible_lagged(linked_panel(spark, sf01)).select("year", "mayor_plan", *PREDICTORS).dropna().toPandas()
    got = {r["year"]: r for r in predict.approval_forecast_backtest(spark, sf01).collect()}
    assert set(got) == set(sorted(rows["year"].unique())[1:])
    for year, row in got.items():
        own = rows[rows["year"] == year]
        assert (row["n_train"], row["n_test"], row["n_pos"]) == (
            (rows["year"] < year).sum(), len(own), (own["mayor_plan"] == 1).sum())


def test_areas_by_group_count_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(int(g), int(y), float(s)) for g, y, s in zip(rng.integers(0, 4, 200), rng.integers(0, 2, 200), rng.integers(0, 9, 200))]
    rows += [(9, 1, 0.5), (9, 1, 0.7), (9, None, 0.1), (8, 0, None)]
    got = dict(auc_by_group(spark.createDataFrame(rows, "g int, y int, s double"), "g", "y", "s").collect())
    assert set(got) == {0, 1, 2, 3, 9} and got[9] is None
    for group in range(4):
        pos, neg = ([s for g, y, s in rows if g == group and y == label] for label in (1, 0))
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert abs(got[group] - wins / len(pos) / len(neg)) < 1e-12


def test_alias_suggestions_match_all_pairs(spark):
    # Made-up names over a small alphabet, so that many are one character apart.
    names = ["".join(t) for k in range(4) for t in itertools.product("aÅ", repeat=k)]
    keys = ["a", " aa\t", "aÅa", "", "bbb", "aaaa", "Åb", "aabaa"]

    def near(a: str, b: str) -> int | None:
        if a == b:
            return 0
        less = lambda t: {t[:i] + t[i + 1:] for i in range(len(t))}
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return 1 if replaced or a in less(b) or b in less(a) else None

    want = {(n, k, near(n, k.strip(" \t"))) for n in names for k in keys if near(n, k.strip(" \t")) is not None}
    got = suggest_aliases(spark.createDataFrame([(n,) for n in names], "name_key string"),
                          spark.createDataFrame([(k,) for k in keys], "street_key string")).collect()
    assert len(got) == len(want) and {(r["name_key"], r["street_key"], r["edits"]) for r in got} == want


def test_link_reports_follow_the_linked_panel(spark, sf01, linked):
    known = set(spark.read.parquet(f"{sf01}/city_names.parquet").toPandas()["city_code"])
    got = {(r["city_code"], r["year"]): r for r in linking.city_year_scores_panel(spark, sf01).collect()}
    for r in linked.itertuples():
        row = got[r.city_code, r.year]
        assert row["has_name"] == (r.city_code in known)
        assert row["has_score"] == (not (pd.isna(r.ws_mean_w) and pd.isna(r.ws_mean)))
    streets = set(linking.city_walk_scores(spark, sf01).toPandas()["city_key"].dropna())
    want = {(r.city_code, "no_lookup" if r.city_code not in known else "no_streets")
            for r in linked.itertuples() if r.city_code not in known or r.name_key not in streets}
    assert {(r["city_code"], r["reason"]) for r in linking.join_coverage(spark, sf01).collect()} == want
