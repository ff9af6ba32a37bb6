"""Study jobs over the linked panel against pandas computations on that same panel."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from panelkit.plans import describe, linking, predict

SCALED = [("mayor_promotion3y", 1), ("mayor_plan", 1), ("gdp", 10), ("grp_per", 1000),
          ("grp_growth", 1), ("rev", 1), ("rev_per", 1000), ("inv1_per", 100), ("land_per", 100),
          ("per_pop", 100), ("mayor_connection_work", 1), ("mayor_age", 1), ("ws_mean_w", 1)]


@pytest.fixture(scope="module")
def linked_pd(spark, data_root):
    base = f"{data_root}/sf0.01"
    return base, linking.link_city_panel(spark, base).toPandas()


def _eligible(df: pd.DataFrame) -> pd.Series:
    return ((df["rev"] >= 10) & (df["gdp"] >= 100) & (df["per_pop"] > 300)).fillna(False)


def test_summary_statistics(spark, linked_pd):
    base, linked = linked_pd
    got = {r["variable"]: r for r in describe.summary_statistics(spark, base).collect()}
    assert [got[v]["position"] for v, _ in SCALED] == list(range(1, 14))
    for name, div in SCALED:
        x = linked[name].dropna().astype(float) / div
        r = got[name]
        assert r["n"] == len(x)
        assert math.isclose(r["mean"], x.mean(), rel_tol=1e-9, abs_tol=1e-12)
        want_sd = x.std(ddof=1) if len(x) > 1 else None
        assert (r["sd"] is None) == (want_sd is None)
        assert r["sd"] is None or math.isclose(r["sd"], want_sd, rel_tol=1e-7)


def test_eligible_panel_lagged(spark, linked_pd):
    base, linked = linked_pd
    kept = linked[_eligible(linked)].sort_values(["city_code", "year"]).copy()
    kept["lag"] = kept.groupby("city_code")["inv1_per"].shift(1)
    want = {(int(r.city_code), int(r.year)): (None if pd.isna(r.lag) else float(r.lag))
            for r in kept.itertuples()}
    got = {(r["city_code"], r["year"]): r["lag_inv1_per"]
           for r in describe.eligible_panel_lagged(spark, base).collect()}
    assert got == want


def test_model_sample_sizes_for_two_way_and_logit(spark, linked_pd):
    base, linked = linked_pd
    got = dict(rows for rows in predict.model_sample_sizes(spark, base).collect())
    assert got["did_two_way"] == int(linked[["mayor_promotion3y", "mayor_plan"]].notna().all(axis=1).sum())
    lagged = describe.eligible_panel_lagged(spark, base).count()
    assert 0 < got["logistic_regression"] <= lagged
    assert got["logistic_regression"] == got["linear_probability_model"]
