"""Sketches, survey quality and residuals against exact pandas and NumPy computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from panelkit.operators.link import suggest_aliases
from panelkit.plans import describe, did, linking
from panelkit.plans.study import linked_panel


@pytest.fixture(scope="module")
def keys(spark, data_root) -> pd.DataFrame:
    return linking.clean_street_keys(spark, f"{data_root}/sf0.01").toPandas()


def _near_rank(values: np.ndarray, found: float, q: float) -> bool:
    """``found`` is one of ``values`` with a rank within 1% (at least 1) of the exact one."""
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    exact, slack = math.ceil(q * len(values)), max(1, 0.01 * len(values))
    return found in values and low - slack <= exact <= high + slack


def test_city_score_quantiles(spark, sf01, keys):
    scored = keys.dropna(subset=["ws"])
    want = {None if pd.isna(k) else k: np.sort(g["ws"].to_numpy()) for k, g in scored.groupby("city_key", dropna=False)}
    got = describe.city_score_quantiles_approx(spark, sf01).collect()
    assert len(got) == len(want)
    for row in got:
        values = want[row["city_key"]]
        assert row["n_segments"] == len(values)
        assert _near_rank(values, row["p50"], 0.5) and _near_rank(values, row["p90"], 0.9)


def test_walk_score_quartiles(spark, sf01):
    rows = describe.eligible_panel_lagged(spark, sf01).select("city_code", "year").toPandas()
    linked = linking.link_city_panel(spark, sf01).toPandas().merge(rows, on=["city_code", "year"])
    scored = linked.dropna(subset=["ws_mean"])
    got = {r["mayor_plan"]: r for r in describe.walk_score_quartiles_approx(spark, sf01).collect()}
    arms = {None if pd.isna(k) else int(k): np.sort(g["ws_mean"].to_numpy())
            for k, g in scored.groupby("mayor_plan", dropna=False)}
    assert set(got) == set(arms)
    for arm, values in arms.items():
        assert got[arm]["n"] == len(values)
        assert all(_near_rank(values, got[arm][c], q) for c, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))


def test_distinct_street_keys(spark, sf01, keys):
    got = describe.distinct_street_keys_approx(spark, sf01).first()
    assert got["n_rows"] == len(keys)
    assert abs(got["n_keys"] / keys["city_key"].nunique() - 1) <= 0.02


def test_street_survey_quality(spark, sf01, keys):
    street = spark.read.parquet(f"{sf01}/street_segments.parquet").toPandas()

    def broken(raw) -> bool:
        try:
            return raw is not None and bytes(raw).decode("utf-8") is None
        except UnicodeDecodeError:
            return True

    known = set(linking.lookup_name_keys(spark, sf01).toPandas()["name_key"].dropna())
    live = street[~street["record_deleted"]].merge(keys[["segment_id", "city_key"]], on="segment_id")
    want = {
        "deleted": street["record_deleted"].sum(), "repeat": street["segment_id"].duplicated().sum(),
        "null_name": street["pinyin"].isna().sum(), "invalid_utf8": street["pinyin"].map(broken).sum(),
        "null_measure": street[["length_m", "width_m", "ws"]].isna().any(axis=1).sum(),
        "zero_width": (street["width_m"] == 0).sum(),
        "unmatched": (live["city_key"].notna() & ~live["city_key"].isin(known)).sum(),
    }
    assert dict(describe.street_survey_quality(spark, sf01).collect()) == {k: int(v) for k, v in want.items()}


def test_two_way_residuals_match_dummy_regression(spark, sf01):
    rows = linked_panel(spark, sf01, with_scores=False).toPandas().dropna(subset=["mayor_promotion3y", "mayor_plan"])
    dummies = pd.get_dummies(rows[["city_code", "year"]].astype(str)).to_numpy(float)
    both = rows[["mayor_promotion3y", "mayor_plan"]].to_numpy(float)
    want = both - dummies @ np.linalg.lstsq(dummies, both, rcond=None)[0]
    got = did.two_way_demean(spark, sf01).toPandas().set_index(["city_code", "year"])
    assert len(got) == len(rows)
    found = got.loc[list(zip(rows["city_code"], rows["year"])), ["resid_outcome", "resid_plan"]].to_numpy()
    assert np.abs(found - want).max() < 1e-7


def test_suggested_aliases_are_one_edit_away(spark):
    # Made-up spellings of city names.
    names = spark.createDataFrame([("ALBAN",), ("BERIN",), ("COR",)], "name_key string")
    streets = spark.createDataFrame([("ALBA", 3), ("ALBAN ", 1), ("BERYN", 2), ("BREIN", 5), ("CORDA", 1)],
                                    "street_key string, n_segments long")
    got = {(r["name_key"], r["street_key"], r["edits"]) for r in suggest_aliases(names, streets).collect()}
    assert got == {("ALBAN", "ALBA", 1), ("ALBAN", "ALBAN ", 0), ("BERIN", "BERYN", 1)}
