"""The report tables, held-out comparisons and lasso summaries against the parts they are made of."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelkit.plans import describe, linking, predict, results
from panelkit.plans.study import PREDICTORS


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def pairs(spark, base):
    return predict.paired_predictions(spark, base).toPandas()


def test_summary_has_a_section_per_variable(spark, data_root):
    rows = describe.summary_by_role(spark, f"{data_root}/sf0.01").collect()
    sections = {r["variable"]: r["role"] for r in rows}
    assert len(rows) == 13 and sections.pop("mayor_promotion3y") == "Outcome" and sections.pop("mayor_plan") == "Treatment"
    assert set(sections.values()) == {"Covariate"}


def test_report_tables_hold_what_the_jobs_return(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    for _ in range(2):  # a second run adds a version and does not fail
        counts = dict(results.write_result_tables(spark, base, scratch).collect())
    assert counts["summary_by_role"] == 13 and counts["did_model_comparison"] == 5 and counts["event_study_bands"] == 9
    again = results.read_stored_table(spark, f"{scratch}/did_model_comparison")
    assert [r["model"] for r in again.orderBy("model").collect()] == [f"({k})" for k in range(1, 6)]


def test_paired_scores_cover_the_held_out_rows(spark, base, pairs):
    split = predict.train_test_split(spark, base).toPandas()
    held = split[split["split"] == "test"]
    assert set(zip(pairs.city_code, pairs.year)) == set(zip(held.city_code, held.year)) and len(pairs) == len(held)
    scores = pairs[["score_full", "score_lasso"]].dropna()
    assert len(scores) > 50 and scores.min().min() >= 0 and scores.max().max() <= 1
    assert (pairs.score_full.isna() == pairs.score_lasso.isna()).all()


def test_area_test_matches_the_paired_scores(spark, base, pairs):
    found = predict.heldout_auc_test(spark, base).first()
    used = pairs.dropna()
    pos, neg = (used[used.mayor_plan == k] for k in (1, 0))
    for name in ("full", "lasso"):
        a, b = (x[f"score_{name}"].to_numpy() for x in (pos, neg))
        area = np.mean((a[:, None] > b) + 0.5 * (a[:, None] == b))
        assert math.isclose(found[f"auc_{name}"], area if np.median(b) <= np.median(a) else 1 - area, rel_tol=1e-9)
    assert (found["n_pos"], found["n_neg"]) == (len(pos), len(neg))


def test_kept_features_are_those_of_the_lasso_fit(spark, base):
    fit = predict.lasso_logistic_cv(spark, base).collect()
    kept = predict.selected_features(spark, base).first()
    assert kept["selected"] == [r["term"] for r in fit if r["estimate"] != 0] and kept["n_selected"] == len(kept["selected"])
    assert kept["converged"] and set(kept["selected"]) <= {"(Intercept)", *PREDICTORS}


def test_observed_rates_never_fall(spark, base):
    found = predict.approval_forecast_reliability(spark, base).toPandas().sort_values("score")
    assert len(found) > 50 and (found.observed_rate.diff().dropna() >= -1e-12).all()
    assert math.isclose(found.observed_rate.mean(), found.mayor_plan.mean())
    for rate, rows in found.groupby("observed_rate"):
        assert math.isclose(rows.mayor_plan.mean(), rate, abs_tol=1e-12)


def test_panel_changes_name_the_new_year_and_late_scores(spark, data_root):
    base = f"{data_root}/sf0.01"
    found = results.linked_panel_changes(spark, base).toPandas()
    today = linking.link_city_panel(spark, base).toPandas()
    assert set(found[found.change == "added"].city_code) == set(today[today.year == 2016].city_code)
    assert set(found[found.change == "added"].year) == {2016} and not (found.change == "removed").any()
    changed = found[found.change == "changed"]
    assert len(changed) and {c for cols in changed.changed_columns for c in cols} <= {"ws_mean", "ws_mean_w"}
    now = today.set_index(["city_code", "year"]).ws_mean
    for r in changed.head(20).itertuples():
        assert math.isclose(r.ws_mean_new, now[r.city_code, r.year], rel_tol=1e-9)
