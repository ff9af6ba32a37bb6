"""The event study and its joint test against a dummy-variable regression on the flagged panel."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelkit.plans import did

TERMS = {"mpconn1": 0, "mpconn2": 1, "mpconn3": 2, "mpconn4": 3, "mpconn5": 4, "mpprior5": -5, "mpprior4": -4, "mpprior3": -3, "mpprior2": -2}


@pytest.fixture(scope="module")
def dense(spark, data_root):
    """Coefficients and clustered covariance of the nine terms."""
    base = f"{data_root}/sf0.01"
    rows = did.flagged_panel(spark, base).toPandas().dropna(subset=["mayor_promotion3y"])
    y, x = rows["mayor_promotion3y"].to_numpy(float), rows[list(TERMS)].to_numpy(float)
    years = (rows["year"].to_numpy()[:, None] == np.unique(rows["year"])).astype(float)
    cities = (rows["city_code"].to_numpy()[:, None] == np.unique(rows["city_code"])).astype(float)
    z = np.hstack([x, cities, years[:, 1:]])
    bread = np.linalg.pinv(z.T @ z)
    beta = bread @ z.T @ y
    scores = cities.T @ (z * (y - z @ beta)[:, None])
    n, g, k = len(y), cities.shape[1], 9 + 1 + years.shape[1] - 1
    cov = bread @ scores.T @ scores @ bread * g / (g - 1) * (n - 1) / (n - k)
    return base, beta[:9], cov[:9, :9], n, g


def test_estimates_and_bands(spark, dense):
    base, beta, cov, n, _ = dense
    found = {r["term"]: r for r in did.event_study_estimates(spark, base).collect()}
    assert {t: r["event_time"] for t, r in found.items()} == TERMS
    for k, term in enumerate(TERMS):
        assert math.isclose(found[term]["estimate"], beta[k], rel_tol=1e-7, abs_tol=1e-10) and found[term]["n_obs"] == n
        assert math.isclose(found[term]["std_error"], math.sqrt(cov[k, k]), rel_tol=1e-7)
    bands = did.event_study_bands(spark, base).collect()
    assert [b["event_time"] for b in bands] == sorted(TERMS.values())
    by_time = {r["event_time"]: r for r in found.values()}
    for b in bands:
        r = by_time[b["event_time"]]
        assert math.isclose(b["upper"] - b["lower"], 4 * r["std_error"]) and math.isclose(b["upper"] + b["lower"], 2 * r["estimate"], abs_tol=1e-12)


def test_joint_test_of_the_terms_before_approval(spark, dense):
    base, beta, cov, n, g = dense
    before = [k for k, time in enumerate(TERMS.values()) if time < 0]
    want = beta[before] @ np.linalg.solve(cov[np.ix_(before, before)], beta[before]) / 4
    found = did.event_study_joint_test(spark, base).first()
    assert math.isclose(found["f_stat"], want, rel_tol=1e-6)
    assert (found["df1"], found["df2"], found["n_obs"]) == (4, g - 1, n) and 0 < found["p_value"] < 1


def test_a_single_term_gives_its_own_t_test(spark, dense):
    fit = did.event_study_fit(spark, dense[0])
    term, _, _, t, p = fit.coefficient_rows()[-1]
    f, df1, _, joint = fit.joint_test([term, "no such term"])
    assert df1 == 1 and math.isclose(f, t * t) and math.isclose(joint, p, rel_tol=1e-9)
    assert fit.joint_test([])[::3] == (None, None)


def test_covariance_matrix_lists_every_pair(spark, data_root):
    rows = did.did_covariance_matrix(spark, f"{data_root}/sf0.01").collect()
    cov = {(r["term_a"], r["term_b"]): r["cov"] for r in rows}
    terms = {a for a, _ in cov}
    assert len(cov) == len(terms) ** 2 and "mayor_plan" in terms
    single = did.did_city_controls(spark, f"{data_root}/sf0.01").filter("term = 'mayor_plan'").first()
    assert math.isclose(cov["mayor_plan", "mayor_plan"], single["std_error"] ** 2, rel_tol=1e-9)
    assert all(math.isclose(v, cov[b, a], rel_tol=1e-9, abs_tol=1e-15) for (a, b), v in cov.items())
