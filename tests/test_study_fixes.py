"""Placebo fit, province scores, rejected files and t probabilities against plain computations."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pytest

from panelkit.functions.stats import t_cdf, t_quantile, t_two_sided_p
from panelkit.operators.fixed_effects import feols
from panelkit.operators.roc import directed_roc, roc_curve
from panelkit.plans import did, linking
from panelkit.plans.study import linked_panel
from panelkit.sources.dbf import BATCH_BYTES, DbfDataSource, read_dbf


def test_t_probabilities_match_published_critical_values():
    for df, t in [(1, 12.7062047), (2, 4.3026527), (5, 2.5705818), (30, 2.0422725), (1000, 1.9623391)]:
        assert abs(t_two_sided_p(t, df) - 0.05) < 1e-7
        assert abs(t_quantile(0.975, df) - t) < 1e-6
    assert t_cdf(0.0, 7) == 0.5
    assert abs(t_two_sided_p(1.0, 1) - 0.5) < 1e-12
    assert abs(t_two_sided_p(10.0, 2) - (1 - 10 / np.sqrt(102))) < 1e-13


def _dbf(n_declared: int, n_written: int, version: int = 0x03) -> bytes:
    head = struct.pack("<B3BIHH20x", version, 120, 1, 1, n_declared, 65, 6)
    field = struct.pack("<11sc4xBB14x", b"v", b"N", 5, 0)
    return head + field + b"\r" + b"".join(b" %5d" % i for i in range(n_written))


def test_dbf_rejects_short_files_and_other_versions(spark, scratch):
    def read(name: str, content: bytes):
        path = f"{scratch}/{name}.dbf"
        with open(path, "wb") as file:
            file.write(content)
        return [r["v"] for r in read_dbf(spark, path).collect()]

    assert read("whole", _dbf(3, 3)) == [0, 1, 2]
    with pytest.raises(Exception, match="ends before"):
        read("short", _dbf(5, 3))
    with pytest.raises(Exception, match="version"):
        read("other", _dbf(3, 3, version=0x30))


def test_wide_dbf_records_are_decoded_in_small_batches(tmp_path):
    width, n = 60_000, 300
    head = struct.pack("<B3BIHH20x", 0x03, 120, 1, 1, n, 65, width + 1)
    field = struct.pack("<11sc4xBB14x", b"v", b"C", width % 256, width // 256)
    (tmp_path / "wide.dbf").write_bytes(head + field + b"\r" + b"".join(b" " + (b"%d" % i).rjust(width, b"x") for i in range(n)))
    source = DbfDataSource({"path": str(tmp_path)})
    reader = source.reader(source.schema())
    batches = [b for part in reader.partitions() for b in reader.read(part)]
    assert [v.as_py().lstrip(b"x") for b in batches for v in b.column(0)] == [b"%d" % i for i in range(n)]
    assert max(b.num_rows for b in batches) * (width + 1) <= BATCH_BYTES


def test_roc_curve_has_both_ends_without_scores(spark):
    points = roc_curve(spark.createDataFrame([(1, None), (0, None)], "y int, s double"), "y", "s").collect()
    assert sorted(p["threshold"] for p in points) == [float("-inf"), float("inf")]
    assert all(p["fpr"] is None and p["tpr"] is None for p in points)


@pytest.mark.parametrize("sign", [1, -1])
def test_directed_roc_follows_the_medians(spark, sign):
    scores = [(1, 0.9), (1, 0.8), (0, 0.7), (1, 0.7), (0, 0.2), (0, 0.1), (None, 0.5), (1, None)]
    pairs = spark.createDataFrame([(y, None if s is None else sign * s) for y, s in scores], "y int, s double")
    points = directed_roc(pairs, "y", "s").collect()
    assert {p["higher_is_positive"] for p in points} == {sign == 1}
    assert {p["n_obs"] for p in points} == {6} and abs(points[0]["auc"] - 8.5 / 9) < 1e-12
    known = [(y, sign * s) for y, s in scores if y is not None and s is not None]
    for p in points:
        called = [y for y, s in known if (s > p["threshold"] if sign == 1 else s < p["threshold"])]
        assert abs(p["tpr"] - called.count(1) / 3) < 1e-12 and abs(p["fpr"] - called.count(0) / 3) < 1e-12
    assert len(points) == 6


def test_linked_panel_without_scores_keeps_rows_and_values(spark, sf001):
    full = linked_panel(spark, sf001)
    slim = linked_panel(spark, sf001, with_scores=False)
    assert sorted(map(repr, full.select(*slim.columns).collect())) == sorted(map(repr, slim.collect()))
    assert "street_segments" not in slim._jdf.queryExecution().toString()


def _dummy_fit(rows: pd.DataFrame, outcome: str, regressor: str) -> tuple[float, float]:
    """Least squares on explicit dummies with errors clustered by city."""
    dummies = pd.get_dummies(rows[["city_code", "year"]].astype(str), drop_first=True).to_numpy(float)
    x = np.column_stack([rows[regressor], np.ones(len(rows)), dummies])
    y = rows[outcome].to_numpy(float)
    inverse = np.linalg.pinv(x.T @ x)
    beta = inverse @ x.T @ y
    scores = pd.DataFrame(x * (y - x @ beta)[:, None]).groupby(rows["city_code"].to_numpy()).sum().to_numpy()
    g, n, k = len(scores), len(rows), 2 + rows["year"].nunique() - 1
    cov = g / (g - 1) * (n - 1) / (n - k) * inverse @ scores.T @ scores @ inverse
    return beta[0], np.sqrt(cov[0, 0])


def test_placebo_fit_matches_dummy_regression(spark, sf01):
    panel = linked_panel(spark, sf01, with_scores=False).toPandas().sort_values(["city_code", "year"])
    panel["plan_ahead2"] = panel.groupby("city_code")["mayor_plan"].shift(-2)
    rows = panel[panel["mayor_plan"] == 0].dropna(subset=["mayor_promotion3y", "plan_ahead2"])
    got = did.did_event_time_placebo(spark, sf01).first()
    estimate, error = _dummy_fit(rows, "mayor_promotion3y", "plan_ahead2")
    assert (got["term"], got["n_obs"]) == ("plan_ahead2", len(rows))
    assert abs(got["estimate"] - estimate) < 1e-7 and abs(got["std_error"] - error) < 1e-7


def test_errors_are_null_when_terms_use_up_the_rows(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, 0.0), (1, 2, 2.0, 1.0), (2, 1, 0.0, 0.0), (2, 2, 3.0, 0.0)],
                                 "unit int, time int, y double, x double")
    fit = feols(rows, "y", ["x"], [["unit", "time"]], "unit")
    assert all(r[2] is None for r in fit.coefficient_rows())


def test_province_scores_match_pandas(spark, sf01):
    linked = linked_panel(spark, sf01, with_scores=False).toPandas()
    streets = linking.clean_street_keys(spark, sf01).toPandas().dropna(subset=["weight", "ws", "city_key"])
    got = {r["pro_code"]: r for r in linking.walk_score_by_province(spark, sf01).collect()}
    assert set(got) == set(linked["pro_code"])
    for province, rows in linked.groupby("pro_code"):
        own = streets[streets["city_key"].isin(rows["name_key"].dropna())]
        row = got[province]
        assert row["n_segments"] == len(own)
        assert row["n_cities"] == rows[rows["name_key"].isin(own["city_key"])]["city_code"].nunique()
        if own["weight"].sum() > 0:
            assert abs(row["ws_mean_w"] - (own["weight"] * own["ws"]).sum() / own["weight"].sum()) < 1e-9
        else:
            assert row["ws_mean_w"] is None
