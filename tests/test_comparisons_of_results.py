"""ROC area tests, monotone rates, table changes and instrumented fits against plain computations."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from panelkit.operators.changes import table_changes
from panelkit.operators.fixed_effects import instrumented
from panelkit.operators.monotone import monotone_rates
from panelkit.operators.roc import auc_difference


def _placements(pos, neg):
    beats = lambda a, b: (a > b) + 0.5 * (a == b)
    return np.array([np.mean(beats(p, neg)) for p in pos]), np.array([np.mean(beats(pos, n)) for n in neg])


def test_area_difference_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    y = rng.integers(0, 2, 150)
    a, b = np.round(y + rng.normal(0, 1.5, 150), 1), -np.round(2 * y + rng.normal(0, 2, 150), 0)  # with ties; b is reversed
    rows = [(int(v), float(s), float(t)) for v, s, t in zip(y, a, b)] + [(None, 1.0, 1.0), (1, None, 1.0)]
    found = auc_difference(spark.createDataFrame(rows, "y int, a double, b double"), "y", ("a", "b")).first()
    (pa, na), (pb, nb) = _placements(a[y == 1], a[y == 0]), _placements(-b[y == 1], -b[y == 0])
    error = math.sqrt(np.var(pa - pb, ddof=1) / len(pa) + np.var(na - nb, ddof=1) / len(na))
    assert math.isclose(found["auc_first"], pa.mean()) and math.isclose(found["auc_second"], pb.mean())
    assert math.isclose(found["std_error"], error, rel_tol=1e-9) and math.isclose(found["z_stat"], (pa.mean() - pb.mean()) / error, rel_tol=1e-9)
    assert math.isclose(found["p_value"], math.erfc(abs(found["z_stat"]) / math.sqrt(2))) and found["n_pos"] == (y == 1).sum()


def test_area_difference_without_a_class_or_difference(spark):
    schema = "y int, a double, b double"
    one = auc_difference(spark.createDataFrame([(1, 0.2, 0.3), (1, 0.4, 0.1)], schema), "y", ("a", "b")).first()
    assert one["auc_first"] is None and (one["n_pos"], one["n_neg"]) == (2, 0)
    same = auc_difference(spark.createDataFrame([(k % 2, k / 7, k / 7) for k in range(9)], schema), "y", ("a", "b")).first()
    assert same["difference"] == 0 and same["std_error"] == 0 and same["p_value"] is None
    assert auc_difference(spark.createDataFrame([], schema), "y", ("a", "b")).count() == 1


def _sequential(score, label):
    """Pool neighbours from left to right until no mean falls."""
    blocks = []
    for s in np.unique(score):
        blocks.append([label[score == s].sum(), (score == s).sum(), [s]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            t, n, values = blocks.pop()
            blocks[-1] = [blocks[-1][0] + t, blocks[-1][1] + n, blocks[-1][2] + values]
    return {s: t / n for t, n, values in blocks for s in values}


@pytest.mark.parametrize("partitions", [1, 8, 70])
def test_monotone_rates_match_the_sequential_algorithm(spark, partitions):
    rng = np.random.default_rng(partitions)
    score = np.round(rng.random(600), 2 if partitions == 8 else 6)
    label = (rng.random(600) < score**2).astype(int)
    want = _sequential(score, label)
    table = spark.createDataFrame([(k, float(s), int(v)) for k, (s, v) in enumerate(zip(score, label))] + [(900, None, 1)], "id int, s double, y int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = monotone_rates(table, "y", "s", "rate").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == 600 and all(math.isclose(r["rate"], want[r["s"]], abs_tol=1e-12) for r in found)


def test_changes_list_exactly_the_edits(spark):
    schema = "k int, year int, b double, a string, d timestamp_ntz"
    day = datetime.datetime(2015, 1, 1)
    old = [(1, 1, 1.0, "x", day), (1, 2, 0.1 + 0.2, None, day), (2, 1, None, "y", None), (3, 1, 2.0, "z", day), (4, None, 1.0, "n", day)]
    new = [(1, 1, 1.0, "x", day), (1, 2, 0.3, None, day), (2, 1, 5.0, None, None), (5, 1, 2.0, "z", day), (4, None, 1.0, "m", day)]
    found = table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k", "year"], carry=["b"])
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [
        (2, 1, "changed", ["a", "b"], None, 5.0), (3, 1, "removed", [], 2.0, None), (4, None, "changed", ["a"], 1.0, 1.0),
        (5, 1, "added", [], None, 2.0)]
    same = spark.createDataFrame(old, schema)
    assert table_changes(same, same, ["k", "year"]).count() == 0
    wider = table_changes(same, same.withColumn("e", same.b), ["k", "year"]).collect()
    assert {tuple(r["changed_columns"]) for r in wider} == {("e",)} and len(wider) == 4


def test_instrumented_effect_matches_two_dense_stages(spark):
    rng, rows = np.random.default_rng(12), []
    for unit in range(40):
        for year in range(5):
            z, x, hidden = float(rng.random() < 0.5), float(rng.normal()), rng.normal()
            d = float(z + 0.5 * x + hidden > 0.5)
            rows.append((unit, year, 0.7 * d + 0.2 * x + hidden + 0.1 * year, d, z, x))
    table = spark.createDataFrame(rows + [(99, 1, None, 1.0, 1.0, 1.0)], "unit int, year int, y double, d double, z double, x double")
    first, reduced, effect = instrumented(table, "y", "d", "z", ["x"], [("year",)], "unit")
    data = np.array(rows)
    years = (data[:, 1:2] == np.arange(5)).astype(float)
    w = np.column_stack([data[:, 4], data[:, 5], years])
    fitted = w @ np.linalg.lstsq(w, data[:, 3], rcond=None)[0]
    hat, real = (np.column_stack([v, data[:, 5], years]) for v in (fitted, data[:, 3]))
    beta = np.linalg.lstsq(hat, data[:, 2], rcond=None)[0]
    scores = np.stack([hat[data[:, 0] == u].T @ (data[:, 2] - real @ beta)[data[:, 0] == u] for u in range(40)])
    bread = np.linalg.inv(hat.T @ hat)
    cov = bread @ scores.T @ scores @ bread * 40 / 39 * 199 / (200 - 7)
    at = effect.terms.index("_fitted")
    assert math.isclose(effect.coef[at], beta[0], rel_tol=1e-8) and math.isclose(effect.std_error[at], math.sqrt(cov[0, 0]), rel_tol=1e-7)
    ratio = reduced.coef[reduced.terms.index("z")] / first.coef[first.terms.index("z")]
    assert math.isclose(ratio, beta[0], rel_tol=1e-8) and effect.n_obs == 200 and effect.k == 7
    assert instrumented(table.withColumn("z", table.x), "y", "d", "z", ["x"], [("year",)], "unit")[2] is None
