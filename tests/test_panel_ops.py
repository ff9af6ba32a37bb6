"""Lags, leads, event-time flags and spells against per-unit Python loops."""

from __future__ import annotations

import numpy as np

from panelkit.operators.panel import add_lags, event_flags, treatment_spells
from tests.helpers import rows_of


def _panel():
    # Made-up treatment paths: spells that switch on and off, a missing year, a null.
    rng = np.random.default_rng(5)
    rows = []
    for unit in range(30):
        years = [t for t in range(2003, 2017) if rng.random() > 0.1]
        state = 0
        for t in years:
            if rng.random() < 0.25:
                state = 1 - state
            value = None if rng.random() < 0.03 else state
            rows.append((unit, t, value))
    return rows


def _by_unit(rows):
    units: dict = {}
    for u, t, d in sorted(rows, key=lambda r: (r[0], r[1])):
        units.setdefault(u, []).append((t, d))
    return units


def _expected_flags(rows):
    out = {}
    for u, seq in _by_unit(rows).items():
        ds = [d for _, d in seq]
        for i, (t, _d) in enumerate(seq):
            def at(k):
                j = i + k
                return ds[j] if 0 <= j < len(ds) else None

            def all_eq(ks, v):
                return all(at(k) == v for k in ks)

            f = {}
            for k in range(1, 5):
                f[f"mpprior{k}"] = all_eq(range(0, k), 0) and at(k) == 1
            f["mpprior5"] = all_eq(range(0, 6), 0)
            conn = []
            for k in range(1, 5):
                c = all_eq([-j for j in range(0, k)], 1) and at(-k) == 0
                f[f"mpconn{k}"] = c
                conn.append(c)
            f["mpconn5"] = at(0) == 1 and not any(conn)
            for k in range(1, 4):
                f[f"mppost{k}"] = all_eq([-j for j in range(0, k)], 0) and at(-k) == 1
            f["mppost4"] = all_eq([-j for j in range(0, 5)], 0)
            out[(u, t)] = {k: int(v) for k, v in f.items()}
    return out


def test_event_flags_match_loops(spark):
    rows = _panel()
    df = spark.createDataFrame(rows, "unit long, year int, d int")
    flagged = event_flags(df, "d", "unit", "year")
    names = [c for c in flagged.columns if c.startswith("mp")]
    want = _expected_flags(rows)
    got = {(r["unit"], r["year"]): {k: r[k] for k in names} for r in flagged.collect()}
    assert got == want


def test_lags_count_rows_not_years(spark):
    rows = _panel()
    df = spark.createDataFrame(rows, "unit long, year int, d int")
    got = {(r[0], r[1]): r[2:] for r in rows_of(add_lags(df, "d", "unit", "year", [1, 2]).select(
        "unit", "year", *[c for c in add_lags(df, "d", "unit", "year", [1, 2]).columns if c not in
                         ("unit", "year", "d")]))}
    for u, seq in _by_unit(rows).items():
        for i, (t, _d) in enumerate(seq):
            lag1 = seq[i - 1][1] if i >= 1 else None
            lag2 = seq[i - 2][1] if i >= 2 else None
            assert got[(u, t)] == (lag1, lag2)


def test_spells_are_runs_of_treated_rows(spark):
    rows = _panel()
    df = spark.createDataFrame(rows, "unit long, year int, d int")
    want = []
    for u, seq in _by_unit(rows).items():
        run, no = [], 0
        for t, d in seq + [(None, 0)]:
            if d == 1:
                run.append(t)
            elif run:
                no += 1
                want.append((u, no, run[0], run[-1], len(run)))
                run = []
    got = rows_of(treatment_spells(df, "d", "unit", "year").select(
        "unit", "spell_no", "first_year", "last_year", "n_rows"))
    assert sorted(got) == sorted(want)
