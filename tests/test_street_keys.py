"""Street keys and city walk scores against a plain-Python reading of the rules."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from panelkit.functions.text import decode_escaping
from panelkit.operators.keys import city_walk_scores, clean_street_keys
from tests.helpers import rows_of, same_rows


def _key(raw, aliases: dict):
    if raw is None:
        return None
    key = decode_escaping(raw).upper().replace(" SHI", "")
    return aliases.get(key, key)


def _street_aliases(aliases: pd.DataFrame) -> dict:
    street = aliases[aliases["side"] == "street"]
    return dict(zip(street["raw_name"], street["clean_name"]))


def _expected_keys(street: pd.DataFrame, aliases: pd.DataFrame) -> list[tuple]:
    table = _street_aliases(aliases)
    live = street[~street["record_deleted"]].drop_duplicates("segment_id")
    out = []
    for r in live.itertuples():
        w = None if pd.isna(r.length_m) or pd.isna(r.width_m) else r.length_m * r.width_m
        ws = None if pd.isna(r.ws) else r.ws
        raw = None if r.pinyin is None else bytes(r.pinyin)
        out.append((r.segment_id, _key(raw, table), w, ws))
    return out


def _expected_scores(keys: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for _seg, key, w, ws in keys:
        groups.setdefault(key, []).append((w, ws))
    out = []
    for key, vals in groups.items():
        strict = all(w is not None for w, _ in vals) and all(ws is not None or w == 0 for w, ws in vals)
        sw = sum(w for w, _ in vals if w is not None)
        mean_w = None
        if strict and sw != 0:
            mean_w = sum(w * ws for w, ws in vals if ws is not None) / sw
        scores = [ws for _, ws in vals]
        mean = None if any(s is None for s in scores) else sum(scores) / len(scores)
        out.append((key, mean_w, mean, len(vals)))
    return out


def test_decode_escaping_writes_invalid_bytes_as_hex():
    assert decode_escaping(b"Xi\xa1\xafan Shi") == "Xi<A1><AF>an Shi"
    assert decode_escaping("Ürümqi".encode()) == "Ürümqi"
    assert decode_escaping(b"ok\xff") == "ok<FF>"
    assert decode_escaping(None) is None


def test_small_table_with_odd_rows(spark):
    # Made-up survey rows: repeated segment, deleted row, null name, bad bytes, padding.
    rows = [
        (1, b"Anqing Shi", 10.0, 2.0, 50.0, False),
        (1, b"Anqing Shi", 10.0, 2.0, 50.0, False),
        (2, b"ANQING shi", 5.0, 0.0, None, False),
        (3, b"Xi\xa1\xafan Shi", 4.0, 1.0, 30.0, False),
        (4, b" Anqing Shi\t", 1.0, 1.0, 20.0, False),
        (5, None, 1.0, 1.0, 70.0, False),
        (6, b"Anqing Shi", 1.0, 1.0, 99.0, True),
        (7, b"Baotou Meng", None, 3.0, 40.0, False),
    ]
    street = spark.createDataFrame(
        rows, "segment_id bigint, pinyin binary, length_m double, width_m double, ws double, "
              "record_deleted boolean")
    aliases = spark.createDataFrame(
        [("XI<A1><AF>AN", "XI'AN", "street"), ("XI<A1><AF>AN", "XI'AN", "street"),
         ("BAOTOU MENG", "BAOTOU", "street"), ("ANQING", "WRONG", "lookup")],
        "raw_name string, clean_name string, side string")
    keys = rows_of(clean_street_keys(street, aliases))
    assert sorted(keys, key=lambda r: r[0]) == [
        (1, "ANQING", 20.0, 50.0), (2, "ANQING", 0.0, None), (3, "XI'AN", 4.0, 30.0),
        (4, " ANQING\t", 1.0, 20.0), (5, None, 1.0, 70.0), (7, "BAOTOU", None, 40.0)]
    scores = {r[0]: r[1:] for r in rows_of(city_walk_scores(street, aliases))}
    # A null score with zero weight is ignored by the weighted mean but not by the plain one.
    assert scores["ANQING"] == (50.0, None, 2)
    assert scores["BAOTOU"] == (None, 40.0, 1)
    assert scores[None] == (70.0, 70.0, 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_brute_force_on_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    street_pd = pd.read_parquet(f"{base}/street_segments.parquet")
    aliases_pd = pd.read_parquet(f"{base}/name_aliases.parquet")
    street = spark.read.parquet(f"{base}/street_segments.parquet")
    aliases = spark.read.parquet(f"{base}/name_aliases.parquet")
    want_keys = _expected_keys(street_pd, aliases_pd)
    assert same_rows(rows_of(clean_street_keys(street, aliases)), want_keys, 6)
    got = rows_of(city_walk_scores(street, aliases))
    assert same_rows(got, _expected_scores(want_keys), 6)
    for _key_value, mean_w, mean, _n in got:
        for v in (mean_w, mean):
            assert v is None or (0.0 <= v <= 100.0 and not math.isnan(v))
