"""Stata files of every supported format, and the load job on small files that the test writes."""

from __future__ import annotations

import os
import struct

import numpy as np
import pandas as pd
import pytest

from panelkit.plans.loading import PANEL_SCHEMA, build_panel_from_files
from panelkit.sources.sinks import read_stored_table, store_table
from panelkit.sources.stata import read_stata

COLUMNS = [part.split()[0] for part in PANEL_SCHEMA.split(", ")]


@pytest.mark.parametrize("version", [114, 117, 118])
@pytest.mark.parametrize("byteorder", ["little", "big"])
def test_stata_values_survive(spark, scratch, version, byteorder):
    rows = pd.DataFrame({"name": ["Zoé", "", "b"], "i1": np.array([1, -2, 100], "int8"), "i2": np.array([5, 6, -7], "int16"),
                         "i4": np.array([70000, 0, -1], "int32"), "f4": np.array([0.5, np.nan, 2], "float32"),
                         "f8": [1.25, -1e300, np.nan]})
    rows.to_stata(f"{scratch}/a.dta", write_index=False, version=version, byteorder=byteorder,
                  variable_labels={"i1": "a label"}, data_label="made for this test")
    got = [tuple(r) for r in read_stata(spark, scratch, records_per_partition=2).collect()]
    assert sorted(got, key=repr) == sorted([
        ("Zoé", 1, 5, 70000, 0.5, 1.25), ("", -2, 6, 0, None, -1e300), ("b", 100, -7, -1, 2.0, None)], key=repr)


@pytest.mark.parametrize("version", [114, 118])
def test_stata_rejects_short_files_and_other_formats(spark, scratch, version):
    pd.DataFrame({"v": np.arange(500.0)}).to_stata(f"{scratch}/whole.dta", write_index=False, version=version)
    with open(f"{scratch}/whole.dta", "rb") as file:
        whole = file.read()

    def read(name: str, content: bytes) -> int:
        with open(f"{scratch}/{name}.dta", "wb") as file:
            file.write(content)
        return len(read_stata(spark, f"{scratch}/{name}.dta").collect())

    assert read("copy", whole) == 500
    with pytest.raises(Exception, match="ends before"):
        read("short", whole[:-1000])
    with pytest.raises(Exception, match="header"):
        read("shorter", whole[:150])
    with pytest.raises(Exception, match="not supported"):
        read("older", b"\x69" + whole[1:] if version == 114 else whole.replace(b"<release>118", b"<release>119"))
    with pytest.raises(Exception, match="not supported"):
        read("empty", b"")


def _write_inputs(folder: str, panel: list[tuple], streets: list[tuple]) -> list[str]:
    """Made-up cities: ``panel`` as (code, year, fsj2), ``streets`` as (flag, id, name, ws)."""
    folders = [f"{folder}/{kind}" for kind in ("panel", "names", "streets")]
    for f in folders:
        os.makedirs(f)
    for version, part in ((114, panel[::2]), (118, panel[1::2])):
        rows = pd.DataFrame(np.nan, index=range(len(part)), columns=COLUMNS)
        rows[["city_code", "year", "fsj2"]] = np.array(part, float).reshape(-1, 3)
        rows.to_stata(f"{folders[0]}/{version}.dta", write_index=False, version=version)
    with open(f"{folders[1]}/names.csv", "w") as file:
        file.write('city_code,cityname_en,cityname_caps\n1,Alba,"ALBA "\n2,Berin,BERIN\n')
    fields = [("segment_id", b"N", 8), ("pinyin", b"C", 12), ("length_m", b"N", 8), ("width_m", b"N", 8), ("ws", b"N", 8)]
    head = struct.pack("<B3BIHH20x", 3, 120, 1, 1, len(streets), 32 * 6 + 1, 45)
    head += b"".join(struct.pack("<11sc4xBB14x", n.encode(), kind, width, 0) for n, kind, width in fields) + b"\r"
    body = "".join(f"{flag}{i:8d}{name:<12}{10:8d}{2:8d}{ws:8d}" for flag, i, name, ws in streets)
    with open(f"{folders[2]}/streets.dbf", "wb") as file:
        file.write(head + body.encode())
    return folders


def test_load_job_counts_links_and_keeps_the_old_panel_on_errors(spark, scratch):
    aliases = spark.createDataFrame([], "raw_name string, clean_name string, side string")
    panel = [(1, 2003, 0), (1, 2004, 0), (2, 2003, 0), (3, 2003, 0), (4, 2003, 1)]
    streets = [(" ", 1, "Alba Shi", 40), (" ", 1, "Alba Shi", 40), (" ", 2, "Alba Shi", 60), ("*", 3, "Berin Shi", 10)]
    folders = _write_inputs(scratch, panel, streets)
    stored = f"{scratch}/stored"
    want = {"panel_read": 5, "names_read": 2, "streets_read": 3, "segments": 2,
            "panel_linked": 4, "panel_named": 3, "panel_scored": 2}
    for _ in range(2):  # a rerun replaces the stored panel
        assert dict(build_panel_from_files(spark, *folders, aliases, stored).collect()) == want
        rows = read_stored_table(spark, stored).select("city_code", "year", "cityname_en", "ws_mean").collect()
        assert sorted(map(tuple, rows), key=repr) == sorted(
            [(1, 2003, "Alba", 50.0), (1, 2004, "Alba", 50.0), (2, 2003, "Berin", None), (3, 2003, None, None)], key=repr)
    with open(f"{folders[0]}/114.dta", "rb") as file:
        cut = file.read()[:-8]
    with open(f"{folders[0]}/114.dta", "wb") as file:
        file.write(cut)
    with pytest.raises(Exception, match="ends before"):
        build_panel_from_files(spark, *folders, aliases, stored)
    assert read_stored_table(spark, stored).count() == 4


def test_unfinished_versions_are_skipped(spark, scratch):
    store_table(spark.range(3), scratch)
    os.makedirs(f"{scratch}/v=1")  # what a write that was cut off leaves
    assert read_stored_table(spark, scratch).count() == 3
    store_table(spark.range(5), scratch)
    assert read_stored_table(spark, scratch).count() == 5
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, f"{scratch}/none")
