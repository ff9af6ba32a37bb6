"""The load job: from the files as delivered to the stored linked panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.keys import city_walk_scores
from panelkit.operators.link import link_panel
from panelkit.plans.study import UNIT
from panelkit.session import new_scratch_path
from panelkit.sources.csv_lookup import read_city_names_csv
from panelkit.sources.dbf import read_dbf
from panelkit.sources.sinks import store_table, write_table
from panelkit.sources.stata import read_stata

PANEL_SCHEMA = (
    "city_code bigint, year int, pro_code int, fsj2 int, mayor_promotion3y int, mayor_plan int, "
    "gender2 double, race6 double, mayor_age double, mayor_c_edu double, mayor_c_central_exp double, "
    "mayor_c_prov_exp double, mayor_c_county_exp double, mayor_c_soe_exp double, "
    "mayor_c_univ_exp double, mayor_c_league double, mayor_connection_work double, lpop_1 double, "
    "lgdp_1 double, lrev_1 double, grp_growth_1 double, per_pop double, gdp double, rev double, "
    "grp_growth double, grp_per double, inv1_per double, land_per double, rev_per double, "
    "per_pop_1 double, per_pop_2 double, grp_1 double, grp_2 double, budget_income_1 double, "
    "budget_income_2 double, grp_per_1 double, area_total double, lnarea double, uerate double, "
    "land_price double, area_plot double, value_plot double"
)
STREET_SCHEMA = "segment_id bigint, pinyin binary, length_m double, width_m double, ws double"


def _counted(stage: str, rows: DataFrame, count: F.Column | None = None) -> DataFrame:
    count = F.count(F.lit(1)) if count is None else count
    return rows.agg(count.cast("long").alias("n_rows")).select(F.lit(stage).alias("stage"), "n_rows")


def build_panel_from_files(spark: SparkSession, panel_dir: str, names_dir: str, street_dir: str,
                           aliases: DataFrame, stored_dir: str, pad_byte: int = 0x20) -> DataFrame:
    """Read the study's files, link them, store the linked panel and count the rows of every stage.

    ``panel_dir`` holds Stata files, ``names_dir`` CSV files and ``street_dir`` dBase files whose
    text is filled up with ``pad_byte``. The linked panel becomes the newest version of the table in
    ``stored_dir``. A file of an unsupported format, or one that ends too early, fails the
    job before that, so readers keep the earlier panel.

    Returns ``stage`` and ``n_rows``: rows read from each source (``panel_read``, ``names_read``,
    ``streets_read``; records marked deleted are not read), distinct ``segments``, rows of the
    stored panel (``panel_linked``), and those with a lookup row (``panel_named``) and with a
    walk score (``panel_scored``). Empty inputs count 0.
    """
    # Each file is decoded once; counting and linking read the columns they need from Parquet.
    panel = write_table(read_stata(spark, panel_dir, schema=PANEL_SCHEMA), new_scratch_path(spark, "panel"))
    names = write_table(read_city_names_csv(spark, names_dir), new_scratch_path(spark, "names"))
    streets = write_table(read_dbf(spark, street_dir, schema=STREET_SCHEMA, pad_byte=pad_byte),
                          new_scratch_path(spark, "streets"))
    scores = city_walk_scores(streets.withColumn("record_deleted", F.lit(False)), aliases)
    linked = store_table(link_panel(panel, names, aliases, scores, keep=F.col("fsj2") == 0), stored_dir)
    stages = [
        _counted("panel_read", panel),
        _counted("names_read", names),
        _counted("streets_read", streets),
        _counted("segments", streets, F.count_distinct("segment_id")),
        _counted("panel_linked", linked),
        _counted("panel_named", linked.join(names.select(UNIT), UNIT, "left_semi")),
        _counted("panel_scored", linked.filter("ws_mean_w is not null or ws_mean is not null")),
    ]
    found = stages[0]
    for stage in stages[1:]:
        found = found.unionByName(stage)
    return found
