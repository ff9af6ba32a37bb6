"""Descriptive jobs: eligibility, summaries, panel shape, walk-score comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import apply_aliases
from panelkit.operators import describe as D
from panelkit.operators import panel as P
from panelkit.operators.keys import clean_street_keys as clean_keys
from panelkit.operators.keys import lookup_name_keys, street_prekey
from panelkit.plans.study import (
    FIRST_YEAR,
    LAST_YEAR,
    ROLES,
    SUMMARY_VARIABLES,
    TIME,
    TREATMENT,
    UNIT,
    eligible_lagged,
    is_eligible,
    linked_panel,
    table,
)


def eligibility_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city-year labelled 'eligible' or 'not eligible' to apply for a subway."""
    panel = table(spark, base_dir, "city_panel")
    return panel.select(UNIT, TIME, P.eligibility_label(is_eligible()).alias("eligibility"))


def eligible_panel_lagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible city-years with last eligible year's infrastructure investment."""
    rows = eligible_lagged(linked_panel(spark, base_dir))
    return rows.select(UNIT, TIME, TREATMENT, "ws_mean", "inv1_per", "lag_inv1_per")


def summary_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, SD and N of the thirteen rescaled study variables, in display order."""
    return D.summary_table(linked_panel(spark, base_dir), SUMMARY_VARIABLES)


def summary_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary split into Outcome, Treatment and Covariate sections."""
    return D.summary_table(linked_panel(spark, base_dir), SUMMARY_VARIABLES, roles=ROLES)


def unpivot_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel in long form, one row per city-year and variable."""
    panel = table(spark, base_dir, "city_panel")
    values = [c for c in panel.columns if c not in (UNIT, TIME, "pro_code")]
    return D.unpivot_long(panel, [UNIT, TIME], values)


def missingness_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of present values in every panel column."""
    panel = table(spark, base_dir, "city_panel")
    return D.missingness(panel, panel.columns)


def panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct cities, time span and eligible cities of the linked panel."""
    linked = linked_panel(spark, base_dir, with_scores=False)
    return linked.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct(UNIT).cast("long").alias("n_units"),
        F.min(TIME).alias("first_year"),
        F.max(TIME).alias("last_year"),
        F.count_distinct(F.when(is_eligible(), F.col(UNIT))).cast("long").alias("n_eligible_units"),
    )


def panel_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: years present, span, gaps and whether all study years are there."""
    return P.panel_balance(table(spark, base_dir, "city_panel"), UNIT, TIME, FIRST_YEAR, LAST_YEAR)


def panel_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment one to four rows back within each city."""
    panel = table(spark, base_dir, "city_panel").select(UNIT, TIME, TREATMENT)
    return P.add_lags(panel, TREATMENT, UNIT, TIME, [1, 2, 3, 4], name="plan_lag{k}")


def panel_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment one to five rows ahead within each city."""
    panel = table(spark, base_dir, "city_panel").select(UNIT, TIME, TREATMENT)
    return P.add_leads(panel, TREATMENT, UNIT, TIME, [1, 2, 3, 4, 5], name="plan_lead{k}")


def sort_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel ordered by city and year, with each row's position."""
    panel = table(spark, base_dir, "city_panel").select(UNIT, TIME)
    return P.sort_panel(panel, UNIT, TIME)


def treatment_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's runs of consecutive treated rows."""
    panel = table(spark, base_dir, "city_panel")
    return P.treatment_spells(panel, TREATMENT, UNIT, TIME)


def walk_score_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of the plain walk score per treatment arm, eligible rows."""
    rows = eligible_lagged(linked_panel(spark, base_dir))
    return D.box_stats(rows, TREATMENT, "ws_mean")


def walk_score_welch_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch t-test of the plain walk score, treated minus untreated, eligible rows."""
    rows = eligible_lagged(linked_panel(spark, base_dir))
    return D.welch_test(rows, TREATMENT, "ws_mean", 1, 0)


def walk_score_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the plain walk score per treatment arm."""
    rows = eligible_lagged(linked_panel(spark, base_dir))
    return D.approx_quantiles(rows, TREATMENT, "ws_mean", [0.25, 0.5, 0.75],
                              ["q1", "median", "q3"], count_name="n")


def city_score_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of street scores per city key."""
    keys = clean_keys(table(spark, base_dir, "street_segments"), table(spark, base_dir, "name_aliases"))
    return D.approx_quantiles(keys, "city_key", "ws", [0.5, 0.9], ["p50", "p90"],
                              count_name="n_segments")


def distinct_street_keys_approx(spark: SparkSession, base_dir: str, rsd: float = 0.008) -> DataFrame:
    """Approximate count of distinct city keys, with the exact live-segment count."""
    keys = clean_keys(table(spark, base_dir, "street_segments"), table(spark, base_dir, "name_aliases"))
    return keys.agg(F.approx_count_distinct("city_key", rsd).cast("long").alias("n_keys"),
                    F.count(F.lit(1)).cast("long").alias("n_rows"))


def street_survey_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the survey's data problems, one row per issue.

    One pass counts the row-level issues; repeats come from an exact distinct
    count of segment ids; unmatched rows are counted per pre-alias key first
    (a small table), so the hot city costs nothing extra.
    """
    street = table(spark, base_dir, "street_segments")
    aliases = table(spark, base_dir, "name_aliases")
    raw = F.col("pinyin")
    row_issues = street.agg(
        F.count_if(F.col("record_deleted")).alias("deleted"),
        (F.count(F.lit(1)) - F.count_distinct("segment_id")).alias("repeat"),
        F.count_if(raw.isNull()).alias("null_name"),
        F.count_if(raw.isNotNull() & ~F.is_valid_utf8(raw)).alias("invalid_utf8"),
        F.count_if(F.col("length_m").isNull() | F.col("width_m").isNull() | F.col("ws").isNull())
        .alias("null_measure"),
        F.count_if(F.col("width_m") == 0).alias("zero_width"),
    )
    per_name = (street.filter(~F.col("record_deleted"))
                .groupBy("pinyin").agg(F.count(F.lit(1)).alias("_n")))
    per_key = per_name.select(street_prekey().alias("city_key"), "_n")
    keyed = apply_aliases(per_key, "city_key", aliases, "street").filter(F.col("city_key").isNotNull())
    lookup = lookup_name_keys(table(spark, base_dir, "city_names"), aliases).filter(
        F.col("name_key").isNotNull()).select(F.col("name_key").alias("city_key")).distinct()
    unmatched = keyed.join(lookup, "city_key", "left_anti").agg(
        F.lit("unmatched").alias("issue"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"))
    issues = ["deleted", "repeat", "null_name", "invalid_utf8", "null_measure", "zero_width"]
    long = row_issues.select(*[F.col(c).cast("long").alias(c) for c in issues]).unpivot(
        [], issues, "issue", "n_rows")
    return long.unionByName(unmatched)
