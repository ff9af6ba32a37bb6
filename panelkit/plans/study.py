"""The city-year subway study: its tables, variables and shared steps.

Operators in ``panelkit.operators`` take column names as arguments; this
module binds them to the study's tables:

* ``city_panel``: one row per city and year (the panel),
* ``street_segments``: street survey rows with a walk score (detail facts),
* ``city_names``: code-to-name lookup,
* ``name_aliases``: spelling fixes applied when names are matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.keys import city_walk_scores
from panelkit.operators.link import link_panel
from panelkit.operators.panel import eligible, lag_after_filter
from panelkit.session import read_table

UNIT, TIME, PROVINCE = "city_code", "year", "pro_code"
OUTCOME = "mayor_promotion3y"
TREATMENT = "mayor_plan"
FIRST_YEAR, LAST_YEAR = 2003, 2016

# The eleven mayor controls of the difference-in-differences fits.
MAYOR_CONTROLS = [
    "gender2", "race6", "mayor_age", "mayor_c_edu", "mayor_c_central_exp",
    "mayor_c_prov_exp", "mayor_c_county_exp", "mayor_c_soe_exp",
    "mayor_c_univ_exp", "mayor_c_league", "mayor_connection_work",
]
# The four lagged city controls.
CITY_CONTROLS = ["lpop_1", "lgdp_1", "lrev_1", "grp_growth_1"]

# The 24 predictors of the treatment-prediction models, in declared order.
PREDICTORS = [
    "per_pop", "per_pop_1", "per_pop_2", "gdp", "grp_1", "grp_2", "rev",
    "budget_income_1", "budget_income_2", "grp_growth", "grp_growth_1",
    "grp_per", "grp_per_1", "area_total", "lnarea", "inv1_per", "lag_inv1_per",
    "land_per", "rev_per", "uerate", "land_price", "area_plot", "value_plot",
    "ws_mean",
]

# Summary variables in display order, with the divisor applied to each.
SUMMARY_VARIABLES = [
    ("mayor_promotion3y", 1), ("mayor_plan", 1), ("gdp", 10), ("grp_per", 1000),
    ("grp_growth", 1), ("rev", 1), ("rev_per", 1000), ("inv1_per", 100),
    ("land_per", 100), ("per_pop", 100), ("mayor_connection_work", 1),
    ("mayor_age", 1), ("ws_mean_w", 1),
]
# Section of each summary variable; all others are covariates.
ROLES = {"mayor_promotion3y": "Outcome", "mayor_plan": "Treatment"}

# Columns of the panel that are 0/1 indicators or integer codes.
INT_COLUMNS = ["year", "pro_code", "fsj2", "mayor_promotion3y", "mayor_plan"]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def walk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key street scores of the study's street survey."""
    return city_walk_scores(table(spark, base_dir, "street_segments"),
                            table(spark, base_dir, "name_aliases"))


def linked_panel(spark: SparkSession, base_dir: str, found_flag: str | None = None,
                 with_scores: bool = True) -> DataFrame:
    """The panel linked to names and street scores, vice-province cities removed.

    ``with_scores=False`` leaves the score columns out and spares reading the street table.
    """
    return link_panel(
        table(spark, base_dir, "city_panel"),
        table(spark, base_dir, "city_names"),
        table(spark, base_dir, "name_aliases"),
        walk_scores(spark, base_dir) if with_scores else None,
        keep=F.col("fsj2") == 0,
        found_flag=found_flag,
    )


def is_eligible() -> F.Column:
    """Eligible to apply for a subway: revenue >= 10, GDP >= 100, population > 300."""
    return eligible("rev", "gdp", "per_pop", 10.0, 100.0, 300.0)


def eligible_lagged(linked: DataFrame) -> DataFrame:
    """Eligible rows with last eligible year's infrastructure investment per person."""
    return lag_after_filter(linked, is_eligible(), "inv1_per", UNIT, TIME, "lag_inv1_per")
