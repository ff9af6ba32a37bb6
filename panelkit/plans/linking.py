"""Jobs that clean keys, score cities and link the panel.

Each job takes the session and the folder holding the study's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import repair_encoding
from panelkit.operators import keys as K
from panelkit.operators import link as L
from panelkit.plans.study import PROVINCE, TIME, UNIT, is_eligible, linked_panel, table, walk_scores


def repair_name_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw street-name bytes as text, invalid bytes written as ``<XX>``."""
    street = table(spark, base_dir, "street_segments")
    return street.select("segment_id", repair_encoding("pinyin").alias("pinyin_text"))


def deduplicate_street_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per segment id; repeated loads are exact copies."""
    return K.deduplicate_segments(table(spark, base_dir, "street_segments"))


def clean_street_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per live segment with its city key, area weight and score."""
    return K.clean_street_keys(table(spark, base_dir, "street_segments"),
                               table(spark, base_dir, "name_aliases"))


def city_walk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict area-weighted and plain mean walk score per city key."""
    return walk_scores(spark, base_dir)


def lookup_name_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching key of every lookup row."""
    return K.lookup_name_keys(table(spark, base_dir, "city_names"),
                              table(spark, base_dir, "name_aliases"))


def link_city_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-vice-province city-year with its name and city walk scores."""
    return linked_panel(spark, base_dir)


def city_year_scores_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city-year: was a name found, a score found, and is it eligible."""
    linked = linked_panel(spark, base_dir, found_flag="has_name")
    return linked.select(
        UNIT, TIME, "has_name",
        (F.col("ws_mean_w").isNotNull() | F.col("ws_mean").isNotNull()).alias("has_score"),
        is_eligible().alias("eligible"),
    )


def walk_score_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area-weighted walk score of every province over the streets of its linked cities.

    Street rows are summed per city key before the join, so the large table is shuffled as
    one partial row per key and task. A key that two cities of a province share counts once.
    """
    cities = linked_panel(spark, base_dir, with_scores=False).select(PROVINCE, "name_key", UNIT).distinct()
    streets = (clean_street_keys(spark, base_dir).filter(F.col("weight").isNotNull() & F.col("ws").isNotNull())
               .groupBy("city_key").agg(F.sum(F.col("weight") * F.col("ws")).alias("scored"),
                                        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("segments")))
    by_key = cities.groupBy(PROVINCE, "name_key").agg(F.count(F.lit(1)).alias("cities"))
    found = by_key.join(streets, F.col("name_key") == F.col("city_key"), "left")
    scores = found.groupBy(PROVINCE).agg(
        F.try_divide(F.sum("scored"), F.sum("weight")).alias("ws_mean_w"),
        F.coalesce(F.sum("segments"), F.lit(0)).alias("n_segments"))
    used = cities.join(streets, F.col("name_key") == F.col("city_key"), "left_semi").groupBy(PROVINCE).agg(
        F.count_distinct(UNIT).alias("n_cities"))
    return scores.join(used, PROVINCE, "left").select(
        PROVINCE, "ws_mean_w", F.coalesce("n_cities", F.lit(0)).cast("long").alias("n_cities"), "n_segments")


def join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel cities (non-vice-province) with no lookup row or no street match."""
    return L.join_coverage(
        table(spark, base_dir, "city_panel"), table(spark, base_dir, "city_names"),
        table(spark, base_dir, "name_aliases"), walk_scores(spark, base_dir),
        keep=F.col("fsj2") == 0,
    )


def name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup names shared by two or more codes."""
    return L.name_collisions(table(spark, base_dir, "city_names"),
                             table(spark, base_dir, "name_aliases"))


def suggest_name_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling fixes for panel cities without street scores: unused street keys at most one character away."""
    streets = (clean_street_keys(spark, base_dir).filter("city_key is not null")
               .groupBy(F.col("city_key").alias("street_key")).agg(F.count(F.lit(1)).alias("n_segments")))
    names = linked_panel(spark, base_dir, with_scores=False).select("name_key").dropna().distinct()
    known = lookup_name_keys(spark, base_dir).select("name_key")
    open_names = names.join(streets, F.col("name_key") == F.col("street_key"), "left_anti")
    open_keys = streets.join(known, F.col("name_key") == F.col("street_key"), "left_anti")
    return L.suggest_aliases(open_names, open_keys).select("name_key", "street_key", "edits", "n_segments")
