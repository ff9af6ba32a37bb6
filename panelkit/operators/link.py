"""Linking the panel to its lookup names and detail scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import trim_key
from panelkit.operators.keys import lookup_name_keys

# Score columns the linked panel carries from the per-key street scores.
SCORE_COLUMNS = ("ws_mean_w", "ws_mean")


def link_panel(
    panel: DataFrame,
    names: DataFrame,
    aliases: DataFrame,
    scores: DataFrame | None,
    keep: F.Column | None = None,
    found_flag: str | None = None,
) -> DataFrame:
    """Left-join every panel row to its name, then to the scores of that name.

    The name join is on ``city_code``; the score join is null-safe on the
    cleaned name (``name_key`` against ``city_key``), so rows without a lookup
    row take the null street key's scores. Without ``scores`` that join and the
    score columns are left out, so the street table is not read. ``keep`` filters panel rows; it is
    pushed below both joins. Both right sides are reduced to one row per key
    first, so the panel's row count never changes. ``found_flag`` names an
    extra boolean column telling whether a lookup row was found.
    """
    if keep is not None:
        panel = panel.filter(keep)
    lookup = lookup_name_keys(names, aliases).join(
        names.select("city_code", "cityname_en"), "city_code"
    ).withColumn("_found", F.lit(True))
    named = panel.join(lookup, "city_code", "left")
    extra = [F.coalesce(F.col("_found"), F.lit(False)).alias(found_flag)] if found_flag else []
    if scores is None:
        return named.select(*panel.columns, "cityname_en", "name_key", *extra)
    sc = scores.select(F.col("city_key"), *SCORE_COLUMNS)
    linked = named.join(sc, named["name_key"].eqNullSafe(sc["city_key"]), "left")
    return linked.select(*panel.columns, "cityname_en", "name_key", *SCORE_COLUMNS, *extra)


def join_coverage(
    panel: DataFrame, names: DataFrame, aliases: DataFrame, scores: DataFrame,
    keep: F.Column | None = None,
) -> DataFrame:
    """Panel units whose name has no lookup row or matches no street key."""
    if keep is not None:
        panel = panel.filter(keep)
    units = panel.select("city_code").distinct()
    keys = lookup_name_keys(names, aliases)
    street_keys = scores.filter(F.col("city_key").isNotNull()).select(
        F.col("city_key").alias("name_key"), F.lit(True).alias("_hit")
    )
    looked = units.join(keys.withColumn("_has_name", F.lit(True)), "city_code", "left")
    hit = looked.join(street_keys, "name_key", "left")
    reason = F.when(F.col("_has_name").isNull(), F.lit("no_lookup")).when(
        F.col("_hit").isNull(), F.lit("no_streets")
    )
    return hit.select("city_code", "name_key", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def name_collisions(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleaned names held by two or more codes, with the codes in order."""
    keys = lookup_name_keys(names, aliases).filter(F.col("name_key").isNotNull())
    return (
        keys.groupBy("name_key")
        .agg(F.array_sort(F.collect_set("city_code")).alias("codes"))
        .withColumn("n_codes", F.size("codes").cast("long"))
        .filter(F.col("n_codes") >= 2)
        .select("name_key", "n_codes", "codes")
    )


def suggest_aliases(open_names: DataFrame, open_keys: DataFrame) -> DataFrame:
    """Pairs of ``name_key`` and ``street_key`` that are equal or one character apart.

    Two names are at most one inserted, deleted or replaced character apart only if they agree in one of
    their variants: the name itself or the name less one character. The join is on these variants, so
    names are never compared all with all. Street keys are compared without white space at their ends.
    """
    def variants(text: F.Column) -> F.Column:
        places = F.sequence(F.lit(0), F.length(text))
        return F.explode(F.array_distinct(F.transform(places, lambda i: F.when(i == 0, text).otherwise(
            F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))))

    keys = open_keys.withColumn("_trimmed", trim_key(F.col("street_key")))
    pairs = (open_names.withColumn("_variant", variants(F.col("name_key")))
             .join(keys.withColumn("_variant", variants(F.col("_trimmed"))), "_variant"))
    edits = F.levenshtein("name_key", "_trimmed")
    return pairs.withColumn("edits", edits).filter("edits <= 1").drop("_variant", "_trimmed").distinct()
