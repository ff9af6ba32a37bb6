"""Matching keys for street rows and lookup names, and the per-key scores.

The street survey is the large table. Its rows are reduced by key with
partial (map-side) aggregation before anything is joined, so a city holding a
large share of all rows costs no more than any other city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import (
    apply_aliases,
    repair_encoding,
    strip_token,
    trim_key,
    upper_key,
)

# Suffix the survey appends to city names ("city" in pinyin); removed wherever it occurs.
CITY_SUFFIX = " SHI"


def deduplicate_segments(street: DataFrame) -> DataFrame:
    """One row per ``segment_id``; repeated loads of a segment are copies."""
    return street.dropDuplicates(["segment_id"])


# Street columns the key and score computations read.
MEASURES = ("segment_id", "pinyin", "length_m", "width_m", "ws")


def live_segments(street: DataFrame, columns=MEASURES) -> DataFrame:
    """Distinct segments that are not marked deleted, with ``columns``.

    Rows sharing a ``segment_id`` are copies, so distinct rows over the
    needed columns are the distinct segments; this is a hash aggregate with
    map-side reduction, which keeps the shuffle small when copies are many.
    """
    return street.filter(~F.col("record_deleted")).select(*columns).distinct()


def street_prekey(pinyin: str = "pinyin"):
    """Street key before aliases: repaired, upper-cased, suffix deleted."""
    return strip_token(upper_key(repair_encoding(pinyin)), CITY_SUFFIX)


def name_keys(pinyin_values: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(pinyin, city_key)`` for distinct raw names: decode, clean, alias.

    Working on distinct raw names keeps the Python decoding and the alias
    join off the row-level data: a city's name appears once here however
    many street rows carry it.
    """
    keyed = pinyin_values.select("pinyin", street_prekey().alias("city_key"))
    return apply_aliases(keyed, "city_key", aliases, "street")


def clean_street_keys(street: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per live segment with its city key, area weight and score.

    Keys are computed once per distinct raw name and joined back on the raw
    bytes; the planner broadcasts that small table, so the hot city is never
    gathered on one task.
    """
    live = live_segments(street).select(
        "segment_id", "pinyin",
        (F.col("length_m") * F.col("width_m")).alias("weight"),
        "ws",
    )
    names = street.select(F.col("pinyin").alias("_raw")).distinct()
    keys = name_keys(names.withColumnRenamed("_raw", "pinyin"), aliases).withColumnRenamed("pinyin", "_raw")
    joined = live.join(keys, live["pinyin"].eqNullSafe(keys["_raw"]), "left")
    return joined.select("segment_id", "city_key", "weight", "ws")


def partial_scores(df: DataFrame, key: str) -> DataFrame:
    """Mergeable per-key sums behind the strict walk-score means."""
    w, ws = F.col("weight"), F.col("ws")
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.count_if(w.isNull()).alias("n_null_w"),
        F.count_if((w != 0) & ws.isNull()).alias("n_bad_w"),
        F.count_if(ws.isNull()).alias("n_null_ws"),
        F.sum(w * ws).alias("sum_wx"),
        F.sum(w).alias("sum_w"),
        F.sum(ws).alias("sum_ws"),
    )


def finish_scores(parts: DataFrame, key: str) -> DataFrame:
    """Merge partial sums per ``key`` and apply the strict null rules."""
    merged = parts.groupBy(key).agg(
        *[F.sum(c).alias(c) for c in
          ("n_segments", "n_null_w", "n_bad_w", "n_null_ws", "sum_wx", "sum_w", "sum_ws")]
    )
    strict_w = (F.col("n_null_w") == 0) & (F.col("n_bad_w") == 0) & (F.col("sum_w") != 0)
    return merged.select(
        F.col(key).alias("city_key"),
        F.when(strict_w, F.col("sum_wx") / F.col("sum_w")).alias("ws_mean_w"),
        F.when(F.col("n_null_ws") == 0, F.col("sum_ws") / F.col("n_segments")).alias("ws_mean"),
        F.col("n_segments").cast("long").alias("n_segments"),
    )


def city_walk_scores(street: DataFrame, aliases: DataFrame) -> DataFrame:
    """Area-weighted and plain mean walk score per city key, strict on nulls.

    ``ws_mean_w`` is null when a weight is null, a row of non-zero weight has
    no score, or the weights sum to zero; ``ws_mean`` is null when any score
    of the key is null. Live segments are first reduced by their raw name
    with partial (map-side) sums, so a city holding a large share of the
    rows costs no more than any other. Keys are then derived on that small
    table, aliases applied, and the partial sums merged per final key.
    """
    rows = live_segments(street).select(
        "pinyin",
        (F.col("length_m") * F.col("width_m")).alias("weight"),
        "ws",
    )
    per_name = partial_scores(rows, "pinyin")
    keyed = per_name.withColumn("city_key", street_prekey()).drop("pinyin")
    keyed = apply_aliases(keyed, "city_key", aliases, "street")
    return finish_scores(keyed, "city_key")


def scores_from_keys(keys: DataFrame) -> DataFrame:
    """Per-key scores from rows shaped like ``clean_street_keys``."""
    return finish_scores(partial_scores(keys, "city_key"), "city_key")


def lookup_name_keys(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(city_code, name_key)``: trimmed capitalised name, then aliases once."""
    keyed = names.select("city_code", trim_key(F.col("cityname_caps")).alias("name_key"))
    return apply_aliases(keyed, "name_key", aliases, "lookup").select("city_code", "name_key")
