"""Treatment effects as comparisons between groups of units, each of them visible on its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import new_scratch_path
from panelkit.sources.sinks import write_table


def cohort_effects(panel: DataFrame, outcome: str, treatment: str, unit: str, time: str) -> DataFrame:
    """Effects per treatment cohort and year, compared only with units not yet treated.

    A unit's cohort is its first year with ``treatment`` 1. For cohort ``g`` and year ``t`` the change of
    ``outcome`` since year ``g - 1`` is averaged over the cohort and over the units first treated after both
    ``g`` and ``t``, or never. Units lacking either value are left out. There is one row per cohort and year
    with units on both sides, of the columns ``cohort, year, event_time, n_treated, n_comparison, effect,
    std_error, event_effect``; the error is null if a side has one unit.

    Each unit's rows meet only each other, so the work per unit is the square of its years.
    """
    first = F.min(F.when(F.col(treatment) == 1, F.col(time))).over(Window.partitionBy(unit))
    rows = panel.select(F.col(unit).alias("unit"), F.col(time).cast("int").alias("year"), F.col(outcome).cast("double").alias("value"),
                        first.cast("int").alias("first")).dropna(subset=["unit", "year", "value"])
    base = rows.select("unit", (F.col("year") + 1).alias("cohort"), F.col("value").alias("before"))
    treated = F.col("first") == F.col("cohort")
    waiting = F.col("first").isNull() | (F.col("first") > F.greatest("cohort", "year"))
    pairs = rows.join(base, "unit").filter((F.col("year") != F.col("cohort") - 1) & (treated | waiting))
    change = F.col("value") - F.col("before")
    side = {"treated": F.when(treated, change), "comparison": F.when(~F.coalesce(treated, F.lit(False)), change)}
    cells = pairs.groupBy("cohort", "year").agg(*[f(c).alias(f"{name}_{k}") for k, c in side.items() for name, f in (
        ("n", F.count), ("mean", F.avg), ("var", F.var_samp))]).filter("n_treated > 0 and n_comparison > 0")
    effects = cells.select(
        "cohort", "year", (F.col("year") - F.col("cohort")).alias("event_time"), "n_treated", "n_comparison",
        (F.col("mean_treated") - F.col("mean_comparison")).alias("effect"),
        F.sqrt(F.col("var_treated") / F.col("n_treated") + F.col("var_comparison") / F.col("n_comparison")).alias("std_error"))
    same_time = Window.partitionBy("event_time")
    return effects.withColumn("event_effect", F.sum(F.col("effect") * F.col("n_treated")).over(same_time)
                              / F.sum("n_treated").over(same_time))


def history_comparisons(panel: DataFrame, outcome: str, treatment: str, unit: str, time: str) -> DataFrame:
    """Split the two-way fixed-effects estimate into comparisons of two treatment histories each.

    Only units complete in every period of ``panel`` count. Units with the same history (the treatment values in order
    of time, joined) form a group. For two groups the estimate depends on their mean outcomes alone: it is the slope
    of the outcome's difference on the treatment's difference over time. ``weight`` is the comparison's share of all
    treatment variation, so the weighted estimates add up to the estimate on all these rows.

    Groups are formed before they are compared, so pairs number the square of the histories and not of the units.
    """
    spark = panel.sparkSession
    periods = panel.select(time).distinct().count()
    series = panel.select(unit, time, F.col(outcome).cast("double").alias("y"), F.col(treatment).cast("double").alias("d")).dropna()
    units = series.groupBy(unit).agg(F.array_sort(F.collect_list(F.struct(time, "d", "y"))).alias("s")).filter(F.size("s") == periods)
    units = units.select(F.array_join(F.transform("s.d", lambda d: d.cast("int").cast("string")), "").alias("history"), F.col("s.d").alias("d"),
                         F.posexplode("s.y").alias("place", "y"))
    means = units.groupBy("history", "place").agg(F.first("d").alias("d"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n"))
    groups = means.groupBy("history").agg(
        F.first("d").alias("d"), F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "y")))["y"].alias("y"))
    groups = write_table(groups, new_scratch_path(spark, "histories"))

    def less_mean(values: Column) -> Column:
        mean = F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / F.size(values)
        return F.transform(values, lambda v: v - mean)

    def product(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda v, w: v * w), F.lit(0.0), lambda total, v: total + v)

    a, b = (groups.select(*[F.col(c).alias(f"{c}_{side}") for c in groups.columns]) for side in "ab")
    # The histories are few rows but many pairs, so they are dealt to all tasks.
    pairs = a.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).join(b, F.col("history_a") < F.col("history_b")).select(
        "history_a", "history_b", "n_a", "n_b", less_mean(F.zip_with("d_a", "d_b", lambda v, w: v - w)).alias("apart"),
        F.zip_with("y_a", "y_b", lambda v, w: v - w).alias("change"))
    pairs = pairs.withColumn("v", product("apart", "apart")).filter("v > 1e-9")
    # Each pair is compared once, for the total and the result.
    pairs = write_table(pairs.select("history_a", "history_b", "n_a", "n_b", "v", (product("apart", "change") / F.col("v")).alias("estimate")),
                        new_scratch_path(spark, "comparisons"))
    share = F.col("n_a") * F.col("n_b") * F.col("v")
    total = pairs.agg(F.sum(share)).first()[0]
    return pairs.select("history_a", "history_b", "n_a", "n_b", "estimate",
                        (share / F.lit(total)).cast("double").alias("weight"))
