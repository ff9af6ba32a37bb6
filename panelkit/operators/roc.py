"""Exact ROC curves and areas without gathering the scores on one task.

Scores are first reduced to one row per distinct score with its positive
and negative counts (partial aggregation). Cumulative counts in descending
score order come from ``running_totals``, which range-partitions the distinct
scores and adds per-range offsets, so no global window is used. Each point's
threshold is the midpoint to the next lower distinct score, found with an
equi-join on position rather than a global ``lead``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from panelkit.operators.ordering import running_totals


def _ranked(pairs: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    clean = pairs.select(F.col(label).alias("_y"), F.col(score).cast("double").alias("_s")).dropna()
    per_score = clean.groupBy("_s").agg(
        F.count_if(F.col("_y") == positive).cast("double").alias("_pos"),
        F.count_if(F.col("_y") != positive).cast("double").alias("_neg"),
    )
    return running_totals(per_score, [F.desc("_s")], ["_pos", "_neg"], position="_idx")


def roc_from_ranked(ranked: DataFrame) -> DataFrame:
    spark = ranked.sparkSession
    totals = ranked.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).first()
    p, n = float(totals["p"] or 0.0), float(totals["n"] or 0.0)
    following = ranked.select((F.col("_idx") - 1).alias("_idx"), F.col("_s").alias("_next"))
    points = ranked.join(following, "_idx", "left").select(
        F.when(F.col("_next").isNull(), F.lit(float("-inf")))
        .otherwise((F.col("_s") + F.col("_next")) / 2.0).alias("threshold"),
        F.try_divide(F.col("cum__neg"), F.lit(n)).alias("fpr"),
        F.try_divide(F.col("cum__pos"), F.lit(p)).alias("tpr"),
    )
    schema = StructType([StructField("threshold", DoubleType()), StructField("fpr", DoubleType()),
                         StructField("tpr", DoubleType())])
    ends = [(float("inf"), 0.0 if n else None, 0.0 if p else None)]
    if not p and not n:  # no point stands at the lower end
        ends.append((float("-inf"), None, None))
    return points.unionByName(spark.createDataFrame(ends, schema))


def auc_from_ranked(ranked: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting half."""
    agg = ranked.agg(
        F.sum("_pos").alias("p"), F.sum("_neg").alias("n"),
        F.sum(F.col("_neg") * (F.col("cum__pos") - F.col("_pos") / 2.0)).alias("_wins"),
    )
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("_wins") / (F.col("p") * F.col("n")))
    return agg.select(
        auc.alias("auc"),
        (F.coalesce(F.col("p"), F.lit(0.0)) + F.coalesce(F.col("n"), F.lit(0.0))).cast("long").alias("n_obs"),
        F.coalesce(F.col("p"), F.lit(0.0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n"), F.lit(0.0)).cast("long").alias("n_neg"),
    )


def roc_curve(pairs: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """``threshold, fpr, tpr``: -inf, midpoints between distinct scores, +inf."""
    return roc_from_ranked(_ranked(pairs, label, score, positive))


def roc_auc(pairs: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """``auc, n_obs, n_pos, n_neg`` over pairs with both values present."""
    return auc_from_ranked(_ranked(pairs, label, score, positive))


def roc_with_auc(pairs: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """Curve points with the model's area repeated on each row."""
    ranked = _ranked(pairs, label, score, positive)
    auc = auc_from_ranked(ranked).first()["auc"]
    return roc_from_ranked(ranked).withColumn("auc", F.lit(auc).cast(DoubleType()))


def _median(ranked: DataFrame, count: str) -> float | None:
    """Median score of the rows counted in ``count``, from the running counts."""
    n = int(ranked.agg(F.sum(count)).first()[0] or 0)
    if n == 0:
        return None
    middles = [F.max(F.when(F.col(f"cum_{count}") >= k, F.col("_s"))) for k in ((n + 1) // 2, n // 2 + 1)]
    low, high = ranked.agg(*[m.alias(f"m{i}") for i, m in enumerate(middles)]).first()
    return (low + high) / 2


def directed_roc(pairs: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """ROC curve whose direction follows the medians of the two classes.

    If the negatives' median score is the higher one, low scores call a row positive.
    Returns ``threshold, fpr, tpr, higher_is_positive, auc, n_obs``; the last three repeat.
    """
    ranked = _ranked(pairs, label, score, positive)
    positives, negatives = _median(ranked, "_pos"), _median(ranked, "_neg")
    rising = positives is None or negatives is None or negatives <= positives
    if not rising:
        ranked = _ranked(pairs.withColumn(score, -F.col(score)), label, score, positive)
    area = auc_from_ranked(ranked).first()
    threshold = F.col("threshold") if rising else -F.col("threshold")
    return roc_from_ranked(ranked).select(
        threshold.alias("threshold"), "fpr", "tpr", F.lit(rising).alias("higher_is_positive"),
        F.lit(area["auc"]).cast(DoubleType()).alias("auc"), F.lit(area["n_obs"]).cast("long").alias("n_obs"))


def auc_difference(pairs: DataFrame, label: str, scores: tuple[str, str], positive=1) -> DataFrame:
    """Test whether two scores of the same rows have the same area under the ROC curve.

    A row's placement is the share of the other class that its score beats, ties counting half. Each area is
    the mean placement of the positives, and the variance of the placements' differences gives the error. A score
    whose negatives have the higher median counts in reverse. Rows missing the label or a score are left out.

    One row: ``auc_first, auc_second, difference, std_error, z_stat, p_value, n_pos, n_neg``. Areas are null if a
    class is empty, the error if one has a single row, the test if the error is zero.
    """
    rows = pairs.select((F.col(label) == positive).alias("pos"), *[F.col(s).cast("double").alias(f"s{k}") for k, s in enumerate(scores)]).dropna()
    for k in (0, 1):
        ranked = _ranked(rows, "pos", f"s{k}", True)
        positives, negatives = _median(ranked, "_pos"), _median(ranked, "_neg")
        if positives is not None and negatives is not None and negatives > positives:
            rows = rows.withColumn(f"s{k}", -F.col(f"s{k}"))
            ranked = _ranked(rows, "pos", f"s{k}", True)
        total = ranked.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).first()
        beaten = F.try_divide(F.lit(total["n"]) - F.col("cum__neg") + F.col("_neg") / 2, F.lit(total["n"]))
        placed = ranked.select(F.col("_s").alias(f"s{k}"), beaten.alias(f"p{k}"),
                               F.try_divide(F.col("cum__pos") - F.col("_pos") / 2, F.lit(total["p"])).alias(f"n{k}"))
        rows = rows.join(placed, f"s{k}")
    value = [F.when(F.col("pos"), F.col(f"p{k}")).otherwise(F.col(f"n{k}")) for k in (0, 1)]
    found = {r["pos"]: r for r in rows.groupBy("pos").agg(
        F.count(F.lit(1)).alias("n"), F.avg(value[0]).alias("a"), F.avg(value[1]).alias("b"), F.var_samp(value[0] - value[1]).alias("v")).collect()}
    n_pos, n_neg = (found[side]["n"] if side in found else 0 for side in (True, False))
    first = second = difference = error = z = p = None
    if n_pos and n_neg:
        first, second = found[True]["a"], found[True]["b"]
        difference = first - second
        if n_pos > 1 and n_neg > 1:
            error = math.sqrt(found[True]["v"] / n_pos + found[False]["v"] / n_neg)
            if error > 0:
                z = difference / error
                p = math.erfc(abs(z) / math.sqrt(2))
    return pairs.sparkSession.createDataFrame(
        [(first, second, difference, error, z, p, n_pos, n_neg)], "auc_first double, auc_second double, difference double, "
        "std_error double, z_stat double, p_value double, n_pos long, n_neg long")


AUC_SCHEMA = StructType([StructField("auc", DoubleType()), StructField("n_obs", LongType()),
                         StructField("n_pos", LongType()), StructField("n_neg", LongType())])


def auc_by_group(pairs: DataFrame, group: str, label: str, score: str, positive=1) -> DataFrame:
    """The area under each group's ROC curve (``auc``), null where a label is missing.

    One order over all groups gives every group's running counts, so a large group
    stays spread over its range partitions. Rows without label or score do not count.
    """
    counts = pairs.dropna(subset=[group, label, score]).groupBy(group, score).agg(
        F.count_if(F.col(label) == positive).cast("double").alias("_pos"),
        F.count_if(F.col(label) != positive).cast("double").alias("_neg"))
    ranked = running_totals(counts, [F.asc(group), F.desc(score)], ["_pos"])
    sums = ranked.groupBy(group).agg(
        F.sum("_pos").alias("p"), F.sum("_neg").alias("n"), F.min(F.col("cum__pos") - F.col("_pos")).alias("_before"),
        F.sum(F.col("_neg") * (F.col("cum__pos") - F.col("_pos") / 2.0)).alias("_wins"))
    wins = F.col("_wins") - F.col("_before") * F.col("n")
    return sums.select(group, F.when((F.col("p") > 0) & (F.col("n") > 0), wins / (F.col("p") * F.col("n"))).alias("auc"))
