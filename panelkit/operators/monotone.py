"""Monotone regression: the never-falling function of a score that is closest to the labels.

Neighbouring scores whose label means fall are pooled until none do. Pooling first inside ranges of
scores and then across them gives the same blocks as one pass over all scores, because pooled
scores never part again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import scratch_dir, ship_package

#: Ranges that one task pools further at each level.
MERGED = 32


def pool(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """For each element in order, the place of the first element of its block."""
    first: list[int] = []
    weight: list[float] = []
    total: list[float] = []
    for i, (w, s) in enumerate(zip(weights.tolist(), sums.tolist())):
        at = i
        while first and total[-1] * w >= s * weight[-1]:  # the block before has no lower mean
            at, w, s = first.pop(), w + weight.pop(), s + total.pop()
        first.append(at)
        weight.append(w)
        total.append(s)
    return np.repeat(first, np.diff([*first, len(weights)])) if first else np.zeros(0, dtype=int)


def _pool_range(table: pa.Table) -> pa.Table:
    table = table.sort_by("at")
    at = table.column("at").to_numpy()
    block = pool(table.column("n").to_numpy(), table.column("total").to_numpy())
    return pa.table({"at": at, "block": at[block]})


def monotone_rates(df: DataFrame, label: str, score: str, rate: str) -> DataFrame:
    """Add ``rate``: the best never-falling fit of the 0/1 ``label`` by ``score``.

    Equal scores share one value, the mean label of their block. Rows without a label or score are left out.
    Labels are summed per score first. A level holds only block totals, and blocks
    have rising means, so later levels are small.
    """
    ship_package(df.sparkSession)
    scratch_dir(df.sparkSession)
    df = df.dropna(subset=[label, score])
    cells = df.groupBy(F.col(score).cast("double").alias("at")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col(label).cast("double")).alias("total"))
    # Stored, so that a lost executor cannot move the bounds of the ranges between two readings.
    cells = cells.repartitionByRange("at").withColumn("range", F.spark_partition_id()).checkpoint()
    blocks, found = cells, cells.select("at", F.col("at").alias("top"))
    while True:
        pooled = blocks.groupBy("range").applyInArrow(_pool_range, "at double, block double").checkpoint()
        found = found.join(pooled.withColumnRenamed("at", "top"), "top").select("at", F.col("block").alias("top"))
        ranges = blocks.agg(F.count_distinct("range")).first()[0]
        blocks = blocks.join(pooled, "at").groupBy(F.col("block").alias("at")).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.floor(F.min("range") / MERGED).cast("int").alias("range"))
        if ranges <= 1:
            break
    rates = found.join(blocks.select(F.col("at").alias("top"), (F.col("total") / F.col("n")).alias(rate)), "top").select("at", rate)
    return df.join(rates, F.col(score).cast("double") == F.col("at")).drop("at")
