"""Seeded, exact-size row splits that depend only on the seed and row keys.

Rows are ordered by a keyed hash of ``(seed, keys)``; the first
``floor(prop * n)`` rows in that order are the training rows. The cut is
found without sorting all rows: a histogram over the hash's top 16 bits
(at most 65,536 counts) locates the bucket holding the cut, and only that
bucket's rows are ranked. Reruns, row order and partitioning never change
the split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SHIFT = 48


def split_hash(seed: int, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def exact_split(df: DataFrame, keys: Sequence[str], seed: int, prop: float,
                name: str = "split", first: str = "train", rest: str = "test") -> DataFrame:
    """Label ``floor(prop * n)`` rows ``first`` and the others ``rest``."""
    keys = list(keys)
    h = split_hash(seed, keys)
    hashed = df.withColumns({"_h": h, "_b": F.shiftright(h, _BUCKET_SHIFT)})
    counts = sorted((r["_b"], r["n"]) for r in
                    hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in counts)
    k = int(math.floor(prop * n + 1e-9))
    if k <= 0:
        return hashed.withColumn(name, F.lit(rest)).drop("_h", "_b")
    if k >= n:
        return hashed.withColumn(name, F.lit(first)).drop("_h", "_b")
    before, cut_bucket, within = 0, None, 0
    for b, c in counts:
        if before + c >= k:
            cut_bucket, within = b, k - before
            break
        before += c
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in keys]
    # The cut row is the within-th row of the cut bucket in (hash, keys) order;
    # a bucket holds about n / 65536 rows.
    ranked = hashed.filter(F.col("_b") == cut_bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("_b").orderBy(*order)))
    last = ranked.filter(F.col("_r") == within).select("_h", *keys).first()
    # Lexicographic "(h, keys) <= last" with nulls first, as in the ordering.
    le = F.lit(False)
    eq = F.lit(True)
    for col_name, value in [("_h", last["_h"])] + [(c, last[c]) for c in keys]:
        c = F.col(col_name)
        if value is None:
            less = F.lit(False)
            same = c.isNull()
        else:
            less = c.isNull() | (c < F.lit(value))
            same = c == F.lit(value)
        le = le | (eq & less)
        eq = eq & F.coalesce(same, F.lit(False))
    is_first = (F.col("_b") < cut_bucket) | ((F.col("_b") == cut_bucket) & (le | eq))
    return hashed.withColumn(name, F.when(is_first, F.lit(first)).otherwise(F.lit(rest))).drop("_h", "_b")


def fold_ids(keys: Sequence[str], seed: int, n_folds: int) -> Column:
    """Seeded fold number in ``0 .. n_folds - 1`` from the row keys."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), *[F.col(k) for k in keys]), F.lit(n_folds)).cast("int")
