"""Least squares with absorbed fixed effects and cluster-robust errors.

The fit follows the Frisch-Waugh-Lovell theorem and never builds a dummy
matrix:

1. Rows missing any model variable are dropped.
2. Every model column is residualised on all effects (``absorb``):
   the effect with the most levels (usually the unit) is swept out with its
   group means. The coefficients of the other effects' levels solve normal
   equations that are never formed: conjugate gradients need only their
   product with a vector, which the executors compute from one row per
   combination of levels. This is exact on unbalanced panels.
3. One aggregate forms the cross-products of the residualised regressors.
4. One shuffle by cluster forms each cluster's score; one more aggregate
   forms their outer products, the "meat" of the sandwich.

The driver only ever holds matrices whose size is set by the number of
regressors, and one number per regressor and level of the smaller effects.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelkit.functions.stats import f_upper_p, t_two_sided_p
from panelkit.operators.moments import batch_sums, compact

Effect = Sequence[str]

# Relative residual variance below which a regressor counts as a linear
# combination of earlier ones (or of the effects) and is dropped.
COLLINEARITY_TOL = 1e-10


COEFFICIENT_SCHEMA = StructType([
    StructField("term", StringType()), StructField("estimate", DoubleType()),
    StructField("std_error", DoubleType()), StructField("t_stat", DoubleType()),
    StructField("p_value", DoubleType()), StructField("n_obs", LongType()),
    StructField("n_clusters", LongType()),
])


def _effect_key(effect: Effect) -> Column:
    cols = list(effect)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])


def _effect_name(effect: Effect) -> str:
    return "^".join(effect)


@dataclass
class AbsorbInfo:
    """What ``absorb`` learned about the effects on the estimation rows."""

    levels: dict[str, int] = field(default_factory=dict)
    iterations: int = 0
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


def absorb(df: DataFrame, columns: Sequence[str], effects: Sequence[Effect], tol: float = 1e-12,
           info: AbsorbInfo | None = None) -> DataFrame:
    """Replace ``columns`` by their residuals on the indicator variables of ``effects``.

    Exact for any (unbalanced) layout: the result is ``x - P x`` where ``P``
    projects on the span of all effect indicators. Other columns pass through.
    An effect whose columns all belong to another effect adds nothing to that span: its
    levels are counted, but it is not swept out again.
    ``tol`` bounds what is left of the normal equations, relative to each column's size.
    """
    info = info if info is not None else AbsorbInfo()
    columns = list(columns)
    effects = [tuple(e) for e in effects]
    if not effects:
        return df
    keys = [f"_e{i}" for i in range(len(effects))]
    keyed = df.withColumns({k: _effect_key(e) for k, e in zip(keys, effects)})
    cells = keyed.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_n"),
                                     *[F.sum(c).alias(f"_s{j}") for j, c in enumerate(columns)])
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    info.cached.append(cells)
    counts = cells.agg(*[F.count_distinct(k).alias(k) for k in keys]).first()
    for e, k in zip(effects, keys):
        info.levels[_effect_name(e)] = int(counts[k])
    needed = [k for i, k in enumerate(keys) if not any(
        set(effects[i]) < set(e) or (set(effects[i]) == set(e) and i > j) for j, e in enumerate(effects))]
    primary = max(needed, key=lambda k: counts[k])
    out = keyed
    if len(needed) > 1 and counts[primary]:
        out = _less_level_coefficients(keyed, cells, columns, primary, [k for k in needed if k != primary], tol, info)
    return _less_group_means(out, primary, columns).drop(*keys)


def _less_group_means(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` less their means over the rows that share ``key``.

    Means come from partial sums and are joined back, so a group of any size stays
    spread over its tasks.
    """
    means = df.groupBy(F.col(key).alias("_key")).agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])
    joined = df.join(means, df[key].eqNullSafe(means["_key"]))
    return joined.withColumns({c: F.col(c) - F.col(f"_mean_{c}") for c in columns}).drop(
        "_key", *[f"_mean_{c}" for c in columns])


class _LevelSums:
    """Sums per level of the smaller effects, after taking out the primary effect's group means.

    Each row of a batch is one level of the primary effect. It lists the row counts of its
    cells, the cells' level numbers (one list per smaller effect) and, for the first pass,
    the cells' sums of every model column.
    """

    def __init__(self, n_effects: int, n_levels: int, n_columns: int, values: np.ndarray | None = None):
        self.n_effects, self.n_levels, self.n_columns, self.values = n_effects, n_levels, n_columns, values

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        flat = [batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in range(1 + self.n_effects)]
        n, levels = flat[0], flat[1:]
        sizes = batch.column(0).value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        if self.values is None:
            sums = np.column_stack([batch.column(1 + self.n_effects + j).flatten().to_numpy(zero_copy_only=False)
                                    for j in range(self.n_columns)])
        else:
            sums = n[:, None] * sum(self.values[level] for level in levels)
        means = np.add.reduceat(sums, starts) / np.add.reduceat(n, starts)[:, None]
        left = sums - n[:, None] * np.repeat(means, sizes, axis=0)
        out = np.zeros((self.n_levels, self.n_columns))
        for level in levels:
            np.add.at(out, level, left)
        if self.values is not None:
            return out.ravel()
        rows = np.zeros(self.n_levels)
        for level in levels:
            np.add.at(rows, level, n)
        return np.concatenate([out.ravel(), rows, (sums ** 2 / n[:, None]).sum(axis=0)])


def _less_level_coefficients(df: DataFrame, cells: DataFrame, columns: list[str], primary: str,
                             others: list[str], tol: float, info: AbsorbInfo) -> DataFrame:
    """``columns`` less the least-squares coefficients of the levels of ``others``, given ``primary``."""
    spark = df.sparkSession
    numbered, tables, total = cells, [], 0
    for k in others:
        levels = [r[0] for r in cells.select(k).distinct().collect()]
        tables.append((k, levels, total))
        schema = StructType([StructField("_level", cells.schema[k].dataType), StructField(f"_i{k}", LongType())])
        numbers = spark.createDataFrame([(v, total + i) for i, v in enumerate(levels)], schema)
        numbered = numbered.join(numbers, numbered[k].eqNullSafe(numbers["_level"])).drop("_level")
        total += len(levels)
    parts = ["_n", *[f"_i{k}" for k in others], *[f"_s{j}" for j in range(len(columns))]]
    groups = numbered.groupBy(primary).agg(F.collect_list(F.struct(*parts)).alias("_cells"))
    groups = compact(groups.select(*[F.col("_cells")[c].alias(c) for c in parts]).persist(StorageLevel.MEMORY_AND_DISK))
    info.cached.append(groups)

    p = len(columns)
    first = batch_sums(groups, _LevelSums(len(others), total, p), total * p + total + p)
    left, rows, size = first[:total * p].reshape(total, p), first[total * p:-p, None], np.sqrt(first[-p:])
    counts = groups.select(*parts[:1 + len(others)])

    def product(values: np.ndarray) -> np.ndarray:
        return batch_sums(counts, _LevelSums(len(others), total, p, values), total * p).reshape(total, p)

    coef = conjugate_gradients(product, left, rows, tol * size, info)
    for k, levels, start in tables:
        schema = StructType([StructField("_level", cells.schema[k].dataType)]
                            + [StructField(f"_g{j}", DoubleType()) for j in range(p)])
        table = spark.createDataFrame([(v, *map(float, coef[start + i])) for i, v in enumerate(levels)], schema)
        df = df.join(table, df[k].eqNullSafe(table["_level"]))
        df = df.withColumns({c: F.col(c) - F.col(f"_g{j}") for j, c in enumerate(columns)}).drop(
            "_level", *[f"_g{j}" for j in range(p)])
    return df


def conjugate_gradients(product, right: np.ndarray, diagonal: np.ndarray, tol: np.ndarray,
                        info: AbsorbInfo) -> np.ndarray:
    """Solve ``product(x) = right`` for all columns at once, scaled by ``diagonal``.

    A column is solved when its scaled remainder is at most its ``tol``. Exact arithmetic needs
    no more steps than there are equations; a system that needs ten times as many is reported.
    """
    x, left = np.zeros_like(right), right.copy()
    scaled = left / diagonal
    direction, power = scaled.copy(), np.sum(left * scaled, axis=0)
    while np.any(open_ := power > tol ** 2):
        if info.iterations >= 10 * len(right):
            raise RuntimeError(f"the effects' normal equations are unsolved after {info.iterations} steps")
        info.iterations += 1
        image = product(direction)
        curve = np.sum(direction * image, axis=0)
        step = np.where(open_ & (curve > 0), power / np.where(curve > 0, curve, 1.0), 0.0)
        x += step * direction
        left -= step * image
        scaled = left / diagonal
        new = np.where(open_, np.sum(left * scaled, axis=0), power)
        direction = scaled + np.where(power > 0, new / np.where(power > 0, power, 1.0), 0.0) * direction
        power = new
    return x


@dataclass
class FEFit:
    """A fitted model: reported terms, coefficients, covariance and counts."""

    terms: list[str]
    coef: np.ndarray
    vcov: np.ndarray
    n_obs: int
    n_clusters: int
    k: int
    dropped: list[str]
    levels: dict[str, int]

    @property
    def std_error(self) -> np.ndarray:
        return np.sqrt(np.diag(self.vcov))

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        df = self.n_clusters - 1
        for j, term in enumerate(self.terms):
            est, se = float(self.coef[j]), float(self.std_error[j])
            se = se if math.isfinite(se) else None
            t = est / se if se else None
            rows.append((term, est, se, t, t_two_sided_p(t, df) if t is not None else None))
        return rows

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """``term, estimate, std_error, t_stat, p_value, n_obs, n_clusters``."""
        rows = [(*r, self.n_obs, self.n_clusters) for r in self.coefficient_rows()]
        return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)

    def joint_test(self, terms: Sequence[str]) -> tuple[float | None, int, int, float | None]:
        """F statistic, its two degrees of freedom and p-value of all ``terms`` being zero.

        Terms that the fit dropped do not count. The statistic is null without terms, errors or a
        second cluster, and where the terms' covariance has no inverse.
        """
        places = [self.terms.index(t) for t in terms if t in self.terms]
        df1, df2 = len(places), max(self.n_clusters - 1, 0)
        b, v = self.coef[places], self.vcov[np.ix_(places, places)]
        size = np.sqrt(np.diag(v))
        if not df1 or not df2 or not np.all(np.isfinite(size)) or np.any(size <= 0):
            return None, df1, df2, None
        scaled = v / np.outer(size, size)
        if np.linalg.eigvalsh(scaled)[0] < 1e-12:
            return None, df1, df2, None
        f = float((b / size) @ np.linalg.solve(scaled, b / size)) / df1
        return f, df1, df2, f_upper_p(f, df1, df2)

    def covariance_table(self, spark: SparkSession) -> DataFrame:
        """One row per ordered pair of reported terms."""
        schema = StructType([StructField("term_a", StringType()),
                             StructField("term_b", StringType()), StructField("cov", DoubleType())])
        rows = [(a, b, float(self.vcov[i, j])) for i, a in enumerate(self.terms)
                for j, b in enumerate(self.terms)]
        return spark.createDataFrame(rows, schema)


def sequential_independent(gram: np.ndarray, scale: np.ndarray, tol: float = COLLINEARITY_TOL) -> list[int]:
    """Indices kept when each column is tested against the kept earlier ones.

    A column is dropped when its residual sum of squares, after projection on
    the columns kept before it, is below ``tol`` times ``scale`` (its own
    centred sum of squares before any projection).
    """
    kept: list[int] = []
    for j in range(gram.shape[0]):
        g_jj = gram[j, j]
        if kept:
            s = np.array(kept)
            sol = np.linalg.solve(gram[np.ix_(s, s)], gram[s, j])
            resid = g_jj - gram[j, s] @ sol
        else:
            resid = g_jj
        if resid > tol * max(scale[j], g_jj, 1e-300) and resid > 0:
            kept.append(j)
    return kept


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every one of ``columns`` present."""
    return df.dropna(subset=list(dict.fromkeys(columns)))


def cross_products(df: DataFrame, columns: Sequence[str], weight: Column | None = None,
                   extra: Sequence[Column] = ()):
    """``X'WX`` of ``columns`` in one aggregate (upper triangle, mirrored).

    ``extra`` aggregates ride along in the same pass; when given, the result
    row is returned too.
    """
    cols = list(columns)
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            term = F.col(a) * F.col(b)
            if weight is not None:
                term = term * weight
            exprs.append(F.sum(term))
    row = df.agg(*exprs, *extra).first() if (exprs or extra) else None
    out = np.zeros((len(cols), len(cols)))
    k = 0
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            out[i, j] = out[j, i] = float(row[k] or 0.0)
            k += 1
    return (out, row) if extra else out


def feols(
    df: DataFrame,
    outcome: str,
    regressors: Sequence[str],
    effects: Sequence[Effect],
    cluster: str,
) -> FEFit:
    """Least squares of ``outcome`` on ``regressors`` with ``effects`` absorbed.

    Rows missing any variable are dropped first; singleton groups are kept.
    Regressors that are linear combinations of earlier ones, or of the
    effects, are dropped in declared order and not reported. Standard errors
    are clustered by ``cluster`` with the small-sample factor
    ``G/(G-1) * (N-1)/(N-K)``, ``K = kept regressors + 1 + sum(levels - 1)``
    over all effects but the cluster's own. Errors are null where ``N <= K``.
    """
    regressors = list(regressors)
    effects = [tuple(e) for e in effects]
    model_cols = [outcome, *regressors]
    needed = list(dict.fromkeys(model_cols + [c for e in effects for c in e] + [cluster]))
    data = complete_rows(df.select(*needed), needed)
    data = data.withColumns({c: F.col(c).cast("double") for c in model_cols})
    data = data.withColumns({f"_raw_{r}": F.col(r) for r in regressors})
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    info = AbsorbInfo(cached=[data])
    resid = absorb(data, model_cols, effects, info=info)
    resid = resid.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_absorbed(resid, outcome, regressors, effects, cluster, info)
    finally:
        resid.unpersist()
        info.release()


def instrumented(df: DataFrame, outcome: str, treatment: str, instrument: str, controls: Sequence[str],
                 effects: Sequence[Effect], cluster: str) -> tuple[FEFit, FEFit, FEFit | None]:
    """Two-stage least squares of ``outcome`` on ``treatment``, moved by ``instrument`` alone.

    Returns the first stage (``treatment`` on ``instrument``), the reduced form (``outcome`` on ``instrument``)
    and the effect of ``treatment``, all with ``controls`` and absorbed ``effects``. The effect's errors use the
    fitted first stage as regressor and the real ``treatment`` in the residuals. It is missing if ``instrument``
    is collinear with the rest or does not move ``treatment``. Errors and their factor are those of ``feols``.
    """
    controls, effects = list(controls), [tuple(e) for e in effects]
    model_cols = [outcome, treatment, instrument, *controls]
    needed = list(dict.fromkeys(model_cols + [c for e in effects for c in e] + [cluster]))
    data = complete_rows(df.select(*needed), needed).withColumns({c: F.col(c).cast("double") for c in model_cols})
    data = data.withColumns({f"_raw_{c}": F.col(c) for c in model_cols}).persist(StorageLevel.MEMORY_AND_DISK)
    info = AbsorbInfo(cached=[data])
    resid = absorb(data, model_cols, effects, info=info).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first, reduced = (_fit_absorbed(resid, y, [*controls, instrument], effects, cluster, info) for y in (treatment, outcome))
        if instrument not in first.terms or first.coef[first.terms.index(instrument)] == 0:
            return first, reduced, None
        fitted = sum((float(b) * F.col(t) for b, t in zip(first.coef, first.terms)), F.lit(0.0))
        moved = resid.withColumns({"_fitted": fitted, "_raw__fitted": F.col(f"_raw_{treatment}")})
        effect = _fit_absorbed(moved, outcome, [*controls, "_fitted"], effects, cluster, info, {"_fitted": treatment})
        return first, reduced, effect if "_fitted" in effect.terms else None
    finally:
        resid.unpersist()
        info.release()


def _fit_absorbed(resid: DataFrame, outcome: str, regressors: list[str], effects: list[tuple],
                  cluster: str, info: AbsorbInfo, observed: dict[str, str] | None = None) -> FEFit:
    """Fit residualised columns. ``observed`` names the column that stands in for a regressor in the residuals."""
    p = len(regressors)
    extra = [F.count(F.lit(1)).alias("n"),
             *[F.sum(f"_raw_{r}").alias(f"s{j}") for j, r in enumerate(regressors)],
             *[F.sum(F.col(f"_raw_{r}") * F.col(f"_raw_{r}")).alias(f"q{j}") for j, r in enumerate(regressors)]]
    gram, raw_stats = cross_products(resid, [*regressors, outcome], extra=extra)
    n = int(raw_stats["n"])
    if n == 0:
        raise ValueError("no complete rows to fit")
    scale = np.array([(raw_stats[f"q{j}"] or 0.0) - (raw_stats[f"s{j}"] or 0.0) ** 2 / n
                      for j in range(p)])
    xx, xy = gram[:p, :p], gram[:p, p]
    kept = sequential_independent(xx, scale)
    terms = [regressors[j] for j in kept]
    dropped = [r for r in regressors if r not in terms]
    bread = np.linalg.inv(xx[np.ix_(kept, kept)]) if kept else np.zeros((0, 0))
    beta = bread @ xy[kept] if kept else np.zeros(0)

    e = F.col(outcome) - sum((float(b) * F.col((observed or {}).get(t, t)) for b, t in zip(beta, terms)), F.lit(0.0))
    scores = resid.groupBy(cluster).agg(F.count(F.lit(1)).alias("_rows"),
                                        *[F.sum(F.col(t) * e).alias(f"_s{j}") for j, t in enumerate(terms)])
    meat_exprs = [F.count(F.lit(1)).alias("_g")]
    for i in range(len(terms)):
        for j in range(i, len(terms)):
            meat_exprs.append(F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")).alias(f"_m{i}_{j}"))
    m_row = scores.agg(*meat_exprs).first()
    g = int(m_row["_g"])
    meat = np.zeros((len(terms), len(terms)))
    for i in range(len(terms)):
        for j in range(i, len(terms)):
            meat[i, j] = meat[j, i] = float(m_row[f"_m{i}_{j}"] or 0.0)

    k = len(terms) + 1
    for eff in effects:
        if eff != (cluster,):
            k += info.levels[_effect_name(eff)] - 1
    factor = (g / (g - 1) if g > 1 else math.nan) * ((n - 1) / (n - k) if n > k else math.nan)
    vcov = factor * bread @ meat @ bread if kept else np.zeros((0, 0))
    return FEFit(terms, beta, vcov, n, g, k, dropped, dict(info.levels))
