"""Refits of a fixed-effects model from per-unit cross-products.

Random signs per unit or a left-out unit change a fit only through sums over that unit's
rows. One pass therefore serves every refit: no draw and no left-out unit needs a fit of its
own. A task holds whole units, and a unit has one row per period. Effects other than the
unit's are dense columns, so they must have few levels, as years or provinces by years do.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from panelkit.functions.randomness import sign_draws
from panelkit.operators.fixed_effects import COLLINEARITY_TOL, complete_rows, sequential_independent
from panelkit.operators.moments import batch_sums
from panelkit.session import ship_package


def pseudo_inverse(gram: np.ndarray, tol: float = COLLINEARITY_TOL) -> np.ndarray:
    """Inverse of cross-products on the columns' span, each column taken at length one. Works on stacks."""
    size = np.sqrt(np.maximum(np.diagonal(gram, axis1=-2, axis2=-1), 0.0))
    size = np.where(size > 0, size, 1.0)
    outer = size[..., :, None] * size[..., None, :]
    return np.linalg.pinv(gram / outer, rcond=tol, hermitian=True) / outer


@dataclass(frozen=True)
class Layout:
    """How a stored unit turns into a matrix: level counts of the dense effects, columns, and own effect or not."""

    dense: tuple[int, ...]
    columns: tuple[str, ...]
    within: bool

    @property
    def width(self) -> int:
        return sum(self.dense) + len(self.columns)

    def matrix(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First row of each unit, the raw columns, and effects with columns less the unit's means."""
        lists = [batch.column(2 + k) for k in range(len(self.dense) + len(self.columns))]
        sizes = lists[-1].value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        flat = [x.flatten().to_numpy(zero_copy_only=False) for x in lists]
        raw = np.column_stack(flat[len(self.dense):])
        out, first = np.zeros((len(raw), self.width)), 0
        for level, count in zip(flat, self.dense):
            out[np.arange(len(raw)), first + level.astype(np.int64)] = 1.0
            first += count
        out[:, first:] = raw
        if self.within and len(out):
            out -= np.repeat(np.add.reduceat(out, starts) / sizes[:, None], sizes, axis=0)
        return starts, raw, out


@dataclass
class UnitBlocks:
    """A model's complete rows, one stored row per unit: ``unit, seed``, then a list per effect and column.

    ``levels`` counts the levels of every effect but the unit's own.
    """

    rows: DataFrame
    layout: Layout
    levels: dict[tuple[str, ...], int]

    def totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, int]:
        """Cross-products, the raw columns' sums and sums of squares, rows and units."""
        layout, w, p = self.layout, self.layout.width, len(self.layout.columns)

        def stat(batch: pa.RecordBatch) -> np.ndarray:
            starts, raw, z = layout.matrix(batch)
            return np.concatenate([(z.T @ z).ravel(), raw.sum(axis=0), (raw**2).sum(axis=0), [len(raw), len(starts)]])

        out = batch_sums(self.rows, stat, w * w + 2 * p + 2)
        return out[:w * w].reshape(w, w), out[w * w:w * w + p], out[w * w + p:-2], int(out[-2]), int(out[-1])

    def release(self) -> None:
        self.rows.unpersist()


def unit_blocks(df: DataFrame, columns: Sequence[str], effects: Sequence[Sequence[str]], unit: str, seed: int = 0) -> UnitBlocks:
    """Group the rows complete in ``columns``, ``effects`` and ``unit`` by unit, and keep them cached.

    An effect whose columns all belong to another effect is counted but adds no columns.
    """
    ship_package(df.sparkSession)
    effects, columns = [tuple(e) for e in effects], list(columns)
    rows = complete_rows(df, [*columns, *(c for e in effects for c in e), unit])
    own = (unit,)
    others = [e for e in effects if e != own]
    needed = [e for e in others if not any(set(e) < set(o) for o in others)]
    levels, dense, keyed = {}, [], rows
    for e in others:
        found = rows.select(*e).distinct()
        if e not in needed:
            levels[e] = found.count()
            continue
        names = sorted(tuple(r) for r in found.collect())
        table = df.sparkSession.createDataFrame(
            [(*v, i) for i, v in enumerate(names)], StructType([*found.schema.fields, StructField(f"_level{len(dense)}", LongType())]))
        keyed = keyed.join(table, list(e))
        levels[e] = len(names)
        dense.append(len(names))
    cells = [*(F.col(f"_level{k}") for k in range(len(dense))), *(F.col(c).cast("double").alias(f"_c{k}") for k, c in enumerate(columns))]
    names = [*(f"_level{k}" for k in range(len(dense))), *(f"_c{k}" for k in range(len(columns)))]
    grouped = keyed.groupBy(unit).agg(F.collect_list(F.struct(*cells)).alias("_rows"))
    grouped = grouped.select(F.col(unit), F.xxhash64(unit, F.lit(seed)).alias("_seed"), *[F.col("_rows")[n].alias(n) for n in names])
    return UnitBlocks(grouped.persist(StorageLevel.MEMORY_AND_DISK), Layout(tuple(dense), tuple(columns), own in effects), levels)


@dataclass(frozen=True)
class SignBootstrap:
    """Estimate, t statistic and what the random signs say about it; null where the fit has none."""

    estimate: float | None
    t_stat: float | None
    p_value: float | None
    critical_t: float | None
    n_draws: int


def sign_bootstrap(df: DataFrame, outcome: str, tested: str, controls: Sequence[str], effects: Sequence[Sequence[str]],
                   unit: str, draws: int = 1999, seed: int = 1) -> SignBootstrap:
    """Bootstrap the t statistic of ``tested`` with random signs per unit, errors clustered by unit.

    The model is fitted without ``tested``. Each draw flips all residuals of about half the units, adds them
    to the fitted values and fits the whole model to this new outcome. ``p_value`` is the share of draws
    whose t statistic is at least as large as that of the data, and ``critical_t`` their 95th percentile.
    A unit's signs depend on the seed and its code alone.
    """
    blocks = unit_blocks(df, [tested, *controls, outcome], effects, unit, seed)
    layout = blocks.layout
    try:
        gram, sums, squares, n, units = blocks.totals()
        if not n:
            return SignBootstrap(None, None, None, None, draws)
        d, p = sum(layout.dense), len(layout.columns) - 1
        x, y = np.arange(d, d + p), d + p
        free = gram[d:, d:] - gram[d:, :d] @ pseudo_inverse(gram[:d, :d]) @ gram[:d, d:]
        kept = sequential_independent(free[:p, :p], squares[:p] - sums[:p] ** 2 / n)
        if 0 not in kept:
            return SignBootstrap(None, None, None, None, draws)

        def residual(target: int, others: np.ndarray) -> np.ndarray:
            """Combination of columns that is ``target`` less its fit on ``others``."""
            out = np.zeros(layout.width)
            out[others] = -pseudo_inverse(gram[np.ix_(others, others)]) @ gram[others, target]
            out[target] += 1.0
            return out

        rest = np.concatenate([np.arange(d), x[1:]])
        model = np.concatenate([np.arange(d), x[kept]])
        alone = residual(d, rest)
        alone = alone / (alone @ gram @ alone)
        estimate = float(alone @ gram[:, y])
        k = len(kept) + 1 + sum(count - 1 for count in blocks.levels.values())
        if n <= k or units < 2:
            return SignBootstrap(estimate, None, None, None, draws)
        turn = np.stack([alone, residual(y, model), residual(y, rest)], axis=1)
        q = len(model)

        def stat(batch: pa.RecordBatch) -> np.ndarray:
            starts, _, z = layout.matrix(batch)
            weight, left, under_null = (z @ turn).T
            per_unit = lambda v: np.add.reduceat(v, starts)
            signs = sign_draws(batch.column(1).to_numpy().view(np.uint64), draws)
            own, moved = per_unit(weight * under_null), per_unit(z[:, model] * under_null[:, None])
            lever = per_unit(z[:, model] * weight[:, None])
            return np.concatenate([
                signs.T @ own, (signs.T @ moved).ravel(), (signs.T @ (lever * own[:, None])).ravel(),
                (lever.T @ lever).ravel(), [own @ own, (per_unit(weight * left) ** 2).sum()]])

        out = batch_sums(blocks.rows, stat, draws * (2 * q + 1) + q * q + 2)
    finally:
        blocks.release()
    drawn, moved, crossed, levers, _ = np.split(out, np.cumsum([draws, draws * q, draws * q, q * q]))
    # A draw's residuals are its flipped ones less their fit, which the units share.
    fit = moved.reshape(draws, q) @ pseudo_inverse(gram[np.ix_(model, model)])
    spread = out[-2] - 2 * (crossed.reshape(draws, q) * fit).sum(axis=1) + ((fit @ levers.reshape(q, q)) * fit).sum(axis=1)
    factor = units / (units - 1) * (n - 1) / (n - k)
    if out[-1] <= 0:
        return SignBootstrap(estimate, None, None, None, draws)
    t = estimate / math.sqrt(factor * out[-1])
    sizes = np.abs(drawn) / np.sqrt(factor * np.maximum(spread, 1e-300))
    return SignBootstrap(estimate, t, float(np.mean(sizes >= abs(t) * (1 - 1e-9))), float(np.quantile(sizes, 0.95)), draws)


def leave_one_unit_out(df: DataFrame, outcome: str, tested: str, effects: Sequence[Sequence[str]], unit: str) -> DataFrame:
    """The estimate of ``tested`` without each unit, and the unit's weight in the whole estimate.

    Returns ``unit, n_rows, weight, estimate_without`` for every unit with a complete row. ``weight`` is the
    unit's share of what is left of ``tested`` beside the effects, null if nothing is. The estimate is null if no row
    is left or ``tested`` is then collinear with the effects.
    """
    blocks = unit_blocks(df, [tested, outcome], effects, unit)
    layout = blocks.layout
    gram, sums, squares, n, _ = blocks.totals()
    d = sum(layout.dense)
    slope = np.append(-pseudo_inverse(gram[:d, :d]) @ gram[:d, d], 1.0)
    whole = float(slope @ gram[:d + 1, :d + 1] @ slope)
    whole = whole if n and whole > COLLINEARITY_TOL * (squares[0] - sums[0] ** 2 / n) else 0.0
    schema = StructType([blocks.rows.schema[unit], StructField("n_rows", LongType()), StructField("weight", DoubleType()),
                         StructField("estimate_without", DoubleType())])

    def without(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, raw, z = layout.matrix(batch)
            ends = np.append(starts[1:], len(z))
            own = np.stack([z[a:b].T @ z[a:b] for a, b in zip(starts, ends)])
            weight = np.einsum("i,uij,j->u", slope, own[:, :d + 1, :d + 1], slope)
            left = gram - own
            fit = pseudo_inverse(left[:, :d, :d]) @ left[:, :d, d:]
            free = left[:, d:, d:] - left[:, d:, :d] @ fit
            rows = n - (ends - starts)
            total, square = sums[0] - np.add.reduceat(raw[:, 0], starts), squares[0] - np.add.reduceat(raw[:, 0] ** 2, starts)
            scale = square - total**2 / np.maximum(rows, 1)
            found = (rows > 0) & (free[:, 0, 0] > COLLINEARITY_TOL * np.maximum(scale, 1e-300)) & (scale > COLLINEARITY_TOL * square)
            estimate = free[:, 0, 1] / np.where(found, free[:, 0, 0], 1.0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(ends - starts), pa.array(weight / whole if whole else weight, mask=np.full(len(weight), not whole)),
                pa.array(estimate, mask=~found)], names=schema.names)

    return blocks.rows.mapInArrow(without, schema)
