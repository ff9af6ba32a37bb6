"""Multiple imputation by chained regressions.

Missing values are filled in several copies of the table. In each copy the columns take
turns: the missing values of one column are drawn from its normal linear regression on all
other columns, whose coefficients and residual variance are drawn too. After some rounds the
copies differ only as much as the data leave the missing values open.

A pass over the rows serves all copies and a whole block of columns. The new values of a
column are linear in the old values, the coefficients and the row's random number. So sums of
products of old values and random numbers, kept apart by which columns of the block are
missing, hold all that the block's regressions need, before any of them is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from panelkit.functions.randomness import normal_draws
from panelkit.operators.moments import batch_sums
from panelkit.session import new_scratch_path, ship_package
from panelkit.sources.sinks import write_table

#: Columns per pass; the sums grow with two to this power.
BLOCK = 4
#: Added to the scaled cross-products, so that columns which repeat others do not break a fit.
RIDGE = 1e-5

_STATE = StructType([StructField("seed", LongType()), StructField("known", ArrayType(DoubleType())),
                     StructField("filled", ArrayType(DoubleType()))])


@dataclass(frozen=True)
class Draw:
    """One column's drawn regression in every copy: ``(copies, columns + 1)`` coefficients and the errors' size."""

    column: int
    step: int
    coefficients: np.ndarray
    spread: np.ndarray


def _read(batch: pa.RecordBatch, n_columns: int, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row seeds, which values are missing, and all copies' values as ``(copies, rows, columns)``."""
    seeds = batch.column(0).to_numpy().view(np.uint64)
    known = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, n_columns)
    missing = np.isnan(known)
    values = np.repeat(known[None], copies, axis=0)
    filled = batch.column(2).flatten().to_numpy(zero_copy_only=False)
    if len(filled):
        row, column = np.nonzero(missing)
        values[:, row, column] = filled.reshape(-1, copies).T
    return seeds, missing, values


def _apply(draws: Sequence[Draw], seeds: np.ndarray, missing: np.ndarray, values: np.ndarray) -> None:
    """Replace missing values by the drawn regressions, in turn."""
    copies = len(values)
    for d in draws:
        rows = np.flatnonzero(missing[:, d.column])
        if len(rows):
            mean = np.einsum("crk,ck->cr", values[:, rows], d.coefficients[:, 1:]) + d.coefficients[:, :1]
            values[:, rows, d.column] = mean + d.spread[:, None] * normal_draws(seeds[rows], d.step, copies)


@dataclass
class FilledCopies:
    """``copies`` filled versions of ``columns``, stored once with the filled values beside the known ones."""

    columns: list[str]
    copies: int
    n_rows: int
    n_missing: dict[str, int]
    rows: DataFrame

    def sums(self, stat, size: int) -> np.ndarray:
        """``(copies, size)`` sums of ``stat(values)`` over blocks of rows, ``values`` being ``(copies, rows, columns)``."""
        width, copies = len(self.columns), self.copies
        return batch_sums(self.rows, lambda b: stat(_read(b, width, copies)[2]).ravel(), copies * size).reshape(copies, size)

    def release(self) -> None:
        self.rows.unpersist()


def _regression(gram: np.ndarray, column: int, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Draw a regression of ``column`` on the others from the cross-products (constant first) of its present rows."""
    others = np.array([k for k in range(len(gram)) if k != column])
    inner = gram[np.ix_(others, others)]
    inverse = np.linalg.inv(inner + RIDGE * np.diag(np.maximum(np.diag(inner), 1e-12)))
    best = inverse @ gram[others, column]
    left = max(gram[column, column] - best @ gram[others, column], 0.0)
    spread = np.sqrt(left / rng.chisquare(max(gram[0, 0] - len(others), 1.0)))
    drawn = best + spread * np.linalg.cholesky((inverse + inverse.T) / 2) @ rng.standard_normal(len(others))
    out = np.zeros(len(gram))
    out[others] = drawn
    return out, spread


class _BlockSums:
    """Cross-products of constant, values and random numbers, for every pattern of missing columns of a block."""

    def __init__(self, block: Sequence[int], first_step: int, draws: Sequence[Draw], centre: np.ndarray, scale: np.ndarray, copies: int):
        self.block, self.first_step, self.draws = list(block), first_step, list(draws)
        self.centre, self.scale, self.copies = centre, scale, copies

    @property
    def shape(self) -> tuple[int, int, int, int]:
        width = 1 + len(self.centre) + len(self.block)
        return self.copies, 1 << len(self.block), width, width

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        seeds, missing, values = _read(batch, len(self.centre), self.copies)
        values -= self.centre
        values /= self.scale
        _apply(self.draws, seeds, missing, values)
        noise = np.zeros((*values.shape[:2], len(self.block)))
        for k, column in enumerate(self.block):  # known values need no random numbers
            rows = np.flatnonzero(missing[:, column])
            noise[:, rows, k] = normal_draws(seeds[rows], self.first_step + k, self.copies)
        full = np.concatenate([np.ones((*values.shape[:2], 1)), values, noise], axis=2)
        pattern = missing[:, self.block] @ (1 << np.arange(len(self.block)))
        out = np.zeros(self.shape)
        for p in np.unique(pattern):
            part = full[:, pattern == p]
            out[:, p] = part.transpose(0, 2, 1) @ part
        return out.ravel()


def _block_draws(sums: np.ndarray, block: Sequence[int], first_step: int, n_columns: int, rng: np.random.Generator) -> list[Draw]:
    """The regressions of a block's columns in turn, each seeing the new values of those before it."""
    copies, patterns, width, _ = sums.shape
    seen = np.repeat(np.eye(1 + n_columns, width)[None, None], copies, axis=0).repeat(patterns, axis=1)
    draws = []
    for k, column in enumerate(block):
        gone = np.array([p >> k & 1 for p in range(patterns)], dtype=bool)
        gram = np.einsum("cpiu,cpuv,cpjv->cij", seen[:, ~gone], sums[:, ~gone], seen[:, ~gone], optimize=True)
        drawn = [_regression(g, 1 + column, rng) for g in gram]
        coefficients, spread = np.stack([d[0] for d in drawn]), np.array([d[1] for d in drawn])
        new = np.einsum("ck,cpku->cpu", coefficients, seen[:, gone])
        new[:, :, 1 + n_columns + k] += spread[:, None]
        seen[:, gone, 1 + column] = new
        draws.append(Draw(column, first_step + k, coefficients, spread))
    return draws


def fill_missing(df: DataFrame, columns: Sequence[str], keys: Sequence[str], copies: int = 20, rounds: int = 10,
                 seed: int = 1) -> FilledCopies:
    """Fill the missing values of ``columns`` in ``copies`` copies; known values never change.

    Columns without any value are left out. ``keys`` identify a row: with the seed they fix its random
    numbers, so a rerun or a lost executor brings the same values. The result's rows stay cached
    until ``release``. A table without rows gives no columns.
    """
    spark = df.sparkSession
    ship_package(spark)
    columns = list(columns)
    rows = df.select(F.xxhash64(*keys, F.lit(seed)).alias("seed"), *[F.col(c).cast("double").alias(c) for c in columns])
    counts = rows.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"n_{c}") for c in columns],
                      *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    columns = [c for c in columns if counts[f"n_{c}"]]
    n, width = int(counts["n"]), len(columns)
    n_missing = {c: n - int(counts[f"n_{c}"]) for c in columns}
    centre = np.array([counts[f"m_{c}"] for c in columns], dtype=float)
    scale = np.array([counts[f"s_{c}"] or 1.0 for c in columns], dtype=float)
    nan = F.lit(float("nan"))
    state = rows.select("seed", F.array(*[F.coalesce(c, nan) for c in columns]).cast("array<double>").alias("known"),
                        F.array().cast("array<double>").alias("filled"))
    turns = [k for k, c in enumerate(columns) if n_missing[c]]

    def updated(rows: DataFrame, draws: Sequence[Draw], start: bool = False) -> DataFrame:
        def update(batches):
            for batch in batches:
                if start:  # values drawn around the column's mean
                    seeds, missing = batch.column(0).to_numpy().view(np.uint64), np.isnan(
                        batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
                    values = np.zeros((copies, *missing.shape))
                else:
                    seeds, missing, values = _read(batch, width, copies)
                    values = (values - centre) / scale
                _apply(draws, seeds, missing, values)
                row, column = np.nonzero(missing)
                filled = values[:, row, column] * scale[column] + centre[column]
                ends = np.concatenate([[0], np.cumsum(missing.sum(axis=1))]) * copies
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.ascontiguousarray(filled.T).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=_STATE.names)

        # Written out, so that neither plans nor recomputation grow with the rounds.
        return write_table(rows.mapInArrow(update, _STATE), new_scratch_path(spark, "filled")).persist(StorageLevel.MEMORY_AND_DISK)

    first = [Draw(k, i, np.zeros((copies, width + 1)), np.ones(copies)) for i, k in enumerate(turns)]
    current = updated(state, first, start=True)
    rng, step = np.random.default_rng(seed), len(turns)
    for _ in range(rounds if turns else 0):
        draws: list[Draw] = []
        for i in range(0, len(turns), BLOCK):
            stat = _BlockSums(turns[i:i + BLOCK], step, draws, centre, scale, copies)
            sums = batch_sums(current, stat, int(np.prod(stat.shape))).reshape(stat.shape)
            draws = draws + _block_draws(sums, stat.block, step, width, rng)
            step += len(stat.block)
        previous, current = current, updated(current, draws)
        previous.unpersist()
    return FilledCopies(columns, copies, n, n_missing, current)
