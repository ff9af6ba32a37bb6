"""Sums of per-row statistics computed with NumPy inside Spark tasks.

Iterative fits (Newton steps, penalty paths) need the same kind of
aggregate many times with different coefficients. Written as Spark column
expressions, each new coefficient vector becomes new generated code; here
each task instead turns its Arrow batches into a NumPy matrix, accumulates
the statistic for its partition, and emits one vector. The vectors are
summed by position in a second distributed pass, so the driver receives one
value per entry of the statistic, whatever the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import ship_package

Stat = Callable[[np.ndarray], np.ndarray]
BatchStat = Callable[[pa.RecordBatch], np.ndarray]


def _columns_matrix(batch: pa.RecordBatch) -> np.ndarray:
    arrays = [np.asarray(batch.column(i).to_numpy(zero_copy_only=False), dtype=float)
              for i in range(batch.num_columns)]
    return np.column_stack(arrays) if arrays else np.zeros((batch.num_rows, 0))


def compact(cached: DataFrame) -> DataFrame:
    """A cached ``cached`` merged into at most one partition per core of the cluster.

    Iterative fits read the same cached rows once per step, and each task
    emits a whole statistic vector, so what a step moves depends on the
    cores and not on the rows. The merge reads the cached blocks without a
    shuffle and is cached in turn (the input is released).
    """
    target = cached.sparkSession.sparkContext.defaultParallelism
    if target >= cached.rdd.getNumPartitions():
        return cached
    merged = cached.coalesce(target).persist(StorageLevel.MEMORY_AND_DISK)
    merged.count()
    cached.unpersist()
    return merged


def partition_sums(df: DataFrame, columns: Sequence[str], stat: Stat, size: int,
                   chunk: int = 65536) -> np.ndarray:
    """``sum over rows`` of ``stat(X)`` where ``X`` holds ``columns`` as doubles.

    ``stat`` receives a block of rows (an ``(n, len(columns))`` array) and
    returns a vector of length ``size``; it must be additive over blocks.
    Rows must have no nulls in ``columns``.
    """
    doubles = df.select(*[F.col(c).cast("double") for c in columns])
    return batch_sums(doubles, lambda batch: stat(_columns_matrix(batch)), size, chunk)


def batch_sums(df: DataFrame, stat: BatchStat, size: int, chunk: int = 65536) -> np.ndarray:
    """``partition_sums`` for statistics that read whole Arrow batches of ``df``.

    Each task emits its partial vector cut into chunks; a shuffle by chunk
    number brings every task's copy of one chunk together, and a second
    NumPy pass adds them. The driver receives exactly ``size`` numbers.
    """
    ship_package(df.sparkSession)
    n_chunks = max(1, -(-size // chunk))

    def chunks(ids, vectors) -> pa.RecordBatch:
        flat = np.concatenate(vectors) if vectors else np.zeros(0)
        offsets = np.cumsum([0] + [len(v) for v in vectors]).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(ids, type=pa.int32()), values], ["c", "v"])

    def partial(batches):
        acc, seen = np.zeros(size), False
        for batch in batches:
            if batch.num_rows:
                acc += stat(batch)
                seen = True
        if seen:
            ids = list(range(n_chunks))
            yield chunks(ids, [acc[i * chunk : (i + 1) * chunk] for i in ids])

    def combine(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lists = batch.column(1)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            offs = lists.offsets.to_numpy()
            for k, c in enumerate(ids):
                arr = flat[offs[k] : offs[k + 1]]
                sums[int(c)] = sums[int(c)] + arr if int(c) in sums else arr.copy()
        if sums:
            ids = sorted(sums)
            yield chunks(ids, [sums[i] for i in ids])

    parts = df.mapInArrow(partial, "c int, v array<double>")
    out = np.zeros(size)
    _add_chunks(out, parts.repartition("c").mapInArrow(combine, "c int, v array<double>").toArrow(), chunk)
    return out


def _add_chunks(out: np.ndarray, table: pa.Table, chunk: int) -> None:
    """Add each ``(c, v)`` row of an Arrow table into ``out`` at offset ``c * chunk``."""
    for batch in table.to_batches():
        ids = batch.column(0).to_numpy()
        lists = batch.column(1)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        offs = lists.offsets.to_numpy()
        for k, c in enumerate(ids):
            start = int(c) * chunk
            out[start : start + offs[k + 1] - offs[k]] += flat[offs[k] : offs[k + 1]]
