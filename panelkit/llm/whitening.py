"""Whitening of embeddings: the leading principal components, each scaled to variance one.

Mean and covariance are sums over the distinct vectors, formed in Spark tasks. Only
matrices of the vectors' length reach the driver, and the components go back to the
tasks that project the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from panelkit.llm.eigen import leading_eigenvectors
from panelkit.operators.moments import batch_sums
from panelkit.session import ship_package

#: Vector entries are counted in steps of one over this number.
STEPS = 256
#: Components with a smaller share of the largest eigenvalue are rounding noise.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Sums over ``n`` distinct vectors, and the components with a positive eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def _grid(column: pa.ListArray) -> np.ndarray:
    """One row of whole steps per vector. Entries of beyond 2^31 steps count as that many."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(flat * STEPS), -2.0**31, 2.0**31)
    return steps.astype(np.int64).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's steps as bytes: two bytes an entry where all fit, else eight."""
    for batch in batches:
        steps = _grid(batch.column(0))
        if not steps.size:
            continue
        short = np.abs(steps).max(axis=1) < 1 << 15
        narrow = steps.astype("<i2")
        yield pa.RecordBatch.from_arrays(
            [pa.array([(narrow if s else steps)[i].tobytes() for i, s in enumerate(short)], pa.binary())], names=["steps"])


def _unpacked(batch: pa.RecordBatch, length: int) -> np.ndarray:
    values = batch.column(0).to_pylist()
    out = np.empty((len(values), length), dtype=np.int64)
    short = np.array([len(v) == 2 * length for v in values])
    for rows, kind in ((short, "<i2"), (~short, "<i8")):
        if rows.any():
            out[rows] = np.frombuffer(b"".join(v for v, r in zip(values, rows) if r), kind).reshape(-1, length)
    return out


def usable_vectors(rows: DataFrame, vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """Rows whose vector has the commonest length and no null, infinite or undefined entry.

    Of lengths equally common, the larger counts. Returns the rows and that length (0 without any).
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.filter(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
    common = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = int(common["length"]) if common else 0
    return rows.filter(F.size(vector) == length), length


def fit_whitening(rows: DataFrame, length: int, vector_col: str = "embedding", n_components: int = 4) -> Whitening:
    """Learn from every distinct vector of ``usable_vectors`` once, in steps of 1/256.

    A vector repeated in many rows is reduced in each task before the shuffle. Fewer
    components come back when fewer directions vary, none for fewer than two distinct vectors.
    """
    ship_package(rows.sparkSession)
    packed = rows.select(vector_col).mapInArrow(_packed, StructType([StructField("steps", BinaryType())]))
    distinct = packed.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = batch_sums(distinct, lambda b: np.append(_unpacked(b, length).sum(axis=0), b.num_rows).astype(float), length + 1)
        n, mean = int(totals[-1]), totals[:-1] / max(totals[-1], 1.0)

        def spread(batch: pa.RecordBatch, turn: np.ndarray | None = None) -> np.ndarray:
            centred = _unpacked(batch, length) - mean
            centred = centred if turn is None else centred @ turn
            return (centred.T @ centred).ravel()

        covariance = batch_sums(distinct, spread, length * length).reshape(length, length) / max(n, 1)
        count = min(n_components, length)
        values, vectors = leading_eigenvectors(covariance, count) if n > 1 else (np.zeros(count), np.zeros((length, count)))
        kept = values > LEAST_SHARE * max(values.max(initial=0.0), 1e-300)
        values, vectors = values[kept], vectors[:, kept]
        error, k = 0.0, len(values)
        if k:
            turn = vectors / np.sqrt(values)
            white = batch_sums(distinct, lambda b: spread(b, turn), k * k).reshape(k, k) / n
            error = float(np.abs(white - np.eye(k)).max())
        return Whitening(n, totals[:-1], vectors, values, values / max(np.trace(covariance), 1e-300), error)
    finally:
        distinct.unpersist()


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every row of ``usable_vectors``: one row per vector and component.

    Returns ``id_col``, ``component`` (from 1), ``n``, ``deviation`` (squared distance from
    the mean times ``n`` squared, exact), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the whitened covariance is from the identity).
    Repeated rows and ids are kept. Without components the result is empty.
    """
    ship_package(rows.sparkSession)
    sums = model.sums.astype(np.int64)
    mean, turn = model.sums / max(model.n, 1), model.components / np.sqrt(model.eigenvalues)
    source = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = StructType([StructField("id", source.schema["id"].dataType), StructField("squares", LongType()),
                         StructField("cross", LongType()), StructField("whitened", ArrayType(DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = _grid(batch.column(1))
            white = (steps - mean) @ turn
            lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((steps * steps).sum(axis=1)), pa.array(steps @ sums), lists], names=schema.names)

    # The sum of (n x - S)^2 is n^2 x'x - 2 n x'S + S'S, whole numbers throughout.
    whole, total = "decimal(38,0)", sum(int(s) ** 2 for s in sums)
    deviation = (F.lit(str(model.n**2)).cast("decimal(20,0)") * F.col("squares").cast("decimal(17,0)")
                 - F.lit(str(2 * model.n)).cast("decimal(18,0)") * F.col("cross").cast("decimal(19,0)")
                 + F.lit(str(total)).cast(whole))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    found = source.mapInArrow(project, schema).select("id", deviation.cast(whole).alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
