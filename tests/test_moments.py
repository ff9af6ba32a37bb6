"""NumPy-in-task sums: the distributed reduction agrees with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import StorageLevel

from panelkit.operators.moments import compact, partition_sums


class _Outer:
    """Flattened ``X'X`` of a block."""

    def __call__(self, block: np.ndarray) -> np.ndarray:
        return (block.T @ block).ravel()


@pytest.mark.parametrize("chunk", [5, 65536])
def test_sums_match_numpy(spark, chunk):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    got = partition_sums(df.repartition(7), ["a", "b", "c", "d"], _Outer(), 16, chunk=chunk)
    np.testing.assert_allclose(got, (x.T @ x).ravel(), rtol=1e-10)


def test_compact_keeps_rows(spark):
    df = spark.range(1000).repartition(9).persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    merged = compact(df)
    assert merged.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r[0] for r in merged.collect()) == list(range(1000))
    merged.unpersist()
