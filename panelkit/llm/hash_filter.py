"""A fixed-size set of 64-bit hashes that tasks test before they send rows to a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_filter(hashes: DataFrame, column: str, size_bits: int) -> np.ndarray:
    """Bits of the leading ``size_bits`` of each hash; its size does not depend on the rows.

    A hash outside the set may pass the filter, so a join must follow. One inside always does.
    """
    place = F.shiftrightunsigned(column, 64 - size_bits)
    words = (hashes.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))).toArrow()
    out = np.zeros(1 << (size_bits - 6), dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """True for each of the unsigned ``hashes`` that may be in the set."""
    place = hashes >> np.uint64(64 - (len(bits) * 64).bit_length() + 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
