"""Connected components of a large graph, by repeated min-label joins in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import scratch_dir


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("low")).withColumnRenamed("a", "node")


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return edges.select(ends.alias("e")).select("e.a", "e.b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``) to the smallest node it can reach.

    Returns ``node`` and ``component``. Each round moves every edge to the smallest
    neighbour of its upper end, first among larger and then among smaller nodes, until the graph is a
    set of stars. The number of rounds grows with the logarithm of the longest path.
    A node of very high degree costs one partial row per task in the minima, and
    adaptive execution splits its rows in the join. Each round is checkpointed to
    the shared folder, so a lost executor repeats one round at most. Loops, repeated
    edges and an empty table are fine; edges with a null end are ignored.
    """
    scratch_dir(edges.sparkSession)
    current = edges.select("a", "b").filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        # Large star: hang larger neighbours on the smallest node around.
        twoway = _both_ways(current)
        stars = (twoway.filter("b > a").join(_lowest(twoway), F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = stars.distinct()
        # Small star: link the smaller neighbours (and the node itself) to their minimum.
        joined = stars.join(_lowest(stars), F.col("a") == F.col("node"))
        pair = F.explode(F.array(F.col("a"), F.col("b")))
        current = joined.select(pair.alias("a"), F.col("low").alias("b")).filter("a <> b").distinct().checkpoint()
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
