"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(id_col: str) -> Column:
    """True for the fifth of all ids kept for evaluation; a null id is never held out."""
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` ids for each label among the rows not held out.

    Ids are hashed to ``per_label`` slots per label and each slot keeps its
    smallest id, so the choice does not depend on partitioning. ``weight`` is the
    number of rows that the id stands for. Rows with a null id or label are left out.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & ~is_held_out("id"))
    slot = F.pmod(F.xxhash64("id"), F.lit(per_label)).alias("slot")
    return (rows.groupBy("label", slot).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"))
            .select("id", "label", "weight"))


def sampled_texts(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts of a ``labelled_sample``, one row per id.

    The sample has a bounded number of rows per label, so it is broadcast and the
    texts are not shuffled.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(sample), "id").dropDuplicates(["id"])
