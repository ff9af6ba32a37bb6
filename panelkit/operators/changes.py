"""What changed between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _differs(old: Column, new: Column, is_float: bool, tolerance: float) -> Column:
    if not is_float:
        return ~old.eqNullSafe(new)
    close = F.abs(old - new) <= tolerance * F.greatest(F.abs(old), F.abs(new))
    return ~(old.eqNullSafe(new) | F.coalesce(close, F.lit(False)))


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), tolerance: float = 1e-9) -> DataFrame:
    """One row per key that was added, removed or changed between ``old`` and ``new``.

    ``change`` says which; ``changed_columns`` lists the differing columns of changed rows in alphabetical order and is
    empty otherwise. Columns that only one version has count as null in the other. Two nulls are equal. Floating-point
    values within a relative ``tolerance`` are equal, so the order of a sum never shows. ``carry`` columns come along as
    ``<name>_old`` and ``<name>_new``. Keys must be unique in each version.
    """
    keys = list(keys)
    columns = sorted((set(old.columns) | set(new.columns)) - set(keys))
    types = {f.name: f.dataType for f in [*old.schema.fields, *new.schema.fields]}

    def side(df: DataFrame) -> DataFrame:
        values = [F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in columns]
        return df.select(*keys, F.struct(F.lit(True).alias("_here"), *values).alias("_row"))

    a, b = side(old).alias("a"), side(new).alias("b")
    same_key = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    joined = a.join(b, same_key, "full")
    names = [F.when(_differs(F.col(f"a._row.{c}"), F.col(f"b._row.{c}"), isinstance(types[c], (DoubleType, FloatType)), tolerance), F.lit(c))
             for c in columns]
    gone, fresh = F.col("b._row").isNull(), F.col("a._row").isNull()
    both = F.array_compact(F.array(*names).cast("array<string>"))
    listed = F.when(gone | fresh, F.array().cast("array<string>")).otherwise(both)
    change = F.when(gone, "removed").when(fresh, "added").when(F.size(both) > 0, "changed")
    return joined.select(*[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys], change.alias("change"), listed.alias("changed_columns"),
                         *[F.col(f"{s}._row.{c}").alias(f"{c}_{name}") for c in carry for s, name in (("a", "old"), ("b", "new"))]
                         ).filter("change is not null")
