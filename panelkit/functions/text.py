"""Column functions that clean free-text keys.

These are expressions over one column, applied row by row inside a Spark
stage. Only ``repair_encoding`` needs Python, and only for the rare rows whose
bytes are not valid UTF-8; every other row is decoded by Spark itself.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelkit.session import ship_package

# Characters removed from both ends of a lookup name: space, tab, CR, LF.
TRIM_CHARS = " \t\r\n"


def _escape_bytes(err: UnicodeDecodeError) -> tuple[str, int]:
    bad = err.object[err.start : err.end]
    return "".join(f"<{b:02X}>" for b in bad), err.end


codecs.register_error("panelkit-hex-escape", _escape_bytes)


def decode_escaping(raw: bytes | None) -> str | None:
    """Decode UTF-8, writing each byte outside a valid sequence as ``<XX>``."""
    if raw is None:
        return None
    return bytes(raw).decode("utf-8", errors="panelkit-hex-escape")


@F.pandas_udf(StringType())
def _decode_escaping_udf(raw: pd.Series) -> pd.Series:
    return raw.map(decode_escaping, na_action="ignore")


def repair_encoding(raw: Column | str) -> Column:
    """Binary text to string; invalid bytes become ``<XX>`` escapes.

    Valid UTF-8 is cast by Spark. The Python helper only receives the bytes of
    rows that fail validation, all other rows reach it as nulls, so Arrow
    moves almost nothing for clean data.
    """
    ship_package()
    raw = F.col(raw) if isinstance(raw, str) else raw
    valid = F.is_valid_utf8(raw)
    return F.when(valid, raw.cast("string")).otherwise(
        _decode_escaping_udf(F.when(~valid, raw))
    )


def upper_key(text: Column) -> Column:
    """Upper-case a key, escapes included."""
    return F.upper(text)


def strip_token(text: Column, token: str) -> Column:
    """Delete every occurrence of ``token``, wherever it stands."""
    return F.replace(text, F.lit(token), F.lit(""))


def trim_key(text: Column, chars: str = TRIM_CHARS) -> Column:
    """Remove spaces, tabs, CR and LF from both ends."""
    return F.btrim(text, F.lit(chars))


def alias_table(aliases: DataFrame, side: str) -> DataFrame:
    """One ``(raw_name, clean_name)`` row per raw name of the given side.

    Repeated entries are copies, so one per raw name is kept.
    """
    return (
        aliases.filter(F.col("side") == side)
        .groupBy("raw_name")
        .agg(F.min("clean_name").alias("clean_name"))
    )


def apply_aliases(df: DataFrame, key: str, aliases: DataFrame, side: str) -> DataFrame:
    """Replace ``key`` by its alias on an exact whole-value match.

    A left join against the alias list; the planner broadcasts the list when
    its size is under the broadcast threshold and shuffles otherwise.
    """
    table = alias_table(aliases, side).withColumnRenamed("raw_name", "_alias_raw")
    joined = df.join(table, df[key] == table["_alias_raw"], "left")
    return joined.withColumn(key, F.coalesce(F.col("clean_name"), F.col(key))).drop(
        "_alias_raw", "clean_name"
    )
