"""Table sinks: write a result as a Parquet table and read it back.

A stored table is a folder of numbered versions (``v=0``, ``v=1``, ...), each a complete
Parquet table; readers take the newest finished one. A rerun therefore replaces the table,
a failed write leaves it as it was, and nothing is ever deleted: remove old versions when
no reader needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.files import numbered_subfolders

_PREFIX = "v="


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at the unused ``path`` and return the stored table.

    Reading the table back also cuts the lineage of long jobs.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the newest version of the table stored in ``folder`` and return it."""
    taken = numbered_subfolders(folder, _PREFIX, finished=False)
    return write_table(df, f"{folder.rstrip('/')}/{_PREFIX}{taken[-1] + 1 if taken else 0}")


def read_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished version of the table stored in ``folder``."""
    done = numbered_subfolders(folder, _PREFIX)
    if not done:
        raise FileNotFoundError(f"no stored table under {folder}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{_PREFIX}{done[-1]}")
