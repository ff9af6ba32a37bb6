"""CSV lookup tables with a header, keeping padding in text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Schema of the code-to-name lookup.
CITY_NAMES_SCHEMA = "city_code bigint, cityname_en string, cityname_caps string"


def read_csv_table(spark: SparkSession, path: str, schema: str | StructType,
                   na_value: str = "NA") -> DataFrame:
    """Read CSV files with a header under an explicit schema.

    Leading and trailing spaces and carriage returns inside text fields are
    kept exactly (quoted fields may span CR, so records are parsed across line
    ends). An empty field and the literal ``na_value`` both read as null.
    """
    df = (spark.read.option("header", True)
          .option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", na_value)
          .option("mode", "FAILFAST")
          .schema(schema)
          .csv(path))
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)) for c in text})


def read_city_names_csv(spark: SparkSession, path: str) -> DataFrame:
    """The code-to-name lookup from CSV."""
    return read_csv_table(spark, path, CITY_NAMES_SCHEMA)
