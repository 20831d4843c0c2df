"""Delimited text sources: seed files with a header, and headerless extracts with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read comma-separated text with a header line; types inferred, or all strings.

    Values are kept as written: no trimming of leading or trailing spaces.
    """
    return (spark.read.option("header", True).option("inferSchema", infer)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def delimited_load(spark: SparkSession, path: str, schema: StructType, sep: str = "\t",
                   null_value: str = "\\N") -> DataFrame:
    """Read headerless delimited lines into a declared schema.

    Only a field that is exactly ``null_value`` is NULL.  Quotes, backslashes, spaces and
    empty text have no special meaning and are kept.  A line with another number of fields,
    or a value that does not fit its type, fails the read.
    """
    fields = F.split("value", f"\\Q{sep}\\E", -1)
    whole = F.when(F.size(fields) == len(schema), fields).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(schema)} fields: "), "value")))
    lines = spark.read.option("lineSep", "\n").text(path).select(whole.alias("fields"))
    return lines.select(*[F.nullif(F.get("fields", F.lit(n)), F.lit(null_value)).cast(field.dataType).alias(field.name)
                          for n, field in enumerate(schema)])


def store_lookup(df: DataFrame, path: str) -> DataFrame:
    """Store loaded lookup rows as a Parquet table and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
