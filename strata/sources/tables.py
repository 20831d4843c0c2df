"""Reading input tables and writing result tables.

Input tables are Parquet datasets named ``<data_dir>/<name>.parquet``.  Reads are
lazy; selecting columns and filtering afterwards lets Catalyst push both into
the Parquet scan (``ReadSchema`` / ``PushedFilters`` in the plan).

Result tables are Parquet folders.  Period tables are partitioned by their
period column and written with *dynamic* partition overwrite, so a run replaces
only the partitions it produces and leaves every other period untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one input table; with ``schema`` the columns are bound to declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result table; with ``partition_by`` only the written partitions are replaced.

    Rows are first brought together by partition, so that one partition gets a few files of even
    size instead of one from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace one partition (``column = value``) of a partitioned table and nothing else.

    The rows go straight into that partition's folder, which is cheaper than a
    dynamic partition overwrite when a job produces exactly one partition.
    """
    df.drop(column).write.mode("overwrite").format("parquet").save(f"{path}/{column}={value}")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_partition(spark: SparkSession, path: str, column: str, value,
                   schema: StructType | None = None) -> DataFrame:
    """Read one partition of a partitioned result table, listing only that partition's folder.

    With ``schema`` (including the partition column) no file footer is read to infer it.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", path).parquet(f"{path}/{column}={value}")


def view_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str,
             args: dict | None = None) -> DataFrame:
    """Register frames as temporary views and run parameterised SQL over them.

    Named parameters (``:name``) are bound from ``args`` by Spark, never pasted
    into the text.
    """
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def create_bucketed_period_table(spark: SparkSession, table: str, location: str, schema: StructType,
                                 period: str, key: str, buckets: int) -> str:
    """Create a catalog table partitioned by ``period`` and hash-bucketed on ``key``.

    Each period's snapshot is stored in ``buckets`` files by key, so a job that
    joins the previous snapshot with new facts on ``key`` reads the snapshot
    bucket by bucket and shuffles only the new facts; writing the join result
    back keeps the bucketing for the next period.
    """
    database = table.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"PARTITIONED BY ({period}) CLUSTERED BY ({key}) INTO {buckets} BUCKETS")
    return table


def insert_period(df: DataFrame, table: str) -> None:
    """Replace the partitions present in ``df`` in a catalog table, leaving the others."""
    from strata.session import session_conf

    spark = df.sparkSession
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


class PeriodSnapshots:
    """Where a step-by-step job keeps its per-period snapshots.

    By default each period is a folder ``<path>/<period>=<value>`` written
    directly.  With ``buckets`` the snapshots live in a catalog table bucketed on
    ``key``: joining the previous snapshot with new facts then shuffles only the
    facts, which matters once a snapshot is far larger than one period of facts;
    on small inputs the catalog bookkeeping costs more than it saves.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: StructType,
                 period: str, key: str, buckets: int | None = None):
        self.spark, self.period, self.columns, self.schema = spark, period, schema.fieldNames(), schema
        self.path = f"{folder}/{name}"
        self.table = None
        if buckets:
            from strata.session import new_table_name

            self.table = create_bucketed_period_table(
                spark, f"{new_table_name(name)}.{name}", f"{folder}/warehouse", schema, period, key, buckets)

    def write(self, df: DataFrame, value) -> None:
        if self.table:
            insert_period(df.where(F.col(self.period) == F.lit(value)), self.table)
        else:
            write_partition(df.select(*self.columns), self.path, self.period, value)

    def read(self, value) -> DataFrame:
        if self.table:
            return self.spark.table(self.table).where(F.col(self.period) == F.lit(value)).select(*self.columns)
        return read_partition(self.spark, self.path, self.period, value, self.schema).select(*self.columns)
