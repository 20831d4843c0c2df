"""Tables that grow step by step without being rewritten as a whole.

:class:`BucketedTable` keeps rows in key buckets.  A change writes the buckets it touches to new
files and then one small file that names the files of the new version, so readers see
either the old version or the new one, and a stopped change leaves nothing that is read.

:class:`StepTable` keeps a history in which most rows are final.  Each step stores the rows it closed, which
no later step writes again, and the rows still open, which only the next step reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.marts import upsert_by_key
from strata.session import materialize

_VERSION = "bucket int, folder string, version long"
_BUCKET = "__bucket"


class BucketedTable:
    """A table in ``buckets`` buckets of ``key``; the number must stay the same over the table's life."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path, schema, key, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def folders(self) -> tuple[int, dict[int, str]]:
        """The current version's number and the folder of each bucket that has rows."""
        versions = self.spark.read.schema(_VERSION).parquet(f"{self.path}/versions")
        latest = versions.select(F.max("version"))
        rows = versions.where(F.col("version") == latest.scalar()).collect()  # one for each bucket, and one more
        return rows[0].version, {row.bucket: row.folder for row in rows if row.bucket >= 0}

    def _read(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        return self._read(self.folders()[1].values())

    def _commit(self, version: int, kept: dict[int, str], rows: DataFrame) -> None:
        folder = f"{self.path}/rows/{version}-{uuid.uuid4().hex[:12]}"
        (rows.select(*self.schema.names, self._bucket().alias(_BUCKET)).hint("rebalance", _BUCKET)
         .write.partitionBy(_BUCKET).parquet(folder))
        written = self.spark.read.schema(f"{_BUCKET} int").parquet(folder).distinct().collect()  # a row for each bucket
        named = kept | {row[0]: f"{folder}/{_BUCKET}={row[0]}" for row in written}
        # The row of bucket -1 makes the version visible even if no bucket has rows.  A second writer of the same
        # version fails here, since the folder exists.
        (self.spark.createDataFrame([(-1, ""), *named.items()], "bucket int, folder string").coalesce(1)
         .write.parquet(f"{self.path}/versions/version={version}"))

    def create(self, rows: DataFrame) -> None:
        """Write the first version."""
        self._commit(0, {}, rows)

    def upsert(self, changes: DataFrame) -> None:
        """Replace or add rows by key; only the buckets of changed keys are read and written."""
        changes = materialize(changes, "changes")
        touched = {row[0] for row in changes.select(self._bucket()).distinct().collect()}  # at most one for each bucket
        if not touched:
            return
        version, folders = self.folders()
        current = self._read(folder for bucket, folder in folders.items() if bucket in touched)
        kept = {bucket: folder for bucket, folder in folders.items() if bucket not in touched}
        self._commit(version + 1, kept, upsert_by_key(current, changes, self.key))


class StepTable:
    """A history by steps (numbers or dates, in the column ``step``) with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, step: str, step_type: T.DataType):
        self.spark, self.path, self.columns, self.step = spark, path, schema.names, step
        self.schema = T.StructType([*schema.fields, T.StructField("is_open", T.BooleanType()), T.StructField(step, step_type)])

    def write(self, rows: DataFrame, is_open: Column, step) -> None:
        """Store the rows that this step closed and those it leaves open, replacing an earlier run of the same step."""
        (rows.select(*self.columns, is_open.alias("is_open")).write.mode("overwrite")
         .partitionBy("is_open").parquet(f"{self.path}/{self.step}={step}"))

    def open_rows(self, step) -> DataFrame:
        """What ``step`` left open; nothing for None, before the first step."""
        if step is None:
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(f"{self.path}/{self.step}={step}")
        return rows.where("is_open").select(*self.columns)

    def read(self, last) -> DataFrame:
        """The history after the step ``last``: all rows closed until then, and those it left open."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        step = F.col(self.step)
        return rows.where((~F.col("is_open") & (step <= F.lit(last))) | (F.col("is_open") & (step == F.lit(last)))).select(*self.columns)
