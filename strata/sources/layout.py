"""Physical table layout: partitioned, clustered and bucketed writes, and file statistics.

* Partitioned writes put each value of a (derived) column in its own folder so
  that filters on it prune whole folders.
* Clustered writes group rows of a partition into a few files and sort them, so
  that similar values sit together and compress well.
* Bucketed writes hash rows into a fixed number of buckets on a join key; two
  tables bucketed the same way on their join keys join bucket by bucket without
  shuffling either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partitioned_write(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``by`` (dynamic overwrite of the partitions present), each in a few files."""
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def clustered_write(df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str],
                    files_per_partition: int = 4, sample_rows: int = 1000) -> None:
    """Write ``df`` partitioned by ``partition_by`` with at most ``files_per_partition`` files
    per partition, each sorted by ``sort_by`` and holding a range of the sort keys of its own.

    A filter on the leading sort keys thus skips whole files.  The ranges are cut at quantiles of a sample of
    about ``sample_rows`` rows per partition value.  A common key is spread over several files by a hash of its
    rows.  ``df`` is read three times.
    """
    keys = [c for c in sort_by if c != partition_by]
    place = F.struct(*keys, F.xxhash64(*df.columns).alias("__tie"))
    chance = F.pmod(F.xxhash64(F.lit(0), *df.columns), F.lit(1 << 30)) / (1 << 30)
    sizes = df.groupBy(partition_by).agg(F.count(F.lit(1)).alias("__rows"))
    sample = df.join(sizes, partition_by).where(chance < F.lit(sample_rows) / F.col("__rows"))
    ordered, size = F.col("__ordered"), F.size("__ordered")
    cuts = sample.groupBy(partition_by).agg(F.array_sort(F.collect_list(place)).alias("__ordered")).select(
        partition_by, F.array(*[F.get(ordered, F.floor(size * n / files_per_partition).cast("int"))
                                for n in range(1, files_per_partition)]).alias("__cuts"))
    slot = F.coalesce(F.size(F.filter("__cuts", lambda cut: cut <= place)), F.lit(0))
    (df.join(cuts, partition_by, "left").withColumn("__slot", slot)
     .repartitionByRange(partition_by, "__slot").select(*df.columns)
     .sortWithinPartitions(*sort_by)
     .write.mode("overwrite").partitionBy(partition_by).parquet(path))


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Total bytes and number of data files of a Parquet table, read from file metadata."""
    files = (spark.read.parquet(path)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_size"))
             .distinct())
    return files.agg(F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("total_bytes"),
                     F.count(F.lit(1)).alias("num_files"))


def bucketed_write(df: DataFrame, table: str, path: str, key: str, buckets: int,
                   partition_by: Sequence[str] = (), tasks_per_bucket: int | None = None) -> str:
    """Save ``df`` as catalog table ``table`` at ``path`` in ``buckets`` hash buckets on ``key``.

    Rows are hash-partitioned on ``key`` into ``buckets * tasks_per_bucket``
    tasks.  Because that count is a multiple of ``buckets`` and uses the same
    hash, every task holds rows of exactly one bucket and writes one file per
    bucket, while the write still runs on as many tasks as the
    shuffle allows (``tasks_per_bucket`` defaults to shuffle partitions / buckets).

    With ``partition_by`` the tasks share out the pairs of bucket and partition instead, so that each pair is
    one file however many tasks write.
    """
    spark = df.sparkSession
    if tasks_per_bucket is None:
        tasks_per_bucket = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)
    together = [F.pmod(F.hash(key), F.lit(buckets)), *partition_by] if partition_by else [F.col(key)]
    writer = (df.repartition(buckets * tasks_per_bucket, *together).write.mode("overwrite")
              .bucketBy(buckets, key).sortBy(key).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format("parquet").saveAsTable(table)
    return table
