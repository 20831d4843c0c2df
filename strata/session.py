"""Session settings and the shared work area used by jobs that write tables.

Jobs that materialise intermediate or output tables (cumulative snapshots,
staging tables, stream checkpoints) write them under a *work root*: the shared
folder named by ``spark.checkpoint.dir``.  On a cluster this must be storage
every executor can reach (HDFS, object store); it is never a machine-local
temporary folder.  When the setting is absent the session's warehouse folder is
used instead, which is what ``saveAsTable`` would use anyway.

Every run writes below a fresh, uniquely named folder, so a rerun never reads
and overwrites the same files and nothing has to be deleted up front.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings a job on this library benefits from.  AQE re-plans joins and
# coalesces partitions at runtime and splits skewed join partitions; the
# session time zone is UTC so that dates derived from instants are UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def sized_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    The initial shuffle width aims at ``target_partition_bytes`` of input per
    partition (never fewer than two per core), so sorts and aggregates of the
    largest stages fit in task memory and spill rarely; AQE then coalesces
    small stages towards the same advisory size and splits skewed join
    partitions.  Streaming jobs fix their state partitions at first start, so
    size them before the first run.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's ``spark.checkpoint.dir`` (or the context's checkpoint folder), if any."""
    try:
        sc = spark.sparkContext
        return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext expose only the SQL conf
        return spark.conf.get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under: ``spark.checkpoint.dir``, else the warehouse."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the work root."""
    return f"{work_root(spark)}/strata-runs/{job}-{uuid.uuid4().hex[:12]}"


def new_table_name(job: str) -> str:
    """A fresh catalog table name for one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Temporarily set SQL settings (dots written as ``__``), restoring them afterwards."""
    previous = {}
    for key, value in settings.items():
        name = key.replace("__", ".")
        previous[name] = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(df: DataFrame, job: str = "materialized") -> DataFrame:
    """Compute ``df`` once and cut its lineage, so later changes to its sources do not alter it.

    Uses a reliable checkpoint in the session's checkpoint folder when one is
    set, otherwise writes the rows below the work root and reads them back.
    """
    spark = df.sparkSession
    try:
        reliable = bool(spark.sparkContext.getCheckpointDir())
    except Exception:  # no local SparkContext: fall back to a written table
        reliable = False
    if reliable:
        return df.checkpoint(eager=True)
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
