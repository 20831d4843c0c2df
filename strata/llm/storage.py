"""Intermediate results kept in the session's shared work area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_run_folder, session_conf

BATCH_BYTES = "8m"


def stored(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` once as Parquet below the shared work area and read them back.

    Later steps then neither recompute the rows nor depend on the executors that made them.
    """
    path = new_run_folder(rows.sparkSession, name)
    # Long texts and packed arrays make the usual 10,000 rows a batch too large for a Python worker's memory.
    with session_conf(rows.sparkSession, spark__sql__execution__arrow__maxBytesPerBatch=BATCH_BYTES):
        rows.write.option("compression", compression).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def total_bytes(docs: DataFrame, text_column: str) -> int:
    """Bytes of text in all rows; sizes of groups and partitions are derived from it."""
    return docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
