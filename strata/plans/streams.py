"""Streaming click jobs: enrichment to two sinks, 5-minute host counts, live sessions.

Each job reads ``web_events`` as a stream from the data folder, runs until the
available input is processed (trigger ``availableNow``), and returns its table
sink read back as a batch frame.  Checkpoints live in the job's run folder;
starting the same job again on that folder resumes from the committed offsets
and window state instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_folder
from strata.sources.tables import read_table
from strata.streaming.clicks import (ENRICHED_COLUMNS, append_to_table, click_table,
                                     deliver_enriched, keep_totals, latest_totals, parsed_clicks,
                                     stream_sessions, windowed_counts)


def click_enrich_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Enrich the click stream once and deliver it to a JSON folder sink and a table sink."""
    folder = new_run_folder(spark, "click_enrich_stream")
    query = deliver_enriched(click_table(spark, data_dir, files_per_batch), read_table(spark, data_dir, "ip_geo"),
                             json_sink=f"{folder}/enriched_json", table_sink=f"{folder}/enriched",
                             quarantine=f"{folder}/quarantine", checkpoint=f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/enriched").select(*ENRICHED_COLUMNS)


def _stream_to_table(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    folder = new_run_folder(spark, job)
    query = append_to_table(stream, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/table")


def host_hits_5min_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Hits per host in 5-minute event-time windows, appended as each window closes."""
    clicks = parsed_clicks(click_table(spark, data_dir, files_per_batch), "15 seconds")
    return _stream_to_table(spark, windowed_counts(clicks, ["host"]), "host_hits_5min_stream")


def host_referrer_hits_5min_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Hits per host and referrer in 5-minute event-time windows, appended as windows close."""
    clicks = parsed_clicks(click_table(spark, data_dir, files_per_batch), "15 seconds")
    return _stream_to_table(spark, windowed_counts(clicks, ["host", "referrer"]),
                            "host_referrer_hits_5min_stream")


def sessionize_ip_host_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Sessions per (address, host) with a 5-minute gap, emitted as the watermark closes them."""
    clicks = parsed_clicks(click_table(spark, data_dir, files_per_batch), "15 seconds")
    return _stream_to_table(spark, stream_sessions(clicks, ["ip", "host"], "5 minutes"),
                            "sessionize_ip_host_stream")


def host_session_stats_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Sessions and mean events per session for each host, from the sessions that the live stream closed.

    Each micro-batch adds the sessions it closed to the hosts' totals; no session is read again.
    """
    folder = new_run_folder(spark, "host_session_stats_stream")
    sessions = stream_sessions(parsed_clicks(click_table(spark, data_dir, files_per_batch)), ["ip", "host"])
    keep_totals(sessions, ["host"], {"num_sessions": "1", "total_events": "num_events"},
                f"{folder}/totals", f"{folder}/checkpoint").awaitTermination()
    return latest_totals(spark, f"{folder}/totals").select(
        "host", "num_sessions", "total_events", (F.col("total_events") / F.col("num_sessions")).alias("avg_events_per_session"))
