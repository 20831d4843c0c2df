"""Click-stream operators: parsing, typed binding, windowed counts, sessions and hit arrays.

Click streams are skewed: one crawler address can hold a large share of all
rows and one host more than a quarter.  Counting jobs therefore aggregate
(partially, before the shuffle) instead of gathering rows per key, and
sessions are cut per time chunk so a hot (address, host) pair is spread over
many tasks instead of being sorted by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.time import parse_event_time

# Declared types of the raw click record.
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("referrer", T.StringType()),
    T.StructField("user_agent", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("ip", T.StringType()), T.StructField("headers", T.StringType()),
    T.StructField("event_time", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
])


def with_event_timestamp(events: DataFrame, text: str = "event_time",
                         name: str = "event_timestamp") -> DataFrame:
    """Add the parsed event time (NULL for text in other forms)."""
    return events.withColumn(name, parse_event_time(text))


def typed_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bind raw rows to the typed event record; returns (valid rows, quarantined rows).

    Required: non-NULL ``host`` and ``url`` and a parsable ``event_time``;
    ``user_id``, ``device_id`` and ``referrer`` are optional.  A quarantined row
    keeps its raw values and names the first failed requirement in ``reason``.
    """
    ts = parse_event_time("event_time")
    reason = (F.when(F.col("host").isNull(), F.lit("host"))
              .when(F.col("url").isNull(), F.lit("url"))
              .when(ts.isNull(), F.lit("event_time")))
    checked = events.withColumn("__reason", reason)
    valid = checked.where(F.col("__reason").isNull()).select(
        "user_id", "device_id", "referrer", "host", "url", ts.alias("event_time"))
    quarantined = checked.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return valid, quarantined


def window_counts(events: DataFrame, ts: str, keys: Sequence[str], size: str = "5 minutes",
                  count_name: str = "num_hits") -> DataFrame:
    """Rows per tumbling event-time window (aligned to the epoch, so to midnight UTC) and keys."""
    return (events.where(F.col(ts).isNotNull())
            .groupBy(F.window(ts, size).start.alias("window_start"), *keys)
            .agg(F.count(F.lit(1)).alias(count_name)))


def sessionize(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int = 300,
               chunk_seconds: int = 900) -> DataFrame:
    """Sessions per ``keys``: a new session starts when the time since the previous event
    of the same keys exceeds ``gap_seconds`` (a gap of exactly that length continues it).

    Returns ``keys``, ``session_start``, ``session_end`` and ``num_events``.

    Rows are shuffled once, on (keys, time chunk), so one very busy key is
    ordered by many tasks.  Within a chunk, rows are cut into segments at every
    gap and only segment summaries (first, last, count) leave that stage.  The
    segments of a key are then ordered per key: a key has at most one segment
    per chunk plus one per session, and sessions are at least ``gap_seconds``
    apart, so that number is bounded by the key's time span, not by its rows.
    A segment starts a session when it begins more than the gap after the
    previous segment ends; sessions are the union of their segments, and the
    final aggregate reuses the per-key partitioning.
    """
    keys = list(keys)
    gap = gap_seconds * 1_000_000
    chunk_us = chunk_seconds * 1_000_000
    rows = events.where(F.col(ts).isNotNull()).select(*keys, F.unix_micros(F.col(ts)).alias("__t"))
    rows = rows.withColumn("__chunk", F.floor(F.col("__t") / chunk_us))

    in_chunk = Window.partitionBy(*keys, "__chunk").orderBy("__t")
    prev = F.lag("__t").over(in_chunk)
    inner_start = F.when(prev.isNotNull() & (F.col("__t") - prev > gap), F.col("__t"))
    flagged = rows.withColumn("__inner_start", inner_start).withColumn(
        "__segment",
        F.max("__inner_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segments = flagged.groupBy(*keys, "__chunk", "__segment").agg(
        F.min("__t").alias("__first"), F.max("__t").alias("__last"),
        F.count(F.lit(1)).alias("__n"))

    return _join_segments(segments, keys, gap)


def continue_sessions(open_sessions: DataFrame, sessions: DataFrame, keys: Sequence[str], gap_seconds: int = 300) -> DataFrame:
    """``sessions`` of a later stretch of time together with those left open before it.

    An open session goes on in a later one of the same keys that starts at most ``gap_seconds`` after its end.
    """
    segments = open_sessions.unionByName(sessions).select(
        *keys, F.unix_micros("session_start").alias("__first"), F.unix_micros("session_end").alias("__last"),
        F.col("num_events").alias("__n"))
    return _join_segments(segments, list(keys), gap_seconds * 1_000_000)


def _join_segments(segments: DataFrame, keys: list[str], gap: int) -> DataFrame:
    by_key = Window.partitionBy(*keys).orderBy("__first")
    prev_last = F.lag("__last").over(by_key)
    starts = prev_last.isNull() | (F.col("__first") - prev_last > gap)
    located = segments.withColumn(
        "__session",
        F.max(F.when(starts, F.col("__first"))).over(
            by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = located.groupBy(*keys, "__session").agg(
        F.min("__first").alias("__start"), F.max("__last").alias("__end"),
        F.sum("__n").alias("num_events"))
    return sessions.select(
        *keys, F.timestamp_micros("__start").alias("session_start"),
        F.timestamp_micros("__end").alias("session_end"), "num_events")


def session_stats(sessions: DataFrame, by: str) -> DataFrame:
    """Per ``by``: number of sessions, total events and mean events per session."""
    return sessions.groupBy(by).agg(
        F.count(F.lit(1)).alias("num_sessions"),
        F.sum("num_events").alias("total_events"),
        F.avg("num_events").cast("double").alias("avg_events_per_session"),
    )


def daily_hit_arrays(events: DataFrame, user: str, day: Column, run_date: dt.date) -> DataFrame:
    """Per user with activity in ``run_date``'s month up to ``run_date``: an array of daily
    hit counts, element i being day ``month_start + i``, 0 when none.

    Rows are first counted per (user, day) with partial aggregation; only those
    counts (at most one per day) are gathered per user.
    """
    month_start = run_date.replace(day=1)
    days = (run_date - month_start).days + 1
    counted = (events.where(F.col(user).isNotNull())
               .select(F.col(user).alias(user), day.alias("__day"))
               .where((F.col("__day") >= F.lit(month_start)) & (F.col("__day") <= F.lit(run_date)))
               .groupBy(user, "__day").agg(F.count(F.lit(1)).alias("__hits")))
    per_user = counted.groupBy(user).agg(F.map_from_entries(F.collect_list(F.struct(
        F.datediff(F.col("__day"), F.lit(month_start)).alias("k"), F.col("__hits").alias("v"))))
        .alias("__by_day"))
    hits = F.transform(F.sequence(F.lit(0), F.lit(days - 1)),
                       lambda i: F.coalesce(F.try_element_at(F.col("__by_day"), i),
                                            F.lit(0).cast("bigint")))
    return per_user.select(user, F.lit(month_start).alias("month_start"), hits.alias("hit_array"),
                           F.lit(run_date).alias("date_partition"))


def first_days_hits(hit_arrays: DataFrame, ds: dt.date) -> DataFrame:
    """Sums of the first three array positions per month within partition ``ds``;
    a missing position or NULL element counts 0."""
    names = ["num_hits_first_day", "num_hits_second_day", "num_hits_third_day"]
    rows = hit_arrays.where(F.col("date_partition") == F.lit(ds))
    sums = [F.sum(F.coalesce(F.get(F.col("hit_array"), i), F.lit(0))).cast("bigint").alias(n)
            for i, n in enumerate(names)]
    return rows.groupBy(F.date_format("month_start", "yyyy-MM-dd").alias("month_start")).agg(*sums)
