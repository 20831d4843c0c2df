"""Streaming jobs: stream equals batch, late rows are dropped, a restart does not recount."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.clickstream import RAW_EVENT_SCHEMA
from strata.plans import streams, web
from strata.session import work_root
from strata.streaming.clicks import (append_to_table, click_source, deliver_enriched,
                                     parsed_clicks, windowed_counts)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def _event(ts, host="h.example", ip="1.1.1.1", headers='{"x-forwarded-for": "1.1.1.1"}'):
    # a made-up click row for the tests (addresses and hosts are invented)
    return ("/", None, "ua", host, ip, headers, ts, None, None)


def test_enrich_stream_matches_batch_rows(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "odd")
    got = streams.click_enrich_stream(spark, data_dir)
    parsed = web.parsed_events(spark, data_dir, "host").count()
    assert got.count() == parsed
    for r in got.where(F.col("geodata") != "{}").limit(50).collect():
        assert set(json.loads(r.geodata)) == {"country", "state", "city"}


def test_enrichment_fields_and_both_sinks(spark, scratch):
    rows = [
        _event("2024-03-01T00:00:00.123Z", headers='{"x-forwarded-for": "1.1.1.1, 2.2.2.2"}'),
        _event("2024-03-01T00:00:01Z", headers='{"x-forwarded-for": "3.3.3.3"}'),
        _event("2024-03-01T00:00:02Z", headers="not json"),
        _event("2024-03-01 00:00:03"),
    ]
    _raw(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/part0")
    geo = spark.createDataFrame([("3.3.3.3", "CA", None, "Town")], "ip string, country string, "
                                "state string, city string")
    q = deliver_enriched(click_source(spark, f"{scratch}/in/*"), geo, f"{scratch}/json",
                         f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt")
    q.awaitTermination()
    table = {r.event_timestamp: r for r in spark.read.parquet(f"{scratch}/table").collect()}
    assert len(table) == 3
    first = table[dt.datetime(2024, 3, 1, 0, 0, 0, 123000)]
    assert first.ip == "1.1.1.1, 2.2.2.2" and first.geodata == "{}"
    second = table[dt.datetime(2024, 3, 1, 0, 0, 1)]
    assert json.loads(second.geodata) == {"country": "CA", "state": "", "city": "Town"}
    assert table[dt.datetime(2024, 3, 1, 0, 0, 2)].ip is None
    texts = sorted(r.event_timestamp for r in spark.read.json(f"{scratch}/json").collect())
    assert texts == ["2024-03-01 00:00:00", "2024-03-01 00:00:01", "2024-03-01 00:00:02"]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_a_batch_is_stored_once_for_all_sinks(spark, scratch, monkeypatch):
    stored = []
    frame = type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: stored.append(self.columns) or persist(self, *level))
    rows = [_event("2024-03-01T00:00:01Z"), _event("2024-03-01 00:00:02"), _event(None), (None,) * len(RAW_EVENT_SCHEMA)]
    _raw(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/part0")
    # The address is listed twice: a click with a time matches both, a rejected one stays as it came.
    geo = spark.createDataFrame([("1.1.1.1", "CA", "ON", "Town"), ("1.1.1.1", "CA", "ON", "City"), (None, "US", "NY", "Town")],
                                "ip string, country string, state string, city string")
    deliver_enriched(click_source(spark, f"{scratch}/in/*"), geo, f"{scratch}/json", f"{scratch}/table",
                     f"{scratch}/quarantine", f"{scratch}/ckpt").awaitTermination()
    assert len(stored) == 1
    for sink in (spark.read.json(f"{scratch}/json"), spark.read.parquet(f"{scratch}/table")):
        assert sorted(json.loads(r.geodata)["city"] for r in sink.collect()) == ["City", "Town"]
        assert set(sink.columns) == {"ip", "event_timestamp", "referrer", "host", "url", "geodata", "run_id", "batch_id"}
    rejected = spark.read.parquet(f"{scratch}/quarantine")
    assert rejected.columns == [*RAW_EVENT_SCHEMA.names, "reason", "run_id", "batch_id"]
    assert sorted(map(repr, (tuple(r)[:-3] for r in rejected.collect()))) == sorted(map(repr, rows[1:]))


def test_late_rows_dropped_and_restart_resumes(spark, scratch):
    files = [
        [_event("2024-03-01T00:00:10Z"), _event("2024-03-01T00:06:00Z")],
        [_event("2024-03-01T00:12:00Z")],
        # late for the window [00:00, 00:05), which has closed by now
        [_event("2024-03-01T00:01:00Z"), _event("2024-03-01T00:20:00Z")],
    ]
    for i, rows in enumerate(files[:2]):
        _raw(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/part{i}")

    def run():
        clicks = parsed_clicks(click_source(spark, f"{scratch}/in/*"),
                               "15 seconds")
        q = append_to_table(windowed_counts(clicks, ["host"]), f"{scratch}/out", f"{scratch}/ckpt")
        q.awaitTermination()

    run()
    _raw(spark, files[2]).coalesce(1).write.parquet(f"{scratch}/in/part2")
    run()  # restart on the same checkpoint picks up only the new file
    got = {r.window_start: r.num_hits for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got[dt.datetime(2024, 3, 1, 0, 0)] == 1
    assert got[dt.datetime(2024, 3, 1, 0, 5)] == 1
    assert got[dt.datetime(2024, 3, 1, 0, 10)] == 1


def test_stream_windows_and_sessions_equal_batch(spark, scratch):
    from strata.operators.clickstream import sessionize, window_counts
    from strata.streaming.clicks import stream_sessions

    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(300):
        ts = base + dt.timedelta(seconds=(i * 37) % 5000 + (i % 3) * 400)
        rows.append(_event(ts.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z",
                           host=f"h{i % 4}.example", ip=f"10.0.0.{i % 5}"))
    # a far later event closes every earlier window and session
    sentinel = _event("2024-03-02T00:00:00Z", host="sentinel.example", ip="9.9.9.9")
    _raw(spark, rows + [sentinel]).coalesce(1).write.parquet(f"{scratch}/in/part0")

    def stream(build, name):
        clicks = parsed_clicks(click_source(spark, f"{scratch}/in/*"), "15 seconds")
        q = append_to_table(build(clicks), f"{scratch}/{name}", f"{scratch}/{name}_ckpt")
        q.awaitTermination()
        return spark.read.parquet(f"{scratch}/{name}").where(F.col("host") != "sentinel.example")

    batch_rows = _raw(spark, rows).withColumn("event_timestamp", web.parse_event_time("event_time"))
    streamed = stream(lambda c: windowed_counts(c, ["host"]), "windows")
    batch = window_counts(batch_rows, "event_timestamp", ["host"])
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))

    streamed = stream(lambda c: stream_sessions(c, ["ip", "host"]), "sessions")
    batch = sessionize(batch_rows, ["ip", "host"], "event_timestamp", gap_seconds=300)
    cols = ["ip", "host", "session_start", "session_end", "num_events"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == \
        sorted(map(tuple, batch.select(*cols).collect()))


def test_stream_window_jobs_agree_with_backfills(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    for stream_job, batch_job, keys in [
        (streams.host_hits_5min_stream, web.host_hits_5min_backfill, ["host"]),
        (streams.host_referrer_hits_5min_stream, web.host_referrer_hits_5min_backfill, ["host", "referrer"]),
    ]:
        batch = {tuple(r[:-1]): r[-1] for r in batch_job(spark, data_dir).collect()}
        streamed = {tuple(r[:-1]): r[-1] for r in stream_job(spark, data_dir).collect()}
        for key, hits in streamed.items():
            assert 0 < hits <= batch[key]
        latest = max(k[0] for k in batch)
        closed = {k for k in batch if k[0] + dt.timedelta(minutes=5) <= latest - dt.timedelta(seconds=15)}
        assert closed <= set(streamed)


def test_a_table_of_several_files_streams_like_a_single_file(spark, test_data_dir, scratch):
    from strata.streaming.clicks import click_table

    data_dir = os.path.join(test_data_dir, "sf0.001")
    rows = spark.read.parquet(f"{data_dir}/web_events.parquet")
    rows.repartition(4).write.parquet(f"{scratch}/several/web_events.parquet")
    for n, folder in enumerate((data_dir, f"{scratch}/several")):
        query = append_to_table(click_table(spark, folder), f"{scratch}/copy{n}", f"{scratch}/checkpoint{n}")
        query.awaitTermination()
        assert spark.read.parquet(f"{scratch}/copy{n}").count() == rows.count()


def test_a_new_checkpoint_keeps_what_was_delivered(spark, test_data_dir, scratch):
    from strata.streaming.clicks import click_table

    data_dir = os.path.join(test_data_dir, "sf0.001")
    geo = spark.read.parquet(f"{data_dir}/ip_geo.parquet")
    counts = []
    for checkpoint in ("first", "second", "second"):  # the third run has nothing new to read
        deliver_enriched(click_table(spark, data_dir), geo, f"{scratch}/json", f"{scratch}/table", f"{scratch}/bad",
                         f"{scratch}/{checkpoint}").awaitTermination()
        counts.append(spark.read.parquet(f"{scratch}/table").count())
    assert counts[0] > 0 and counts[1:] == [2 * counts[0], 2 * counts[0]]


@pytest.mark.parametrize("job", [
    "host_session_stats_stream",
    "host_referrer_hits_5min_stream",
    "click_enrich_stream",
    "host_hits_5min_stream",
    "sessionize_ip_host_stream",
])
def test_small_files_share_a_micro_batch(spark, scratch, job):
    for i in range(5):
        _raw(spark, [_event(f"2024-03-01T0{i}:00:00Z")]).coalesce(1).write.mode("append").parquet(f"{scratch}/web_events.parquet")
    spark.createDataFrame([("1.1.1.1", "CA", "ON", "Town")], "ip string, country string, state string, city string").write.parquet(
        f"{scratch}/ip_geo.parquet")
    pattern = f"{work_root(spark).removeprefix('file:')}/strata-runs/{job}-*"
    earlier = set(glob.glob(pattern))
    assert getattr(streams, job)(spark, scratch).count() > 0
    folder, = set(glob.glob(pattern)) - earlier
    assert len(glob.glob(f"{folder}/checkpoint/offsets/[0-9]*")) <= 2  # one with rows, and one that closes windows


def test_batch_bytes_split_the_input(spark, scratch):
    for i in range(3):
        _raw(spark, [_event(f"2024-03-01T0{i}:00:00Z")]).coalesce(1).write.parquet(f"{scratch}/in/part{i}")
    query = append_to_table(click_source(spark, f"{scratch}/in/*", batch_bytes=1), f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    assert len(glob.glob(f"{scratch}/ckpt/offsets/[0-9]*")) == 3
    assert spark.read.parquet(f"{scratch}/out").count() == 3
