"""Click-stream jobs: sessions against a brute-force version, ordering, typed load law."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.clickstream import sessionize
from strata.plans import web


def brute_force_sessions(rows, gap_seconds):
    by_key = {}
    for ip, host, t in rows:
        by_key.setdefault((ip, host), []).append(t)
    out = []
    for (ip, host), times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > gap_seconds:
                out.append((ip, host, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((ip, host, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("chunk_seconds", [60, 900, 86400])
def test_sessions_match_brute_force(spark, chunk_seconds):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows = []  # made-up clicks: invented addresses and hosts
    # a hot key with bursts, exact 5-minute gaps, equal times and chunk-crossing sessions
    t = base
    for i in range(400):
        t += dt.timedelta(seconds=rng.choice([0, 1, 59, 299, 300, 301, 600, 3600]))
        rows.append(("9.9.9.9", "hot.example", t))
    for k in range(30):
        t = base + dt.timedelta(minutes=rng.randint(0, 600))
        for i in range(rng.randint(1, 12)):
            t += dt.timedelta(seconds=rng.randint(0, 500))
            rows.append((f"10.0.0.{k % 7}", f"h{k % 3}.example", t))
    rows.append(("1.1.1.1", "edge.example", base))
    rows.append(("1.1.1.1", "edge.example", base + dt.timedelta(seconds=300)))
    rows.append(("1.1.1.1", "edge.example", base + dt.timedelta(seconds=300)))
    rows.append(("1.1.1.1", "edge.example", base + dt.timedelta(seconds=600, microseconds=1)))
    df = spark.createDataFrame(rows, "ip string, host string, ts timestamp")
    got = sessionize(df, ["ip", "host"], "ts", gap_seconds=300, chunk_seconds=chunk_seconds)
    got_rows = sorted(tuple(r) for r in got.select("ip", "host", "session_start", "session_end",
                                                   "num_events").collect())
    assert got_rows == brute_force_sessions(rows, 300)


def test_events_sorted_total_order(spark, test_data_dir):
    rows = web.events_sorted(spark, os.path.join(test_data_dir, "sf0.01")).collect()
    keys = []
    for r in rows:
        ts = r.event_timestamp
        keys.append((r.host.encode(), 0 if ts is None else 1,
                     -(ts - dt.datetime(1970, 1, 1)).total_seconds() if ts else 0,
                     r.url.encode(), r.ip.encode()))
    assert keys == sorted(keys)


def test_partition_sort_orders_within_partitions(spark, test_data_dir):
    df = web.events_partition_sorted(spark, os.path.join(test_data_dir, "sf0.01"), partitions=4)
    per_partition = {}
    for r in df.collect():
        per_partition.setdefault(r.partition, []).append((r.host, r.event_timestamp))
    hosts = {}
    for p, items in per_partition.items():
        times = [t for _, t in items if t is not None]
        assert times == sorted(times)
        for h, _ in items:
            assert hosts.setdefault(h, p) == p


def test_typed_load_keeps_every_row(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "odd")
    valid = web.web_events_typed_load(spark, data_dir).count()
    raw = spark.read.parquet(f"{data_dir}/web_events.parquet")
    bad = raw.where(F.col("host").isNull() | F.col("url").isNull()
                    | web.parse_event_time("event_time").isNull()).count()
    assert valid + bad == raw.count()


def test_conversion_rate_is_ratio(spark, test_data_dir):
    rows = web.experiment_conversions(spark, os.path.join(test_data_dir, "sf0.01")).collect()
    for r in rows:
        assert r.converters <= r.users
        assert r.conversion_rate == pytest.approx(r.converters / r.users)
