"""Tables that grow step by step: each step equals a full build, and touches only its own share."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.values import log_factorial
from strata.operators.experiments import daily_readout
from strata.operators.marts import order_summaries
from strata.operators.relational import interval_join
from strata.plans import games, players, shop, web
from strata.session import session_conf
from strata.sources.layout import clustered_write
from strata.sources.tables import write_table
from strata.sources.versions import BucketedTable, StepTable
from strata.streaming.clicks import keep_totals, latest_totals

from support import assert_same_rows, duckdb_rows


def test_a_change_writes_only_the_buckets_it_touches(spark, scratch):
    rows = spark.range(1000).select("id", F.lit("old").alias("state"))
    table = BucketedTable(spark, f"{scratch}/t", rows.schema, "id", buckets=8)
    table.create(rows)
    version, before = table.folders()
    reader = table.read()  # opened before the change, read after it
    table.upsert(spark.createDataFrame([(5, "new"), (5000, "new")], rows.schema))
    changed = {bucket for bucket, folder in table.folders()[1].items() if folder != before[bucket]}
    assert version == 0 and table.folders()[0] == 1 and 1 <= len(changed) <= 2
    assert {r.id for r in table.read().where("state = 'new'").collect()} == {5, 5000} and table.read().count() == 1001
    assert reader.where("state = 'new'").count() == 0 and reader.count() == 1000
    table.upsert(rows.limit(0))
    assert table.folders()[0] == 1


def test_a_stopped_change_is_never_read(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "id long, state string")
    table = BucketedTable(spark, f"{scratch}/t", rows.schema, "id", buckets=2)
    table.create(rows)
    rows.write.parquet(f"{scratch}/t/rows/1-stopped/__bucket=0")  # files of a change that never named its version
    assert table.read().collect() == rows.collect()
    table.upsert(spark.createDataFrame([(1, "b")], rows.schema))
    assert [tuple(r) for r in table.read().collect()] == [(1, "b")]


def test_an_empty_table_takes_rows(spark, scratch):
    rows = spark.createDataFrame([], "id long, state string")
    table = BucketedTable(spark, f"{scratch}/t", rows.schema, "id", buckets=2)
    table.create(rows)
    assert table.read().count() == 0
    table.upsert(spark.createDataFrame([(None, "a"), (1, "b")], rows.schema))
    assert table.read().count() == 2


def test_a_customer_load_writes_no_closed_version_again(spark, scratch):
    def load(*rows):
        return spark.createDataFrame([(i, n, dt.date(2024, m, 1)) for i, n, m in rows], "id long, name string, last_updated_dt date")

    schema = shop.snapshot_merge(None, load(), "id", "last_updated_dt").schema
    table = StepTable(spark, f"{scratch}/t", schema, "load_number", shop.T.IntegerType())
    loads = [load((1, "a", 1), (2, "b", 1)), load((1, "c", 2)), load((1, "d", 3), (3, "e", 3))]
    for number, rows in enumerate(loads + loads[2:]):  # the last one twice
        shop.add_customer_load(table, rows, min(number, 2))
    everything = shop.snapshot_merge(None, loads[0].unionByName(loads[1]).unionByName(loads[2]), "id", "last_updated_dt")
    assert_same_rows(table.read(2).collect(), everything.collect())
    closed = spark.read.schema(table.schema).parquet(table.path).where("not is_open")
    assert sorted((r.load_number, r.name) for r in closed.collect()) == [(1, "a"), (2, "c")]


def test_sessions_by_day_equal_all_at_once(spark, scratch):
    """Clicks made up for the test, many of them around midnight."""
    source, start = random.Random(4), dt.datetime(2024, 3, 1, 23, 40, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(days=source.choice([0, 0, 1, 3]), seconds=source.choice([0, 300, source.randrange(3000)]))
             for _ in range(400)]
    times += [dt.datetime(2024, 3, d, 23, 55, tzinfo=dt.timezone.utc) for d in (1, 2)] + [dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in (2, 3)]
    clicks = spark.createDataFrame([(source.choice("ab"), "h", t) for t in times], "ip string, host string, event_timestamp timestamp")
    table, first = web.session_days(spark, f"{scratch}/sessions"), dt.date(2024, 3, 1)
    day_of = F.to_date("event_timestamp")
    for number in [0, 1, 2, 3, 4, 4]:
        day = first + dt.timedelta(days=number)
        web.add_session_day(table, clicks.where(day_of == F.lit(day)), day, is_first=number == 0)
        expected = web.sessionize(clicks.where(day_of <= F.lit(day)), ["ip", "host"], "event_timestamp")
        assert_same_rows(table.read(day).collect(), expected.collect())


def test_edges_by_day_in_any_order_and_with_corrections(spark, scratch):
    """Box scores made up for the test."""
    source = random.Random(6)
    scores = [(day, 100 * day + g, p, source.choice("XY"), source.choice([None, 1.0, 7.0])) for day in range(3) for g in range(4)
              for p in source.sample(range(8), 5)]
    schema = "day int, game_id long, player_id long, team_abbreviation string, pts double"
    wrong = [(d, g, p, t, 50.0) for d, g, p, t, _ in scores if d == 1]
    for day, rows in [(2, scores), (1, wrong), (0, scores), (1, scores), (2, scores)]:
        games.add_edge_day(spark.createDataFrame(rows, schema).where(F.col("day") == day).drop("day"), day, f"{scratch}/edges")
    games.add_edge_day(spark.createDataFrame(scores, schema).drop("day"), 0, f"{scratch}/at_once")
    totals = games.player_edge_totals(spark, f"{scratch}/edges").collect()
    assert len(totals) > 20
    assert_same_rows(totals, games.player_edge_totals(spark, f"{scratch}/at_once").collect())


def test_totals_go_on_after_a_restart(spark, scratch):
    def land(name, rows):
        spark.createDataFrame(rows, "host string, n long").coalesce(1).write.parquet(f"{scratch}/in/{name}")

    def run():
        stream = spark.readStream.schema("host string, n long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
        keep_totals(stream, ["host"], {"rows": "1", "total": "n"}, f"{scratch}/totals", f"{scratch}/checkpoint").awaitTermination()
        return {tuple(r) for r in latest_totals(spark, f"{scratch}/totals").collect()}

    land("a", [("x", 1), ("x", 2), (None, 5)])
    land("b", [("y", 3)])
    assert run() == {("x", 2, 3), (None, 1, 5), ("y", 1, 3)}
    land("c", [("x", 4)])
    assert run() == run() == {("x", 3, 7), (None, 1, 5), ("y", 1, 3)}


def test_period_metrics_stay_close_to_exact_counts(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in shop.order_metrics_by_period(spark, data_dir).collect()}
    expected = {row[:3]: row[3:] for row in duckdb_rows(data_dir, shop.ORDER_TOTALS_BY_PERIOD_SQL)}
    assert found.keys() == expected.keys() and max(row[2] for row in expected.values()) > 200
    for key, (total, count, customers) in expected.items():
        assert found[key][:2] == (total, count)
        assert abs(found[key][2] - customers) <= (0.05 * customers if customers > 100 else 0)


def test_a_day_of_summaries_replaces_only_itself(spark, scratch):
    fact = spark.createDataFrame([(1, dt.date(2024, 1, d), "placed", 5) for d in (1, 1, 2)],
                                 "user_id long, order_date date, status string, amount int")
    shop.store_order_summaries(fact, f"{scratch}/s")
    shop.store_order_summaries(fact.where("order_date = '2024-01-01'").limit(1), f"{scratch}/s")
    assert {r.order_date.day: r.order_count for r in spark.read.parquet(f"{scratch}/s").collect()} == {1: 1, 2: 1}
    assert order_summaries(fact).count() == 2


def test_files_of_a_day_hold_ranges_of_their_own(spark, scratch):
    rows = spark.range(20000).select(
        F.when(F.col("id") % 3 > 0, "common").otherwise(F.concat(F.lit("b"), F.col("id") % 50)).alias("browser"),
        (F.xxhash64("id") % 100).alias("host"), F.when(F.col("id") % 10 < 9, 1).otherwise(2).alias("day"), "id")
    with session_conf(spark, spark__sql__adaptive__coalescePartitions__enabled="false", spark__sql__shuffle__partitions="64"):
        clustered_write(rows, f"{scratch}/t", "day", ["day", "browser", "host"])
    place = F.struct("browser", "host")
    files = spark.read.parquet(f"{scratch}/t").groupBy("day", F.input_file_name().alias("file")).agg(
        F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("n")).orderBy("day", "low", "high").collect()
    for day in (1, 2):
        own = [f for f in files if f.day == day]
        assert len(own) == 4 and max(f.n for f in own) < 2 * min(f.n for f in own)
        assert all(tuple(a.high) <= tuple(b.low) for a, b in zip(own, own[1:]))
    assert spark.read.parquet(f"{scratch}/t").select(*rows.columns).exceptAll(rows).isEmpty()


def test_partitions_get_few_files(spark, scratch):
    write_table(spark.range(0, 4000, 1, 16).select("id", (F.col("id") % 5).alias("day")), f"{scratch}/t", partition_by=["day"])
    assert all(len([f for f in os.listdir(f"{scratch}/t/day={d}") if f.endswith(".parquet")]) == 1 for d in range(5))


def test_points_in_seasons_of_uneven_length(spark):
    source = random.Random(2)
    seasons = [(n, a, a + source.choice([0, 3, 40, 900])) for n, a in enumerate(source.sample(range(-500, 3000), 40))] + [(99, 10, 5)]
    points = [(n, source.choice([None, *range(-600, 4000)])) for n in range(300)]
    joined = interval_join(spark.createDataFrame(points, "point long, at long"), "at",
                           spark.createDataFrame(seasons, "season long, start long, end long"), "start", "end", width=50)
    expected = [(p, n) for p, at in points for n, a, b in seasons if at is not None and a <= at <= b]
    assert sorted((r.point, r.season) for r in joined.collect()) == sorted(expected)
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()


def test_logarithms_of_factorials(spark):
    found = spark.range(200).select("id", log_factorial(F.col("id")).alias("value")).collect()
    exact = np.concatenate([[0], np.cumsum(np.log(np.arange(1, 200)))])
    assert all(abs(r.value - exact[r.id]) < 1e-9 for r in found)


def test_daily_looks_rarely_find_an_effect_where_there_is_none(spark):
    """Twelve experiments made up for the test, without an effect and with an even split, looked at on 20 days."""
    source = np.random.default_rng(5)
    rows = [(int(v), int(d), bool(c)) for v, d, c in zip(source.integers(0, 2, 60000), source.integers(0, 20, 60000), source.random(60000) < 0.2)]
    wrong = uneven = 0
    for n in range(12):
        part = spark.createDataFrame(rows[5000 * n:5000 * (n + 1)], "variant int, number int, converted boolean").select(
            F.col("variant").cast("string").alias("variant"), F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("number")).alias("day"), "converted")
        days = daily_readout(part, "day", "converted", {"0": "old", "1": "new"}).collect()
        assert len(days) == 20 and days[-1].effect_low < days[-1].effect < days[-1].effect_high
        wrong += any(d.effect_low > 0 or d.effect_high < 0 for d in days if d.effect_low is not None)
        uneven += any(d.uneven_assignment for d in days)
    assert wrong <= 1 and uneven == 0


def test_other_sql_over_the_players_table(spark, test_data_dir):
    sql = "SELECT count(*) AS n FROM players WHERE longest_streak_above(transform(seasons, s -> CAST(s.pts AS DOUBLE)), :least) >= :runs"
    data_dir = os.path.join(test_data_dir, "odd")
    counts = [players.player_history_sql_report(spark, data_dir, sql=sql, args={"least": 10.0, "runs": runs}).first().n for runs in (0, 1, 3)]
    assert counts[0] > counts[1] > counts[2] > 0


def test_user_states_need_the_day_before(spark, scratch):
    """Clicks made up for the test."""
    clicks = spark.createDataFrame([(1, f"2024-03-0{d}T10:00:00Z") for d in (1, 2, 4)], "user_id long, event_time string")
    states = web.user_states(web._active_users(clicks.where("event_time < '2024-03-02'")))
    write_table(states, f"{scratch}/states", partition_by=["activity_date"])
    with pytest.raises(ValueError):
        web.add_user_states(clicks, dt.date(2024, 3, 4), f"{scratch}/states")
    for day in (2, 3, 4):
        web.add_user_states(clicks, dt.date(2024, 3, day), f"{scratch}/states")
    rows = spark.read.parquet(f"{scratch}/states").orderBy("activity_date").collect()
    assert [r.state for r in rows] == ["new", "retained", "churned", "resurrected"]
