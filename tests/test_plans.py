"""Physical-plan properties that keep the jobs scalable: pruning, pushdown, partial aggregation."""

import contextlib
import datetime as dt
import io
import os

from strata.operators.clickstream import sessionize
from strata.operators.relational import keep_one_per_key
from strata.operators.scd import scd2_backfill
from strata.plans import games, players, web


def plan_of(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def test_dedupe_aggregates_partially_before_the_shuffle(spark, test_data_dir):
    plan = plan_of(games.game_details_dedupe(spark, os.path.join(test_data_dir, "sf0.01")))
    assert "partial_max" in plan


def test_sessions_shuffle_rows_by_time_chunk(spark):
    df = spark.createDataFrame([("a", "h", dt.datetime(2024, 3, 1))], "ip string, host string, ts timestamp")
    plan = plan_of(sessionize(df, ["ip", "host"], "ts"))
    assert "hashpartitioning(ip#" in plan and "__chunk" in plan
    assert "partial_count" in plan


def test_season_filter_and_columns_reach_the_scan(spark, test_data_dir):
    seasons = players.player_seasons(spark, os.path.join(test_data_dir, "sf0.01"))
    plan = plan_of(players.players_snapshot(seasons, 2010))
    assert "PushedFilters: [IsNotNull(season), LessThanOrEqual(season,2010)]" in plan
    assert "ReadSchema: struct<player_name:string,height:string" in plan
    assert "netrtg" not in plan


def test_month_text_range_reaches_the_scan(spark, test_data_dir):
    events = web.web_events(spark, os.path.join(test_data_dir, "sf0.01"))
    plan = plan_of(web.monthly_hit_rows(events, dt.date(2024, 3, 31)))
    assert "GreaterThanOrEqual(event_time,2024-03-01)" in plan
    assert "LessThan(event_time,2024-04-01)" in plan


def test_scd_backfill_shuffles_once(spark, test_data_dir):
    seasons = players.player_seasons(spark, os.path.join(test_data_dir, "sf0.01"))
    states = players.season_states(seasons, 2022)
    plan = plan_of(scd2_backfill(states, "player_name", "current_season", ["scoring_class"], "s", "e"),
                   "simple")
    assert plan.count("Exchange hashpartitioning") == 1


def test_one_per_key_keeps_the_largest_row_under_a_hot_key(spark):
    rows = [(1, float(i % 97), f"r{i}") for i in range(20000)] + [(2, None, "x")]
    df = spark.createDataFrame(rows, "k int, pts double, tag string").repartition(16)
    out = {r.k: (r.pts, r.tag) for r in keep_one_per_key(df, ["k"], ["pts"]).collect()}
    assert out[1][0] == 96.0 and out[2] == (None, "x")


def test_bucketed_snapshots_match_and_skip_the_snapshot_shuffle(spark, test_data_dir, scratch):
    from strata.operators.cumulative import cumulate_step
    from strata.sources.tables import PeriodSnapshots

    data_dir = os.path.join(test_data_dir, "sf0.001")
    plain = players.players_cumulate_season(spark, data_dir, 2000).collect()
    bucketed = players.players_cumulate_season(spark, data_dir, 2000, buckets=4).collect()
    assert sorted(map(repr, plain)) == sorted(map(repr, bucketed))

    snapshots = PeriodSnapshots(spark, scratch, "players", players.SNAPSHOT_SCHEMA, "current_season",
                                "player_name", buckets=4)
    players.cumulate_players(players.player_seasons(spark, data_dir), 1998, snapshots)
    current = players.player_seasons(spark, data_dir).where("season = 1999").select(
        "player_name", *players.ATTRIBUTES, players.F.array(players._season_struct()).alias("new_items"),
        players.scoring_class("pts").alias("new_class"))
    step = cumulate_step(snapshots.read(1998), current, "player_name", "current_season", 1999,
                         "seasons", "new_items", "scoring_class", "new_class",
                         keep_first=players.ATTRIBUTES, since_col="years_since_last_active")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(step, "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Bucketed: true" in plan


def test_history_statistics_stay_in_the_jvm(spark, test_data_dir):
    seasons = players.player_seasons(spark, os.path.join(test_data_dir, "sf0.001"))
    snap = players.players_snapshot(seasons, 2022)
    from strata.functions.history import longest_streak_above, max_adjacent_delta
    v = players.F.transform("seasons", lambda s: s["pts"].cast("double"))
    plan = plan_of(snap.select(longest_streak_above(v, 20), max_adjacent_delta(v)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cumulative_run_resumes_after_a_stop(spark, test_data_dir, scratch):
    from strata.sources.tables import PeriodSnapshots

    data_dir = os.path.join(test_data_dir, "sf0.001")
    seasons = players.player_seasons(spark, data_dir)
    whole = PeriodSnapshots(spark, f"{scratch}/whole", "players", players.SNAPSHOT_SCHEMA,
                            "current_season", "player_name")
    players.cumulate_players(seasons, 2003, whole)
    parts = PeriodSnapshots(spark, f"{scratch}/parts", "players", players.SNAPSHOT_SCHEMA,
                            "current_season", "player_name")
    players.cumulate_players(seasons, 1999, parts)
    players.cumulate_players(seasons, 2003, parts, resume_after=1999)
    assert sorted(map(repr, whole.read(2003).collect())) == sorted(map(repr, parts.read(2003).collect()))
