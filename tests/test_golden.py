"""Small hand-built cases with known answers, including edge rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from strata.functions.history import (longest_streak_above, max_adjacent_delta,
                                      mean_adjacent_delta)
from strata.functions.ids import md5_prefix_id
from strata.functions.time import parse_event_time
from strata.operators.clickstream import first_days_hits
from strata.operators.graph import build_vertices
from strata.operators.quality import check_parity
from strata.operators.relational import keep_one_per_key
from strata.operators.scd import scd2_backfill, scd2_increment, snapshot_merge


def test_scd2_backfill_inclusive_bounds(spark):
    states = spark.createDataFrame(
        [("a", 2001, "Good"), ("a", 2002, "Good"), ("a", 2003, "Bad"), ("b", 2003, "Bad")],
        "player_name string, current_season bigint, scoring_class string")
    out = scd2_backfill(states, "player_name", "current_season", ["scoring_class"],
                        "start_date", "end_date")
    expected = spark.createDataFrame(
        [("a", "Good", 2001, 2002), ("a", "Bad", 2003, 2003), ("b", "Bad", 2003, 2003)],
        "player_name string, scoring_class string, start_date bigint, end_date bigint")
    assertDataFrameEqual(out.select(*expected.columns), expected)


def test_scd2_backfill_returning_value_and_nulls(spark):
    states = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, "y"), ("a", 3, "x"), ("a", 4, None), ("a", 5, None)],
        "k string, p int, v string")
    out = scd2_backfill(states, "k", "p", ["v"], "s", "e").select("v", "s", "e")
    assertDataFrameEqual(out, spark.createDataFrame(
        [("x", 1, 1), ("y", 2, 2), ("x", 3, 3), (None, 4, 5)], "v string, s int, e int"))


def test_scd2_increment_cases(spark):
    history = spark.createDataFrame([
        ("closed", "a", 1, 2), ("same", "a", 1, 4), ("changed", "a", 2, 4), ("missing", "a", 3, 4),
    ], "k string, v string, s int, e int")
    snapshot = spark.createDataFrame([("same", "a"), ("changed", "b"), ("new", "c")], "k string, v string")
    out = scd2_increment(history, snapshot, "k", ["v"], "s", "e", "asof", 5)
    expected = spark.createDataFrame([
        ("closed", "a", 1, 2, 5), ("same", "a", 1, 5, 5), ("changed", "a", 2, 4, 5),
        ("changed", "b", 5, 5, 5), ("missing", "a", 3, 4, 5), ("new", "c", 5, 5, 5),
    ], "k string, v string, s int, e int, asof int")
    assertDataFrameEqual(out.select(*expected.columns), expected)


def test_history_deltas_golden(spark):
    df = spark.createDataFrame([([20.1, 20.1, 18.0],), ([],)], "v array<double>")
    out = df.select(longest_streak_above("v", 20).alias("s20"), longest_streak_above("v", 10).alias("s10"),
                    max_adjacent_delta("v").alias("mx"), mean_adjacent_delta("v").alias("mean"))
    rows = out.collect()
    assert (rows[0].s20, rows[0].s10, rows[0].mx, rows[0].mean) == (2, 3, 2.1, 0.7)
    assert (rows[1].s20, rows[1].s10, rows[1].mx, rows[1].mean) == (0, 0, None, None)


def test_streak_is_strict_and_null_ends_a_run(spark):
    df = spark.createDataFrame([([20.0, 21.0, None, 21.0, 22.0, 23.0],), ([float("nan"), 25.0],)],
                               "v array<double>")
    assert [r[0] for r in df.select(longest_streak_above("v", 20)).collect()] == [3, 1]


def test_deltas_skip_null_pairs_and_divide_by_n(spark):
    df = spark.createDataFrame([([10.0, None, 14.0, 11.0],), ([5.0],)], "v array<double>")
    rows = df.select(max_adjacent_delta("v"), mean_adjacent_delta("v")).collect()
    assert tuple(rows[0]) == (3.0, 0.75)
    assert tuple(rows[1]) == (0.0, 0.0)


def test_first_days_hits_uses_only_its_partition(spark):
    arrays = spark.createDataFrame([
        ("2023-03-01", [0, 1, 3], "2023-03-01"), ("2023-03-01", [1, 2, 3], "2023-03-01"),
        ("2023-04-01", [], "2023-03-01"), ("2023-04-01", [7, 7, 7], "2023-02-01"),
        ("2023-03-01", [5], "2023-02-01"),
    ], "m string, hit_array array<bigint>, p string").select(
        F.to_date("m").alias("month_start"), "hit_array", F.to_date("p").alias("date_partition"))
    out = first_days_hits(arrays, dt.date(2023, 3, 1))
    assertDataFrameEqual(out, spark.createDataFrame(
        [("2023-03-01", 1, 3, 6), ("2023-04-01", 0, 0, 0)],
        "month_start string, num_hits_first_day bigint, num_hits_second_day bigint, "
        "num_hits_third_day bigint"))


def test_vertices_keep_first_row_by_order(spark):
    teams = spark.createDataFrame([
        (1, "ABC", "Zebras", "Town", None, 1900), (1, "ABC", "Ants", "Town", "Dome", 1900),
        (2, "XYZ", "Owls", "City", None, 1950), (2, "XYZ", "Owls", "City", "Hall", 1950),
    ], "team_id bigint, abbreviation string, nickname string, city string, arena string, yearfounded bigint")
    first = keep_one_per_key(teams, ["team_id"],
                             ["nickname", "city", ("arena", "nulls_last"), "abbreviation", "yearfounded"],
                             largest=False)
    out = build_vertices(first, "team_id", "team", {
        "nickname": F.col("nickname"), "arena": F.col("arena"), "year_founded": F.col("yearfounded")})
    rows = {r.identifier: r.properties for r in out.collect()}
    assert rows[1] == {"nickname": "Ants", "arena": "Dome", "year_founded": "1900"}
    assert rows[2] == {"nickname": "Owls", "arena": "Hall", "year_founded": "1950"}


def test_keep_one_per_key_null_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5.0, "b"), (2, None, "c")], "k int, pts double, x string")
    out = {r.k: r.x for r in keep_one_per_key(df, ["k"], ["pts"]).collect()}
    assert out == {1: "b", 2: "c"}


def test_event_time_forms(spark):
    df = spark.createDataFrame([("2024-03-05T14:22:31.123Z",), ("2024-03-05T14:22:31Z",),
                                ("2024-03-05 14:22:31",), ("",), (None,), ("2024-02-30T00:00:00Z",),
                                ("2024-03-05T14:22:31.12Z",)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_event_time("t"))).collect()]
    base = 1709648551 * 1_000_000
    assert got == [base + 123000, base, None, None, None, None, None]


def test_md5_prefix_id_matches_python(spark):
    import hashlib
    ips = ["10.0.0.1", "2001:db8::1", "é"]
    got = {r.ip: r.v for r in spark.createDataFrame([(i,) for i in ips], "ip string")
           .select("ip", md5_prefix_id("ip").alias("v")).collect()}
    for ip in ips:
        assert got[ip] == int(hashlib.md5(ip.encode()).hexdigest()[:15], 16)


def test_parity_check_reports_negative_odd(spark):
    df = spark.createDataFrame([(-3,), (-2,), (0,), (7,), (None,)], "id bigint")
    assert sorted(r.id for r in check_parity(df, "id", even=True).collect()) == [-3, 7]
    assert sorted(r.id for r in check_parity(df, "id", even=False).collect()) == [-2, 0]


def test_snapshot_merge_ignores_reloads(spark):
    load1 = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1)), (2, "b", dt.date(2024, 1, 1))],
                                  "id bigint, name string, updated date")
    load2 = spark.createDataFrame([(1, "a2", dt.date(2024, 2, 1)), (1, "a2", dt.date(2024, 2, 1))],
                                  "id bigint, name string, updated date")
    s1 = snapshot_merge(None, load1, "id", "updated").cache()
    s2 = snapshot_merge(s1, load2, "id", "updated").cache()
    s3 = snapshot_merge(s2, load1.unionByName(load2), "id", "updated")
    expected = spark.createDataFrame([
        (1, "a", dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
        (1, "a2", dt.date(2024, 2, 1), dt.date(2024, 2, 1), None),
        (2, "b", dt.date(2024, 1, 1), dt.date(2024, 1, 1), None),
    ], "id bigint, name string, updated date, valid_from date, valid_to date")
    assertDataFrameEqual(s2, expected)
    assertDataFrameEqual(s3, expected)


def test_pair_edges_name_every_pair_exactly_once(spark):
    from strata.operators.graph import pair_edges

    rows = [(1, p, "A" if p % 2 else "B", float(p)) for p in range(1, 41)]  # one large game
    rows += [(2, 1, "A", 1.0), (2, 2, "A", None), (2, 3, None, 3.0)]
    df = spark.createDataFrame(rows, "game bigint, player bigint, team string, pts double")
    split = {tuple(r[:3]): tuple(r[3:]) for r in pair_edges(
        df, "game", "player", "team", "pts", "same", "other").collect()}
    large = {(s, o, "same" if s % 2 == o % 2 else "other") for s in range(1, 41) for o in range(1, s)}
    assert set(split) == large | {(2, 1, "same"), (3, 2, "other"), (3, 1, "other")}
    assert sum(v[0] for v in split.values()) == 40 * 39 // 2 + 3
    assert split[(2, 1, "same")] == (1, None, 1.0)
    assert split[(3, 2, "other")] == (2, 6.0, 2.0)


def test_assignment_and_conversions_by_variant(spark):
    from strata.operators.experiments import (Experiment, Variant, assign_variants,
                                              variant_conversions)

    experiment = Experiment("button", [Variant("a", 0, 4999), Variant("b", 5000, 9999, {"color": "red"})],
                            {"color": "white", "size": "m"})
    units = spark.createDataFrame([(f"10.0.0.{i}",) for i in range(50)], "ip string")
    assigned = assign_variants(units, "ip", experiment).cache()
    for r in assigned.collect():
        assert (r.variant == "a") == (r.bucket < 5000)
        assert r.color == ("red" if r.variant == "b" else "white") and r.size == "m"
    converted = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",), ("10.0.0.2",), ("9.9.9.9",)], "ip string")
    out = {r.variant: r for r in variant_conversions(assigned, converted, "ip").collect()}
    assert sum(r.users for r in out.values()) == 50
    assert sum(r.converters for r in out.values()) == 2
