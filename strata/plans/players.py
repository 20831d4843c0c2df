"""Player history jobs over ``player_seasons`` (one row per player and season).

The cumulative players table holds, per player and season, the whole season
history so far in an array, a scoring class and an activity flag.  It is built
either one season at a time (each step reads only the previous snapshot and
one season of facts, and writes its snapshot as a partition) or for every
season at once.  Type-2 histories of the scoring class are derived from those
snapshots, and per-player statistics are read straight from the arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.history import (last_over_first_ratio, longest_streak_above,
                                      max_adjacent_delta, mean_adjacent_delta, scoring_class)
from strata.functions.sql_functions import register_history_functions
from strata.functions.values import parses_above
from strata.operators.cumulative import (bounded_prepend, cumulate_step, history_spine,
                                         largest_non_null, latest_of)
from strata.operators.scd import scd2_backfill, scd2_increment
from strata.session import new_run_folder
from strata.sources.tables import (PeriodSnapshots, read_partition, read_table, view_sql,
                                   write_partition, write_table)

ATTRIBUTES = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
SEASON_FIELDS = ["season", "pts", "ast", "reb", "weight"]
SEASON_TYPE = T.ArrayType(T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("pts", T.FloatType()),
    T.StructField("ast", T.FloatType()),
    T.StructField("reb", T.FloatType()),
    T.StructField("weight", T.IntegerType()),
]))
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in ATTRIBUTES]
    + [T.StructField("seasons", SEASON_TYPE),
       T.StructField("scoring_class", T.StringType()),
       T.StructField("years_since_last_active", T.IntegerType()),
       T.StructField("is_active", T.BooleanType()),
       T.StructField("current_season", T.IntegerType())]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_seasons")


def _season_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in SEASON_FIELDS])


def _first_period(df: DataFrame, column: str, default: int) -> int:
    """Smallest period present (one small single-column aggregate job)."""
    value = df.agg(F.min(column)).first()[0]
    return default if value is None else int(value)


def _by_season(seasons: DataFrame, last: int, folder: str) -> DataFrame:
    """The rows up to ``last`` stored by season, so that each step reads its own season only."""
    write_table(seasons.where(F.col("season") <= last), f"{folder}/facts", partition_by=["season"])
    return seasons.sparkSession.read.schema(seasons.schema).parquet(f"{folder}/facts")


def advance_players(seasons: DataFrame, previous: DataFrame, season: int) -> DataFrame:
    """One step of the cumulative players table: ``previous`` (the snapshot of the
    season before, possibly empty) joined with that season's rows."""
    current = seasons.where(F.col("season") == season).select(
        "player_name", *ATTRIBUTES,
        F.array(_season_struct()).alias("new_items"),
        scoring_class("pts").alias("new_class"),
    )
    return cumulate_step(previous, current, "player_name", "current_season", season,
                         history_col="seasons", new_items_col="new_items",
                         class_col="scoring_class", new_class_col="new_class",
                         keep_first=ATTRIBUTES, since_col="years_since_last_active")


def cumulate_players(seasons: DataFrame, last: int, snapshots: PeriodSnapshots,
                     resume_after: int | None = None) -> None:
    """Write the cumulative players table one season at a time up to ``last``.

    Each step joins the previous snapshot with that season's rows only and
    writes the new snapshot as partition ``current_season``; the next step reads
    it back, which also cuts the lineage.  Steps are idempotent (a partition is
    replaced, never appended to), so a run that stopped part-way continues with
    ``resume_after`` set to the last season it completed.
    """
    spark = seasons.sparkSession
    if resume_after is None:
        first = min(_first_period(seasons, "season", last), last)
        previous = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    else:
        first = resume_after + 1
        previous = snapshots.read(resume_after)
    for season in range(first, last + 1):
        snapshots.write(advance_players(seasons, previous, season), season)
        previous = snapshots.read(season)


def players_cumulate_season(spark: SparkSession, data_dir: str, season: int = 2022,
                            buckets: int | None = None) -> DataFrame:
    """The cumulative players table as of ``season``, advanced one season at a time.

    ``buckets`` stores the snapshots bucketed on the player name (for inputs
    where a snapshot dwarfs one season of facts).
    """
    folder = new_run_folder(spark, "players_cumulate_season")
    snapshots = PeriodSnapshots(spark, folder, "players", SNAPSHOT_SCHEMA, "current_season", "player_name", buckets)
    cumulate_players(_by_season(player_seasons(spark, data_dir), season, folder), season, snapshots)
    return snapshots.read(season)


def players_snapshot(seasons: DataFrame, season: int) -> DataFrame:
    """The cumulative snapshot for one season computed in one pass (same rows as stepping)."""
    rows = seasons.where(F.col("season") <= season)
    history = F.sort_array(F.collect_list(_season_struct()))
    latest = F.max_by(F.struct("season", "pts"), "season")
    attrs = [F.min_by(F.col(a), F.when(F.col(a).isNotNull(), F.col("season"))).alias(a)
             for a in ATTRIBUTES]
    agg = rows.groupBy("player_name").agg(*attrs, history.alias("seasons"), latest.alias("__latest"))
    return agg.select(
        "player_name", *ATTRIBUTES, F.col("seasons").cast(SEASON_TYPE).alias("seasons"),
        scoring_class(F.col("__latest.pts")).alias("scoring_class"),
        (F.lit(season) - F.col("__latest.season")).cast("int").alias("years_since_last_active"),
        (F.col("__latest.season") == season).alias("is_active"),
        F.lit(season).cast("int").alias("current_season"),
    )


def season_states(seasons: DataFrame, last: int) -> DataFrame:
    """Per (player, season) from the player's first season through ``last``:
    scoring class of the latest played season so far and whether that season was played."""
    spine = history_spine(seasons.select("player_name", "season", "pts"), "player_name",
                          "season", last, ["pts"], period_name="current_season")
    latest = latest_of("upto")
    return spine.select(
        "player_name", "current_season",
        scoring_class(latest["pts"]).alias("scoring_class"),
        (latest["season"] == F.col("current_season")).alias("is_active"),
    )


def players_backfill(spark: SparkSession, data_dir: str, last: int = 2022) -> DataFrame:
    """Every season snapshot of the cumulative players table, built in one pass."""
    seasons = player_seasons(spark, data_dir)
    spine = history_spine(seasons, "player_name", "season", last,
                          [*ATTRIBUTES, "pts", "ast", "reb", "weight"], period_name="current_season")
    latest = latest_of("upto")
    out = spine.select(
        "player_name", "current_season",
        *[largest_non_null("upto", a).alias(a) for a in ATTRIBUTES],
        F.transform("upto", lambda e: F.struct(*[e[c].alias(c) for c in SEASON_FIELDS]))
        .cast(SEASON_TYPE).alias("seasons"),
        scoring_class(latest["pts"]).alias("scoring_class"),
        (F.col("current_season") - latest["season"]).cast("int").alias("years_since_last_active"),
        (latest["season"] == F.col("current_season")).alias("is_active"),
    )
    path = new_run_folder(spark, "players_backfill") + "/players"
    write_table(out, path, partition_by=["current_season"])
    return spark.read.parquet(path).select(*out.columns)


def players_scd_backfill(spark: SparkSession, data_dir: str, last: int = 2022) -> DataFrame:
    """Type-2 intervals of each player's scoring class, inclusive start and end seasons."""
    states = season_states(player_seasons(spark, data_dir), last)
    scd = scd2_backfill(states, "player_name", "current_season", ["scoring_class"],
                        "start_date", "end_date")
    out = scd.select("player_name", "scoring_class",
                     F.col("start_date").cast("bigint"), F.col("end_date").cast("bigint"))
    path = new_run_folder(spark, "players_scd") + "/players_scd"
    write_table(out, path)
    return spark.read.parquet(path)


def _scd_generation(states: DataFrame, season: int) -> DataFrame:
    scd = scd2_backfill(states.where(F.col("current_season") <= season), "player_name",
                        "current_season", ["scoring_class", "is_active"], "start_season", "end_season")
    return scd.select("player_name", "scoring_class", "is_active",
                      F.col("start_season").cast("int"), F.col("end_season").cast("int"),
                      F.lit(season).cast("int").alias("current_season"))


def players_scd_generation(spark: SparkSession, data_dir: str, season: int = 2022) -> DataFrame:
    """Type-2 history of (scoring class, activity) as of ``season``, in one query."""
    return _scd_generation(season_states(player_seasons(spark, data_dir), season), season)


SCD_SCHEMA = T.StructType([
    T.StructField("player_name", T.StringType()), T.StructField("scoring_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("start_season", T.IntegerType()),
    T.StructField("end_season", T.IntegerType()), T.StructField("current_season", T.IntegerType()),
])
SCD_COLUMNS = SCD_SCHEMA.fieldNames()


def players_scd_increment(spark: SparkSession, data_dir: str, season: int = 2022,
                          start: int = 2010) -> DataFrame:
    """Advance the (scoring class, activity) history one season at a time from ``start``.

    The per-season snapshots are written once, partitioned by season; each step
    reads the previous history partition and one snapshot partition only.
    """
    folder = new_run_folder(spark, "players_scd_increment")
    states_path, scd_path = f"{folder}/season_states", f"{folder}/players_scd"
    write_table(season_states(player_seasons(spark, data_dir), season), states_path,
                partition_by=["current_season"])
    states = spark.read.parquet(states_path)
    write_table(_scd_generation(states, start), scd_path, partition_by=["current_season"])
    for n in range(start + 1, season + 1):
        history = read_partition(spark, scd_path, "current_season", n - 1, SCD_SCHEMA)
        snapshot = states.where(F.col("current_season") == n)
        step = scd2_increment(history.drop("current_season"), snapshot, "player_name",
                              ["scoring_class", "is_active"], "start_season", "end_season",
                              "current_season", n)
        write_partition(step.select(*SCD_COLUMNS), scd_path, "current_season", n)
    return read_partition(spark, scd_path, "current_season", season).select(*SCD_COLUMNS)


def player_history_stats(spark: SparkSession, data_dir: str, season: int = 2022) -> DataFrame:
    """Scoring streaks and season-to-season point changes from each player's history."""
    snap = players_snapshot(player_seasons(spark, data_dir), season)
    v = F.transform("seasons", lambda s: s["pts"].cast("double"))
    out = snap.select(
        "player_name",
        longest_streak_above(v, 20).alias("max_consecutive_20pt_seasons"),
        longest_streak_above(v, 10).alias("max_consecutive_10pt_seasons"),
        max_adjacent_delta(v).alias("biggest_season_point_delta"),
        mean_adjacent_delta(v).alias("average_point_delta"),
        F.lit(season).cast("bigint").alias("current_season"),
    )
    path = new_run_folder(spark, "player_history_stats") + "/stats"
    write_partition(out, path, "current_season", season)
    return read_partition(spark, path, "current_season", season).select(*out.columns)


# Keys of the statistics map, with the points cutoff of each streak entry.
STREAK_KEYS = [("consecutive_30_pt_seasons", 30), ("consecutive_20_pt_seasons", 20),
               ("consecutive_10_pt_seasons", 10), ("consecutive_1_pt_seasons", 1)]


def player_stats_map(spark: SparkSession, data_dir: str, season: int = 2022) -> DataFrame:
    """An eight-entry statistics map per player: streaks, age range and weight range."""
    rows = player_seasons(spark, data_dir).where(F.col("season") <= season)
    agg = rows.groupBy("player_name").agg(
        F.sort_array(F.collect_list(F.struct("season", F.col("pts").cast("double").alias("pts"))))
        .alias("h"),
        F.max("age").alias("oldest"), F.min("age").alias("youngest"),
        F.max("weight").alias("heaviest"), F.min("weight").alias("lightest"),
    )
    v = F.transform("h", lambda e: e["pts"])
    entries = []
    for key, cutoff in STREAK_KEYS:
        entries += [F.lit(key), longest_streak_above(v, cutoff).cast("double")]
    for key, col in [("oldest_age", "oldest"), ("youngest_age", "youngest"),
                     ("heaviest_weight", "heaviest"), ("lightest_weight", "lightest")]:
        entries += [F.lit(key), F.coalesce(F.col(col).cast("double"), F.lit(0.0))]
    out = agg.select("player_name", F.create_map(*entries).alias("statistics"),
                     F.lit(season).cast("int").alias("current_season"))
    path = new_run_folder(spark, "player_stats_map") + "/stats"
    write_partition(out, path, "current_season", season)
    return read_partition(spark, path, "current_season", season).select(*out.columns)


def player_points_ratio(spark: SparkSession, data_dir: str, season: int = 2022) -> DataFrame:
    """Points of the most recent played season over points of the first."""
    snap = players_snapshot(player_seasons(spark, data_dir), season)
    return snap.select(
        "player_name",
        last_over_first_ratio(F.transform("seasons", lambda s: s["pts"])).alias(
            "ratio_most_recent_to_first"),
    )


RECENT_TYPE = T.ArrayType(T.StructType([
    T.StructField("season", T.IntegerType()), T.StructField("age", T.IntegerType()),
    T.StructField("weight", T.IntegerType()), T.StructField("gp", T.FloatType()),
    T.StructField("pts", T.FloatType()), T.StructField("reb", T.FloatType()),
    T.StructField("ast", T.FloatType()),
]))


RECENT_SCHEMA = T.StructType([T.StructField("player_name", T.StringType()),
                             T.StructField("recent_seasons", RECENT_TYPE),
                             T.StructField("current_season", T.IntegerType())])


def players_recent_three(spark: SparkSession, data_dir: str, season: int = 2022,
                         keep: int = 3, buckets: int | None = None) -> DataFrame:
    """A bounded newest-first history of each player's latest played seasons, stepped by season.

    ``buckets`` keeps the per-season histories bucketed on the player name, as
    for the cumulative table.
    """
    folder = new_run_folder(spark, "players_recent_three")
    seasons = _by_season(player_seasons(spark, data_dir), season, folder)
    first = min(_first_period(seasons, "season", season), season)
    snapshots = PeriodSnapshots(spark, folder, "recent",
                                RECENT_SCHEMA, "current_season", "player_name", buckets)
    previous = spark.createDataFrame([], RECENT_SCHEMA)
    fields = [f.name for f in RECENT_TYPE.elementType.fields]
    for n in range(first, season + 1):
        current = seasons.where(F.col("season") == n).select(
            "player_name", F.struct(*[F.col(c) for c in fields]).alias("item"))
        step = bounded_prepend(previous.drop("current_season"), current, "player_name",
                               "recent_seasons", "item", keep, "current_season", n)
        snapshots.write(step, n)
        previous = snapshots.read(n)
    return previous


def player_season_over_season(spark: SparkSession, data_dir: str, season: int = 2022) -> DataFrame:
    """This season's points and their ratio to the player's previous played season."""
    rows = player_seasons(spark, data_dir)
    current = rows.where(F.col("season") == season).select("player_name", "pts")
    earlier = (rows.where(F.col("season") < season).groupBy("player_name")
               .agg(F.max_by("pts", "season").alias("__prev")))
    prev = F.col("__prev").cast("double")
    ratio = F.when(prev != 0, F.try_divide(F.col("pts").cast("double"), prev))
    return current.join(earlier, "player_name", "left").select(
        "player_name", "pts", ratio.alias("pts_ratio"))


def player_seasons_unnest(spark: SparkSession, data_dir: str, season: int = 2022) -> DataFrame:
    """The cumulative snapshot flattened back to one row per player and season element."""
    snap = players_snapshot(player_seasons(spark, data_dir), season)
    return snap.select("player_name", F.inline("seasons")).select(
        "player_name", "season", "pts", "ast", "reb", "weight")


# Players per draft year, their longest scoring streak, and how much their points changed at most.
DRAFT_YEAR_REPORT = """
SELECT draft_year, count(*) AS num_players,
       max(longest_streak_above(transform(seasons, s -> CAST(s.pts AS DOUBLE)), :cutoff)) AS longest_streak,
       avg(max_adjacent_delta(transform(seasons, s -> CAST(s.pts AS DOUBLE)))) AS avg_biggest_change
FROM players GROUP BY draft_year
"""


def player_history_sql_report(spark: SparkSession, data_dir: str, season: int = 2022, sql: str = DRAFT_YEAR_REPORT,
                              args: dict | None = None) -> DataFrame:
    """Run SQL text over ``players``, the cumulative players table as of ``season``.

    The text may call the history statistics by name (``longest_streak_above``, ``max_adjacent_delta``,
    ``mean_adjacent_delta``, ``scoring_class``) and use the named parameters in ``args``.
    """
    register_history_functions(spark)
    players = players_snapshot(player_seasons(spark, data_dir), season)
    return view_sql(spark, {"players": players}, sql, {"cutoff": 20.0} | (args or {}))


PLAYER_HISTORY_BY_DRAFT_YEAR_SQL = """
WITH s AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2022),
d AS (SELECT player_name, min_by(draft_year, season) FILTER (draft_year IS NOT NULL) AS draft_year FROM s GROUP BY player_name),
r AS (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY season)
    - row_number() OVER (PARTITION BY player_name, pts > 20 ORDER BY season) AS run,
    abs(pts::DOUBLE - lag(pts::DOUBLE) OVER (PARTITION BY player_name ORDER BY season)) AS change
  FROM s
), streaks AS (SELECT player_name, count(*) AS streak FROM r WHERE pts > 20 GROUP BY player_name, run),
p AS (
  SELECT d.*, coalesce((SELECT max(streak) FROM streaks t WHERE t.player_name = d.player_name), 0) AS streak,
    round_even(coalesce((SELECT max(change) FROM r WHERE r.player_name = d.player_name), 0), 2) AS change FROM d
)
SELECT draft_year, count(*), max(streak), avg(change) FROM p GROUP BY draft_year
"""


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names.

_CLASS_OF_PTS = ("CASE WHEN {p} > 20 THEN 'star' WHEN {p} > 15 THEN 'good' "
                 "WHEN {p} > 10 THEN 'average' ELSE 'bad' END")

PLAYER_SEASON_STATES_SQL = """
WITH firsts AS (
  SELECT player_name, min(season) AS first_season FROM player_seasons GROUP BY player_name
), spine AS (
  SELECT player_name, CAST(unnest(generate_series(first_season, {last})) AS INTEGER) AS current_season
  FROM firsts
)
SELECT s.player_name, s.current_season,
  (SELECT """ + _CLASS_OF_PTS.format(p="p.pts") + """
     FROM player_seasons p WHERE p.player_name = s.player_name AND p.season <= s.current_season
     ORDER BY p.season DESC LIMIT 1) AS scoring_class,
  EXISTS (SELECT 1 FROM player_seasons p
          WHERE p.player_name = s.player_name AND p.season = s.current_season) AS is_active
FROM spine s
"""

PLAYERS_SCD_BACKFILL_SQL = """
WITH states AS (""" + PLAYER_SEASON_STATES_SQL.format(last=2022) + """),
flagged AS (
  SELECT *, CASE WHEN lag(current_season) OVER w IS NOT NULL
                  AND lag(scoring_class) OVER w IS NOT DISTINCT FROM scoring_class THEN 0 ELSE 1 END AS chg
  FROM states WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
), runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY player_name ORDER BY current_season
                           ROWS UNBOUNDED PRECEDING) AS run FROM flagged
)
SELECT player_name, any_value(scoring_class) AS scoring_class,
       CAST(min(current_season) AS BIGINT) AS start_date, CAST(max(current_season) AS BIGINT) AS end_date
FROM runs GROUP BY player_name, run
"""

PLAYERS_SCD_GENERATION_SQL = """
WITH states AS (""" + PLAYER_SEASON_STATES_SQL.format(last=2022) + """),
flagged AS (
  SELECT *, CASE WHEN lag(current_season) OVER w IS NOT NULL
                  AND lag(scoring_class) OVER w IS NOT DISTINCT FROM scoring_class
                  AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active THEN 0 ELSE 1 END AS chg
  FROM states WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
), runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY player_name ORDER BY current_season
                           ROWS UNBOUNDED PRECEDING) AS run FROM flagged
)
SELECT player_name, any_value(scoring_class) AS scoring_class, any_value(is_active) AS is_active,
       CAST(min(current_season) AS INTEGER) AS start_season, CAST(max(current_season) AS INTEGER) AS end_season,
       2022 AS current_season
FROM runs GROUP BY player_name, run
"""

PLAYERS_CUMULATIVE_SNAPSHOT_SQL = """
WITH a AS (
  SELECT player_name,
    (list(height ORDER BY season) FILTER (WHERE height IS NOT NULL))[1] AS height,
    (list(college ORDER BY season) FILTER (WHERE college IS NOT NULL))[1] AS college,
    (list(country ORDER BY season) FILTER (WHERE country IS NOT NULL))[1] AS country,
    (list(draft_year ORDER BY season) FILTER (WHERE draft_year IS NOT NULL))[1] AS draft_year,
    (list(draft_round ORDER BY season) FILTER (WHERE draft_round IS NOT NULL))[1] AS draft_round,
    (list(draft_number ORDER BY season) FILTER (WHERE draft_number IS NOT NULL))[1] AS draft_number,
    list({'season': season, 'pts': pts, 'ast': ast, 'reb': reb, 'weight': weight} ORDER BY season) AS seasons,
    (list(pts ORDER BY season DESC))[1] AS last_pts,
    max(season) AS last_season
  FROM player_seasons WHERE season <= 2022 GROUP BY player_name
)
SELECT player_name, height, college, country, draft_year, draft_round, draft_number, seasons,
  """ + _CLASS_OF_PTS.format(p="last_pts") + """ AS scoring_class,
  CAST(2022 - last_season AS INTEGER) AS years_since_last_active,
  last_season = 2022 AS is_active, 2022 AS current_season
FROM a
"""

PLAYER_SEASONS_UNNEST_SQL = """
SELECT player_name, season, pts, ast, reb, weight FROM player_seasons WHERE season <= 2022
"""

PLAYER_POINTS_RATIO_SQL = """
WITH a AS (
  SELECT player_name, (list(pts ORDER BY season))[1] AS first_pts,
         (list(pts ORDER BY season DESC))[1] AS last_pts
  FROM player_seasons WHERE season <= 2022 GROUP BY player_name
)
SELECT player_name,
  CAST(last_pts AS DOUBLE) / CASE WHEN first_pts = 0 THEN 1.0 ELSE CAST(first_pts AS DOUBLE) END
    AS ratio_most_recent_to_first
FROM a
"""

PLAYER_SEASON_OVER_SEASON_SQL = """
SELECT c.player_name, c.pts,
  (SELECT CASE WHEN p.pts = 0 THEN NULL ELSE CAST(c.pts AS DOUBLE) / CAST(p.pts AS DOUBLE) END
     FROM player_seasons p WHERE p.player_name = c.player_name AND p.season < 2022
     ORDER BY p.season DESC LIMIT 1) AS pts_ratio
FROM player_seasons c WHERE c.season = 2022
"""

PLAYERS_RECENT_THREE_SQL = """
SELECT player_name,
  list({'season': season, 'age': age, 'weight': weight, 'gp': gp, 'pts': pts, 'reb': reb, 'ast': ast}
       ORDER BY season DESC)[1:3] AS recent_seasons,
  2022 AS current_season
FROM player_seasons WHERE season <= 2022 GROUP BY player_name
"""

PLAYER_HISTORY_STATS_SQL = """
WITH e AS (
  SELECT player_name, season, CAST(pts AS DOUBLE) AS pts,
         row_number() OVER (PARTITION BY player_name ORDER BY season) AS rn
  FROM player_seasons WHERE season <= 2022
), above AS (
  SELECT player_name, c, rn - row_number() OVER (PARTITION BY player_name, c ORDER BY rn) AS grp
  FROM e, (VALUES (20), (10)) t(c) WHERE pts > c
), streaks AS (
  SELECT player_name, c, max(n) AS best FROM (
    SELECT player_name, c, grp, count(*) AS n FROM above GROUP BY ALL) GROUP BY ALL
), steps AS (
  SELECT player_name, abs(pts - lag(pts) OVER (PARTITION BY player_name ORDER BY rn)) AS step, rn
  FROM e
), d AS (
  SELECT player_name, max(step) AS biggest, sum(step) AS total, count(*) AS n FROM steps GROUP BY player_name
)
SELECT d.player_name,
  CAST(coalesce((SELECT best FROM streaks s WHERE s.player_name = d.player_name AND c = 20), 0) AS BIGINT)
    AS max_consecutive_20pt_seasons,
  CAST(coalesce((SELECT best FROM streaks s WHERE s.player_name = d.player_name AND c = 10), 0) AS BIGINT)
    AS max_consecutive_10pt_seasons,
  round_even(coalesce(biggest, 0.0), 2) AS biggest_season_point_delta,
  round_even(coalesce(total, 0.0) / n, 2) AS average_point_delta,
  CAST(2022 AS BIGINT) AS current_season
FROM d
"""

PLAYERS_BACKFILL_SQL = """
WITH firsts AS (
  SELECT player_name, min(season) AS first_season FROM player_seasons GROUP BY player_name
), spine AS (
  SELECT player_name, CAST(unnest(generate_series(first_season, 2022)) AS INTEGER) AS current_season
  FROM firsts
), a AS (
  SELECT s.player_name, s.current_season,
    max(p.height) AS height, max(p.college) AS college, max(p.country) AS country,
    max(p.draft_year) AS draft_year, max(p.draft_round) AS draft_round, max(p.draft_number) AS draft_number,
    list({'season': p.season, 'pts': p.pts, 'ast': p.ast, 'reb': p.reb, 'weight': p.weight}
         ORDER BY p.season) AS seasons,
    (list(p.pts ORDER BY p.season DESC))[1] AS last_pts, max(p.season) AS last_season
  FROM spine s JOIN player_seasons p ON p.player_name = s.player_name AND p.season <= s.current_season
  GROUP BY s.player_name, s.current_season
)
SELECT player_name, current_season, height, college, country, draft_year, draft_round, draft_number,
  seasons, """ + _CLASS_OF_PTS.format(p="last_pts") + """ AS scoring_class,
  CAST(current_season - last_season AS INTEGER) AS years_since_last_active,
  last_season = current_season AS is_active
FROM a
"""

PLAYER_STATS_MAP_SQL = """
WITH e AS (
  SELECT player_name, season, CAST(pts AS DOUBLE) AS pts,
         row_number() OVER (PARTITION BY player_name ORDER BY season) AS rn
  FROM player_seasons WHERE season <= 2022
), above AS (
  SELECT player_name, c, rn - row_number() OVER (PARTITION BY player_name, c ORDER BY rn) AS grp
  FROM e, (VALUES (30), (20), (10), (1)) t(c) WHERE pts > c
), streaks AS (
  SELECT player_name, c, max(n) AS best FROM (
    SELECT player_name, c, grp, count(*) AS n FROM above GROUP BY ALL) GROUP BY ALL
), x AS (
  SELECT player_name, max(age) AS oldest, min(age) AS youngest, max(weight) AS heaviest,
         min(weight) AS lightest
  FROM player_seasons WHERE season <= 2022 GROUP BY player_name
)
SELECT player_name, MAP {
  'consecutive_30_pt_seasons': CAST(coalesce((SELECT best FROM streaks s WHERE s.player_name = x.player_name AND c = 30), 0) AS DOUBLE),
  'consecutive_20_pt_seasons': CAST(coalesce((SELECT best FROM streaks s WHERE s.player_name = x.player_name AND c = 20), 0) AS DOUBLE),
  'consecutive_10_pt_seasons': CAST(coalesce((SELECT best FROM streaks s WHERE s.player_name = x.player_name AND c = 10), 0) AS DOUBLE),
  'consecutive_1_pt_seasons': CAST(coalesce((SELECT best FROM streaks s WHERE s.player_name = x.player_name AND c = 1), 0) AS DOUBLE),
  'oldest_age': CAST(coalesce(oldest, 0) AS DOUBLE), 'youngest_age': CAST(coalesce(youngest, 0) AS DOUBLE),
  'heaviest_weight': CAST(coalesce(heaviest, 0) AS DOUBLE), 'lightest_weight': CAST(coalesce(lightest, 0) AS DOUBLE)
} AS statistics, 2022 AS current_season
FROM x
"""


def draft_position_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players each draft position brought, and how they scored; undrafted players are left out."""
    position = F.trim("draft_number")
    drafted = player_seasons(spark, data_dir).where(position.rlike("^[0-9]+$") & parses_above(position, 0))
    return drafted.groupBy(position.cast("bigint").alias("draft_position")).agg(
        F.count_distinct("player_name").alias("num_players"), F.count("*").alias("num_seasons"),
        F.avg(F.col("pts").cast("double")).alias("avg_points"), F.max(F.col("pts").cast("double")).alias("best_points"))


DRAFT_POSITION_OUTCOMES_SQL = """
SELECT trim(draft_number)::BIGINT AS draft_position, count(DISTINCT player_name) AS num_players, count(*) AS num_seasons,
       avg(pts::DOUBLE) AS avg_points, max(pts::DOUBLE) AS best_points
FROM player_seasons WHERE regexp_full_match(trim(draft_number), '[0-9]+') AND trim(draft_number)::BIGINT > 0 GROUP BY 1
"""
