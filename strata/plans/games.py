"""Game box-score and team jobs: de-duplication, graph vertices and edges, top performances.

``game_details`` holds one row per player per game, but some rows are exact
repeats and some are re-fed with different points.  Every job first keeps one
row per (game_id, player_id): the row with the largest points, NULL lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import json_object
from strata.operators.graph import (EDGE_COLUMNS, build_vertices, membership_edges,
                                    pair_edges)
from strata.operators.relational import keep_one_per_key
from strata.session import new_run_folder
from strata.sources.tables import read_table, write_partition, write_table


EDGE_TYPES = ["plays_in", "plays_on", "shares_team", "plays_against"]


def game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_details")


def dedupe_box_scores(details: DataFrame) -> DataFrame:
    """One row per (game_id, player_id): the largest pts, NULL lowest; ties are copies."""
    return keep_one_per_key(details, ["game_id", "player_id"], ["pts"], largest=True)


def game_details_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box scores reduced to one row per player per game."""
    return dedupe_box_scores(game_details(spark, data_dir))


def _append_edges(spark: SparkSession, edges: DataFrame, job: str) -> DataFrame:
    path = new_run_folder(spark, job) + "/edges"
    write_table(edges, path, mode="append")
    return spark.read.parquet(path)


def player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``plays_in`` edge from each player to each game, box-score properties as JSON."""
    kept = dedupe_box_scores(game_details(spark, data_dir).select(
        "game_id", "player_id", "start_position", "pts", "team_id", "team_abbreviation"))
    edges = membership_edges(kept, "player_id", "player", "game_id", "game", "plays_in", {
        "start_position": F.col("start_position"), "pts": F.col("pts"),
        "team_id": F.col("team_id"), "team_abbreviation": F.col("team_abbreviation"),
    })
    return _append_edges(spark, edges.select(*EDGE_COLUMNS), "player_game_edges")


def player_player_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teammate and opponent edges between players sharing games, with games and points."""
    kept = dedupe_box_scores(game_details(spark, data_dir).select(
        "game_id", "player_id", "team_abbreviation", "pts"))
    edges = pair_edges(kept, "game_id", "player_id", "team_abbreviation", "pts",
                       same_type="shares_team", other_type="plays_against")
    return _append_edges(spark, edges, "player_player_edges")


def top_player_games(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring player performances, in a fixed order (a top-k report)."""
    kept = dedupe_box_scores(game_details(spark, data_dir).select(
        "game_id", "player_id", "player_name", "team_abbreviation", "pts"))
    return (kept.where(F.col("pts").isNotNull())
            .orderBy(F.col("pts").desc(), F.col("game_id").asc(), F.col("player_id").asc())
            .limit(n))


def team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``team`` vertex per team id with its attributes in a string map."""
    teams = read_table(spark, data_dir, "teams")
    first = keep_one_per_key(
        teams, ["team_id"],
        ["nickname", "city", ("arena", "nulls_last"), "abbreviation", "yearfounded"],
        largest=False)
    vertices = build_vertices(first, "team_id", "team", {
        "abbreviation": F.col("abbreviation"), "nickname": F.col("nickname"),
        "city": F.col("city"), "arena": F.col("arena"), "year_founded": F.col("yearfounded"),
    })
    path = new_run_folder(spark, "team_vertices") + "/vertices"
    write_table(vertices, path)
    return spark.read.parquet(path)


def _joined_sorted(values) -> F.Column:
    return F.array_join(F.array_sort(F.collect_set(values)), ",")


def player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``player`` vertex per player with name, games played, total points and teams."""
    kept = dedupe_box_scores(game_details(spark, data_dir).select(
        "game_id", "player_id", "player_name", "team_abbreviation", "pts"))
    per_player = kept.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"), F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"), _joined_sorted("team_abbreviation").alias("teams"))
    return build_vertices(per_player, "player_id", "player", {
        "player_name": F.col("player_name"), "number_of_games": F.col("number_of_games"),
        "total_points": F.col("total_points"), "teams": F.col("teams")})


def game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``game`` vertex per game with its number of players, total points and teams."""
    kept = dedupe_box_scores(game_details(spark, data_dir).select(
        "game_id", "player_id", "team_abbreviation", "pts"))
    per_game = kept.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("num_players"), F.sum("pts").alias("total_points"),
        _joined_sorted("team_abbreviation").alias("teams"))
    return build_vertices(per_game, "game_id", "game", {
        "num_players": F.col("num_players"), "total_points": F.col("total_points"),
        "teams": F.col("teams")})


def _graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players, games and teams; a team known from box scores alone has only its abbreviation."""
    teams = team_vertices(spark, data_dir)
    unlisted = (game_details(spark, data_dir).groupBy("team_id").agg(F.min("team_abbreviation").alias("abbreviation"))
                .join(teams.select(F.col("identifier").alias("team_id")), "team_id", "left_anti"))
    return (player_vertices(spark, data_dir).unionByName(game_vertices(spark, data_dir)).unionByName(teams)
            .unionByName(build_vertices(unlisted, "team_id", "team", {"abbreviation": F.col("abbreviation")})))


def _final_scores(details: DataFrame) -> DataFrame:
    """Points and team of each player in each game: the most points, then the first team name."""
    # The smallest key when points count down and NULL comes last.
    rank = F.struct(F.coalesce(-F.col("pts"), F.lit(float("inf"))), "team_abbreviation")
    return details.groupBy("game_id", "player_id").agg(
        F.min_by(F.struct("pts", "team_abbreviation"), rank).alias("score")).select("game_id", "player_id", "score.*")


def add_edge_day(details: DataFrame, day: int | str, target: str) -> None:
    """Append one day's player-to-player edges to the lasting table ``target``, from that day's box scores.

    The table keeps each day's share of the games and points apart, so a day added again, also with
    corrected box scores, replaces only its own share.
    """
    edges = pair_edges(_final_scores(details), "game_id", "player_id", "team_abbreviation", "pts",
                       same_type="shares_team", other_type="plays_against")
    write_partition(edges, target, "game_day", day)


def player_edge_totals(spark: SparkSession, target: str) -> DataFrame:
    """The edges of ``target`` with games and points of all days added up."""
    totals = [F.sum(name).alias(name) for name in ("num_games", "subject_points", "object_points")]
    return spark.read.parquet(target).groupBy("subject_identifier", "object_identifier", "edge_type").agg(*totals)


def _graph_edges(details: DataFrame) -> DataFrame:
    """All edges of the graph, one for each pair of vertices and edge type."""
    scores = _final_scores(details)
    plays_in = membership_edges(scores, "player_id", "player", "game_id", "game", "plays_in", {
        "pts": F.col("pts"), "team_abbreviation": F.col("team_abbreviation")})
    teams = details.groupBy("player_id", "team_id").agg(F.count_distinct("game_id").alias("num_games"))
    plays_on = membership_edges(teams, "player_id", "player", "team_id", "team", "plays_on", {
        "num_games": F.col("num_games")})
    pairs = pair_edges(scores, "game_id", "player_id", "team_abbreviation", "pts", "shares_team", "plays_against")
    between = pairs.select(
        "subject_identifier", F.lit("player").alias("subject_type"), "object_identifier",
        F.lit("player").alias("object_type"), "edge_type", json_object(**{
            name: F.col(name) for name in ("num_games", "subject_points", "object_points")}).alias("properties"))
    return plays_in.unionByName(plays_on).unionByName(between)


def game_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vertices and edges of players, games and teams; return how connected each vertex is."""
    folder = new_run_folder(spark, "game_graph")
    write_table(_graph_vertices(spark, data_dir), f"{folder}/vertices")
    write_table(_graph_edges(game_details(spark, data_dir).select(
        "game_id", "player_id", "team_id", "team_abbreviation", "pts")), f"{folder}/edges")
    ends = spark.read.parquet(f"{folder}/edges").select("edge_type", F.explode(F.array(*[
        F.struct(F.col(f"{end}_identifier").alias("identifier"), F.col(f"{end}_type").alias("type"))
        for end in ("subject", "object")])).alias("end"))
    counts = ends.groupBy("end.identifier", "end.type").agg(*[
        F.count_if(F.col("edge_type") == name).alias(name) for name in EDGE_TYPES])
    vertices = spark.read.parquet(f"{folder}/vertices").select("identifier", "type")
    return vertices.join(counts, ["identifier", "type"], "left").fillna(0, EDGE_TYPES)


# Reference SQL (DuckDB dialect) over the input tables registered under their names.

_KEPT_BOX_SCORES_SQL = """
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY pts DESC NULLS LAST) AS rn
    FROM game_details) WHERE rn = 1
)"""

GAME_DETAILS_DEDUPE_SQL = "WITH " + _KEPT_BOX_SCORES_SQL + " SELECT * EXCLUDE (rn) FROM kept"

PLAYER_GAME_EDGES_SQL = "WITH " + _KEPT_BOX_SCORES_SQL + """
SELECT player_id AS subject_identifier, 'player' AS subject_type, game_id AS object_identifier,
  'game' AS object_type, 'plays_in' AS edge_type,
  json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
              'team_abbreviation', team_abbreviation)::VARCHAR AS properties
FROM kept
"""

PLAYER_PLAYER_EDGES_SQL = "WITH " + _KEPT_BOX_SCORES_SQL + """
SELECT a.player_id AS subject_identifier, b.player_id AS object_identifier,
  CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END
    AS edge_type,
  count(*) AS num_games, sum(a.pts) AS subject_points, sum(b.pts) AS object_points
FROM kept a JOIN kept b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY ALL
"""

TOP_PLAYER_GAMES_SQL = "WITH " + _KEPT_BOX_SCORES_SQL + """
SELECT game_id, player_id, player_name, team_abbreviation, pts FROM kept WHERE pts IS NOT NULL
ORDER BY pts DESC, game_id, player_id LIMIT 10
"""

TEAM_VERTICES_SQL = """
SELECT team_id AS identifier, 'team' AS type,
  MAP {'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
       'year_founded': CAST(yearfounded AS VARCHAR)} AS properties
FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id
    ORDER BY nickname, city, arena NULLS LAST, abbreviation, yearfounded) AS rn
  FROM teams) WHERE rn = 1
"""

PLAYER_VERTICES_SQL = "WITH " + _KEPT_BOX_SCORES_SQL + """
SELECT player_id AS identifier, 'player' AS type,
  MAP {'player_name': min(player_name), 'number_of_games': CAST(count(*) AS VARCHAR),
       'total_points': CAST(sum(pts) AS VARCHAR),
       'teams': array_to_string(list_sort(list_distinct(list(team_abbreviation))), ',')} AS properties
FROM kept GROUP BY player_id
"""

GAME_VERTICES_SQL = "WITH " + _KEPT_BOX_SCORES_SQL + """
SELECT game_id AS identifier, 'game' AS type,
  MAP {'num_players': CAST(count(*) AS VARCHAR), 'total_points': CAST(sum(pts) AS VARCHAR),
       'teams': array_to_string(list_sort(list_distinct(list(team_abbreviation))), ',')} AS properties
FROM kept GROUP BY game_id
"""

GAME_GRAPH_SQL = """
WITH s AS (
  SELECT game_id, player_id, team_abbreviation AS team FROM game_details
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY pts DESC NULLS LAST, team_abbreviation) = 1
), pairs AS (
  SELECT DISTINCT a.player_id AS a, b.player_id AS b, a.team = b.team AS same
  FROM s a JOIN s b ON a.game_id = b.game_id AND a.player_id <> b.player_id
), ends AS (
  SELECT player_id AS identifier, 'player' AS type, 'plays_in' AS edge FROM s
  UNION ALL SELECT game_id, 'game', 'plays_in' FROM s
  UNION ALL SELECT player_id, 'player', 'plays_on' FROM (SELECT DISTINCT player_id, team_id FROM game_details)
  UNION ALL SELECT team_id, 'team', 'plays_on' FROM (SELECT DISTINCT player_id, team_id FROM game_details)
  UNION ALL SELECT a, 'player', CASE WHEN same THEN 'shares_team' ELSE 'plays_against' END FROM pairs
  UNION ALL SELECT team_id, 'team', NULL FROM teams
)
SELECT identifier, type, count(*) FILTER (edge = 'plays_in') AS plays_in, count(*) FILTER (edge = 'plays_on') AS plays_on,
       count(*) FILTER (edge = 'shares_team') AS shares_team, count(*) FILTER (edge = 'plays_against') AS plays_against
FROM ends GROUP BY ALL
"""
