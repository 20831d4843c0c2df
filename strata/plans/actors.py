"""Actor film-history jobs over ``actor_films`` (one row per actor and film credit).

The cumulative actors table holds each actor's films so far, a quality class
from the mean rating of the latest year with films, and whether the actor has
films in the table's year.  Type-2 histories of (quality class, activity) are
derived from the yearly snapshots, either all at once or one year at a time.

Repeated credits are exact copies; they are collapsed by an aggregate on
(actorid, filmid) before anything is gathered per actor, so a heavily repeated
credit is reduced on the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.history import quality_class
from strata.operators.cumulative import cumulate_step, history_spine, latest_of
from strata.operators.scd import scd2_backfill, scd2_increment
from strata.session import materialize, new_run_folder
from strata.sources.tables import (PeriodSnapshots, read_partition, read_table, write_partition,
                                   write_table)

FILM_TYPE = T.ArrayType(T.StructType([
    T.StructField("film", T.StringType()), T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.FloatType()), T.StructField("filmid", T.StringType()),
]))
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("actorid", T.StringType()), T.StructField("actor", T.StringType()),
    T.StructField("films", FILM_TYPE), T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("current_year", T.IntegerType()),
])
SNAPSHOT_COLUMNS = SNAPSHOT_SCHEMA.fieldNames()
SCD_SCHEMA = T.StructType([
    T.StructField("actorid", T.StringType()), T.StructField("actor", T.StringType()),
    T.StructField("quality_class", T.StringType()), T.StructField("is_active", T.BooleanType()),
    T.StructField("start_date", T.IntegerType()), T.StructField("end_date", T.IntegerType()),
    T.StructField("current_year", T.IntegerType()),
])
SCD_COLUMNS = SCD_SCHEMA.fieldNames()


def actor_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "actor_films")


def actor_years(films: DataFrame) -> DataFrame:
    """One row per (actorid, year) with films that year: smallest actor text, the
    year's distinct films ordered by filmid, and the year's quality class."""
    credits = films.dropDuplicates(["actorid", "filmid"])
    per_year = credits.groupBy("actorid", "year").agg(
        F.min("actor").alias("actor"),
        F.sort_array(F.collect_list(F.struct("filmid", "film", "votes", "rating"))).alias("__films"),
        F.avg("rating").alias("mean_rating"),
    )
    return per_year.select(
        "actorid", "year", "actor",
        F.transform("__films", lambda f: F.struct(f["film"].alias("film"), f["votes"].alias("votes"),
                                                  f["rating"].alias("rating"),
                                                  f["filmid"].alias("filmid")))
        .cast(FILM_TYPE).alias("films"),
        quality_class("mean_rating").alias("quality_class"),
    )


def advance_actors(years: DataFrame, previous: DataFrame, year: int) -> DataFrame:
    """One step of the cumulative actors table from the previous snapshot and one year's facts."""
    current = years.where(F.col("year") == year).select(
        "actorid", "actor", F.col("films").alias("new_items"),
        F.col("quality_class").alias("new_class"))
    return cumulate_step(previous, current, "actorid", "current_year", year,
                         history_col="films", new_items_col="new_items",
                         class_col="quality_class", new_class_col="new_class",
                         keep_min=["actor"])


def cumulate_actors(spark: SparkSession, films: DataFrame, last: int, folder: str,
                    buckets: int | None = None) -> PeriodSnapshots:
    """Write the cumulative actors table one year at a time up to ``last``.

    The per-year facts are written once, partitioned by year, so each step reads
    the previous snapshot and one year partition only.  ``buckets`` stores the
    snapshots bucketed on actorid.  Each step replaces its own partition, so
    rerunning a step after a failure gives the same table.
    """
    years_path = f"{folder}/actor_years"
    write_table(actor_years(films), years_path, partition_by=["year"])
    years = spark.read.parquet(years_path)
    first_row = years.agg(F.min("year")).first()[0]
    first = last if first_row is None else min(int(first_row), last)
    snapshots = PeriodSnapshots(spark, folder, "actors", SNAPSHOT_SCHEMA, "current_year", "actorid",
                                buckets)
    previous = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    for year in range(first, last + 1):
        snapshots.write(advance_actors(years, previous, year), year)
        previous = snapshots.read(year)
    return snapshots


def actors_cumulate_year(spark: SparkSession, data_dir: str, year: int = 2021,
                         buckets: int | None = None) -> DataFrame:
    """The cumulative actors table as of ``year``, advanced one film year at a time."""
    folder = new_run_folder(spark, "actors_cumulate_year")
    snapshots = cumulate_actors(spark, actor_films(spark, data_dir), year, folder, buckets)
    return snapshots.read(year)


def actor_states(films: DataFrame, last: int) -> DataFrame:
    """Per (actorid, year) from the actor's first film year through ``last``: the
    snapshot's actor, quality class and activity (the yearly snapshot without films)."""
    years = actor_years(films).select("actorid", "year", "actor", "quality_class")
    spine = history_spine(years, "actorid", "year", last, ["actor", "quality_class"],
                          period_name="current_year")
    latest = latest_of("upto")
    return spine.select(
        "actorid", "current_year",
        F.array_min(F.transform("upto", lambda e: e["actor"])).alias("actor"),
        latest["quality_class"].alias("quality_class"),
        (latest["year"] == F.col("current_year")).alias("is_active"),
    )


def _scd_as_of(states: DataFrame, year: int) -> DataFrame:
    upto = states.where(F.col("current_year") <= year)
    scd = scd2_backfill(upto, "actorid", "current_year", ["quality_class", "is_active"],
                        "start_date", "end_date")
    names = upto.where(F.col("current_year") == year).select("actorid", "actor")
    return scd.join(names, "actorid").select(
        "actorid", "actor", "quality_class", "is_active",
        F.col("start_date").cast("int"), F.col("end_date").cast("int"),
        F.lit(year).cast("int").alias("current_year"))


def actors_scd_backfill(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Type-2 history of (quality class, activity) per actor as of ``year``, in one query."""
    return _scd_as_of(actor_states(actor_films(spark, data_dir), year), year)


def actors_scd_increment(spark: SparkSession, data_dir: str, year: int = 2021,
                         start: int = 2000) -> DataFrame:
    """Advance the actors type-2 history one year at a time from ``start``.

    Yearly snapshots are written once, partitioned by year; each step reads the
    previous history partition and one snapshot partition, and stamps every row
    of an actor with that snapshot's actor text.
    """
    folder = new_run_folder(spark, "actors_scd_increment")
    states_path, scd_path = f"{folder}/actor_states", f"{folder}/actors_scd"
    write_table(actor_states(actor_films(spark, data_dir), year), states_path,
                partition_by=["current_year"])
    states = spark.read.parquet(states_path)
    write_table(_scd_as_of(states, start), scd_path, partition_by=["current_year"])
    for n in range(start + 1, year + 1):
        history = read_partition(spark, scd_path, "current_year", n - 1, SCD_SCHEMA).drop("current_year")
        snapshot = states.where(F.col("current_year") == n)
        step = scd2_increment(history.drop("actor"), snapshot, "actorid",
                              ["quality_class", "is_active"], "start_date", "end_date",
                              "current_year", n)
        named = step.join(snapshot.select("actorid", "actor"), "actorid", "left")
        write_partition(named.select(*SCD_COLUMNS), scd_path, "current_year", n)
    return read_partition(spark, scd_path, "current_year", year).select(*SCD_COLUMNS)


def actors_backfill(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Every yearly snapshot of the cumulative actors table, built in one pass.

    One shuffle gathers each actor's per-year facts (bounded by the number of
    years); a spine of years is exploded and each snapshot's films are the
    concatenation of the years up to it.  Written partitioned by year.
    """
    years = actor_years(actor_films(spark, data_dir))
    spine = history_spine(years, "actorid", "year", year, ["actor", "films", "quality_class"],
                          period_name="current_year")
    latest = latest_of("upto")
    out = spine.select(
        "actorid",
        F.array_min(F.transform("upto", lambda e: e["actor"])).alias("actor"),
        F.flatten(F.transform("upto", lambda e: e["films"])).cast(FILM_TYPE).alias("films"),
        latest["quality_class"].alias("quality_class"),
        (latest["year"] == F.col("current_year")).alias("is_active"),
        F.col("current_year").cast("int").alias("current_year"),
    )
    path = new_run_folder(spark, "actors_backfill") + "/actors"
    write_table(out, path, partition_by=["current_year"])
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def steps_from(start: DataFrame, member: str, group: str, memberships: DataFrame) -> DataFrame:
    """(member, distance): steps from the members in ``start`` to all that a chain of shared groups leads to.

    Each round goes from the members found last to their groups and on to the groups' members, and visits no group
    twice.  So the work of all rounds together is bounded by the memberships, however large a group is.
    """
    found = materialize(start.select(member, F.lit(0).alias("distance")), "steps")
    newest, groups, distance = found, None, 0
    while not newest.isEmpty():
        distance += 1
        reached = memberships.join(newest.select(member), member, "left_semi").select(group).distinct()
        if groups is not None:
            reached = reached.join(groups, group, "left_anti")
        reached = materialize(reached, "steps")
        groups = reached if groups is None else groups.unionByName(reached)
        newest = materialize(memberships.join(reached, group, "left_semi").select(member).distinct()
                             .join(found.select(member), member, "left_anti")
                             .withColumn("distance", F.lit(distance)), "steps")
        found = found.unionByName(newest)
    return found


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shared films separate every actor from the one with the most co-stars."""
    credits = materialize(actor_films(spark, data_dir).select("actorid", "filmid").distinct(), "credits")
    other = credits.withColumnRenamed("actorid", "costar")
    pairs = credits.join(other, "filmid").where("actorid <> costar").select("actorid", "costar").distinct()
    costars = materialize(credits.select("actorid").distinct().join(
        pairs.groupBy("actorid").agg(F.count(F.lit(1)).alias("num_costars")), "actorid", "left").fillna(0), "costars")
    best = costars.orderBy(F.desc("num_costars"), "actorid").limit(1)
    return costars.join(steps_from(best, "actorid", "filmid", credits), "actorid", "left")


COSTAR_DISTANCE_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT a.actorid AS a, b.actorid AS b FROM actor_films a JOIN actor_films b USING (filmid) WHERE a.actorid <> b.actorid),
n AS (SELECT actorid, (SELECT count(*) FROM p WHERE a = actorid) AS num_costars FROM (SELECT DISTINCT actorid FROM actor_films)),
s(actorid, distance) AS (
  (SELECT actorid, 0 FROM n ORDER BY num_costars DESC, actorid LIMIT 1)
  UNION SELECT b, distance + 1 FROM s JOIN p ON a = actorid WHERE distance < 30
)
SELECT actorid, num_costars, (SELECT min(distance) FROM s WHERE s.actorid = n.actorid) AS distance FROM n
"""


# Reference SQL (DuckDB dialect) over the input tables registered under their names.

_CLASS_OF_RATING = ("CASE WHEN {r} > 8 THEN 'star' WHEN {r} > 7 THEN 'good' "
                    "WHEN {r} > 6 THEN 'average' ELSE 'bad' END")

_ACTOR_YEARS_SQL = """
credits AS (SELECT DISTINCT actor, actorid, film, year, votes, rating, filmid FROM actor_films),
years AS (
  SELECT actorid, year, min(actor) AS actor,
    """ + _CLASS_OF_RATING.format(r="avg(rating)") + """ AS quality_class
  FROM credits GROUP BY actorid, year
)"""

ACTORS_CUMULATIVE_SNAPSHOT_SQL = """
WITH """ + _ACTOR_YEARS_SQL + """,
films AS (
  SELECT actorid, min(actor) AS actor,
    list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid} ORDER BY year, filmid) AS films,
    max(year) AS last_year
  FROM credits WHERE year <= 2021 GROUP BY actorid
)
SELECT f.actorid, f.actor, f.films, y.quality_class, f.last_year = 2021 AS is_active,
       2021 AS current_year
FROM films f JOIN years y ON y.actorid = f.actorid AND y.year = f.last_year
"""

ACTORS_SCD_SQL = """
WITH """ + _ACTOR_YEARS_SQL + """,
firsts AS (SELECT actorid, min(year) AS first_year FROM years GROUP BY actorid),
spine AS (
  SELECT actorid, CAST(unnest(generate_series(first_year, 2021)) AS INTEGER) AS current_year FROM firsts
),
states AS (
  SELECT s.actorid, s.current_year,
    (SELECT y.quality_class FROM years y WHERE y.actorid = s.actorid AND y.year <= s.current_year
     ORDER BY y.year DESC LIMIT 1) AS quality_class,
    EXISTS (SELECT 1 FROM years y WHERE y.actorid = s.actorid AND y.year = s.current_year) AS is_active
  FROM spine s
),
flagged AS (
  SELECT *, CASE WHEN lag(current_year) OVER w IS NOT NULL
                  AND lag(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                  AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active THEN 0 ELSE 1 END AS chg
  FROM states WINDOW w AS (PARTITION BY actorid ORDER BY current_year)
),
runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY actorid ORDER BY current_year ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
),
names AS (SELECT actorid, min(actor) AS actor FROM credits WHERE year <= 2021 GROUP BY actorid)
SELECT r.actorid, n.actor, any_value(quality_class) AS quality_class, any_value(is_active) AS is_active,
       CAST(min(current_year) AS INTEGER) AS start_date, CAST(max(current_year) AS INTEGER) AS end_date,
       2021 AS current_year
FROM runs r JOIN names n ON n.actorid = r.actorid
GROUP BY r.actorid, n.actor, run
"""

ACTORS_BACKFILL_SQL = "WITH " + _ACTOR_YEARS_SQL + """,
firsts AS (SELECT actorid, min(year) AS first_year FROM years GROUP BY actorid),
spine AS (
  SELECT actorid, CAST(unnest(generate_series(first_year, 2021)) AS INTEGER) AS current_year FROM firsts
)
SELECT s.actorid, min(c.actor) AS actor,
  list({'film': c.film, 'votes': c.votes, 'rating': c.rating, 'filmid': c.filmid} ORDER BY c.year, c.filmid)
    AS films,
  (SELECT y.quality_class FROM years y WHERE y.actorid = s.actorid AND y.year <= s.current_year
   ORDER BY y.year DESC LIMIT 1) AS quality_class,
  max(c.year) = s.current_year AS is_active,
  s.current_year
FROM spine s JOIN credits c ON c.actorid = s.actorid AND c.year <= s.current_year
GROUP BY s.actorid, s.current_year
"""
