"""Click-stream batch jobs over ``web_events`` (with ``devices`` and ``ip_geo`` lookups).

Event times are ISO text; only the two accepted UTC forms parse, other rows are
skipped by time-based jobs.  Hosts, addresses and referrers are compared
exactly as stored (case and spaces count; NULL referrer is its own group).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.ids import md5_prefix_id, url_path
from strata.functions.time import parse_event_time, utc_date_of_event_time
from strata.operators.clickstream import (RAW_EVENT_SCHEMA, continue_sessions, daily_hit_arrays,
                                          first_days_hits, session_stats, sessionize, typed_events,
                                          window_counts)
from strata.operators.experiments import Experiment, Variant, assign_variants, daily_readout
from strata.operators.relational import interval_join
from strata.functions.values import first_token
from strata.session import materialize, new_run_folder
from strata.sources.layout import clustered_write, file_stats, partitioned_write
from strata.sources.tables import read_partition, read_table, write_partition, write_table
from strata.sources.versions import StepTable


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def _utc_day(ts: str) -> F.Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


# --- monthly hit arrays ------------------------------------------------------------------

def monthly_hit_rows(events: DataFrame, run_date: dt.date) -> DataFrame:
    """Hit arrays of signed-in users for ``run_date``'s month up to ``run_date``."""
    month_start = run_date.replace(day=1)
    text = F.col("event_time")
    # accepted forms start with the date, so a text range prunes row groups before parsing
    window = (text >= F.lit(month_start.isoformat())) & (
        text < F.lit((run_date + dt.timedelta(days=1)).isoformat()))
    candidates = events.select("user_id", "event_time").where(window)
    return daily_hit_arrays(candidates, "user_id", utc_date_of_event_time("event_time"), run_date)


def write_monthly_hit_arrays(events: DataFrame, run_date: dt.date, path: str) -> None:
    """Write the hit arrays into partition ``date_partition = run_date``, replacing only it."""
    write_partition(monthly_hit_rows(events, run_date), path, "date_partition", run_date.isoformat())


def monthly_hit_arrays(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2024, 3, 31),
                       target: str | None = None) -> DataFrame:
    """Each signed-in user's array of daily hit counts for the run date's month.

    ``target`` is a lasting table: a run replaces its own date's partition, also when that now
    has no rows, and leaves the others.
    """
    path = target or new_run_folder(spark, "monthly_hit_arrays") + "/user_site_hits"
    write_monthly_hit_arrays(web_events(spark, data_dir), run_date, path)
    return read_partition(spark, path, "date_partition", run_date.isoformat()).select(
        "user_id", "month_start", "hit_array", "date_partition")


def monthly_site_hits(hit_arrays: DataFrame, ds: dt.date, target: str) -> DataFrame:
    """Sum the first three days' hits per month within partition ``ds`` of the hit arrays,
    overwriting only partition ``ds`` of ``target``."""
    write_partition(first_days_hits(hit_arrays, ds), target, "ds", ds.isoformat())
    spark = hit_arrays.sparkSession
    return read_partition(spark, target, "ds", ds.isoformat()).drop("ds")


def client_program_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic by client program (first word of the user agent), to show what crawlers and scripts cause."""
    events = web_events(spark, data_dir).select(F.upper(first_token("user_agent")).alias("program"), "ip")
    programs = events.groupBy("program").agg(F.count("*").alias("num_events"), F.count_distinct("ip").alias("num_addresses"))
    total = events.agg(F.count("*").alias("total"))  # one row
    return programs.select("*", (F.col("num_events") / total.select("total").scalar()).cast("double").alias("event_share"))


CLIENT_PROGRAM_TRAFFIC_SQL = """
SELECT upper(split_part(user_agent, ' ', 1)) AS program, count(*) AS num_events, count(DISTINCT ip) AS num_addresses,
       count(*) / (SELECT count(*) FROM web_events)::DOUBLE AS event_share
FROM web_events GROUP BY 1
"""


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of the users first seen on a day is active again on each later day.

    Clicks shuffle once, reduced to each user's set of active days; all that follows has at
    most one row for each pair of days.
    """
    active = web_events(spark, data_dir).select("user_id", utc_date_of_event_time("event_time").alias("day"))
    users = (active.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
             .groupBy("user_id").agg(F.collect_set("day").alias("days")))
    visits = users.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    returns = materialize(visits.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
                          .agg(F.count("*").alias("active_users")), "user_returns")
    last = returns.select(F.max(F.date_add("cohort_date", F.col("day_number"))).alias("last_day"))
    cohorts = returns.where("day_number = 0").select(
        "cohort_date", F.col("active_users").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.date_diff(last.scalar(), "cohort_date"))).alias("day_number"))
    counted = cohorts.join(returns, ["cohort_date", "day_number"], "left").withColumn(
        "active_users", F.coalesce("active_users", F.lit(0)).cast("long"))
    return counted.select("cohort_date", "day_number", "cohort_size", "active_users",
                          (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention_rate"))


# --- visitors and experiments ------------------------------------------------------------

# --- growth of the user base -----------------------------------------------------------------

USER_STATES = ["new", "retained", "resurrected", "churned", "stale"]


def _active_users(events: DataFrame) -> DataFrame:
    """(user_id, activity_date) of signed-in users, each once."""
    days = events.select("user_id", utc_date_of_event_time("event_time").alias("activity_date"))
    return days.dropna().distinct()


def _user_state(day: F.Column, active: F.Column, earlier: F.Column) -> F.Column:
    """State on ``day`` of a user who is ``active`` or not and was last active on ``earlier`` (NULL: never)."""
    was_active = earlier == F.date_sub(day, 1)
    return (F.when(active & earlier.isNull(), "new").when(active & was_active, "retained")
            .when(active, "resurrected").when(was_active, "churned").otherwise("stale"))


def user_states(active: DataFrame) -> DataFrame:
    """Every user's state on every date from their first active one to the last date of the table."""
    by_user = Window.partitionBy("user_id").orderBy("activity_date")
    last_day = active.select(F.max("activity_date").alias("last_day"))  # one row
    until = F.coalesce(F.date_sub(F.lead("activity_date").over(by_user), 1), last_day.scalar())
    spans = active.select("user_id", F.col("activity_date").alias("last_active_date"),
                          F.lag("activity_date").over(by_user).alias("earlier"), until.alias("until"))
    days = spans.select("*", F.explode(F.sequence("last_active_date", "until")).alias("activity_date"))
    is_active = F.col("activity_date") == F.col("last_active_date")
    earlier = F.when(is_active, F.col("earlier")).otherwise(F.col("last_active_date"))
    return days.select("user_id", "last_active_date", _user_state(F.col("activity_date"), is_active, earlier).alias("state"),
                       "activity_date")


def add_user_states(events: DataFrame, day: dt.date, target: str) -> None:
    """Add one day to a table of user states, from the day before it and that day's clicks; replaces only that day.

    Fails if the table holds earlier days, but not the day before.
    """
    spark = events.sparkSession
    today = _active_users(events).where(F.col("activity_date") == F.lit(day)).select("user_id", F.lit(True).alias("active"))
    known = spark.read.schema("user_id long, last_active_date date, state string, activity_date date").parquet(target)
    before = known.where(F.col("activity_date") == F.lit(day - dt.timedelta(days=1))).select("user_id", "last_active_date")
    if before.isEmpty() and not known.where(F.col("activity_date") < F.lit(day)).isEmpty():
        raise ValueError(f"the day before {day} is missing; add the days in between first")
    active = F.coalesce("active", F.lit(False))
    states = before.join(today, "user_id", "full").select(
        "user_id", F.when(active, F.lit(day)).otherwise(F.col("last_active_date")).alias("last_active_date"),
        _user_state(F.lit(day), active, F.col("last_active_date")).alias("state"))
    write_partition(states, target, "activity_date", day.isoformat())


def count_user_states(states: DataFrame) -> DataFrame:
    """Users in each state per day."""
    return states.groupBy("activity_date").agg(*[
        F.count_if(F.col("state") == state).alias(f"{state}_users") for state in USER_STATES])


def user_growth_accounting(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """New, retained, resurrected, churned and stale users per day.

    The states lie in ``target``, partitioned by day; ``add_user_states`` adds later days to it.
    """
    path = target or new_run_folder(spark, "user_growth") + "/user_states"
    states = user_states(materialize(_active_users(web_events(spark, data_dir)), "active_users"))
    write_table(states, path, partition_by=["activity_date"])
    return count_user_states(spark.read.schema(states.schema).parquet(path))


USER_GROWTH_ACCOUNTING_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, event_time[:10]::DATE AS day FROM web_events WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3})?Z')
), d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM a),
u AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id),
s AS (
  SELECT d.day, d.day = first_day AS is_new, t.day IS NOT NULL AS today, y.day IS NOT NULL AS yesterday
  FROM d JOIN u ON first_day <= d.day LEFT JOIN a t ON t.user_id = u.user_id AND t.day = d.day
  LEFT JOIN a y ON y.user_id = u.user_id AND y.day = d.day - 1
)
SELECT day AS activity_date, count(*) FILTER (is_new), count(*) FILTER (today AND yesterday),
  count(*) FILTER (today AND NOT yesterday AND NOT is_new), count(*) FILTER (yesterday AND NOT today),
  count(*) FILTER (NOT today AND NOT yesterday)
FROM s GROUP BY day
"""


def site_daily_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Events, visitors, signed-in users, sessions and signups of every site per day.

    Redelivered clicks count once.  A session counts on the day it began.  ``target`` is a
    lasting table by date; a run replaces the dates that it has.
    """
    clicks = materialize(web_events(spark, data_dir).distinct().select(
        "ip", "user_id", F.lower(F.trim("host")).alias("site"), parse_event_time("event_time").alias("event_timestamp"),
        F.when(url_path("url") == "/signup_success", F.col("ip")).alias("signed_up"))
        .where("event_timestamp is not null"), "site_clicks")
    counts = clicks.groupBy(_utc_day("event_timestamp").alias("event_date"), "site").agg(
        F.count("*").alias("events"), F.count_distinct("ip").alias("visitors"),
        F.count_distinct("user_id").alias("signed_in_users"), F.count_distinct("signed_up").alias("signups"))
    sessions = sessionize(clicks, ["ip", "site"], "event_timestamp").groupBy(
        _utc_day("session_start").alias("event_date"), "site").agg(F.count("*").alias("sessions"))
    report = counts.join(sessions, ["event_date", "site"], "left").select(
        "event_date", "site", "events", "visitors", "signed_in_users",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "signups")
    path = target or new_run_folder(spark, "site_daily_report") + "/site_days"
    write_table(report, path, partition_by=["event_date"])
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def visitor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable numeric id for every distinct client address."""
    ips = web_events(spark, data_dir).select("ip").where(F.col("ip").isNotNull()).distinct()
    return ips.select("ip", md5_prefix_id("ip").alias("visitor_id"))


# The signup button experiment: two halves of the buckets, with display defaults.
PRETTY_BUTTON = Experiment(
    name="pretty_button",
    variants=[Variant("control", 0, 4999),
              Variant("blue_button", 5000, 9999, {"color": "#1E90FF", "text": "Join now"})],
    defaults={"color": "#FFFFFF", "text": "Sign Up", "text_color": "#000000"},
)


def page_visitors(events: DataFrame, path: str) -> DataFrame:
    """Distinct addresses that requested ``path`` (the URL before any '?')."""
    return (events.select("ip", "url").where(url_path("url") == F.lit(path))
            .where(F.col("ip").isNotNull()).select("ip").distinct())


def experiment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant and display parameters for every visitor who saw the signup page."""
    units = page_visitors(web_events(spark, data_dir), "/signup")
    return assign_variants(units, "ip", PRETTY_BUTTON).select(
        "ip", "visitor_id", "bucket", "variant", "color", "text", "text_color")


def experiment_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variant: assigned visitors, visitors who completed signup, conversion rate.

    One scan flags each address for both pages at once (a partial aggregate), so
    the click table is read and shuffled once.
    """
    path = url_path("url")
    flags = (web_events(spark, data_dir).select("ip", "url")
             .where(F.col("ip").isNotNull() & path.isin("/signup", "/signup_success"))
             .groupBy("ip").agg(F.bool_or(path == "/signup").alias("__saw"),
                                F.bool_or(path == "/signup_success").alias("__converted")))
    assigned = assign_variants(flags.where("__saw").select("ip", "__converted"), "ip", PRETTY_BUTTON)
    return assigned.groupBy("variant").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("__converted")).alias("converters"),
    ).withColumn("conversion_rate", (F.col("converters") / F.col("users")).cast("double"))


def experiment_daily_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The button experiment day by day: visitors and signups so far, and the effect with an interval.

    A visitor enters with the first click on the signup page and converts by completing the signup on the same
    UTC date.  The interval holds on all days together, so one may look daily and stop at any time.
    """
    path, day = url_path("url"), utc_date_of_event_time("event_time")
    visits = (web_events(spark, data_dir).where(path.isin("/signup", "/signup_success") & F.col("ip").isNotNull())
              .groupBy("ip", day.alias("date")).agg(F.bool_or(path == "/signup").alias("saw"),
                                                    F.bool_or(path == "/signup_success").alias("converted"))
              .where("date is not null and saw"))
    entries = visits.groupBy("ip").agg(F.min(F.struct("date", "converted")).alias("entry")).select("ip", "entry.*")
    return daily_readout(assign_variants(entries, "ip", PRETTY_BUTTON), "date", "converted",
                         {"control": "control", "blue_button": "blue"})


EXPERIMENT_DAILY_READOUT_SQL = """
WITH e AS (
  SELECT ip, split_part(url, '?', 1) AS page, event_time[:10]::DATE AS date FROM web_events
  WHERE regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3})?Z')
), u AS (SELECT ip, min(date) AS date FROM e WHERE page = '/signup' GROUP BY ip),
i AS (SELECT ip, date, ('0x' || md5(ip)[:15])::UBIGINT AS visitor,
        EXISTS (SELECT 1 FROM e WHERE e.ip = u.ip AND e.date = u.date AND page = '/signup_success') AS converted FROM u),
a AS (SELECT date, converted, ('0x' || md5('pretty_button:' || visitor)[:15])::UBIGINT % 10000 >= 5000 AS blue FROM i),
d AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM a),
c AS (
  SELECT d.date, count(*) FILTER (NOT blue) AS n0, count(*) FILTER (blue) AS n1,
    count(*) FILTER (NOT blue AND converted) AS c0, count(*) FILTER (blue AND converted) AS c1
  FROM d JOIN a ON a.date <= d.date GROUP BY d.date
), r AS (SELECT *, c0 / nullif(n0, 0) AS p0, c1 / nullif(n1, 0) AS p1 FROM c),
v AS (SELECT *, CASE WHEN p0 > 0 AND p0 < 1 AND p1 > 0 AND p1 < 1 THEN p0 * (1 - p0) / n0 + p1 * (1 - p1) / n1 END AS v FROM r),
w AS (SELECT *, sqrt(v * (v + 0.001) / 0.001 * (2 * ln(20) + ln((v + 0.001) / v))) AS half FROM v)
SELECT date, n0, n1, c0, c1, p1 - p0, p1 - p0 - half, p1 - p0 + half,
  (n0 + n1) * ln(2) + lgamma(n0 + 1) + lgamma(n1 + 1) - lgamma(n0 + n1 + 2) > ln(1000)
FROM w
"""


# --- ordering ----------------------------------------------------------------------------

def events_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All click events in one total order: host, newest first (unparsable first), url, ip."""
    events = web_events(spark, data_dir).select(
        "host", parse_event_time("event_time").alias("event_timestamp"), "url", "ip")
    return events.orderBy(F.col("host").asc(), F.col("event_timestamp").desc_nulls_first(),
                          F.col("url").asc(), F.col("ip").asc())


def events_partition_sorted(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Events hash-partitioned by host and sorted by time within each partition.

    The number of partitions is the session's shuffle width unless given.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = web_events(spark, data_dir).select(
        "host", parse_event_time("event_time").alias("event_timestamp"), "url", "ip")
    return (events.repartition(partitions, "host").sortWithinPartitions("event_timestamp")
            .withColumn("partition", F.spark_partition_id()))


# --- windowed counts and sessions --------------------------------------------------------

def parsed_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    events = web_events(spark, data_dir).select(*columns, "event_time")
    return (events.withColumn("event_timestamp", parse_event_time("event_time"))
            .where(F.col("event_timestamp").isNotNull()).drop("event_time"))


def _backfill_counts(spark: SparkSession, data_dir: str, keys: list[str], job: str) -> DataFrame:
    counts = window_counts(parsed_events(spark, data_dir, *keys), "event_timestamp", keys)
    # only the days present in the input are replaced in the target table
    path = new_run_folder(spark, job) + "/hits"
    write_table(counts.withColumn("day", _utc_day("window_start")), path, partition_by=["day"])
    return spark.read.parquet(path).select("window_start", *keys, "num_hits")


def host_hits_5min_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per host in 5-minute windows recomputed from the landed click table."""
    return _backfill_counts(spark, data_dir, ["host"], "host_hits_5min")


def host_referrer_hits_5min_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per host and referrer in 5-minute windows from the landed click table."""
    return _backfill_counts(spark, data_dir, ["host", "referrer"], "host_referrer_hits_5min")


def ip_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(parsed_events(spark, data_dir, "ip", "host"), ["ip", "host"],
                      "event_timestamp", gap_seconds=300)


def sessionize_ip_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per (address, host) with a 5-minute inactivity gap; written as a table."""
    path = new_run_folder(spark, "sessionize_ip_host") + "/sessions"
    write_table(ip_host_sessions(spark, data_dir), path)
    return spark.read.parquet(path)


SESSION_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("session_start", T.TimestampType()), T.StructField("session_end", T.TimestampType()),
    T.StructField("num_events", T.LongType())])


def session_days(spark: SparkSession, path: str) -> StepTable:
    """The lasting table of sessions to which ``add_session_day`` adds days."""
    return StepTable(spark, path, SESSION_SCHEMA, "day", T.DateType())


def add_session_day(table: StepTable, clicks: DataFrame, day: dt.date, is_first: bool = False) -> None:
    """Add the sessions of one UTC day, from that day's clicks and the sessions still open at its start.

    Every day after the first has to be added, also one without clicks.  A session is open if a click at midnight
    would continue it.  Adding the latest day again replaces only what it added.
    """
    keys, gap = ["ip", "host"], 300
    before = table.open_rows(None if is_first else day - dt.timedelta(days=1))
    sessions = continue_sessions(before, sessionize(clicks, keys, "event_timestamp", gap), keys, gap)
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    is_open = F.unix_micros("session_end") >= F.lit(int(midnight.timestamp() - gap) * 1_000_000)
    table.write(sessions, is_open, day.isoformat())


def sessionize_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sessions per (address, host), built by adding one day of clicks after another."""
    folder = new_run_folder(spark, "sessionize_daily_increment")
    clicks = parsed_events(spark, data_dir, "ip", "host").withColumn("event_date", _utc_day("event_timestamp"))
    write_table(clicks, f"{folder}/clicks", partition_by=["event_date"])
    landed = spark.read.schema(clicks.schema).parquet(f"{folder}/clicks")
    first, last = landed.agg(F.min("event_date"), F.max("event_date")).first()
    table = session_days(spark, f"{folder}/sessions")
    if first is None:
        return table.open_rows(None)
    for number in range((last - first).days + 1):
        day = first + dt.timedelta(days=number)
        add_session_day(table, landed.where(F.col("event_date") == F.lit(day)), day, is_first=number == 0)
    return table.read(last)


def signup_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits by the site that referred them, and how many reach the signup page and complete the signup.

    A visit is a session; its source is the referring site of its first click.
    """
    clicks = parsed_events(spark, data_dir, "ip", "host", "url", "referrer")
    site = F.nullif(F.lower(F.regexp_extract("referrer", "^.*?://([^/?#]*)", 1)), F.lit(""))
    steps = clicks.select("ip", "host", F.unix_micros("event_timestamp").alias("at"), site.alias("site"), url_path("url").alias("page"))
    visits = sessionize(clicks, ["ip", "host"], "event_timestamp").select(
        "ip", "host", F.unix_micros("session_start").alias("begins"), F.unix_micros("session_end").alias("ends"))
    located = interval_join(steps, "at", visits, "begins", "ends", width=900_000_000, on=["ip", "host"])
    first = F.min(F.struct("at", F.col("site").isNull().alias("unknown"), "site"))
    per_visit = located.groupBy("ip", "host", "begins").agg(
        first.alias("first"), F.min(F.when(F.col("page") == "/signup", F.col("at"))).alias("signup"),
        F.max(F.when(F.col("page") == "/signup_success", F.col("at"))).alias("success"))
    return per_visit.groupBy(F.col("first.site").alias("source")).agg(
        F.count(F.lit(1)).alias("visits"), F.count("signup").alias("signup_visits"),
        F.count_if(F.col("success") >= F.col("signup")).alias("signups"))


def session_stats_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, total events and mean events per session for each host."""
    return session_stats(ip_host_sessions(spark, data_dir), "host").select(
        "host", "num_sessions", "total_events", "avg_events_per_session")


# --- typed load and device enrichment ----------------------------------------------------

def web_events_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rows bound to the typed event record; failing rows go to a quarantine table."""
    raw = read_table(spark, data_dir, "web_events", schema=RAW_EVENT_SCHEMA)
    valid, quarantined = typed_events(raw)
    write_table(quarantined, new_run_folder(spark, "web_events_typed_load") + "/quarantine")
    return valid


def events_with_devices_of(events: DataFrame, devices: DataFrame) -> DataFrame:
    signed_in = events.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    joined = signed_in.join(devices, "device_id")
    return joined.select("user_id", "device_id", F.upper("browser_type").alias("browser_type"),
                         "os_type", "device_type", "referrer", "host", "url", "event_time")


def events_with_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-in events with their device attributes, browser names upper-cased."""
    return events_with_devices_of(web_events(spark, data_dir), read_table(spark, data_dir, "devices"))


def events_cached_fanout(spark: SparkSession, data_dir: str,
                         host: str = "www.lakeshore-academy.test") -> DataFrame:
    """Filter events to one host once, reuse it for a device join and a geo join, write both.

    The filtered rows are persisted so the two writes scan the source once, and
    released after both writes.  Returns the row count of each written table.
    """
    filtered = web_events(spark, data_dir).where(F.col("host") == F.lit(host)).persist()
    folder = new_run_folder(spark, "events_cached_fanout")
    try:
        write_table(filtered.join(read_table(spark, data_dir, "devices"), "device_id"),
                    f"{folder}/with_devices")
        write_table(filtered.join(read_table(spark, data_dir, "ip_geo"), "ip"), f"{folder}/with_geo")
    finally:
        filtered.unpersist()
    counts = [spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("num_rows"))
              .select(F.lit(name).alias("table_name"), "num_rows")
              for name in ["with_devices", "with_geo"]]
    return counts[0].unionByName(counts[1])


def events_device_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write device-enriched events by day unsorted and clustered, and report bytes and files."""
    enriched = events_with_devices(spark, data_dir)
    dated = (enriched.where(parse_event_time("event_time").isNotNull())
             .withColumn("event_date", utc_date_of_event_time("event_time")))
    folder = new_run_folder(spark, "events_device_layout")
    partitioned_write(dated, f"{folder}/unsorted", ["event_date"])
    # the sorted copy is built from the written rows, so the join runs once
    written = spark.read.schema(dated.schema).parquet(f"{folder}/unsorted").select(*dated.columns)
    clustered_write(written, f"{folder}/sorted", "event_date", ["event_date", "browser_type", "host"],
                    files_per_partition=4)
    stats = [file_stats(spark, f"{folder}/{name}").select(F.lit(name).alias("layout"), "*")
             for name in ["sorted", "unsorted"]]
    return stats[0].unionByName(stats[1])


# Reference SQL (DuckDB dialect) over the input tables registered under their names.

_PARSED_SQL = """
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3})?Z')
            THEN try_strptime(event_time, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) END
         AS event_timestamp
  FROM web_events)"""

SIGNUP_FUNNEL_BY_SOURCE_SQL = "WITH " + _PARSED_SQL + """,
c AS (SELECT ip, host, event_timestamp AS t, split_part(url, '?', 1) AS page,
        nullif(lower(regexp_extract(referrer, '^.*?://([^/?#]*)', 1)), '') AS site
      FROM parsed WHERE event_timestamp IS NOT NULL),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 5 MINUTE, true)::INT AS new FROM c WINDOW w AS (PARTITION BY ip, host ORDER BY t)),
n AS (SELECT *, sum(new) OVER (PARTITION BY ip, host ORDER BY t) AS visit FROM g),
v AS (SELECT first(site ORDER BY t, site NULLS LAST) AS source, min(t) FILTER (page = '/signup') AS signup,
        max(t) FILTER (page = '/signup_success') AS success FROM n GROUP BY ip, host, visit)
SELECT source, count(*), count(signup), count(*) FILTER (success >= signup) FROM v GROUP BY source
"""

HOST_HITS_5MIN_SQL = "WITH " + _PARSED_SQL + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, host, count(*) AS num_hits
FROM parsed WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

HOST_REFERRER_HITS_5MIN_SQL = "WITH " + _PARSED_SQL + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, host, referrer,
       count(*) AS num_hits
FROM parsed WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

IP_HOST_SESSIONS_SQL = "WITH " + _PARSED_SQL + """,
f AS (
  SELECT ip, host, event_timestamp,
    CASE WHEN lag(event_timestamp) OVER w IS NULL
           OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS s
  FROM parsed WHERE event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY ip, host ORDER BY event_timestamp)
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY ip, host ORDER BY event_timestamp, s DESC
                         ROWS UNBOUNDED PRECEDING) AS sid FROM f
), sessions AS (
  SELECT ip, host, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
         count(*) AS num_events
  FROM n GROUP BY ip, host, sid
)"""

SESSIONIZE_IP_HOST_SQL = IP_HOST_SESSIONS_SQL + " SELECT * FROM sessions"

SESSION_STATS_BY_HOST_SQL = IP_HOST_SESSIONS_SQL + """
SELECT host, count(*) AS num_sessions, sum(num_events) AS total_events,
       avg(num_events) AS avg_events_per_session
FROM sessions GROUP BY host
"""

MONTHLY_HIT_ARRAYS_SQL = "WITH " + _PARSED_SQL + """,
d AS (
  SELECT user_id, CAST(event_timestamp AS DATE) AS day, count(*) AS hits FROM parsed
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND CAST(event_timestamp AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  GROUP BY ALL
), users AS (SELECT DISTINCT user_id FROM d),
grid AS (
  SELECT u.user_id, g.i FROM users u, range(0, 31) g(i)
)
SELECT g.user_id, DATE '2024-03-01' AS month_start,
  list(CAST(coalesce(d.hits, 0) AS BIGINT) ORDER BY g.i) AS hit_array,
  DATE '2024-03-31' AS date_partition
FROM grid g LEFT JOIN d ON d.user_id = g.user_id AND d.day = DATE '2024-03-01' + CAST(g.i AS INTEGER)
GROUP BY g.user_id
"""

VISITOR_IDS_SQL = """
SELECT ip, CAST(('0x' || substr(md5(ip), 1, 15))::UBIGINT AS BIGINT) AS visitor_id
FROM (SELECT DISTINCT ip FROM web_events WHERE ip IS NOT NULL)
"""

_ASSIGNMENT_SQL = """
units AS (
  SELECT DISTINCT ip FROM web_events WHERE split_part(url, '?', 1) = '/signup' AND ip IS NOT NULL
), ids AS (
  SELECT ip, CAST(('0x' || substr(md5(ip), 1, 15))::UBIGINT AS BIGINT) AS visitor_id FROM units
), buckets AS (
  SELECT ip, visitor_id,
    CAST(CAST(('0x' || substr(md5('pretty_button:' || CAST(visitor_id AS VARCHAR)), 1, 15))::UBIGINT
              AS BIGINT) % 10000 AS INTEGER) AS bucket
  FROM ids
), assigned AS (
  SELECT ip, visitor_id, bucket,
    CASE WHEN bucket < 5000 THEN 'control' ELSE 'blue_button' END AS variant,
    CASE WHEN bucket < 5000 THEN '#FFFFFF' ELSE '#1E90FF' END AS color,
    CASE WHEN bucket < 5000 THEN 'Sign Up' ELSE 'Join now' END AS text,
    '#000000' AS text_color
  FROM buckets
)"""

EXPERIMENT_ASSIGNMENT_SQL = "WITH " + _ASSIGNMENT_SQL + " SELECT * FROM assigned"

EXPERIMENT_CONVERSIONS_SQL = "WITH " + _ASSIGNMENT_SQL + """,
conv AS (SELECT DISTINCT ip FROM web_events WHERE split_part(url, '?', 1) = '/signup_success')
SELECT variant, count(*) AS users, count(conv.ip) AS converters,
       CAST(count(conv.ip) AS DOUBLE) / count(*) AS conversion_rate
FROM assigned LEFT JOIN conv USING (ip) GROUP BY variant
"""

EVENTS_WITH_DEVICES_SQL = """
SELECT e.user_id, e.device_id, upper(d.browser_type) AS browser_type, d.os_type, d.device_type,
       e.referrer, e.host, e.url, e.event_time
FROM web_events e JOIN devices d ON d.device_id = e.device_id
WHERE e.user_id IS NOT NULL AND e.device_id IS NOT NULL
"""

EVENTS_CACHED_FANOUT_SQL = """
SELECT 'with_devices' AS table_name, count(*) AS num_rows
FROM web_events e JOIN devices d ON d.device_id = e.device_id WHERE e.host = 'www.lakeshore-academy.test'
UNION ALL
SELECT 'with_geo', count(*)
FROM web_events e JOIN ip_geo g ON g.ip = e.ip WHERE e.host = 'www.lakeshore-academy.test'
"""

WEB_EVENTS_TYPED_LOAD_SQL = "WITH " + _PARSED_SQL + """
SELECT user_id, device_id, referrer, host, url, event_timestamp AS event_time FROM parsed
WHERE host IS NOT NULL AND url IS NOT NULL AND event_timestamp IS NOT NULL
"""

EVENTS_SORTED_SQL = "WITH " + _PARSED_SQL + """
SELECT host, event_timestamp, url, ip FROM parsed
ORDER BY host, event_timestamp DESC NULLS FIRST, url, ip
"""

USER_RETENTION_COHORTS_SQL = "WITH " + _PARSED_SQL + """,
active AS (SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS day FROM parsed
           WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date),
grid AS (SELECT *, CAST(unnest(range(0, (SELECT max(day) FROM active) - cohort_date + 1)) AS INTEGER) AS day_number
         FROM sizes)
SELECT g.cohort_date, g.day_number, g.cohort_size, count(a.user_id) AS active_users,
       count(a.user_id) / CAST(g.cohort_size AS DOUBLE) AS retention_rate
FROM grid g JOIN firsts f USING (cohort_date)
LEFT JOIN active a ON a.user_id = f.user_id AND a.day = g.cohort_date + g.day_number
GROUP BY g.cohort_date, g.day_number, g.cohort_size
"""

SITE_DAILY_REPORT_SQL = "WITH " + _PARSED_SQL.replace("FROM web_events", "FROM (SELECT DISTINCT * FROM web_events)") + """,
c AS (SELECT *, lower(trim(host)) AS site, event_timestamp::DATE AS event_date FROM parsed WHERE event_timestamp IS NOT NULL),
s AS (
  SELECT event_date, site, event_timestamp - lag(event_timestamp) OVER (PARTITION BY ip, site ORDER BY event_timestamp) AS gap
  FROM c
), n AS (SELECT event_date, site, count(*) FILTER (gap IS NULL OR gap > INTERVAL 5 MINUTE) AS sessions FROM s GROUP BY ALL)
SELECT event_date, site, count(*) AS events, count(DISTINCT ip) AS visitors, count(DISTINCT user_id) AS signed_in_users,
       any_value(sessions) AS sessions, count(DISTINCT ip) FILTER (split_part(url, '?', 1) = '/signup_success') AS signups
FROM c JOIN n USING (event_date, site) GROUP BY ALL
"""
