"""Period-over-period audits and write-audit-publish.

An audit compares a staged batch with production one period earlier and
returns the keys that fail; an empty result lets the batch be published.
Publishing replaces only the batch's partitions in production, and the
published partitions are then dropped from staging, so every step can be
repeated safely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize, session_conf


def big_change(today: Column, baseline: Column, tolerance: float = 0.1) -> Column:
    """Both present and the ratio leaves [1 - tolerance, 1 + tolerance]; zero to non-zero counts."""
    c, b = today.cast("double"), baseline.cast("double")
    ratio = F.try_divide(c, b)
    return (c.isNotNull() & b.isNotNull()
            & (((b == 0) & (c != 0))
               | ((b != 0) & ((ratio > 1 + tolerance) | (ratio < 1 - tolerance)))))


def audit_change(today: DataFrame, baseline: DataFrame, keys: Sequence[str], value: str,
                 tolerance: float = 0.1) -> DataFrame:
    """Flag keys of ``today`` (rows, repeats kept) against ``baseline`` (one row per key).

    ``has_duplicates``: more than one row today; ``has_big_change``: some row's
    ``value`` changed by more than ``tolerance``; ``is_missing``: a baseline row
    but no row today.  A key only in today passes unless duplicated.  Only keys
    with a flag are returned.
    """
    keys = list(keys)
    t = today.select(*keys, F.col(value).alias("__c"), F.lit(1).alias("__today"))
    b = baseline.select(*keys, F.col(value).alias("__b"), F.lit(1).alias("__base"))
    joined = t.join(b, keys, "full")
    per_key = joined.groupBy(*keys).agg(
        F.count("__today").alias("__n"),
        F.max("__base").alias("__has_base"),
        F.max(big_change(F.col("__c"), F.col("__b"), tolerance).cast("int")).alias("__big"),
    )
    flags = per_key.select(
        *keys,
        (F.col("__n") > 1).alias("has_duplicates"),
        F.coalesce(F.col("__big") == 1, F.lit(False)).alias("has_big_change"),
        (F.col("__has_base").isNotNull() & (F.col("__n") == 0)).alias("is_missing"),
    )
    return flags.where(F.col("has_duplicates") | F.col("has_big_change") | F.col("is_missing"))


def row_count_audit(df: DataFrame, date: str, lag_days: int = 7, tolerance: float = 0.1) -> DataFrame:
    """Rows per date against rows ``lag_days`` earlier; flags changes beyond ``tolerance``."""
    counts = df.groupBy(date).agg(F.count(F.lit(1)).alias("row_count"))
    prior = counts.select(F.date_add(F.col(date), lag_days).alias(date),
                          F.col("row_count").alias("prior_count"))
    joined = counts.join(prior, date, "left").withColumn(
        "prior_count", F.coalesce(F.col("prior_count"), F.lit(0)).cast("bigint"))
    ratio = F.try_divide(F.col("row_count"), F.col("prior_count"))
    flagged = (F.col("prior_count") > 0) & ((ratio > 1 + tolerance) | (ratio < 1 - tolerance))
    return joined.select(date, "row_count", "prior_count", flagged.alias("is_flagged"))


def write_audit_publish(spark: SparkSession, batch: DataFrame, staging: str, production: str,
                        date: str, audit: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Stage ``batch`` (one or more dates), audit each date, publish the clean dates.

    ``audit(staged, production)`` returns failing rows carrying ``date``.  The
    staged partitions are written to ``staging``; dates with no failing row
    replace their partition in ``production`` and are dropped from staging;
    other dates leave production untouched and stay staged for inspection.
    Returns one row per batch date: flagged keys, whether it was published, and
    production rows for that date afterwards.
    """
    columns = spark.table(staging).columns
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        batch.select(*columns).write.insertInto(staging, overwrite=True)
    dates = batch.select(date).distinct()
    staged = spark.table(staging).join(dates, date, "left_semi")
    failures = audit(staged, spark.table(production))
    flagged = failures.groupBy(date).agg(F.count(F.lit(1)).alias("flagged_tickers"))
    decided = (dates.join(flagged, date, "left")
               .select(date, F.coalesce("flagged_tickers", F.lit(0)).cast("bigint")
                       .alias("flagged_tickers")))
    decided = materialize(decided, "audit_decisions")
    # the publish gate: one value per batch date, bounded by the calendar
    clean = [r[0] for r in decided.where(F.col("flagged_tickers") == 0).select(date).collect()]
    if clean:
        publish = spark.table(staging).where(F.col(date).isin(clean))
        with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
            publish.select(*columns).write.insertInto(production, overwrite=True)
        for d in clean:
            spark.sql(f"ALTER TABLE {staging} DROP IF EXISTS PARTITION ({date} = DATE'{d.isoformat()}')")
    published = spark.table(production).join(dates, date, "left_semi").groupBy(date).agg(
        F.count(F.lit(1)).alias("production_rows"))
    result = decided.join(published, date, "left").select(
        F.col(date).alias("run_date"), "flagged_tickers",
        F.col(date).isin(clean).alias("published") if clean else F.lit(False).alias("published"),
        F.coalesce("production_rows", F.lit(0)).cast("bigint").alias("production_rows"))
    return result


def backfill_audit_publish(spark: SparkSession, rows: DataFrame, staging: str, production: str,
                           date: str, key: str, value: str, lag_days: int = 7,
                           tolerance: float = 0.1) -> DataFrame:
    """Write-audit-publish every date of ``rows`` in date order, in a constant number of jobs.

    Day D is audited against production rows of D - ``lag_days``.  A date outside ``rows``
    has those that ``production`` already holds.  A date in ``rows`` has them only if it is
    published now, and a published day holds
    exactly its batch (duplicates fail the audit), so each day has two possible
    outcomes: audited against the batch of D - ``lag_days``, or against nothing.
    Both are computed for all days at once; which one applies is decided by a
    short recurrence along each chain of days ``lag_days`` apart (its length is
    bounded by the calendar, not by the data).  Then all batches are staged,
    the clean days are published by partition overwrite, and their staging
    partitions are dropped.

    Returns one row per date: ``run_date``, ``flagged_tickers``, ``published``,
    ``production_rows``.
    """
    columns = spark.table(staging).columns
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        rows.select(*columns).write.insertInto(staging, overwrite=True)
    staged = spark.table(staging).join(rows.select(date).distinct(), date, "left_semi")

    # what production holds a lag before the batch's dates, for days that the batch does not replace
    days = staged.select(date).distinct()
    before = materialize(spark.table(production).select(key, value, date)
                         .join(days.select(F.date_sub(date, lag_days).alias(date)), date, "left_semi")
                         .join(days, date, "left_anti"), "audit_baseline")
    earlier = before.select(F.date_add(date, lag_days).alias(date)).distinct().withColumn("in_production", F.lit(True))
    baseline = staged.select(key, value, date).unionByName(before).select(key, value, F.date_add(date, lag_days).alias(date))
    against_prev = (audit_change(staged.select(key, value, date), baseline, [date, key], value, tolerance)
                    .join(staged.select(date).distinct(), date, "left_semi")
                    .groupBy(date).agg(F.count(F.lit(1)).alias("f_prev")))
    against_none = (staged.groupBy(date, key).agg(F.count(F.lit(1)).alias("__n"))
                    .where(F.col("__n") > 1).groupBy(date).agg(F.count(F.lit(1)).alias("f_none")))
    per_date = (staged.select(date).distinct()
                .join(against_prev, date, "left").join(against_none, date, "left")
                .join(earlier, date, "left")
                .select(date, F.coalesce("f_prev", F.lit(0)).cast("bigint").alias("f_prev"),
                        F.coalesce("f_none", F.lit(0)).cast("bigint").alias("f_none"),
                        F.coalesce("in_production", F.lit(False)).alias("in_production")))

    chains = per_date.groupBy(F.pmod(F.unix_date(F.col(date)), F.lit(lag_days)).alias("__chain")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(date).alias("d"), "f_prev", "f_none", "in_production"))).alias("__days"))
    out_type = "array<struct<d:date,flagged:bigint,published:boolean>>"
    start = F.struct(F.lit(None).cast("date").alias("last"), F.lit(False).alias("last_pub"),
                     F.array().cast(out_type).alias("out"))

    def step(acc, x):
        prev_published = F.coalesce(acc["last_pub"] & (F.date_add(acc["last"], lag_days) == x["d"]),
                                    F.lit(False))
        flagged = F.when(prev_published | x["in_production"], x["f_prev"]).otherwise(x["f_none"])
        item = F.struct(x["d"].alias("d"), flagged.alias("flagged"), (flagged == 0).alias("published"))
        return F.struct(x["d"].alias("last"), (flagged == 0).alias("last_pub"),
                        F.concat(acc["out"], F.array(item)).alias("out"))

    decided = chains.select(F.inline(F.aggregate("__days", start, step, lambda acc: acc["out"])))
    decided = materialize(decided.select(F.col("d").alias(date), "flagged", "published"),
                          "audit_decisions")

    clean = decided.where("published").select(date)
    publish = spark.table(staging).join(clean, date, "left_semi")
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        publish.select(*columns).write.insertInto(production, overwrite=True)
    # partition names to drop: one value per published date, bounded by the calendar
    published_days = [r[0] for r in clean.collect()]
    for i in range(0, len(published_days), 100):
        specs = ", ".join(f"PARTITION ({date} = DATE'{d.isoformat()}')" for d in published_days[i:i + 100])
        spark.sql(f"ALTER TABLE {staging} DROP IF EXISTS {specs}")
    counts = (spark.table(production).join(decided.select(date), date, "left_semi")
              .groupBy(date).agg(F.count(F.lit(1)).alias("production_rows")))
    return decided.join(counts, date, "left").select(
        F.col(date).alias("run_date"), F.col("flagged").alias("flagged_tickers"), "published",
        F.coalesce("production_rows", F.lit(0)).cast("bigint").alias("production_rows"))
