"""Daily stock price audits and write-audit-publish over ``stock_prices``.

Each trading day's batch is audited against production one week earlier:
duplicated tickers, closes that moved more than 10%, and tickers that
disappeared block the day from being published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.audit import audit_change, backfill_audit_publish, row_count_audit
from strata.session import materialize, new_run_folder, new_table_name
from strata.sources.tables import read_table, write_table

AUDIT_LAG_DAYS = 7


def stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices")


def stock_row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's row count against the count a week earlier, flagged beyond 10%."""
    return row_count_audit(stock_prices(spark, data_dir), "date", AUDIT_LAG_DAYS, 0.1)


def weekly_audit(staged: DataFrame, production: DataFrame) -> DataFrame:
    """Failing (date, ticker) pairs of staged days against production a week before each day."""
    baseline = production.select("ticker", "close",
                                 F.date_add("date", AUDIT_LAG_DAYS).alias("date"))
    return audit_change(staged.select("ticker", "close", "date"), baseline, ["date", "ticker"], "close")


def create_price_tables(spark: SparkSession, folder: str, database: str | None = None) -> tuple[str, str]:
    """Create staging and production price tables (partitioned by date) if absent.

    Name a ``database`` to keep the tables between runs.
    """
    database = database or new_table_name("stock_wap")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/warehouse'")
    names = []
    for table in ["staging", "production"]:
        name = f"{database}.{table}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (ticker STRING, high FLOAT, low FLOAT, "
                  f"open FLOAT, close FLOAT, volume BIGINT, date DATE) USING parquet "
                  f"PARTITIONED BY (date)")
        names.append(name)
    return names[0], names[1]


def stock_write_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, audit and publish every trading day in date order; one result row per day.

    Production starts empty.  Each day is audited against production a week
    earlier and published only when clean; see ``backfill_audit_publish`` for
    how all days are processed in a fixed number of Spark jobs.
    """
    folder = new_run_folder(spark, "stock_write_audit_publish")
    staging, production = create_price_tables(spark, folder)
    outcome = backfill_audit_publish(spark, stock_prices(spark, data_dir), staging, production,
                                     "date", "ticker", "close", AUDIT_LAG_DAYS, 0.1)
    write_table(outcome, f"{folder}/results")
    return spark.read.parquet(f"{folder}/results")


def _replace_day(rows: DataFrame, table: str, day: dt.date) -> None:
    """Replace one date of a price table, also when the date now has no rows."""
    spark = rows.sparkSession
    columns = [c for c in spark.table(table).columns if c != "date"]
    spark.sql(f"INSERT OVERWRITE {table} PARTITION (date = DATE'{day.isoformat()}') SELECT {', '.join(columns)} FROM {{rows}}",
              rows=rows)


def publish_price_day(prices: DataFrame, day: dt.date, staging: str, production: str) -> DataFrame:
    """Stage one day's prices, audit them against production a week earlier, publish them if clean.

    Returns the failing tickers with their flags.  If there are any, production stays as it was
    and the day stays staged for inspection.  Running a day again changes nothing.
    """
    spark = prices.sparkSession
    _replace_day(prices.where(F.col("date") == F.lit(day)), staging, day)
    staged = spark.table(staging).where(F.col("date") == F.lit(day))
    baseline = spark.table(production).where(F.col("date") == F.lit(day - dt.timedelta(days=AUDIT_LAG_DAYS)))
    failing = materialize(audit_change(staged, baseline, ["ticker"], "close"), "failing_tickers")
    if failing.isEmpty():
        _replace_day(staged, production, day)
        spark.sql(f"ALTER TABLE {staging} DROP IF EXISTS PARTITION (date = DATE'{day.isoformat()}')")
    return failing


# Reference SQL (DuckDB dialect) over the input tables registered under their names.

STOCK_ROW_COUNT_AUDIT_SQL = """
WITH c AS (SELECT date, count(*) AS row_count FROM stock_prices GROUP BY date)
SELECT c.date, c.row_count, coalesce(p.row_count, 0) AS prior_count,
  coalesce(p.row_count, 0) > 0 AND (c.row_count / p.row_count > 1.1 OR c.row_count / p.row_count < 0.9)
    AS is_flagged
FROM c LEFT JOIN c p ON p.date = c.date - INTERVAL 7 DAY
"""
