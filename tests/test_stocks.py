"""Write-audit-publish against a day-by-day simulation, and the daily path against the backfill."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from strata.operators.audit import backfill_audit_publish, write_audit_publish
from strata.plans import stocks


def simulate(rows):
    """Day by day in date order, in plain Python: stage, audit against production, publish."""
    by_date = {}
    for r in rows:
        by_date.setdefault(r.date, []).append(r)
    production, out = {}, {}
    for day in sorted(by_date):
        batch = by_date[day]
        base = {r.ticker: r.close for r in production.get(day - dt.timedelta(days=7), [])}
        counts = {}
        for r in batch:
            counts[r.ticker] = counts.get(r.ticker, 0) + 1
        failed = set(t for t, n in counts.items() if n > 1)
        for r in batch:
            b = base.get(r.ticker)
            if r.close is not None and b is not None:
                c, b = float(r.close), float(b)
                if (b == 0 and c != 0) or (b != 0 and (c / b > 1.1 or c / b < 0.9)):
                    failed.add(r.ticker)
        failed |= set(base) - set(counts)
        if not failed:
            production[day] = batch
        out[day] = (len(failed), not failed, len(production.get(day, [])))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_day_by_day_simulation(spark, test_data_dir, scale):
    data_dir = os.path.join(test_data_dir, scale)
    got = {r.run_date: (r.flagged_tickers, r.published, r.production_rows)
           for r in stocks.stock_write_audit_publish(spark, data_dir).collect()}
    rows = spark.read.parquet(f"{data_dir}/stock_prices.parquet").collect()
    assert got == simulate(rows)


def test_daily_path_equals_backfill_and_rerun_changes_nothing(spark, test_data_dir, scratch):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    prices = stocks.stock_prices(spark, data_dir).where(F.col("date") < F.lit(dt.date(2024, 1, 26)))
    staging, production = stocks.create_price_tables(spark, f"{scratch}/daily")
    daily = {}
    days = sorted(r[0] for r in prices.select("date").distinct().collect())
    for day in days + days[-3:]:  # the last days run twice
        batch = prices.where(F.col("date") == F.lit(day))
        for r in write_audit_publish(spark, batch, staging, production, "date",
                                     stocks.weekly_audit).collect():
            daily[r.run_date] = (r.flagged_tickers, r.published, r.production_rows)
    s2, p2 = stocks.create_price_tables(spark, f"{scratch}/bulk")
    bulk = {r.run_date: (r.flagged_tickers, r.published, r.production_rows)
            for r in backfill_audit_publish(spark, prices, s2, p2, "date", "ticker", "close").collect()}
    assert daily == bulk
    published = [d for d, v in bulk.items() if v[1]]
    staged_left = {r[0] for r in spark.table(staging).select("date").distinct().collect()}
    assert not staged_left & set(published)
    dup = spark.table(production).groupBy("date", "ticker").count().where("count > 1").count()
    assert dup == 0


def test_bulk_path_audits_against_days_already_in_production(spark, scratch):
    staging, production = stocks.create_price_tables(spark, f"{scratch}/two_loads")
    columns = spark.table(staging).columns
    outcome = []
    for day, close in ((dt.date(2024, 1, 5), 10.0), (dt.date(2024, 1, 12), 99.0)):  # invented prices
        row = {"date": day, "ticker": "AAA", "high": close, "low": close, "open": close, "close": close, "volume": 1}
        batch = spark.createDataFrame([tuple(row[c] for c in columns)], spark.table(staging).schema)
        outcome += backfill_audit_publish(spark, batch, staging, production, "date", "ticker", "close").collect()
    assert [(r.flagged_tickers, r.published) for r in outcome] == [(0, True), (1, False)]


def test_one_day_is_published_only_when_clean_and_can_run_again(spark, scratch):
    staging, production = stocks.create_price_tables(spark, f"{scratch}/one_day")

    def prices(day, *closes):  # invented prices
        rows = [(day, f"T{n}", 1.0, 1.0, 1.0, close, 1) for n, close in enumerate(closes)]
        return spark.createDataFrame(rows, "date date, ticker string, high float, low float, open float, close float, volume long")

    first, second = dt.date(2024, 1, 5), dt.date(2024, 1, 12)
    assert stocks.publish_price_day(prices(first, 10.0, 20.0), first, staging, production).count() == 0
    failing = stocks.publish_price_day(prices(second, 99.0), second, staging, production)
    assert {r.ticker: (r.has_big_change, r.is_missing) for r in failing.collect()} == {"T0": (True, False), "T1": (False, True)}
    assert {r.date for r in spark.table(production).collect()} == {first}
    for _ in range(2):
        assert stocks.publish_price_day(prices(second, 10.5, 20.0), second, staging, production).isEmpty()
        assert sorted((r.date, r.close) for r in spark.table(production).collect()) == [
            (first, 10.0), (first, 20.0), (second, 10.5), (second, 20.0)]
        assert spark.table(staging).isEmpty()
