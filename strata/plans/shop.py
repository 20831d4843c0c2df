"""Online-shop warehouse: staging, customer snapshot, dimension, order fact, marts and tests.

Inputs are landing extracts (``raw_customers``, ``raw_orders``, ``raw_payments``)
that hold one row per loaded version, plus the ``country_codes`` seed.  Staging
keeps the current version of each id; the customer snapshot keeps every version
with validity dates; the fact and aggregates are built from staged rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.marts import (FACT_COLUMNS, daily_counts_on_spine, daily_totals, date_spine,
                                    metrics_by_period, order_fact, order_metrics, order_summaries,
                                    upsert_by_key)
from strata.operators.quality import (ContractViolation, check_accepted_values, check_between,
                                      check_group_total, check_freshness, check_not_null,
                                      check_parity, check_relationship, check_unique,
                                      contract_report, outside_range, profile_columns, rule_report)
from strata.operators.relational import latest_per_key, union_all
from strata.operators.scd import snapshot_merge
from strata.session import materialize, new_run_folder, new_table_name
from strata.sources.tables import read_table, write_table
from strata.sources.versions import BucketedTable, StepTable

# Accepted values of the staged tables' coded columns.
ORDER_STATUSES = ["placed", "shipped", "completed", "return_pending", "returned"]
PAYMENT_METHODS = ["credit_card", "coupon", "bank_transfer", "gift_card"]

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("payment_methods", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])
DIM_COLUMNS = ["id", "first_name", "last_name", "country_name", "last_updated_dt", "valid_from",
               "valid_to"]


# --- staging -----------------------------------------------------------------------------

def staged_orders(raw_orders: DataFrame) -> DataFrame:
    """Current state of each order: its row with the latest ``last_updated_dt``."""
    return latest_per_key(raw_orders, ["id"], "last_updated_dt")


def staged_payments(raw_payments: DataFrame) -> DataFrame:
    """Current state of each payment; a corrected amount replaces the earlier one."""
    return latest_per_key(raw_payments, ["id"], "last_updated_dt")


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders: the current row of every order id."""
    return staged_orders(read_table(spark, data_dir, "raw_orders"))


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments: the current row of every payment id."""
    return staged_payments(read_table(spark, data_dir, "raw_payments"))


# --- customers ---------------------------------------------------------------------------

def _quarters(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    out, start = [], dt.date(first.year, 3 * ((first.month - 1) // 3) + 1, 1)
    while start <= last:
        month = start.month + 3
        end = dt.date(start.year + (month - 1) // 12, (month - 1) % 12 + 1, 1)
        out.append((start, end))
        start = end
    return out


def snapshot_customers_by_load(spark: SparkSession, raw_customers: DataFrame, folder: str) -> DataFrame:
    """Merge the customer extracts into the snapshot one quarterly load at a time.

    Each merge reads the open versions and one load, and stores the versions that it closed apart from
    those still open, so no closed version is read or written again.
    """
    bounds = raw_customers.agg(F.min("last_updated_dt"), F.max("last_updated_dt")).first()
    empty = snapshot_merge(None, raw_customers.limit(0), "id", "last_updated_dt")
    if bounds[0] is None:
        return empty
    table = StepTable(spark, f"{folder}/customer_snapshot", empty.schema, "load_number", T.IntegerType())
    loads = _quarters(bounds[0], bounds[1])
    for number, (start, end) in enumerate(loads):
        load = raw_customers.where((F.col("last_updated_dt") >= F.lit(start))
                                   & (F.col("last_updated_dt") < F.lit(end)))
        add_customer_load(table, load, number)
    return table.read(len(loads) - 1)


def add_customer_load(table: StepTable, load: DataFrame, number: int) -> None:
    """Merge load ``number`` (0 for the first) into the snapshot; a load merged again replaces only its own share."""
    versions = snapshot_merge(table.open_rows(number - 1 if number else None), load, "id", "last_updated_dt")
    table.write(versions, F.col("valid_to").isNull(), number)


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 snapshot of customers: a new version per strictly newer update date."""
    raw = read_table(spark, data_dir, "raw_customers")
    return snapshot_customers_by_load(spark, raw, new_run_folder(spark, "customer_snapshot"))


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """All customer versions at once (the snapshot after taking every load)."""
    return snapshot_merge(None, raw_customers, "id", "last_updated_dt")


def customer_dimension(versions: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer versions with the country name of their exact country code (NULL when unknown)."""
    names = countries.select(F.col("code"), F.col("name").alias("country_name"))
    joined = versions.join(names, versions["country_code"] == names["code"], "left")
    return joined.select(*[c for c in DIM_COLUMNS if c in joined.columns])


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer version with its country name; written as the dimension table."""
    dim = customer_dimension(customer_versions(read_table(spark, data_dir, "raw_customers")),
                             read_table(spark, data_dir, "country_codes"))
    path = new_run_folder(spark, "dim_customers") + "/dim_customers"
    write_table(dim, path)
    return spark.read.parquet(path)


def dim_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the current version of each customer with its country name, unique by id."""
    current = latest_per_key(read_table(spark, data_dir, "raw_customers"), ["id"], "last_updated_dt")
    versions = current.withColumn("valid_from", F.col("last_updated_dt"))
    return customer_dimension(versions, read_table(spark, data_dir, "country_codes"))


# --- orders ------------------------------------------------------------------------------

def build_fact(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    return order_fact(staged_orders(raw_orders), staged_payments(raw_payments))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current order with payment methods and total paid; written as the fact."""
    fact = build_fact(read_table(spark, data_dir, "raw_orders"),
                      read_table(spark, data_dir, "raw_payments"))
    path = new_run_folder(spark, "fact_orders") + "/fact_orders"
    write_table(fact, path)
    return spark.read.parquet(path)


def changed_order_ids(raw_orders: DataFrame, raw_payments: DataFrame, run_date: dt.date) -> DataFrame:
    """Orders touched on ``run_date``: orders with a row that day, orders of payments with a
    row that day, and the previous order of such a payment if it moved."""
    day = F.lit(run_date)
    orders_today = raw_orders.where(F.col("last_updated_dt") == day).select("id")
    pay_today = raw_payments.where(F.col("last_updated_dt") == day)
    pay_orders = pay_today.select(F.col("order_id").alias("id"))
    # only the earlier rows of payments touched today are staged, not the whole history
    earlier = (raw_payments.where(F.col("last_updated_dt") < day)
               .join(pay_today.select("id").distinct(), "id", "left_semi"))
    moved_from = staged_payments(earlier).select(F.col("order_id").alias("id"))
    return orders_today.unionByName(pay_orders).unionByName(moved_from).where(
        F.col("id").isNotNull()).distinct()


def recomputed_orders(raw_orders: DataFrame, raw_payments: DataFrame, run_date: dt.date) -> DataFrame:
    """The fact rows of orders that changed on ``run_date``, from all rows up to that date.

    Only rows of changed orders, and of payments that ever pointed at one, are
    staged and shuffled; the unchanged bulk of both tables is only scanned and
    filtered by semi-joins against the (small) set of changed keys.
    """
    upto_orders = raw_orders.where(F.col("last_updated_dt") <= F.lit(run_date))
    upto_payments = raw_payments.where(F.col("last_updated_dt") <= F.lit(run_date))
    changed = changed_order_ids(upto_orders, upto_payments, run_date)
    changed_orders = changed.select(F.col("id").alias("order_id"))
    orders = staged_orders(upto_orders.join(changed, "id", "left_semi"))
    touching = upto_payments.join(changed_orders, "order_id", "left_semi").select("id").distinct()
    payments = (staged_payments(upto_payments.join(touching, "id", "left_semi"))
                .join(changed_orders, "order_id", "left_semi"))
    return order_fact(orders, payments).select(*FACT_COLUMNS)


def incremental_fact_update(target: DataFrame, raw_orders: DataFrame, raw_payments: DataFrame,
                            run_date: dt.date) -> DataFrame:
    """The order fact after ``run_date``: ``target`` with that day's changed orders upserted by id."""
    return upsert_by_key(target, recomputed_orders(raw_orders, raw_payments, run_date), "id")


def fact_orders_incremental(spark: SparkSession, data_dir: str,
                            run_date: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Update the order fact for ``run_date`` from the fact as of the day before.

    The fact lies in buckets of the order id; only those with changed orders are written anew.
    """
    raw_orders = read_table(spark, data_dir, "raw_orders")
    raw_payments = read_table(spark, data_dir, "raw_payments")
    before = F.col("last_updated_dt") <= F.lit(run_date - dt.timedelta(days=1))
    earlier = build_fact(raw_orders.where(before), raw_payments.where(before)).select(*FACT_COLUMNS)
    fact = BucketedTable(spark, new_run_folder(spark, "fact_orders_incremental") + "/fact_orders", earlier.schema, "id")
    fact.create(earlier)
    fact.upsert(recomputed_orders(raw_orders, raw_payments, run_date))
    return fact.read()


def agg_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order amounts per order date and status; written as the aggregate table."""
    fact = build_fact(read_table(spark, data_dir, "raw_orders"),
                      read_table(spark, data_dir, "raw_payments"))
    path = new_run_folder(spark, "agg_orders_daily") + "/agg_orders"
    write_table(daily_totals(fact), path)
    return spark.read.parquet(path)


def order_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order total, order count and distinct customers with orders, by day and status."""
    fact = build_fact(read_table(spark, data_dir, "raw_orders"),
                      read_table(spark, data_dir, "raw_payments"))
    return order_metrics(fact)


def order_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the exact metrics, with a sketch-based distinct customer count."""
    fact = build_fact(read_table(spark, data_dir, "raw_orders"),
                      read_table(spark, data_dir, "raw_payments"))
    return order_metrics(fact, approximate=True)


def store_order_summaries(fact: DataFrame, target: str) -> None:
    """Store one summary per order date and status; dates computed again replace only their own summaries."""
    write_table(order_summaries(fact), target, partition_by=["order_date"])


def order_metrics_by_period(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Order total, order count and customers with orders by month, quarter and year, and by status.

    All periods are answered from the daily summaries in ``target``; the order fact is read only to store these.
    """
    path = target or new_run_folder(spark, "order_metrics_by_period") + "/order_summaries"
    fact = build_fact(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_payments"))
    store_order_summaries(fact, path)
    return metrics_by_period(spark.read.parquet(path))


ORDER_TOTALS_BY_PERIOD_SQL = """
WITH o AS (SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_dt DESC) = 1),
p AS (SELECT * FROM raw_payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_dt DESC) = 1),
f AS (SELECT o.*, (SELECT sum(amount) FROM p WHERE order_id = o.id) AS amount FROM o)
SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, status, sum(amount)::DECIMAL(18,2) AS order_total,
  count(*) AS order_count, count(DISTINCT user_id) AS customers_with_orders
FROM f, unnest(['month', 'quarter', 'year']) g(grain) GROUP BY ALL
"""


def sales_by_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by the country each customer had when they ordered.

    Orders that predate their customer's first version, or have no known customer, count
    under a NULL country, like customers with an unknown country code.
    """
    fact = build_fact(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_payments"))
    versions = customer_dimension(customer_versions(read_table(spark, data_dir, "raw_customers")),
                                  read_table(spark, data_dir, "country_codes"))
    versions = versions.select(F.col("id").alias("user_id"), "country_name", "valid_from", "valid_to")
    at_order = ((fact["user_id"] == versions["user_id"]) & (versions["valid_from"] <= fact["order_date"])
                & (versions["valid_to"].isNull() | (fact["order_date"] < versions["valid_to"])))
    sales = fact.join(versions, at_order, "left")
    return sales.groupBy(F.trunc("order_date", "month").alias("order_month"), "country_name").agg(
        F.count("*").alias("order_count"), F.count_distinct(fact["user_id"]).alias("customers"),
        F.sum("amount").cast("decimal(18,2)").alias("order_total"))


SHOP_EXTRACTS = ["raw_customers", "raw_orders", "raw_payments"]


def shop_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every column of the landing tables holds: rows, NULLs, distinct values and their range."""
    return union_all(*[profile_columns(read_table(spark, data_dir, name), name) for name in SHOP_EXTRACTS])


_PROFILE_SQL = """SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
  count(*) - count({column}) AS num_nulls, count(DISTINCT {column}) AS num_distinct,
  min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value FROM {table}"""
_PROFILED = {"raw_customers": ["id", "first_name", "last_name", "country_code", "last_updated_dt"],
             "raw_orders": ["id", "user_id", "order_date", "status", "last_updated_dt"],
             "raw_payments": ["id", "order_id", "payment_method", "amount", "last_updated_dt"]}
SHOP_SOURCE_PROFILE_SQL = " UNION ALL ".join(
    _PROFILE_SQL.format(table=table, column=column) for table, columns in _PROFILED.items() for column in columns)


def status_spells(raw_orders: DataFrame) -> DataFrame:
    """(status, entered, left) of every stay of an order in one status; ``left`` is NULL for the current one."""
    by_order = Window.partitionBy("id").orderBy("last_updated_dt")
    rows = raw_orders.select("id", "status", "last_updated_dt").distinct()
    changes = rows.withColumn("before", F.lag("status").over(by_order)).where(~F.col("status").eqNullSafe(F.col("before")))
    return changes.select("status", F.col("last_updated_dt").alias("entered"),
                          F.lead("last_updated_dt").over(by_order).alias("left"))


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in each status at the end of every day, how many came that day, and for how long they have been there.

    Each stay in a status adds to the counts on the day it begins and takes the same away on the day it ends; running
    sums over the days give the backlog, so no order is repeated for each day.
    """
    raw = read_table(spark, data_dir, "raw_orders")
    day_number = lambda day: F.unix_date(day).cast("long")
    changes = status_spells(raw).select("status", F.inline(F.array(
        F.struct(F.col("entered").alias("day"), F.lit(1).alias("orders"), F.lit(1).alias("came"), day_number("entered").alias("days")),
        F.struct(F.col("left").alias("day"), F.lit(-1).alias("orders"), F.lit(0).alias("came"), (-day_number("entered")).alias("days"))))
    ).where("day is not null").groupBy("status", "day").agg(*[F.sum(c).alias(c) for c in ("orders", "came", "days")])
    last = raw.select(F.max("last_updated_dt")).scalar()
    days = changes.groupBy("status").agg(F.min("day").alias("first")).select(
        "status", F.explode(F.sequence("first", last)).alias("day"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backlog = days.join(changes, ["status", "day"], "left").select(
        "day", "status", F.sum("orders").over(so_far).alias("num_orders"),
        F.coalesce("came", F.lit(0)).cast("long").alias("entered_orders"), F.sum("days").over(so_far).alias("entry_days"))
    return backlog.where("num_orders > 0").select(
        "day", "status", "num_orders", "entered_orders",
        (day_number("day") - F.col("entry_days") / F.col("num_orders")).alias("avg_days_in_status"))


ORDER_BACKLOG_DAILY_SQL = """
WITH r AS (SELECT DISTINCT id, status, last_updated_dt AS day FROM raw_orders),
c AS (SELECT * FROM (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY day) AS before FROM r) WHERE status IS DISTINCT FROM before),
s AS (SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS until FROM c),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r)
SELECT d.day, status, count(*) AS num_orders, count(*) FILTER (s.day = d.day) AS entered_orders, avg(d.day - s.day) AS avg_days
FROM d JOIN s ON s.day <= d.day AND (until IS NULL OR d.day < until) GROUP BY ALL
"""


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar day from the first to the last order date, 0 on days without orders.

    A date spine (one row per day) makes gaps explicit for charts and period
    comparisons; its bounds come from the fact itself.
    """
    fact = build_fact(read_table(spark, data_dir, "raw_orders"),
                      read_table(spark, data_dir, "raw_payments"))
    first, last = fact.agg(F.min("order_date"), F.max("order_date")).first()
    if first is None:
        return spark.createDataFrame([], "date_day date, num_orders bigint")
    spine = date_spine(spark, first, last + dt.timedelta(days=1))
    return daily_counts_on_spine(fact, "order_date", spine)


# --- tests -------------------------------------------------------------------------------

def raw_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (id, last_updated_dt) keys in the three landing tables."""
    parts = []
    for name in ["raw_customers", "raw_orders", "raw_payments"]:
        dups = check_unique(read_table(spark, data_dir, name), ["id", "last_updated_dt"])
        parts.append(dups.select(F.lit(name).alias("table_name"), "id", "last_updated_dt", "num_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def customer_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the required columns of the current customer dimension rows.

    The current dimension rows are the latest version of each id, so they are
    taken with a keep-latest aggregate rather than by dating every version.
    """
    current = latest_per_key(read_table(spark, data_dir, "raw_customers"), ["id"], "last_updated_dt")
    dim = customer_dimension(current.withColumn("valid_from", F.col("last_updated_dt")),
                             read_table(spark, data_dir, "country_codes"))
    return check_not_null(dim, "id", ["id", "first_name", "last_name", "country_name",
                                      "last_updated_dt"])


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses and payment methods outside their accepted lists."""
    orders = check_accepted_values(stage_orders(spark, data_dir), "status", ORDER_STATUSES)
    payments = check_accepted_values(stage_payments(spark, data_dir), "payment_method",
                                     PAYMENT_METHODS)
    return (orders.select(F.lit("stg_orders").alias("table_name"),
                          F.lit("status").alias("column_name"), "value", "num_rows")
            .unionByName(payments.select(F.lit("stg_payments").alias("table_name"),
                                         F.lit("payment_method").alias("column_name"),
                                         "value", "num_rows")))


def relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer does not exist and payments whose order does not exist."""
    orders = check_relationship(stage_orders(spark, data_dir), "user_id",
                                read_table(spark, data_dir, "raw_customers"), "id")
    payments = check_relationship(stage_payments(spark, data_dir), "order_id",
                                  read_table(spark, data_dir, "raw_orders"), "id")
    return (orders.select(F.lit("orders_user_id").alias("check_name"), "value", "num_rows")
            .unionByName(payments.select(F.lit("payments_order_id").alias("check_name"),
                                         "value", "num_rows")))


def amount_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total paid lies outside 0 to 100,000."""
    fact = build_fact(read_table(spark, data_dir, "raw_orders"),
                      read_table(spark, data_dir, "raw_payments"))
    return check_between(fact, "amount", 0, 100000).select("id", "amount")


def id_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic even-value test on staged order ids: reports odd ids."""
    return check_parity(stage_orders(spark, data_dir), "id", even=True).select("id")


def payment_total_positive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose staged payments sum to a negative amount."""
    out = check_group_total(stage_payments(spark, data_dir), "order_id", "amount")
    return out.select("order_id", F.col("total_amount").cast("decimal(18,2)"))


def source_freshness_check(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime = dt.datetime(2024, 12, 31)) -> DataFrame:
    """Age of the newest payment extract: warn after one day, error after seven."""
    return check_freshness(read_table(spark, data_dir, "raw_payments"), "raw_payments",
                           "last_updated_dt", as_of, dt.timedelta(days=1), dt.timedelta(days=7))


def enforce_fact_contract(fact: DataFrame, path: str, report_path: str) -> DataFrame:
    """Check the order fact's contract and write the fact to ``path`` only when every rule passes.

    The per-rule report is written to ``report_path`` first.  When any rule fails,
    :class:`ContractViolation` names the failed rules and nothing is written to ``path``.
    """
    spark = fact.sparkSession
    report = contract_report(fact, FACT_SCHEMA,
                             not_null=["id", "user_id", "order_date", "status", "payment_methods",
                                       "amount"],
                             primary_key="id", positive=["id", "user_id"])
    write_table(report, report_path)
    report = spark.read.parquet(report_path)
    # the write gate reads the report only: one row per rule
    failed = [r["rule"] for r in report.where(F.col("failures") > 0).select("rule").collect()]
    if failed:
        raise ContractViolation(sorted(failed))
    write_table(fact, path)
    return report


def fact_orders_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule violations of the order fact's contract; the fact is written only if all pass."""
    fact = materialize(build_fact(read_table(spark, data_dir, "raw_orders"),
                                  read_table(spark, data_dir, "raw_payments")), "order_fact")
    folder = new_run_folder(spark, "fact_orders_contract")
    try:
        enforce_fact_contract(fact, f"{folder}/fact_orders", f"{folder}/contract_report")
    except ContractViolation:
        pass  # the report records the failures; the fact stays unwritten
    return spark.read.parquet(f"{folder}/contract_report")


def fact_test_suite(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """All declared tests of the order fact as (test_name, failures, passed)."""
    row_tests = rule_report(fact, {
        "not_null_id": F.col("id").isNull(),
        "not_null_user_id": F.col("user_id").isNull(),
        "not_null_order_date": F.col("order_date").isNull(),
        "not_null_status": F.col("status").isNull(),
        "not_null_payment_methods": F.col("payment_methods").isNull(),
        "not_null_amount": F.col("amount").isNull(),
        "amount_between": outside_range("amount", 0, 100000),
    }, name="test_name")
    unique = (check_unique(fact.where(F.col("id").isNotNull()), ["id"])
              .agg(F.count(F.lit(1)).alias("failures"))
              .select(F.lit("unique_id").alias("test_name"), "failures"))
    orphans = (check_relationship(fact, "user_id", dim, "id")
               .agg(F.coalesce(F.sum("num_rows"), F.lit(0)).cast("bigint").alias("failures"))
               .select(F.lit("relationships_user_id").alias("test_name"), "failures"))
    return (row_tests.unionByName(unique).unionByName(orphans)
            .withColumn("passed", F.col("failures") == 0))


def fact_orders_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact's declared tests as one report of test name, failures and pass flag.

    The relationship test needs only the dimension's ids, which are the ids of
    the customer extracts, so the versions themselves are not built.
    """
    fact = materialize(build_fact(read_table(spark, data_dir, "raw_orders"),
                                  read_table(spark, data_dir, "raw_payments")), "order_fact")
    customer_ids = read_table(spark, data_dir, "raw_customers").select("id")
    return fact_test_suite(fact, customer_ids)


def staging_test_suite(stg_orders: DataFrame, stg_payments: DataFrame, dim: DataFrame) -> DataFrame:
    """Declared column tests of the staged tables as (model, test_name, failures, passed)."""
    def count_of(df: DataFrame, model: str, test: str, column: str = "num_rows") -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias("failures")).select(
            F.lit(model).alias("model"), F.lit(test).alias("test_name"), "failures")

    parts = [
        count_of(check_unique(stg_orders.where(F.col("id").isNotNull()), ["id"])
                 .withColumn("num_rows", F.lit(1)), "stg_orders", "unique_id"),
        count_of(check_accepted_values(stg_orders, "status", ORDER_STATUSES), "stg_orders",
                 "accepted_values_status"),
        count_of(check_relationship(stg_orders, "user_id", dim, "id"), "stg_orders",
                 "relationships_user_id"),
        count_of(check_unique(stg_payments.where(F.col("id").isNotNull()), ["id"])
                 .withColumn("num_rows", F.lit(1)), "stg_payments", "unique_id"),
        count_of(check_accepted_values(stg_payments, "payment_method", PAYMENT_METHODS),
                 "stg_payments", "accepted_values_payment_method"),
        count_of(check_relationship(stg_payments, "order_id", stg_orders, "id"), "stg_payments",
                 "relationships_order_id"),
        count_of(check_group_total(stg_payments, "order_id", "amount")
                 .withColumn("num_rows", F.lit(1)), "stg_payments", "total_payment_amount_is_positive"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0)


def dimension_test_suite(dim: DataFrame) -> DataFrame:
    """Declared tests of the customer dimension: required columns and a unique id among
    current versions, as (model, test_name, failures, passed)."""
    current = dim.where(F.col("valid_to").isNull())
    row_tests = rule_report(current, {
        f"not_null_{c}": F.col(c).isNull()
        for c in ["id", "first_name", "last_name", "country_name", "last_updated_dt"]
    }, name="test_name")
    unique = (check_unique(current.where(F.col("id").isNotNull()), ["id"])
              .agg(F.count(F.lit(1)).alias("failures"))
              .select(F.lit("unique_current_id").alias("test_name"), "failures"))
    return (row_tests.unionByName(unique).select(F.lit("dim_customers").alias("model"), "*")
            .withColumn("passed", F.col("failures") == 0))


def shop_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse end to end and run its tests; returns the daily aggregate.

    Seed, staged tables, snapshot, dimension, fact and aggregate are written under
    one run folder.  Test results are written as a table; failures are recorded,
    not fatal.
    """
    folder = new_run_folder(spark, "shop_warehouse")
    write_table(read_table(spark, data_dir, "country_codes"), f"{folder}/country_codes")
    write_table(stage_orders(spark, data_dir), f"{folder}/stg_orders")
    write_table(stage_payments(spark, data_dir), f"{folder}/stg_payments")
    snapshot = snapshot_customers_by_load(spark, read_table(spark, data_dir, "raw_customers"), folder)
    dim = customer_dimension(snapshot, spark.read.parquet(f"{folder}/country_codes"))
    write_table(dim, f"{folder}/dim_customers")
    dim = spark.read.parquet(f"{folder}/dim_customers")
    stg_orders = spark.read.parquet(f"{folder}/stg_orders")
    stg_payments = spark.read.parquet(f"{folder}/stg_payments")
    write_table(order_fact(stg_orders, stg_payments), f"{folder}/fact_orders")
    fact = spark.read.parquet(f"{folder}/fact_orders")
    write_table(daily_totals(fact), f"{folder}/agg_orders_daily")
    tests = (fact_test_suite(fact, dim).select(F.lit("fact_orders").alias("model"), "*")
             .unionByName(staging_test_suite(stg_orders, stg_payments, dim))
             .unionByName(dimension_test_suite(dim)))
    write_table(tests, f"{folder}/test_results")
    return spark.read.parquet(f"{folder}/agg_orders_daily")


# --- layout ------------------------------------------------------------------------------

def orders_payments_bucket_join(spark: SparkSession, data_dir: str,
                                start: dt.date = dt.date(2024, 1, 1),
                                end: dt.date = dt.date(2024, 2, 1), buckets: int = 16) -> DataFrame:
    """Store orders and payments bucketed on the order id and join them without an exchange.

    Orders are written in ``buckets`` hash buckets on ``id`` and partitioned by
    ``order_date``; payments in the same number of buckets on ``order_id``.  The
    join reads matching buckets side by side (a sort-merge join with no shuffle),
    and the date range prunes order partitions.
    """
    from strata.sources.layout import bucketed_write

    folder = new_run_folder(spark, "orders_payments_bucket_join")
    orders_table = bucketed_write(read_table(spark, data_dir, "raw_orders"),
                                  new_table_name("orders_bucketed"), f"{folder}/orders",
                                  "id", buckets, partition_by=["order_date"])
    payments_table = bucketed_write(read_table(spark, data_dir, "raw_payments"),
                                    new_table_name("payments_bucketed"), f"{folder}/payments",
                                    "order_id", buckets)
    orders = spark.table(orders_table).where(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    payments = spark.table(payments_table)
    o, p = orders.alias("o"), payments.alias("p")
    joined = o.hint("merge").join(p, F.col("o.id") == F.col("p.order_id"))
    return joined.select(
        F.col("o.id").alias("order_id"), F.col("o.order_date"), F.col("o.status"),
        F.col("o.last_updated_dt").alias("order_updated"), F.col("p.id").alias("payment_id"),
        F.col("p.payment_method"), F.col("p.amount"))


# Reference SQL (DuckDB dialect) over the input tables registered under their names.

_STAGED_SQL = """
stg_orders AS (SELECT * FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_dt DESC) = 1),
stg_payments AS (SELECT * FROM raw_payments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_dt DESC) = 1)"""

_FACT_SQL = _STAGED_SQL + """,
paid AS (
  SELECT order_id, string_agg(payment_method, ', ' ORDER BY id) AS payment_methods,
         CAST(sum(amount) AS DECIMAL(18,2)) AS amount
  FROM stg_payments GROUP BY order_id),
fact AS (
  SELECT o.id, o.user_id, o.order_date, o.status, p.payment_methods, p.amount
  FROM stg_orders o LEFT JOIN paid p ON p.order_id = o.id)"""

_VERSIONS_SQL = """
versions AS (
  SELECT id, first_name, last_name, country_code, last_updated_dt, last_updated_dt AS valid_from,
         lead(last_updated_dt) OVER (PARTITION BY id ORDER BY last_updated_dt) AS valid_to
  FROM (SELECT DISTINCT * FROM raw_customers)),
dim AS (
  SELECT v.id, v.first_name, v.last_name, c.name AS country_name, v.last_updated_dt, v.valid_from,
         v.valid_to
  FROM versions v LEFT JOIN country_codes c ON c.code = v.country_code)"""

STAGE_ORDERS_SQL = "WITH " + _STAGED_SQL + " SELECT * FROM stg_orders"
STAGE_PAYMENTS_SQL = "WITH " + _STAGED_SQL + " SELECT * FROM stg_payments"
FACT_ORDERS_SQL = "WITH " + _FACT_SQL + " SELECT * FROM fact"
CUSTOMER_SNAPSHOT_SQL = "WITH " + _VERSIONS_SQL + " SELECT * FROM versions"
DIM_CUSTOMERS_SQL = "WITH " + _VERSIONS_SQL + " SELECT * FROM dim"
DIM_CUSTOMERS_CURRENT_SQL = ("WITH " + _VERSIONS_SQL
                             + " SELECT * EXCLUDE (valid_to) FROM dim WHERE valid_to IS NULL")
AGG_ORDERS_DAILY_SQL = ("WITH " + _FACT_SQL + """
SELECT order_date, status, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount FROM fact GROUP BY ALL""")
ORDER_METRICS_SQL = ("WITH " + _FACT_SQL + """
SELECT order_date, status, CAST(sum(amount) AS DECIMAL(18,2)) AS order_total, count(*) AS order_count,
       count(DISTINCT user_id) AS customers_with_orders
FROM fact GROUP BY ALL""")
FACT_ORDERS_AS_OF_JUNE_30_SQL = FACT_ORDERS_SQL.replace(
    "FROM raw_orders", "FROM (SELECT * FROM raw_orders WHERE last_updated_dt <= DATE '2024-06-30')"
).replace(
    "FROM raw_payments", "FROM (SELECT * FROM raw_payments WHERE last_updated_dt <= DATE '2024-06-30')")

RAW_DUPLICATE_CHECK_SQL = """
SELECT 'raw_customers' AS table_name, id, last_updated_dt, count(*) AS num_rows FROM raw_customers
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders', id, last_updated_dt, count(*) FROM raw_orders GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_payments', id, last_updated_dt, count(*) FROM raw_payments GROUP BY ALL HAVING count(*) > 1
"""

CUSTOMER_NOT_NULL_CHECK_SQL = "WITH " + _VERSIONS_SQL + """,
cur AS (SELECT * FROM dim WHERE valid_to IS NULL)
SELECT id, 'id' AS column_name FROM cur WHERE id IS NULL
UNION ALL SELECT id, 'first_name' FROM cur WHERE first_name IS NULL
UNION ALL SELECT id, 'last_name' FROM cur WHERE last_name IS NULL
UNION ALL SELECT id, 'country_name' FROM cur WHERE country_name IS NULL
UNION ALL SELECT id, 'last_updated_dt' FROM cur WHERE last_updated_dt IS NULL
"""

ACCEPTED_VALUES_CHECK_SQL = "WITH " + _STAGED_SQL + """
SELECT 'stg_orders' AS table_name, 'status' AS column_name, status AS value, count(*) AS num_rows
FROM stg_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY ALL
UNION ALL
SELECT 'stg_payments', 'payment_method', payment_method, count(*) FROM stg_payments
WHERE payment_method IS NOT NULL
  AND payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
GROUP BY ALL
"""

RELATIONSHIP_CHECK_SQL = "WITH " + _STAGED_SQL + """
SELECT 'orders_user_id' AS check_name, user_id AS value, count(*) AS num_rows FROM stg_orders
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM raw_customers WHERE id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'payments_order_id', order_id, count(*) FROM stg_payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM raw_orders WHERE id IS NOT NULL)
GROUP BY ALL
"""

AMOUNT_RANGE_CHECK_SQL = ("WITH " + _FACT_SQL
                          + " SELECT id, amount FROM fact WHERE amount < 0 OR amount > 100000")

ID_PARITY_CHECK_SQL = "WITH " + _STAGED_SQL + " SELECT id FROM stg_orders WHERE ((id % 2) + 2) % 2 = 1"

PAYMENT_TOTAL_POSITIVE_CHECK_SQL = "WITH " + _STAGED_SQL + """
SELECT order_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount FROM stg_payments
GROUP BY order_id HAVING sum(amount) < 0
"""

SOURCE_FRESHNESS_CHECK_SQL = """
WITH m AS (SELECT CAST(max(last_updated_dt) AS TIMESTAMP) AS max_loaded_at FROM raw_payments)
SELECT 'raw_payments' AS source, max_loaded_at,
  CAST(floor(date_diff('second', max_loaded_at, TIMESTAMP '2024-12-31 00:00:00') / 3600) AS BIGINT)
    AS age_hours,
  CASE WHEN max_loaded_at IS NULL THEN 'error'
       WHEN date_diff('second', max_loaded_at, TIMESTAMP '2024-12-31 00:00:00') > 7 * 86400 THEN 'error'
       WHEN date_diff('second', max_loaded_at, TIMESTAMP '2024-12-31 00:00:00') > 86400 THEN 'warn'
       ELSE 'pass' END AS status
FROM m
"""

FACT_ORDERS_CONTRACT_SQL = "WITH " + _FACT_SQL + """
SELECT 'schema' AS rule, CAST(0 AS BIGINT) AS failures
UNION ALL SELECT 'id_not_null', count(*) FILTER (WHERE id IS NULL) FROM fact
UNION ALL SELECT 'id_primary_key', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM fact WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'id_positive', count(*) FILTER (WHERE id <= 0) FROM fact
UNION ALL SELECT 'user_id_not_null', count(*) FILTER (WHERE user_id IS NULL) FROM fact
UNION ALL SELECT 'user_id_positive', count(*) FILTER (WHERE user_id <= 0) FROM fact
UNION ALL SELECT 'order_date_not_null', count(*) FILTER (WHERE order_date IS NULL) FROM fact
UNION ALL SELECT 'status_not_null', count(*) FILTER (WHERE status IS NULL) FROM fact
UNION ALL SELECT 'payment_methods_not_null', count(*) FILTER (WHERE payment_methods IS NULL) FROM fact
UNION ALL SELECT 'amount_not_null', count(*) FILTER (WHERE amount IS NULL) FROM fact
"""

FACT_ORDERS_TEST_SUITE_SQL = "WITH " + _FACT_SQL + "," + _VERSIONS_SQL + """,
t AS (
  SELECT 'unique_id' AS test_name, count(*) AS failures FROM (
    SELECT id FROM fact WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'not_null_id', count(*) FILTER (WHERE id IS NULL) FROM fact
  UNION ALL SELECT 'not_null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM fact
  UNION ALL SELECT 'relationships_user_id', count(*) FROM fact
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM dim WHERE id IS NOT NULL)
  UNION ALL SELECT 'not_null_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM fact
  UNION ALL SELECT 'not_null_status', count(*) FILTER (WHERE status IS NULL) FROM fact
  UNION ALL SELECT 'not_null_payment_methods', count(*) FILTER (WHERE payment_methods IS NULL) FROM fact
  UNION ALL SELECT 'not_null_amount', count(*) FILTER (WHERE amount IS NULL) FROM fact
  UNION ALL SELECT 'amount_between', count(*) FILTER (WHERE amount < 0 OR amount > 100000) FROM fact
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""

ORDERS_PAYMENTS_BUCKET_JOIN_SQL = """
SELECT o.id AS order_id, o.order_date, o.status, o.last_updated_dt AS order_updated,
       p.id AS payment_id, p.payment_method, p.amount
FROM raw_orders o JOIN raw_payments p ON p.order_id = o.id
WHERE o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2024-02-01'
"""

ORDERS_PER_DAY_SQL = "WITH " + _FACT_SQL + """,
spine AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date_day
  FROM fact
)
SELECT s.date_day, count(f.id) AS num_orders FROM spine s LEFT JOIN fact f ON f.order_date = s.date_day
GROUP BY s.date_day
"""

SALES_BY_CUSTOMER_COUNTRY_SQL = "WITH " + _FACT_SQL + "," + _VERSIONS_SQL + """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, d.country_name, count(*) AS order_count,
       count(DISTINCT f.user_id) AS customers, CAST(sum(f.amount) AS DECIMAL(18,2)) AS order_total
FROM fact f LEFT JOIN dim d ON d.id = f.user_id AND d.valid_from <= f.order_date
  AND (d.valid_to IS NULL OR f.order_date < d.valid_to)
GROUP BY ALL
"""
