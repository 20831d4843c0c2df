"""Order marts and metrics: the order fact, daily aggregates, metric queries and upserts.

Payments are reduced to order grain *before* they meet the orders, so the
join is one-to-one and both sides arrive hash-partitioned on the order id.
Distinct counts are always computed from the fact at the requested grain,
never added up across groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
FACT_COLUMNS = ["id", "user_id", "order_date", "status", "payment_methods", "amount"]


def payments_per_order(payments: DataFrame, separator: str = ", ") -> DataFrame:
    """Per order: non-NULL payment methods joined in payment id order, and the total amount."""
    methods = F.expr(f"listagg(payment_method, '{separator}') WITHIN GROUP (ORDER BY id)")
    return payments.groupBy("order_id").agg(
        methods.alias("payment_methods"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )


def order_fact(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with its payment methods and total paid (both NULL when unpaid).

    Payments whose order does not exist are dropped by the left join from orders.
    """
    paid = payments_per_order(payments)
    joined = orders.join(paid, orders["id"] == paid["order_id"], "left")
    return joined.select(*[orders[c] for c in ["id", "user_id", "order_date", "status"]],
                         "payment_methods", "amount")


def daily_totals(fact: DataFrame) -> DataFrame:
    """Order amount per (order_date, status); NULL amounts ignored."""
    return fact.groupBy("order_date", "status").agg(F.sum("amount").cast(MONEY).alias("total_amount"))


def order_metrics(fact: DataFrame, dimensions: Sequence[str] = ("order_date", "status"),
                  approximate: bool = False, sketch_lg_k: int = 14) -> DataFrame:
    """Declared order metrics by ``dimensions``: total, count and customers with orders.

    With ``approximate`` the customer count comes from an HLL sketch
    (``hll_sketch_agg``), which stays exact for small groups and is mergeable,
    so daily sketches can be rolled up without rescanning the fact.
    """
    if approximate:
        customers = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_lg_k)).alias(
            "approx_customers_with_orders")
    else:
        customers = F.count_distinct("user_id").alias("customers_with_orders")
    return fact.groupBy(*dimensions).agg(
        F.sum("amount").cast(MONEY).alias("order_total"),
        F.count(F.lit(1)).alias("order_count"),
        customers,
    )


def order_summaries(fact: DataFrame, sketch_lg_k: int = 14) -> DataFrame:
    """Per order date and status: total, count and a sketch of the customers, all of which can be merged."""
    return fact.groupBy("order_date", "status").agg(
        F.sum("amount").cast(MONEY).alias("order_total"), F.count(F.lit(1)).alias("order_count"),
        F.hll_sketch_agg("user_id", sketch_lg_k).alias("customers"))


def metrics_by_period(summaries: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")) -> DataFrame:
    """Order metrics per calendar period and status from daily summaries.

    A customer who ordered on several days counts once: the days' sketches are merged, not their estimates added.
    """
    periods = F.inline(F.array(*[F.struct(F.lit(grain).alias("grain"), F.trunc("order_date", grain).alias("period_start"))
                                 for grain in grains]))
    return summaries.select("*", periods).groupBy("grain", "period_start", "status").agg(
        F.sum("order_total").cast(MONEY).alias("order_total"), F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers_with_orders"))


class SchemaDrift(Exception):
    """New rows do not have the target table's schema."""


def upsert_by_key(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace or add rows of ``target`` by ``key`` with ``changes``; fails on schema drift."""
    if [(f.name, f.dataType) for f in target.schema] != [(f.name, f.dataType) for f in changes.schema]:
        raise SchemaDrift(f"changed rows have schema {changes.schema.simpleString()}, "
                          f"target has {target.schema.simpleString()}")
    kept = target.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes)


def date_spine(spark, start, end) -> DataFrame:
    """One row per day from ``start`` (inclusive) to ``end`` (exclusive), column ``date_day``."""
    days = (end - start).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def daily_counts_on_spine(fact: DataFrame, date: str, spine: DataFrame) -> DataFrame:
    """Rows of ``fact`` per day of ``spine``, 0 for days without rows."""
    counts = fact.groupBy(F.col(date).alias("date_day")).agg(F.count(F.lit(1)).alias("num_orders"))
    return spine.join(counts, "date_day", "left").select(
        "date_day", F.coalesce("num_orders", F.lit(0)).cast("bigint").alias("num_orders"))
