"""Plans and laws of the warehouse and layout jobs."""

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.marts import SchemaDrift, upsert_by_key
from strata.operators.quality import ContractViolation
from strata.plans import shop, web


def test_bucket_join_has_no_exchange(spark, test_data_dir):
    df = shop.orders_payments_bucket_join(spark, os.path.join(test_data_dir, "sf0.001"))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    plan = buffer.getvalue()
    assert df.count() > 0
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_layout_reports_written_files(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    stats = {r.layout: r for r in web.events_device_layout(spark, data_dir).collect()}
    assert set(stats) == {"sorted", "unsorted"}
    runs = os.path.join(spark.sparkContext.getConf().get("spark.checkpoint.dir"), "strata-runs")
    folder = max((os.path.join(runs, d) for d in os.listdir(runs) if d.startswith("events_device_layout")),
                 key=os.path.getmtime)
    counts = {layout: spark.read.parquet(os.path.join(folder, layout)).count()
              for layout in ["sorted", "unsorted"]}
    assert counts["sorted"] == counts["unsorted"] > 0
    for layout in ["sorted", "unsorted"]:
        sizes, per_day = [], {}
        for root, _, files in os.walk(os.path.join(folder, layout)):
            for name in files:
                if name.endswith(".parquet"):
                    sizes.append(os.path.getsize(os.path.join(root, name)))
                    per_day[root] = per_day.get(root, 0) + 1
        assert stats[layout].num_files == len(sizes)
        assert stats[layout].total_bytes == sum(sizes)
        if layout == "sorted":
            assert max(per_day.values()) <= 4


def test_approximate_customers_within_tolerance(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.1")
    exact = {(r.order_date, r.status): r for r in shop.order_metrics_exact(spark, data_dir).collect()}
    approx = {(r.order_date, r.status): r for r in shop.order_metrics_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.order_total, a.order_count) == (e.order_total, e.order_count)
        if e.customers_with_orders <= 100:
            assert a.approx_customers_with_orders == e.customers_with_orders
        else:
            assert abs(a.approx_customers_with_orders - e.customers_with_orders) <= 0.05 * e.customers_with_orders


def test_contract_violation_blocks_the_write(spark, scratch):
    fact = spark.createDataFrame([(1, None, dt.date(2024, 1, 1), "placed", None, None)],
                                 shop.FACT_SCHEMA)
    with pytest.raises(ContractViolation) as err:
        shop.enforce_fact_contract(fact, f"{scratch}/fact", f"{scratch}/report")
    assert "user_id_not_null" in err.value.failed
    assert not os.path.exists(f"{scratch}/fact")
    clean = spark.createDataFrame([(1, 2, dt.date(2024, 1, 1), "placed", "coupon", None)],
                                  shop.FACT_SCHEMA).fillna({"payment_methods": "coupon"})
    clean = clean.withColumn("amount", F.lit(1).cast("decimal(18,2)"))
    shop.enforce_fact_contract(clean, f"{scratch}/fact2", f"{scratch}/report2")
    assert spark.read.parquet(f"{scratch}/fact2").count() == 1


def test_upsert_rejects_schema_drift(spark):
    target = spark.createDataFrame([(1, "a")], "id bigint, v string")
    with pytest.raises(SchemaDrift):
        upsert_by_key(target, spark.createDataFrame([(1, 2)], "id bigint, v int"), "id")


def test_incremental_rerun_changes_nothing(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    raw_o = spark.read.parquet(f"{data_dir}/raw_orders.parquet")
    raw_p = spark.read.parquet(f"{data_dir}/raw_payments.parquet")
    once = shop.fact_orders_incremental(spark, data_dir).cache()
    twice = shop.incremental_fact_update(once, raw_o, raw_p, dt.date(2024, 6, 30))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_warehouse_records_every_test(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "odd")
    agg = shop.shop_warehouse_build(spark, data_dir)
    assert agg.count() > 0
    runs = os.path.join(spark.sparkContext.getConf().get("spark.checkpoint.dir"), "strata-runs")
    folder = max((os.path.join(runs, d) for d in os.listdir(runs) if d.startswith("shop_warehouse")),
                 key=os.path.getmtime)
    results = {(r.model, r.test_name): r for r in spark.read.parquet(f"{folder}/test_results").collect()}
    assert ("fact_orders", "not_null_payment_methods") in results
    assert ("stg_orders", "accepted_values_status") in results
    assert ("dim_customers", "unique_current_id") in results
    assert results[("dim_customers", "unique_current_id")].passed
    assert not results[("stg_orders", "accepted_values_status")].passed


def test_a_bucket_has_one_file_in_each_partition(spark, scratch):
    from strata.session import new_table_name
    from strata.sources.layout import bucketed_write

    rows = spark.range(4000).selectExpr("id", "id % 3 AS day")
    table = bucketed_write(rows, new_table_name("bucketed"), f"{scratch}/table", "id", 4, partition_by=["day"], tasks_per_bucket=5)
    stored = spark.table(table)
    assert stored.count() == 4000 and stored.distinct().count() == 4000
    assert len(stored.inputFiles()) == 3 * 4
