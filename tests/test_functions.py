"""Small library functions: SQL-registered history functions, value helpers, SQL over views, spines."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.functions.history import (longest_streak_above, max_adjacent_delta,
                                      mean_adjacent_delta, scoring_class)
from strata.functions.sql_functions import register_history_functions
from strata.functions.values import first_token, parses_above
from strata.operators.marts import daily_counts_on_spine, date_spine
from strata.sources.tables import view_sql


def test_sql_functions_agree_with_column_functions(spark):
    rng = random.Random(3)
    arrays = [[rng.choice([None, 0.0, 5.5, 10.0, 20.1, 25.0, 31.2]) for _ in range(rng.randint(0, 8))]
              for _ in range(200)]
    df = spark.createDataFrame([(a,) for a in arrays], "v array<double>")
    register_history_functions(spark)
    df.createOrReplaceTempView("histories")
    by_sql = spark.sql("SELECT longest_streak_above(v, 20D) AS a, max_adjacent_delta(v) AS b, "
                       "mean_adjacent_delta(v) AS c, scoring_class(get(v, 0)) AS d FROM histories").collect()
    by_col = df.select(longest_streak_above("v", 20).alias("a"), max_adjacent_delta("v").alias("b"),
                       mean_adjacent_delta("v").alias("c"),
                       scoring_class(F.get("v", 0)).alias("d")).collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in by_col]


def test_value_helpers(spark):
    df = spark.createDataFrame([("12.5 x",), ("3",), ("abc",), (None,), ("10",)], "t string")
    rows = df.select(parses_above("t", 5).alias("p"), first_token("t").alias("f")).collect()
    assert [r.p for r in rows] == [False, False, False, False, True]
    assert [r.f for r in rows] == ["12.5", "3", "abc", None, "10"]


def test_view_sql_binds_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    out = view_sql(spark, {"t_view": df}, "SELECT v FROM t_view WHERE id = :wanted", {"wanted": 2})
    assert [r.v for r in out.collect()] == ["b"]


def test_date_spine_fills_gaps(spark):
    spine = date_spine(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 2))
    fact = spark.createDataFrame([(dt.date(2024, 2, 27),), (dt.date(2024, 2, 29),), (dt.date(2024, 2, 29),)],
                                 "d date")
    rows = [tuple(r) for r in daily_counts_on_spine(fact, "d", spine).orderBy("date_day").collect()]
    assert rows == [(dt.date(2024, 2, 27), 1), (dt.date(2024, 2, 28), 0), (dt.date(2024, 2, 29), 2),
                    (dt.date(2024, 3, 1), 0)]


def test_sized_conf_scales_with_input():
    from strata.session import sized_conf

    small = sized_conf(10 << 20, total_cores=8)
    large = sized_conf(100 << 40, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert sized_conf(1 << 40, 64)["spark.sql.shuffle.partitions"] == "4096"
