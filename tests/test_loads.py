"""Delimited text, broker records and daily user states on small rows."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from strata.plans import web
from strata.sources.files import delimited_load
from strata.streaming.clicks import decoded_clicks


def test_delimited_fields_are_kept_as_written(spark, scratch):
    # Deliberately awkward text, made up for the test.
    fields = ["", '"', '"open', "back\\slash", "\\N", " a ", "\\N ", "x\ry"]
    lines = spark.createDataFrame([(f"{n}|{text}|",) for n, text in enumerate(fields)], "value string")
    lines.coalesce(1).write.text(f"{scratch}/lines")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType()),
                           T.StructField("last", T.StringType())])
    rows = delimited_load(spark, f"{scratch}/lines", schema, sep="|").orderBy("n").collect()
    assert [r.text for r in rows] == [None if text == "\\N" else text for text in fields]
    assert {r["last"] for r in rows} == {""}
    with pytest.raises(Exception, match="expected 2 fields"):
        delimited_load(spark, f"{scratch}/lines", T.StructType(schema[:2]), sep="|").collect()


def test_damaged_records_are_set_aside_unchanged(spark):
    # Records made up for the test; the last three are damaged.
    values = ['{"url": "/", "host": "a", "referrer": null}', '{"url": ""}', '{"url": "/"', "no json", None]
    records = spark.createDataFrame([(n, v and v.encode()) for n, v in enumerate(values)], "offset int, value binary")
    clicks, damaged = decoded_clicks(records)
    assert [(r.url, r.host, r.referrer) for r in clicks.collect()] == [("/", "a", None), ("", None, None)]
    assert [(r.offset, r.value and r.value.decode()) for r in damaged.collect()] == list(enumerate(values))[2:]


def test_days_added_one_by_one_equal_states_built_at_once(spark, scratch):
    visits = {1: [1, 2, 5], 2: [3], 3: [1, 3, 4], None: [2]}
    clicks = spark.createDataFrame([(user, f"2024-03-0{day}T10:00:00Z") for user, days in visits.items() for day in days],
                                   "user_id long, event_time string")
    whole = web.user_states(web._active_users(clicks))
    target = f"{scratch}/states"
    whole.where("activity_date = '2024-03-01'").write.partitionBy("activity_date").parquet(target)
    for day in (2, 3, 3, 4, 5):  # one day runs twice
        web.add_user_states(clicks, dt.date(2024, 3, day), target)
    stepwise = spark.read.schema(whole.schema).parquet(target)
    assert sorted(map(str, stepwise.collect())) == sorted(map(str, whole.collect()))
