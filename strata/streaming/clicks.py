"""Structured Streaming jobs over the click stream.

* :func:`click_source` reads raw click records as a stream with a declared schema
  (a file source here; ``kafka_click_source`` decodes the same records from Kafka).
* :func:`enrich_clicks` parses event time, takes the forwarded client address,
  and attaches geolocation from a static lookup (a stream-static left join).
* :func:`deliver_enriched` writes each micro-batch once to a JSON folder sink,
  a table sink and a quarantine table.  Every sink partition is keyed by the
  batch id and overwritten dynamically, so a replayed batch replaces its own
  output instead of duplicating it; errors propagate and stop the query.
* :func:`windowed_counts` and :func:`stream_sessions` are stateful: event-time
  watermark, tumbling or session windows, append mode, state in the checkpoint.

All queries checkpoint to a folder below the shared work root, so a restart on
the same checkpoint resumes from the committed offsets and state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.json import json_field
from strata.functions.time import format_seconds, parse_event_time
from strata.operators.clickstream import RAW_EVENT_SCHEMA
from strata.sources.tables import read_partition, write_partition

ENRICHED_COLUMNS = ["ip", "event_timestamp", "referrer", "host", "url", "geodata"]
BATCH_BYTES = 512 << 20  # of files in a micro-batch


def click_source(spark: SparkSession, path: str, files_per_batch: int | None = None,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw click records from the Parquet files that ``path`` (a glob pattern) names, in file order.

    Each match is a file or a folder of part files.  A micro-batch takes files of ``batch_bytes`` together, one at
    least: each batch commits all state and sinks anew, so their number must not follow the number of files.  Raise
    it with the size of the cluster.  ``files_per_batch`` counts files instead.
    """
    limit = ("maxBytesPerTrigger", batch_bytes) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(RAW_EVENT_SCHEMA).option(*limit).parquet(path)


def click_table(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The ``web_events`` table of a data folder as a stream, stored as one file or as a folder of files."""
    # A stream source takes a folder or a pattern; the pattern also matches a table that is a single file.
    return click_source(spark, f"{data_dir.rstrip('/')}/web_events.parque[t]", files_per_batch)


def decoded_clicks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Click records from the JSON bytes in ``value``, and the damaged records as they came.

    Works on a stream and on a table.  A missing value, or one that is not a JSON object, is damaged.
    """
    schema = T.StructType([*RAW_EVENT_SCHEMA, T.StructField("damaged_text", T.StringType())])
    parsed = records.withColumn("click", F.from_json(
        F.col("value").cast("string"), schema, {"columnNameOfCorruptRecord": "damaged_text"}))
    is_damaged = F.col("click").isNull() | F.col("click.damaged_text").isNotNull()
    return (parsed.where(~is_damaged).select("click.*").drop("damaged_text"),
            parsed.where(is_damaged).select(*records.columns))


def kafka_click_source(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Raw click records decoded from JSON messages of a Kafka topic; damaged ones are left out."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return decoded_clicks(reader.load())[0]


def parsed_clicks(events: DataFrame, watermark: str = "15 seconds") -> DataFrame:
    """Clicks with a parsed ``event_timestamp`` and an event-time watermark."""
    return (events.withColumn("event_timestamp", parse_event_time("event_time"))
            .where(F.col("event_timestamp").isNotNull())
            .withWatermark("event_timestamp", watermark))


def geodata_json(country: str, state: str, city: str, matched: str) -> F.Column:
    """Geolocation as JSON text: the three fields (NULL as "") when matched, else ``{}``."""
    obj = F.to_json(F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(n)
                               for c, n in [(country, "country"), (state, "state"), (city, "city")]]))
    return F.when(F.col(matched).isNotNull(), obj).otherwise(F.lit("{}"))


def enrich_clicks(events: DataFrame, geo: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Enriched clicks: forwarded address, parsed time, request fields and geolocation JSON.

    The address is the whole ``x-forwarded-for`` header value (a chain is not
    split); it is NULL when the header is absent or the headers are not JSON.
    A click without a parsed time is not looked up, so it stays one row.  ``keep``
    names further columns of ``events`` to pass on.
    """
    clicks = events.select(
        json_field("headers", "x-forwarded-for").alias("ip"),
        "event_timestamp", "referrer", "host", "url", *keep)
    lookup = geo.select(F.col("ip").alias("__geo_ip"), F.col("country").alias("__country"),
                        F.col("state").alias("__state"), F.col("city").alias("__city"))
    is_match = (clicks["ip"] == lookup["__geo_ip"]) & clicks["event_timestamp"].isNotNull()
    return clicks.join(lookup, is_match, "left").select(
        "ip", "event_timestamp", "referrer", "host", "url",
        geodata_json("__country", "__state", "__city", "__geo_ip").alias("geodata"), *keep)


def deliver_enriched(raw: DataFrame, geo: DataFrame, json_sink: str, table_sink: str,
                     quarantine: str, checkpoint: str, watermark: str = "15 seconds",
                     trigger: dict | None = None) -> StreamingQuery:
    """Start the enrichment stream: each micro-batch is enriched once and fed to both sinks.

    Rows whose event time does not parse go to ``quarantine`` with the raw text.
    ``trigger`` defaults to processing everything available, then stopping.

    Sink partitions are named for the checkpoint and the batch: a replayed batch replaces
    itself, and a run with a new checkpoint adds to what earlier runs delivered.
    """
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    parts = ["run_id", "batch_id"]
    stamped = raw.withColumn("event_timestamp", parse_event_time("event_time"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The raw click is kept only where the quarantine needs it, so that one stored frame serves all three tables.
        is_bad = F.col("event_timestamp").isNull()
        clicks = batch.withColumn("rejected", F.when(is_bad, F.struct(*raw.columns)))
        enriched = enrich_clicks(clicks, geo, keep=["rejected"]).withColumns(
            {"run_id": F.lit(run), "batch_id": F.lit(batch_id)}).persist()
        try:
            good = enriched.where(~is_bad).drop("rejected")
            (good.withColumn("event_timestamp", format_seconds("event_timestamp"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).option("ignoreNullFields", "false").json(json_sink))
            (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).parquet(table_sink))
            (enriched.where(is_bad).select("rejected.*", F.lit("event_time").alias("reason"), *parts)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).parquet(quarantine))
        finally:
            enriched.unpersist()

    writer = (stamped.withWatermark("event_timestamp", watermark).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def windowed_counts(events: DataFrame, keys: Sequence[str], size: str = "5 minutes",
                    count_name: str = "num_hits") -> DataFrame:
    """Rows per tumbling event-time window and keys (the input carries a watermark)."""
    counts = (events.groupBy(F.window("event_timestamp", size), *keys)
              .agg(F.count(F.lit(1)).alias(count_name)))
    return counts.select(F.col("window.start").alias("window_start"), *keys, count_name)


def stream_sessions(events: DataFrame, keys: Sequence[str], gap: str = "5 minutes") -> DataFrame:
    """Sessions per keys closed by ``gap`` of inactivity (the input carries a watermark)."""
    sessions = (events.groupBy(F.session_window("event_timestamp", gap), *keys)
                .agg(F.min("event_timestamp").alias("session_start"),
                     F.max("event_timestamp").alias("session_end"),
                     F.count(F.lit(1)).alias("num_events")))
    return sessions.select(*keys, "session_start", "session_end", "num_events")


def keep_totals(stream: DataFrame, keys: Sequence[str], sums: dict[str, str], path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of totals per ``keys`` up to date by adding each micro-batch once.

    ``sums`` names each total and the SQL expression that it sums (``1`` to count rows).  A batch adds its own sums to
    the totals behind the batch before it and stores the result as partition ``batch_id``.
    A replayed batch does the same again, so a restart on the same checkpoint counts nothing twice.
    """
    names = [F.sum(name).alias(name) for name in sums]

    def add(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(*keys).agg(*[F.sum(F.expr(value)).alias(name) for name, value in sums.items()])
        if batch_id > 0:
            earlier = read_partition(batch.sparkSession, path, "batch_id", batch_id - 1, totals.schema).drop("batch_id")
            totals = totals.unionByName(earlier).groupBy(*keys).agg(*names)
        write_partition(totals, path, "batch_id", batch_id)

    return (stream.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals behind the last batch that ``keep_totals`` added."""
    totals = spark.read.parquet(path)
    return totals.where(F.col("batch_id") == totals.select(F.max("batch_id")).scalar()).drop("batch_id")


def append_to_table(stream: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append finalized rows to a Parquet table sink (exactly once through the file sink log)."""
    return (stream.writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def kafka_json_sink(stream: DataFrame, servers: str, topic: str, checkpoint: str,
                    options: dict | None = None) -> StreamingQuery:
    """Write each row as a JSON message (event time cut to whole seconds) to a Kafka topic."""
    rows = stream
    if "event_timestamp" in stream.columns:
        rows = stream.withColumn("event_timestamp", format_seconds("event_timestamp"))
    writer = (rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))
              .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start()


def jdbc_batch_writer(url: str, table: str, properties: dict | None = None):
    """A ``foreachBatch`` function appending each micro-batch to a database table.

    The batch id is written with the rows, so rows of a replayed batch can be
    recognised and removed downstream; errors propagate and stop the query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.jdbc(url, table, mode="append", properties=properties or {}))

    return write
