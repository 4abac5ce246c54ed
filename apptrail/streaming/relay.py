"""Relay of queue messages to the message bus, with traffic statistics.

- ``forward_rows``: each body unchanged to the same topic name with a null key, spread
  round-robin over the target partitions. The partition is derived from the source offset
  (``(queue_offset + 1) mod n``), so it needs no shared counter and no global sort.
- Traffic statistics per topic and fixed interval of arrival time: messages, bytes, and the
  delays since creation and since storage of the interval's last message.

Statistics are exact whatever the batch boundaries or lateness: every micro-batch writes its
partial aggregates (count, bytes, last message) to its own folder, and the statistics are the
merge of all partials. A replayed batch overwrites its own partials. Intervals with no
messages for a topic get a zero row from a spine of intervals built with ``spark.range``.
"""

from __future__ import annotations

import socket

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sources import StreamPaths, run_available, table_stream, triggered

STATS_COLUMNS = ["topic", "time", "count", "bytes", "borngap", "storegap"]


def forward_rows(messages: DataFrame, partitions: int = 3) -> DataFrame:
    """Rows to publish: body unchanged, null key, round-robin target partition."""
    return messages.select(
        "msg_id", "topic",
        F.pmod(F.col("queue_offset") + 1, F.lit(partitions)).cast("int").alias("partition"),
        F.lit(None).cast("binary").alias("key"),
        F.col("body").alias("value"))


def traffic_partials(messages: DataFrame, interval_ms: int = 10_000) -> DataFrame:
    """Per topic and interval index: count, bytes and the last message's delays."""
    arrival_ms = F.unix_millis("arrival_ts")
    last = F.struct(F.col("arrival_ts"), F.col("queue_id"), F.col("queue_offset"),
                    (arrival_ms - F.col("born_ms")).alias("borngap"),
                    (arrival_ms - F.col("store_ms")).alias("storegap"))
    return (messages.withColumn("w", F.floor(arrival_ms / interval_ms))
            .groupBy("topic", "w")
            .agg(F.count("*").alias("count"),
                 F.sum(F.octet_length("body")).alias("bytes"),
                 F.max(last).alias("last")))


def traffic_stats(partials: DataFrame, interval_ms: int = 10_000) -> DataFrame:
    """Merge partials into one row per topic and interval, zero rows included.

    Intervals run from the first to the last interval holding any message, for every topic
    present. Each row is stamped with its interval's end.
    """
    merged = partials.groupBy("topic", "w").agg(
        F.sum("count").alias("count"), F.sum("bytes").alias("bytes"), F.max("last").alias("last"))
    bounds = merged.agg(F.min("w").alias("lo"), F.max("w").alias("hi")).first()
    spark = partials.sparkSession
    if bounds["lo"] is None:
        return spark.createDataFrame([], "topic string, time timestamp, count bigint, "
                                         "bytes bigint, borngap bigint, storegap bigint")
    topics = [r.topic for r in merged.select("topic").distinct().collect()]
    spine = spark.range(bounds["lo"], bounds["hi"] + 1).select(
        F.col("id").alias("w"), F.explode(F.array(*[F.lit(t) for t in sorted(topics)])).alias("topic"))
    return spine.join(merged, ["topic", "w"], "left").select(
        "topic",
        F.timestamp_millis((F.col("w") + 1) * interval_ms).alias("time"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.col("last.borngap").alias("borngap"),
        F.col("last.storegap").alias("storegap"))


def stats_query(messages: DataFrame, paths: StreamPaths, interval_ms: int = 10_000,
                interval: str | None = None):
    """Start the statistics query: partial aggregates per micro-batch under ``<out>/partials``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (traffic_partials(batch, interval_ms).write.mode("overwrite")
         .parquet(f"{paths.output}/partials/batch_id={batch_id}"))

    writer = (messages.select("topic", "arrival_ts", "queue_id", "queue_offset", "body",
                              "born_ms", "store_ms")
              .writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    return triggered(writer, interval).start()


def stats_table(spark: SparkSession, paths: StreamPaths, interval_ms: int = 10_000,
                host: str | None = None) -> DataFrame:
    """The statistics with the relay host, as appended to the statistics table."""
    stats = traffic_stats(spark.read.parquet(f"{paths.output}/partials").drop("batch_id"),
                          interval_ms)
    return stats.withColumn("host", F.lit(host or socket.gethostname()))


def append_stats_jdbc(stats: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append statistics rows to a database table; the database assigns the ``id`` column."""
    stats.select(*STATS_COLUMNS, "host").write.jdbc(url, table, mode="append",
                                                    properties=properties)


def forward_query(messages: DataFrame, paths: StreamPaths, partitions: int = 3,
                  sink_format: str = "parquet", interval: str | None = None, **options: str):
    """Start the forwarding query. With ``sink_format='kafka'`` rows go to the bus (the
    ``topic`` column names each row's target); the Parquet file sink is exactly-once."""
    writer = (forward_rows(messages, partitions).writeStream.format(sink_format)
              .option("checkpointLocation", paths.checkpoint))
    if sink_format != "kafka":
        writer = writer.option("path", paths.output)
    for k, v in options.items():
        writer = writer.option(k, v)
    return triggered(writer, interval).start()


# --- jobs ---------------------------------------------------------------------------------------

def relay_forward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Relay messages forwarded round-robin over three target partitions, with traffic statistics
    written alongside.
    """
    fwd = StreamPaths.fresh(spark, "relay_forward")
    stats = StreamPaths.fresh(spark, "relay_stats")
    source = table_stream(spark, folder, "relay_messages")
    queries = [forward_query(source, fwd), stats_query(source, stats)]
    for q in queries:
        run_available(q)
    stats_table(spark, stats).write.mode("append").parquet(f"{stats.output}/table")
    return spark.read.parquet(fwd.output).select("msg_id", "topic", "partition", "key", "value")


def relay_traffic_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Relay traffic statistics per topic and 10-second interval, empty intervals included."""
    paths = StreamPaths.fresh(spark, "relay_stats")
    run_available(stats_query(table_stream(spark, folder, "relay_messages"), paths))
    table = stats_table(spark, paths)
    table.write.mode("append").parquet(f"{paths.output}/table")
    return spark.read.parquet(f"{paths.output}/table").select(*STATS_COLUMNS)


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

RELAY_FORWARD_SQL = """
SELECT msg_id, topic, CAST((queue_offset + 1) % 3 AS INTEGER) AS partition,
       CAST(NULL AS BLOB) AS key, body AS value
FROM relay_messages
"""

RELAY_TRAFFIC_STATS_SQL = """
WITH m AS (
  SELECT topic, CAST(floor(epoch_ms(arrival_ts) / 10000) AS BIGINT) AS w, octet_length(body) AS n,
         epoch_ms(arrival_ts) - born_ms AS borngap, epoch_ms(arrival_ts) - store_ms AS storegap,
         row_number() OVER (PARTITION BY topic, CAST(floor(epoch_ms(arrival_ts) / 10000) AS BIGINT)
                            ORDER BY arrival_ts DESC, queue_id DESC, queue_offset DESC) AS rk
  FROM relay_messages),
agg AS (SELECT topic, w, count(*) AS cnt, sum(n) AS bytes,
               max(CASE WHEN rk = 1 THEN borngap END) AS borngap,
               max(CASE WHEN rk = 1 THEN storegap END) AS storegap
        FROM m GROUP BY topic, w),
spine AS (SELECT t.topic, s.range AS w
          FROM (SELECT DISTINCT topic FROM relay_messages) t,
               range((SELECT min(w) FROM m), (SELECT max(w) FROM m) + 1) s)
SELECT s.topic, CAST(make_timestamp((s.w + 1) * 10000000) AS TIMESTAMPTZ) AS time,
       CAST(coalesce(a.cnt, 0) AS BIGINT) AS count, CAST(coalesce(a.bytes, 0) AS BIGINT) AS bytes,
       a.borngap, a.storegap
FROM spine s LEFT JOIN agg a USING (topic, w)
"""
