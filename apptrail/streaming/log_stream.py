"""Jobs over the binary client-log stream.

- ``landing``: decode every record into typed log rows partitioned by day, with undecodable
  records in a quarantine table.
- ``attribution``: first-touch acquisition facts per device, correcting an unknown channel
  once (``correct_channel=True``), or each device's first eligible record only (``False``).
- ``archive``: raw messages to files partitioned by topic and day.

Every job is a Structured Streaming query with a checkpoint. Writes in ``foreachBatch`` go to
a folder named after the micro-batch id and overwrite it, so a batch replayed after a failure
replaces its own output instead of adding to it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from ..operators.first_touch import (STREAM_ORDER, eligible_events, facts_columns,
                                     first_touch_stateful)
from ..records.unpack import unpack_log_messages
from ..functions.timefmt import epoch_seconds, utc_day_int
from .sources import (StreamPaths, ordered_stream, read_written, run_available, table_stream, triggered,
                      write_batch)

log = logging.getLogger(__name__)

#: Order in which messages arrived.
MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]

LANDED_COLUMNS = ["topic", "partition", "offset", "record_index", "did", "uuid", "adid", "event",
                  "city", "submit", "os", "channel", "app_name", "dt", "error"]


def decode_stream(messages: DataFrame) -> DataFrame:
    """Decoded records with the message keys and the UTC day of the message timestamp."""
    rows = unpack_log_messages(messages)
    return rows.withColumn("dt", utc_day_int(epoch_seconds(F.col("timestamp"))))


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def landing(messages: DataFrame, paths: StreamPaths, interval: str | None = None):
    """Start the landing query: good rows to ``<out>/good`` by day, errors to ``<out>/errors``."""
    decoded = decode_stream(messages).select(*LANDED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.where(F.col("error").isNull()).write.mode("overwrite").partitionBy("dt")
         .parquet(_batch_folder(f"{paths.output}/good", batch_id)))
        (batch.where(F.col("error").isNotNull()).write.mode("overwrite")
         .parquet(_batch_folder(f"{paths.output}/errors", batch_id)))
        batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return triggered(writer, interval).start()


def landed_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Good and error rows written by the landing query."""
    good = spark.read.parquet(f"{paths.output}/good").select(*LANDED_COLUMNS)
    errors = spark.read.parquet(f"{paths.output}/errors").select(*LANDED_COLUMNS)
    return good.unionByName(errors)


def attribution(messages: DataFrame, paths: StreamPaths, correct_channel: bool = True,
                interval: str | None = None):
    """Start the attribution query.

    Records are decoded (a malformed record and the rest of its value are skipped and counted),
    filtered to eligible events dated on their arrival day, then reduced to each device's first
    records, of which a state that never expires lets only new ones pass. The emitted facts
    are inserted into ``<out>/facts`` by day, ignoring ids already present on the same days: a
    fact's id includes its creation time. Without correction the state alone keeps a device from
    being emitted twice, so nothing is looked up. Undecodable records are logged for every batch.
    """
    decoded = decode_stream(messages).observe(
        "log_decode", F.count_if(F.col("error").isNotNull()).alias("undecodable"))
    good = decoded.where(F.col("error").isNull())
    events = eligible_events(good, ts_col="timestamp")
    facts = first_touch_stateful(events, STREAM_ORDER, correct_channel)
    facts_dir = f"{paths.output}/facts"

    _log_undecodable(messages.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*facts_columns(correct_channel),
                            F.substring("create_time", 1, 8).cast("int").alias("day")).persist()
        new = rows
        if correct_channel:
            days = [row.day for row in rows.select("day").distinct().collect()]
            # The batch's own folders are left out, so a replayed batch writes the same rows again.
            known = read_written(batch.sparkSession, facts_dir, "day", days, _facts_schema(True))
            new = (rows.dropDuplicates(["uuid"])
                   .join(known.where(F.col("batch_id") != batch_id).select("uuid"), "uuid", "left_anti"))
        write_batch(new, facts_dir, batch_id, "day")
        rows.unpersist()

    fact_query = (facts.writeStream.outputMode("append").foreachBatch(write)
                  .option("checkpointLocation", paths.checkpoint))
    return triggered(fact_query, interval).start()


class DecodeLog(StreamingQueryListener):
    """Logs the undecodable records of every micro-batch as it ends, and keeps their total."""

    def __init__(self) -> None:
        self.total = 0

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        decoded = event.progress.observedMetrics.get("log_decode")
        if decoded is not None and decoded["undecodable"]:
            self.total += decoded["undecodable"]
            log.warning("batch %s: %s undecodable log records", event.progress.batchId,
                        decoded["undecodable"])

    def onQueryTerminated(self, event) -> None:
        pass


_DECODE_LOGS: dict[str, DecodeLog] = {}


def _log_undecodable(spark: SparkSession) -> None:
    """Attach one log to the session's streams, however many queries it runs."""
    session = spark.sparkContext.applicationId
    if session not in _DECODE_LOGS:
        _DECODE_LOGS[session] = DecodeLog()
        spark.streams.addListener(_DECODE_LOGS[session])


def _facts_schema(correct_channel: bool) -> str:
    return ", ".join(f"{name} string" for name in facts_columns(correct_channel)) + ", day int, batch_id int"


def attribution_facts(spark: SparkSession, paths: StreamPaths, correct_channel: bool = True):
    """Facts written by the attribution query."""
    facts = spark.read.schema(_facts_schema(correct_channel)).parquet(f"{paths.output}/facts")
    return facts.select(*facts_columns(correct_channel))


def archive(messages: DataFrame, paths: StreamPaths, interval: str | None = None):
    """Start the archive query: messages by topic and UTC day, key decoded as text.

    The Parquet file sink records committed files in its own log, so a restart neither loses
    nor repeats messages.
    """
    rows = messages.select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.col("key").isNotNull(), F.decode(F.col("key"), "UTF-8")).alias("key_text"),
        "value", utc_day_int(epoch_seconds(F.col("timestamp"))).alias("day"))
    writer = (rows.writeStream.format("parquet").partitionBy("topic", "day")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    return triggered(writer, interval).start()


# --- jobs over a folder of warehouse tables ---------------------------------------------------

def log_stream_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The binary log stream landed as typed log rows by day, plus its quarantined records."""
    paths = StreamPaths.fresh(spark, "log_landing")
    run_available(landing(table_stream(spark, folder, "log_messages"), paths))
    return landed_rows(spark, paths)


def channel_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition facts of the binary log stream, read in its order in rate-limited micro-batches."""
    paths = StreamPaths.fresh(spark, "channel_attribution")
    run_available(attribution(ordered_stream(spark, folder, "log_messages", MESSAGE_ORDER), paths))
    return attribution_facts(spark, paths)


def stream_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each device of the binary log stream once, at its first eligible record."""
    paths = StreamPaths.fresh(spark, "first_seen")
    query = attribution(table_stream(spark, folder, "log_messages"), paths, correct_channel=False)
    run_available(query)
    return attribution_facts(spark, paths, False)


def archive_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw message stream archived by topic and day."""
    paths = StreamPaths.fresh(spark, "archive")
    run_available(archive(table_stream(spark, folder, "log_messages"), paths))
    return spark.read.parquet(paths.output).select(
        "topic", "partition", "offset", "timestamp", "key_text", "value", "day")



ARCHIVE_MESSAGES_SQL = """
SELECT topic, partition, "offset", timestamp,
       CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text, value,
       CAST(strftime(timestamp, '%Y%m%d') AS INTEGER) AS day
FROM log_messages
"""
