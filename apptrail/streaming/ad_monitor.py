"""Live ad monitor: exposures, clicks and devices reached per channel and ten-minute window.

Windows follow the broker's time of a message. None is ever closed: a message counts however late
it is read, and state would have to grow forever to allow that. So every micro-batch writes its own
counts per window, channel and device, and then publishes the windows that it touched, summed over
all batches. The latest publication of a window is its current count, while it is open and after.
Replayed batches replace their own output, so counts are neither lost nor doubled by a restart, and
depend neither on the order of messages nor on where batches begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AD_CLICK_EVENT, AD_EXPOSURE_EVENT
from ..functions.timefmt import epoch_seconds, utc_day_int
from ..operators.first_touch import UNKNOWN_CHANNEL
from ..records.unpack import unpack_log_messages
from .log_stream import MESSAGE_ORDER
from .sources import StreamPaths, ordered_stream, read_written, run_available, triggered, write_batch

WINDOW_SECONDS = 600
PARTIAL_SCHEMA = ("window_start timestamp, channel string, did string, exposures long, clicks long, "
                  "day int, batch_id int")
COUNT_SCHEMA = ("window_start timestamp, channel string, exposures long, clicks long, devices long, "
                "day int, batch_id int")


def device_counts(messages: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Exposures and clicks per window, channel and device, with the window's UTC day.

    A malformed record and the rest of its value are skipped. Partial counts are combined before
    the shuffle, so neither a busy channel nor a busy device gathers its records in one task.
    """
    ads = unpack_log_messages(messages).where(
        F.col("error").isNull() & F.col("event").isin(int(AD_EXPOSURE_EVENT), int(AD_CLICK_EVENT)))
    start = F.floor(epoch_seconds(F.col("timestamp")) / window_seconds) * window_seconds
    return (ads.select(start.alias("start"), "event", "did", F.when(
                F.col("channel") == "", UNKNOWN_CHANNEL).otherwise(F.col("channel")).alias("channel"))
            .groupBy("start", "channel", "did")
            .agg(F.count_if(F.col("event") == int(AD_EXPOSURE_EVENT)).alias("exposures"),
                 F.count_if(F.col("event") == int(AD_CLICK_EVENT)).alias("clicks"))
            .select(F.timestamp_seconds("start").alias("window_start"), "channel", "did", "exposures", "clicks",
                    utc_day_int(F.col("start")).alias("day")))


def window_counts(partials: DataFrame) -> DataFrame:
    """Counts of each window and channel over all its partial ones."""
    return partials.groupBy("window_start", "channel", "day").agg(
        F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"),
        F.count_distinct(F.when(F.col("did") != "", F.col("did"))).alias("devices"))


def monitor(messages: DataFrame, paths: StreamPaths, interval: str | None = None):
    """Start the monitor; with an interval such as ``'60 seconds'`` it runs on."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials = device_counts(batch).persist()
        days = [row.day for row in partials.select("day").distinct().collect()]
        write_batch(partials, f"{paths.output}/partials", batch_id, "day")
        touched = partials.select("window_start").distinct()
        # On a replay, later batches have written nothing yet.
        written = read_written(spark, f"{paths.output}/partials", "day", days, PARTIAL_SCHEMA)
        write_batch(window_counts(written.join(touched, "window_start", "left_semi")),
                    f"{paths.output}/counts", batch_id, "day")
        partials.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return triggered(writer, interval).start()


def current_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest published counts of every window and channel; also while the monitor runs."""
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{paths.output}/counts")
    latest = F.max_by(F.struct("exposures", "clicks", "devices"), "batch_id").alias("latest")
    return counts.groupBy("window_start", "channel").agg(latest).select("window_start", "channel", "latest.*")


def live_ad_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ad exposures, clicks and devices per channel and ten-minute window of the stored stream."""
    paths = StreamPaths.fresh(spark, "ad_monitor")
    run_available(monitor(ordered_stream(spark, folder, "log_messages", MESSAGE_ORDER), paths))
    return current_counts(spark, paths)
