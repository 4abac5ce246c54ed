"""Live anti-fraud watch: one alert per day for each blacklisted user who opens the app.

A message counts however late it is read, so no day is ever closed. Alerts are kept by day, and a
micro-batch looks up those of its own days alone: nothing else has to be remembered, and no state
grows with the life of the stream. A batch that is replayed after a failure leaves its own alerts
out of that look-up and replaces them, so none is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions.timefmt import epoch_seconds, utc_day_int
from ..plans.identity import user_levels
from ..plans.metrics import user_risk
from ..records.unpack import unpack_log_messages
from ..sources.sinks import materialize
from ..sources.tables import read_table
from .log_stream import MESSAGE_ORDER
from .sources import StreamPaths, ordered_stream, read_written, run_available, triggered, write_batch

LEAST_LEVEL = 3
ALERT_COLUMNS = ("day", "userid", "black_level", "did", "seen_ts")
ALERT_SCHEMA = "userid string, black_level int, did string, seen_ts timestamp, day int, batch_id int"


def watched_users(levels: DataFrame, least: int = LEAST_LEVEL) -> DataFrame:
    """Users to raise alerts for, from ``(userid, black_level)``; an empty id is nobody."""
    return levels.where((F.col("black_level") >= least) & (F.col("userid") != ""))


def sightings(messages: DataFrame, watched: DataFrame) -> DataFrame:
    """Each watched user once per UTC day of the messages, at the first record among these.

    A malformed record and the rest of its value are skipped.
    """
    seen = unpack_log_messages(messages).where("error is null").select(
        utc_day_int(epoch_seconds(F.col("timestamp"))).alias("day"), F.col("uuid").alias("userid"), "did", "timestamp")
    return (seen.join(watched, "userid").groupBy("day", "userid", "black_level")
            .agg(F.min(F.struct("timestamp", "did")).alias("first"))
            .select("day", "userid", "black_level", "first.did", F.col("first.timestamp").alias("seen_ts")))


def watch(messages: DataFrame, watched: DataFrame, paths: StreamPaths, interval: str | None = None):
    """Start the watch over users with fixed levels; with an interval such as ``'60 seconds'`` it runs on."""
    alerts = f"{paths.output}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        found = sightings(batch, watched).persist()
        days = [row.day for row in found.select("day").distinct().collect()]
        raised = read_written(batch.sparkSession, alerts, "day", days, ALERT_SCHEMA).where(F.col("batch_id") != batch_id)
        write_batch(found.join(raised, ["day", "userid"], "left_anti"), alerts, batch_id, "day")
        found.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return triggered(writer, interval).start()


def raised_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All alerts raised so far; also while the watch runs."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{paths.output}/alerts").select(*ALERT_COLUMNS)


def live_risk_alerts_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Alerts for blacklisted users in the stored log stream."""
    risk = user_risk(read_table(spark, folder, "user_daily"), read_table(spark, folder, "risk_results"),
                     config.run_day, active_only=False)
    watched = materialize(watched_users(user_levels(risk)), "watched_users")
    paths = StreamPaths.fresh(spark, "risk_alerts")
    run_available(watch(ordered_stream(spark, folder, "log_messages", MESSAGE_ORDER), watched, paths))
    return raised_alerts(spark, paths)
