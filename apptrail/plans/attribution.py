"""Batch rebuild of acquisition facts from the stored raw log.

The same first-touch and channel-correction rule as the streaming job, applied to the whole
log in ``(arrival_ts, seq)`` order, and the new-device report built from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AD_CLICK_EVENT, AD_EXPOSURE_EVENT, RunConfig, days_before
from ..operators import keyed
from ..operators.first_touch import (ATTRIBUTION_EVENTS_SQL, LOG_ORDER, device_outcome,
                                     eligible_events, first_touch_batch)
from ..session import new_work_dir
from ..sources.sinks import materialize, write_parquet
from ..sources.tables import flat_log, read_table


def log_events(app_log: DataFrame) -> DataFrame:
    """Eligible attribution events of the stored log, in flat columns."""
    rows = flat_log(app_log, "did", "event", "submit", "os", "channel", "app_name",
                    "arrival_ts", "seq").where(F.col("did").isNotNull())
    return eligible_events(rows, ts_col="arrival_ts", event=F.col("event").try_cast("int"))


def backfill_facts(app_log: DataFrame) -> DataFrame:
    """Acquisition facts of the whole stored log under the first-touch rule."""
    return first_touch_batch(log_events(app_log), LOG_ORDER, correct_channel=True)


def new_devices(app_log: DataFrame) -> DataFrame:
    """New devices per first-seen day and final channel."""
    outcome = device_outcome(log_events(app_log), LOG_ORDER)
    return outcome.groupBy("day", "channel").agg(F.count("*").alias("devices"))


def channel_quality(app_log: DataFrame, run_day: int, days: int = 7) -> DataFrame:
    """Per first day and final channel: how many new devices came back, and their ad clicks.

    A device is back when the log has it again 1 to ``days`` days after its first day; while
    those days are not over on ``run_day``, ``returned`` and ``return_share`` are null. Ad
    exposures and clicks count from the first day on, up to the same end.
    """
    outcome = device_outcome(log_events(app_log), LOG_ORDER).select("did", "day", "channel")
    active = (flat_log(app_log, "did", "event", "dt").where(F.col("did").isNotNull())
              .groupBy("did", "dt").agg(F.count_if(F.col("event") == AD_EXPOSURE_EVENT).alias("exposures"),
                                        F.count_if(F.col("event") == AD_CLICK_EVENT).alias("clicks")))
    after = F.date_diff(*(F.to_date(F.col(c).cast("string"), "yyyyMMdd") for c in ("dt", "day")))
    counted = F.coalesce(after.between(0, days), F.lit(False))
    devices = (outcome.join(active, "did", "left").groupBy("did", "day", "channel")
               .agg(F.coalesce(F.bool_or(after.between(1, days)), F.lit(False)).alias("back"),
                    *(F.sum(F.when(counted, F.col(c)).otherwise(0)).alias(c) for c in ("exposures", "clicks"))))
    over = F.col("day") <= days_before(run_day, days)
    return (devices.groupBy("day", "channel")
            .agg(F.count("*").alias("devices"), F.count_if("back").alias("back"),
                 F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"))
            .select("day", "channel", "devices", F.when(over, F.col("back")).alias("returned"),
                    F.when(over, F.col("back") / F.col("devices")).alias("return_share"), "exposures", "clicks",
                    F.round(F.try_divide("clicks", "exposures"), 3).alias("click_rate")))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def insert_facts(spark: SparkSession, facts: DataFrame, table_path: str) -> DataFrame:
    """Append facts whose ``uuid`` is not in the fact table at ``table_path`` yet (the first
    row per new ``uuid``), and return the table. Re-running a backfill adds nothing."""
    if _exists(spark, table_path):
        existing = spark.read.parquet(table_path).select("uuid")
        new = keyed.insert_ignore(existing, facts, "uuid")
        # materialise before appending: the new rows are computed from the table being extended
        new = materialize(new, "new_facts")
    else:
        new = facts.dropDuplicates(["uuid"])
    return write_parquet(new, table_path, mode="append")


def channel_attribution_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition facts rebuilt from the whole stored log, inserted into a new fact table."""
    return insert_facts(spark, backfill_facts(read_table(spark, folder, "app_log")),
                        new_work_dir(spark, "channel_facts"))


def channel_new_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    """New devices per first-seen day and final acquisition channel."""
    return new_devices(read_table(spark, folder, "app_log"))


def channel_quality_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Returning devices and ad click rate per acquisition channel and first day."""
    return channel_quality(read_table(spark, folder, "app_log"), config.run_day)


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

_UUID = """
substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
  || '-' || substr(h, 21, 12)
"""

CHANNEL_ATTRIBUTION_BACKFILL_SQL = f"""
WITH {ATTRIBUTION_EVENTS_SQL},
em AS (SELECT create_time, os, channel, did AS userdid, app_name FROM firsts
       UNION ALL
       SELECT k.create_time, k.os, k.channel, k.did, k.app_name
       FROM knowns k JOIN firsts f USING (did) WHERE f.channel = '-1'),
h AS (SELECT *, md5(concat_ws('|', coalesce(hex(create_time), '-'), coalesce(hex(os), '-'),
                              coalesce(hex(channel), '-'), coalesce(hex(userdid), '-'),
                              coalesce(hex(app_name), '-'))) AS h FROM em)
SELECT create_time, {_UUID} AS uuid, os, channel, userdid, app_name FROM h
"""

CHANNEL_NEW_DEVICES_SQL = f"""
WITH {ATTRIBUTION_EVENTS_SQL}
SELECT CAST(substr(f.create_time, 1, 8) AS INTEGER) AS day,
       CASE WHEN f.channel = '-1' AND k.did IS NOT NULL THEN k.channel ELSE f.channel END AS channel,
       count(*) AS devices
FROM firsts f LEFT JOIN knowns k USING (did) GROUP BY 1, 2
"""

CHANNEL_QUALITY_SQL = f"""
WITH {ATTRIBUTION_EVENTS_SQL},
devices AS (
  SELECT f.did, CAST(substr(f.create_time, 1, 8) AS INTEGER) AS day,
         CASE WHEN f.channel = '-1' AND k.did IS NOT NULL THEN k.channel ELSE f.channel END AS channel
  FROM firsts f LEFT JOIN knowns k USING (did)),
later AS (
  SELECT d.*, a.event, date_diff('day', strptime(CAST(d.day AS VARCHAR), '%Y%m%d'),
                                 strptime(CAST(a.dt AS VARCHAR), '%Y%m%d')) AS after
  FROM devices d JOIN app_log a ON a.uid.did = d.did),
totals AS (
  SELECT day, channel, count(DISTINCT did) AS devices,
         count(DISTINCT did) FILTER (WHERE after BETWEEN 1 AND 7) AS back,
         count(*) FILTER (WHERE event = '36' AND after BETWEEN 0 AND 7) AS exposures,
         count(*) FILTER (WHERE event = '37' AND after BETWEEN 0 AND 7) AS clicks
  FROM later GROUP BY day, channel)
SELECT day, channel, devices, CASE WHEN day <= 20240307 THEN back END AS returned,
       CASE WHEN day <= 20240307 THEN back / devices END AS return_share, exposures, clicks,
       CASE WHEN exposures > 0 THEN round(clicks / exposures, 3) END AS click_rate
FROM totals
"""
