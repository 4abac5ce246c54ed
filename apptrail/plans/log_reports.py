"""Reports and clean-up over the raw client log (``app_log``).

All reports group by the log day. Distinct counts use Spark's expand-then-aggregate plan:
the distinct keys are combined map-side per ``(dt, key)`` before the shuffle, so neither a
hot device nor a big day lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import TRACKING_OFF_ADID
from ..functions.text import md5_hex
from ..functions.timefmt import SECONDS_PER_DAY
from ..session import new_work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import flat_log, read_table

FLAT_LOG_COLUMNS = ["seq", "arrival_ts", "did", "uuid", "adid", "event", "city", "submit", "os",
                    "channel", "app_name", "dt"]


def daily_activity(app_log: DataFrame) -> DataFrame:
    """Rows, distinct sequences, active devices and logged-in users per log day."""
    uuid = F.col("uid.uuid")
    return app_log.groupBy("dt").agg(
        F.count("*").alias("rows"),
        F.count_distinct("seq").alias("distinct_seq"),
        F.count_distinct(F.col("uid.did")).alias("devices"),
        F.count_distinct(F.when(uuid != "", uuid)).alias("users"))


def approx_reach(app_log: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct devices per day and city (HyperLogLog sketches).

    Sketches have ``2 ** log_buckets`` buckets at most: small groups are counted exactly, and 14
    keeps large ones well inside a 5% error. Null and empty cities form one group ``''``.
    """
    city = F.coalesce(F.col("geo_info.city"), F.lit(""))
    return (app_log.select("dt", city.alias("city"), F.col("uid.did").alias("did"))
            .groupBy("dt", "city")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("did", log_buckets)), F.lit(0)).cast("double").alias("devices")))


def quality_report(app_log: DataFrame) -> DataFrame:
    """Per log day: copies, missing ids, tracking-off ids, zero and off-day client times."""
    submit = F.col("log_time.submit")
    adid = F.col("uid.adid")
    submit_day = F.floor(submit / SECONDS_PER_DAY)
    arrival_day = F.floor(F.unix_micros("arrival_ts") / (SECONDS_PER_DAY * 1_000_000))
    return app_log.groupBy("dt").agg(
        F.count("*").alias("rows"),
        (F.count("*") - F.count_distinct("seq")).alias("copies"),
        F.count_if(F.col("uid.did").isNull()).alias("null_did"),
        F.count_if(adid.isNull()).alias("null_adid"),
        F.count_if(adid == TRACKING_OFF_ADID).alias("tracking_off"),
        F.count_if(submit == 0).alias("zero_submit"),
        F.count_if((submit != 0) & (submit_day != arrival_day)).alias("off_day"))


def dedupe(app_log: DataFrame) -> DataFrame:
    """One row per server sequence, flattened; re-sent records with a new sequence stay."""
    return flat_log(app_log, *FLAT_LOG_COLUMNS).dropDuplicates(["seq"])


def hashed_devices(app_log: DataFrame) -> DataFrame:
    """Distinct non-null device ids with their lower-case MD5 digests."""
    dids = app_log.select(F.col("uid.did").alias("did")).where(F.col("did").isNotNull()).distinct()
    return dids.select("did", md5_hex(F.col("did")).alias("digest"))


# --- jobs ---------------------------------------------------------------------------------------

def daily_active_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct sequences, devices and logged-in users per log day."""
    return daily_activity(read_table(spark, folder, "app_log"))


def approx_daily_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices per log day and city."""
    return approx_reach(read_table(spark, folder, "app_log"))


def log_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copies, missing ids, tracking-off ids, zero and off-day client times per log day."""
    return quality_report(read_table(spark, folder, "app_log"))


def dedupe_app_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log with exact copies dropped, flattened and written partitioned by day."""
    return write_parquet(dedupe(read_table(spark, folder, "app_log")),
                         new_work_dir(spark, "app_log_clean"), partition_by=["dt"])


def hash_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct device id with its lower-case MD5 digest."""
    return hashed_devices(read_table(spark, folder, "app_log"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

DAILY_ACTIVE_DEVICES_SQL = """
SELECT dt, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
       count(DISTINCT uid.did) AS devices,
       count(DISTINCT uid.uuid) FILTER (WHERE uid.uuid <> '') AS users
FROM app_log GROUP BY dt
"""

LOG_QUALITY_REPORT_SQL = """
SELECT dt, count(*) AS rows, count(*) - count(DISTINCT seq) AS copies,
       count(*) FILTER (WHERE uid.did IS NULL) AS null_did,
       count(*) FILTER (WHERE uid.adid IS NULL) AS null_adid,
       count(*) FILTER (WHERE uid.adid = '00000000-0000-0000-0000-000000000000') AS tracking_off,
       count(*) FILTER (WHERE log_time.submit = 0) AS zero_submit,
       count(*) FILTER (WHERE log_time.submit <> 0
                        AND floor(log_time.submit / 86400) <> floor(epoch_us(arrival_ts) / 86400000000))
         AS off_day
FROM app_log GROUP BY dt
"""

DEDUPE_APP_LOG_SQL = """
SELECT DISTINCT seq, arrival_ts, uid.did AS did, uid.uuid AS uuid, uid.adid AS adid, event,
       geo_info.city AS city, log_time.submit AS submit, phone_meta.os AS os,
       app_meta.channel AS channel, app_meta.app_name AS app_name, dt
FROM app_log
"""

HASH_IDS_SQL = """
SELECT DISTINCT uid.did AS did, md5(uid.did) AS digest FROM app_log WHERE uid.did IS NOT NULL
"""

# Exact counts the approximate reach is checked against.
EXACT_DAILY_REACH_SQL = """
SELECT dt, coalesce(geo_info.city, '') AS city, count(DISTINCT uid.did) AS devices
FROM app_log GROUP BY 1, 2
"""
