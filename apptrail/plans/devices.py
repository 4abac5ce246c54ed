"""Device-level jobs: the daily snapshot roll, set membership and push-client OS refresh.

Per-device "first" and "latest" rows are ``min_by``/``max_by`` aggregates with an ordering
struct, which Spark combines map-side, so a heavy device does not pile its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..operators import keyed
from ..session import new_work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table, scan_days


def roll_snapshot(device_daily: DataFrame, app_log: DataFrame, cfg: RunConfig) -> DataFrame:
    """The snapshot for the run day from yesterday's snapshot and today's log.

    Old devices keep their city (a value other than ``'unknown'`` preferred, then the smallest)
    and greatest ``last_date``; devices seen today get ``last_date = D``; new devices take the
    city of their earliest located row, else ``'unknown'``.
    """
    d = cfg.run_day
    city = F.col("geo_info.city")
    old = (scan_days(device_daily, cfg.before(1))
           .groupBy(F.col("uid.did").alias("did"))
           .agg(F.coalesce(F.min(F.when(city != "unknown", city)), F.min(city)).alias("o_city"),
                F.max("last_date").alias("o_last"), F.lit(True).alias("o_hit")))
    located = city.isNotNull() & (city != "")
    seen = (scan_days(app_log, d)
            .where(F.col("uid.did").isNotNull() & (F.col("uid.did") != ""))
            .groupBy(F.col("uid.did").alias("did"))
            .agg(F.min_by(city, F.when(located, F.struct("arrival_ts", "seq"))).alias("s_city"),
                 F.lit(True).alias("s_hit")))
    joined = old.join(seen, "did", "full")
    return joined.select(
        "did",
        F.when(F.col("o_hit"), F.col("o_city"))
        .otherwise(F.coalesce(F.col("s_city"), F.lit("unknown"))).alias("city"),
        F.when(F.col("s_hit"), F.lit(d)).otherwise(F.col("o_last")).cast("int").alias("last_date"),
        (F.coalesce(F.col("s_hit"), F.lit(False)) & F.col("o_hit").isNull()).alias("is_new"),
        F.lit(d).cast("int").alias("dt"))


def todays_membership(app_log: DataFrame, account_devices: DataFrame, push_clients: DataFrame,
                      run_day: int) -> DataFrame:
    """Today's devices tested against the bound-device and push-reachable sets."""
    ids = (scan_days(app_log, run_day).select(F.col("uid.did").alias("did"))
           .where(F.col("did").isNotNull()))
    usable = F.col("did").isNotNull() & (F.col("did") != "NULL")
    sets = (account_devices.where(usable).select(F.lit("bound").alias("set_name"), "did")
            .unionByName(push_clients.where(usable).select(F.lit("push").alias("set_name"), "did")))
    return keyed.membership(ids, sets, ["bound", "push"])


def latest_os(app_log: DataFrame) -> DataFrame:
    """Per device, the OS code of its latest row with a known OS, as decimal text."""
    os_ = F.col("phone_meta.os")
    known = os_.isNotNull() & (os_ != 0)
    return (app_log.where(F.col("uid.did").isNotNull())
            .groupBy(F.col("uid.did").alias("did"))
            .agg(F.max_by(os_, F.when(known, F.struct("arrival_ts", "seq"))).alias("os_code"))
            .where(F.col("os_code").isNotNull())
            .select("did", F.col("os_code").cast("string").alias("new_os")))


def refresh_client_os(push_clients: DataFrame, app_log: DataFrame) -> DataFrame:
    """Push clients with the OS of their device's latest log row; others unchanged."""
    changes = latest_os(app_log)
    return keyed.update_columns(push_clients.select("cid", "did", "os", "cid_type"), changes,
                                "did", {"os": "new_os"})


# --- jobs ---------------------------------------------------------------------------------------

def roll_device_snapshot_job(spark: SparkSession, folder: str,
                             config: RunConfig = RunConfig()) -> DataFrame:
    """The next daily device snapshot, written as partition dt of a new table."""
    snap = roll_snapshot(read_table(spark, folder, "device_daily"),
                         read_table(spark, folder, "app_log"), config)
    return write_parquet(snap, new_work_dir(spark, "device_daily_next"), partition_by=["dt"])


def set_membership_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Today's devices tested against the bound-device and push-reachable sets."""
    return todays_membership(read_table(spark, folder, "app_log"),
                             read_table(spark, folder, "account_devices"),
                             read_table(spark, folder, "push_clients"), config.run_day)


def update_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Push clients with their OS refreshed from each device's latest log row, written to a new
    table.
    """
    updated = refresh_client_os(read_table(spark, folder, "push_clients"),
                                read_table(spark, folder, "app_log"))
    return write_parquet(updated, new_work_dir(spark, "push_clients_updated"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

ROLL_DEVICE_SNAPSHOT_SQL = """
WITH old AS (
  SELECT uid.did AS did,
         coalesce(min(CASE WHEN geo_info.city <> 'unknown' THEN geo_info.city END),
                  min(geo_info.city)) AS city,
         max(last_date) AS last_date
  FROM device_daily WHERE dt = 20240313 GROUP BY uid.did),
seen AS (SELECT DISTINCT uid.did AS did FROM app_log
         WHERE dt = 20240314 AND uid.did IS NOT NULL AND uid.did <> ''),
firstcity AS (
  SELECT did, city FROM (
    SELECT uid.did AS did, geo_info.city AS city,
           row_number() OVER (PARTITION BY uid.did ORDER BY arrival_ts, seq) AS rn
    FROM app_log WHERE dt = 20240314 AND uid.did IS NOT NULL AND uid.did <> ''
      AND geo_info.city IS NOT NULL AND geo_info.city <> '') WHERE rn = 1)
SELECT coalesce(o.did, s.did) AS did,
       CASE WHEN o.hit THEN o.city ELSE coalesce(f.city, 'unknown') END AS city,
       CAST(CASE WHEN s.did IS NOT NULL THEN 20240314 ELSE o.last_date END AS INTEGER) AS last_date,
       (s.did IS NOT NULL AND o.hit IS NULL) AS is_new,
       CAST(20240314 AS INTEGER) AS dt
FROM (SELECT *, true AS hit FROM old) o FULL JOIN seen s ON o.did = s.did
LEFT JOIN firstcity f ON f.did = s.did
"""

SET_MEMBERSHIP_SQL = """
WITH ids AS (SELECT DISTINCT uid.did AS did FROM app_log WHERE dt = 20240314 AND uid.did IS NOT NULL),
sets AS (SELECT 'bound' AS set_name, did FROM account_devices WHERE did IS NOT NULL AND did <> 'NULL'
         UNION SELECT 'push', did FROM push_clients WHERE did IS NOT NULL AND did <> 'NULL')
SELECT did, 'bound' AS set_name, did IN (SELECT did FROM sets WHERE set_name = 'bound') AS member
FROM ids
UNION ALL
SELECT did, 'push', did IN (SELECT did FROM sets WHERE set_name = 'push') FROM ids
"""

UPDATE_ROWS_SQL = """
WITH ch AS (
  SELECT did, os FROM (
    SELECT uid.did AS did, phone_meta.os AS os,
           row_number() OVER (PARTITION BY uid.did ORDER BY arrival_ts DESC, seq DESC) AS rn
    FROM app_log WHERE uid.did IS NOT NULL AND phone_meta.os IS NOT NULL AND phone_meta.os <> 0)
  WHERE rn = 1)
SELECT p.cid, p.did, coalesce(CAST(ch.os AS VARCHAR), p.os) AS os, p.cid_type
FROM push_clients p LEFT JOIN ch ON p.did = ch.did
"""


# --- new-device retention -------------------------------------------------------------------

RETENTION_DAYS = (1, 3, 7)


def new_device_retention(device_daily: DataFrame, offsets=RETENTION_DAYS) -> DataFrame:
    """Per first-seen day: new devices, and how many of them were active ``k`` days later.

    A device is new on the snapshot day where ``is_new`` is true and active on a day whose
    snapshot has ``last_date = dt``. A later day beyond the newest snapshot gives null rather
    than 0, since its activity is not known yet. Two shuffles on the device id (new devices,
    active days) and a final aggregate per first day.
    """
    did = F.col("uid.did")
    new = (device_daily.where(F.col("is_new") & did.isNotNull())
           .select(did.alias("did"), F.col("dt").alias("first_day")).distinct())
    active = (device_daily.where((F.col("last_date") == F.col("dt")) & did.isNotNull())
              .select(did.alias("did"), F.col("dt").alias("day")).distinct())
    newest = device_daily.agg(F.max("dt")).scalar()
    first = F.to_date(F.col("first_day").cast("string"), "yyyyMMdd")
    targets = new.select(
        "did", "first_day",
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"),
                                     F.date_format(F.date_add(first, k), "yyyyMMdd")
                                     .cast("int").alias("day")) for k in offsets])).alias("t"))
    hits = (targets.select("did", "first_day", "t.k", "t.day")
            .join(active.withColumn("hit", F.lit(1)), ["did", "day"], "left"))
    counts = hits.groupBy("first_day").agg(
        F.count_distinct("did").alias("new_devices"),
        *[F.when(F.date_format(F.date_add(first, k), "yyyyMMdd").cast("int") <= newest,
                 F.count_if((F.col("k") == k) & F.col("hit").isNotNull()))
          .alias(f"retained_d{k}") for k in offsets])
    return counts.select("first_day", "new_devices",
                         *[F.col(f"retained_d{k}").cast("bigint").alias(f"retained_d{k}")
                           for k in offsets])


def new_device_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """New devices per first-seen day and how many were active again 1, 3 and 7 days later."""
    return new_device_retention(read_table(spark, folder, "device_daily"))


NEW_DEVICE_RETENTION_SQL = """
WITH new AS (SELECT DISTINCT uid.did AS did, dt AS first_day FROM device_daily
             WHERE is_new AND uid.did IS NOT NULL),
active AS (SELECT DISTINCT uid.did AS did, dt AS day FROM device_daily
           WHERE last_date = dt AND uid.did IS NOT NULL),
newest AS (SELECT max(dt) AS m FROM device_daily),
t AS (SELECT n.did, n.first_day, k.k,
             CAST(strftime(strptime(CAST(n.first_day AS VARCHAR), '%Y%m%d') + to_days(k.k), '%Y%m%d')
                  AS INTEGER) AS day
      FROM new n, (VALUES (1), (3), (7)) k(k))
SELECT t.first_day, count(DISTINCT t.did) AS new_devices,
       CASE WHEN max(CASE WHEN t.k = 1 THEN t.day END) <= (SELECT m FROM newest)
            THEN count(*) FILTER (WHERE t.k = 1 AND a.did IS NOT NULL) END AS retained_d1,
       CASE WHEN max(CASE WHEN t.k = 3 THEN t.day END) <= (SELECT m FROM newest)
            THEN count(*) FILTER (WHERE t.k = 3 AND a.did IS NOT NULL) END AS retained_d3,
       CASE WHEN max(CASE WHEN t.k = 7 THEN t.day END) <= (SELECT m FROM newest)
            THEN count(*) FILTER (WHERE t.k = 7 AND a.did IS NOT NULL) END AS retained_d7
FROM t LEFT JOIN active a ON a.did = t.did AND a.day = t.day
GROUP BY t.first_day
"""
