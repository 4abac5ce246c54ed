"""Daily regional push job: tag every push client with a region code.

1. From yesterday's log rows with a city, the earliest row per advertising id (null ids form
   one group), ties broken by ``(did, city)`` with nulls first; its city cut to four characters.
2. From the snapshot of two days ago, distinct ``(did, city)`` with a known city, kept whole.
3. Full join on ``did``, preferring step 1; then inner join to the push clients.

Step 1 is ``min(struct(submit, did, city))`` per advertising id, a partial aggregate: the
tracking-off id and the null group, which hold a large share of all rows, are reduced on the
map side instead of being sorted into one window partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..session import new_work_dir
from ..sources.tables import read_table, scan_days
from .publish import (create_run_table, drop_expired_partitions, expired_runs, record_run, run_outcome,
                      write_run)

log = logging.getLogger(__name__)


def first_located(app_log: DataFrame, day: int) -> DataFrame:
    """Per advertising id, the device and four-character city of its earliest located row."""
    rows = scan_days(app_log, day).where(
        F.col("geo_info.city").isNotNull() & (F.col("geo_info.city") != ""))
    first = (rows.groupBy(F.col("uid.adid").alias("adid"))
             .agg(F.min(F.struct(F.col("log_time.submit").alias("submit"),
                                 F.col("uid.did").alias("did"),
                                 F.col("geo_info.city").alias("city"))).alias("f")))
    return first.select(F.col("f.did").alias("did"), F.substring("f.city", 1, 4).alias("city"))


def snapshot_cities(device_daily: DataFrame, day: int) -> DataFrame:
    """Distinct devices and known cities of one snapshot day."""
    return (scan_days(device_daily, day)
            .where(F.col("geo_info.city").isNotNull() & (F.col("geo_info.city") != "unknown"))
            .select(F.col("uid.did").alias("did"), F.col("geo_info.city").alias("city"))
            .distinct())


def region_rows(app_log: DataFrame, device_daily: DataFrame, push_clients: DataFrame,
                cfg: RunConfig) -> DataFrame:
    """Joined rows ``(cid, did, cid_type, os, tag)``; repeats kept."""
    log_side = first_located(app_log, cfg.before(1)).select(
        F.col("did").alias("l_did"), F.col("city").alias("l_city"), F.lit(True).alias("l_hit"))
    snap_side = snapshot_cities(device_daily, cfg.before(2)).select(
        F.col("did").alias("s_did"), F.col("city").alias("s_city"))
    merged = log_side.join(snap_side, F.col("l_did") == F.col("s_did"), "full").select(
        F.when(F.col("l_hit"), F.col("l_did")).otherwise(F.col("s_did")).alias("did"),
        F.when(F.col("l_hit"), F.col("l_city")).otherwise(F.col("s_city")).alias("tag"))
    clients = push_clients.select("cid", "did", "cid_type", "os")
    return merged.join(clients, "did").select("cid", "did", "cid_type", "os", "tag")


def region_targets(app_log, device_daily, push_clients, cfg: RunConfig) -> DataFrame:
    """Push clients with their region tag."""
    return region_rows(app_log, device_daily, push_clients, cfg).select(
        "cid", "cid_type", "os", "tag")


def region_sizes(rows: DataFrame) -> DataFrame:
    """Clients (distinct ``cid``) and joined rows per region tag."""
    return rows.groupBy("tag").agg(F.count_distinct("cid").alias("clients"),
                                   F.count("*").alias("rows"))


def _inputs(spark, folder):
    return (read_table(spark, folder, "app_log"), read_table(spark, folder, "device_daily"),
            read_table(spark, folder, "push_clients"))


def region_targets_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Region tag for every push client on the run day, from yesterday's first located log row per
    advertising id or the snapshot city of two days ago.
    """
    return region_targets(*_inputs(spark, folder), config)


def publish_region_targets(spark: SparkSession, folder: str, ledger_path: str, table_path: str,
                           config: RunConfig = RunConfig(), table: str | None = None) -> DataFrame:
    """Run the regional job as a numbered run of service 2 (unpadded ids).

    The run's rows are counted while written; an empty run is reported with status ``'empty'``
    and a warning, and then neither expires old runs nor adds a ledger row. A published run
    is registered in the catalog table ``table``, if one is named, from which every run dated three
    days back or earlier is removed, and appends its ledger row last.
    """
    service, name = 2, "region_targets"
    ledger = spark.read.parquet(ledger_path)
    run = write_run(region_targets_job(spark, folder, config), ledger=ledger,
                    table_path=table_path, service_id=service, run_day=config.run_day,
                    style="plain", table=table)
    if not run["rows"]:
        log.warning("region targets for %s are empty; run skipped",
                                            config.run_day)
    else:
        if table is not None:
            drop_expired_partitions(spark, table, expired_runs(ledger, config.run_day))
        record_run(spark, ledger_path, service, name, run)
    return run_outcome(spark, service, name, run)


def region_targets_run_job(spark: SparkSession, folder: str,
                           config: RunConfig = RunConfig()) -> DataFrame:
    """The regional job as a numbered run over a copy of the ledger: the rows that it wrote."""
    work = new_work_dir(spark, "region_targets_run")
    read_table(spark, folder, "run_ledger").write.parquet(f"{work}/run_ledger")
    columns = ["cid", "cid_type", "os", "tag"]
    table = create_run_table(spark, work, "region_targets", ", ".join(f"{name} string" for name in columns))
    run = publish_region_targets(spark, folder, f"{work}/run_ledger", f"{work}/region_targets",
                                 config, table).first()
    return spark.table(table).where(F.col("task_id") == run.task_id).select(*columns)


def region_audience_sizes_job(spark: SparkSession, folder: str,
                              config: RunConfig = RunConfig()) -> DataFrame:
    """Push clients (distinct) and joined rows reached by each region tag on the run day."""
    return region_sizes(region_rows(*_inputs(spark, folder), config))


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

REGION_ROWS_SQL = """
WITH s1 AS (
  SELECT did, substr(city, 1, 4) AS city FROM (
    SELECT uid.did AS did, geo_info.city AS city,
           row_number() OVER (PARTITION BY uid.adid
                              ORDER BY log_time.submit ASC NULLS FIRST, uid.did ASC NULLS FIRST,
                                       geo_info.city ASC NULLS FIRST) AS rn
    FROM app_log WHERE dt = 20240313 AND geo_info.city IS NOT NULL AND geo_info.city <> '')
  WHERE rn = 1),
s2 AS (SELECT DISTINCT uid.did AS did, geo_info.city AS city FROM device_daily
       WHERE dt = 20240312 AND geo_info.city IS NOT NULL AND geo_info.city <> 'unknown'),
j AS (SELECT CASE WHEN a.hit THEN a.did ELSE b.did END AS did,
             CASE WHEN a.hit THEN a.city ELSE b.city END AS tag
      FROM (SELECT *, true AS hit FROM s1) a FULL JOIN s2 b ON a.did = b.did)
SELECT p.cid, j.did, p.cid_type, p.os, j.tag FROM j JOIN push_clients p ON p.did = j.did
"""

REGION_TARGETS_SQL = f"SELECT cid, cid_type, os, tag FROM ({REGION_ROWS_SQL})"

REGION_AUDIENCE_SIZES_SQL = f"""
SELECT tag, count(DISTINCT cid) AS clients, count(*) AS rows FROM ({REGION_ROWS_SQL}) GROUP BY tag
"""
