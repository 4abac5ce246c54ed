"""The daily full copies of the device snapshot as one compact history.

Most devices are the same from one day to the next. The history keeps one row for as long as a
device's state lasts, and gives back the snapshot of any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table

STATE = ("did", "city", "last_date", "is_new")


def device_history(snapshots: DataFrame) -> DataFrame:
    """One row per state and unbroken run of snapshot days that hold it, from ``valid_from`` to ``valid_to``.

    Only days with a snapshot count, so a missing one breaks no run. A device with several states on
    one day has a row for each; repeated rows change nothing. The days of a state are collected in the
    aggregate, combined before the shuffle: at most one number per snapshot day.
    """
    days = sorted(row.dt for row in snapshots.select("dt").distinct().collect())
    numbered = snapshots.sparkSession.createDataFrame(list(enumerate(days)), "number int, dt int")
    rows = snapshots.select(F.col("uid.did").alias("did"), F.col("geo_info.city").alias("city"),
                            "last_date", "is_new", "dt").join(F.broadcast(numbered), "dt")
    held = rows.groupBy(*STATE).agg(F.sort_array(F.collect_set(F.struct("number", "dt"))).alias("held"))

    def no_neighbour(step: int):
        """Whether a state's day has no other one right before (-1) or after it (1)."""
        return lambda day, i: F.coalesce(F.get("held", i + step)["number"] != day["number"] + step, F.lit(True))

    runs = F.arrays_zip(F.filter("held", no_neighbour(-1)).alias("first"), F.filter("held", no_neighbour(1)).alias("last"))
    return held.select(*STATE, F.explode(runs).alias("run")).select(
        *STATE, F.col("run.first.dt").alias("valid_from"), F.col("run.last.dt").alias("valid_to"))


def snapshot_of(history: DataFrame, day: int) -> DataFrame:
    """The distinct rows of one day's snapshot."""
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to") >= day)).select(*STATE)


def device_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The device snapshots of all days, written as a history table sorted by device."""
    return write_parquet(device_history(read_table(spark, folder, "device_daily")),
                         new_work_dir(spark, "device_history"), sort_by=["did", "valid_from"])


DEVICE_HISTORY_SQL = """
WITH n AS (SELECT dt, row_number() OVER (ORDER BY dt) AS i FROM (SELECT DISTINCT dt FROM device_daily)),
s AS (SELECT DISTINCT uid.did AS did, geo_info.city AS city, last_date, is_new, dt, i FROM device_daily JOIN n USING (dt)),
r AS (SELECT *, i - row_number() OVER (PARTITION BY did, city, last_date, is_new ORDER BY i) AS run FROM s)
SELECT did, city, last_date, is_new, min(dt) AS valid_from, max(dt) AS valid_to
FROM r GROUP BY did, city, last_date, is_new, run
"""
