"""Reading the warehouse tables.

Tables are Parquet, one folder or file per table. Readers return lazy DataFrames so Catalyst
can push ``dt`` filters and column pruning into the scan; jobs select the columns they need
right after reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables of the app analytics warehouse.
WAREHOUSE_TABLES = (
    "app_log", "device_daily", "user_daily", "registrations", "account_devices", "sign_ins",
    "risk_results", "push_clients", "log_messages", "relay_messages", "user_cells", "run_ledger",
)


def table_path(folder: str, name: str) -> str:
    """Location of a warehouse table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one warehouse table stored as ``<folder>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(table_path(folder, name))


def scan_days(df: DataFrame, first: int, last: int | None = None, column: str = "dt") -> DataFrame:
    """Rows of a day-partitioned table with ``first <= dt <= last`` (one day when ``last`` is None).

    The bounds are int literals of the column's own type, so the filter reaches the Parquet scan
    as a pushed filter (and prunes partitions on a partitioned layout).
    """
    if last is None:
        return df.where(F.col(column) == F.lit(first))
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))


def valid_id(c: Column) -> Column:
    """True for an id that counts: not null and not the sentinels ``''`` or ``'NULL'``."""
    return c.isNotNull() & ~c.isin("", "NULL")


# Flat names of the nested raw-log fields.
LOG_FIELDS = {
    "did": "uid.did",
    "uuid": "uid.uuid",
    "adid": "uid.adid",
    "city": "geo_info.city",
    "submit": "log_time.submit",
    "os": "phone_meta.os",
    "channel": "app_meta.channel",
    "app_name": "app_meta.app_name",
}


def flat_log(app_log: DataFrame, *names: str) -> DataFrame:
    """Project the raw log to flat columns; nested pruning keeps only those leaves in the scan."""
    cols = []
    for name in names:
        source = LOG_FIELDS.get(name, name)
        cols.append(F.col(source).alias(name))
    return app_log.select(*cols)
