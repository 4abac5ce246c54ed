"""Bulk operations on the user wide-column store (``user_cells``).

Profile rows are keyed ``user-<userid>`` with families ``information`` (username, age, gender)
and ``contact`` (phone, email); metric rows are keyed ``<userid>_<yyyyMMdd>``. Each job is a
bulk form of a single-key client call: compaction, record view, JSON lookup, cell lookup, range
scan and deletes. Results that replace the store are written to a new location, never over the
files being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells, keyed
from ..session import new_work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table

PROFILE_PREFIX = "user-"
PROFILE_COLUMNS = {
    "username": ("information", "username"),
    "age": ("information", "age"),
    "gender": ("information", "gender"),
    "phone": ("contact", "phone"),
    "email": ("contact", "email"),
}


def profiles(store: DataFrame) -> DataFrame:
    """User profiles as records: one row per ``user-`` row with its known qualifiers."""
    rows = store.where(F.col("row_key").startswith(PROFILE_PREFIX))
    pivot = cells.pivot_cells(cells.compact(rows), PROFILE_COLUMNS)
    return pivot.select("row_key", F.substring("row_key", len(PROFILE_PREFIX) + 1, 1 << 30)
                        .alias("id"), *PROFILE_COLUMNS)


def profile_keys(registrations: DataFrame) -> DataFrame:
    """Profile row keys of the accounts."""
    return registrations.select(cells.profile_key(F.col("id")).alias("row_key"))


def cell_requests(registrations: DataFrame, metric_day: int) -> DataFrame:
    """Two requests per account: its risk score on ``metric_day`` and its profile phone."""
    kinds = F.array(
        F.struct(cells.metric_key(F.col("id"), metric_day).alias("row_key"),
                 F.lit("user").alias("family"), F.lit("risk_score").alias("qualifier")),
        F.struct(cells.profile_key(F.col("id")).alias("row_key"),
                 F.lit("contact").alias("family"), F.lit("phone").alias("qualifier")))
    return registrations.select(F.explode(kinds).alias("r")).select("r.*")


# --- jobs ---------------------------------------------------------------------------------------

def compact_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """The store with only the winning put of every cell, written to a new location."""
    compacted = cells.compact(read_table(spark, folder, "user_cells"))
    return write_parquet(compacted, new_work_dir(spark, "compact_cells"), sort_by=cells.CELL)


def cells_to_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """User profiles of the store as records."""
    return profiles(read_table(spark, folder, "user_cells"))


def lookup_rows_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """The profile row of every account as one JSON object with a hit flag."""
    keys = profile_keys(read_table(spark, folder, "registrations"))
    return cells.rows_as_json(read_table(spark, folder, "user_cells"), keys)


def lookup_cells_job(spark: SparkSession, folder: str, metric_day: int = 20240313) -> DataFrame:
    """Each account's risk score of a day and profile phone, null when absent."""
    requests = cell_requests(read_table(spark, folder, "registrations"), metric_day)
    return cells.lookup(read_table(spark, folder, "user_cells"), requests)


def scan_cells_job(spark: SparkSession, folder: str, start: str = "1", end: str = "2") -> DataFrame:
    """Latest cells of the rows whose keys fall in [start, end), in key order."""
    return cells.scan(read_table(spark, folder, "user_cells"), start, end)


def delete_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the profiles of accounts with an unusable creation time and every
    ``information:phone`` put, writing the remaining store to a new location."""
    regs = read_table(spark, folder, "registrations")
    doomed = profile_keys(regs.where(F.col("create_time") == "0000-00-00 00:00:00"))
    store = read_table(spark, folder, "user_cells")
    remaining = cells.delete_columns(cells.delete_rows(store, doomed), [("information", "phone")])
    return write_parquet(remaining, new_work_dir(spark, "delete_cells"))


def delete_matching_job(spark: SparkSession, folder: str, pattern: str = r"%\_20240308") -> DataFrame:
    """Expire one day of metric rows: drop every put whose key matches a LIKE pattern."""
    store = read_table(spark, folder, "user_cells")
    remaining = keyed.delete_matching(store, "row_key", pattern)
    return write_parquet(remaining, new_work_dir(spark, "delete_matching"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

_LATEST = """
latest AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, value DESC) AS rn FROM user_cells)
  WHERE rn = 1)
"""

COMPACT_CELLS_SQL = f"WITH {_LATEST} SELECT row_key, family, qualifier, value, version FROM latest"

CELLS_TO_ROWS_SQL = f"""
WITH {_LATEST}
SELECT row_key, substr(row_key, 6) AS id,
       max(CASE WHEN family = 'information' AND qualifier = 'username' THEN value END) AS username,
       max(CASE WHEN family = 'information' AND qualifier = 'age' THEN value END) AS age,
       max(CASE WHEN family = 'information' AND qualifier = 'gender' THEN value END) AS gender,
       max(CASE WHEN family = 'contact' AND qualifier = 'phone' THEN value END) AS phone,
       max(CASE WHEN family = 'contact' AND qualifier = 'email' THEN value END) AS email
FROM latest WHERE starts_with(row_key, 'user-') GROUP BY row_key
"""

LOOKUP_ROWS_JSON_SQL = f"""
WITH {_LATEST},
keys AS (SELECT DISTINCT 'user-' || id AS row_key FROM registrations),
byq AS (
  SELECT row_key, qualifier, value FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.row_key, l.qualifier ORDER BY l.family DESC) rn
    FROM latest l JOIN keys USING (row_key)) WHERE rn = 1),
body AS (
  SELECT row_key,
         string_agg(to_json(qualifier) || ':' || to_json(value), ',' ORDER BY qualifier) AS members
  FROM byq GROUP BY row_key)
SELECT k.row_key,
       CASE WHEN b.members IS NULL THEN '{{"id":' || to_json(k.row_key) || ',"isHit":"false"}}'
            ELSE '{{"id":' || to_json(k.row_key) || ',' || b.members || ',"isHit":"true"}}' END AS json
FROM keys k LEFT JOIN body b USING (row_key)
"""

LOOKUP_CELLS_SQL = f"""
WITH {_LATEST},
req AS (
  SELECT id || '_20240313' AS row_key, 'user' AS family, 'risk_score' AS qualifier FROM registrations
  UNION ALL
  SELECT 'user-' || id, 'contact', 'phone' FROM registrations)
SELECT r.row_key, r.family, r.qualifier, l.value
FROM req r LEFT JOIN latest l USING (row_key, family, qualifier)
"""

SCAN_CELLS_SQL = f"""
WITH {_LATEST}
SELECT row_key, family, qualifier, value, version FROM latest
WHERE row_key >= '1' AND row_key < '2'
"""

DELETE_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version FROM user_cells
WHERE row_key NOT IN (SELECT 'user-' || id FROM registrations
                      WHERE create_time = '0000-00-00 00:00:00')
  AND NOT (family = 'information' AND qualifier = 'phone')
"""

DELETE_MATCHING_SQL = r"""
SELECT row_key, family, qualifier, value, version FROM user_cells
WHERE NOT coalesce(row_key LIKE '%\_20240308' ESCAPE '\', false)
"""
