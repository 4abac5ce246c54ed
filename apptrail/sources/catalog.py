"""Catalog-level jobs: running caller SQL over the warehouse and the table census.

The census lists the tables of a database that carry a chosen property, counts each one and
sums the bytes of its data files, then upserts the rows into a census table keyed by
``<db>.<table>``. Table names and properties are catalog metadata, so they are read on the
driver; every count and size is a Spark job over the table's own files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keyed import upsert
from .tables import WAREHOUSE_TABLES, read_table

CENSUS_SCHEMA = "tablename string, count bigint, quota bigint"


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
            args: Mapping | None = None) -> DataFrame:
    """Run ``sql`` with ``tables`` as temporary views and return every column.

    Spark resolves the query at once, so the views are gone afterwards, and the caller's own
    temporary views of these names are back.
    """
    own = {view.viewName: spark.table(view.viewName) for view in spark.sql("SHOW VIEWS").collect()
           if view.isTemporary and view.viewName in tables}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql, args=dict(args) if args else None)
    finally:
        for name in tables:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def tables_with_property(spark: SparkSession, database: str, key: str, value: str) -> list[str]:
    """Tables of ``database`` whose property ``key`` equals ``value``."""
    names = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        full = f"{database}.{t.name}"
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
        if props.get(key) == value:
            names.append(full)
    return sorted(names)


def data_bytes(spark: SparkSession, location: str) -> int:
    """Total bytes of the data files under a location (hidden and ``_`` files excluded)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(location).select("length"))
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"{table} has no location")


def census_rows(spark: SparkSession, database: str, key: str = "_preferformat",
                value: str = "lucene") -> DataFrame:
    """``(tablename, count, quota)`` for each table carrying the property; ``-1`` when a count
    fails."""
    rows = []
    for table in tables_with_property(spark, database, key, value):
        try:
            count = spark.table(table).count()
        except Exception:
            count = -1
        rows.append((table, count, data_bytes(spark, table_location(spark, table))))
    return spark.createDataFrame(rows, CENSUS_SCHEMA)


def update_census(spark: SparkSession, census: DataFrame, database: str, output: str,
                  key: str = "_preferformat", value: str = "lucene") -> DataFrame:
    """Upsert the census rows into ``census`` by ``tablename``; the result goes to ``output``."""
    merged = upsert(census.select("tablename", "count", "quota"),
                    census_rows(spark, database, key, value), "tablename")
    merged.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


DAILY_EVENTS_SQL = """
SELECT dt, event, count(*) AS rows, count(DISTINCT uid.did) AS devices
FROM app_log GROUP BY dt, event
"""


def sql_query_job(spark: SparkSession, folder: str, sql: str = DAILY_EVENTS_SQL) -> DataFrame:
    """Caller SQL over every warehouse table; by default the daily events per code."""
    tables = {name: read_table(spark, folder, name) for name in WAREHOUSE_TABLES}
    return run_sql(spark, sql, tables)
