"""A wide-column store kept as files, split so that a day's puts rewrite only that day's rows.

Metric rows have keys that end in their day, and lie in one folder per day. All other rows lie
together. Every folder holds one put per cell, the winning one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cells import STORE_COLUMNS, compact, put
from .sinks import materialize, release

SCHEMA = "row_key string, family string, qualifier string, value string, version long, part string"


def store_part(row_key: Column) -> Column:
    """The folder that a row lies in: the day at the end of its key, or ``other``."""
    return F.when(row_key.rlike(r"_[0-9]{8}\z"), F.substring(row_key, -8, 8)).otherwise("other")


def _write(cells: DataFrame, path: str) -> None:
    # Rebalancing gives each folder few files, and splits a folder that is large.
    (cells.withColumn("part", store_part(F.col("row_key"))).hint("rebalance", "part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))


def create_store(cells: DataFrame, path: str) -> None:
    """Write puts as a new store."""
    _write(compact(cells), path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All cells of a store, with the folder ``part`` that they lie in."""
    return spark.read.schema(SCHEMA).parquet(path)


def merge_puts(spark: SparkSession, path: str, puts: DataFrame) -> list[str]:
    """Merge puts into a store, the newest put of a cell winning; returns the folders it rewrote.

    Only folders that hold rows of the puts are read and written. Each is replaced at the end of the
    write, so a failed merge leaves the store as it was.
    """
    new = materialize(puts.select(*STORE_COLUMNS), "store_puts")
    parts = sorted(row.part for row in new.select(store_part(F.col("row_key")).alias("part")).distinct().collect())
    if parts:
        _write(put(read_store(spark, path).where(F.col("part").isin(parts)), new), path)
    release(new)
    return parts
