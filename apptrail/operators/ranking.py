"""Distributed positions in a total order.

``row_number()`` over an unpartitioned window moves every row into one task. Here rows are
range-partitioned on the order instead: each task numbers its own contiguous slice, the
per-slice counts (one row per slice, so their number is bounded by the partition count) give
each slice its starting offset, and a broadcast join of those offsets adds them back. Ties in
the order keep all rows, each with its own position.

The sliced rows are written once to a table in the checkpoint folder before they are numbered
and counted: both steps must see the same slice of every row, and re-running the range shuffle
(after an executor loss, or upstream of a Python stage) is not guaranteed to reproduce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize


def row_positions(df: DataFrame, order: Sequence[str], partition_by: Sequence[str] = (),
                  slices: int | None = None, out_col: str = "pos") -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ``order`` within its group."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by) + list(order)
    ranged = materialize(
        df.repartitionByRange(n, *keys).withColumn("__slice", F.spark_partition_id()), "slices")
    group_slice = list(partition_by) + ["__slice"]
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*group_slice).orderBy(*order)) - 1)
    counts = ranged.groupBy(*group_slice).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*partition_by).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_slice,
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (local.join(F.broadcast(offsets), group_slice)
            .withColumn(out_col, F.col("__offset") + F.col("__local"))
            .drop("__slice", "__local", "__offset"))
