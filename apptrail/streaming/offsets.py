"""Offset bookkeeping for message streams: per-partition bounds and resumption.

A consumer restarted with saved offsets starts each topic partition from its saved offset when
that offset lies within ``[earliest, latest]``; an offset outside moves to the end named by the
reset policy, and a partition with no saved offset starts at that end too. ``latest`` is the
greatest offset plus one. Structured Streaming jobs keep offsets in their checkpoint; this is
for reading a message table from externally saved positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

PARTITION = ["topic", "partition"]


def offset_bounds(messages: DataFrame) -> DataFrame:
    """Per topic partition: earliest, latest (+1), message count, gaps and total value bytes."""
    agg = messages.groupBy(*PARTITION).agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("latest"),
        F.count("*").alias("messages"),
        F.sum(F.octet_length("value")).alias("bytes"))
    return agg.select(*PARTITION, "earliest", "latest", "messages",
                      (F.col("latest") - F.col("earliest") - F.col("messages")).alias("gaps"),
                      F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))


def start_offsets(bounds: DataFrame, saved: DataFrame, policy: str = "earliest") -> DataFrame:
    """Start offset per topic partition from saved ``(topic, partition, offset)`` rows."""
    if policy not in ("earliest", "latest"):
        raise ValueError("policy must be 'earliest' or 'latest'")
    reset = F.col("earliest") if policy == "earliest" else F.col("latest")
    saved = saved.select(*PARTITION, F.col("offset").alias("saved"))
    joined = bounds.join(saved, PARTITION, "left")
    in_range = F.col("saved").between(F.col("earliest"), F.col("latest"))
    start = F.when(F.col("saved").isNotNull() & in_range, F.col("saved")).otherwise(reset)
    return joined.select(*PARTITION, start.alias("start"))


def unread(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset.

    ``starts`` has one row per topic partition, so it is broadcast and no message is shuffled.
    """
    return (messages.join(F.broadcast(starts), PARTITION)
            .where(F.col("offset") >= F.col("start")).drop("start"))


def stream_offset_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest offsets, messages, gaps and bytes per topic partition."""
    return offset_bounds(read_table(spark, folder, "log_messages"))


STREAM_OFFSET_BOUNDS_SQL = """
SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS latest,
       count(*) AS messages, max("offset") + 1 - min("offset") - count(*) AS gaps,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM log_messages GROUP BY topic, partition
"""
