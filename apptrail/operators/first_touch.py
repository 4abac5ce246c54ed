"""First-touch acquisition attribution.

Rule, per device id (exact text): emit a fact when the device is unseen, and emit again when
its stored channel is unknown (``'-1'``) and a later eligible record carries a known one;
emitting stores the channel and the state never expires. A device therefore gives at most two
facts: its first eligible record and, if that had no channel, its first record with one.

Batch form: two ``min_by`` aggregates per device (first record; first record with a known
channel) over an ordering struct. Spark combines them map-side, so the result is exact for
any input order and a heavy device is reduced before the shuffle.

Stream form: each micro-batch is reduced to the same two records per device, and a state that
never expires lets each of them pass once. A later first record is dropped as the device is known,
and a later record with a channel as the device already had one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ATTRIBUTION_EVENT_CODES
from ..functions.text import uuid_of
from ..functions.timefmt import epoch_seconds, utc_minute_key

UNKNOWN_CHANNEL = "-1"
STREAM_ORDER = ["timestamp", "topic", "partition", "offset", "record_index"]
LOG_ORDER = ["arrival_ts", "seq"]
FACT_FIELDS = ["create_time", "os", "channel", "app_name"]


def eligible_events(records: DataFrame, ts_col: str, event: Column | None = None) -> DataFrame:
    """Eligible records with their fact fields.

    ``records`` has flat ``did, event, submit, os, channel, app_name`` and the arrival
    timestamp ``ts_col``. The event code must be an attribution event; the event time is the
    client time ``submit`` (seconds), or the arrival time when it is 0, and must fall on the
    arrival's UTC day. An empty channel becomes ``'-1'``; numbers become decimal text.
    """
    code = F.col("event") if event is None else event
    arrival = epoch_seconds(F.col(ts_col))
    t = F.when(F.col("submit") == 0, arrival).otherwise(F.col("submit"))
    same_day = F.floor(t / 86400) == F.floor(arrival / 86400)
    return (records.where(code.isin(*ATTRIBUTION_EVENT_CODES) & same_day)
            .withColumn("create_time", utc_minute_key(t))
            .withColumn("os", F.col("os").cast("string"))
            .withColumn("channel", F.when(F.col("channel") == "", F.lit(UNKNOWN_CHANNEL))
                        .otherwise(F.col("channel")))
            .withColumn("app_name", F.col("app_name").cast("string")))


def fact_uuid() -> Column:
    """Id of a fact, determined by its create time, OS, channel, device and app."""
    return uuid_of(F.col("create_time"), F.col("os"), F.col("channel"), F.col("userdid"),
                   F.col("app_name"))


def facts_columns(correct_channel: bool) -> list[str]:
    """Output columns of the facts, with or without channel correction."""
    if correct_channel:
        return ["create_time", "uuid", "os", "channel", "userdid", "app_name"]
    return ["did", "create_time", "os", "channel", "app_name"]


def _finish(emitted: DataFrame, correct_channel: bool) -> DataFrame:
    if not correct_channel:
        return emitted.select(*facts_columns(False))
    return (emitted.withColumnRenamed("did", "userdid").withColumn("uuid", fact_uuid())
            .select(*facts_columns(True)))


def first_touch_batch(events: DataFrame, order: Sequence[str],
                      correct_channel: bool = True) -> DataFrame:
    """Facts of a whole table of eligible events (see the module rule)."""
    key = F.struct(*order)
    fact = F.struct(*FACT_FIELDS)
    per_device = events.groupBy("did").agg(
        F.min_by(fact, key).alias("first"),
        F.min_by(fact, F.when(F.col("channel") != UNKNOWN_CHANNEL, key)).alias("known"))
    if correct_channel:
        second = F.when((F.col("first.channel") == UNKNOWN_CHANNEL) & F.col("known").isNotNull(),
                        F.col("known"))
        emitted = per_device.select("did", F.explode(F.array("first", second)).alias("f"))
        emitted = emitted.where(F.col("f").isNotNull())
    else:
        emitted = per_device.select("did", F.col("first").alias("f"))
    return _finish(emitted.select("did", "f.*"), correct_channel)


def device_outcome(events: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per device: the day of its first fact (``yyyyMMdd`` int) and its final channel."""
    key = F.struct(*order)
    fact = F.struct(*FACT_FIELDS)
    per_device = events.groupBy("did").agg(
        F.min_by(fact, key).alias("first"),
        F.min_by(fact, F.when(F.col("channel") != UNKNOWN_CHANNEL, key)).alias("known"))
    final = F.when((F.col("first.channel") == UNKNOWN_CHANNEL) & F.col("known").isNotNull(),
                   F.col("known.channel")).otherwise(F.col("first.channel"))
    return per_device.select("did", F.substring("first.create_time", 1, 8).cast("int").alias("day"),
                             final.alias("channel"))


#: Rows that a task gathers before it reduces them to those that count.
GATHERED_ROWS = 100_000


def _earliest(rows: pa.Table, order: Sequence[str]) -> pa.Table:
    """The first row of each device and ``known``."""
    keys = ["did", "known"]
    rows = rows.take(pc.sort_indices(rows, [(name, "ascending") for name in (*keys, *order)])).combine_chunks()
    first = np.ones(len(rows), bool)
    for i, name in enumerate(keys):
        column = rows.column(name)
        other = pc.not_equal(column.slice(1), column.slice(0, max(len(rows) - 1, 0))).to_numpy()
        first[1:] = other if i == 0 else first[1:] | other
    return rows.filter(pa.array(first))


def _reduced(order: Sequence[str]):
    """Keep the first row of each device and ``known`` among all rows of a task."""
    def reduce(batches):
        kept, more, n = None, [], 0
        for batch in batches:
            more.append(pa.Table.from_batches([batch]))
            n += batch.num_rows
            # Waiting for as many new rows as are kept makes the work grow no faster than the rows.
            if n >= max(GATHERED_ROWS, 0 if kept is None else len(kept)):
                kept, more, n = _earliest(pa.concat_tables([*([] if kept is None else [kept]), *more]), order), [], 0
        if more:
            kept = _earliest(pa.concat_tables([*([] if kept is None else [kept]), *more]), order)
        if kept is not None:
            yield from kept.to_batches(max_chunksize=10_000)
    return reduce


def first_touch_stateful(events: DataFrame, order: Sequence[str],
                         correct_channel: bool = True) -> DataFrame:
    """Streaming facts, in append mode.

    Each micro-batch is reduced to a device's first record and its first record with a channel,
    before and after the rows are dealt out by device. The state then lets each of the two pass once
    ever. A device whose very first record has a channel passes with that record twice: both rows have
    one id, so an insert that ignores known ids adds one fact.
    """
    kinds = F.array(F.lit(False), F.when(F.col("channel") != UNKNOWN_CHANNEL, True)) if correct_channel else F.array(F.lit(False))
    rows = (events.select("did", *FACT_FIELDS, *order, F.explode(kinds).alias("known"))
            .where(F.col("known").isNotNull()))
    reduce = _reduced(order)
    per_task = rows.mapInArrow(reduce, rows.schema)
    per_device = per_task.repartition("did").mapInArrow(reduce, rows.schema)
    return _finish(per_device.dropDuplicates(["did", "known"]), correct_channel)


# --- reference SQL (DuckDB) for the batch form over app_log ----------------------------------

ATTRIBUTION_EVENTS_SQL = """
e AS (
  SELECT uid.did AS did, arrival_ts, seq,
         CASE WHEN log_time.submit = 0 THEN CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT)
              ELSE log_time.submit END AS t,
         CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS arr_s,
         CAST(phone_meta.os AS VARCHAR) AS os,
         CASE WHEN app_meta.channel = '' THEN '-1' ELSE app_meta.channel END AS channel,
         CAST(app_meta.app_name AS VARCHAR) AS app_name
  FROM app_log
  WHERE uid.did IS NOT NULL
    AND TRY_CAST(event AS INTEGER) IN (4, 5, 6, 7, 8, 9, 11, 15, 16, 17, 18, 19, 21, 22, 25, 26,
                                       27, 29, 30, 32, 35, 36, 37, 38)),
f AS (SELECT *, strftime(make_timestamp(t * 1000000), '%Y%m%d%H%M') AS create_time
      FROM e WHERE floor(t / 86400) = floor(arr_s / 86400)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY did ORDER BY arrival_ts, seq) AS rn
                          FROM f) WHERE rn = 1),
knowns AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY did ORDER BY arrival_ts, seq) AS rn
                          FROM f WHERE channel <> '-1') WHERE rn = 1)
"""
