"""Who is sent the daily push message, on which client, and at which hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..sources.sinks import materialize
from ..sources.tables import flat_log, read_table
from .identity import IDENTITY_GROUPS_SQL, identity_groups_job
from .push_audience import PUSH_LABELS_SQL, push_labels_job

CLIENT_COLUMNS = ("cid", "did", "os", "cid_type", "label")


def push_send_list(labels: DataFrame, groups: DataFrame, app_log: DataFrame, push_clients: DataFrame) -> DataFrame:
    """One push client per person, with the label of its device.

    A person is a group of linked devices; a device in no group is a person alone. Of a person's
    clients the one whose device was seen last is kept, the smallest ``cid`` deciding ties, and then
    dropped if its device's label is 0, which means no message. Devices that the log does not hold
    come last. The choice is an aggregate, so no person's clients are gathered or sorted.
    """
    seen = flat_log(app_log, "did", "arrival_ts").groupBy("did").agg(F.max("arrival_ts").alias("last_seen"))
    clients = (push_clients.select("cid", "did", "os", "cid_type").join(labels.select("did", "label"), "did")
               .join(groups, "did", "left").join(seen, "did", "left"))
    order = F.struct(F.col("last_seen").isNull(), -F.unix_micros("last_seen"), F.col("cid"))
    kept = clients.groupBy(F.coalesce("group_id", "did").alias("group_id")).agg(
        F.min_by(F.struct(*CLIENT_COLUMNS), order).alias("client"))
    return kept.select("group_id", "client.*").where("label != 0")


def push_send_times(push_clients: DataFrame, app_log: DataFrame) -> DataFrame:
    """``(cid, did, send_hour, own_habit)``: the UTC hour at which each client's device is usually in use.

    An hour counts once for every day on which the device has a log row in it, so one busy day makes
    no habit; the smallest of equal hours is taken. Clients whose device the log does not hold get the
    hour that is most usual over all devices, which is null for an empty log.

    A device's hours are gathered as a set, at most 24 for each day of the log however active it is, so
    one shuffle by device does for counting them too. The counts are written once and read twice.
    """
    slot = F.floor(F.unix_seconds("arrival_ts") / 3600)
    used = (flat_log(app_log, "did", "arrival_ts").where(F.col("did") != "").groupBy("did")
            .agg(F.collect_set(slot).alias("slots")).select("did", F.explode("slots").alias("slot")))
    habits = materialize(used.groupBy("did", F.pmod("slot", F.lit(24)).cast("int").alias("hour")).agg(
        F.count("*").alias("days")), "device_habits")
    own = habits.groupBy("did").agg(F.min(F.struct(-F.col("days"), "hour"))["hour"].alias("own_hour"))
    totals = habits.groupBy("hour").agg(F.sum("days").alias("days"))
    usual = totals.agg(F.min(F.struct(-F.col("days"), "hour"))["hour"]).first()[0]
    return push_clients.select("cid", "did").join(own, "did", "left").select(
        "cid", "did", F.coalesce("own_hour", F.lit(usual).cast("int")).alias("send_hour"),
        F.col("own_hour").isNotNull().alias("own_habit"))


def push_send_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """The hour at which every push client is best sent its message."""
    return push_send_times(read_table(spark, folder, "push_clients"), read_table(spark, folder, "app_log"))


def push_send_list_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """The day's push messages: one client per person and its label."""
    return push_send_list(push_labels_job(spark, folder, config), identity_groups_job(spark, folder),
                          read_table(spark, folder, "app_log"), read_table(spark, folder, "push_clients"))


PUSH_SEND_LIST_SQL = f"""
WITH g AS ({IDENTITY_GROUPS_SQL}), l AS ({PUSH_LABELS_SQL}),
s AS (SELECT uid.did AS did, max(arrival_ts) AS seen FROM app_log GROUP BY 1),
c AS (SELECT coalesce(g.group_id, p.did) AS group_id, p.cid, p.did, p.os, p.cid_type, l.label, s.seen
      FROM push_clients p JOIN l USING (did) LEFT JOIN g USING (did) LEFT JOIN s USING (did)),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY seen DESC NULLS LAST, cid) AS rn FROM c)
SELECT group_id, cid, did, os, cid_type, label FROM r WHERE rn = 1 AND label <> 0
"""

PUSH_SEND_TIMES_SQL = """
WITH u AS (SELECT DISTINCT uid.did AS did, CAST(floor(epoch(arrival_ts) / 3600) AS BIGINT) AS slot
           FROM app_log WHERE uid.did <> ''),
h AS (SELECT did, CAST(slot % 24 AS INTEGER) AS hour, count(*) AS days FROM u GROUP BY ALL),
o AS (SELECT did, hour FROM (SELECT *, row_number() OVER (PARTITION BY did ORDER BY days DESC, hour) AS rn FROM h) WHERE rn = 1),
t AS (SELECT hour FROM h GROUP BY hour ORDER BY sum(days) DESC, hour LIMIT 1)
SELECT p.cid, p.did, coalesce(o.hour, (SELECT hour FROM t)) AS send_hour, o.hour IS NOT NULL AS own_habit
FROM push_clients p LEFT JOIN o USING (did)
"""
