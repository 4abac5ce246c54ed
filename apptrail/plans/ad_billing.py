"""Which ad clicks may be billed: each click is tied to the exposure that it answers.

Rows of a device are put in order within blocks of an hour. From one block to the next only its last
exposure and the kind of its last row are carried, so a very active device never gathers its log in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import AD_CLICK_EVENT, AD_EXPOSURE_EVENT
from ..sources.tables import flat_log, read_table

ANSWER_SECONDS = 24 * 3600
BLOCK_SECONDS = 3600


def ad_click_check(app_log: DataFrame, answer_seconds: int = ANSWER_SECONDS) -> DataFrame:
    """``(seq, did, arrival_ts, exposure_seq, status)`` for every click of a device.

    A click answers the device's last exposure before it, by ``(arrival_ts, seq)``, if that is no more
    than ``answer_seconds`` old. The first click that answers an exposure is ``valid`` and later ones are
    ``repeat``; a click that answers none is an ``orphan``. Rows of equal ``seq`` are copies and count
    once. Rows without a device id are left out.
    """
    block = F.floor(F.unix_micros("arrival_ts") / (BLOCK_SECONDS * 1_000_000))
    shown = F.col("event") == AD_EXPOSURE_EVENT
    rows = (flat_log(app_log, "seq", "did", "arrival_ts", "event")
            .where((F.col("did") != "") & F.col("event").isin(AD_EXPOSURE_EVENT, AD_CLICK_EVENT))
            .withColumn("block", block).repartition("did", "block").dropDuplicates(["did", "block", "seq"])
            .select("seq", "did", "arrival_ts", "block", shown.alias("shown"),
                    F.when(shown, F.struct("arrival_ts", "seq")).alias("exposure")))

    ends = rows.groupBy("did", "block").agg(
        F.max("exposure").alias("exposure"), F.max(F.struct("arrival_ts", "seq", "shown"))["shown"].alias("shown"))
    blocks = Window.partitionBy("did").orderBy("block")
    before = ends.select("did", "block", F.lag("shown").over(blocks).alias("shown_before"),
                         F.last("exposure", ignorenulls=True).over(blocks.rowsBetween(Window.unboundedPreceding, -1))
                         .alias("exposure_before"))

    in_block = Window.partitionBy("did", "block").orderBy("arrival_ts", "seq")
    clicks = (rows.withColumn("last_shown", F.lag("shown").over(in_block))
              .withColumn("last_exposure", F.last("exposure", ignorenulls=True).over(in_block))
              .where("not shown").join(before, ["did", "block"]))
    exposure = F.coalesce("last_exposure", "exposure_before")
    age = F.unix_micros("arrival_ts") - F.unix_micros(exposure["arrival_ts"])
    answered = F.when(age <= answer_seconds * 1_000_000, exposure["seq"])
    # Clicks between two exposures all answer the first of them, so only the one right after it is the first.
    first = F.coalesce("last_shown", "shown_before")
    return clicks.select("seq", "did", "arrival_ts", answered.alias("exposure_seq"),
                         F.when(answered.isNull(), "orphan").when(first, "valid").otherwise("repeat").alias("status"))


def ad_click_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad click of the raw log with the exposure it answers and whether it may be billed."""
    return ad_click_check(read_table(spark, folder, "app_log"))


AD_CLICK_CHECK_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, uid.did AS did, arrival_ts, event
           FROM app_log WHERE uid.did <> '' AND event IN ('36', '37')),
e AS (SELECT *, max(CASE WHEN event = '36' THEN {'at': arrival_ts, 'seq': seq} END)
                OVER (PARTITION BY did ORDER BY arrival_ts, seq) AS x FROM r),
c AS (SELECT seq, did, arrival_ts, CASE WHEN epoch_us(arrival_ts) - epoch_us(x.at) <= 86400000000 THEN x.seq END
             AS exposure_seq FROM e WHERE event = '37')
SELECT *, CASE WHEN exposure_seq IS NULL THEN 'orphan'
               WHEN row_number() OVER (PARTITION BY exposure_seq ORDER BY arrival_ts, seq) = 1 THEN 'valid'
               ELSE 'repeat' END AS status
FROM c
"""
