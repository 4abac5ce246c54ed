"""Request bodies and URLs for partner services, built as table exports.

- Screening requests: today's logged-in user ids, sorted, in batches of 100 as
  ``{"userids":[...]}``.
- Conversion reports: new-device activations as ``{"data":[{action_time,user_id,os}]}`` in
  batches of 100, with the device id hashed.
- Conversion callbacks: one URL per activation carrying event type, event time in ms and the
  advertising id, form-encoded.

Batches come from distributed positions (``operators.ranking``), so no step gathers the whole
id list in one task; each batch is a group of at most 100 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import TRACKING_OFF_ADID, RunConfig
from ..functions.text import form_encode, md5_hex
from ..operators.ranking import row_positions
from ..session import new_work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table, scan_days

BATCH_SIZE = 100


def screening_requests(app_log: DataFrame, run_day: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Request bodies listing the day's logged-in user ids, sorted, in batches."""
    ids = (scan_days(app_log, run_day).select(F.col("uid.uuid").alias("id"))
           .where(F.col("id").isNotNull() & (F.col("id") != "")).distinct())
    ranked = row_positions(ids, ["id"]).withColumn("batch_no", F.floor(F.col("pos") / batch_size))
    batches = ranked.groupBy("batch_no").agg(F.array_sort(F.collect_list("id")).alias("userids"))
    return batches.select(F.col("batch_no").cast("int").alias("batch_no"),
                          F.size("userids").cast("int").alias("ids"),
                          F.to_json(F.struct("userids")).alias("body"))


def activations(device_daily: DataFrame, app_log: DataFrame, run_day: int) -> DataFrame:
    """New devices of the day with their earliest log row of the day, by ``(arrival_ts, seq)``.

    Devices without a log row that day are skipped.
    """
    new = (scan_days(device_daily, run_day).where(F.col("is_new"))
           .select(F.col("uid.did").alias("did")).distinct())
    first = (scan_days(app_log, run_day)
             .select(F.col("uid.did").alias("did"), "arrival_ts", "seq",
                     F.col("log_time.submit").alias("submit"), F.col("phone_meta.os").alias("os"),
                     F.col("uid.adid").alias("adid"))
             .join(new, "did", "left_semi")
             .groupBy("did")
             .agg(F.min_by(F.struct("submit", "os", "adid"), F.struct("arrival_ts", "seq"))
                  .alias("r")))
    return first.select("did", "r.*")


def conversion_reports(acts: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Conversion-report bodies of the activations, sorted by time and hashed id, in batches."""
    entries = acts.select(F.col("submit").alias("action_time"),
                          md5_hex(F.col("did")).alias("user_id"), "os")
    ranked = (row_positions(entries, ["action_time", "user_id"])
              .withColumn("batch_no", F.floor(F.col("pos") / batch_size)))
    batches = ranked.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("action_time", "user_id", "os"))).alias("data"))
    return batches.select(F.col("batch_no").cast("int").alias("batch_no"),
                          F.size("data").cast("int").alias("entries"),
                          F.to_json(F.struct("data")).alias("body"))


def callback_urls(acts: DataFrame, base_url: str = "https://conv.example/track",
                  event_type: int = 7) -> DataFrame:
    """One conversion callback URL per activation with a usable advertising id."""
    usable = acts.where(F.col("adid").isNotNull() & (F.col("adid") != TRACKING_OFF_ADID))
    url = F.concat(F.lit(f"{base_url}?event_type={event_type}&event_time="),
                   (F.col("submit") * 1000).cast("string"),
                   F.lit("&callback="), form_encode(F.col("adid")))
    return usable.select("did", url.alias("url"))


# --- jobs ---------------------------------------------------------------------------------------

def pack_screening_requests_job(spark: SparkSession, folder: str,
                                config: RunConfig = RunConfig()) -> DataFrame:
    """Screening request bodies of today's logged-in user ids in batches of 100."""
    bodies = screening_requests(read_table(spark, folder, "app_log"), config.run_day)
    return write_parquet(bodies, new_work_dir(spark, "screening_requests"))


def _activations(spark, folder, config):
    return activations(read_table(spark, folder, "device_daily"),
                       read_table(spark, folder, "app_log"), config.run_day)


def pack_json_batches_job(spark: SparkSession, folder: str,
                          config: RunConfig = RunConfig()) -> DataFrame:
    """Conversion-report bodies of today's new-device activations in batches of 100."""
    bodies = conversion_reports(_activations(spark, folder, config))
    return write_parquet(bodies, new_work_dir(spark, "conversion_reports"))


def build_callbacks_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Conversion callback URL for each of today's new-device activations with a usable advertising
    id.
    """
    return callback_urls(_activations(spark, folder, config))


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

PACK_SCREENING_REQUESTS_SQL = """
WITH ids AS (SELECT DISTINCT uid.uuid AS id FROM app_log
             WHERE dt = 20240314 AND uid.uuid IS NOT NULL AND uid.uuid <> ''),
r AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 AS b FROM ids)
SELECT CAST(b AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS ids,
       '{"userids":' || to_json(list(id ORDER BY id)) || '}' AS body
FROM r GROUP BY b
"""

_ACTIVATIONS_SQL = """
act AS (SELECT DISTINCT uid.did AS did FROM device_daily WHERE dt = 20240314 AND is_new),
firstrow AS (
  SELECT did, submit, os, adid FROM (
    SELECT uid.did AS did, log_time.submit AS submit, phone_meta.os AS os, uid.adid AS adid,
           row_number() OVER (PARTITION BY uid.did ORDER BY arrival_ts, seq) AS rn
    FROM app_log WHERE dt = 20240314 AND uid.did IN (SELECT did FROM act))
  WHERE rn = 1)
"""

PACK_JSON_BATCHES_SQL = f"""
WITH {_ACTIVATIONS_SQL},
e AS (SELECT submit AS action_time, md5(did) AS user_id, os FROM firstrow),
r AS (SELECT *, (row_number() OVER (ORDER BY action_time, user_id) - 1) // 100 AS b FROM e)
SELECT CAST(b AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS entries,
       '{{"data":' || to_json(list({{'action_time': action_time, 'user_id': user_id, 'os': os}}
                                   ORDER BY action_time, user_id)) || '}}' AS body
FROM r GROUP BY b
"""

# Activations with a usable advertising id, before the URL is built.
CALLBACK_ACTIVATIONS_SQL = f"""
WITH {_ACTIVATIONS_SQL}
SELECT did, submit, adid FROM firstrow
WHERE adid IS NOT NULL AND adid <> '00000000-0000-0000-0000-000000000000'
"""

BUILD_CALLBACKS_SQL = f"""
WITH a AS ({CALLBACK_ACTIVATIONS_SQL}),
enc AS (
  SELECT did, submit,
         array_to_string(list_transform(string_split(adid, ''), lambda c:
           CASE WHEN regexp_full_match(c, '[A-Za-z0-9_.*-]') THEN c
                WHEN c = ' ' THEN '+'
                ELSE regexp_replace(upper(hex(encode(c))), '(..)', '%\\1', 'g') END), '') AS cb
  FROM a)
SELECT did, 'https://conv.example/track?event_type=7&event_time=' || CAST(submit * 1000 AS VARCHAR)
       || '&callback=' || cb AS url
FROM enc
"""
