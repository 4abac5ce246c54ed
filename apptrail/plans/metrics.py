"""Daily user risk and ad metrics, merged into the wide-column metrics store.

- ``ad_click_rate``: exposures and click rate per logged-in user on the run day, from one scan
  with two conditional counts (the counts are combined map-side, so a hot user id or the null
  group is reduced before the shuffle).
- ``user_risk``: phone, risk score and blacklist level for the day's users, a left join of the
  user snapshot to the screening answers on the phone number.
- ``user_metric_puts`` / ``merge_user_metrics``: both results as cells of family ``user`` under
  ``<userid>_<day>``, merged into the day's part of the store so that the newest put of a cell wins.
- ``metric_rows``: the typed row view of the metric cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AD_CLICK_EVENT, AD_EXPOSURE_EVENT, RunConfig
from ..functions.json_fields import top_level_text
from ..operators import cells
from ..session import new_work_dir
from ..sources.cell_store import create_store, merge_puts, read_store
from ..sources.tables import read_table, scan_days

METRIC_FAMILY = "user"
METRIC_QUALIFIERS = ("phone", "risk_score", "black_level", "ad_exposure", "ad_click_rate")


def ad_click_rate(app_log: DataFrame, run_day: int) -> DataFrame:
    """Exposures and click rate per ``uid.uuid`` on one day.

    Every row counts, copies included. Groups with no exposure are absent; the rate is clicks
    over exposures rounded half up to three places, 0.0 without clicks and for the null user.
    """
    day = scan_days(app_log, run_day).select(F.col("uid.uuid").alias("userid"), "event")
    counts = day.groupBy("userid").agg(
        F.count_if(F.col("event") == AD_EXPOSURE_EVENT).alias("ad_exposure"),
        F.count_if(F.col("event") == AD_CLICK_EVENT).alias("ad_click"))
    rate = F.round(F.try_divide(F.col("ad_click").cast("double"), F.col("ad_exposure")), 3)
    return (counts.where(F.col("ad_exposure") >= 1)
            .select("userid", "ad_exposure",
                    F.when(F.col("userid").isNull(), F.lit(0.0))
                    .otherwise(F.coalesce(rate, F.lit(0.0))).alias("ad_click_rate")))


def user_risk(user_daily: DataFrame, risk_results: DataFrame, run_day: int,
              active_only: bool = True) -> DataFrame:
    """Phone, risk score and blacklist level of the users in the day's snapshot.

    With ``active_only`` only users active on the day (``last_date = dt``) are kept; without it
    every user of the snapshot is (the backfill). Phones match exactly; several answers for one
    phone fan out, as do repeated snapshot rows. Users without a phone can have no answer; they stay
    out of the join, which would gather them all in one task.
    """
    users = scan_days(user_daily, run_day)
    if active_only:
        users = users.where(F.col("last_date") == F.col("dt"))
    users = users.select("userid", F.col("phone_number").alias("phone"))
    risks = risk_results.select(F.col("mobile").alias("phone"), "callresult")
    unknown = users.where("phone is null").select("phone", "userid", F.lit(None).cast("string").alias("callresult"))
    joined = users.where("phone is not null").join(risks, "phone", "left").unionByName(unknown)
    return joined.select(
        cells.metric_key(F.col("userid"), run_day).alias("row_key"),
        "userid",
        F.lit(run_day).cast("int").alias("dt"),
        "phone",
        top_level_text(F.col("callresult"), "riskScore").alias("risk_score"),
        top_level_text(F.col("callresult"), "blackLevel").alias("black_level"))


def user_metric_puts(risk: DataFrame, ads: DataFrame, run_day: int, version) -> DataFrame:
    """New cells for the day from the risk rows and the ad rows."""
    day_text = F.lit(str(run_day))
    risk_cells = cells.rows_to_cells(
        risk, F.col("row_key"), METRIC_FAMILY,
        {"dt": day_text, "phone": F.col("phone"), "risk_score": F.col("risk_score"),
         "black_level": F.col("black_level")}, version)
    ad_cells = cells.rows_to_cells(
        ads.where(F.col("userid").isNotNull()), cells.metric_key(F.col("userid"), run_day),
        METRIC_FAMILY,
        {"dt": day_text, "ad_exposure": F.col("ad_exposure"),
         "ad_click_rate": F.col("ad_click_rate")}, version)
    return risk_cells.unionByName(ad_cells)


def merge_user_metrics(spark: SparkSession, store: str, user_daily: DataFrame, risk_results: DataFrame,
                       app_log: DataFrame, run_day: int) -> list[str]:
    """Merge one day's risk and ad cells into the store at a path; returns the folders it rewrote.

    New puts are versioned one above the greatest stored version, so they win over every
    earlier put of the same cell; cells the day does not touch keep their values and files.
    """
    latest = read_store(spark, store).agg(F.max("version")).first()[0]
    puts = user_metric_puts(user_risk(user_daily, risk_results, run_day), ad_click_rate(app_log, run_day),
                            run_day, F.lit(0 if latest is None else latest + 1).cast("bigint"))
    return merge_puts(spark, store, puts)


def metric_rows(store: DataFrame) -> DataFrame:
    """One typed record per metric row ``<userid>_<yyyyMMdd>`` from the latest metric cells."""
    metric = store.where((F.col("family") == METRIC_FAMILY)
                         & F.col("row_key").rlike(r"_[0-9]{8}\z"))
    latest = cells.compact(metric)
    pivot = cells.pivot_cells(latest, {q: (METRIC_FAMILY, q) for q in METRIC_QUALIFIERS})
    return pivot.select(
        "row_key",
        F.regexp_extract("row_key", r"(?s)^(.*)_[0-9]{8}\z", 1).alias("userid"),
        F.substring("row_key", -8, 8).cast("int").alias("day"),
        *METRIC_QUALIFIERS)


def ad_daily_summary(app_log: DataFrame) -> DataFrame:
    """Per log day: ad exposures, clicks, distinct logged-in users exposed, and the click rate
    (clicks over exposures, rounded half up to three places; 0.0 without exposures)."""
    uuid = F.col("uid.uuid")
    exposed = F.col("event") == AD_EXPOSURE_EVENT
    counts = app_log.groupBy("dt").agg(
        F.count_if(exposed).alias("exposures"),
        F.count_if(F.col("event") == AD_CLICK_EVENT).alias("clicks"),
        F.count_distinct(F.when(exposed & uuid.isNotNull() & (uuid != ""), uuid))
        .alias("exposed_users"))
    rate = F.round(F.try_divide(F.col("clicks").cast("double"), F.col("exposures")), 3)
    return counts.select("dt", "exposures", "clicks", "exposed_users",
                         F.coalesce(rate, F.lit(0.0)).alias("click_rate"))


# --- jobs over a folder of warehouse tables ---------------------------------------------------

def ad_click_rate_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Ad exposures and click rate per logged-in user on the run day."""
    return ad_click_rate(read_table(spark, folder, "app_log"), config.run_day)


def user_risk_daily_job(spark: SparkSession, folder: str,
                        config: RunConfig = RunConfig()) -> DataFrame:
    """Phone, risk score and black level of the users active on the run day."""
    return user_risk(read_table(spark, folder, "user_daily"),
                     read_table(spark, folder, "risk_results"), config.run_day)


def user_risk_backfill_job(spark: SparkSession, folder: str,
                           config: RunConfig = RunConfig()) -> DataFrame:
    """Phone, risk score and black level of every user in the run day's snapshot."""
    return user_risk(read_table(spark, folder, "user_daily"),
                     read_table(spark, folder, "risk_results"), config.run_day, active_only=False)


def user_metrics_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """The metrics store after merging the run day's risk and ad cells."""
    store = new_work_dir(spark, "user_metrics_store")
    create_store(read_table(spark, folder, "user_cells"), store)
    merge_user_metrics(spark, store, read_table(spark, folder, "user_daily"),
                       read_table(spark, folder, "risk_results"), read_table(spark, folder, "app_log"), config.run_day)
    return read_store(spark, store).select(*cells.STORE_COLUMNS)


def ad_daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ad exposures, clicks, exposed users and click rate per log day."""
    return ad_daily_summary(read_table(spark, folder, "app_log"))


def user_metrics_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The metric rows of the store as typed records."""
    return metric_rows(read_table(spark, folder, "user_cells"))


# --- reference SQL (DuckDB) over the same tables ------------------------------------------------

AD_CLICK_RATE_SQL = """
WITH c AS (
  SELECT uid.uuid AS userid,
         count(*) FILTER (WHERE event = '36') AS x,
         count(*) FILTER (WHERE event = '37') AS k
  FROM app_log WHERE dt = 20240314 GROUP BY uid.uuid)
SELECT userid, x AS ad_exposure,
       CASE WHEN userid IS NULL THEN 0.0
            ELSE CAST((2000 * k + x) // (2 * x) AS DOUBLE) / 1000 END AS ad_click_rate
FROM c WHERE x >= 1
"""

_USER_RISK_SQL = """
SELECT u.userid || '_20240314' AS row_key, u.userid, CAST(20240314 AS INTEGER) AS dt,
       u.phone_number AS phone,
       CASE WHEN json_valid(r.callresult) THEN json_extract_string(r.callresult, '$.riskScore') END
         AS risk_score,
       CASE WHEN json_valid(r.callresult) THEN json_extract_string(r.callresult, '$.blackLevel') END
         AS black_level
FROM user_daily u LEFT JOIN risk_results r ON u.phone_number = r.mobile
WHERE u.dt = 20240314 {active}
"""

USER_RISK_DAILY_SQL = _USER_RISK_SQL.format(active="AND u.last_date = u.dt")
USER_RISK_BACKFILL_SQL = _USER_RISK_SQL.format(active="")

USER_METRICS_SQL = f"""
WITH risk AS ({USER_RISK_DAILY_SQL}),
ad AS ({AD_CLICK_RATE_SQL}),
puts AS (
  SELECT row_key, 'dt' AS qualifier, '20240314' AS value FROM risk
  UNION ALL SELECT row_key, 'phone', phone FROM risk
  UNION ALL SELECT row_key, 'risk_score', risk_score FROM risk
  UNION ALL SELECT row_key, 'black_level', black_level FROM risk
  UNION ALL SELECT userid || '_20240314', 'dt', '20240314' FROM ad WHERE userid IS NOT NULL
  UNION ALL SELECT userid || '_20240314', 'ad_exposure', CAST(ad_exposure AS VARCHAR)
            FROM ad WHERE userid IS NOT NULL
  UNION ALL SELECT userid || '_20240314', 'ad_click_rate', CAST(ad_click_rate AS VARCHAR)
            FROM ad WHERE userid IS NOT NULL),
merged AS (
  SELECT row_key, family, qualifier, value, version FROM user_cells
  UNION ALL
  SELECT row_key, 'user', qualifier, value, (SELECT max(version) + 1 FROM user_cells)
  FROM puts WHERE row_key IS NOT NULL AND value IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn FROM merged)
SELECT row_key, family, qualifier, value, version FROM ranked WHERE rn = 1
"""

USER_METRICS_ROWS_SQL = """
WITH c AS (
  SELECT row_key, qualifier, value,
         row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM user_cells WHERE family = 'user' AND regexp_matches(row_key, '_[0-9]{8}$'))
SELECT row_key, regexp_extract(row_key, '^(.*)_[0-9]{8}$', 1) AS userid,
       CAST(right(row_key, 8) AS INTEGER) AS day,
       max(CASE WHEN qualifier = 'phone' THEN value END) AS phone,
       max(CASE WHEN qualifier = 'risk_score' THEN value END) AS risk_score,
       max(CASE WHEN qualifier = 'black_level' THEN value END) AS black_level,
       max(CASE WHEN qualifier = 'ad_exposure' THEN value END) AS ad_exposure,
       max(CASE WHEN qualifier = 'ad_click_rate' THEN value END) AS ad_click_rate
FROM c WHERE rn = 1 GROUP BY row_key
"""

AD_DAILY_SUMMARY_SQL = """
WITH c AS (
  SELECT dt, count(*) FILTER (WHERE event = '36') AS x, count(*) FILTER (WHERE event = '37') AS k,
         count(DISTINCT uid.uuid) FILTER (WHERE event = '36' AND uid.uuid <> '') AS u
  FROM app_log GROUP BY dt)
SELECT dt, x AS exposures, k AS clicks, u AS exposed_users,
       CASE WHEN x = 0 THEN 0.0 ELSE CAST((2000 * k + x) // (2 * x) AS DOUBLE) / 1000 END
         AS click_rate
FROM c
"""
