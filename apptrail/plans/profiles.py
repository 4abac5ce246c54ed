"""One record per account from all sources, for support and campaign tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AD_CLICK_EVENT, AD_EXPOSURE_EVENT, RunConfig
from ..sources.sinks import materialize
from ..sources.tables import flat_log, read_table, valid_id
from .identity import user_levels
from .metrics import USER_RISK_BACKFILL_SQL, user_risk

COUNTS = ("devices", "push_clients", "active_days", "exposures", "clicks")


def date_of_time(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd HH:mm:ss`` text; null for any other text and for times that do not exist."""
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    return F.when(text.rlike(form), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def account_reach(account_devices: DataFrame, push_clients: DataFrame) -> DataFrame:
    """``(userid, devices, push_clients)``: an account's distinct devices and the push clients on them."""
    bound = account_devices.where(valid_id(F.col("did"))).select("userid", "did").distinct()
    clients = push_clients.groupBy("did").agg(F.count_distinct("cid").alias("clients"))
    return bound.join(clients, "did", "left").groupBy("userid").agg(
        F.count("*").alias("devices"), F.sum("clients").alias("push_clients"))


def account_activity(app_log: DataFrame) -> DataFrame:
    """``(userid, active_days, exposures, clicks, home_city)`` of logged-in users.

    Rows of equal ``seq`` are copies and count once. The home city is the known one on most rows, the
    smallest of equal ones. The log is reduced to a row per user, day and city before anything else.
    """
    rows = flat_log(app_log, "seq", "uuid", "dt", "event", "city").where(F.col("uuid") != "").dropDuplicates(["seq"])
    daily = materialize(rows.groupBy(F.col("uuid").alias("userid"), "dt", "city").agg(
        F.count("*").alias("rows"), F.count_if(F.col("event") == AD_EXPOSURE_EVENT).alias("exposures"),
        F.count_if(F.col("event") == AD_CLICK_EVENT).alias("clicks")), "account_days")
    totals = daily.groupBy("userid").agg(F.count_distinct("dt").alias("active_days"),
                                         F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"))
    cities = daily.where(F.col("city") != "").groupBy("userid", "city").agg(F.sum("rows").alias("rows"))
    homes = cities.groupBy("userid").agg(F.min(F.struct(-F.col("rows"), "city"))["city"].alias("home_city"))
    return totals.join(homes, "userid", "left")


def user_profiles(registrations: DataFrame, user_daily: DataFrame, reach: DataFrame, activity: DataFrame,
                  levels: DataFrame) -> DataFrame:
    """One row per registered account; counts are 0 and other values null where a source has nothing on it."""
    last = user_daily.groupBy("userid").agg(F.max("last_date").alias("last_date"))
    accounts = registrations.select(F.col("id").alias("userid"), date_of_time(F.col("create_time")).alias("registered"))
    for source in (last, reach, activity, levels):
        accounts = accounts.join(source, "userid", "left")
    return accounts.fillna(0, list(COUNTS)).select("userid", "registered", "last_date", *COUNTS, "home_city", "black_level")


def user_profiles_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Registration, devices, push reach, activity, home city, ads and blacklist level of every account."""
    tables = {name: read_table(spark, folder, name) for name in (
        "registrations", "user_daily", "account_devices", "push_clients", "app_log", "risk_results")}
    risk = user_risk(tables["user_daily"], tables["risk_results"], config.run_day, active_only=False)
    return user_profiles(tables["registrations"], tables["user_daily"],
                         account_reach(tables["account_devices"], tables["push_clients"]),
                         account_activity(tables["app_log"]), user_levels(risk))


USER_PROFILES_SQL = f"""
WITH b AS (SELECT DISTINCT userid, did FROM account_devices WHERE did NOT IN ('', 'NULL')),
d AS (SELECT userid, count(DISTINCT did) AS devices, count(cid) AS push_clients
      FROM b LEFT JOIN push_clients USING (did) GROUP BY userid),
l AS (SELECT DISTINCT ON (seq) seq, uid.uuid AS userid, dt, event, geo_info.city AS city FROM app_log WHERE uid.uuid <> ''),
a AS (SELECT userid, count(DISTINCT dt) AS active_days, count(*) FILTER (event = '36') AS exposures,
             count(*) FILTER (event = '37') AS clicks FROM l GROUP BY userid),
c AS (SELECT DISTINCT ON (userid) userid, city
      FROM (SELECT userid, city, count(*) AS n FROM l WHERE city <> '' GROUP BY ALL) ORDER BY userid, n DESC, city),
u AS (SELECT userid, max(last_date) AS last_date FROM user_daily GROUP BY userid),
r AS (SELECT userid, max(CASE WHEN regexp_full_match(black_level, '[0-9]+') THEN TRY_CAST(black_level AS INTEGER) END)
             AS black_level FROM ({USER_RISK_BACKFILL_SQL}) GROUP BY userid)
SELECT g.id AS userid, CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS registered, last_date,
       coalesce(devices, 0) AS devices, coalesce(push_clients, 0) AS push_clients, coalesce(active_days, 0) AS active_days,
       coalesce(exposures, 0) AS exposures, coalesce(clicks, 0) AS clicks, city AS home_city, black_level
FROM registrations g LEFT JOIN u ON u.userid = g.id LEFT JOIN d ON d.userid = g.id LEFT JOIN a ON a.userid = g.id
     LEFT JOIN c ON c.userid = g.id LEFT JOIN r ON r.userid = g.id
"""
