"""Device identity stitching and id screening.

``identity_groups``: devices linked through a shared advertising id (tracking-off and null ids
excluded) or a shared account are one person for push purposes; every device gets the
smallest device id of its connected group, so audiences can be deduplicated by group.

``screen_ids``: keep the ids found on a blacklist, with the blacklist's level and score.

``linked_account_risk``: per account its own blacklist level and the worst one among the accounts
that share its group of devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import TRACKING_OFF_ADID, RunConfig
from ..operators.components import min_label_components
from ..sources.sinks import materialize
from ..sources.tables import read_table, scan_days, valid_id
from .metrics import USER_RISK_BACKFILL_SQL, user_risk
from .validation import validate_answers


def identity_groups(app_log: DataFrame, account_devices: DataFrame) -> DataFrame:
    """Each device with the smallest device id of its linked group."""
    log_ids = app_log.select(F.col("uid.did").alias("did"), F.col("uid.adid").alias("adid"))
    nodes = (log_ids.select("did").unionByName(account_devices.select("did"))
             .where(valid_id(F.col("did"))).distinct())
    by_adid = (log_ids.where(valid_id(F.col("did")) & F.col("adid").isNotNull()
                             & (F.col("adid") != TRACKING_OFF_ADID))
               .select("did", F.concat(F.lit("adid:"), F.col("adid")).alias("hub")))
    by_account = (account_devices.where(valid_id(F.col("did")))
                  .select("did", F.concat(F.lit("account:"), F.col("userid")).alias("hub")))
    return min_label_components(nodes, by_adid.unionByName(by_account))


def blacklist_from_answers(risk_results: DataFrame, user_daily: DataFrame, day: int) -> DataFrame:
    """Users whose phone was screened with a black level above 0, from the day's snapshot."""
    answers = validate_answers(risk_results).where(F.col("black_level") > 0)
    users = scan_days(user_daily, day).select("userid", F.col("phone_number").alias("mobile"))
    return (users.join(answers, "mobile")
            .groupBy(F.col("userid").alias("id"))
            .agg(F.max("black_level").alias("black_level"), F.max("risk_score").alias("risk_score")))


def screen_ids(ids: DataFrame, blacklist: DataFrame) -> DataFrame:
    """The ids present on the blacklist (column ``id`` on both sides)."""
    return ids.select("id").distinct().join(blacklist, "id")


def user_levels(risk: DataFrame) -> DataFrame:
    """``(userid, black_level)``: each user's greatest level that is written in digits, if any."""
    level = F.when(F.col("black_level").rlike(r"^[0-9]+\z"), F.col("black_level").try_cast("int"))
    return risk.groupBy("userid").agg(F.max(level).alias("black_level"))


def linked_account_risk(account_devices: DataFrame, groups: DataFrame, levels: DataFrame) -> DataFrame:
    """Each account with a usable device, its group, and the worst level among the group's other accounts.

    ``groups`` gives every device's group and ``levels`` every user's level. Accounts are never
    paired. A group's two greatest levels tell what is the worst among the others: the second, for
    the only account that has the first. Levels are counted before they are ranked, so a group
    shared by very many accounts needs few rows.
    """
    bound = account_devices.where(valid_id(F.col("did"))).select("userid", "did")
    users = (bound.join(groups, "did").groupBy("userid").agg(F.min("group_id").alias("group_id"))
             .join(levels, "userid", "left"))
    users = materialize(users, "account_groups")
    per_level = users.groupBy("group_id", "black_level").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("group_id").orderBy(F.desc_nulls_last("black_level")))
    best = per_level.withColumn("rank", rank).where("rank <= 2").groupBy("group_id").agg(
        F.max(F.when(F.col("rank") == 1, F.struct("black_level", "n"))).alias("first"),
        F.max(F.when(F.col("rank") == 2, F.col("black_level"))).alias("second"))
    totals = (per_level.groupBy("group_id").agg(F.sum("n").alias("users"))
              .join(groups.groupBy("group_id").agg(F.count("*").alias("devices")), "group_id").join(best, "group_id"))
    alone = (F.col("black_level") == F.col("first.black_level")) & (F.col("first.n") == 1)
    return users.join(totals, "group_id").select(
        "userid", "group_id", "black_level", "devices", (F.col("users") - 1).alias("linked_users"),
        F.when(alone, F.col("second")).otherwise(F.col("first.black_level")).alias("linked_level"))


def identity_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every device with the smallest device id of its group of devices linked by advertising ids
    or accounts.
    """
    return identity_groups(read_table(spark, folder, "app_log"),
                           read_table(spark, folder, "account_devices"))


def screen_blacklist_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Today's logged-in users found on the blacklist built from screening answers."""
    ids = (scan_days(read_table(spark, folder, "app_log"), config.run_day)
           .select(F.col("uid.uuid").alias("id")).where(valid_id(F.col("id"))))
    blacklist = blacklist_from_answers(read_table(spark, folder, "risk_results"),
                                       read_table(spark, folder, "user_daily"), config.run_day)
    return screen_ids(ids, blacklist)


def linked_account_risk_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Every account's blacklist level, and the worst among accounts linked to it by devices."""
    risk = user_risk(read_table(spark, folder, "user_daily"), read_table(spark, folder, "risk_results"),
                     config.run_day, active_only=False)
    return linked_account_risk(read_table(spark, folder, "account_devices"), identity_groups_job(spark, folder),
                               user_levels(risk))


IDENTITY_GROUPS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT did FROM (SELECT uid.did AS did FROM app_log UNION ALL SELECT did FROM account_devices)
  WHERE did IS NOT NULL AND did NOT IN ('', 'NULL')),
edges AS (
  SELECT DISTINCT uid.did AS did, 'adid:' || uid.adid AS hub FROM app_log
  WHERE uid.did IS NOT NULL AND uid.did NOT IN ('', 'NULL') AND uid.adid IS NOT NULL
    AND uid.adid <> '00000000-0000-0000-0000-000000000000'
  UNION
  SELECT did, 'account:' || userid FROM account_devices WHERE did IS NOT NULL AND did NOT IN ('', 'NULL')),
pairs AS (SELECT DISTINCT e1.did AS a, e2.did AS b FROM edges e1 JOIN edges e2 USING (hub)),
reach(a, b) AS (
  SELECT did, did FROM nodes
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b)
SELECT a AS did, min(b) AS group_id FROM reach GROUP BY a
"""

SCREEN_BLACKLIST_SQL = """
WITH ids AS (SELECT DISTINCT uid.uuid AS id FROM app_log
             WHERE dt = 20240314 AND uid.uuid IS NOT NULL AND uid.uuid NOT IN ('', 'NULL')),
ans AS (SELECT mobile, CASE WHEN json_valid(callresult) THEN callresult END AS j FROM risk_results),
lv AS (SELECT mobile,
              CASE WHEN json_type(j, '$.blackLevel') IN ('UBIGINT', 'BIGINT')
                     THEN TRY_CAST(json_extract_string(j, '$.blackLevel') AS INTEGER)
                   WHEN json_type(j, '$.blackLevel') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(j, '$.blackLevel'), '[0-9]+')
                     THEN TRY_CAST(json_extract_string(j, '$.blackLevel') AS INTEGER) END AS black_level,
              CASE WHEN json_type(j, '$.riskScore') IN ('UBIGINT', 'BIGINT')
                     THEN TRY_CAST(json_extract_string(j, '$.riskScore') AS INTEGER)
                   WHEN json_type(j, '$.riskScore') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(j, '$.riskScore'), '[0-9]+')
                     THEN TRY_CAST(json_extract_string(j, '$.riskScore') AS INTEGER) END AS risk_score
       FROM ans WHERE json_type(j) = 'OBJECT'),
bl AS (SELECT u.userid AS id, max(lv.black_level) AS black_level, max(lv.risk_score) AS risk_score
       FROM user_daily u JOIN lv ON u.phone_number = lv.mobile
       WHERE u.dt = 20240314 AND lv.black_level > 0 GROUP BY u.userid)
SELECT ids.id, bl.black_level, bl.risk_score FROM ids JOIN bl USING (id)
"""

LINKED_ACCOUNT_RISK_SQL = f"""
WITH g AS MATERIALIZED ({IDENTITY_GROUPS_SQL}),
lv AS (SELECT userid, max(CASE WHEN regexp_full_match(black_level, '[0-9]+') THEN TRY_CAST(black_level AS INTEGER) END)
              AS black_level FROM ({USER_RISK_BACKFILL_SQL}) GROUP BY userid),
u AS MATERIALIZED (SELECT a.userid, g.group_id, any_value(lv.black_level) AS black_level
      FROM account_devices a JOIN g USING (did) LEFT JOIN lv ON lv.userid = a.userid GROUP BY a.userid, g.group_id)
SELECT userid, group_id, black_level, (SELECT count(*) FROM g WHERE g.group_id = u.group_id) AS devices,
       (SELECT count(*) FROM u o WHERE o.group_id = u.group_id AND o.userid <> u.userid) AS linked_users,
       (SELECT max(o.black_level) FROM u o WHERE o.group_id = u.group_id AND o.userid <> u.userid) AS linked_level
FROM u
"""
