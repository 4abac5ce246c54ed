"""Device cohorts of the push-audience job.

Each input table is read once: its rows become facts about a device, and one aggregation per
device turns all facts into cohort flags. No cohort is shipped through the driver or broadcast
whatever its size (small lookup sides may still be broadcast by the planner after measuring them).

``D`` is the run day. Ids are exact text; null, ``''`` and ``'NULL'`` device ids never count.

===============  ==========================================================================
cohort           definition
===============  ==========================================================================
active           snapshot D-1 with ``last_date >= D-6``, plus started_today
registered (R)   devices of accounts created from D-6 00:00:00 to the run clock, inclusive
new (N)          started_today but absent from snapshot D-1, or ``is_new`` in a snapshot D-6..D-1
started_today(S) any log row on D
signed_today (T) devices of users with a sign-in at or after D 00:00:00
streak (C)       devices of users with a sign-in dated D-1 whose streak text is ``> '0'``
streak_milestone devices of the same sign-ins whose streak ``n`` has ``(n + 1) mod 7 = 0``
(M)
recent (L3)      snapshot D-1 with ``last_date >= D-3``, plus started_today
lapsing (L6)     snapshot D-1 with ``D-6 <= last_date < D-3``
===============  ==========================================================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunConfig, day_end, day_start

COHORT_FLAGS = {
    "registered": "r",
    "new": "n",
    "started_today": "s",
    "signed_today": "t",
    "streak": "c",
    "streak_milestone": "m",
    "recent": "l3",
    "lapsing": "l6",
}
COHORT_NAMES = ("active",) + tuple(COHORT_FLAGS)


@dataclass
class CohortInputs:
    app_log: DataFrame
    device_daily: DataFrame
    registrations: DataFrame
    account_devices: DataFrame
    sign_ins: DataFrame


_VALID_DID = "{c} IS NOT NULL AND {c} NOT IN ('', 'NULL')"

# Facts of each table, then one row per device; parameters are named markers. A user's facts are
# combined before they meet the user's devices.
DEVICE_COHORTS_SQL = """
WITH user_facts AS (
  SELECT id AS userid, true AS registered, false AS signed_today, false AS streak,
    false AS streak_milestone
  FROM {registrations} WHERE create_time BETWEEN :d6_start AND :now
  UNION ALL
  SELECT userid, false, last_modify_time >= :d_start,
    last_modify_time <= :d1_end AND sign_count > '0',
    last_modify_time <= :d1_end AND pmod(try_cast(trim(sign_count) AS INT), 7) = 6
  FROM {sign_ins} WHERE last_modify_time >= :d1_start),
users AS (
  SELECT userid, bool_or(registered) AS registered, bool_or(signed_today) AS signed_today,
    bool_or(streak) AS streak, bool_or(streak_milestone) AS streak_milestone
  FROM user_facts GROUP BY userid),
facts AS (
  SELECT uid.did AS did, true AS started_today, false AS known, false AS flagged_new,
    CAST(NULL AS INT) AS last_date, false AS registered, false AS signed_today, false AS streak,
    false AS streak_milestone
  FROM {app_log} WHERE dt = :d AND %(log_did)s
  UNION ALL
  SELECT uid.did, false, dt = :d1, is_new, CASE WHEN dt = :d1 THEN last_date END,
    false, false, false, false
  FROM {device_daily} WHERE dt BETWEEN :d6 AND :d1 AND (dt = :d1 OR is_new) AND %(log_did)s
  UNION ALL
  SELECT did, false, false, false, NULL, registered, signed_today, streak, streak_milestone
  FROM users JOIN {account_devices} USING (userid) WHERE %(dev_did)s)
SELECT did,
  bool_or(started_today OR coalesce(last_date >= :d6, false)) AS active,
  bool_or(registered) AS registered,
  bool_or(started_today) AND NOT bool_or(known) OR coalesce(bool_or(flagged_new), false) AS new,
  bool_or(started_today) AS started_today,
  bool_or(signed_today) AS signed_today,
  coalesce(bool_or(streak), false) AS streak,
  coalesce(bool_or(streak_milestone), false) AS streak_milestone,
  bool_or(started_today OR coalesce(last_date >= :d3, false)) AS recent,
  bool_or(coalesce(last_date >= :d6 AND last_date < :d3, false)) AS lapsing
FROM facts GROUP BY did
""" % {"log_did": _VALID_DID.format(c="uid.did"), "dev_did": _VALID_DID.format(c="did")}


def device_cohorts(inp: CohortInputs, cfg: RunConfig) -> DataFrame:
    """One row per device that any table knows, with a boolean per cohort name.

    Written as one SQL statement over the inputs, so the plan is parsed and analysed once;
    Catalyst pushes each ``dt`` and time-text filter into its Parquet scan.
    """
    spark = inp.app_log.sparkSession
    d = cfg.run_day
    args = {"d": d, "d1": cfg.before(1), "d3": cfg.before(3), "d6": cfg.before(6),
            "d_start": day_start(d), "d1_start": day_start(cfg.before(1)),
            "d1_end": day_end(cfg.before(1)), "d6_start": day_start(cfg.before(6)),
            "now": cfg.now}
    return spark.sql(DEVICE_COHORTS_SQL, args=args, app_log=inp.app_log,
                     device_daily=inp.device_daily, registrations=inp.registrations,
                     account_devices=inp.account_devices, sign_ins=inp.sign_ins)


def cohort_members(inp: CohortInputs, cfg: RunConfig) -> DataFrame:
    """One row per ``(cohort, did)``, no repeats."""
    names = F.array_compact(F.array(*(F.when(F.col(name), name) for name in COHORT_NAMES)))
    return device_cohorts(inp, cfg).select(F.explode(names).alias("cohort"), "did")


def cohort_flags(inp: CohortInputs, cfg: RunConfig) -> DataFrame:
    """One row per active device with a boolean per cohort."""
    return device_cohorts(inp, cfg).where("active").select(
        "did", *(F.col(name).alias(flag) for name, flag in COHORT_FLAGS.items()))
