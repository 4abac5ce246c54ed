"""Daily push-audience job: a push label 0 to 6 for every active device.

The label is the first matching rule of an ordered rule list over the eight cohort flags
(see ``operators.cohorts``). Two rule sets ship:

- ``CODED_RULES``: the rules the production job applies.
- ``COMMENTED_RULES``: the rules its documentation describes, kept for comparison.

Both are data: a list of ``(condition, label)`` pairs turned into one ``CASE WHEN`` chain, so
the whole job is a single Catalyst plan from the raw tables to the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig
from ..operators.cohorts import CohortInputs, cohort_flags, cohort_members
from ..sources.tables import read_table

# Ordered (condition, label) rules; the first match wins and anything else is 0.
CODED_RULES = [
    ("n AND NOT r", 1),
    ("n AND NOT s", 2),
    ("n AND NOT t AND c AND m", 3),
    ("n AND NOT t AND c", 4),
    ("n AND NOT t AND l3", 5),
    ("n AND NOT t AND l6", 6),
    ("NOT n AND t AND NOT c AND m", 3),
    ("NOT n AND t AND NOT c", 4),
    ("NOT n AND t AND c AND NOT l3", 5),
    ("NOT n AND t AND c AND NOT l6", 6),
]

COMMENTED_RULES = [
    ("n AND NOT r", 1),
    ("n AND NOT s", 2),
    ("t", 0),
    ("c AND NOT m", 3),
    ("c", 4),
    ("l3", 5),
    ("l6", 6),
]

RULE_SETS = {"coded": CODED_RULES, "commented": COMMENTED_RULES}
LABELS = tuple(range(7))


def label_column(rules) -> Column:
    """The first matching rule's label as an int column (0 when none matches)."""
    branches = " ".join(f"WHEN {cond} THEN {int(label)}" for cond, label in rules)
    return F.expr(f"CAST(CASE {branches} ELSE 0 END AS INT)")


def cohort_inputs(spark: SparkSession, folder: str) -> CohortInputs:
    """The five tables the cohorts read, from a folder of warehouse tables."""
    return CohortInputs(*(read_table(spark, folder, t) for t in
                          ("app_log", "device_daily", "registrations", "account_devices",
                           "sign_ins")))


def push_labels(flags: DataFrame, rules=CODED_RULES) -> DataFrame:
    """Each flagged device with the label of the first matching rule."""
    return flags.select("did", label_column(rules).alias("label"))


def label_counts(flags: DataFrame) -> DataFrame:
    """Audience size per label under every rule set; all labels present, 0 when empty."""
    names = list(RULE_SETS)
    labelled = flags.select(*[label_column(RULE_SETS[n]).alias(n) for n in names])
    stacked = labelled.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rules"), F.col(n).alias("label")) for n in names])).alias("x"))
    counts = stacked.groupBy("x.rules", "x.label").agg(F.count("*").alias("devices"))
    spine = flags.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rules"), F.lit(lab).alias("label"))
        for n in names for lab in LABELS])).alias("k")).select("k.*")
    return (spine.join(counts, ["rules", "label"], "left")
            .select("rules", F.col("label").cast("int").alias("label"),
                    F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices")))


# --- jobs ---------------------------------------------------------------------------------------

def device_cohort_flags_job(spark: SparkSession, folder: str,
                            config: RunConfig = RunConfig()) -> DataFrame:
    """The eight cohort flags of every active device on the run day."""
    return cohort_flags(cohort_inputs(spark, folder), config)


def cohort_members_job(spark: SparkSession, folder: str,
                       config: RunConfig = RunConfig()) -> DataFrame:
    """Every cohort of the run day as (cohort, device) rows, the active audience included."""
    return cohort_members(cohort_inputs(spark, folder), config)


def push_labels_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Push label 0-6 for every active device under the rule set the production job applies."""
    return push_labels(device_cohort_flags_job(spark, folder, config), CODED_RULES)


def push_labels_commented_job(spark: SparkSession, folder: str,
                              config: RunConfig = RunConfig()) -> DataFrame:
    """Push label 0-6 for every active device under the rule set the job's documentation describes.
    """
    return push_labels(device_cohort_flags_job(spark, folder, config), COMMENTED_RULES)


def push_label_counts_job(spark: SparkSession, folder: str,
                          config: RunConfig = RunConfig()) -> DataFrame:
    """Audience size per push label under both rule sets, every label present."""
    return label_counts(device_cohort_flags_job(spark, folder, config))


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

COHORT_FLAGS_SQL = """
WITH ok_dev AS (SELECT userid, did FROM account_devices
                WHERE did IS NOT NULL AND did NOT IN ('', 'NULL')),
snap AS (SELECT uid.did AS did, last_date FROM device_daily
         WHERE dt = 20240313 AND uid.did IS NOT NULL AND uid.did NOT IN ('', 'NULL')),
s AS (SELECT DISTINCT uid.did AS did FROM app_log
      WHERE dt = 20240314 AND uid.did IS NOT NULL AND uid.did NOT IN ('', 'NULL')),
aud AS (SELECT did FROM snap WHERE last_date >= 20240308 UNION SELECT did FROM s),
n AS (SELECT did FROM s WHERE did NOT IN (SELECT did FROM snap)
      UNION SELECT uid.did FROM device_daily
      WHERE dt BETWEEN 20240308 AND 20240313 AND is_new
        AND uid.did IS NOT NULL AND uid.did NOT IN ('', 'NULL')),
r AS (SELECT d.did FROM registrations g JOIN ok_dev d ON d.userid = g.id
      WHERE g.create_time >= '2024-03-08 00:00:00' AND g.create_time <= '2024-03-14 23:59:59'),
t AS (SELECT d.did FROM sign_ins g JOIN ok_dev d USING (userid)
      WHERE g.last_modify_time >= '2024-03-14 00:00:00'),
y AS (SELECT * FROM sign_ins
      WHERE last_modify_time >= '2024-03-13 00:00:00' AND last_modify_time <= '2024-03-13 23:59:59'),
c AS (SELECT d.did FROM y JOIN ok_dev d USING (userid) WHERE y.sign_count > '0'),
m AS (SELECT d.did FROM y JOIN ok_dev d USING (userid)
      WHERE (TRY_CAST(trim(y.sign_count) AS BIGINT) + 1) % 7 = 0),
l3 AS (SELECT did FROM snap WHERE last_date >= 20240311 UNION SELECT did FROM s),
l6 AS (SELECT did FROM snap WHERE last_date >= 20240308 AND last_date < 20240311)
SELECT a.did,
       a.did IN (SELECT did FROM r) AS r, a.did IN (SELECT did FROM n) AS n,
       a.did IN (SELECT did FROM s) AS s, a.did IN (SELECT did FROM t) AS t,
       a.did IN (SELECT did FROM c) AS c, a.did IN (SELECT did FROM m) AS m,
       a.did IN (SELECT did FROM l3) AS l3, a.did IN (SELECT did FROM l6) AS l6
FROM aud a
"""

PUSH_LABELS_SQL = f"""
WITH f AS ({COHORT_FLAGS_SQL})
SELECT did, CAST(CASE
  WHEN n AND NOT r THEN 1
  WHEN n AND r AND NOT s THEN 2
  WHEN n AND r AND s AND NOT t THEN
       CASE WHEN c AND m THEN 3 WHEN c THEN 4 WHEN l3 THEN 5 WHEN l6 THEN 6 ELSE 0 END
  WHEN NOT n AND t AND NOT c THEN CASE WHEN m THEN 3 ELSE 4 END
  WHEN NOT n AND t AND c THEN CASE WHEN NOT l3 THEN 5 WHEN NOT l6 THEN 6 ELSE 0 END
  ELSE 0 END AS INTEGER) AS label
FROM f
"""

PUSH_LABELS_COMMENTED_SQL = f"""
WITH f AS ({COHORT_FLAGS_SQL})
SELECT did, CAST(CASE
  WHEN n AND NOT r THEN 1 WHEN n AND NOT s THEN 2 WHEN t THEN 0
  WHEN c AND NOT m THEN 3 WHEN c THEN 4 WHEN l3 THEN 5 WHEN l6 THEN 6 ELSE 0 END AS INTEGER) AS label
FROM f
"""

COHORT_MEMBERS_SQL = f"""
WITH f AS ({COHORT_FLAGS_SQL}),
ok_dev AS (SELECT userid, did FROM account_devices
           WHERE did IS NOT NULL AND did NOT IN ('', 'NULL')),
snap AS (SELECT uid.did AS did, last_date FROM device_daily
         WHERE dt = 20240313 AND uid.did IS NOT NULL AND uid.did NOT IN ('', 'NULL')),
s AS (SELECT DISTINCT uid.did AS did FROM app_log
      WHERE dt = 20240314 AND uid.did IS NOT NULL AND uid.did NOT IN ('', 'NULL')),
y AS (SELECT * FROM sign_ins
      WHERE last_modify_time >= '2024-03-13 00:00:00' AND last_modify_time <= '2024-03-13 23:59:59')
SELECT DISTINCT * FROM (
  SELECT 'active' AS cohort, did FROM f
  UNION ALL SELECT 'registered', d.did FROM registrations g JOIN ok_dev d ON d.userid = g.id
      WHERE g.create_time >= '2024-03-08 00:00:00' AND g.create_time <= '2024-03-14 23:59:59'
  UNION ALL SELECT 'new', did FROM s WHERE did NOT IN (SELECT did FROM snap)
  UNION ALL SELECT 'new', uid.did FROM device_daily
      WHERE dt BETWEEN 20240308 AND 20240313 AND is_new
        AND uid.did IS NOT NULL AND uid.did NOT IN ('', 'NULL')
  UNION ALL SELECT 'started_today', did FROM s
  UNION ALL SELECT 'signed_today', d.did FROM sign_ins g JOIN ok_dev d USING (userid)
      WHERE g.last_modify_time >= '2024-03-14 00:00:00'
  UNION ALL SELECT 'streak', d.did FROM y JOIN ok_dev d USING (userid) WHERE y.sign_count > '0'
  UNION ALL SELECT 'streak_milestone', d.did FROM y JOIN ok_dev d USING (userid)
      WHERE (TRY_CAST(trim(y.sign_count) AS BIGINT) + 1) % 7 = 0
  UNION ALL SELECT 'recent', did FROM snap WHERE last_date >= 20240311
  UNION ALL SELECT 'recent', did FROM s
  UNION ALL SELECT 'lapsing', did FROM snap WHERE last_date >= 20240308 AND last_date < 20240311)
"""

PUSH_LABEL_COUNTS_SQL = f"""
WITH coded AS ({PUSH_LABELS_SQL}), commented AS ({PUSH_LABELS_COMMENTED_SQL}),
spine AS (SELECT r.rules, CAST(l.label AS INTEGER) AS label
          FROM (VALUES ('coded'), ('commented')) r(rules), range(7) l(label)),
counts AS (SELECT 'coded' AS rules, label, count(*) AS devices FROM coded GROUP BY label
           UNION ALL
           SELECT 'commented', label, count(*) FROM commented GROUP BY label)
SELECT s.rules, s.label, CAST(coalesce(c.devices, 0) AS BIGINT) AS devices
FROM spine s LEFT JOIN counts c USING (rules, label)
"""
