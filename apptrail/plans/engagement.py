"""How devices use the app: visits, and the risk that they stay away.

``app_sessions`` splits the raw log into visits. The log is shuffled once, by device and span of six
hours, and put in order within each span: a very active device does not gather its log in one task.
Most visits are whole then. Only those near the edge of a span, which may go on in the next, and those
of several users are shuffled again to be put together.

``lapse_risk`` scores active devices by a model of which devices stayed away before. The days on
which a device was active are one integer per device, with a bit per day. Every input of the model
and every outcome it learns from is a part of that integer, so the log is read and shuffled once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..config import AD_CLICK_EVENT, AD_EXPOSURE_EVENT, days_before
from ..functions.timefmt import int_day_to_date
from ..sources.sinks import materialize
from ..sources.tables import flat_log, read_table, scan_days

SESSION_GAP_SECONDS = 1800

#: Blocks of the gap's length in a span that is put in order by itself: six hours for 30 minutes.
SPAN_BLOCKS = 12

#: Days whose activity describes a device, days it may stay away, and past days that are learned from.
OBSERVED_DAYS, AWAY_DAYS, LEARNED_DAYS = 7, 3, 2


def _with_starts(rows: DataFrame, first: str, last: str, in_order: WindowSpec, gap: int) -> DataFrame:
    """``rows`` with ``start``: the ``first`` of the latest row so far that follows a pause of ``gap`` microseconds."""
    pause = F.unix_micros(first) - F.unix_micros(F.lag(last).over(in_order))
    begins = F.when(F.coalesce(pause >= gap, F.lit(True)), F.col(first))
    return rows.withColumn("begins", begins).withColumn("start", F.max("begins").over(in_order)).drop("begins")


def app_sessions(app_log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per visit: a device's rows without a pause of ``gap_seconds`` or more between them.

    Rows of equal ``seq`` are copies and count once. Rows without a device id are left out.
    """
    gap = gap_seconds * 1_000_000

    def block(time: str | Column) -> Column:
        return F.floor(F.unix_micros(time) / gap)

    def at_edge(time: str | Column) -> Column:
        return F.pmod(block(time), F.lit(SPAN_BLOCKS)).isin(0, SPAN_BLOCKS - 1)

    span = Window.partitionBy("did", "span")
    in_order = span.orderBy("arrival_ts", "seq")
    rows = (flat_log(app_log, "did", "uuid", "event", "arrival_ts", "seq").where(F.col("did") != "")
            .withColumn("uuid", F.coalesce("uuid", F.lit("")))
            .withColumn("span", F.floor(block("arrival_ts") / SPAN_BLOCKS)))
    # Copies agree in device and time, so they follow each other.
    rows = rows.withColumn("seq_before", F.lag("seq").over(in_order)).where("seq_before is null or seq_before <> seq")
    rows = _with_starts(rows, "arrival_ts", "arrival_ts", in_order, gap)
    same_visit = F.lag("start").over(in_order).eqNullSafe(F.col("start"))
    rows = rows.withColumn("user_changes", same_visit & (F.lag("uuid").over(in_order) != F.col("uuid")))
    last_visit = F.col("start") == F.max("start").over(span)
    goes_on = at_edge("start") | (last_visit & at_edge(F.max("arrival_ts").over(span)))
    parts = materialize(
        rows.withColumn("whole", ~(goes_on | F.max("user_changes").over(span)))
        .groupBy("did", "span", "start", "whole", "uuid").agg(
            F.max("arrival_ts").alias("end"), F.count("*").alias("events"),
            F.count_if(F.col("event") == AD_EXPOSURE_EVENT).alias("exposures"),
            F.count_if(F.col("event") == AD_CLICK_EVENT).alias("clicks")), "visit_parts")
    whole = parts.where("whole").withColumn("users", (F.col("uuid") != "").cast("long"))

    rest = parts.where("not whole").withColumnRenamed("start", "part")
    # The order needs one row per part, not per user: a device may have very many users.
    starts = _with_starts(rest.groupBy("did", "part").agg(F.max("end").alias("end")), "part", "end",
                          Window.partitionBy("did").orderBy("part"), gap).select("did", "part", "start")
    joined = rest.join(starts, ["did", "part"]).groupBy("did", "start").agg(
        F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("exposures").alias("exposures"),
        F.sum("clicks").alias("clicks"), F.count_distinct(F.nullif("uuid", F.lit(""))).alias("users"))
    return whole.select(*joined.columns).union(joined).withColumnsRenamed({"start": "session_start", "end": "session_end"})


def active_days(app_log: DataFrame, first: int, last: int) -> DataFrame:
    """``(did, days)``: bit ``i`` of ``days`` tells whether the device was active ``i`` days after ``first``."""
    index = F.date_diff(int_day_to_date(F.col("dt")), int_day_to_date(F.lit(first)))
    log = flat_log(scan_days(app_log, first, last), "did", "dt").where(F.col("did") != "")
    return log.groupBy("did").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), index)).alias("days"))


def _bits(days: Column, start: int, n: int) -> Column:
    return F.shiftright(days, start).bitwiseAND((1 << n) - 1)


def activity_features(window: Column, n: int = OBSERVED_DAYS) -> dict[str, Column]:
    """Model inputs from the active days of an ``n``-day window, whose last day has the highest bit."""
    active = [_bits(window, i, 1) for i in range(n)]
    count = sum(active[1:], active[0])
    known = n - F.least(*(F.when(bit == 1, i) for i, bit in enumerate(active)))
    away = n - 1 - F.greatest(*(F.when(bit == 1, i) for i, bit in enumerate(active)))
    return {**{f"active_{i}": bit for i, bit in enumerate(active)},
            "share": count / known, "known": known, "away": away, "single": (count == 1).cast("int")}


def lapse_risk(app_log: DataFrame, day: int) -> DataFrame:
    """``(did, score, lapsed)`` for every device active in the week up to ``day``.

    ``score`` is the estimated chance that the device has no log row in the three following days, and
    ``lapsed`` whether that came true. The model learns from the last days whose outcome was known on
    ``day``; no later row enters a score. Without any device to learn from, scores are 0.5.
    """
    back = OBSERVED_DAYS - 1 + AWAY_DAYS + LEARNED_DAYS - 1  # days from the first that is read to `day`
    days = materialize(active_days(app_log, days_before(day, back), days_before(day, -AWAY_DAYS)), "active_days")

    def described(end: int) -> DataFrame:
        """Devices active in the window that ends ``end`` days after the first, with their outcome."""
        seen = days.withColumn("window", _bits(F.col("days"), end - OBSERVED_DAYS + 1, OBSERVED_DAYS)).where("window != 0")
        return seen.select("did", (_bits(F.col("days"), end + 1, AWAY_DAYS) == 0).alias("lapsed"),
                           *(value.cast("double").alias(name) for name, value in features.items()))

    features = activity_features(F.col("window"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    past = described(back - AWAY_DAYS)
    for earlier in range(1, LEARNED_DAYS):
        past = past.unionByName(described(back - AWAY_DAYS - earlier))
    scored = described(back)
    if past.isEmpty():
        return scored.select("did", F.lit(0.5).alias("score"), "lapsed")
    model = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=50).fit(
        assembler.transform(past).select("features", F.col("lapsed").cast("double").alias("label")))
    # A trained model holds on to its session and cannot always be sent to tasks, but its numbers can.
    odds = sum((F.col(name) * float(weight) for name, weight in zip(features, model.coefficients)), F.lit(model.intercept))
    return scored.select("did", (1 / (1 + F.exp(-odds))).alias("score"), "lapsed")


# --- jobs over a folder of warehouse tables ---------------------------------------------------

def app_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every device in the raw log."""
    return app_sessions(read_table(spark, folder, "app_log"))


def lapse_risk_job(spark: SparkSession, folder: str, day: int = 20240311) -> DataFrame:
    """Devices active in the week up to a day, by their chance of staying away for three days."""
    return lapse_risk(read_table(spark, folder, "app_log"), day)


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

APP_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, uid.did AS did, uid.uuid AS uuid, event, arrival_ts
           FROM app_log WHERE uid.did <> ''),
g AS (SELECT *, coalesce(epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) >= 1800000000, true) AS new
      FROM r WINDOW w AS (PARTITION BY did ORDER BY arrival_ts, seq)),
s AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY did ORDER BY arrival_ts, seq) AS session FROM g)
SELECT did, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS events,
       count(*) FILTER (event = '36') AS exposures, count(*) FILTER (event = '37') AS clicks,
       count(DISTINCT nullif(uuid, '')) AS users
FROM s GROUP BY did, session
"""
