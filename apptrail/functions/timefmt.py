"""UTC day and minute keys computed from epoch seconds.

The expressions use integer arithmetic on epoch seconds rather than ``date_format`` on a
timestamp, so the result is UTC whatever the session time zone is, and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.unix_seconds(ts)


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_day_int(seconds: Column) -> Column:
    """UTC ``yyyyMMdd`` int of epoch seconds."""
    d = utc_date(seconds)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def utc_minute_key(seconds: Column) -> Column:
    """UTC ``yyyyMMddHHmm`` text of epoch seconds."""
    within = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    hours = F.floor(within / 3600).cast("int")
    minutes = F.floor(F.pmod(within, F.lit(3600)) / 60).cast("int")
    return F.format_string("%08d%02d%02d", utc_day_int(seconds), hours, minutes)


def utc_minute_key_from_millis(millis: Column) -> Column:
    """UTC ``yyyyMMddHHmm`` text of epoch milliseconds."""
    return utc_minute_key(F.floor(millis / 1000))


def int_day_to_date(day: Column) -> Column:
    """Date of a ``yyyyMMdd`` int column (null when it is not a real day)."""
    return F.try_to_date(day.cast("string"), "yyyyMMdd")
