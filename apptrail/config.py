"""Run parameters shared by the daily jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta


def _parse_day(day: int) -> date:
    return datetime.strptime(str(day), "%Y%m%d").date()


def days_before(day: int, n: int) -> int:
    """``yyyyMMdd`` int of ``day`` minus ``n`` days (negative ``n`` moves forward)."""
    return int((_parse_day(day) - timedelta(days=n)).strftime("%Y%m%d"))


def iso_day(day: int) -> str:
    """``yyyy-MM-dd`` text of a ``yyyyMMdd`` int."""
    return _parse_day(day).strftime("%Y-%m-%d")


def day_start(day: int) -> str:
    """First second of a day as ``yyyy-MM-dd HH:mm:ss`` text."""
    return iso_day(day) + " 00:00:00"


def day_end(day: int) -> str:
    """Last second of a day as ``yyyy-MM-dd HH:mm:ss`` text."""
    return iso_day(day) + " 23:59:59"


# Event codes that count as an app engagement for acquisition attribution.
ATTRIBUTION_EVENT_CODES = (
    4, 5, 6, 7, 8, 9, 11, 15, 16, 17, 18, 19, 21, 22, 25, 26, 27, 29, 30, 32, 35, 36, 37, 38,
)

# Event codes of ad exposures and ad clicks.
AD_EXPOSURE_EVENT = "36"
AD_CLICK_EVENT = "37"

# Advertising id sent when the user disabled tracking.
TRACKING_OFF_ADID = "00000000-0000-0000-0000-000000000000"


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one daily run.

    ``run_day`` is the day being processed as a ``yyyyMMdd`` int and ``clock`` the wall-clock
    time the run treats as "now" (``yyyy-MM-dd HH:mm:ss``, UTC). Jobs never read the real clock,
    so a rerun of a day gives the same result. The default run day, 2024-03-14, is the last
    complete day of the sample tables the tests use.
    """

    run_day: int = 20240314
    clock: str | None = None

    @property
    def now(self) -> str:
        return self.clock or day_end(self.run_day)

    def before(self, n: int) -> int:
        return days_before(self.run_day, n)
