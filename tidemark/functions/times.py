"""Date and time helpers for timezone-naive UTC timestamps.

Several built-ins (``date_trunc``, ``timestamp_millis``, datetime literals) depend on the session time zone. These
expressions do not, so results are the same in every session.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
# Epoch seconds at the start of year 1 and at the end of year 9999.
CALENDAR_START_SECONDS = -62_135_596_800
CALENDAR_END_SECONDS = 253_402_300_800

TimeUnit = Literal["month", "day", "hour"]
UNDATED_PERIOD = "none"
_PERIOD_NAME_LENGTHS = {
    "month": len("2025-01"),
    "day": len("2025-01-31"),
    "hour": len("2025-01-31T23"),
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(as_utc(value).isoformat(" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create a day-time interval literal with microsecond precision."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def from_epoch_millis(millis: Column) -> Column:
    """Convert integer epoch milliseconds to a UTC timestamp."""
    return timestamp_literal(EPOCH) + millis.cast("bigint") * interval_literal(
        timedelta(milliseconds=1)
    )


def date_from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. Return null outside the years 1 to 9999."""
    in_range = (seconds >= CALENDAR_START_SECONDS) & (seconds < CALENDAR_END_SECONDS)
    return F.date_from_unix_date(
        F.floor(F.when(in_range, seconds) / SECONDS_PER_DAY).cast("int")
    )


def tumbling_window_start(time: Column, minutes: int) -> Column:
    """Return the start of the ``minutes``-long tumbling window for ``time``. Rows with a null ``time`` are dropped."""
    return F.window(time, f"{minutes} minutes")["start"]


def format_period(time: Column, unit: TimeUnit) -> Column:
    """Format ``time`` as an ISO month, day or hour that sorts chronologically. Null becomes ``UNDATED_PERIOD``."""
    iso_string = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    clamped = F.when(iso_string.startswith("+"), "9999-12-31T23").otherwise(iso_string)
    return F.coalesce(
        F.substring(clamped, 1, _PERIOD_NAME_LENGTHS[unit]), F.lit(UNDATED_PERIOD)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Compute the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def within_dates(start_date: date | None, end_date: date | None) -> Column:
    """Check whether the ``date`` column is within the inclusive range. Pass None to leave either end unbounded."""
    date_col = F.col("date")
    return date_col.between(start_date or date_col, end_date or date_col)
