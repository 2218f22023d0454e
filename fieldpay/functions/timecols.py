"""Timestamps, device time text and elapsed minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full device date-time: date, a space or "T", time, optional fraction of a second.
FULL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def parse_device_time(text: Column) -> Column:
    """Read device time text as a wall-clock timestamp; anything not a full date-time is NULL."""
    return F.when(text.rlike(FULL_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_unreadable_time(text: Column) -> Column:
    """True for non-empty text that is not a full date-time (NULL and empty are not issues)."""
    return F.coalesce(text.isNotNull() & (text != "") & parse_device_time(text).isNull(), F.lit(False))


def midnight(day: Column) -> Column:
    """Midnight of a date as a wall-clock timestamp."""
    return day.cast("timestamp_ntz")


def or_midnight_of(ts: Column, day: Column) -> Column:
    """``ts``, or midnight of ``day`` when ``ts`` is missing."""
    return F.coalesce(ts, midnight(day))


def at_time(day: Column, seconds: Column) -> Column:
    """A date combined with a time of day given in seconds since midnight."""
    return F.timestamp_add("SECOND", seconds, midnight(day))


def minutes_between(start: Column, end: Column) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``, truncated toward zero, signed."""
    return F.timestamp_diff("MINUTE", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed whole hours from ``start`` to ``end``, truncated toward zero, signed."""
    return F.timestamp_diff("HOUR", start, end)


def clock_minutes(start_seconds: Column, end_seconds: Column) -> Column:
    """Whole minutes between two times of day (seconds since midnight), truncated, no wrap at midnight."""
    return ((end_seconds.cast("long") - start_seconds.cast("long")) / F.lit(60)).cast("long")
