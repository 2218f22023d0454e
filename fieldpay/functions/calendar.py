"""The programme calendar: half-month periods, months and the reporting day."""

from __future__ import annotations

import calendar
import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_start(day: Column) -> Column:
    """The first day of the half month: the 1st for days 1-15, else the 16th."""
    first = F.trunc(day, "month")
    return F.when(F.dayofmonth(day) <= 15, first).otherwise(F.date_add(first, 15))


def period_end(day: Column) -> Column:
    """The last day of the half month: the 15th, or the month end."""
    return F.when(F.dayofmonth(day) <= 15, F.date_add(F.trunc(day, "month"), 14)).otherwise(F.last_day(day))


def period_id(day: Column) -> Column:
    """``YYYY-MM-Q1`` for days 1-15, ``YYYY-MM-Q2`` otherwise (Q is a half month)."""
    return F.concat(F.date_format(day, "yyyy-MM"), F.when(F.dayofmonth(day) <= 15, F.lit("-Q1")).otherwise(F.lit("-Q2")))


def month_id(day: Column) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(day, "yyyy-MM")


def py_period_start(day: dt.date) -> dt.date:
    """First day of the half month of a Python date."""
    return day.replace(day=1) if day.day <= 15 else day.replace(day=16)


def py_period_id(day: dt.date) -> str:
    """Half-month id (``YYYY-MM-Q1`` / ``-Q2``) of a Python date."""
    return f"{day:%Y-%m}-{'Q1' if day.day <= 15 else 'Q2'}"


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def reporting_day(override: str | None = None, lag_days: int = 2, zone: str = "America/Sao_Paulo",
                   now: dt.datetime | None = None) -> dt.date:
    """The reporting day: today in ``zone`` minus ``lag_days``; a valid ISO override wins, an invalid one is ignored."""
    if override:
        try:
            return dt.date.fromisoformat(str(override).strip())
        except ValueError:
            pass
    current = now.astimezone(ZoneInfo(zone)) if now else dt.datetime.now(ZoneInfo(zone))
    return current.date() - dt.timedelta(days=lag_days)


def py_period_end(period: str) -> dt.date:
    """The last day of a half month such as ``2025-09-Q1``."""
    year, month, half = period.split("-")
    first = dt.date(int(year), int(month), 1)
    return first.replace(day=15 if half == "Q1" else calendar.monthrange(first.year, first.month)[1])
