"""Report-time arithmetic on an explicit as_of instant (UTC).

Window bounds are computed once in Python and enter plans as literals, so
Catalyst folds them and pushes the time predicates into the scans.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_instant(value: str | datetime | date) -> datetime:
    if isinstance(value, datetime):
        dt = value
    elif isinstance(value, date):
        dt = datetime(value.year, value.month, value.day)
    else:
        text = value.strip().replace("T", " ").rstrip("Z").replace(" UTC", "")
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt


def add_months(dt: datetime, months: int) -> datetime:
    """Calendar month arithmetic that keeps the time of day (clamps the day)."""
    y, m = divmod(dt.month - 1 + months, 12)
    year, month = dt.year + y, m + 1
    days_in = [31, 29 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 28,
               31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return dt.replace(year=year, month=month, day=min(dt.day, days_in))


def month_start(dt: datetime) -> datetime:
    return datetime(dt.year, dt.month, 1)


def quarter_start(dt: datetime) -> datetime:
    return datetime(dt.year, 3 * ((dt.month - 1) // 3) + 1, 1)


def ts(dt: datetime) -> Column:
    """A UTC timestamp literal, independent of the session time zone."""
    return F.lit(dt.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z").cast("timestamp")


def day(dt: datetime | date) -> Column:
    return F.lit(dt.strftime("%Y-%m-%d")).cast("date")


def days_before(dt: datetime, n: int) -> datetime:
    return dt - timedelta(days=n)


def within(c: Column, lo: Column, hi: Column) -> Column:
    """lo <= c <= hi as two comparisons (both bounds inclusive); with literal
    bounds both reach the Parquet scan as pushed filters."""
    return (c >= lo) & (c <= hi)
