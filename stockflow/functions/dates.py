"""Date arithmetic used across the purchasing, sales and stock operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A literal date column from a ``date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def day_interval(end, start) -> Column:
    """Unsigned whole days between two dates, null when either is null.

    Dates have no time of day or zone, so daylight-saving changes never add a
    day.  Published to SQL as ``day_interval(end_date, start_date)``.
    """
    return F.abs(F.datediff(_col(end), _col(start)))


def days_between(end, start) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", F.to_date(_col(c))).cast("date")
