"""Calendar attributes of the date dimension.

``year`` is the calendar year while ``week`` is the ISO 8601 week number, so a
first of January may fall in week 52 or 53 of the year before. ``dow`` counts
Sunday as 0 through Saturday as 6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp (time of day dropped)."""
    return ts.cast("date")


def calendar_columns(d: Column) -> list[Column]:
    """The six smallint calendar attributes of date ``d``."""
    return [
        F.year(d).cast("short").alias("year"),
        F.quarter(d).cast("short").alias("quarter"),
        F.month(d).cast("short").alias("month"),
        F.dayofmonth(d).cast("short").alias("day"),
        F.weekofyear(d).cast("short").alias("week"),
        (F.dayofweek(d) - 1).cast("short").alias("dow"),
    ]


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later``; may be negative."""
    return F.datediff(to_date(later), to_date(earlier))
