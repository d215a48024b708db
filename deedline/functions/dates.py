"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_day(d: Column) -> Column:
    """Date as the feed's recording-date text, e.g. 2018-07-05T00:00:00.000."""
    return F.date_format(d, "yyyy-MM-dd'T'00:00:00.000")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def date_parts(d: Column) -> list[Column]:
    """Year, month, day of month and ISO week number."""
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week_number"),
    ]


def date_names(d: Column) -> list[Column]:
    """English day and month names, blank-padded to nine characters."""
    return [
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_of_week"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
    ]


def date_series(start: Column, end: Column) -> Column:
    """One element per day from start to end, both included (use with explode)."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
