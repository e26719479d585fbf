"""Durations and calendar attributes, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _elapsed(start: str, end: str) -> Column:
    return F.col(end).cast("timestamp_ntz") - F.col(start).cast("timestamp_ntz")


def elapsed_hours(start: str, end: str) -> Column:
    """Return whole hours between two wall-clock times, truncated toward zero: 10:30 to 12:29 is 1."""
    return _elapsed(start, end).cast("interval hour").cast("bigint")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return exact seconds between two wall-clock times, as a decimal so that sums do not depend on row order."""
    return _elapsed(start, end).cast("decimal(18,6)")


def calendar_day_hours(start: str, end: str) -> Column:
    """Return 24 hours per calendar day between two dates; zero or negative if ``end`` is not after ``start``."""
    return F.datediff(end, start) * 24


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return the day, month, year, quarter and half-year of a date, keyed by date dimension column name."""
    return {
        "dia": F.dayofmonth(date_col),
        "mes": F.month(date_col),
        "ano": F.year(date_col),
        "trimestre": F.quarter(date_col),
        "semestre": F.ceil(F.quarter(date_col) / 2).cast("int"),
    }


def month_index(year: str, month: str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.col(year) * 12 + F.col(month) - 1
