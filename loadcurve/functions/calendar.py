"""Calendar expressions over zone-less (``timestamp_ntz``) reading times.

All helpers are built-in Spark expressions, so they stay inside whole-stage
codegen and never depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | datetime | date) -> Column:
    """A ``timestamp_ntz`` literal from text such as ``2024-06-01 00:00``."""
    if isinstance(value, (datetime, date)):
        value = value.isoformat(sep=" ") if isinstance(value, datetime) else value.isoformat()
    return F.to_timestamp_ntz(F.lit(str(value)))


def date_literal(value: str | date) -> Column:
    return F.to_date(F.lit(str(value)))


def hour_floor(ts: ColumnOrName) -> Column:
    """The reading time truncated to the hour, still zone-less."""
    t = _c(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def week_start(d: ColumnOrName) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    dd = F.to_date(_c(d))
    return F.date_sub(dd, (F.dayofweek(dd) + 5) % 7)


def iso_weekday(d: ColumnOrName) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return F.weekday(F.to_date(_c(d))) + 1


def date_str(ts: ColumnOrName) -> Column:
    """``yyyyMMdd`` text of a reading time."""
    return F.date_format(_c(ts), "yyyyMMdd")


def add_hours(ts: ColumnOrName, hours: int | Column) -> Column:
    n = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", n, _c(ts))


def add_minutes(ts: ColumnOrName, minutes: int | Column) -> Column:
    n = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_add("MINUTE", n, _c(ts))


def with_calendar(df: DataFrame, ts: str = "reading_date_time") -> DataFrame:
    """Derive ``date_str`` and the six calendar fields from one reading time.

    ``week_of_year`` is the ISO week while ``year`` is the calendar year, so
    2024-12-30 is week 1 of year 2024.  A NULL time gives NULL fields.
    """
    t = F.col(ts)
    return df.withColumns(
        {
            "week_of_year": F.weekofyear(t),
            "day_of_month": F.dayofmonth(t),
            "month": F.month(t),
            "year": F.year(t),
            "hour": F.hour(t),
            "minute": F.minute(t),
            "date_str": date_str(t),
        }
    )
