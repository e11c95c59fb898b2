"""Parsing of raw text fields from landing and flow files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcurve.functions.calendar import _c

# A compact reading time: yyyyMMddHH, a literal 24, then mmss.
COMPACT_TIME = r"^[0-9]{10}24[0-9]{4}$"
# A London reading time: yyyy-MM-dd HH:mm:ss with an optional fraction of up to seven digits.
LONDON_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,7}))?$"
# A register-read time in a flow file: yyyyMMddHHmmss.
FLOW_TIME = r"^[0-9]{14}$"


def finite_double(text: Column | str) -> Column:
    """The number in a text field, or NULL when it is empty, not a number or not finite."""
    v = F.trim(_c(text)).try_cast("double")
    return F.when(v.between(F.lit(-1.7976931348623157e308), F.lit(1.7976931348623157e308)), v)


def _int(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def compact_timestamp(text: Column | str) -> Column:
    """Parse ``yyyyMMddHH`` + ``24`` + ``mmss`` by position; anything else is NULL.

    Out-of-range fields (month 13, hour 24, second 60, 30 February) give NULL.

    The literal ``24`` is cut out by position, never by search-and-replace,
    so minutes or seconds of 24 stay intact.
    """
    t = F.trim(_c(text))
    return F.when(
        t.rlike(COMPACT_TIME) & (_int(t, 15, 2) < 60),
        F.try_make_timestamp_ntz(
            _int(t, 1, 4), _int(t, 5, 2), _int(t, 7, 2), _int(t, 9, 2),
            _int(t, 13, 2), _int(t, 15, 2),
        ),
    )


def flow_timestamp(text: Column | str) -> Column:
    """Parse ``yyyyMMddHHmmss``; anything else is NULL."""
    t = F.trim(_c(text))
    return F.when(
        t.rlike(FLOW_TIME) & (_int(t, 13, 2) < 60),
        F.try_make_timestamp_ntz(
            _int(t, 1, 4), _int(t, 5, 2), _int(t, 7, 2), _int(t, 9, 2),
            _int(t, 11, 2), _int(t, 13, 2),
        ),
    )


def flow_day(text: Column | str) -> Column:
    """Midnight of a ``yyyyMMdd`` day; anything else is NULL."""
    t = F.trim(_c(text))
    return F.when(
        t.rlike(r"^[0-9]{8}$"),
        F.try_make_timestamp_ntz(
            _int(t, 1, 4), _int(t, 5, 2), _int(t, 7, 2), F.lit(0), F.lit(0), F.lit(0)
        ),
    )


def london_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fffffff]``; anything else is NULL.

    One pattern match checks the shape; the fields are then cut by position.
    The fraction keeps microsecond precision; a seventh digit is truncated.
    """
    t = F.trim(_c(text))
    frac = F.rpad(F.substring(t, 21, 6), 6, "0")
    seconds = F.concat(F.substring(t, 18, 2), F.lit("."), frac).try_cast("decimal(8,6)")
    return F.when(
        t.rlike(LONDON_TIME) & (_int(t, 18, 2) < 60),
        F.try_make_timestamp_ntz(
            _int(t, 1, 4), _int(t, 6, 2), _int(t, 9, 2), _int(t, 12, 2), _int(t, 15, 2), seconds
        ),
    )


def compact_time_text(ts: Column | str) -> Column:
    """Render a reading time as ``yyyyMMddHH`` + ``24`` + ``mmss``."""
    t = _c(ts)
    return F.concat(F.date_format(t, "yyyyMMddHH"), F.lit("24"), F.date_format(t, "mmss"))
