"""Consumption rollups and the consumption API.

Sums keep SQL semantics: NULL values are ignored and an all-NULL group sums
to NULL.  Nothing is deduplicated, so a resent reading counts twice.  All
aggregates run as partial plus final hash aggregates, so a meter holding a
large share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.calendar import date_str
from loadcurve.operators.selection import select_readings

TS_NAME = "reading_date_time"


def _ts():
    return F.col(TS_NAME)


def _typed(readings: DataFrame, types: Iterable[str] | None) -> DataFrame:
    df = readings.where(_ts().isNotNull())
    if types is not None:
        df = df.where(F.col("reading_type").isin(list(types)))
    return df


def rollup_daily(readings: DataFrame, types: Iterable[str] | None = None) -> DataFrame:
    """Consumption per meter and reading date (``date_str``).

    Readings are grouped by the date itself, so that its text is made once per
    day of a meter and not for every reading.
    """
    return (
        _typed(readings, types)
        .groupBy("meter_id", F.to_date(_ts()).alias("day"))
        .agg(F.sum("reading_value").alias("aggregated_consumption"))
        .select("meter_id", date_str("day").alias("date_str"), "aggregated_consumption")
    )


def rollup_weekly(readings: DataFrame, types: Iterable[str] | None = None) -> DataFrame:
    """Consumption per meter, calendar year, ISO week and calendar month.

    A week spanning two months gives two rows, and the days of ISO week 1 at
    both ends of a calendar year share the year's (year, week 1) key.
    """
    return (
        _typed(readings, types)
        .groupBy(
            "meter_id",
            F.year(_ts()).alias("year"),
            F.weekofyear(_ts()).alias("week_of_year"),
            F.month(_ts()).alias("month"),
        )
        .agg(F.sum("reading_value").alias("aggregated_consumption"))
    )


def rollup_monthly(readings: DataFrame, types: Iterable[str] | None = None) -> DataFrame:
    """Consumption per meter, calendar year and month."""
    return (
        _typed(readings, types)
        .groupBy("meter_id", F.year(_ts()).alias("year"), F.month(_ts()).alias("month"))
        .agg(F.sum("reading_value").alias("aggregated_consumption"))
    )


def _day(col: str = "date_str"):
    return F.to_date(F.col(col), "yyyyMMdd")


def weekly_from_daily(daily: DataFrame) -> DataFrame:
    """The weekly rollup re-aggregated from daily rollup rows.

    Sums compose, so this equals ``rollup_weekly`` over the readings (up to
    floating-point summation order) while reading one row per meter and day
    instead of every reading.
    """
    d = _day()
    return daily.groupBy(
        "meter_id", F.year(d).alias("year"), F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
    ).agg(F.sum("aggregated_consumption").alias("aggregated_consumption"))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """The monthly rollup re-aggregated from daily rollup rows."""
    d = _day()
    return daily.groupBy("meter_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("aggregated_consumption").alias("aggregated_consumption")
    )


def consumption_daily(readings: DataFrame, year: int, meter_id: str | None = None) -> DataFrame:
    """Daily grain of the consumption API (unordered)."""
    df = select_readings(readings, meters=meter_id, year=year)
    return df.groupBy("meter_id", date_str(_ts()).alias("date_str")).agg(
        F.sum("reading_value").alias("consumption")
    )


def consumption_weekly(readings: DataFrame, year: int, meter_id: str | None = None) -> DataFrame:
    """Weekly grain of the consumption API: ISO week within a calendar year, not split by month."""
    df = select_readings(readings, meters=meter_id, year=year)
    return (
        df.groupBy("meter_id", F.weekofyear(_ts()).alias("week_of_year"))
        .agg(F.sum("reading_value").alias("consumption"))
        .select("meter_id", F.lit(year).cast("int").alias("year"), "week_of_year", "consumption")
        .orderBy("meter_id", "week_of_year")
    )


def consumption_monthly(readings: DataFrame, year: int, meter_id: str | None = None) -> DataFrame:
    """Monthly grain of the consumption API."""
    df = select_readings(readings, meters=meter_id, year=year)
    return (
        df.groupBy("meter_id", F.month(_ts()).alias("month"))
        .agg(F.sum("reading_value").alias("consumption"))
        .select("meter_id", F.lit(year).cast("int").alias("year"), "month", "consumption")
        .orderBy("meter_id", "month")
    )


def consumption(readings: DataFrame, grain: str, year: int, meter_id: str | None = None) -> DataFrame:
    """The consumption API by grain name; an unknown grain falls back to daily."""
    if grain == "weekly":
        return consumption_weekly(readings, year, meter_id)
    if grain == "monthly":
        return consumption_monthly(readings, year, meter_id)
    return consumption_daily(readings, year, meter_id)


def consumption_requests(readings: DataFrame, requests: tuple[str, ...], year: int,
                         meter_id: str | None = None) -> DataFrame:
    """Answers of the consumption API to several requests, each row marked with its request."""
    columns = {"date_str": "string", "year": "int", "week_of_year": "int", "month": "int"}
    out = None
    for request in requests:
        answer = consumption(readings, request, year, meter_id)
        rows = answer.select(
            F.lit(request).alias("requested_aggregation"), "meter_id",
            *[F.col(c) if c in answer.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()],
            "consumption")
        out = rows if out is None else out.unionByName(rows)
    return out


def regional_use(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly interval use per state; a meter counts once in every state it has accounts in.

    Readings are summed per meter and month before the join, so a meter with very many
    of them is one row per month there.
    """
    monthly = readings.where("reading_type = 'INT'").groupBy(
        "meter_id", F.year(_ts()).alias("year"), F.month(_ts()).alias("month")
    ).agg(F.sum("reading_value").alias("consumption"))
    places = accounts.select("meter_id", "state").distinct()
    return monthly.join(places, "meter_id").groupBy("state", "year", "month").agg(
        F.count("*").alias("meters"), F.sum("consumption").alias("consumption")
    )
