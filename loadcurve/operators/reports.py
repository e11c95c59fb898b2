"""Dashboard metrics: anomaly, forecast-cost and weather panels.

Each function is the dashboard's query together with the reduction its
panel applies, computed for all meters at once.
"""

from __future__ import annotations

from calendar import isleap
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.calendar import date_literal, week_start
from loadcurve.functions.money import DASHBOARD, WEATHER_DASHBOARD, Tariff
from loadcurve.operators.anomaly import flag_scored_days
from loadcurve.operators.joins import bounded_broadcast
from loadcurve.operators.selection import select_readings, time_window

DateLike = str | date | datetime


def _flagged(scores: DataFrame, meter_id: str | None) -> DataFrame:
    if meter_id is not None:
        scores = scores.where(F.col("meter_id") == F.lit(meter_id))
    return (
        flag_scored_days(scores)
        .where(F.col("anomaly") != 0)
        .withColumn("direction", F.col("anomaly").cast("int"))
    )


def anomaly_stats(scores: DataFrame, year: int, tariff: Tariff = DASHBOARD,
                  meter_id: str | None = None) -> DataFrame:
    """Mean cost, mean use and count of spike (1) and dip (-1) days per meter in one year."""
    in_year = scores.where(
        (F.col("ds") >= date_literal(f"{year}-01-01")) & (F.col("ds") < date_literal(f"{year + 1}-01-01"))
    )
    return _flagged(in_year, meter_id).groupBy("meter_id", "direction").agg(
        F.avg(tariff.cost(F.col("consumption"))).alias("avg_cost"),
        F.avg("consumption").alias("avg_consumption"),
        F.count(F.lit(1)).alias("flagged_days"),
    )


def anomalies_by_weekday(scores: DataFrame, meter_id: str | None = None) -> DataFrame:
    """Number of spike or dip days per short weekday name (Mon .. Sun), over all years."""
    return _flagged(scores, meter_id).groupBy(
        "meter_id", "direction", F.date_format("ds", "E").alias("day")
    ).agg(F.count("consumption").alias("flagged_days"))


def weekly_anomaly_cost(scores: DataFrame, tariff: Tariff = DASHBOARD,
                        meter_id: str | None = None) -> DataFrame:
    """Cost of spike or dip days per Monday-based week."""
    return _flagged(scores, meter_id).groupBy(
        "meter_id", "direction", week_start("ds").alias("week_start")
    ).agg(F.sum(tariff.cost(F.col("consumption"))).alias("cost"))


def weekly_cost_trend(weekly: DataFrame, scores: DataFrame, tariff: Tariff = DASHBOARD,
                      meter_id: str | None = None) -> DataFrame:
    """Weekly rollup cost for weeks in which the meter has any scored day, keyed by that day's Monday.

    The scored days are reduced to distinct (meter, year, month, week, Monday)
    keys before the join, so the join's fan-out is at most the number of
    weekly rollup rows.
    """
    keys = scores.select(
        "meter_id",
        F.year("ds").alias("year"),
        F.month("ds").alias("month"),
        F.weekofyear("ds").alias("week_of_year"),
        week_start("ds").alias("week_start"),
    ).distinct()
    if meter_id is not None:
        keys = keys.where(F.col("meter_id") == F.lit(meter_id))
    return (
        weekly.join(keys, ["meter_id", "year", "month", "week_of_year"], "inner")
        .select("meter_id", tariff.cost(F.col("aggregated_consumption")).alias("cost"), "week_start")
        .distinct()
    )


def average_weekly_cost(readings: DataFrame, year: int, tariff: Tariff = DASHBOARD,
                        meter_id: str | None = None) -> DataFrame:
    """Per meter: the mean over ISO weeks of the week's cost within one calendar year."""
    df = select_readings(readings, meters=meter_id, year=year)
    weeks = df.groupBy("meter_id", F.weekofyear("reading_date_time").alias("week")).agg(
        F.sum(tariff.cost(F.col("reading_value"))).alias("week_cost")
    )
    return weeks.groupBy("meter_id").agg(F.avg("week_cost").alias("avg_weekly_cost"))


def forecast_cost(forecast: DataFrame, tariff: Tariff = DASHBOARD,
                  meter_id: str | None = None) -> DataFrame:
    """Total cost of each meter's stored forecast rows, over every run."""
    if meter_id is not None:
        forecast = forecast.where(F.col("meter_id") == F.lit(meter_id))
    return forecast.groupBy("meter_id").agg(
        F.sum(tariff.cost(F.col("consumption"))).alias("forecast_cost")
    )


def forecast_change(readings: DataFrame, forecast: DataFrame, year: int,
                    tariff: Tariff = DASHBOARD, meter_id: str | None = None) -> DataFrame:
    """(forecast cost - average weekly cost) / average weekly cost, per forecast meter."""
    fc = forecast_cost(forecast, tariff, meter_id)
    awc = average_weekly_cost(readings, year, tariff, meter_id)
    return fc.join(awc, "meter_id", "left").select(
        "meter_id",
        "forecast_cost",
        "avg_weekly_cost",
        F.when(
            F.col("avg_weekly_cost") != 0,
            (F.col("forecast_cost") - F.col("avg_weekly_cost")) / F.col("avg_weekly_cost"),
        ).alias("change"),
    )


def daily_cost(readings: DataFrame, start: DateLike, end: DateLike, tariff: Tariff = DASHBOARD,
               meter_id: str | None = None) -> DataFrame:
    """Actual cost per meter and day over ``[start, end)``, in date order."""
    df = select_readings(readings, meters=meter_id, start=start, end=end)
    return (
        df.groupBy("meter_id", F.to_date("reading_date_time").alias("day"))
        .agg(F.sum(tariff.cost(F.col("reading_value"))).alias("cost"))
        .orderBy("meter_id", "day")
    )


def daily_forecast(forecast: DataFrame, tariff: Tariff | None = None,
                   meter_id: str | None = None) -> DataFrame:
    """Forecast total per meter and day over all stored runs; unpriced unless a tariff is given."""
    if meter_id is not None:
        forecast = forecast.where(F.col("meter_id") == F.lit(meter_id))
    value = F.col("consumption") if tariff is None else tariff.cost(F.col("consumption"))
    return (
        forecast.groupBy("meter_id", F.to_date("datetime").alias("day"))
        .agg(F.sum(value).alias("consumption"))
        .orderBy("meter_id", "day")
    )


def hourly_actual_vs_forecast(readings: DataFrame, forecast: DataFrame, year: int,
                              weekday: str = "Monday", meter_id: str | None = None) -> DataFrame:
    """Actual and forecast sums per ISO week and hour of day for one weekday name.

    Only the actual side is limited to ``year``; both sides are summed
    before the join, so the join sees one row per (meter, week, hour).
    """
    actual_rows = select_readings(readings, meters=meter_id, year=year).where(
        F.date_format("reading_date_time", "EEEE") == F.lit(weekday)
    )
    actual = actual_rows.groupBy(
        "meter_id",
        F.weekofyear("reading_date_time").alias("week"),
        F.hour("reading_date_time").alias("hour"),
    ).agg(F.sum("reading_value").alias("actual_sum"))
    fc = forecast if meter_id is None else forecast.where(F.col("meter_id") == F.lit(meter_id))
    predicted = fc.where(F.date_format("datetime", "EEEE") == F.lit(weekday)).groupBy(
        "meter_id", F.weekofyear("datetime").alias("week"), F.hour("datetime").alias("hour")
    ).agg(F.sum("consumption").alias("forecast_sum"))
    return (
        actual.join(predicted, ["meter_id", "week", "hour"], "inner")
        .select("meter_id", "week", "hour", "actual_sum", "forecast_sum")
        .orderBy("meter_id", "hour")
    )


def weather_weeks(weather: DataFrame) -> DataFrame:
    """Distinct (year, month, ISO week, Monday) keys of the weather hours.

    Bounded by the calendar (at most a few rows per week of weather), so it
    is safe to broadcast.
    """
    t = F.col("time")
    return (
        weather.where(t.isNotNull())
        .select(
            F.year(t).alias("year"), F.month(t).alias("month"),
            F.weekofyear(t).alias("week_of_year"), week_start(t).alias("week_start"),
        )
        .distinct()
    )


def weekly_usage_on_weather_calendar(weekly: DataFrame, weather: DataFrame,
                                     year: int | None = None,
                                     meter_id: str | None = None) -> DataFrame:
    """Weekly rollup use for weeks present in the weather table, keyed by the weather week's Monday."""
    if year is not None:
        weekly = weekly.where(F.col("year") == F.lit(year))
    if meter_id is not None:
        weekly = weekly.where(F.col("meter_id") == F.lit(meter_id))
    keys = bounded_broadcast(weather_weeks(weather))
    return (
        weekly.join(keys, ["year", "month", "week_of_year"], "inner")
        .select("meter_id", F.col("aggregated_consumption").alias("consumption"), "week_start")
        .distinct()
    )


def yoy_usage(weekly: DataFrame, weather: DataFrame, year: int,
              tariff: Tariff = WEATHER_DASHBOARD, meter_id: str | None = None) -> DataFrame:
    """Mean weekly use and cost for ``year`` and ``year - 1``, side by side per meter.

    Both years come from one pass: the weekly rows of the two years are
    matched to the weather calendar once, deduplicated per year, then
    averaged with conditional aggregates.
    """
    both = weekly.where(F.col("year").isin(year, year - 1))
    if meter_id is not None:
        both = both.where(F.col("meter_id") == F.lit(meter_id))
    keys = bounded_broadcast(weather_weeks(weather))
    rows = (
        both.join(keys, ["year", "month", "week_of_year"], "inner")
        .select("year", "meter_id", F.col("aggregated_consumption").alias("consumption"), "week_start")
        .distinct()
    )
    out = rows.groupBy("meter_id").agg(
        F.avg(F.when(F.col("year") == year, F.col("consumption"))).alias("usage_current"),
        F.avg(F.when(F.col("year") == year - 1, F.col("consumption"))).alias("usage_previous"),
    )
    return out.select(
        "meter_id", "usage_current", "usage_previous",
        (F.col("usage_current") * tariff.rate * tariff.multiplier).alias("cost_current"),
        (F.col("usage_previous") * tariff.rate * tariff.multiplier).alias("cost_previous"),
    )


def _fahrenheit(c: str = "apparenttemperature"):
    return F.col(c) * 9 / 5 + 32


def yoy_temperature(weather: DataFrame, year: int) -> DataFrame:
    """Mean of distinct (Fahrenheit temperature, Monday) pairs for ``year`` and ``year - 1``."""
    t = F.col("time")
    pairs = (
        weather.where((F.year(t) == year) | (F.year(t) == year - 1))
        .select(F.year(t).alias("y"), _fahrenheit().alias("f"), week_start(t).alias("w"))
        .distinct()
    )
    return pairs.agg(
        F.avg(F.when(F.col("y") == year, F.col("f"))).alias("temp_current"),
        F.avg(F.when(F.col("y") == year - 1, F.col("f"))).alias("temp_previous"),
    )


def weekly_temperature(weather: DataFrame) -> DataFrame:
    """Weekly mean apparent temperature in Fahrenheit, by Monday."""
    return (
        weather.where(F.col("time").isNotNull())
        .groupBy(week_start("time").alias("week_start"))
        .agg(F.avg(_fahrenheit()).alias("temperature_f"))
        .orderBy("week_start")
    )


def years_before(day: DateLike, years: int) -> date:
    """The same day of an earlier year; 28 February for a leap day that the year lacks."""
    d = date.fromisoformat(str(day)[:10])
    if (d.month, d.day) == (2, 29) and not isleap(d.year - years):
        d = d.replace(day=28)
    return d.replace(year=d.year - years)


def in_weeks_from(readings: DataFrame, start: date, end: date) -> DataFrame:
    """Readings of the whole weeks whose Monday lies in ``[start, end)``, for reports by week.

    Both bounds move to the next Monday, so the filter prunes by date but cuts no week.
    """
    monday = lambda d: d + timedelta(days=-d.weekday() % 7)
    return time_window(readings, monday(start), monday(end))


def weekly_cost_vs_temperature(weekly: DataFrame, weather: DataFrame, start: DateLike,
                               end: DateLike, years_back: int = 0,
                               tariff: Tariff = WEATHER_DASHBOARD,
                               meter_id: str | None = None) -> DataFrame:
    """Weekly rollup cost next to the week's mean Fahrenheit temperature.

    ``years_back`` moves both bounds back that many years (the past-year panel).
    """
    s, e = years_before(start, years_back), years_before(end, years_back)
    rows = weekly_usage_on_weather_calendar(weekly, weather, None, meter_id).where(
        (F.col("week_start") >= date_literal(s.isoformat()))
        & (F.col("week_start") < date_literal(e.isoformat()))
    )
    temps = weekly_temperature(weather)
    return rows.join(temps, "week_start", "inner").select(
        "meter_id", "week_start", tariff.cost(F.col("consumption")).alias("cost"), "temperature_f"
    )


def dimension_values(scores: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct meters and years of the anomaly store and of the readings behind the rollups."""
    anomaly = scores.select(F.lit("anomaly").alias("source"), "meter_id", F.year("ds").alias("y"))
    rollup = readings.select(
        F.lit("rollup").alias("source"), "meter_id", F.year("reading_date_time").alias("y")
    )
    both = anomaly.unionByName(rollup)
    meters = both.select("source", F.lit("meter").alias("kind"), F.col("meter_id").alias("value"))
    years = both.where(F.col("y").isNotNull()).select(
        "source", F.lit("year").alias("kind"), F.col("y").cast("string").alias("value")
    )
    return meters.unionByName(years).distinct()
