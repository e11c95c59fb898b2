"""Forecast-cost and weather dashboard jobs, pick lists and the weather loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.functions.money import DASHBOARD, WEATHER_DASHBOARD
from loadcurve.operators import reports, rollups, selection
from loadcurve.sources.tables import read_table

YEAR = 2024


def average_weekly_cost(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """A meter's average weekly cost in one year."""
    return reports.average_weekly_cost(read_table(spark, root, "readings"), year, DASHBOARD)


AVERAGE_WEEKLY_COST_SQL = """
SELECT meter_id, avg(c) AS avg_weekly_cost FROM (
  SELECT meter_id, weekofyear(reading_date_time) AS w, sum(reading_value * 0.11 * 10) AS c
  FROM readings
  WHERE reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
  GROUP BY 1, 2
) GROUP BY 1
"""


def forecast_cost(spark: SparkSession, root: str) -> DataFrame:
    """Total cost of each meter's stored forecast rows."""
    return reports.forecast_cost(read_table(spark, root, "forecast_history"), DASHBOARD)


FORECAST_COST_SQL = """
SELECT meter_id, sum(consumption * 0.11 * 10) AS forecast_cost FROM forecast_history GROUP BY 1
"""


def forecast_change(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Relative change of forecast cost over the average weekly cost of a year."""
    return reports.forecast_change(
        read_table(spark, root, "readings"), read_table(spark, root, "forecast_history"),
        year, DASHBOARD,
    )


FORECAST_CHANGE_SQL = f"""
WITH f AS ({FORECAST_COST_SQL}), a AS ({AVERAGE_WEEKLY_COST_SQL})
SELECT f.meter_id, f.forecast_cost, a.avg_weekly_cost,
       (f.forecast_cost - a.avg_weekly_cost) / nullif(a.avg_weekly_cost, 0) AS change
FROM f LEFT JOIN a ON f.meter_id = a.meter_id
"""


def daily_cost(spark: SparkSession, root: str, start: str = "2024-01-01 00:00:00",
               end: str = "2025-01-01 00:00:00") -> DataFrame:
    """Actual cost per meter and day over a time range, in date order."""
    return reports.daily_cost(read_table(spark, root, "readings"), start, end, DASHBOARD)


DAILY_COST_SQL = """
SELECT meter_id, CAST(reading_date_time AS DATE) AS day, sum(reading_value * 0.11 * 10) AS cost
FROM readings
WHERE reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
GROUP BY 1, 2 ORDER BY 1, 2
"""


def daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast total per meter and day, unpriced, over all stored runs."""
    return reports.daily_forecast(read_table(spark, root, "forecast_history"))


DAILY_FORECAST_SQL = """
SELECT meter_id, CAST(datetime AS DATE) AS day, sum(consumption) AS consumption
FROM forecast_history GROUP BY 1, 2 ORDER BY 1, 2
"""


def hourly_actual_vs_forecast(spark: SparkSession, root: str, year: int = YEAR,
                              weekday: str = "Monday") -> DataFrame:
    """Actual and forecast sums per ISO week and hour for one weekday name."""
    return reports.hourly_actual_vs_forecast(
        read_table(spark, root, "readings"), read_table(spark, root, "forecast_history"),
        year, weekday,
    )


HOURLY_ACTUAL_VS_FORECAST_SQL = """
WITH a AS (
  SELECT meter_id, weekofyear(reading_date_time) AS week, hour(reading_date_time) AS hour,
         sum(reading_value) AS actual_sum
  FROM readings
  WHERE reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
    AND strftime(reading_date_time, '%A') = 'Monday'
  GROUP BY 1, 2, 3
), f AS (
  SELECT meter_id, weekofyear(datetime) AS week, hour(datetime) AS hour,
         sum(consumption) AS forecast_sum
  FROM forecast_history WHERE strftime(datetime, '%A') = 'Monday'
  GROUP BY 1, 2, 3
)
SELECT a.meter_id, CAST(a.week AS INTEGER) AS week, CAST(a.hour AS INTEGER) AS hour,
       a.actual_sum, f.forecast_sum
FROM a JOIN f ON a.meter_id = f.meter_id AND a.week = f.week AND a.hour = f.hour
ORDER BY 1, 3
"""

_WEEKLY_SQL = """
weekly AS (
  SELECT meter_id, year(reading_date_time) AS year, weekofyear(reading_date_time) AS week_of_year,
         month(reading_date_time) AS month, sum(reading_value) AS aggregated_consumption
  FROM readings WHERE reading_date_time IS NOT NULL GROUP BY 1, 2, 3, 4
), wk AS (
  SELECT DISTINCT year(time) AS year, month(time) AS month, weekofyear(time) AS week_of_year,
         CAST(date_trunc('week', time) AS DATE) AS week_start
  FROM weather_hourly WHERE time IS NOT NULL
), usage AS (
  SELECT DISTINCT w.meter_id, w.aggregated_consumption AS consumption, k.week_start, w.year
  FROM weekly w JOIN wk k
    ON w.year = k.year AND w.month = k.month AND w.week_of_year = k.week_of_year
)"""


def weekly_usage_on_weather_calendar(spark: SparkSession, root: str,
                                     year: int | None = None) -> DataFrame:
    """Weekly rollup use for weeks present in the weather table, keyed by the week's Monday."""
    readings = selection.select_readings(read_table(spark, root, "readings"), year=year)
    return reports.weekly_usage_on_weather_calendar(
        rollups.rollup_weekly(readings), read_table(spark, root, "weather_hourly"), year
    )


WEEKLY_USAGE_ON_WEATHER_CALENDAR_SQL = f"""
WITH {_WEEKLY_SQL}
SELECT DISTINCT meter_id, consumption, week_start FROM usage
"""


def yoy_usage(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Mean weekly use and cost of a year beside the previous year, per meter."""
    readings = selection.time_window(
        read_table(spark, root, "readings"), f"{year - 1}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00"
    )
    return reports.yoy_usage(
        rollups.rollup_weekly(readings), read_table(spark, root, "weather_hourly"), year,
        WEATHER_DASHBOARD,
    )


YOY_USAGE_SQL = f"""
WITH {_WEEKLY_SQL},
cur AS (SELECT DISTINCT meter_id, consumption, week_start FROM usage WHERE year = 2024),
prev AS (SELECT DISTINCT meter_id, consumption, week_start FROM usage WHERE year = 2023),
c AS (SELECT meter_id, avg(consumption) AS u FROM cur GROUP BY 1),
p AS (SELECT meter_id, avg(consumption) AS u FROM prev GROUP BY 1),
m AS (SELECT meter_id FROM c UNION SELECT meter_id FROM p)
SELECT m.meter_id, c.u AS usage_current, p.u AS usage_previous,
       c.u * 0.11 * 1.0 AS cost_current, p.u * 0.11 * 1.0 AS cost_previous
FROM m LEFT JOIN c ON m.meter_id = c.meter_id LEFT JOIN p ON m.meter_id = p.meter_id
"""


def yoy_temperature(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Mean weekly apparent temperature in Fahrenheit for a year and the year before."""
    return reports.yoy_temperature(read_table(spark, root, "weather_hourly"), year)


YOY_TEMPERATURE_SQL = """
WITH p AS (
  SELECT DISTINCT year(time) AS y, apparenttemperature * 9 / 5 + 32 AS f,
         CAST(date_trunc('week', time) AS DATE) AS w
  FROM weather_hourly WHERE year(time) IN (2024, 2023)
)
SELECT avg(f) FILTER (WHERE y = 2024) AS temp_current, avg(f) FILTER (WHERE y = 2023) AS temp_previous
FROM p
"""


def weekly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean apparent temperature in Fahrenheit."""
    return reports.weekly_temperature(read_table(spark, root, "weather_hourly"))


WEEKLY_TEMPERATURE_SQL = """
SELECT CAST(date_trunc('week', time) AS DATE) AS week_start,
       avg(apparenttemperature * 9 / 5 + 32) AS temperature_f
FROM weather_hourly WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def weekly_cost_vs_temperature(spark: SparkSession, root: str, start: str = "2024-01-01",
                               end: str = "2025-01-01", years_back: int = 0) -> DataFrame:
    """Weekly rollup cost next to the week's mean apparent temperature in Fahrenheit."""
    bounds = [reports.years_before(day, years_back) for day in (start, end)]
    weekly = rollups.rollup_weekly(reports.in_weeks_from(read_table(spark, root, "readings"), *bounds))
    return reports.weekly_cost_vs_temperature(
        weekly, read_table(spark, root, "weather_hourly"),
        start, end, years_back, WEATHER_DASHBOARD,
    )


WEEKLY_COST_VS_TEMPERATURE_SQL = f"""
WITH {_WEEKLY_SQL},
rows AS (SELECT DISTINCT meter_id, consumption, week_start FROM usage),
t AS (
  SELECT CAST(date_trunc('week', time) AS DATE) AS week_start,
         avg(apparenttemperature * 9 / 5 + 32) AS temperature_f
  FROM weather_hourly WHERE time IS NOT NULL GROUP BY 1
)
SELECT r.meter_id, r.week_start, r.consumption * 0.11 * 1.0 AS cost, t.temperature_f
FROM rows r JOIN t ON r.week_start = t.week_start
WHERE r.week_start >= DATE '2024-01-01' AND r.week_start < DATE '2025-01-01'
"""


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct meters and years in the anomaly store and behind the rollups."""
    return reports.dimension_values(
        read_table(spark, root, "score_history"), read_table(spark, root, "readings")
    )


DIMENSION_VALUES_SQL = """
SELECT DISTINCT 'anomaly' AS source, 'meter' AS kind, meter_id AS value FROM score_history
UNION SELECT DISTINCT 'anomaly', 'year', CAST(year(ds) AS VARCHAR) FROM score_history
  WHERE ds IS NOT NULL
UNION SELECT DISTINCT 'rollup', 'meter', meter_id FROM readings
UNION SELECT DISTINCT 'rollup', 'year', CAST(year(reading_date_time) AS VARCHAR) FROM readings
  WHERE reading_date_time IS NOT NULL
"""


def load_weather(spark: SparkSession, root: str) -> DataFrame:
    """The hourly weather export, checked for its required columns and typed by name."""
    return read_table(spark, root, "weather_hourly")


LOAD_WEATHER_SQL = """
SELECT time, temperature, apparenttemperature, humidity, visibility, windbearing, dewpoint,
       pressure, windspeed, preciptype, icon, summary
FROM weather_hourly
"""
