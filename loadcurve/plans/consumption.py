"""Consumption API, rollups, reading selection and hourly/daily series.

Each job takes a folder holding the input tables and returns its result as a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
tables of the same names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import rollups, selection, series
from loadcurve.session import new_workspace
from loadcurve.sources.tables import read_table
from loadcurve.sources.tables import readings as read_readings
from loadcurve.sources.zones import read_rollup, write_rollup

YEAR = 2024
SERIES_START = "2024-06-01 00:00:00"
SERIES_END = "2025-01-01 00:00:00"
RUN_END = "2025-01-01 00:00:00"


def consumption_daily(spark: SparkSession, root: str, year: int = YEAR,
                      meter_id: str | None = None) -> DataFrame:
    """Total use per meter and day of one calendar year, all reading types."""
    return rollups.consumption_daily(read_readings(spark, root), year, meter_id)


CONSUMPTION_DAILY_SQL = """
SELECT meter_id, strftime(reading_date_time, '%Y%m%d') AS date_str,
       sum(reading_value) AS consumption
FROM readings
WHERE reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
GROUP BY 1, 2
"""


def consumption_weekly(spark: SparkSession, root: str, year: int = YEAR,
                       meter_id: str | None = None) -> DataFrame:
    """Total use per meter and ISO week of one calendar year, weeks not split by month."""
    return rollups.consumption_weekly(read_readings(spark, root), year, meter_id)


CONSUMPTION_WEEKLY_SQL = """
SELECT meter_id, CAST(2024 AS INTEGER) AS year,
       CAST(weekofyear(reading_date_time) AS INTEGER) AS week_of_year,
       sum(reading_value) AS consumption
FROM readings
WHERE reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
GROUP BY 1, 3
ORDER BY meter_id, week_of_year
"""


def consumption_monthly(spark: SparkSession, root: str, year: int = YEAR,
                        meter_id: str | None = None) -> DataFrame:
    """Total use per meter and calendar month of one year."""
    return rollups.consumption_monthly(read_readings(spark, root), year, meter_id)


CONSUMPTION_MONTHLY_SQL = """
SELECT meter_id, CAST(2024 AS INTEGER) AS year, CAST(month(reading_date_time) AS INTEGER) AS month,
       sum(reading_value) AS consumption
FROM readings
WHERE reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
GROUP BY 1, 3
ORDER BY meter_id, month
"""


def _rollup_job(spark: SparkSession, root: str, grain: str, build) -> DataFrame:
    out = f"{new_workspace(spark, f'rollup-{grain}')}/rollups/{grain}"
    write_rollup(build(read_readings(spark, root)), out, grain)
    return read_rollup(spark, out, grain)


def rollup_daily(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of the daily rollup, written as Parquet partitioned by ``date_str``."""
    return _rollup_job(spark, root, "daily", rollups.rollup_daily).select(
        "meter_id", "date_str", "aggregated_consumption"
    )


ROLLUP_DAILY_SQL = """
SELECT meter_id, strftime(reading_date_time, '%Y%m%d') AS date_str,
       sum(reading_value) AS aggregated_consumption
FROM readings WHERE reading_date_time IS NOT NULL
GROUP BY 1, 2
"""


def rollup_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of the weekly rollup, written partitioned by year and ISO week."""
    return _rollup_job(spark, root, "weekly", rollups.rollup_weekly).select(
        "meter_id", "year", "week_of_year", "month", "aggregated_consumption"
    )


ROLLUP_WEEKLY_SQL = """
SELECT meter_id, CAST(year(reading_date_time) AS INTEGER) AS year,
       CAST(weekofyear(reading_date_time) AS INTEGER) AS week_of_year,
       CAST(month(reading_date_time) AS INTEGER) AS month,
       sum(reading_value) AS aggregated_consumption
FROM readings WHERE reading_date_time IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def rollup_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of the monthly rollup, written partitioned by year and month."""
    return _rollup_job(spark, root, "monthly", rollups.rollup_monthly).select(
        "meter_id", "year", "month", "aggregated_consumption"
    )


ROLLUP_MONTHLY_SQL = """
SELECT meter_id, CAST(year(reading_date_time) AS INTEGER) AS year,
       CAST(month(reading_date_time) AS INTEGER) AS month,
       sum(reading_value) AS aggregated_consumption
FROM readings WHERE reading_date_time IS NOT NULL
GROUP BY 1, 2, 3
"""


def select_readings(spark: SparkSession, root: str, first: str = "1100000000000",
                    last: str = "1104999999999", types: tuple[str, ...] = ("INT", "AGG"),
                    start: str = "2024-03-01 00:00:00",
                    end: str = "2024-04-01 00:00:00") -> DataFrame:
    """Readings of an inclusive meter-id text range, some reading types and a half-open time range."""
    return selection.select_readings(
        read_readings(spark, root), first=first, last=last, types=types, start=start, end=end
    )


SELECT_READINGS_SQL = """
SELECT * FROM readings
WHERE meter_id BETWEEN '1100000000000' AND '1104999999999'
  AND reading_type IN ('INT', 'AGG')
  AND reading_date_time >= TIMESTAMP '2024-03-01' AND reading_date_time < TIMESTAMP '2024-04-01'
"""


def hourly_consumption(spark: SparkSession, root: str, start: str = SERIES_START,
                       end: str = SERIES_END) -> DataFrame:
    """Interval use per meter and hour over ``[start, end)``."""
    return series.hourly_consumption(read_readings(spark, root), start, end)


HOURLY_CONSUMPTION_SQL = """
SELECT meter_id, date_trunc('hour', reading_date_time) AS datetime,
       sum(reading_value) AS consumption
FROM readings
WHERE reading_type = 'INT'
  AND reading_date_time >= TIMESTAMP '2024-06-01' AND reading_date_time < TIMESTAMP '2025-01-01'
GROUP BY 1, 2
"""


def daily_series(spark: SparkSession, root: str, data_end: str = RUN_END,
                 complete_days: bool = False) -> DataFrame:
    """Daily interval use per meter over the trailing year ending at ``data_end``."""
    return series.daily_series(read_readings(spark, root), data_end, complete_days)


DAILY_SERIES_SQL = """
SELECT meter_id, CAST(reading_date_time AS DATE) AS ds, sum(reading_value) AS y
FROM readings
WHERE reading_type = 'INT'
  AND reading_date_time > TIMESTAMP '2024-01-01' AND reading_date_time <= TIMESTAMP '2025-01-01'
GROUP BY 1, 2
"""


def fill_hourly(spark: SparkSession, root: str, start: str = SERIES_START,
                end: str = SERIES_END) -> DataFrame:
    """Gap-filled hourly series per meter from its first to its last observed hour."""
    return series.hourly_series(read_readings(spark, root), start, end)


FILL_HOURLY_SQL = """
WITH h AS (
  SELECT meter_id, date_trunc('hour', reading_date_time) AS datetime, sum(reading_value) AS c
  FROM readings
  WHERE reading_type = 'INT'
    AND reading_date_time >= TIMESTAMP '2024-06-01' AND reading_date_time < TIMESTAMP '2025-01-01'
  GROUP BY 1, 2
), b AS (
  SELECT meter_id, min(datetime) AS lo, max(datetime) AS hi FROM h GROUP BY 1
), g AS (
  SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS datetime FROM b
)
SELECT g.meter_id, CAST(g.datetime AS TIMESTAMP) AS datetime, coalesce(h.c, 0.0) AS consumption
FROM g LEFT JOIN h ON g.meter_id = h.meter_id AND g.datetime = h.datetime
"""


def list_meters(spark: SparkSession, root: str, first: str | None = None,
                last: str | None = None) -> DataFrame:
    """Sorted distinct meter ids, optionally within an inclusive text range."""
    return selection.list_meters(read_readings(spark, root), first, last)


LIST_METERS_SQL = """
SELECT DISTINCT meter_id FROM readings ORDER BY meter_id
"""


def sample_meters(spark: SparkSession, root: str, n: int = 50, start: str = SERIES_START,
                  end: str = SERIES_END) -> DataFrame:
    """The training meters: the ``n`` smallest ids with interval readings in the window."""
    return selection.sample_meters(read_readings(spark, root), n, start, end)


SAMPLE_METERS_SQL = """
SELECT DISTINCT meter_id FROM readings
WHERE reading_type = 'INT'
  AND reading_date_time >= TIMESTAMP '2024-06-01' AND reading_date_time < TIMESTAMP '2025-01-01'
ORDER BY meter_id LIMIT 50
"""


def meters_by_rank(spark: SparkSession, root: str, start: int = 1, end: int = 100) -> DataFrame:
    """Meters at 1-based positions ``[start, end)`` in id order."""
    return selection.meters_by_rank(read_readings(spark, root), start, end)


METERS_BY_RANK_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, meter_id FROM (
  SELECT meter_id, row_number() OVER (ORDER BY meter_id) AS rank
  FROM (SELECT DISTINCT meter_id FROM readings)
) WHERE rank >= 1 AND rank < 100
"""


REQUESTS = ("daily", "weekly", "monthly", "yearly")


def consumption_by_grain(spark: SparkSession, root: str, requests: tuple[str, ...] = REQUESTS,
                         year: int = YEAR, meter_id: str | None = None) -> DataFrame:
    """Answers to requests by grain name; a name the API does not know answers daily."""
    return rollups.consumption_requests(read_readings(spark, root), requests, year, meter_id)


CONSUMPTION_BY_GRAIN_SQL = """
WITH r AS (
  SELECT meter_id, reading_date_time AS t, reading_value AS v FROM readings
  WHERE reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
)
SELECT q AS requested_aggregation, meter_id, strftime(t, '%Y%m%d') AS date_str, CAST(NULL AS INTEGER) AS year,
       CAST(NULL AS INTEGER) AS week_of_year, CAST(NULL AS INTEGER) AS month, sum(v) AS consumption
FROM r, (VALUES ('daily'), ('yearly')) AS x(q) GROUP BY 1, 2, 3
UNION ALL
SELECT 'weekly', meter_id, NULL, 2024, CAST(weekofyear(t) AS INTEGER) AS w, NULL, sum(v) FROM r GROUP BY meter_id, w
UNION ALL
SELECT 'monthly', meter_id, NULL, 2024, NULL, CAST(month(t) AS INTEGER) AS m, sum(v) FROM r GROUP BY meter_id, m
"""


def regional_monthly_use(spark: SparkSession, root: str) -> DataFrame:
    """Interval use and active meters per state of the customer records and month."""
    return rollups.regional_use(read_readings(spark, root), read_table(spark, root, "cis_accounts"))


REGIONAL_MONTHLY_USE_SQL = """
SELECT state, CAST(year(reading_date_time) AS INTEGER) AS year, CAST(month(reading_date_time) AS INTEGER) AS month,
       count(DISTINCT meter_id) AS meters, sum(reading_value) AS consumption
FROM readings JOIN (SELECT DISTINCT meter_id, state FROM cis_accounts) USING (meter_id)
WHERE reading_type = 'INT' GROUP BY 1, 2, 3
"""
