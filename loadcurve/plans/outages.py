"""Outage API and outage-map jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import outages as ops
from loadcurve.sources.tables import read_table

START = "2024-01-01 00:00:00"
END = "2024-12-31 23:59:59"


def outage_report(spark: SparkSession, root: str, start: str = START, end: str = END,
                  error_code: str | None = None) -> DataFrame:
    """Error readings within an inclusive time range, with every coordinate row of the meter."""
    return ops.outages(
        read_table(spark, root, "readings"), read_table(spark, root, "meter_geo"),
        start, end, error_code,
    )


OUTAGE_REPORT_SQL = """
SELECT r.*, g.lat, g.long
FROM readings r JOIN meter_geo g ON r.meter_id = g.meter_id
WHERE r.reading_type = 'ERR'
  AND r.reading_date_time >= TIMESTAMP '2024-01-01 00:00:00'
  AND r.reading_date_time <= TIMESTAMP '2024-12-31 23:59:59'
"""


def outage_points(spark: SparkSession, root: str, limit: int = 500) -> DataFrame:
    """Distinct outage points (meter, error code, coordinates) for a map, capped for plotting."""
    return ops.outage_points(outage_report(spark, root), limit)


OUTAGE_POINTS_SQL = """
SELECT DISTINCT r.meter_id, r.error_value, g.lat, g.long
FROM readings r JOIN meter_geo g ON r.meter_id = g.meter_id
WHERE r.reading_type = 'ERR'
  AND r.reading_date_time >= TIMESTAMP '2024-01-01 00:00:00'
  AND r.reading_date_time <= TIMESTAMP '2024-12-31 23:59:59'
ORDER BY meter_id NULLS FIRST, error_value NULLS FIRST, lat NULLS FIRST, long NULLS FIRST
LIMIT 500
"""


def outage_summary(spark: SparkSession, root: str, threshold: int = 34) -> DataFrame:
    """Total monthly outages and number of sites above a threshold."""
    return ops.outage_summary(read_table(spark, root, "meter_sites"), threshold)


OUTAGE_SUMMARY_SQL = """
SELECT CAST(sum(monthly_outages) AS BIGINT) AS total_outages, count(*) AS sites
FROM meter_sites WHERE monthly_outages > 34
"""


def outage_map(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates and monthly outage count of every site."""
    return ops.outage_map(read_table(spark, root, "meter_sites"))


OUTAGE_MAP_SQL = """
SELECT lat, long, monthly_outages FROM meter_sites WHERE id <> 'ID'
"""


def outage_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct site addresses with their monthly outage counts."""
    return ops.outage_addresses(read_table(spark, root, "meter_sites"))


OUTAGE_ADDRESSES_SQL = """
SELECT DISTINCT id,
       streetnumber || ' ' || streetname AS street,
       municipalitysubdivision || ', ' || municipality AS city,
       countrysubdivision AS state, postalcode AS zip, monthly_outages AS outages
FROM meter_sites WHERE id <> 'ID'
"""


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Outages with start, end and error codes from each meter's consecutive error readings."""
    return ops.outage_episodes(read_table(spark, root, "readings"))


OUTAGE_EPISODES_SQL = """
WITH t AS (
  SELECT meter_id, reading_date_time AS t, bool_or(reading_type = 'ERR') AS bad,
         list(DISTINCT error_value) FILTER (reading_type = 'ERR' AND error_value IS NOT NULL) AS codes
  FROM readings WHERE reading_type IN ('ERR', 'INT') GROUP BY 1, 2
), n AS (
  SELECT *, min(CASE WHEN NOT bad THEN t END) OVER (
    PARTITION BY meter_id ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS restored_at FROM t
)
SELECT meter_id, min(t) AS started_at, max(t) AS last_error_at, restored_at, count(*) AS error_times,
       coalesce(list_sort(list_distinct(flatten(list(codes) FILTER (codes IS NOT NULL)))), []) AS error_codes
FROM n WHERE bad GROUP BY meter_id, restored_at
"""


def refresh_site_outages(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """The site table of the outage dashboard with its counts recomputed from error readings."""
    return ops.recount_outages(
        read_table(spark, root, "meter_sites"), read_table(spark, root, "readings"), datetime.fromisoformat(as_of))


REFRESH_SITE_OUTAGES_SQL = """
WITH c AS (
  SELECT meter_id, count(*) FILTER (reading_date_time >= TIMESTAMP '2024-12-31') AS d,
         count(*) FILTER (reading_date_time >= TIMESTAMP '2024-12-25') AS w, count(*) AS m
  FROM readings
  WHERE reading_type = 'ERR' AND reading_date_time >= TIMESTAMP '2024-12-01' AND reading_date_time < TIMESTAMP '2025-01-01'
  GROUP BY 1
)
SELECT s.* REPLACE (CAST(coalesce(d, 0) AS INTEGER) AS daily_outages, CAST(coalesce(w, 0) AS INTEGER) AS weekly_outages,
                    CAST(coalesce(m, 0) AS INTEGER) AS monthly_outages)
FROM meter_sites s LEFT JOIN c ON s.id = c.meter_id WHERE s.id <> 'ID'
"""
