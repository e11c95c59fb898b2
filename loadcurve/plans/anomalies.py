"""Anomaly API, anomaly dashboards and batch anomaly scoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.calendar import date_literal, week_start
from loadcurve.operators import anomaly as ops
from loadcurve.operators import reports, rollups, series
from loadcurve.session import new_workspace
from loadcurve.sources.stores import read_anomalies, write_anomalies
from loadcurve.sources.tables import read_table

YEAR = 2024
START = "2024-01-01"
END = "2025-01-01"
RUN_END = "2025-01-01 00:00:00"

# A scored day's flag in SQL: 1 above the band, -1 below it, else 0 (NULL comparisons are inside).
_FLAG_SQL = """CAST(CASE WHEN coalesce(consumption > yhat_upper, false) THEN 1
            WHEN coalesce(consumption < yhat_lower, false) THEN -1 ELSE 0 END AS BIGINT)"""
_IMPORTANCE_SQL = """CASE WHEN anomaly = 1 THEN (consumption - yhat_upper) / nullif(consumption, 0)
            WHEN anomaly = -1 THEN (yhat_lower - consumption) / nullif(consumption, 0)
            ELSE 0.0 END"""
_FLAGGED_SQL = f"""
flagged AS (
  SELECT *, {_IMPORTANCE_SQL} AS importance FROM (
    SELECT *, {_FLAG_SQL} AS anomaly FROM score_history
  )
)"""


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_history")


def flag_scored_days(spark: SparkSession, root: str) -> DataFrame:
    """Spike/dip flag and importance of every stored scored day."""
    return ops.flag_scored_days(_scores(spark, root))


FLAG_SCORED_DAYS_SQL = f"""
WITH {_FLAGGED_SQL}
SELECT meter_id, ds, consumption, yhat_lower, yhat_upper, data_end, anomaly, importance FROM flagged
"""


def last_scored(spark: SparkSession, root: str) -> DataFrame:
    """Latest scored day per meter."""
    return ops.last_scored(_scores(spark, root))


LAST_SCORED_SQL = """
SELECT meter_id, max(ds) AS last_ds FROM score_history GROUP BY 1
"""


def _daily_complete(spark: SparkSession, root: str, data_end: str = RUN_END) -> DataFrame:
    return series.daily_series(read_table(spark, root, "readings"), data_end, complete_days=True)


def meters_to_score(spark: SparkSession, root: str, data_end: str = RUN_END) -> DataFrame:
    """Meters never scored, or with a day of data after their last scored day."""
    return ops.meters_to_score(_daily_complete(spark, root, data_end), _scores(spark, root))


METERS_TO_SCORE_SQL = """
WITH d AS (
  SELECT meter_id, max(CAST(reading_date_time AS DATE)) AS max_ds FROM readings
  WHERE reading_type = 'INT'
    AND reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
  GROUP BY 1
), l AS (SELECT meter_id, max(ds) AS last_ds FROM score_history GROUP BY 1)
SELECT d.meter_id, l.last_ds, d.max_ds FROM d LEFT JOIN l ON d.meter_id = l.meter_id
WHERE l.last_ds IS NULL OR d.max_ds > l.last_ds
"""


def anomaly_lookup(spark: SparkSession, root: str, start: str = START, end: str = END,
                   outlier_only: bool = False, meter_id: str | None = None) -> DataFrame:
    """Scored days of a date range, optionally only spikes and dips."""
    return ops.anomaly_lookup(_scores(spark, root), start, end, outlier_only, meter_id)


ANOMALY_LOOKUP_SQL = f"""
WITH {_FLAGGED_SQL}
SELECT meter_id, ds, consumption, yhat_lower, yhat_upper, anomaly, importance FROM flagged
WHERE ds >= DATE '2024-01-01' AND ds < DATE '2025-01-01'
"""


def anomaly_report(spark: SparkSession, root: str, start: str = START, end: str = END,
                   outlier_only: bool = True, meter_id: str | None = None) -> DataFrame:
    """Flagged days of a date range beside that day's mean temperature and apparent temperature."""
    return ops.anomaly_report(
        _scores(spark, root), read_table(spark, root, "weather_hourly"),
        start, end, outlier_only, meter_id,
    )


ANOMALY_REPORT_SQL = f"""
WITH {_FLAGGED_SQL},
w AS (
  SELECT CAST(time AS DATE) AS ds, avg(temperature) AS temperature,
         avg(apparenttemperature) AS apparenttemperature
  FROM weather_hourly GROUP BY 1
)
SELECT f.meter_id, f.ds, f.consumption, f.yhat_lower, f.yhat_upper, f.anomaly, f.importance,
       w.temperature, w.apparenttemperature
FROM flagged f JOIN w ON f.ds = w.ds
WHERE f.ds >= DATE '2024-01-01' AND f.ds < DATE '2025-01-01' AND f.anomaly <> 0
"""


def anomaly_stats(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Mean cost, mean use and count of spike or dip days per meter in one year."""
    return reports.anomaly_stats(_scores(spark, root), year)


ANOMALY_STATS_SQL = f"""
WITH {_FLAGGED_SQL}
SELECT meter_id, CAST(anomaly AS INTEGER) AS direction,
       avg(consumption * 0.11 * 10) AS avg_cost, avg(consumption) AS avg_consumption,
       count(*) AS flagged_days
FROM flagged
WHERE ds >= DATE '2024-01-01' AND ds < DATE '2025-01-01' AND anomaly <> 0
GROUP BY 1, 2
"""


def anomalies_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Number of spike or dip days per weekday name, over all years."""
    return reports.anomalies_by_weekday(_scores(spark, root))


ANOMALIES_BY_WEEKDAY_SQL = f"""
WITH {_FLAGGED_SQL}
SELECT meter_id, CAST(anomaly AS INTEGER) AS direction, strftime(ds, '%a') AS day,
       count(consumption) AS flagged_days
FROM flagged WHERE anomaly <> 0
GROUP BY 1, 2, 3
"""


def weekly_anomaly_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost of spike or dip days per Monday-based week."""
    return reports.weekly_anomaly_cost(_scores(spark, root))


WEEKLY_ANOMALY_COST_SQL = f"""
WITH {_FLAGGED_SQL}
SELECT meter_id, CAST(anomaly AS INTEGER) AS direction,
       CAST(date_trunc('week', ds) AS DATE) AS week_start, sum(consumption * 0.11 * 10) AS cost
FROM flagged WHERE anomaly <> 0
GROUP BY 1, 2, 3
"""


def weekly_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rollup cost for weeks in which the meter has any scored day."""
    readings, scores = read_table(spark, root, "readings"), _scores(spark, root)
    first, last = scores.agg(F.min(week_start("ds")), F.max(week_start("ds"))).first()
    if first is not None:  # without scored days there is no week to report
        readings = reports.in_weeks_from(readings, first, last + timedelta(days=1))
    return reports.weekly_cost_trend(rollups.rollup_weekly(readings), scores)


WEEKLY_COST_TREND_SQL = """
WITH w AS (
  SELECT meter_id, year(reading_date_time) AS y, weekofyear(reading_date_time) AS wk,
         month(reading_date_time) AS m, sum(reading_value) AS agg
  FROM readings WHERE reading_date_time IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT DISTINCT w.meter_id, w.agg * 0.11 * 10 AS cost,
       CAST(date_trunc('week', s.ds) AS DATE) AS week_start
FROM w JOIN score_history s
  ON s.meter_id = w.meter_id AND year(s.ds) = w.y AND month(s.ds) = w.m AND weekofyear(s.ds) = w.wk
"""


def with_day_features(spark: SparkSession, root: str, data_end: str = RUN_END) -> DataFrame:
    """Daily use per meter with weekend and holiday flags."""
    return series.with_day_features(
        _daily_complete(spark, root, data_end), read_table(spark, root, "holidays")
    )


WITH_DAY_FEATURES_SQL = """
WITH d AS (
  SELECT meter_id, CAST(reading_date_time AS DATE) AS ds, sum(reading_value) AS y FROM readings
  WHERE reading_type = 'INT'
    AND reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
  GROUP BY 1, 2
)
SELECT meter_id, ds, y,
       CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS weekend,
       CASE WHEN ds IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
            THEN 1 ELSE 0 END AS holiday
FROM d
"""


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily means of the weather covariates."""
    return series.weather_daily(read_table(spark, root, "weather_hourly"))


WEATHER_DAILY_SQL = """
SELECT CAST(time AS DATE) AS ds, avg(temperature) AS temperature,
       avg(apparenttemperature) AS apparenttemperature, avg(humidity) AS humidity
FROM weather_hourly GROUP BY 1
"""


def seasonal_bands(spark: SparkSession, root: str, data_end: str = RUN_END,
                   interval_width: float = 0.98) -> DataFrame:
    """Bands, flags and importance for every day of the trailing year from the trend x factor model."""
    features = series.with_day_features(
        _daily_complete(spark, root, data_end), read_table(spark, root, "holidays")
    )
    return ops.flag_scored_days(ops.seasonal_bands(features, interval_width)).select(*ops.STORE_COLUMNS)


SEASONAL_BANDS_SQL = """
WITH d AS (
  SELECT meter_id, CAST(reading_date_time AS DATE) AS ds, sum(reading_value) AS y FROM readings
  WHERE reading_type = 'INT'
    AND reading_date_time >= TIMESTAMP '2024-01-01' AND reading_date_time < TIMESTAMP '2025-01-01'
  GROUP BY 1, 2
), r AS (
  SELECT meter_id, ds, y, CAST(ds - DATE '2000-01-01' AS DOUBLE) AS t, isodow(ds) AS wd,
         CASE WHEN ds IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
              THEN 1 ELSE 0 END AS holiday
  FROM d
), line AS (
  SELECT meter_id, regr_slope(y, t) AS slope, regr_intercept(y, t) AS icpt, avg(y) AS mean_y
  FROM r GROUP BY 1
), tr AS (
  SELECT r.*, coalesce(l.icpt + l.slope * r.t, l.mean_y) AS trend FROM r JOIN line l USING (meter_id)
), ra AS (SELECT *, CASE WHEN trend <> 0 THEN y / trend END AS ratio FROM tr),
wdf AS (SELECT meter_id, wd, avg(ratio) AS f FROM ra WHERE holiday = 0 GROUP BY 1, 2),
hf AS (SELECT meter_id, avg(ratio) AS f FROM ra WHERE holiday = 1 GROUP BY 1),
fit AS (
  SELECT ra.meter_id, ra.ds, ra.y,
         ra.trend * coalesce(CASE WHEN ra.holiday = 1 THEN hf.f END, wdf.f, 1.0) AS yhat
  FROM ra LEFT JOIN wdf ON ra.meter_id = wdf.meter_id AND ra.wd = wdf.wd
          LEFT JOIN hf ON ra.meter_id = hf.meter_id
), sd AS (SELECT meter_id, coalesce(stddev_samp(y - yhat), 0.0) AS s FROM fit GROUP BY 1),
band AS (
  SELECT f.meter_id, f.ds, f.y AS consumption,
         f.yhat - 2.3263478740408408 * sd.s AS yhat_lower, f.yhat + 2.3263478740408408 * sd.s AS yhat_upper
  FROM fit f JOIN sd USING (meter_id)
), flagged AS (
  SELECT *, CAST(CASE WHEN coalesce(consumption > yhat_upper, false) THEN 1
                      WHEN coalesce(consumption < yhat_lower, false) THEN -1 ELSE 0 END AS BIGINT) AS anomaly
  FROM band
)
SELECT meter_id, ds, consumption, yhat_lower, yhat_upper, anomaly,
       CASE WHEN anomaly = 1 THEN (consumption - yhat_upper) / nullif(consumption, 0)
            WHEN anomaly = -1 THEN (yhat_lower - consumption) / nullif(consumption, 0)
            ELSE 0.0 END AS importance
FROM flagged
"""


def batch_anomaly_detection(spark: SparkSession, root: str, data_end: str = RUN_END,
                            interval_width: float = 0.98, store: str | None = None,
                            model: str = "full") -> DataFrame:
    """Score new days per meter and append them to the anomaly store.

    The store is the stored score history plus the runs appended under
    ``store`` (a fresh folder when not given).  Meters are refitted on their
    whole trailing year, only days after their last scored day are kept, and
    the rows are appended under ``data_end=<run date>``; running again with
    the same run date finds nothing new and appends nothing.
    """
    store = store or f"{new_workspace(spark, 'anomaly-store')}/anomaly"
    scores = _scores(spark, root)
    existing = scores.select("meter_id", "ds").unionByName(
        read_anomalies(spark, store).select("meter_id", "ds")
    )
    features = series.with_day_features(
        _daily_complete(spark, root, data_end), read_table(spark, root, "holidays")
    )
    fresh = ops.detect_anomalies(features, existing, interval_width, model)
    run = date_literal(str(data_end)[:10])
    write_anomalies(fresh.withColumn("data_end", run), store)
    return read_anomalies(spark, store).where(F.col("data_end") == run)
