"""Forecast jobs: stored-run lookups, baselines, evaluation, model input, training and scoring."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.calendar import add_hours, ts_literal
from loadcurve.operators import forecast as ops
from loadcurve.operators import selection, series
from loadcurve.session import checkpoint_root, new_workspace
from loadcurve.sources.stores import read_forecast, write_forecast, write_series_jsonl
from loadcurve.sources.tables import read_table
from loadcurve.sources.zones import path_exists

START = "2024-06-01 00:00:00"
END = "2025-01-01 00:00:00"
FORECAST_DAYS = 7
FIRST_METER, LAST_METER = "1100000000000", "1104999999999"
# Saved-model layout version; part of the model store key so that a model
# saved in an older layout is never loaded by newer code.
MODEL_FORMAT = 4
# Past weeks that the forecaster learns from, and how many of the last set its quantile.
TRAINING_WEEKS = 12
HELD_OUT_WEEKS = 4
SAMPLE_METERS = 50


def _dt(value: str) -> datetime:
    return datetime.fromisoformat(value)


def forecast_lookup(spark: SparkSession, root: str, first: str = FIRST_METER,
                    last: str = LAST_METER) -> DataFrame:
    """Stored forecasts for an inclusive range of meter ids."""
    return ops.forecast_lookup(read_table(spark, root, "forecast_history"), first, last)


FORECAST_LOOKUP_SQL = """
SELECT meter_id, datetime, consumption FROM forecast_history
WHERE meter_id BETWEEN '1100000000000' AND '1104999999999'
"""


def read_forecast_run(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Stored forecasts of one run, by default each meter's latest run."""
    return ops.read_forecast_run(read_table(spark, root, "forecast_history"), start)


READ_FORECAST_RUN_SQL = """
SELECT f.meter_id, f.datetime, f.consumption, f.forecast_start FROM forecast_history f
JOIN (SELECT meter_id, max(forecast_start) AS s FROM forecast_history GROUP BY 1) l
  ON f.meter_id = l.meter_id AND f.forecast_start = l.s
"""


def _history(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    return series.hourly_series(read_table(spark, root, "readings"), start, end)


def profile_forecast(spark: SparkSession, root: str, start: str = START, end: str = END,
                     forecast_days: int = FORECAST_DAYS) -> DataFrame:
    """Baseline forecast: the exact 0.9 quantile of past use at the same hour of the week."""
    return ops.profile_forecast(_history(spark, root, start, end), end, forecast_days)


_FILLED_SQL = """
h AS (
  SELECT meter_id, date_trunc('hour', reading_date_time) AS datetime, sum(reading_value) AS c
  FROM readings
  WHERE reading_type = 'INT'
    AND reading_date_time >= TIMESTAMP '2024-06-01' AND reading_date_time < TIMESTAMP '2025-01-01'
  GROUP BY 1, 2
), b AS (SELECT meter_id, min(datetime) AS lo, max(datetime) AS hi FROM h GROUP BY 1),
g AS (SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS datetime FROM b),
filled AS (
  SELECT g.meter_id, CAST(g.datetime AS TIMESTAMP) AS datetime, coalesce(h.c, 0.0) AS consumption
  FROM g LEFT JOIN h ON g.meter_id = h.meter_id AND g.datetime = h.datetime
)"""

PROFILE_FORECAST_SQL = f"""
WITH {_FILLED_SQL},
cells AS (
  SELECT meter_id, isodow(datetime) AS wd, hour(datetime) AS hr, quantile_cont(consumption, 0.9) AS q
  FROM filled GROUP BY 1, 2, 3
),
horizon AS (
  SELECT m.meter_id, CAST(t AS TIMESTAMP) AS datetime
  FROM (SELECT DISTINCT meter_id FROM filled) m,
       unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-07 23:00:00', INTERVAL 1 HOUR)) u(t)
)
SELECT h.meter_id, h.datetime, c.q AS consumption
FROM horizon h LEFT JOIN cells c
  ON h.meter_id = c.meter_id AND isodow(h.datetime) = c.wd AND hour(h.datetime) = c.hr
"""


def hour_of_week_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 0.9 quantile of hourly use per meter and hour of week over all history."""
    hourly = series.hourly_consumption(read_table(spark, root, "readings"))
    return ops.hour_of_week_profile_approx(hourly)


HOUR_OF_WEEK_PROFILE_APPROX_SQL = """
WITH h AS (
  SELECT meter_id, date_trunc('hour', reading_date_time) AS datetime, sum(reading_value) AS c
  FROM readings WHERE reading_type = 'INT' GROUP BY 1, 2
), s AS (
  SELECT meter_id, CAST(isodow(datetime) AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour, c
  FROM h WHERE c IS NOT NULL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY meter_id, weekday, hour) AS n,
         count(*) OVER (PARTITION BY meter_id, weekday, hour ORDER BY c
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
  FROM s
), p AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, weekday, hour
                               ORDER BY abs(le - n * 0.9), c) AS pick
  FROM r
)
SELECT meter_id, weekday, hour, n, c AS q90 FROM p WHERE pick = 1
"""


def evaluate_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Error, quantile loss and coverage of stored forecasts per meter and run."""
    fc = read_table(spark, root, "forecast_history")
    span = ops.forecast_span(fc)
    start, end = span if span else (None, None)
    actual = ops.actual_hourly(read_table(spark, root, "readings"), start, end)
    return ops.evaluate_forecast(fc, actual)


EVALUATE_FORECAST_SQL = """
WITH a AS (
  SELECT meter_id, date_trunc('hour', reading_date_time) AS datetime, sum(reading_value) AS a
  FROM readings WHERE reading_type = 'INT' AND reading_value IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT f.meter_id, f.forecast_start, f.consumption AS f, a.a
  FROM forecast_history f JOIN a ON f.meter_id = a.meter_id AND f.datetime = a.datetime
)
SELECT meter_id, forecast_start, count(*) AS n, sqrt(avg((a - f) * (a - f))) AS rmse,
       avg(CASE WHEN a >= f THEN 0.9 * (a - f) ELSE 0.1 * (f - a) END) AS pinball,
       avg(CASE WHEN a <= f THEN 1.0 ELSE 0.0 END) AS coverage
FROM p GROUP BY 1, 2
"""


def _training_meters(spark: SparkSession, root: str, n: int, start: str, end: str) -> DataFrame:
    return selection.sample_meters(read_table(spark, root, "readings"), n, start, end)


def _series_for(spark: SparkSession, root: str, meters: DataFrame, start: str, end: str) -> DataFrame:
    readings = selection.restrict_to_meters(read_table(spark, root, "readings"), F.broadcast(meters))
    return series.hourly_series(readings, start, end)


def training_sets(spark: SparkSession, root: str, start: str = START, end: str = END,
                  forecast_days: int = FORECAST_DAYS, windows: int = 2, n: int = 50,
                  weather: bool = True) -> DataFrame:
    """Packed train and test series of the sampled meters, labelled by ``set``."""
    meters = _training_meters(spark, root, n, start, end)
    hourly = _series_for(spark, root, meters, start, end)
    train, test = series.split_train_test(hourly, end, forecast_days, windows)
    w = read_table(spark, root, "weather_hourly") if weather else None
    return (
        series.pack_series(train, w).withColumn("set", F.lit("train"))
        .unionByName(series.pack_series(test, w).withColumn("set", F.lit("test")))
        .select("meter_id", "set", "start", "target", *(["dynamic_feat"] if weather else []))
    )


def prepare_training_sets(spark: SparkSession, root: str, start: str = START, end: str = END,
                          forecast_days: int = FORECAST_DAYS, windows: int = 2,
                          n: int = 50, out: str | None = None) -> DataFrame:
    """Packed train and test series with weather covariates for the training meters.

    Both sets are written as JSON lines (one series per line, each carrying
    ``meter_id``) under ``out``/train and ``out``/test.
    """
    out = out or f"{new_workspace(spark, 'training-sets')}/series"
    packed = training_sets(spark, root, start, end, forecast_days, windows, n)
    staged = f"{out}/_packed"
    packed.write.mode("overwrite").parquet(staged)
    result = spark.read.parquet(staged)
    for name in ("train", "test"):
        write_series_jsonl(result.where(F.col("set") == name).drop("set"), f"{out}/{name}")
    return result


def _covariates_sql(hours_cte: str) -> str:
    return f"""
wh AS (SELECT time, avg(temperature) AS t, avg(humidity) AS hu, avg(apparenttemperature) AS at
       FROM weather_hourly GROUP BY 1),
feat AS (
  SELECT x.meter_id, list(w.t ORDER BY x.datetime) AS t, list(w.hu ORDER BY x.datetime) AS hu,
         list(w.at ORDER BY x.datetime) AS at
  FROM {hours_cte} x LEFT JOIN wh w ON w.time = x.datetime GROUP BY 1
)"""


PREPARE_TRAINING_SETS_SQL = f"""
WITH meters AS (
  SELECT DISTINCT meter_id FROM readings
  WHERE reading_type = 'INT'
    AND reading_date_time >= TIMESTAMP '2024-06-01' AND reading_date_time < TIMESTAMP '2025-01-01'
  ORDER BY meter_id LIMIT 50
), {_FILLED_SQL},
sets AS (
  SELECT 'test' AS set, meter_id, datetime, consumption FROM filled
  WHERE meter_id IN (SELECT meter_id FROM meters) AND datetime <= TIMESTAMP '2024-12-31 23:00:00'
  UNION ALL
  SELECT 'train', meter_id, datetime, consumption FROM filled
  WHERE meter_id IN (SELECT meter_id FROM meters) AND datetime <= TIMESTAMP '2024-12-17 23:00:00'
),
wh AS (SELECT time, avg(temperature) AS t, avg(humidity) AS hu, avg(apparenttemperature) AS at
       FROM weather_hourly GROUP BY 1)
SELECT s.meter_id, s.set, min(s.datetime) AS start, list(s.consumption ORDER BY s.datetime) AS target,
       [list(w.t ORDER BY s.datetime), list(w.hu ORDER BY s.datetime), list(w.at ORDER BY s.datetime)]
         AS dynamic_feat
FROM sets s LEFT JOIN wh w ON w.time = s.datetime
GROUP BY 1, 2
"""


def inference_frame(spark: SparkSession, root: str, start: str = START, end: str = END,
                    forecast_days: int = FORECAST_DAYS, rank_start: int = 1,
                    rank_end: int = 100) -> DataFrame:
    """Packed history of the meters of one batch, covariates extended over the horizon."""
    readings = read_table(spark, root, "readings")
    meters = selection.meters_by_rank(readings, rank_start, rank_end)
    hourly = _series_for(spark, root, meters.select("meter_id"), start, end)
    last_feature = _dt(end) - timedelta(hours=1) + timedelta(hours=forecast_days * 24)
    return series.pack_series(
        hourly, read_table(spark, root, "weather_hourly"), feature_last=ts_literal(last_feature)
    )


def inference_input(spark: SparkSession, root: str, start: str = START, end: str = END,
                    forecast_days: int = FORECAST_DAYS, out: str | None = None) -> DataFrame:
    """Packed history per scored meter with covariates over the horizon, written as JSON lines."""
    out = out or f"{new_workspace(spark, 'inference-input')}/series"
    staged = f"{out}/_packed"
    inference_frame(spark, root, start, end, forecast_days).write.mode("overwrite").parquet(staged)
    result = spark.read.parquet(staged)
    write_series_jsonl(result, f"{out}/batch")
    return result


INFERENCE_INPUT_SQL = f"""
WITH meters AS (
  SELECT meter_id FROM (SELECT DISTINCT meter_id FROM readings) ORDER BY meter_id LIMIT 99
), {_FILLED_SQL},
s AS (SELECT * FROM filled WHERE meter_id IN (SELECT meter_id FROM meters)),
p AS (SELECT meter_id, min(datetime) AS start, list(consumption ORDER BY datetime) AS target
      FROM s GROUP BY 1),
hrs AS (
  SELECT meter_id, CAST(unnest(generate_series(start, TIMESTAMP '2025-01-07 23:00:00', INTERVAL 1 HOUR))
                        AS TIMESTAMP) AS datetime
  FROM p
),
{_covariates_sql("hrs").strip()}
SELECT p.meter_id, p.start, p.target, [f.t, f.hu, f.at] AS dynamic_feat
FROM p LEFT JOIN feat f ON p.meter_id = f.meter_id
"""


# ---------------------------------------------------------------- model jobs


def model_store(spark: SparkSession, root: str, start: str = START, end: str = END,
                forecast_days: int = FORECAST_DAYS, n: int = SAMPLE_METERS) -> str:
    """The shared folder where the forecaster for these tables and training window is saved."""
    key = hashlib.sha1(
        f"{MODEL_FORMAT}|{root.rstrip('/')}|{start}|{end}|{forecast_days}|{n}".encode()
    ).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/loadcurve/models/forecaster-{key}"


def training_weeks(start: str, end: str, forecast_days: int, count: int = TRAINING_WEEKS) -> list[datetime]:
    """Forecast starts to learn from: the last ones before ``end``, with four weeks of history or more."""
    step = timedelta(days=forecast_days)
    origins = [_dt(end) - k * step for k in range(count, 0, -1)]
    return [o for o in origins if o >= _dt(start) + timedelta(days=28)] or origins[-1:]


def train_model(spark: SparkSession, root: str, model_dir: str, start: str = START, end: str = END,
                forecast_days: int = FORECAST_DAYS, n: int = SAMPLE_METERS) -> tuple[ops.Forecaster, DataFrame]:
    """Fit the global forecaster on readings before ``end`` and save it, replacing an earlier one.

    Returns the model and the held-out rows that its quantile was set on.  The sampled
    meters' hours are materialized first, since features read them several times.
    """
    checkpoint_root(spark)
    meters = _training_meters(spark, root, n, start, end)
    readings = selection.restrict_to_meters(read_table(spark, root, "readings"), F.broadcast(meters))
    observed = series.hourly_consumption(readings, start, end).checkpoint()
    filled = series.fill_hourly(observed).checkpoint()
    origins = training_weeks(start, end, forecast_days)
    frame = ops.frame_at_origins(
        filled, observed, read_table(spark, root, "weather_hourly"), origins, forecast_days * 24).checkpoint()
    cut = ts_literal(origins[-min(HELD_OUT_WEEKS, max(1, len(origins) // 2))])
    held_out = frame.where(F.col("origin") >= cut)
    model = ops.fit_forecaster(frame.where(F.col("origin") < cut) if len(origins) > 1 else frame, held_out)
    model.save(model_dir)
    return model, held_out


def saved_model(spark: SparkSession, root: str, model_dir: str, start: str = START, end: str = END,
                forecast_days: int = FORECAST_DAYS, n: int = SAMPLE_METERS) -> ops.Forecaster:
    """The forecaster saved at ``model_dir``; only if there is none, one is trained and saved there."""
    if path_exists(spark, f"{model_dir}/offsets/_SUCCESS"):
        return ops.Forecaster.load(spark, model_dir)
    return train_model(spark, root, model_dir, start, end, forecast_days, n)[0]


def train_forecaster(spark: SparkSession, root: str, model_dir: str | None = None, start: str = START,
                     end: str = END, forecast_days: int = FORECAST_DAYS, n: int = SAMPLE_METERS) -> DataFrame:
    """Fit and save one global hourly forecaster; returns its coverage on weeks it was not fitted to.

    The model is always refitted and saved (replacing an earlier one) in the
    model store for these tables, where the scoring jobs pick it up.  One
    row per training meter: the held-out hours and the share of them at or below the
    0.9-quantile forecast.
    """
    model, held_out = train_model(spark, root, model_dir or model_store(spark, root), start, end, forecast_days, n)
    fitted = ops.predict(model, held_out).join(
        held_out.select("meter_id", "datetime", "actual"), ["meter_id", "datetime"])
    return fitted.groupBy(F.split_part("meter_id", F.lit(ops.ORIGIN_MARK), F.lit(1)).alias("meter_id")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.when(F.col("actual") <= F.col("consumption"), 1.0).otherwise(0.0)).alias("coverage"),
    )


def score_week(spark: SparkSession, root: str, model: ops.Forecaster, history: DataFrame, end: str,
               forecast_days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast of the ``forecast_days`` from ``end`` for every meter of an hourly ``history`` before it."""
    origins = history.select("meter_id").distinct().withColumn("origin", ts_literal(end))
    targets = ops.horizon_grid(origins, forecast_days * 24)
    frame = ops.model_frame(history, read_table(spark, root, "weather_hourly"), targets, end)
    return ops.predict(model, frame).withColumn("forecast_start", F.to_date(F.lit(end[:10])))


def batch_forecast(spark: SparkSession, root: str, start: str = START, end: str = END,
                   forecast_days: int = FORECAST_DAYS, store: str | None = None,
                   model_dir: str | None = None) -> DataFrame:
    """Forecast the next ``forecast_days`` hourly for a batch of meters and store the run.

    The batch is the meters ranked 1..99 that have history; each gets exactly
    ``forecast_days * 24`` rows from ``end``.  The saved model of these tables is used
    whatever ``end`` is, and trained first only if there is none.  The run is written under
    its own ``forecast_start`` folder, replacing only that run.
    """
    store = store or f"{new_workspace(spark, 'batch-forecast')}/forecast"
    model = saved_model(spark, root, model_dir or model_store(spark, root), start, end, forecast_days)
    meters = selection.meters_by_rank(read_table(spark, root, "readings"), 1, 100).select("meter_id")
    hourly = _series_for(spark, root, meters, start, end)
    write_forecast(score_week(spark, root, model, hourly, end, forecast_days), store)
    return read_forecast(spark, store, end[:10])


TRAINED_UNTIL = "2024-12-02 00:00:00"
WEEKS = ("2024-12-02 00:00:00", "2024-12-09 00:00:00", "2024-12-16 00:00:00", "2024-12-23 00:00:00")


def train_once_score_weekly(spark: SparkSession, root: str, start: str = START, end: str = TRAINED_UNTIL,
                            forecast_days: int = FORECAST_DAYS, n: int = SAMPLE_METERS,
                            weeks: tuple[str, ...] = WEEKS, store: str | None = None,
                            model_dir: str | None = None) -> DataFrame:
    """Forecast several weeks with one model, each stored as its own run.

    The model is trained on readings before ``end`` unless it is saved already.  A week is
    forecast for every meter with interval readings between ``start`` and the week's
    start, and from these alone, so it does not matter when or with which others it is scored.
    The readings are summed to hours once, for all weeks.
    """
    store = store or f"{new_workspace(spark, 'weekly-forecast')}/forecast"
    model = saved_model(
        spark, root, model_dir or model_store(spark, root, start, end, forecast_days, n), start, end, forecast_days, n)
    hours = f"{new_workspace(spark, 'weekly-history')}/hours"
    observed = series.hourly_consumption(read_table(spark, root, "readings"), start, max(weeks, key=_dt))
    series.known_hours(observed).write.parquet(hours)
    for week in weeks:
        last_hour = ts_literal(_dt(week) - timedelta(hours=1))
        history = spark.read.parquet(hours).where(F.col("known_at") <= last_hour).drop("known_at")
        write_forecast(score_week(spark, root, model, history, week, forecast_days), store)
    runs = [F.to_date(F.lit(week[:10])) for week in weeks]
    return read_forecast(spark, store).where(F.col("forecast_start").isin(runs))


def meter_forecast_on_demand(spark: SparkSession, root: str, data_start: str = START,
                             data_end: str = END, meter_id: str | None = None,
                             model_dir: str | None = None) -> DataFrame:
    """The next 168 hourly 0.9-quantile values per meter, from one hour after its last observed hour.

    Uses the saved model of these tables (trained first if there is none).
    """
    model = saved_model(spark, root, model_dir or model_store(spark, root), data_start, data_end)
    readings = read_table(spark, root, "readings")
    if meter_id is not None:
        readings = readings.where(F.col("meter_id") == F.lit(meter_id))
    hourly = series.hourly_series(readings, data_start, data_end)
    origins = hourly.groupBy("meter_id").agg(add_hours(F.max("datetime"), 1).alias("origin"))
    targets = ops.horizon_grid(origins, ops.HORIZON)
    frame = ops.model_frame(hourly, read_table(spark, root, "weather_hourly"), targets)
    return ops.predict(model, frame)


def forecast_accuracy(spark: SparkSession, root: str, start: str = START,
                      cut: str = "2024-12-18 00:00:00", forecast_days: int = FORECAST_DAYS,
                      quantile: float = 0.9) -> DataFrame:
    """Held-out accuracy of the global forecaster beside the hour-of-week profile baseline.

    Both forecast the ``forecast_days`` after ``cut`` from history in
    ``[start, cut)``; the forecaster is fitted on the training meters with
    data up to ``cut`` only.  One row per meter with actual interval use in
    the held-out week: the number of scored hours, and for each method the
    pinball loss at ``quantile`` and the share of hours at or below the
    forecast.
    """
    model = saved_model(spark, root, model_store(spark, root, start, cut, forecast_days), start, cut, forecast_days)
    readings = read_table(spark, root, "readings")
    history = series.hourly_series(readings, start, cut)
    origins = history.select("meter_id").distinct().withColumn("origin", ts_literal(cut))
    targets = ops.horizon_grid(origins, forecast_days * 24)
    frame = ops.model_frame(history, read_table(spark, root, "weather_hourly"), targets)
    model_fc = ops.predict(model, frame, quantile).withColumnRenamed("consumption", "model")
    profile_fc = ops.profile_forecast(history, cut, forecast_days, quantile).withColumnRenamed(
        "consumption", "profile"
    )
    end = _dt(cut) + timedelta(days=forecast_days)
    actual = ops.actual_hourly(readings, cut, end).withColumnRenamed("consumption", "a")
    pairs = actual.join(model_fc, ["meter_id", "datetime"]).join(profile_fc, ["meter_id", "datetime"])

    def loss(f):
        diff = F.col("a") - F.col(f)
        return F.when(diff >= 0, quantile * diff).otherwise((quantile - 1) * diff)

    def covered(f):
        return F.when(F.col("a") <= F.col(f), 1.0).otherwise(0.0)

    return pairs.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(loss("model")).alias("model_pinball"),
        F.avg(covered("model")).alias("model_coverage"),
        F.avg(loss("profile")).alias("profile_pinball"),
        F.avg(covered("profile")).alias("profile_coverage"),
    )
