"""Anomaly bands, flags and the anomaly store.

Scoring fits one band per meter on its trailing year of daily use.  The daily
aggregate runs first (a partial/final hash aggregate), so each fitted group
holds at most one row per day of the year however many readings the meter
sent; the per-meter fit is a small ridge regression inside
``groupBy().applyInPandas``, the grouped-map form Spark offers for per-key
models.
"""

from __future__ import annotations

import sys
from datetime import date, datetime
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.calendar import date_literal
from loadcurve.functions.flags import anomaly_flag, anomaly_importance
from loadcurve.operators.series import weather_daily

DateLike = str | date | datetime

BAND_SCHEMA = (
    "meter_id string, ds date, consumption double, yhat_lower double, yhat_upper double"
)
STORE_COLUMNS = [
    "meter_id", "ds", "consumption", "yhat_lower", "yhat_upper", "anomaly", "importance",
]


def flag_scored_days(scores: DataFrame) -> DataFrame:
    """Add ``anomaly`` (1 spike, -1 dip, 0 inside) and ``importance`` to scored days."""
    flag = anomaly_flag()
    return scores.withColumn("anomaly", flag).withColumn(
        "importance", anomaly_importance(F.col("anomaly"))
    )


def last_scored(scores: DataFrame) -> DataFrame:
    """Latest scored day per meter over all runs."""
    return scores.groupBy("meter_id").agg(F.max("ds").alias("last_ds"))


def meters_to_score(daily: DataFrame, scores: DataFrame) -> DataFrame:
    """Meters never scored, or with a day of data later than their last scored day."""
    latest = daily.groupBy("meter_id").agg(F.max("ds").alias("max_ds"))
    return (
        latest.join(last_scored(scores), "meter_id", "left")
        .where(F.col("last_ds").isNull() | (F.col("max_ds") > F.col("last_ds")))
        .select("meter_id", "last_ds", "max_ds")
    )


def anomaly_lookup(scores: DataFrame, start: DateLike, end: DateLike,
                   outlier_only: bool = False, meter_id: str | None = None) -> DataFrame:
    """Scored days with ``start <= ds < end``; optionally only spikes and dips."""
    df = scores.where(
        (F.col("ds") >= date_literal(str(start)[:10])) & (F.col("ds") < date_literal(str(end)[:10]))
    )
    if meter_id is not None:
        df = df.where(F.col("meter_id") == F.lit(meter_id))
    df = flag_scored_days(df)
    if outlier_only:
        df = df.where(F.col("anomaly") != 0)
    return df.select(*STORE_COLUMNS)


def anomaly_report(scores: DataFrame, weather: DataFrame, start: DateLike, end: DateLike,
                   outlier_only: bool = True, meter_id: str | None = None) -> DataFrame:
    """Scored days beside the day's mean temperature and apparent temperature.

    Days absent from the weather table drop out.  Daily weather is one row
    per calendar day, so Catalyst broadcasts it on its own size estimate.
    """
    days = weather_daily(weather).select("ds", "temperature", "apparenttemperature")
    return anomaly_lookup(scores, start, end, outlier_only, meter_id).join(days, "ds", "inner").select(
        *STORE_COLUMNS, "temperature", "apparenttemperature"
    )


def _design(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Trend columns with changepoints; seasonal columns: weekly and yearly Fourier terms, weekend, holiday."""
    ds = pd.to_datetime(frame["ds"])
    days = (ds - ds.min()).dt.days.to_numpy(dtype=float)
    t = days / max(days.max(), 1.0)
    trend = [np.ones_like(t), t, *[np.maximum(t - cp, 0.0) for cp in np.linspace(0.0, 0.8, 7)[1:]]]
    season = []
    for phase, terms in ((ds.dt.dayofweek / 7, 3), (ds.dt.dayofyear / 365.25, 10)):
        angle = 2 * np.pi * phase.to_numpy(dtype=float)
        for k in range(1, terms + 1):
            season += [np.sin(k * angle), np.cos(k * angle)]
    season += [frame["weekend"].to_numpy(dtype=float), frame["holiday"].to_numpy(dtype=float)]
    return np.column_stack(trend), np.column_stack(season)


def _ridge(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ y)


def band_fitter(interval_width: float = 0.98, ridge: float = 1.0, rounds: int = 10):
    """A pandas function fitting one meter's in-sample band.

    ``yhat = trend x (1 + season)``: seasonal swings, weekends and holidays are shares of the
    level, so they grow with it.  Alternating ridge least squares fits one factor while the
    other stands still.  The band is ``yhat +/- z * s * level``: ``s`` is the deviation of the
    residuals as shares of the trend's level, and ``z`` the normal quantile for
    ``interval_width``.  Where the trend is near zero, a tenth of the mean use serves as the
    level.  The penalty keeps the fit of short series near their mean.
    """
    z = NormalDist().inv_cdf(0.5 + interval_width / 2.0)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("ds").reset_index(drop=True)
        y = frame["y"].to_numpy(dtype=float)
        known = ~np.isnan(y)
        lower = upper = np.full(len(frame), np.nan)
        if known.any():
            trend, season = _design(frame)
            scale = np.abs(y[known]).mean() or 1.0
            yk, tk, sk = y[known] / scale, trend[known], season[known]
            free = np.full(trend.shape[1], ridge)
            free[:2] = 0.0, ridge / 1000  # or the seasons would have to make up for a flattened line
            swing = np.zeros(season.shape[1])
            for _ in range(rounds):
                factor = 1 + sk @ swing
                slope = _ridge(tk * factor[:, None], yk, free)
                level = tk @ slope
                swing = _ridge(sk * level[:, None], yk - level, np.full(len(swing), ridge))
            level = trend @ slope
            yhat = level * (1 + season @ swing)
            level = np.maximum(np.abs(level), 0.1)
            s = ((yk - yhat[known]) / level[known]).std()
            lower, upper = scale * (yhat - z * s * level), scale * (yhat + z * s * level)
        return pd.DataFrame(
            {
                "meter_id": frame["meter_id"],
                "ds": frame["ds"],
                "consumption": frame["y"],
                "yhat_lower": lower,
                "yhat_upper": upper,
            }
        )

    return fit


def seasonal_bands(features: DataFrame, interval_width: float = 0.98) -> DataFrame:
    """Per-meter bands from a pure DataFrame model, no Python in the tasks.

    ``yhat = trend x factor``: the trend is the meter's least-squares line
    over the day number (``regr_slope``/``regr_intercept``); the factor is the
    meter's mean ratio of use to trend on the same weekday, or on holidays
    for a holiday.  The band is ``yhat +/- z * s`` with ``s`` the sample
    deviation of the meter's residuals.  Three aggregates over daily rows,
    each partial on the map side.
    """
    z = NormalDist().inv_cdf(0.5 + interval_width / 2.0)
    t = F.datediff("ds", F.lit("2000-01-01").cast("date")).cast("double")
    rows = features.select("meter_id", "ds", "y", "holiday", t.alias("t"),
                           (F.weekday("ds") + 1).alias("wd"))
    line = rows.groupBy("meter_id").agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("icpt"),
        F.avg("y").alias("mean_y"),
    )
    trend = F.coalesce(F.col("icpt") + F.col("slope") * F.col("t"), F.col("mean_y"))
    with_trend = rows.join(line, "meter_id").withColumn("trend", trend).withColumn(
        "ratio", F.when(F.col("trend") != 0, F.col("y") / F.col("trend"))
    )
    by_day = with_trend.where(F.col("holiday") == 0).groupBy("meter_id", "wd").agg(
        F.avg("ratio").alias("wd_factor")
    )
    by_holiday = with_trend.where(F.col("holiday") == 1).groupBy("meter_id").agg(
        F.avg("ratio").alias("hol_factor")
    )
    factor = F.coalesce(
        F.when(F.col("holiday") == 1, F.col("hol_factor")), F.col("wd_factor"), F.lit(1.0)
    )
    fitted = (
        with_trend.join(by_day, ["meter_id", "wd"], "left")
        .join(by_holiday, "meter_id", "left")
        .withColumn("yhat", F.col("trend") * factor)
    )
    spread = fitted.groupBy("meter_id").agg(
        F.coalesce(F.stddev_samp(F.col("y") - F.col("yhat")), F.lit(0.0)).alias("s")
    )
    return fitted.join(spread, "meter_id").select(
        "meter_id", "ds", F.col("y").alias("consumption"),
        (F.col("yhat") - F.lit(z) * F.col("s")).alias("yhat_lower"),
        (F.col("yhat") + F.lit(z) * F.col("s")).alias("yhat_upper"),
    )


def fit_bands(features: DataFrame, interval_width: float = 0.98, model: str = "full") -> DataFrame:
    """Per-meter in-sample bands over ``(meter_id, ds, y, weekend, holiday)`` rows.

    ``full``: trend times Fourier seasonality by ridge fits, one pandas call per
    meter.  ``seasonal``: the pure DataFrame trend x factor model.
    """
    if model == "seasonal":
        return seasonal_bands(features, interval_width)
    # The fit function and the design helper it calls are sent to the Python
    # workers by value, so executors need NumPy and pandas but not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return features.groupBy("meter_id").applyInPandas(band_fitter(interval_width), BAND_SCHEMA)


def detect_anomalies(features: DataFrame, scores: DataFrame,
                     interval_width: float = 0.98, model: str = "full") -> DataFrame:
    """Refit the meters that need scoring and keep only days after their last scored day.

    ``features`` is the trailing year of daily use with day flags.  Meters
    whose data ends on or before their last scored day are not refitted, so a
    rerun with the same run date produces nothing.
    """
    todo = meters_to_score(features.select("meter_id", "ds"), scores)
    picked = features.join(todo.select("meter_id", "last_ds"), "meter_id", "inner")
    bands = fit_bands(picked.drop("last_ds"), interval_width, model)
    fresh = bands.join(todo.select("meter_id", "last_ds"), "meter_id", "inner").where(
        F.col("last_ds").isNull() | (F.col("ds") > F.col("last_ds"))
    )
    return flag_scored_days(fresh.drop("last_ds")).select(*STORE_COLUMNS)
