"""Hourly and daily consumption series, gap filling and packed model input.

The reading-level work is always an aggregate first (hour or day buckets);
the per-meter steps that follow see at most one row per hour of the window,
so a meter that reports every few seconds costs no more than any other.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.calendar import hour_floor, ts_literal
from loadcurve.operators.joins import bounded_broadcast
from loadcurve.operators.selection import TimeLike, time_window

COVARIATES = ["temperature", "humidity", "apparenttemperature"]


def _as_datetime(value: TimeLike) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def _minus_one_year(value: datetime) -> datetime:
    try:
        return value.replace(year=value.year - 1)
    except ValueError:  # 29 February
        return value.replace(year=value.year - 1, day=28)


def hourly_consumption(readings: DataFrame, start: TimeLike | None = None,
                       end: TimeLike | None = None) -> DataFrame:
    """Sum of ``INT`` readings per meter and hour in ``[start, end)``.

    Every register and OBIS code of a meter adds into the same hour.
    """
    df = time_window(readings.where(F.col("reading_type") == "INT"), start, end)
    return df.groupBy("meter_id", hour_floor("reading_date_time").alias("datetime")).agg(
        F.sum("reading_value").alias("consumption")
    )


def daily_series(readings: DataFrame, data_end: TimeLike,
                 complete_days: bool = False) -> DataFrame:
    """Daily ``INT`` use per meter over the trailing year ending at ``data_end``.

    By default the window is ``(end - 1 year, end]``; with ``complete_days``
    it is ``[end - 1 year, end)`` so the last day is whole.  Missing days stay
    missing.
    """
    end = _as_datetime(data_end)
    start = _minus_one_year(end)
    df = readings.where(F.col("reading_type") == "INT")
    if complete_days:
        df = time_window(df, start, end)
    else:
        df = time_window(df, start, end, start_inclusive=False, end_inclusive=True)
    return df.groupBy("meter_id", F.to_date("reading_date_time").alias("ds")).agg(
        F.sum("reading_value").alias("y")
    )


def fill_hourly(hourly: DataFrame) -> DataFrame:
    """A regular hourly grid per meter from its first to its last hour.

    Hours without readings, or with only NULL values, become 0.  One window
    pass per meter: each observed hour emits itself plus the zero hours up to
    the meter's next observed hour.  The window partition holds one row per
    observed hour of the meter, bounded by the length of the window, and no
    grid has to be joined back.
    """
    return known_hours(hourly).drop("known_at")


def known_hours(hourly: DataFrame) -> DataFrame:
    """The grid of ``fill_hourly`` with ``known_at``, the observed hour that puts each hour into it.

    That is the hour itself, or for an hour without readings the meter's next one with
    readings.  The rows known before any moment are the grid of the readings until then.
    """
    with_next = hourly.select(
        "meter_id", "datetime", "consumption",
        F.lead("datetime").over(Window.partitionBy("meter_id").orderBy("datetime")).alias("nxt"),
    )
    nxt = F.col("nxt")
    value = F.coalesce(F.col("consumption"), F.lit(0.0))
    gap = F.when(
        nxt > F.col("datetime") + F.expr("INTERVAL 1 HOUR"),
        F.sequence(
            F.col("datetime") + F.expr("INTERVAL 1 HOUR"),
            nxt - F.expr("INTERVAL 1 HOUR"),
            F.expr("INTERVAL 1 HOUR"),
        ),
    )
    points = F.concat(
        F.array(F.struct(F.col("datetime").alias("datetime"), value.alias("consumption"),
                         F.col("datetime").alias("known_at"))),
        F.transform(
            F.coalesce(gap, F.array().cast("array<timestamp_ntz>")),
            lambda t: F.struct(t.alias("datetime"), F.lit(0.0).alias("consumption"), nxt.alias("known_at")),
        ),
    )
    return with_next.select("meter_id", F.explode(points).alias("p")).select(
        "meter_id", "p.datetime", "p.consumption", "p.known_at"
    )


def hourly_series(readings: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """``hourly_consumption`` followed by ``fill_hourly``."""
    return fill_hourly(hourly_consumption(readings, start, end))


def weather_hourly_means(weather: DataFrame) -> DataFrame:
    """Per hour of ``time``: the mean of each covariate's non-NULL values."""
    return weather.groupBy(F.col("time").alias("datetime")).agg(
        *[F.avg(c).alias(c) for c in COVARIATES]
    )


def weather_series(weather: DataFrame, start) -> DataFrame:
    """Time and the three covariates from ``start`` on, in time order."""
    return (
        weather.where(F.col("time") >= ts_literal(start))
        .select("time", *COVARIATES)
        .orderBy("time")
    )


def weather_daily(weather: DataFrame) -> DataFrame:
    """Daily means of temperature, apparent temperature and humidity."""
    return weather.groupBy(F.to_date("time").alias("ds")).agg(
        F.avg("temperature").alias("temperature"),
        F.avg("apparenttemperature").alias("apparenttemperature"),
        F.avg("humidity").alias("humidity"),
    )


def attach_weather(series: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join the hourly covariates (temperature, humidity, apparent temperature) to each hour."""
    covariates = bounded_broadcast(weather_hourly_means(weather))
    return series.join(covariates, "datetime", "left")


def _field_of(name: str):
    return lambda row: row[name]


def pack_series(series: DataFrame, weather: DataFrame | None = None,
                feature_last: Column | None = None) -> DataFrame:
    """One row per meter: ``start``, ``target[]`` and ``dynamic_feat[3][]``.

    ``target`` is the series in time order.  The covariate arrays
    (temperature, humidity, apparent temperature) run hourly from ``start``
    through ``feature_last``, an expression over the packed row that defaults
    to the last target hour (``F.col("last")``); inference passes a later hour
    so the covariates also cover the forecast horizon.  The per-meter arrays
    are bounded by the number of hours in the window, not by the data volume.
    """
    packed = series.groupBy("meter_id").agg(
        F.sort_array(F.collect_list(F.struct("datetime", "consumption"))).alias("points")
    ).select(
        "meter_id",
        F.col("points")[0]["datetime"].alias("start"),
        F.transform("points", lambda p: p["consumption"]).alias("target"),
        F.element_at("points", -1)["datetime"].alias("last"),
    )
    if weather is None:
        return packed.select("meter_id", "start", "target")
    spans = packed.withColumn(
        "feature_last", F.col("last") if feature_last is None else feature_last
    )
    hours = spans.select(
        "meter_id",
        F.explode(F.sequence("start", "feature_last", F.expr("INTERVAL 1 HOUR"))).alias("datetime"),
    )
    feats = (
        attach_weather(hours, weather)
        .groupBy("meter_id")
        .agg(F.sort_array(F.collect_list(F.struct("datetime", *COVARIATES))).alias("f"))
        .select(
            "meter_id",
            F.array(*[F.transform("f", _field_of(c)) for c in COVARIATES]).alias(
                "dynamic_feat"
            ),
        )
    )
    return packed.join(feats, "meter_id", "left").select(
        "meter_id", "start", "target", "dynamic_feat"
    )


def split_train_test(series: DataFrame, end: TimeLike, forecast_days: int = 7,
                     windows: int = 2) -> tuple[DataFrame, DataFrame]:
    """Test keeps hours through ``end - 1h``; train stops ``windows * forecast_days * 24`` hours earlier."""
    last_test = _as_datetime(end) - timedelta(hours=1)
    last_train = last_test - timedelta(hours=windows * forecast_days * 24)
    test = series.where(F.col("datetime") <= ts_literal(last_test))
    train = series.where(F.col("datetime") <= ts_literal(last_train))
    return train, test


def with_day_features(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``weekend`` (Saturday or Sunday) and ``holiday`` (date listed in ``holidays``) flags."""
    days = bounded_broadcast(
        holidays.where(F.col("holiday_date").isNotNull())
        .select(F.col("holiday_date").alias("ds"))
        .distinct()
        .withColumn("holiday", F.lit(1))
    )
    return daily.join(days, "ds", "left").select(
        "meter_id", "ds", "y",
        F.when(F.weekday("ds") >= 5, 1).otherwise(0).alias("weekend"),
        F.coalesce("holiday", F.lit(0)).alias("holiday"),
    )
