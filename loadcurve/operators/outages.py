"""Outage lookups and the outage map."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.calendar import ts_literal
from loadcurve.operators.joins import bounded_broadcast
from loadcurve.operators.selection import time_window

TimeLike = str | datetime | date


def outages(readings: DataFrame, geo: DataFrame, start: TimeLike, end: TimeLike,
            error_code: str | None = None) -> DataFrame:
    """Error readings with ``start <= time <= end`` (both inclusive) and the meter's coordinates.

    Every geo row of the meter pairs with the reading; meters without one
    drop out.  The coordinates table grows with the number of meters, so it
    is broadcast only after a row-count check: then the readings are never
    shuffled and a meter holding a large share of the error rows cannot
    overload one task.  Beyond the bound the join is a shuffle join, where
    adaptive execution splits a skewed meter's partition.  The type filter
    runs before the join and prunes the ``reading_type`` partitions of the
    business zone.
    """
    err = time_window(
        readings.where(F.col("reading_type") == "ERR"), start, end, end_inclusive=True
    )
    if error_code is not None:
        err = err.where(F.col("error_value") == F.lit(error_code))
    coords = bounded_broadcast(geo.select("meter_id", "lat", "long"))
    return err.join(coords, "meter_id", "inner")


def outage_points(outage_rows: DataFrame, limit: int = 500) -> DataFrame:
    """Distinct (meter, error code, lat, long), ordered with NULLs first, capped for plotting."""
    return (
        outage_rows.select("meter_id", "error_value", "lat", "long")
        .distinct()
        .orderBy(
            F.col("meter_id").asc_nulls_first(), F.col("error_value").asc_nulls_first(),
            F.col("lat").asc_nulls_first(), F.col("long").asc_nulls_first(),
        )
        .limit(limit)
    )


def site_rows(sites: DataFrame) -> DataFrame:
    """Site rows without the stray header rows (``id`` exactly ``ID``)."""
    return sites.where(F.col("id") != F.lit("ID"))


def recount_outages(sites: DataFrame, readings: DataFrame, as_of: datetime) -> DataFrame:
    """The sites with their error readings of the day, week and calendar month before ``as_of``.

    The three windows are nested, so one scan of the last month counts them all.  Readings are
    counted per meter before the join; sites that are listed twice stay so.
    """
    last_month = as_of.replace(day=1) - timedelta(days=1)
    days = calendar.monthrange(last_month.year, last_month.month)[1]
    month_ago = as_of.replace(year=last_month.year, month=last_month.month, day=min(as_of.day, days))
    since = {"daily_outages": as_of - timedelta(days=1), "weekly_outages": as_of - timedelta(days=7),
             "monthly_outages": month_ago}
    errors = time_window(readings.where(F.col("reading_type") == "ERR"), month_ago, as_of)
    counts = errors.groupBy(F.col("meter_id").alias("id")).agg(
        *[F.count_if(F.col("reading_date_time") >= ts_literal(t)).cast("int").alias(c) for c, t in since.items()])
    return site_rows(sites).drop(*since).join(counts, "id", "left").select(
        *[F.coalesce(c, F.lit(0)).alias(c) if c in since else c for c in sites.columns])


def outage_summary(sites: DataFrame, threshold: int = 34) -> DataFrame:
    """Total monthly outages and site count over sites strictly above ``threshold``."""
    hot = sites.where(F.col("monthly_outages") > F.lit(threshold))
    return hot.agg(
        F.sum("monthly_outages").cast("bigint").alias("total_outages"),
        F.count(F.lit(1)).alias("sites"),
    )


def outage_map(sites: DataFrame) -> DataFrame:
    return site_rows(sites).select("lat", "long", "monthly_outages")


def outage_addresses(sites: DataFrame) -> DataFrame:
    """Distinct addresses; ``concat`` makes a part string NULL when any piece is NULL."""
    return (
        site_rows(sites)
        .select(
            "id",
            F.concat("streetnumber", F.lit(" "), "streetname").alias("street"),
            F.concat("municipalitysubdivision", F.lit(", "), "municipality").alias("city"),
            F.col("countrysubdivision").alias("state"),
            F.col("postalcode").alias("zip"),
            F.col("monthly_outages").alias("outages"),
        )
        .distinct()
    )


def outage_episodes(readings: DataFrame) -> DataFrame:
    """Outages: each meter's longest runs of error times without a good reading between.

    Most days of most meters pass without an error.  Of such a day only the first good time
    matters, so the readings are reduced to it before they are shuffled.  Only days with errors
    are looked at time by time, with the readings of one meter and time as one row.  Runs are
    numbered by the good times before them, counted within each day and added up over the days,
    so that no task has to sort all readings of a meter.  The good time that ends a run is the next one.
    """
    t, bad = F.col("reading_date_time"), F.col("reading_type") == "ERR"
    # Days of 24 hours: local dates can step back when clocks change.
    day = F.floor(F.unix_seconds(t.cast("timestamp")) / 86400)
    known = readings.where("reading_type IN ('ERR', 'INT') AND reading_date_time IS NOT NULL").withColumn("day", day)
    quiet = known.groupBy("meter_id", "day").agg(F.max(bad).alias("bad"), F.min(t).alias("good_at")).where(
        "NOT bad").withColumn("n", F.lit(1).cast("long"))
    faulty = bounded_broadcast(known.where(bad).select(
        F.col("meter_id").alias("meter"), F.col("day").alias("on_day")).distinct())
    same_day = F.col("meter_id").eqNullSafe(F.col("meter")) & (F.col("day") == F.col("on_day"))
    times = known.join(faulty, same_day, "left_semi").groupBy("meter_id", "day", t.alias("t")).agg(
        F.max(bad).alias("bad"), F.collect_set(F.when(bad, F.col("error_value"))).alias("codes"))

    in_day = Window.partitionBy("meter_id", "day")
    good = F.when(~F.col("bad"), F.col("t"))
    runs = times.withColumn("run", F.count(good).over(in_day.orderBy("t"))).groupBy("meter_id", "day", "run").agg(
        F.min(good).alias("good_at"),
        F.min(F.when(F.col("bad"), F.col("t"))).alias("started_at"),
        F.max(F.when(F.col("bad"), F.col("t"))).alias("last_error_at"),
        F.count_if("bad").alias("error_times"),
        F.flatten(F.collect_set("codes")).alias("codes"),
    ).withColumn("restored_at", F.lead("good_at").over(in_day.orderBy("run")))

    days = Window.partitionBy("meter")
    daily = runs.groupBy("meter_id", "day").agg(
        F.lit(True).alias("bad"), F.max("run").alias("n"), F.min("good_at").alias("good_at")
    ).unionByName(quiet).select("bad", "n", "good_at", F.col("meter_id").alias("meter"), F.col("day").alias("on_day")).select(
        "bad", "meter", "on_day",
        F.sum("n").over(days.orderBy("on_day").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("good_at").over(days.orderBy(F.desc("on_day")).rowsBetween(Window.unboundedPreceding, -1)).alias("later"),
    ).where("bad")
    return runs.where("error_times > 0").join(daily, same_day).groupBy(
        "meter_id", (F.coalesce("before", F.lit(0)) + F.col("run")).alias("run")
    ).agg(
        F.min("started_at").alias("started_at"),
        F.max("last_error_at").alias("last_error_at"),
        F.min(F.coalesce("restored_at", "later")).alias("restored_at"),
        F.sum("error_times").alias("error_times"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("error_codes"),
    ).drop("run")
