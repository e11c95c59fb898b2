"""Checks of landed readings: faulty rows, and readings for periods that are already rolled up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.calendar import date_str
from loadcurve.operators.joins import bounded_broadcast

READING_TYPES = ("INT", "AGG", "ERR")


def reading_faults() -> Column:
    """Names of the mandatory fields that a readings row fails, in schema order.

    A reading needs a meter, a time, a known type and, unless it reports an error, a value.
    """
    kind = F.col("reading_type")
    faults = {
        "meter_id": F.coalesce(F.col("meter_id"), F.lit("")) == "",
        "reading_date_time": F.col("reading_date_time").isNull(),
        "reading_value": F.col("reading_value").isNull() & ~kind.eqNullSafe(F.lit("ERR")),
        "reading_type": ~F.coalesce(kind.isin(*READING_TYPES), F.lit(False)),
    }
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in faults.items()]))


def period_labels(day: Column) -> dict[str, Column]:
    """The day, week and month of a date as text: 20241230, 2024-W01 and 2024-12.

    Weeks carry the calendar year, as the partitions of the weekly rollup do.
    """
    return {
        "daily": date_str(day),
        "weekly": F.when(day.isNotNull(), F.format_string("%d-W%02d", F.year(day), F.weekofyear(day))),
        "monthly": F.date_format(day, "yyyy-MM"),
    }


def reopened_periods(batch: DataFrame, files: DataFrame, rolled_up: DataFrame) -> DataFrame:
    """Per file, its readings that fall into periods already rolled up, and these periods.

    ``batch`` holds readings rows with their ``file_name``; ``files`` names every file to
    report; ``rolled_up`` has the ``day`` of every reading that the rollups cover.  Readings are
    counted per file and day before anything is joined, and the days are a calendar, so
    neither a large file nor a busy day gathers in one task.
    """
    grains = list(period_labels(F.lit(None)))
    days = rolled_up.where("day IS NOT NULL").select("day").distinct()
    counts = batch.groupBy("file_name", F.to_date("reading_date_time").alias("day")).agg(F.count("*").alias("n"))
    counts = counts.select("file_name", "n", *[c.alias(g) for g, c in period_labels(F.col("day")).items()])
    for grain in grains:
        known = days.select(period_labels(F.col("day"))[grain].alias(grain)).distinct()
        counts = counts.join(bounded_broadcast(known.withColumn(f"{grain}_known", F.lit(True))), grain, "left")
    report = counts.groupBy("file_name").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.when(F.col(f"{g}_known"), F.col("n"))).alias(f"late_{g}") for g in grains],
        *[F.array_sort(F.collect_set(F.when(F.col(f"{g}_known"), F.col(g)))).alias(f"{g}_partitions") for g in grains])
    none = F.array().cast("array<string>")
    return files.select("file_name").distinct().join(report, "file_name", "left").select(
        "file_name", F.coalesce("n", F.lit(0)).alias("reading_count"),
        *[F.coalesce(f"late_{g}", F.lit(0)).alias(f"late_{g}") for g in grains],
        *[F.coalesce(f"{g}_partitions", none).alias(f"{g}_partitions") for g in grains])
