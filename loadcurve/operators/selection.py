"""Reading selection and meter lists.

Meter ids are text and compared in code-point order, which is Spark's binary
string order.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.functions.calendar import ts_literal
from loadcurve.session import new_workspace

TimeLike = str | datetime | date


def _day_text(value: TimeLike) -> str:
    text = value.isoformat() if isinstance(value, (date, datetime)) else str(value)
    return text[:10].replace("-", "")


def time_window(df: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None,
                *, end_inclusive: bool = False, start_inclusive: bool = True,
                ts: str = "reading_date_time") -> DataFrame:
    """Rows with ``start <= ts < end`` (ends configurable).

    Besides the time predicate, which Parquet row-group statistics can use, a
    ``date_str`` range is added when the column exists: ``date_str`` is the
    partition column of the business zone, so the scan skips whole
    directories.  ``date_str`` is always the date of the reading time, so the
    extra range never removes a matching row.
    """
    cond = F.lit(True)
    has_date_str = "date_str" in df.columns
    if start is not None:
        s = ts_literal(start)
        cond = cond & ((F.col(ts) >= s) if start_inclusive else (F.col(ts) > s))
        if has_date_str:
            cond = cond & (F.col("date_str") >= F.lit(_day_text(start)))
    if end is not None:
        e = ts_literal(end)
        cond = cond & ((F.col(ts) <= e) if end_inclusive else (F.col(ts) < e))
        if has_date_str:
            cond = cond & (F.col("date_str") <= F.lit(_day_text(end)))
    return df.where(cond)


def select_readings(readings: DataFrame, meters: str | Iterable[str] | None = None,
                    first: str | None = None, last: str | None = None,
                    types: Iterable[str] | None = None, start: TimeLike | None = None,
                    end: TimeLike | None = None, year: int | None = None) -> DataFrame:
    """The shared reading filter.

    ``meters`` is one id or a list; ``first``/``last`` an inclusive text range;
    ``types`` exact reading types; ``[start, end)`` a half-open time range;
    ``year`` a calendar year.  Rows with a NULL time never match a time filter.
    """
    df = readings
    if meters is not None:
        ids = [meters] if isinstance(meters, str) else list(meters)
        df = df.where(F.col("meter_id").isin(ids))
    if first is not None:
        df = df.where(F.col("meter_id") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("meter_id") <= F.lit(last))
    if types is not None:
        df = df.where(F.col("reading_type").isin(list(types)))
    if start is not None or end is not None:
        df = time_window(df, start, end)
    if year is not None:
        df = time_window(df, f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00")
    return df


def list_meters(readings: DataFrame, first: str | None = None,
                last: str | None = None) -> DataFrame:
    """Sorted distinct meter ids, optionally within an inclusive text range."""
    df = readings.select("meter_id")
    if first is not None:
        df = df.where(F.col("meter_id") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("meter_id") <= F.lit(last))
    return df.distinct().orderBy("meter_id")


def sample_meters(readings: DataFrame, n: int = 50, start: TimeLike | None = None,
                  end: TimeLike | None = None) -> DataFrame:
    """The ``n`` smallest meter ids with interval readings in ``[start, end)``.

    Taking the smallest ids rather than a random draw makes training runs
    repeatable.  ``orderBy().limit()`` runs as a distributed top-k.
    """
    df = time_window(readings.where(F.col("reading_type") == "INT"), start, end)
    return df.select("meter_id").distinct().orderBy("meter_id").limit(n)


def store_meter_ranges(readings: DataFrame, path: str, ranges: int | None = None) -> None:
    """Write the distinct meter ids under ``path``, one folder for each range of the id order.

    Spark chooses the bounds of the ranges from a sample, so that they are about equally long.
    """
    ids = readings.select("meter_id").distinct()
    dealt = ids.repartitionByRange(ranges, "meter_id") if ranges else ids.repartitionByRange("meter_id")
    dealt.withColumn("range", F.spark_partition_id()).write.mode("overwrite").partitionBy("range").parquet(path)


def ranked_meters(spark: SparkSession, path: str, start: int = 1, end: int = 100) -> DataFrame:
    """Meters at 1-based positions ``[start, end)`` of the id order, from stored ranges.

    The lengths of the ranges before it give the position at which each range begins.
    Only ranges that reach into the wanted positions are read and numbered, each on its own.
    """
    stored = spark.read.schema("meter_id string, range int").parquet(path)
    offset, offsets = 0, {}
    # One row per folder; their number is that of the shuffle partitions, not of the meters.
    for part, n in stored.groupBy("range").count().orderBy("range").collect():
        if offset + 1 < end and offset + n >= start:
            offsets[part] = offset
        offset += n
    place = F.row_number().over(Window.partitionBy("range").orderBy("meter_id"))
    before = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])[F.col("range")] if offsets else F.lit(0)
    ranked = stored.where(F.col("range").isin(list(offsets))).select((place + before).cast("int").alias("rank"), "meter_id")
    return ranked.where((F.col("rank") >= start) & (F.col("rank") < end)).orderBy("rank")


def meters_by_rank(readings: DataFrame, start: int = 1, end: int = 100) -> DataFrame:
    """Meters at 1-based positions ``[start, end)`` of the id order, for one use.

    Jobs that go through the whole fleet in batches store the ranges once and call
    ``ranked_meters`` for each batch.
    """
    path = new_workspace(readings.sparkSession, "meter-ranges")
    store_meter_ranges(readings, path)
    return ranked_meters(readings.sparkSession, path, start, end)


def restrict_to_meters(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings of a computed meter set (a semi-join, not an ``IN`` list)."""
    return readings.join(meters.select("meter_id").distinct(), "meter_id", "left_semi")
