"""Plan properties: pruning reaches the scan, Python stays out of plain queries, partition count is irrelevant."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import datetime, timedelta

import pytest

from loadcurve.operators import selection
from loadcurve.operators.outages import outage_episodes
from loadcurve.plans import anomalies, consumption, dashboards, forecasting, ingest, outages
from loadcurve.sources.tables import read_table
from loadcurve.sources.zones import read_business, write_readings
from tests.compare import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY = [
    consumption.consumption_daily, consumption.consumption_weekly, consumption.consumption_monthly,
    consumption.select_readings, consumption.hourly_consumption, consumption.daily_series,
    consumption.fill_hourly, consumption.list_meters, consumption.sample_meters,
    consumption.meters_by_rank, outages.outage_report, outages.outage_points, outages.outage_summary,
    anomalies.flag_scored_days, anomalies.meters_to_score, anomalies.anomaly_report,
    anomalies.anomaly_stats, anomalies.weekly_cost_trend, anomalies.with_day_features,
    anomalies.seasonal_bands, dashboards.average_weekly_cost, dashboards.forecast_change,
    dashboards.hourly_actual_vs_forecast, dashboards.yoy_usage, dashboards.weekly_cost_vs_temperature,
    dashboards.dimension_values, forecasting.profile_forecast, forecasting.hour_of_week_profile_approx,
    forecasting.evaluate_forecast, forecasting.read_forecast_run,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tiny(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("fn", READ_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_plain_queries(spark, tiny, fn):
    plan = _plan(fn(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_time_filters_prune_business_partitions(spark, tiny, tmp_path):
    zone = str(tmp_path / "zone")
    write_readings(read_table(spark, tiny, "readings"), zone, "b1")
    df = selection.select_readings(
        read_business(spark, zone), types=["INT"], start="2024-03-01 00:00:00", end="2024-04-01 00:00:00"
    )
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "date_str" in plan.split("PartitionFilters: [", 1)[1][:400]
    assert "reading_type" in plan.split("PartitionFilters: [", 1)[1][:400]
    direct = selection.select_readings(
        read_table(spark, tiny, "readings"), types=["INT"], start="2024-03-01 00:00:00",
        end="2024-04-01 00:00:00",
    )
    assert_same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in direct.collect()])


@pytest.mark.parametrize(
    "fn", [consumption.consumption_daily, consumption.rollup_weekly, consumption.fill_hourly,
           ingest.convert_flow_files, forecasting.profile_forecast],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partition_count(spark, data_dir, fn):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in fn(spark, root).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = [tuple(r) for r in fn(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_sized_buckets_split_large_partitions_only(spark):
    from pyspark.sql import functions as F

    from loadcurve.sources.zones import sized_buckets

    # Made-up rows: one large date and one small one.
    big = spark.range(95).select(F.lit("20240101").alias("date_str"), F.col("id").cast("string").alias("m"))
    small = spark.range(3).select(F.lit("20230101").alias("date_str"), F.col("id").cast("string").alias("m"))
    out = sized_buckets(big.unionByName(small), ["date_str"], rows_per_file=10)
    buckets = {r.date_str: r.n for r in out.groupBy("date_str").agg(F.countDistinct("bucket").alias("n")).collect()}
    assert buckets["20230101"] == 1 and 5 <= buckets["20240101"] <= 10
    assert out.count() == 98


def test_small_value_sets_become_pushed_in_filters(spark, tiny):
    from loadcurve.operators.joins import restrict_to_values

    readings = read_table(spark, tiny, "readings")
    days = spark.createDataFrame([("20240101",), ("20240102",)], "date_str string")
    pushed = _plan(restrict_to_values(readings, days, "date_str"))
    assert "In(date_str" in pushed
    joined = _plan(restrict_to_values(readings, days, "date_str", max_values=1))
    assert "LeftSemi" in joined


def test_outage_runs_never_sort_all_readings_of_a_meter(spark, tiny):
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", _plan(outages.outage_episodes(spark, tiny)))
    assert windows and all("day#" in w for w in windows)


def test_late_ranks_read_only_their_own_range(spark, tmp_path):
    # Made-up ids, repeated, in no order.
    ids = [f"m{i:04d}" for i in range(500)]
    readings = spark.createDataFrame([(i,) for i in ids[::-1] + ids[::3]], "meter_id string").repartition(5)
    path = str(tmp_path / "ranges")
    selection.store_meter_ranges(readings, path, ranges=8)
    late = selection.ranked_meters(spark, path, 450, 461)
    assert [tuple(r) for r in late.collect()] == [(i, ids[i - 1]) for i in range(450, 461)]
    assert 1 <= len({f.split("range=")[1].split("/")[0] for f in late.inputFiles()}) <= 8
    pruned = re.search(r"PartitionFilters: \[(.*)\]", _plan(late)).group(1)
    assert "range" in pruned and pruned.count(",") <= 2
    every = selection.ranked_meters(spark, path, 1, 10_000).collect()
    assert [tuple(r) for r in every] == list(enumerate(ids, 1))


@pytest.mark.parametrize("fn, first, last", [
    (lambda s, root: dashboards.weekly_cost_vs_temperature(s, root, "2024-03-01", "2024-04-01"), "20240304", "20240401"),
    (lambda s, root: dashboards.weekly_usage_on_weather_calendar(s, root, 2024), "20240101", "20250101"),
], ids=["weeks", "year"])
def test_weekly_reports_prune_readings_by_date(spark, tiny, fn, first, last):
    filters = [line for line in _plan(fn(spark, tiny)).splitlines() if "PushedFilters" in line and "date_str" in line]
    assert filters and all(first in line and last in line for line in filters)


def test_leap_day_a_year_earlier():
    import datetime as dt

    from loadcurve.operators.reports import years_before

    assert years_before("2024-02-29", 1) == dt.date(2023, 2, 28)
    assert years_before("2024-02-29", 4) == dt.date(2020, 2, 29)


def test_wide_rows_are_not_broadcast(spark):
    from pyspark.sql import functions as F

    from loadcurve.operators.joins import bounded_broadcast

    wide = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    keys = spark.range(10)
    hinted = lambda **bound: "broadcast" in keys.join(
        bounded_broadcast(wide, **bound), "id")._jdf.queryExecution().logical().toString()
    assert hinted() and not hinted(max_bytes=50_000) and not hinted(max_rows=99)


def test_outages_shuffle_single_times_of_days_with_errors_only(spark):
    """Readings of other days are reduced to the first good time before they are shuffled."""
    start = datetime(2024, 1, 1)
    rows = [("m", start + timedelta(minutes=m), "INT", None) for m in range(0, 5 * 1440, 10)]
    rows.append(("m", start + timedelta(days=2, minutes=5), "ERR", "E1"))
    found = outage_episodes(spark.createDataFrame(
        rows, "meter_id string, reading_date_time timestamp_ntz, reading_type string, error_value string"))
    plan = _plan(found)
    by_time = re.search(r"hashpartitioning\(meter_id#\d+, day#\d+L, reading_date_time#\d+", plan)
    assert by_time and "LeftSemi" in plan[:by_time.start()]
    assert [tuple(r)[1:] for r in found.collect()] == [
        (rows[-1][1], rows[-1][1], start + timedelta(days=2, minutes=10), 1, ["E1"])]


def test_daily_rollup_makes_the_text_of_a_day_after_summing(spark):
    from loadcurve.operators.rollups import rollup_daily

    readings = spark.sql("select 'm' as meter_id, timestamp_ntz'2024-05-01 00:30:00' + make_dt_interval(0, id) as "
                         "reading_date_time, 1.0d as reading_value, 'INT' as reading_type from range(30)")
    daily = rollup_daily(readings)
    assert sorted(map(tuple, daily.collect())) == [("m", "20240501", 24.0), ("m", "20240502", 6.0)]
    # Below the line of the aggregate stands what is computed for every reading.
    per_reading = daily._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)[1].split("\n", 1)[1]
    assert "date_format" not in per_reading and "as date" in per_reading
