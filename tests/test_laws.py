"""Laws of the jobs whose exact output is not fixed: models, reruns, restarts and replays."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadcurve.operators import anomaly, forecast, series
from loadcurve.plans import anomalies, forecasting, ingest, streams, warehouse
from loadcurve.session import new_workspace
from loadcurve.sources.tables import READINGS, read_table
from loadcurve.sources.warehouse import create_table, read_table_rows, write_batch


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


def test_bands_find_planted_days_and_cover_the_rest(spark):
    # A made-up dense year per meter: trend x weekly pattern + noise, with planted spikes and dips.
    rng = np.random.default_rng(7)
    days = pd.date_range("2024-01-01", "2024-12-31", freq="D")
    frames, planted = [], {}
    for m in range(6):
        base = 10 + 0.01 * np.arange(len(days)) + 2 * (days.dayofweek >= 5) + rng.normal(0, 0.5, len(days))
        spikes = rng.choice(len(days), 4, replace=False)
        base[spikes[:2]] += 8
        base[spikes[2:]] -= 8
        planted[f"m{m}"] = {days[i].date(): (1 if k < 2 else -1) for k, i in enumerate(spikes)}
        frames.append(pd.DataFrame({"meter_id": f"m{m}", "ds": days.date, "y": base}))
    pdf = pd.concat(frames)
    daily = spark.createDataFrame(pdf, "meter_id string, ds date, y double")
    hol = spark.createDataFrame([(dt.date(2024, 12, 25), "x", "national")], "holiday_date date, name string, region string")
    feats = series.with_day_features(daily, hol)
    empty = spark.createDataFrame([], "meter_id string, ds date")
    out = anomaly.detect_anomalies(feats, empty).collect()
    assert all(r.yhat_lower <= r.yhat_upper for r in out)
    found = {(r.meter_id, r.ds): r.anomaly for r in out if r.anomaly != 0}
    for meter, days_planted in planted.items():
        for day, sign in days_planted.items():
            assert found.get((meter, day)) == sign
    clean = [r for r in out if r.ds not in planted[r.meter_id]]
    inside = sum(r.anomaly == 0 for r in clean) / len(clean)
    assert 0.95 <= inside <= 1.0


def test_bands_grow_with_the_level():
    # A made-up year whose level triples; weekly swing and noise are shares of the level.
    days = pd.date_range("2024-01-01", "2024-12-31", freq="D")
    level = np.linspace(10, 30, len(days))
    share = 1 + 0.3 * np.sin(2 * np.pi * days.dayofweek / 7) + np.random.default_rng(3).normal(0, 0.02, len(days))
    frame = pd.DataFrame({"meter_id": "m", "ds": days.date, "y": level * share,
                          "weekend": (days.dayofweek >= 5).astype(int), "holiday": 0})
    out = anomaly.band_fitter()(frame)
    middle, width = (out.yhat_lower + out.yhat_upper) / 2, out.yhat_upper - out.yhat_lower
    swing = [(middle / level)[part].max() - (middle / level)[part].min() for part in (slice(0, 56), slice(-56, None))]
    assert swing == pytest.approx([0.58, 0.58], abs=0.06)
    assert width.iloc[-1] > 2 * width.iloc[0]
    assert out.consumption.between(out.yhat_lower, out.yhat_upper).mean() > 0.95
    for y in (0.0, np.nan, 5.0):  # flat and unknown series
        flat = anomaly.band_fitter()(frame.assign(y=y))
        assert (flat.yhat_lower <= flat.yhat_upper).all() or np.isnan(y)


def test_scoring_rerun_adds_nothing(spark, small):
    store = f"{new_workspace(spark, 'test-anomaly')}/anomaly"
    first = anomalies.batch_anomaly_detection(spark, small, store=store).count()
    assert first > 0
    anomalies.batch_anomaly_detection(spark, small, store=store)
    assert spark.read.parquet(store).count() == first


def test_batch_forecast_shape_and_held_out_coverage(spark, small):
    out = forecasting.batch_forecast(spark, small)
    per_meter = {r["meter_id"]: r["count"] for r in out.groupBy("meter_id").count().collect()}
    assert per_meter and set(per_meter.values()) == {168}
    bad = out.where(F.isnan("consumption") | (F.col("consumption") < 0) | F.col("consumption").isNull())
    assert bad.count() == 0


def test_weeks_scored_with_one_saved_model(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.1"
    ws = new_workspace(spark, "test-weekly")
    out = forecasting.train_once_score_weekly(spark, root, store=f"{ws}/runs", model_dir=f"{ws}/model")
    per_run = out.groupBy("meter_id", "forecast_start").count()
    assert per_run.where("count <> 168").count() == 0 and out.select("forecast_start").distinct().count() == 4
    assert out.where("consumption IS NULL OR isnan(consumption) OR consumption < 0").count() == 0
    assert out.select("meter_id").distinct().count() > forecasting.SAMPLE_METERS
    actual = forecast.actual_hourly(read_table(spark, root, "readings"), forecasting.WEEKS[0], "2024-12-30 00:00:00")
    pairs = out.join(actual.withColumnRenamed("consumption", "a"), ["meter_id", "datetime"])
    n, coverage = pairs.agg(F.count("*"), F.avg((F.col("a") <= F.col("consumption")).cast("int"))).first()
    assert n >= 10_000 and 0.87 <= coverage <= 0.93

    # A week scored alone uses the saved model and gives the same rows.
    def no_training(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(forecasting, "train_model", no_training)
    week = forecasting.WEEKS[2]
    alone = forecasting.train_once_score_weekly(spark, root, weeks=(week,), store=f"{ws}/alone", model_dir=f"{ws}/model")
    same = out.where(F.col("forecast_start") == week[:10]).join(
        alone.withColumnRenamed("consumption", "b"), ["meter_id", "datetime", "forecast_start"])
    assert same.where("abs(consumption - b) < 1e-9").count() == alone.count() > 0


def test_on_demand_starts_after_last_hour(spark, small):
    out = forecasting.meter_forecast_on_demand(spark, small)
    hist = series.hourly_series(read_table(spark, small, "readings"), forecasting.START, forecasting.END)
    last = {r.meter_id: r.last for r in hist.groupBy("meter_id").agg(F.max("datetime").alias("last")).collect()}
    got = out.groupBy("meter_id").agg(F.min("datetime").alias("lo"), F.count(F.lit(1)).alias("n")).collect()
    assert {r.meter_id for r in got} == set(last)
    for r in got:
        assert r.n == 168 and r.lo == last[r.meter_id] + dt.timedelta(hours=1)


def test_approximate_profile_rank(spark, small):
    out = forecasting.hour_of_week_profile_approx(spark, small).collect()
    hourly = series.hourly_consumption(read_table(spark, small, "readings")).where("consumption IS NOT NULL")
    pdf = hourly.toPandas()
    pdf["weekday"] = pdf["datetime"].dt.dayofweek + 1
    pdf["hour"] = pdf["datetime"].dt.hour
    cells = {k: np.sort(g["consumption"].to_numpy()) for k, g in pdf.groupby(["meter_id", "weekday", "hour"])}
    assert len(out) == len(cells)
    for r in out:
        values = cells[(r.meter_id, r.weekday, r.hour)]
        assert r.n == len(values) and r.q90 in values
        rank = int(np.searchsorted(values, r.q90, side="right"))
        best = min(abs(int(np.searchsorted(values, v, side="right")) - 0.9 * r.n) for v in values)
        assert abs(rank - 0.9 * r.n) == best


def test_ingest_rerun_adds_nothing(spark, small):
    zone = new_workspace(spark, "test-ingest")
    first = ingest.ingest_landing_batch(spark, small, zone=zone).count()
    again = ingest.ingest_landing_batch(spark, small, zone=zone).count()
    assert first > 0 and again == 0
    business = spark.read.option("basePath", f"{zone}/readings").parquet(f"{zone}/readings")
    assert business.count() == first


def test_stream_restart_processes_only_new_files(spark, small, tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    lines = read_table(spark, small, "landing_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    half = names[: len(names) // 2]
    lines.where(F.col("file_name").isin(half)).coalesce(1).write.parquet(f"{folder}/part1")
    lines.where(~F.col("file_name").isin(half)).coalesce(1).write.parquet(f"{folder}/part2")
    src = str(tmp_path / "drops")
    os.makedirs(src)
    first = [f for f in os.listdir(f"{folder}/part1") if f.endswith(".parquet")][0]
    second = [f for f in os.listdir(f"{folder}/part2") if f.endswith(".parquet")][0]
    os.link(f"{folder}/part1/{first}", f"{src}/landing_lines-1.parquet")
    zone, ckpt = str(tmp_path / "zone"), str(tmp_path / "ckpt")
    n1 = streams.stream_ingest_landing(spark, src, zone=zone, checkpoint=ckpt).count()
    os.link(f"{folder}/part2/{second}", f"{src}/landing_lines-2.parquet")
    n2 = streams.stream_ingest_landing(spark, src, zone=zone, checkpoint=ckpt).count()
    total = ingest.ingest.normalize(lines).count()
    assert 0 < n1 < n2 == total


def test_warehouse_replay_does_not_double(spark, small):
    table = f"wh_{uuid.uuid4().hex[:8]}.daily"
    location = f"{new_workspace(spark, 'test-wh')}/daily"
    create_table(spark, table, READINGS, location, batched=True)
    rows = read_table(spark, small, "readings").limit(100)
    write_batch(rows, table, "b1", READINGS)
    write_batch(rows, table, "b1", READINGS)
    assert read_table_rows(spark, table, READINGS).count() == 100
    out = warehouse.export_readings_warehouse(spark, small)
    assert out.count() == read_table(spark, small, "readings").count()


def test_retried_ingest_overwrites_its_own_batch(spark, small):
    zone = new_workspace(spark, "test-retry")
    lines = read_table(spark, small, "landing_lines")
    first = ingest.ingest_lines(spark, lines, zone)
    n = first.count()
    # A retry after a failure before the ledger was written: same files, same batch id.
    ledger = f"{zone}/ledger/files"
    spark.createDataFrame([], "file_name string, ingest_batch string").write.mode("overwrite").parquet(ledger)
    ingest.ingest_lines(spark, lines, zone)
    business = spark.read.option("basePath", f"{zone}/readings").parquet(f"{zone}/readings")
    assert business.count() == n


def test_nightly_second_run_refreshes_only_and_changes_nothing(spark, small):
    zone = new_workspace(spark, "test-nightly")
    first = {tuple(r[:3]): r[3] for r in ingest.nightly_refresh(spark, small, zone=zone).collect()}
    second = {tuple(r[:3]): r[3] for r in ingest.nightly_refresh(spark, small, zone=zone).collect()}
    assert first.keys() == second.keys()
    assert all(math.isclose(first[k] or 0.0, second[k] or 0.0, rel_tol=1e-9) for k in first)


def test_forecast_accuracy_compares_both_methods(spark, small):
    rows = forecasting.forecast_accuracy(spark, small).collect()
    assert rows
    for r in rows:
        assert r.n > 0 and 0.0 <= r.model_coverage <= 1.0 and 0.0 <= r.profile_coverage <= 1.0
        assert r.model_pinball >= 0 and r.profile_pinball >= 0
    weight = sum(r.n for r in rows)
    overall = sum(r.model_coverage * r.n for r in rows) / weight
    assert 0.75 <= overall <= 0.98


def test_band_fit_runs_without_the_package_on_workers(tmp_path, data_dir):
    # The driver finds the package through sys.path only; Python workers start in another folder.
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from loadcurve.plans import anomalies\n"
        "print('rows', anomalies.batch_anomaly_detection(spark, %r).count())\n"
    ) % (repo, f"{data_dir}/sf0.001")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=600)
    assert "rows " in out.stdout, out.stderr[-2000:]


def test_forecast_horizon_follows_its_parameter(spark, small):
    out = forecasting.batch_forecast(spark, small, forecast_days=3)
    counts = {r["count"] for r in out.groupBy("meter_id").count().collect()}
    assert counts == {72}
    first = out.agg(F.min("datetime")).first()[0]
    assert first == dt.datetime(2025, 1, 1)


def test_raw_landing_files_stream_like_the_batch_reader(spark, tmp_path):
    from loadcurve.sources import files as raw_files
    from loadcurve.streaming import jobs

    # Made-up raw landing files: a pipe file with carriage returns and a London file.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"7|1.8.0|2019010309240000|12.5|INT|x|x|x|x|x|x|x\r\n"
                                   b"7|1.8.0|2019010309243000|ERR03|ERR|x|x|x|x|x|x|x\r\n")
    (folder / "b.csv").write_text("id,time,energy\nMAC000003,2012-10-12 00:30:00.0000000,0.5\n")
    zone, ckpt = str(tmp_path / "zone"), str(tmp_path / "ckpt")
    jobs.ingest_landing_stream(spark, jobs.landing_text_stream(spark, str(folder)), zone, ckpt)
    streamed = [tuple(r) for r in spark.read.parquet(f"{zone}/clean").drop("landed_at", "ingest_batch").collect()]
    batch = ingest.ingest.normalize(raw_files.read_landing(spark, str(folder))).drop("landed_at")
    assert sorted(map(str, streamed)) == sorted(str(tuple(r)) for r in batch.collect())
    assert len(streamed) == 3


def test_flow_stream_restart_processes_only_new_files(spark, small, tmp_path):
    from loadcurve.operators import flows as flow_ops

    files = read_table(spark, small, "flow_files")
    names = sorted(r.file_name for r in files.select("file_name").collect())
    half = names[: len(names) // 2]
    files.where(F.col("file_name").isin(half)).coalesce(1).write.parquet(str(tmp_path / "p1"))
    files.where(~F.col("file_name").isin(half)).coalesce(1).write.parquet(str(tmp_path / "p2"))
    drops = tmp_path / "drops"
    drops.mkdir()

    def part(d):
        return [f for f in os.listdir(tmp_path / d) if f.endswith(".parquet")][0]

    os.link(tmp_path / "p1" / part("p1"), drops / "flow_files-1.parquet")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    n1 = streams.stream_convert_flows(spark, str(drops), landing=landing, checkpoint=ckpt).count()
    os.link(tmp_path / "p2" / part("p2"), drops / "flow_files-2.parquet")
    n2 = streams.stream_convert_flows(spark, str(drops), landing=landing, checkpoint=ckpt).count()
    assert 0 < n1 < n2 == flow_ops.flatten_flows(files).count()


def test_one_grid_serves_forecasts_of_every_week(spark):
    start = dt.datetime(2024, 1, 1)
    rng = np.random.default_rng(3)
    hours = [(m, start + dt.timedelta(hours=int(h)), float(h % 7)) for m in "ab" for h in rng.choice(900, 300, replace=False)]
    observed = spark.createDataFrame(hours, "meter_id string, datetime timestamp_ntz, consumption double")
    known = series.known_hours(observed).cache()
    for week in (start + dt.timedelta(days=21), start + dt.timedelta(days=28)):
        grid = known.where(F.col("known_at") < week).drop("known_at")
        alone = series.fill_hourly(observed.where(F.col("datetime") < week))
        assert sorted(map(tuple, grid.collect())) == sorted(map(tuple, alone.collect()))
        targets = forecast.horizon_grid(grid.select("meter_id").distinct().withColumn("origin", F.lit(week).cast("timestamp_ntz")))
        whole, recent = (sorted(map(tuple, forecast.model_frame(alone, None, targets, first).select(
            "meter_id", "datetime", "lag168", "lag336", "vol").collect())) for first in (None, week))
        assert [r[:2] for r in whole] == [r[:2] for r in recent] and len(whole) == 2 * 168
        assert np.allclose([r[2:] for r in whole], [r[2:] for r in recent])
