"""Streams over tables stored as folders, and refreshes that stop half-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loadcurve.plans import catalog, ingest, streams, warehouse
from loadcurve.session import new_workspace
from loadcurve.sources.tables import read_table
from loadcurve.sources.zones import read_business, read_rollup, write_readings
from tests.compare import assert_same_rows

TABLES = ("readings", "landing_lines", "flow_files")


@pytest.fixture(scope="module")
def folder_tables(spark, data_dir, tmp_path_factory) -> str:
    """The tables as folders of several part files; a landing file's lines are in several parts."""
    root = str(tmp_path_factory.mktemp("tables"))
    for table in TABLES:
        read_table(spark, f"{data_dir}/odd", table).repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("stream, batch", [
    (streams.stream_ingest_landing, ingest.ingest_landing_batch),
    (streams.stream_convert_flows, ingest.convert_flow_files),
    (streams.stream_export_warehouse, lambda s, r: read_table(s, r, "readings")),
    (warehouse.export_readings_warehouse, lambda s, r: read_table(s, r, "readings")),
])
def test_streams_read_every_part_of_a_table(spark, folder_tables, stream, batch, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    expected = batch(spark, folder_tables)
    assert_same_rows(rows(stream(spark, folder_tables).select(*expected.columns)), rows(expected))


def test_stream_refresh_reads_every_part(spark, folder_tables, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    zone = new_workspace(spark, "test-stream-refresh")
    got = streams.stream_refresh_rollups(spark, folder_tables, zone=zone)
    merged = read_table(spark, folder_tables, "readings").select("meter_id", "reading_date_time", "reading_value")
    merged = merged.unionByName(ingest.ingest_landing_batch(spark, folder_tables).select(*merged.columns))
    expected = merged.where("reading_date_time IS NOT NULL").groupBy(
        "meter_id", F.date_format("reading_date_time", "yyyyMMdd")).agg(F.sum("reading_value"))
    assert_same_rows(rows(got), rows(expected))


def test_refresh_recovers_after_a_stop(spark, data_dir, monkeypatch):
    root, zone = f"{data_dir}/odd", new_workspace(spark, "test-recovery")
    base = read_table(spark, root, "readings")
    ingest.bring_rollups_up_to_date(spark, zone, base)
    before = os.stat(f"{zone}/rollups/daily/date_str=20230301").st_mtime_ns

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "refresh_touched", stop)
        with pytest.raises(RuntimeError):
            ingest.nightly_refresh(spark, root, zone=zone)
    stale = ingest.rollup_consistency(spark, root, zone=zone).where(
        "abs(readings_total - monthly_total) > 1e-6 OR monthly_total IS NULL")
    assert stale.count() > 0

    ingest.nightly_refresh(spark, root, zone=zone)
    full = new_workspace(spark, "test-full")
    ingest.build_rollups(spark, read_business(spark, zone, base=base), full)
    for grain in ingest.GRAINS:
        stored = read_rollup(spark, f"{zone}/rollups/{grain}", grain)
        assert_same_rows(rows(stored), rows(read_rollup(spark, f"{full}/{grain}", grain)))
    assert ingest.pending_dates(spark, zone).count() == 0
    assert os.stat(f"{zone}/rollups/daily/date_str=20230301").st_mtime_ns == before


def test_streamed_rollup_survives_an_interrupted_first_build(spark, data_dir):
    root, zone = f"{data_dir}/odd", new_workspace(spark, "test-first-build")
    # A stopped build leaves its folder behind, with part of the days at most and no mark of success.
    os.makedirs(f"{zone}/rollups/daily/_temporary")
    got = streams.stream_refresh_rollups(spark, root, zone=zone)
    assert_same_rows(rows(got), rows(streams.stream_refresh_rollups(spark, root)))


def test_streamed_readings_reach_every_rollup(spark, data_dir):
    root, zone = f"{data_dir}/odd", new_workspace(spark, "test-stream-zone")
    base = read_table(spark, root, "readings")
    ingest.bring_rollups_up_to_date(spark, zone, base)
    streams.stream_refresh_rollups(spark, root, zone=zone)
    report = ingest.refresh_stored_rollups(spark, zone, base).collect()
    assert {r.grain for r in report} == set(ingest.GRAINS)
    full = new_workspace(spark, "test-full")
    ingest.build_rollups(spark, read_business(spark, zone, base=base), full)
    for grain in ingest.GRAINS:
        stored = read_rollup(spark, f"{zone}/rollups/{grain}", grain)
        assert_same_rows(rows(stored), rows(read_rollup(spark, f"{full}/{grain}", grain)))
    assert ingest.refresh_stored_rollups(spark, zone, base).count() == 0


def test_quarantine_and_clean_zone_hold_the_batch_once(spark, data_dir):
    root, zone = f"{data_dir}/odd", new_workspace(spark, "test-quarantine")
    first = rows(ingest.quarantine_landing_readings(spark, root, zone=zone))
    everything = ingest.ingest_landing_batch(spark, root).count()
    for _ in range(2):
        clean = spark.read.parquet(f"{zone}/clean")
        assert len(first) + clean.count() == everything
        assert clean.where("reading_date_time IS NULL OR meter_id = ''").count() == 0
        assert read_business(spark, zone).count() == clean.count()
        assert_same_rows(rows(ingest.quarantine_landing_readings(spark, root, zone=zone)), first)


def test_registration_shows_new_partitions(spark, data_dir):
    root, zone = f"{data_dir}/odd", new_workspace(spark, "test-catalog")
    catalog.load_zone(spark, root, zone)
    before = {r.table_name: r.row_count for r in catalog.register_tables(spark, root, zone).collect()}
    assert len(before) == 6
    late = read_table(spark, root, "readings").limit(5)
    write_readings(late, zone, "later")
    after = {r.table_name: r.row_count for r in catalog.register_tables(spark, root, zone).collect()}
    assert after == before | {"daily": before["daily"] + 5}
