"""Readers of raw exports, the column mapping and forecast unpacking, on files the tests write.

All rows and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loadcurve.operators import forecast, ingest
from loadcurve.operators.mapping import MappingError, map_columns
from loadcurve.sources import files


def test_landing_files_round_trip(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"7|1.8.0|2019010309240000|12.5|INT|x|x|x|x|x|x|x\r\n"
                                   b"7|1.8.0|2019010309243000|ERR03|ERR|x|x|x|x|x|x|x\r\n")
    (folder / "b.csv").write_bytes("﻿id,time,energy\nMAC000003,2012-10-12 00:30:00.0000000, 0.5\n"
                                   .encode("utf-8"))
    lines = files.read_landing(spark, str(folder))
    got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    assert got[("a.txt", 3)] == "" and got[("b.csv", 1)].startswith("﻿")
    rows = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r for r in ingest.normalize(lines).collect()}
    assert set(rows) == {("a.txt", 1), ("a.txt", 2), ("b.csv", 2)}
    assert rows[("a.txt", 2)].error_value == "ERR03"
    assert rows[("b.csv", 2)].reading_date_time == dt.datetime(2012, 10, 12, 0, 30)


@pytest.mark.parametrize("end", ["", "\n"])
@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_large_landing_file_is_read_in_splits(spark, tmp_path, mark, end):
    lines = [f"{mark}id,time,energy"] + [f"MAC{i:06d},2012-10-12 00:30:00,{'é' * (i % 7)}" for i in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(lines) + end, encoding="utf-8")
    (tmp_path / "b.csv").write_text("one\r\n\n\ntwo", encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        read = files.read_landing(spark, str(tmp_path))
        rows = read.collect()
        raw = spark.read.text(str(tmp_path / "a.csv"))
        assert raw.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = lambda name: [line for _, line in sorted((r.line_no, r.line) for r in rows if r.file_name.endswith(name))]
    assert got("a.csv") == lines + [""] * len(end) and got("b.csv") == ["one\r", "", "", "two"]
    assert sorted(r.line_no for r in rows if r.file_name.endswith("a.csv")) == list(range(1, len(rows) - 3))


def test_customer_export_eight_or_ten_columns(spark, tmp_path):
    path = tmp_path / "cis.csv"
    path.write_text(
        "c1;Ann Example;05743;Town;VT;1 Main St;555-0100;MAC000001\n"
        "c2;Bob Example;12345;City;NY;2 Side St;555-0101;MAC000002;40.5;-74.1\n"
    )
    rows = {r.customer_id: r for r in files.read_customers(spark, str(path)).collect()}
    assert rows["c1"].zip == "05743" and rows["c1"].lat is None and rows["c1"].long is None
    assert (rows["c2"].lat, rows["c2"].long) == (40.5, -74.1)


def test_site_export_drops_repeated_headers(spark, tmp_path):
    header = ("ID,lat,long,streetnumber,streetname,municipalitysubdivision,municipality,"
              "countrysecondarysubdivision,countrysubdivision,country,countrycode,countrycodeiso3,"
              "postalcode,order,daily_outages,weekly_outages,monthly_outages")
    row = "m1,40.1,-74.2,1,Main St,North,Town,County,State,Land,LD,LND,01234,1,0,2,35"
    (tmp_path / "sites.csv").write_text(f"{header}\n{row}\n{header}\n{row}\n")
    out = files.read_full_geo(spark, str(tmp_path / "sites.csv")).collect()
    assert len(out) == 2 and all(r.id == "m1" and r.monthly_outages == 35 for r in out)


def test_weather_csv_requires_columns(spark, tmp_path):
    (tmp_path / "w.csv").write_text("time,temperature,apparenttemperature,humidity,icon\n"
                                    "2024-01-01 00:00:00,3.5,1.0,0.8,rain\n")
    out = files.read_weather_csv(spark, str(tmp_path / "w.csv")).collect()
    assert out[0].time == dt.datetime(2024, 1, 1) and out[0].temperature == 3.5 and out[0].visibility is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "w.csv").write_text("time,temperature\n2024-01-01 00:00:00,3.5\n")
    try:
        files.read_weather_csv(spark, str(tmp_path / "bad"))
    except ValueError as exc:
        assert "humidity" in str(exc)
    else:
        raise AssertionError("missing columns were accepted")


def test_map_columns_twelve_column_export(spark):
    raw = spark.createDataFrame(
        [("4711", "sp", "INT", "q", "2020040616240440", "15436.00", "1.8.1", "a", "1", "N", "acc", "s")],
        "MeterID string, ServicePointID string, ReadingType string, ReadingQuality string, "
        "ReadingTime string, ReadingValue string, ObisCode string, AnsiCode string, "
        "ServiceMultiplier string, DSTflag string, AccountNumber string, SourceQualityCodes string",
    )
    mapping = {"meter_id": "MeterID", "reading_date_time": "ReadingTime", "reading_value": "ReadingValue",
               "obis_code": "ObisCode", "reading_type": "ReadingType"}
    row = map_columns(raw, mapping).first()
    assert (row.meter_id, row.obis_code, row.reading_value) == ("4711", "1.8.1", 15436.0)
    assert row.reading_date_time == dt.datetime(2020, 4, 6, 16, 4, 40) and row.date_str == "20200406"
    try:
        map_columns(raw, {"meter_id": "Nope"})
    except MappingError:
        pass
    else:
        raise AssertionError("a missing source column was accepted")
    with pytest.raises(MappingError, match="reading_type"):
        map_columns(raw, {k: v for k, v in mapping.items() if k != "reading_type"})


def test_unpack_forecast(spark):
    preds = spark.createDataFrame(
        [("m1", {"0.9": [1.0, 2.0, 3.0], "0.5": [0.5, 0.5, 0.5]})],
        "meter_id string, quantiles map<string, array<double>>",
    )
    out = forecast.unpack_forecast(preds, "2013-10-01 00:00:00").orderBy("datetime").collect()
    assert [(r.datetime, r.consumption) for r in out] == [
        (dt.datetime(2013, 10, 1, h), float(h + 1)) for h in range(3)
    ]
    assert out[0].datetime.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 == 1380585600000


def test_geo_export_clean_zone_and_partition_pruning(spark, tmp_path):
    from loadcurve.operators.series import weather_series
    from loadcurve.sources.tables import READINGS
    from loadcurve.sources.zones import write_clean

    (tmp_path / "geo.csv").write_text("MAC000001,51.5,-0.12\nMAC000002,,\n")
    geo = {r.meter_id: (r.lat, r.long) for r in files.read_geo(spark, str(tmp_path / "geo.csv")).collect()}
    assert geo == {"MAC000001": (51.5, -0.12), "MAC000002": (None, None)}

    rows = spark.createDataFrame(
        [("m", "", dt.datetime(2024, 1, 1, 0, 30), 1.0, None, 1, 1, 1, 2024, 0, 30, "INT", "20240101"),
         ("m", "", dt.datetime(2024, 1, 2, 0, 30), 2.0, None, 1, 2, 1, 2024, 0, 30, "INT", "20240102")],
        READINGS,
    )
    clean = str(tmp_path / "clean")
    write_clean(rows, clean)
    write_clean(rows, clean)
    assert spark.read.parquet(clean).count() == 4
    zone = str(tmp_path / "zone")
    rows.write.partitionBy("reading_type", "date_str").parquet(zone)
    one_day = files.read_zone(spark, zone, READINGS, "date_str = '20240102'")
    assert [r.reading_value for r in one_day.collect()] == [2.0]

    weather = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 1), 2.0, 0.5, 1.0), (dt.datetime(2024, 1, 1, 0), 1.0, 0.4, 0.0)],
        "time timestamp_ntz, temperature double, humidity double, apparenttemperature double",
    )
    got = weather_series(weather, "2024-01-01 01:00:00").collect()
    assert [(r.time.hour, r.temperature) for r in got] == [(1, 2.0)]


def test_jdbc_reader_builds_a_lazy_frame_only_when_asked(spark):
    # No database is started in the tests: a URL no JDBC driver accepts must fail at read time.
    with pytest.raises(Exception):
        files.read_jdbc(spark, "jdbc:nodriver://nowhere/warehouse", "daily").count()


def test_converted_landing_files_read_back(spark, tmp_path):
    from loadcurve.sources.landing import write_landing

    # Made-up rows of two flow files.
    rows = [("in/a.flow", 1, "m1", "1.8.0", dt.datetime(2024, 5, 1, 0, 30), 1.25, "INT"),
            ("in/a.flow", 2, "m1", None, dt.datetime(2024, 5, 1, 1, 0), None, "INT"),
            ("in/b.flow", 1, "m2", "2.8.0", dt.datetime(2024, 5, 2), 0.5, "INT")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, meter_id string, obis_code string, "
                                     "reading_date_time timestamp_ntz, reading_value double, reading_type string")
    write_landing(df, str(tmp_path / "out"))
    lines = files.read_landing(spark, str(tmp_path / "out"))
    got = {(r.file_name.split("source=")[1].split("/")[0], r.line_no): r.line for r in lines.where("line <> ''").collect()}
    header = "meter_id;obis_code;reading_time;reading_value;error_code;reading_type"
    assert got == {
        ("a.flow", 1): header, ("a.flow", 2): "m1;1.8.0;2024050100243000;1.25;;INT",
        ("a.flow", 3): "m1;;2024050101240000;;;INT",
        ("b.flow", 1): header, ("b.flow", 2): "m2;2.8.0;2024050200240000;0.5;;INT"}


def test_landing_files_written_by_tasks_equal_those_of_the_csv_writer(spark, tmp_path, monkeypatch):
    from loadcurve.sources import landing

    # Made-up rows: odd file names, one missing, and fields with separators, quotes and blanks.
    names = ["in/a b.flow", "in/x=1:2%[y]#'{z}^?*.flow", "in/é.flow", "in/", None]
    rows = [(name, n, field, "", dt.datetime(2024, 5, 1, 0, n), n / 3, "INT")
            for name in names for n, field in enumerate(["m;1", ' "m" ', "m\\", "ü", None], 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, meter_id string, obis_code string, "
                                     "reading_date_time timestamp_ntz, reading_value double, reading_type string")
    df = df.where("file_name is not null or line_no < 3").where("file_name is null or file_name <> 'in/' or line_no > 2")

    def written(out):
        found = {}
        for part in sorted(out.glob("source=*/part-*")):
            assert part.parent.name not in found
            found[part.parent.name] = part.read_bytes()
        return found

    (tmp_path / "direct" / "source=old").mkdir(parents=True)
    landing.write_landing(df, str(tmp_path / "direct"))
    direct = written(tmp_path / "direct")
    assert sorted(x.name for x in (tmp_path / "direct").iterdir() if not x.name.startswith(".")) == ["_SUCCESS", *sorted(direct)]
    assert not list((tmp_path / "direct").glob("source=*/.*"))  # no checksum and no partial files
    monkeypatch.setattr(landing, "local_path", lambda spark, path: None)
    landing.write_landing(df, str(tmp_path / "spark"))
    assert len(direct) == 4
    assert direct == written(tmp_path / "spark")


def test_series_json_lines_read_back(spark, tmp_path):
    import json

    from loadcurve.sources.stores import write_series_jsonl

    series = spark.createDataFrame(
        [("m1", dt.datetime(2024, 5, 1), [1.0, None, 2.5]), ("m2", dt.datetime(2024, 5, 2), [])],
        "meter_id string, start timestamp_ntz, target array<double>")
    write_series_jsonl(series, str(tmp_path / "series"))
    lines = [json.loads(line) for part in (tmp_path / "series").glob("part-*") for line in part.read_text().splitlines()]
    assert sorted(lines, key=lambda x: x["meter_id"]) == [
        {"meter_id": "m1", "start": "2024-05-01 00:00:00", "target": [1.0, None, 2.5]},
        {"meter_id": "m2", "start": "2024-05-02 00:00:00", "target": []}]
