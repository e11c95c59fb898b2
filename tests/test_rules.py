"""Small hand-built cases for the parsing, flagging and rollup rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from loadcurve.functions.flags import anomaly_flag, anomaly_importance
from loadcurve.functions.values import compact_timestamp, finite_double, flow_timestamp, london_timestamp
from loadcurve.operators import flows, ingest, outages, rollups, series


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()["x"]


def test_compact_time_cut_by_position(spark):
    assert _one(spark, compact_timestamp, "2020040616240440") == dt.datetime(2020, 4, 6, 16, 4, 40)
    assert _one(spark, compact_timestamp, "2020040616242424") == dt.datetime(2020, 4, 6, 16, 24, 24)
    for bad in ["2024-12-30 00:00:00", "20241230002400", "2024123000250000", "2024133000240000",
                "2024123024240000", "2024123000246000", "", None]:
        assert _one(spark, compact_timestamp, bad) is None


def test_london_time_with_optional_fraction(spark):
    assert _one(spark, london_timestamp, "2012-10-12 00:30:00.0000000") == dt.datetime(2012, 10, 12, 0, 30)
    assert _one(spark, london_timestamp, " 2012-10-12 00:30:05") == dt.datetime(2012, 10, 12, 0, 30, 5)
    assert _one(spark, london_timestamp, "2012-10-12 00:30:05.1234567") == dt.datetime(
        2012, 10, 12, 0, 30, 5, 123456
    )
    for bad in ["2012-10-12T00:30:00", "2012-13-12 00:30:00", "2012-10-12 00:30", "Null"]:
        assert _one(spark, london_timestamp, bad) is None


def test_flow_time_and_finite_numbers(spark):
    assert _one(spark, flow_timestamp, "20200406101500") == dt.datetime(2020, 4, 6, 10, 15)
    assert _one(spark, flow_timestamp, "202004061015") is None
    assert _one(spark, finite_double, " 0.263") == 0.263
    for bad in ["NaN", "Infinity", "-Infinity", "Null", "", "ERR03", None]:
        assert _one(spark, finite_double, bad) is None


def test_flags_and_importance_golden_values(spark):
    rows = [(11.436, 3.5661772085, 8.9443160402), (5.7, 3.3661955822, 9.1361769262),
            (2.0, 3.0, 9.0), (0.0, 3.0, 9.0), (3.0, 3.0, 9.0), (None, 3.0, 9.0), (5.0, None, None)]
    df = spark.createDataFrame(rows, "consumption double, yhat_lower double, yhat_upper double")
    out = df.withColumn("anomaly", anomaly_flag()).withColumn(
        "importance", anomaly_importance(F.col("anomaly"))
    ).collect()
    assert out[0]["anomaly"] == 1 and abs(out[0]["importance"] - 0.217880724) < 1e-9
    assert (out[1]["anomaly"], out[1]["importance"]) == (0, 0.0)
    assert (out[2]["anomaly"], out[2]["importance"]) == (-1, 0.5)
    assert out[3]["anomaly"] == -1 and out[3]["importance"] is None
    assert (out[4]["anomaly"], out[5]["anomaly"], out[6]["anomaly"]) == (0, 0, 0)


def test_week_and_month_expansion(spark):
    dates = spark.createDataFrame([("20200827",), ("20201215",)], "date_str string")
    got = {(r.grain, r.date_str) for r in ingest.affected_dates(dates).collect()}
    weeks = sorted(d for g, d in got if g == "week")
    assert weeks[:7] == [f"202008{d}" for d in range(24, 31)]
    months = sorted(d for g, d in got if g == "month")
    assert len(months) == 31 + 31 and months[0] == "20200801" and months[-1] == "20201231"


def _readings(spark, rows):
    df = spark.createDataFrame(rows, "meter_id string, reading_date_time timestamp_ntz, reading_value double")
    return df.withColumns({"reading_type": F.lit("INT"), "date_str": F.date_format("reading_date_time", "yyyyMMdd")})


def test_year_boundary_weeks(spark):
    r = _readings(spark, [("m", dt.datetime(2013, 1, 2), 1.0), ("m", dt.datetime(2013, 12, 30), 2.0)])
    weekly = {(x.year, x.week_of_year, x.month): x.aggregated_consumption
              for x in rollups.rollup_weekly(r).collect()}
    assert weekly == {(2013, 1, 1): 1.0, (2013, 1, 12): 2.0}
    api = rollups.consumption_weekly(r, 2013).collect()
    assert [(x.week_of_year, x.consumption) for x in api] == [(1, 3.0)]


def test_gap_fill_example(spark):
    r = _readings(spark, [("m", dt.datetime(2024, 7, 1, 0, 10), 1.0), ("m", dt.datetime(2024, 7, 1, 0, 40), 2.0),
                          ("m", dt.datetime(2024, 7, 1, 2, 0), 4.0), ("m", dt.datetime(2024, 7, 1, 2, 30), None)])
    got = series.hourly_series(r, "2024-06-01 00:00:00", "2025-01-01 00:00:00").orderBy("datetime").collect()
    assert [x.consumption for x in got] == [3.0, 0.0, 4.0]


def test_landing_layouts(spark):
    bom = "\ufeff"
    # Made-up landing files in the four layouts, with a byte-order mark, carriage
    # returns, an empty last line, an error code and an unparsable time.
    lines = [
        ("a.txt", 1, "7|1.8.0|2019010309240000|12.5|INT|x|x|x|x|x|x|x\r"),
        ("a.txt", 2, "7|1.8.0|2019010309241500|ERR03|ERR|x|x|x|x|x|x|x\r"),
        ("a.txt", 3, "7|1.8.0|2019-01-03 09:30:00|NaN|int|x|x|x|x|x|x|x"),
        ("a.txt", 4, ""),
        ("b.csv", 1, bom + "meter_id;obis_code;reading_time;reading_value;error_code;reading_type"),
        ("b.csv", 2, "12;1.8.0;2020040600243000;0.7;;INT"),
        ("c.csv", 1, "LCLid,StdOrTou,DateTime,KWH,Acorn,grp"),
        ("c.csv", 2, "MAC000002,Std,2012-10-12 00:30:00.0000000, 0.263,A,B"),
        ("c.csv", 3, "MAC000002,Std,2012-10-12 01:00:00.0000000,Null,A,B"),
        ("d.csv", 1, "id,time,energy"),
        ("d.csv", 2, "MAC000003,2012-10-12 00:30:00.0000000,0.5"),
        ("e.txt", 1, "something else"),
        ("e.txt", 2, "1;2;3"),
    ]
    df = spark.createDataFrame(
        [(f, n, t, dt.datetime(2025, 1, 1)) for f, n, t in lines],
        "file_name string, line_no int, line string, landed_at timestamp_ntz",
    )
    got = {(r.file_name, r.line_no): r for r in ingest.normalize(df).collect()}
    assert set(got) == {("a.txt", 1), ("a.txt", 2), ("a.txt", 3), ("b.csv", 2), ("c.csv", 2),
                        ("c.csv", 3), ("d.csv", 2)}
    a1, a2, a3 = got[("a.txt", 1)], got[("a.txt", 2)], got[("a.txt", 3)]
    assert (a1.reading_value, a1.error_value, a1.reading_date_time) == (12.5, None, dt.datetime(2019, 1, 3, 9, 0))
    assert (a2.reading_value, a2.error_value, a2.reading_type) == (None, "ERR03", "ERR")
    assert (a3.reading_date_time, a3.date_str, a3.reading_type, a3.error_value) == (None, None, "int", "NaN")
    assert got[("b.csv", 2)].reading_date_time == dt.datetime(2020, 4, 6, 0, 30)
    c2 = got[("c.csv", 2)]
    assert (c2.meter_id, c2.obis_code, c2.reading_value, c2.reading_type) == ("MAC000002", "", 0.263, "INT")
    assert got[("c.csv", 3)].reading_value is None
    assert got[("d.csv", 2)].reading_value == 0.5


def test_flow_files(spark):
    # Made-up flow files: a half-hourly one with CRLF and a final newline, a
    # register one, and one of an unknown flow.
    half_hourly = "ZHV|0001|D0275001|\r\n25B|1200000000001|AI|\r\n26B|20200406|\r\n27B|A|0.5|\r\n" \
                  "27B|A|0.7|\r\n26B|20200407|\r\n27B|A|0.9|\r\n25B|1200000000002|RI|\r\n26B|20200406|\r\n" \
                  "27B|A|0.1|\r\nXYZ|1|\r\nZPT|0001|\r\n"
    register = "ZHV|d0010002|0002|\n026|1200000000003|V|\n028|SN77|\n029|01|20200406101500|15436.0|\n" \
               "029|02|20200406101500|220.0|\nZPT|0002|"
    unknown = "ZHV|0003|D0150001|\n026|x|\nZPT|0003|"
    files = spark.createDataFrame(
        [("h.txt", dt.datetime(2025, 1, 1), half_hourly), ("r.txt", dt.datetime(2025, 1, 1), register),
         ("u.txt", dt.datetime(2025, 1, 1), unknown)],
        "file_name string, received_at timestamp_ntz, body string",
    )
    got = sorted(
        (r.meter_id, r.obis_code, r.reading_date_time, r.reading_value, r.reading_type)
        for r in flows.flatten_flows(files).collect()
    )
    assert got == sorted([
        ("1200000000001", "1.8.0", dt.datetime(2020, 4, 6, 0, 0), 0.5, "INT"),
        ("1200000000001", "1.8.0", dt.datetime(2020, 4, 6, 0, 30), 0.7, "INT"),
        ("1200000000001", "1.8.0", dt.datetime(2020, 4, 7, 0, 0), 0.9, "INT"),
        ("1200000000002", "3.8.0", dt.datetime(2020, 4, 6, 0, 0), 0.1, "INT"),
        ("SN7701", "", dt.datetime(2020, 4, 6, 10, 15), 15436.0, "AGG"),
        ("SN7702", "", dt.datetime(2020, 4, 6, 10, 15), 220.0, "AGG"),
    ])


def test_split_value_and_defaults(spark):
    df = spark.createDataFrame([("12.5",), ("ERR03",), ("",), ("NaN",)], "raw string")
    got = [(r.reading_value, r.error_value) for r in ingest.split_value(df, "raw").collect()]
    assert got == [(12.5, None), (None, "ERR03"), (None, None), (None, "NaN")]
    filled = ingest.with_defaults(spark.createDataFrame([("m",)], "meter_id string")).first()
    assert (filled.obis_code, filled.reading_type, filled.error_value) == ("", "INT", None)


def test_meter_ranks_are_half_open_and_clamped(spark):
    from loadcurve.operators import selection

    # Made-up ids, including a lower-case one that sorts after the digits.
    ids = [("1100000000003",), ("1100000000001",), ("MAC000001",), ("1100000000002",), ("mac000009",)]
    readings = spark.createDataFrame(ids, "meter_id string")
    every = [(r.rank, r.meter_id) for r in selection.meters_by_rank(readings, 1, 100).collect()]
    assert every == [(1, "1100000000001"), (2, "1100000000002"), (3, "1100000000003"),
                     (4, "MAC000001"), (5, "mac000009")]
    middle = [r.rank for r in selection.meters_by_rank(readings, 2, 4).collect()]
    assert middle == [2, 3]
    assert selection.meters_by_rank(readings, 3, 3).count() == 0


def test_outages_go_on_over_days(spark):
    rng = random.Random(1)
    rows = []
    for meter in ("m1", "m2", None):  # long outages, days without any good time
        at, bad = dt.datetime(1969, 12, 28), False
        for _ in range(300):
            at += dt.timedelta(hours=rng.choice([1, 5, 30]))
            bad = bad if rng.random() < 0.8 else not bad
            rows.append((meter, at, "ERR" if bad else "INT", rng.choice("ab") if bad else None))
    df = spark.createDataFrame(rows, "meter_id string, reading_date_time timestamp, reading_type string, error_value string")
    want, run = [], []
    for row, after in zip(rows, [*rows[1:], (0, None, "INT", None)]):
        run += [row] if row[2] == "ERR" else []
        if run and (after[2] == "INT" or after[0] != row[0]):
            back = after[1] if after[0] == row[0] else None
            want.append((row[0], run[0][1], run[-1][1], back, len(run), sorted({r[3] for r in run})))
            run = []
    got = [tuple(r) for r in outages.outage_episodes(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
