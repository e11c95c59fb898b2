"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema so that no job depends on schema
inference, and readers only name columns so that Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadcurve.session import prepare

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


READINGS = _schema(
    ("meter_id", S), ("obis_code", S), ("reading_date_time", TS), ("reading_value", D),
    ("error_value", S), ("week_of_year", I), ("day_of_month", I), ("month", I), ("year", I),
    ("hour", I), ("minute", I), ("reading_type", S), ("date_str", S),
)
READING_COLUMNS = [f.name for f in READINGS.fields]

LANDING_LINES = _schema(("file_name", S), ("line_no", I), ("line", S), ("landed_at", TS))
FLOW_FILES = _schema(("file_name", S), ("received_at", TS), ("body", S))

WEATHER_REQUIRED = ["time", "temperature", "apparenttemperature", "humidity"]
WEATHER = _schema(
    ("time", TS), ("temperature", D), ("apparenttemperature", D), ("humidity", D),
    ("visibility", D), ("windbearing", L), ("dewpoint", D), ("pressure", D), ("windspeed", D),
    ("preciptype", S), ("icon", S), ("summary", S),
)
HOLIDAYS = _schema(("holiday_date", T.DateType()), ("name", S), ("region", S))
METER_GEO = _schema(("meter_id", S), ("lat", D), ("long", D))
METER_SITES = _schema(
    ("id", S), ("lat", D), ("long", D), ("streetnumber", S), ("streetname", S),
    ("municipalitysubdivision", S), ("municipality", S), ("countrysecondarysubdivision", S),
    ("countrysubdivision", S), ("country", S), ("countrycode", S), ("countrycodeiso3", S),
    ("postalcode", S), ("order", I), ("daily_outages", I), ("weekly_outages", I),
    ("monthly_outages", I),
)
CIS_ACCOUNTS = _schema(
    ("customer_id", S), ("name", S), ("zip", S), ("city", S), ("state", S), ("street", S),
    ("phone", S), ("meter_id", S), ("lat", D), ("long", D),
)
SCORE_HISTORY = _schema(
    ("meter_id", S), ("ds", T.DateType()), ("consumption", D), ("yhat_lower", D),
    ("yhat_upper", D), ("data_end", T.DateType()),
)
FORECAST_HISTORY = _schema(
    ("meter_id", S), ("datetime", TS), ("consumption", D), ("forecast_start", T.DateType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS,
    "landing_lines": LANDING_LINES,
    "flow_files": FLOW_FILES,
    "weather_hourly": WEATHER,
    "holidays": HOLIDAYS,
    "meter_geo": METER_GEO,
    "meter_sites": METER_SITES,
    "cis_accounts": CIS_ACCOUNTS,
    "score_history": SCORE_HISTORY,
    "forecast_history": FORECAST_HISTORY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table ``<root>/<name>.parquet`` with its declared schema.

    The weather export is selected by column name (see ``load_weather``), so it
    is read with the file's own schema and typed afterwards.
    """
    prepare(spark)
    if name == "weather_hourly":
        from loadcurve.sources.weather import load_weather

        return load_weather(spark.read.parquet(table_path(root, name)))
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")
