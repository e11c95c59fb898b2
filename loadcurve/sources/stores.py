"""Model stores: scored anomaly days, forecast runs and packed series files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.sources.zones import ROWS_PER_FILE, path_exists

ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("anomaly", T.LongType()),
        T.StructField("importance", T.DoubleType()),
        T.StructField("data_end", T.DateType()),
    ]
)
FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("forecast_start", T.DateType()),
    ]
)


def write_anomalies(df: DataFrame, path: str) -> None:
    """Append scored days, partitioned by the run's ``data_end``.

    A run's rows are dealt out by meter; Spark sizes the tasks by the shuffled bytes.
    The store is append-only: each run adds the days after each meter's last
    scored day, so earlier runs are never rewritten.
    """
    cols = [f.name for f in ANOMALY_SCHEMA.fields]
    (
        df.select(*cols)
        .repartition("data_end", "meter_id")
        .sortWithinPartitions("meter_id", "ds")
        .write.mode("append")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("data_end")
        .parquet(path)
    )


def read_anomalies(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], ANOMALY_SCHEMA)
    return spark.read.schema(ANOMALY_SCHEMA).parquet(path)


def write_forecast(df: DataFrame, path: str) -> None:
    """Store one or more forecast runs under ``forecast_start=<date>`` folders.

    Dynamic partition overwrite replaces only the runs present in ``df``;
    every other stored run is left untouched.
    """
    cols = [f.name for f in FORECAST_SCHEMA.fields]
    (
        df.select(*cols)
        .repartition("forecast_start", "meter_id")
        .sortWithinPartitions("meter_id", "datetime")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("forecast_start")
        .parquet(path)
    )


def read_forecast(spark: SparkSession, path: str, start: str | None = None) -> DataFrame:
    """Stored forecast rows, optionally of one run (partition-pruned)."""
    df = spark.read.schema(FORECAST_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("forecast_start") == F.to_date(F.lit(str(start)[:10])))
    return df


def write_series_jsonl(df: DataFrame, path: str) -> None:
    """Write packed series as JSON lines, one series per line, each carrying ``meter_id``.

    ``start`` is written as ``yyyy-MM-dd HH:mm:ss`` text, the form forecasting
    services expect.
    """
    out = df.withColumn("start", F.date_format("start", "yyyy-MM-dd HH:mm:ss"))
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
