"""Readers for raw exports: landing files, dimension CSVs, the weather CSV and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.sources.tables import CIS_ACCOUNTS, METER_GEO, METER_SITES
from loadcurve.sources.weather import load_weather


def read_landing(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Raw landing files as ``(file_name, line_no, line, landed_at)`` rows.

    Large files are read in splits, by several tasks.  The lines of each split are counted
    first, and the running sum over a file's splits gives the number at which each begins.
    ``line_no`` starts at 1 and ``landed_at`` is the file's modification time.  A final
    newline gives a last empty line and a byte order mark stays, as in the files themselves
    (not in compressed files).  An empty file has no lines.  Layout detection happens
    later, per file, in ``operators.ingest.normalize``.
    """
    meta = {"file_name": "file_path", "split": "file_block_start", "size": "file_size",
            "landed_at": "file_modification_time"}
    # A split is read by one task from start to end, so its row ids are consecutive.  Both uses
    # of this table have the same file listing and therefore the same splits and ids.
    lines = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path, lineSep="\n").select(
        *[F.col(f"_metadata.{field}").alias(name) for name, field in meta.items()],
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    splits = lines.groupBy("file_name", "split").agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    whole = Window.partitionBy("file_name")
    splits = splits.select(
        "file_name", "split", "first", (F.sum("n").over(whole.orderBy("split")) - F.col("n")).alias("before"),
        F.sum("n").over(whole).alias("lines"), F.sum("bytes").over(whole).alias("bytes"))
    placed = lines.join(splits, ["file_name", "split"]).withColumn(
        "line_no", (F.col("id") - F.col("first") + F.col("before") + 1).cast("int"))

    # Bytes that are in the file but not in its lines: three for a mark, one less without a final newline.
    beyond = F.col("size") - F.col("bytes")
    line = F.when((F.col("line_no") == 1) & beyond.isin(2, 3), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    ends = (F.col("line_no") == F.col("lines")) & beyond.isin(0, 3)
    pieces = F.when(ends, F.array(line, F.lit(""))).otherwise(F.array(line))
    return placed.select("file_name", "line_no", "landed_at", F.posexplode(pieces).alias("extra", "line")).select(
        "file_name", (F.col("line_no") + F.col("extra")).alias("line_no"), "line",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``;`` customer export with eight or ten columns.

    Columns are taken by position; records without coordinates get NULL
    ``lat`` and ``long``, and ZIP codes stay text with their leading zeros.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in CIS_ACCOUNTS.fields])
    raw = (
        spark.read.schema(text)
        .option("sep", ";")
        .option("header", "false")
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(
        *[
            F.col(f.name).try_cast(f.dataType).alias(f.name)
            if not isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in CIS_ACCOUNTS.fields
        ]
    )


def read_geo(spark: SparkSession, path: str) -> DataFrame:
    """Headerless meter-coordinate export: meter id, latitude, longitude."""
    return spark.read.schema(METER_GEO).option("header", "false").csv(path)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hourly weather CSV with a header, typed by column name (see ``load_weather``)."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return load_weather(raw)


def read_full_geo(spark: SparkSession, path: str) -> DataFrame:
    """Site addresses and outage counts, read from files that each repeat a header.

    The first header is consumed by the reader; headers repeated inside the
    data come through as rows with ``id`` = ``ID`` and are dropped.
    """
    raw = spark.read.schema(METER_SITES).option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return raw.where(F.col("id") != F.lit("ID"))


def read_zone(spark: SparkSession, path: str, schema: T.StructType, where=None) -> DataFrame:
    """A partitioned Parquet zone read with its declared schema, optionally filtered.

    Predicates on partition columns prune whole folders; others reach the
    Parquet reader as pushed filters.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.where(where) if where is not None else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              predicate: str | None = None) -> DataFrame:
    """A warehouse table over JDBC; an optional predicate is pushed to the database."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.where(predicate) if predicate else df
