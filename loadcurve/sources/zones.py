"""Zones on shared storage: clean, business readings and rollups.

Layouts:
    clean/                           unpartitioned Parquet of normalized rows
    readings/ingest_batch=<id>/reading_type=<t>/date_str=<d>/
                                     the business zone; one folder per ingest
                                     batch so that a replayed batch overwrites
                                     its own folder instead of appending twice
    rollups/daily/date_str=<d>/
    rollups/weekly/year=<y>/week_of_year=<w>/
    rollups/monthly/year=<y>/month=<m>/

Readers always pass an explicit schema, so partition values such as
``date_str`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.operators.joins import bounded_broadcast
from loadcurve.sources.tables import READING_COLUMNS, READINGS

ROLLUP_KEYS = {
    "daily": ["date_str"],
    "weekly": ["year", "week_of_year"],
    "monthly": ["year", "month"],
}
ROLLUP_SCHEMAS = {
    "daily": T.StructType(
        [
            T.StructField("meter_id", T.StringType()),
            T.StructField("aggregated_consumption", T.DoubleType()),
            T.StructField("date_str", T.StringType()),
        ]
    ),
    "weekly": T.StructType(
        [
            T.StructField("meter_id", T.StringType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("aggregated_consumption", T.DoubleType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("week_of_year", T.IntegerType()),
        ]
    ),
    "monthly": T.StructType(
        [
            T.StructField("meter_id", T.StringType()),
            T.StructField("aggregated_consumption", T.DoubleType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
        ]
    ),
}
BUSINESS_SCHEMA = T.StructType(
    READINGS.fields[:-2]
    + [
        T.StructField("ingest_batch", T.StringType()),
        T.StructField("reading_type", T.StringType()),
        T.StructField("date_str", T.StringType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def local_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a local or mounted disk, or None on any other file system."""
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(fs_path).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a staging area), on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def write_clean(df: DataFrame, path: str) -> None:
    """Append normalized rows to the clean zone, unpartitioned."""
    df.write.mode("append").parquet(path)


def write_parallelism(df: DataFrame) -> int:
    """Number of write tasks for outputs with one small file per partition value.

    At least one per core, and as many as the session's shuffles have, which is the
    setting that is sized to the data.
    """
    session = df.sparkSession
    return max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))


ROWS_PER_FILE = 4_000_000


def sized_buckets(df: DataFrame, keys: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Add a ``bucket`` column so that each output partition is split into files of bounded size.

    Rows are counted per partition value first; a value with ``n`` rows gets
    ``ceil(n / rows_per_file)`` buckets, chosen by hashing the row.  A day of
    every meter's readings is spread over many tasks and files, while the few
    rows of an old late date stay one file.  The count table has one row per
    partition value, bounded by the calendar, so it is broadcast after a
    size check.  ``df`` should be materialized (it is scanned twice).
    """
    sentinel = "\u0000"  # stands for NULL keys (unparsable times) in the count join
    keyed = df.withColumns({f"_k_{k}": F.coalesce(F.col(k).cast("string"), F.lit(sentinel)) for k in keys})
    kcols = [f"_k_{k}" for k in keys]
    counts = keyed.groupBy(*kcols).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).alias("_buckets")
    )
    joined = keyed.join(bounded_broadcast(counts), kcols, "inner")
    bucket = F.pmod(F.xxhash64(*df.columns), F.col("_buckets")).cast("int")
    return joined.withColumn("bucket", bucket).drop(*kcols, "_buckets")


def write_readings(df: DataFrame, zone: str, batch_id: str) -> None:
    """Write one ingest batch to the business zone by reading type and date.

    The batch gets its own ``ingest_batch=<id>`` folder written in overwrite
    mode, so writing the same batch again (a retried job or a replayed
    micro-batch) replaces it rather than adding rows twice.  Files are sized
    by ``sized_buckets`` and the (type, date, bucket) groups are hashed over
    an explicit number of tasks, so neither a large current day nor hundreds
    of small late dates end up in a single task.  Rows are sorted by meter so
    Parquet min/max statistics skip files on meter lookups.
    """
    keys = ["reading_type", "date_str"]
    out = sized_buckets(df.select(*READING_COLUMNS), keys)
    (
        out.repartition(write_parallelism(out), *keys, "bucket")
        .sortWithinPartitions(*keys, "bucket", "meter_id")
        .drop("bucket")
        .write.mode("overwrite")
        .partitionBy(*keys)
        .parquet(f"{zone}/readings/ingest_batch={batch_id}")
    )


def read_business(spark: SparkSession, zone: str, base: DataFrame | None = None) -> DataFrame:
    """The business zone as readings rows, optionally on top of an existing readings table."""
    path = f"{zone}/readings"
    parts = []
    if base is not None:
        parts.append(base.select(*READING_COLUMNS))
    if path_exists(spark, path):
        parts.append(
            spark.read.schema(BUSINESS_SCHEMA)
            .option("basePath", path)
            .parquet(path)
            .select(*READING_COLUMNS)
        )
    if not parts:
        return spark.createDataFrame([], READINGS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_rollup(df: DataFrame, path: str, grain: str, *, only_touched: bool = False) -> None:
    """Write a rollup as Snappy Parquet partitioned by its period keys.

    A full rebuild replaces the whole rollup.  With ``only_touched`` the write
    uses dynamic partition overwrite: only the partitions present in ``df``
    are replaced and every other partition stays as it was.  A rollup holds
    one row per meter and period, so each period is written by one task as
    one file, and the periods are hashed over an explicit task count so
    adaptive coalescing cannot funnel every file through a single task.
    """
    keys = ROLLUP_KEYS[grain]
    cols = [f.name for f in ROLLUP_SCHEMAS[grain].fields]
    writer = (
        df.select(*cols)
        .repartition(write_parallelism(df), *keys)
        .sortWithinPartitions(*keys, "meter_id")
        .write.mode("overwrite")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic" if only_touched else "static")
        .partitionBy(*keys)
    )
    writer.parquet(path)


def read_rollup(spark: SparkSession, path: str, grain: str) -> DataFrame:
    return spark.read.schema(ROLLUP_SCHEMAS[grain]).parquet(path)
