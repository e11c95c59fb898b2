"""Incremental jobs on Structured Streaming file sources.

Each job reads a folder of files as a stream (``maxFilesPerTrigger`` files
per micro-batch, oldest first), processes each micro-batch in
``foreachBatch`` and keeps its progress in a checkpoint, so a restarted job
resumes where it stopped: no file is processed twice and none is skipped.
Every micro-batch writes its output under a folder named after the batch id
in overwrite mode, so a micro-batch replayed after a failure replaces its own
output instead of adding rows twice.  No watermark is set anywhere: readings
of any age are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.operators import flows, ingest
from loadcurve.operators.joins import restrict_to_values
from loadcurve.operators.rollups import rollup_daily
from loadcurve.sources.landing import write_landing
from loadcurve.sources.warehouse import create_table, export_jdbc, write_batch
from loadcurve.sources.zones import path_exists, read_business, write_readings, write_rollup

BatchFn = Callable[[DataFrame, int], None]


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``table`` in ``folder``.

    Everything named ``<table>*.parquet`` belongs to it, single files as well as
    folders of part files, whatever the parts are called.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def landing_text_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw landing files arriving in ``folder`` as a stream of numbered lines.

    Each file is read whole, so its lines keep their order and every
    micro-batch holds whole files; ``landed_at`` is the file's modification
    time.  The columns match the landing-lines table, so the same ingest
    micro-batch handler applies.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.split(F.col("value"), "\n", -1).alias("lines"),
    )
    return raw.select("file_name", "landed_at", F.posexplode("lines").alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at"
    )


def run_available(stream: DataFrame, fn: BatchFn, checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


_LAYOUTS = "file_name string, layout string, wide boolean, ingest_batch string"


def _before(spark: SparkSession, path: str, schema: T.StructType | str, tag: str) -> DataFrame | None:
    """What earlier micro-batches stored under ``path``."""
    if not path_exists(spark, path):
        return None
    stored = spark.read.schema(schema).option("basePath", path).parquet(path)
    return stored.where(F.col("ingest_batch") < tag)


def normalize_batch(spark: SparkSession, batch: DataFrame, zone: str, tag: str) -> DataFrame:
    """Normalize one micro-batch of landing lines into the clean zone.

    A file's layout shows in its first line, but its lines may arrive in several
    micro-batches.  So layouts are kept in the zone, and lines whose first line has not
    come yet wait there until it does.
    """
    layouts = f"{zone}/layouts"
    ingest.file_layouts(ingest.clean_lines(batch)).write.mode("overwrite").parquet(
        f"{layouts}/ingest_batch={tag}")
    arrived = spark.read.schema(_LAYOUTS).parquet(f"{layouts}/ingest_batch={tag}").drop("ingest_batch")
    known = arrived
    earlier = _before(spark, layouts, _LAYOUTS, tag)
    if earlier is not None:
        mine = batch.select("file_name").distinct()
        known = arrived.unionByName(
            earlier.drop("ingest_batch").join(mine, "file_name", "left_semi")).dropDuplicates(["file_name"])

    waiting = f"{zone}/waiting"
    lines = batch.select("file_name", "line_no", "line", "landed_at")
    lines.join(known, "file_name", "left_anti").write.mode("overwrite").parquet(f"{waiting}/ingest_batch={tag}")
    held = _before(spark, waiting, T.StructType([*lines.schema.fields, T.StructField("ingest_batch", T.StringType())]), tag)
    if held is not None:
        lines = lines.unionByName(held.drop("ingest_batch").join(arrived, "file_name", "left_semi"))

    clean = f"{zone}/clean/ingest_batch={tag}"
    ingest.normalize(lines, kinds=known).write.mode("overwrite").parquet(clean)
    return spark.read.parquet(clean)


def ingest_landing_stream(spark: SparkSession, stream: DataFrame, zone: str, checkpoint: str) -> None:
    """Normalize each micro-batch of landing lines once and append it to the business zone.

    Each micro-batch's clean rows, business partitions and touched dates go to
    ``stream-<batch id>`` folders.  A file's lines may be spread over micro-batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id:08d}"
        rows = normalize_batch(spark, batch, zone, tag)
        write_readings(rows, zone, tag)
        ingest.touched_dates(rows).write.mode("overwrite").parquet(f"{zone}/touched/ingest_batch={tag}")

    run_available(stream, handle, checkpoint)


def convert_flow_stream(spark: SparkSession, stream: DataFrame, landing: str, checkpoint: str) -> None:
    """Convert each micro-batch of flow files into six-column landing files."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id:08d}"
        staged = f"{landing}/converted/batch={tag}"
        flows.flatten_flows(batch).write.mode("overwrite").parquet(staged)
        write_landing(spark.read.parquet(staged), f"{landing}/files/batch={tag}")

    run_available(stream, handle, checkpoint)


def export_stream(spark: SparkSession, stream: DataFrame, table: str, location: str,
                  schema: T.StructType, checkpoint: str) -> None:
    """Send each micro-batch of rows to a warehouse table, one replay-safe partition per batch."""
    create_table(spark, table, schema, location, batched=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, f"stream-{batch_id:08d}", schema)

    run_available(stream, handle, checkpoint)


def export_stream_jdbc(spark: SparkSession, stream: DataFrame, url: str, table: str,
                       schema: T.StructType, checkpoint: str,
                       properties: dict[str, str] | None = None) -> None:
    """Send each micro-batch of rows to a JDBC table.

    A marker per batch id is written after the append and checked before
    it, so a batch replayed after a completed append is skipped.  A failure
    between the append and its marker can still resend that one batch: JDBC
    appends are at-least-once.
    """
    markers = f"{checkpoint}/exported"

    def handle(batch: DataFrame, batch_id: int) -> None:
        marker = f"{markers}/batch={batch_id:08d}"
        if path_exists(spark, marker):
            return
        export_jdbc(batch, url, table, schema, properties)
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(marker)

    run_available(stream, handle, checkpoint)


def refresh_daily_stream(spark: SparkSession, stream: DataFrame, zone: str, base: DataFrame,
                         rollup: str, checkpoint: str) -> None:
    """Keep the daily rollup current while landing files stream in.

    Each micro-batch is appended to the business zone, then the daily rollup
    of just the dates it touched is recomputed over the whole zone (base
    readings plus every batch so far) and written with dynamic partition
    overwrite; every other date partition stays as it was.  The dates are recorded in the
    zone, where they stay pending for its weekly and monthly rollups.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id:08d}"
        rows = normalize_batch(spark, batch, zone, tag)
        write_readings(rows, zone, tag)
        ingest.touched_dates(rows).write.mode("overwrite").parquet(f"{zone}/touched/ingest_batch={tag}")
        data = restrict_to_values(read_business(spark, zone, base=base), ingest.touched_dates(rows), "date_str")
        write_rollup(rollup_daily(data), rollup, "daily", only_touched=True)

    run_available(stream, handle, checkpoint)
