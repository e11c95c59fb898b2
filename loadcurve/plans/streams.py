"""Streaming jobs over a folder of table files.

Each job streams one table found in ``root``: everything named
``<table>*.parquet``, files or folders of part files, oldest first.  New drops of
the same table in that folder are picked up by the next run and files already processed are
skipped through the checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators.flows import FLOW_COLUMNS, flatten_flows
from loadcurve.operators.ingest import BATCH_COLUMNS, normalize
from loadcurve.operators.rollups import rollup_daily
from loadcurve.plans.ingest import (
    _NORMALIZED_SQL,
    CONVERT_FLOW_FILES_SQL,
    INGEST_LANDING_BATCH_SQL,
)
from loadcurve.session import new_workspace
from loadcurve.sources.tables import FLOW_FILES, LANDING_LINES, READINGS, read_table
from loadcurve.sources.warehouse import read_table_rows
from loadcurve.sources.zones import path_exists, read_rollup, write_rollup
from loadcurve.streaming import jobs


# Files per micro-batch: a backlog is worked off in bounded steps, each one
# checkpointed, instead of one micro-batch holding every waiting file.
FILES_PER_BATCH = 1000


def stream_ingest_landing(spark: SparkSession, root: str, zone: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Continuous raw-to-business ingest of newly landed files; returns every row ingested so far."""
    ws = new_workspace(spark, "stream-ingest")
    zone = zone or f"{ws}/zone"
    checkpoint = checkpoint or f"{ws}/checkpoint"
    stream = jobs.file_stream(spark, root, LANDING_LINES, "landing_lines", FILES_PER_BATCH)
    jobs.ingest_landing_stream(spark, stream, zone, checkpoint)
    clean = f"{zone}/clean"
    if not path_exists(spark, clean):
        return normalize(spark.createDataFrame([], LANDING_LINES)).select(*BATCH_COLUMNS)
    return spark.read.parquet(clean).select(*BATCH_COLUMNS)


def stream_convert_flows(spark: SparkSession, root: str, landing: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Convert each arriving flow file into a six-column landing file; returns all converted rows."""
    ws = new_workspace(spark, "stream-flows")
    landing = landing or f"{ws}/landing"
    checkpoint = checkpoint or f"{ws}/checkpoint"
    stream = jobs.file_stream(spark, root, FLOW_FILES, "flow_files", FILES_PER_BATCH)
    jobs.convert_flow_stream(spark, stream, landing, checkpoint)
    converted = f"{landing}/converted"
    if not path_exists(spark, converted):
        return flatten_flows(spark.createDataFrame([], FLOW_FILES)).select(*FLOW_COLUMNS)
    return spark.read.parquet(converted).select(*FLOW_COLUMNS)


def stream_export_warehouse(spark: SparkSession, root: str, table: str | None = None,
                            location: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Send new readings files to the warehouse table; returns the warehouse rows."""
    ws = new_workspace(spark, "stream-export")
    table = table or f"warehouse_{uuid.uuid4().hex[:8]}.daily"
    location = location or f"{ws}/warehouse/daily"
    checkpoint = checkpoint or f"{ws}/checkpoint"
    stream = jobs.file_stream(spark, root, READINGS, "readings", FILES_PER_BATCH)
    jobs.export_stream(spark, stream, table, location, READINGS, checkpoint)
    return read_table_rows(spark, table, READINGS)


def stream_refresh_rollups(spark: SparkSession, root: str, zone: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Keep the daily rollup current while landing files stream in, late readings included."""
    ws = new_workspace(spark, "stream-rollups")
    zone = zone or f"{ws}/zone"
    checkpoint = checkpoint or f"{ws}/checkpoint"
    rollup = f"{zone}/rollups/daily"
    base = read_table(spark, root, "readings")
    if not path_exists(spark, f"{rollup}/_SUCCESS"):  # an interrupted build leaves the folder only
        write_rollup(rollup_daily(base), rollup, "daily")
    stream = jobs.file_stream(spark, root, LANDING_LINES, "landing_lines", FILES_PER_BATCH)
    jobs.refresh_daily_stream(spark, stream, zone, base, rollup, checkpoint)
    return read_rollup(spark, rollup, "daily").select("meter_id", "date_str", "aggregated_consumption")


# Equivalent SQL: once every file has streamed through, each job's result equals its batch form.
STREAM_INGEST_LANDING_SQL = INGEST_LANDING_BATCH_SQL
STREAM_CONVERT_FLOWS_SQL = CONVERT_FLOW_FILES_SQL
STREAM_EXPORT_WAREHOUSE_SQL = "SELECT * FROM readings"
STREAM_REFRESH_ROLLUPS_SQL = f"""
WITH {_NORMALIZED_SQL},
merged AS (
  SELECT meter_id, reading_date_time, reading_value FROM readings
  UNION ALL SELECT meter_id, reading_date_time, reading_value FROM batch
)
SELECT meter_id, strftime(reading_date_time, '%Y%m%d') AS date_str,
       sum(reading_value) AS aggregated_consumption
FROM merged WHERE reading_date_time IS NOT NULL GROUP BY 1, 2
"""
