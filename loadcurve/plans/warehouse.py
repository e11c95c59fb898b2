"""Warehouse loads: dimension import and the readings export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadcurve.session import new_workspace
from loadcurve.sources.tables import CIS_ACCOUNTS, METER_GEO, READINGS, read_table
from loadcurve.sources.warehouse import append_rows, create_table, read_table_rows
from loadcurve.streaming import jobs


def import_dimensions_warehouse(spark: SparkSession, root: str,
                                database: str | None = None) -> DataFrame:
    """Load customers and meter coordinates into warehouse tables; returns the customer rows.

    Both tables are created with declared types when missing and every input
    row is appended unchanged (ZIP codes stay text, absent coordinates NULL).
    """
    ws = new_workspace(spark, "dimensions")
    database = database or f"warehouse_{uuid.uuid4().hex[:8]}"
    customers, geo = f"{database}.cis_data", f"{database}.geo_data"
    create_table(spark, customers, CIS_ACCOUNTS, f"{ws}/cis_data")
    create_table(spark, geo, METER_GEO, f"{ws}/geo_data")
    append_rows(read_table(spark, root, "cis_accounts"), customers, CIS_ACCOUNTS)
    append_rows(read_table(spark, root, "meter_geo"), geo, METER_GEO)
    return read_table_rows(spark, customers, CIS_ACCOUNTS)


def export_readings_warehouse(spark: SparkSession, root: str, table: str | None = None,
                              location: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Copy business-zone readings files not yet exported into the warehouse table.

    Progress is the checkpoint of a file stream run to completion, so each
    file is sent once, also across failed runs; each batch lands in its own
    replaceable partition.  Returns the warehouse rows.
    """
    ws = new_workspace(spark, "export")
    table = table or f"warehouse_{uuid.uuid4().hex[:8]}.daily"
    location = location or f"{ws}/warehouse/daily"
    checkpoint = checkpoint or f"{ws}/checkpoint"
    stream = jobs.file_stream(spark, root, READINGS, "readings", 1000)
    jobs.export_stream(spark, stream, table, location, READINGS, checkpoint)
    return read_table_rows(spark, table, READINGS)


IMPORT_DIMENSIONS_WAREHOUSE_SQL = """
SELECT customer_id, name, zip, city, state, street, phone, meter_id, lat, long FROM cis_accounts
"""

EXPORT_READINGS_WAREHOUSE_SQL = """
SELECT * FROM readings
"""
