"""Table registration: make zones, rollups and model stores queryable by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators.anomaly import flag_scored_days
from loadcurve.plans.ingest import build_rollups
from loadcurve.session import new_workspace
from loadcurve.sources.stores import ANOMALY_SCHEMA, FORECAST_SCHEMA, write_anomalies, write_forecast
from loadcurve.sources.tables import read_table
from loadcurve.sources.warehouse import column_ddl
from loadcurve.sources.zones import (
    BUSINESS_SCHEMA,
    ROLLUP_KEYS,
    ROLLUP_SCHEMAS,
    path_exists,
    read_business,
    write_readings,
)


def register_path(spark: SparkSession, name: str, path: str, partitioned_by: list[str] | None = None,
                  schema=None) -> None:
    """Register one Parquet location under ``name``.

    A partitioned folder becomes an external catalog table and its partition
    list is refreshed (``RECOVER PARTITIONS``), so partitions written since
    the last run become visible; dropping such a table never deletes data.  A
    single file becomes a temporary view.
    """
    if partitioned_by:
        database = name.split(".")[0] if "." in name else None
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        existing = spark.catalog.tableExists(name)
        if existing:
            location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
                F.col("col_name") == "Location"
            ).first()
            if location is None or location["data_type"].rstrip("/") != path.rstrip("/"):
                spark.sql(f"DROP TABLE {name}")
                existing = False
        if not existing:
            spark.sql(
                f"CREATE TABLE {name} ({column_ddl(schema)}) USING parquet "
                f"PARTITIONED BY ({', '.join(partitioned_by)}) LOCATION '{path}'"
            )
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    else:
        spark.read.parquet(path).createOrReplaceTempView(name.replace(".", "_"))


ROLLUP_NAMES = {f"aggregated_{grain}": grain for grain in ROLLUP_KEYS}


def load_zone(spark: SparkSession, root: str, zone: str) -> None:
    """Lay out existing tables as a zone: readings, the three rollups and both model stores."""
    write_readings(read_table(spark, root, "readings"), zone, "initial")
    build_rollups(spark, read_business(spark, zone), f"{zone}/rollups")
    write_anomalies(flag_scored_days(read_table(spark, root, "score_history")), f"{zone}/anomaly")
    write_forecast(read_table(spark, root, "forecast_history"), f"{zone}/forecast")


def register_zone(spark: SparkSession, zone: str, database: str = "loadcurve") -> dict[str, list[str]]:
    """Make everything in a zone queryable by name; returns the names with their partition columns.

    Nothing stored is changed.  Partitions written since the last registration become visible.
    """
    tables = {"daily": ("readings", ["reading_type", "date_str"], BUSINESS_SCHEMA)}
    tables |= {name: (f"rollups/{g}", ROLLUP_KEYS[g], ROLLUP_SCHEMAS[g]) for name, g in ROLLUP_NAMES.items()}
    tables |= {"anomaly": ("anomaly", ["data_end"], ANOMALY_SCHEMA),
               "forecast": ("forecast", ["forecast_start"], FORECAST_SCHEMA)}
    found = {}
    for name, (folder, keys, schema) in tables.items():
        if path_exists(spark, f"{zone}/{folder}"):
            # Readings lie in one folder per ingest batch, above the partitions that queries use.
            folders = ["ingest_batch", *keys] if name == "daily" else keys
            register_path(spark, f"{database}.{name}", f"{zone}/{folder}", folders, schema)
            found[name] = keys
    return found


def partition_counts(spark: SparkSession, names: dict[str, list[str]], database: str = "loadcurve") -> DataFrame:
    """``table_name``, ``partition`` and ``row_count`` of every partition that holds rows."""
    out = None
    for name, keys in names.items():
        label = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit(""))) for k in keys])
        counts = spark.table(f"{database}.{name}").groupBy(*keys).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), label.alias("partition"), "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def catalog_partition_inventory(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Register a zone's tables by name, then list every partition with its number of rows.

    Without a ``zone`` the tables of ``root`` are laid out as one first.
    """
    if zone is None:
        zone = new_workspace(spark, "catalog")
        load_zone(spark, root, zone)
    return partition_counts(spark, register_zone(spark, zone))


CATALOG_PARTITION_INVENTORY_SQL = """
WITH t AS (
  SELECT DISTINCT meter_id, strftime(reading_date_time, '%Y%m%d') AS d, year(reading_date_time) AS y,
         weekofyear(reading_date_time) AS w, month(reading_date_time) AS m
  FROM readings WHERE reading_date_time IS NOT NULL
)
SELECT 'daily' AS table_name, 'reading_type=' || reading_type || '/date_str=' || date_str AS partition, count(*) AS row_count
FROM readings GROUP BY 1, 2
UNION ALL SELECT 'aggregated_daily', 'date_str=' || d, count(*) FROM t GROUP BY 1, 2
UNION ALL SELECT 'aggregated_weekly', 'year=' || y || '/week_of_year=' || w, count(DISTINCT (meter_id, m)) FROM t GROUP BY 1, 2
UNION ALL SELECT 'aggregated_monthly', 'year=' || y || '/month=' || m, count(DISTINCT meter_id) FROM t GROUP BY 1, 2
UNION ALL SELECT 'anomaly', 'data_end=' || data_end, count(*) FROM score_history GROUP BY 1, 2
UNION ALL SELECT 'forecast', 'forecast_start=' || forecast_start, count(*) FROM forecast_history GROUP BY 1, 2
"""


def register_tables(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Make a zone's readings, rollups and model stores queryable by name; returns their row counts."""
    counts = catalog_partition_inventory(spark, root, zone)
    return counts.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))


REGISTER_TABLES_SQL = f"""
SELECT table_name, CAST(sum(row_count) AS BIGINT) AS row_count FROM ({CATALOG_PARTITION_INVENTORY_SQL}) GROUP BY 1
"""
