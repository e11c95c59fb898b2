"""Warehouse tables: declared-type tables that the consumption API and dashboards query.

Two targets are supported:

* a catalog table (``database.table``) stored as Parquet at a given
  location.  Each export batch is its own ``export_batch`` partition written
  with ``INSERT OVERWRITE ... PARTITION``, so re-sending a batch (a retried
  job or a replayed micro-batch) replaces it instead of adding rows twice;
* a JDBC table (``write.jdbc`` in append mode, created with declared column
  types).  JDBC appends are at-least-once: a micro-batch replayed after a
  failure between the append and the stream checkpoint is sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_ddl(schema: T.StructType) -> str:
    """Column definitions with declared types, as used in ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table(spark: SparkSession, table: str, schema: T.StructType, location: str,
                 batched: bool = False) -> None:
    """Create a Parquet catalog table with declared column types if it does not exist."""
    database = table.split(".")[0] if "." in table else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    cols = column_ddl(schema)
    if batched:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({cols}, `export_batch` STRING) USING parquet "
            f"PARTITIONED BY (export_batch) LOCATION '{location}'"
        )
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet LOCATION '{location}'")


def write_batch(df: DataFrame, table: str, batch_id: str, schema: T.StructType) -> None:
    """Write one export batch into its own partition, replacing that partition only."""
    cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    view = f"export_{abs(hash((table, batch_id)))}"
    df.select(*cols).createOrReplaceTempView(view)
    names = ", ".join(f"`{f.name}`" for f in schema.fields)
    spark = df.sparkSession
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (export_batch = '{batch_id}') "
        f"SELECT {names} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def append_rows(df: DataFrame, table: str, schema: T.StructType) -> None:
    """Append rows to a catalog table by column name."""
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(table)


def read_table_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return spark.table(table).select(*[f.name for f in schema.fields])


def export_jdbc(df: DataFrame, url: str, table: str, schema: T.StructType,
                properties: dict[str, str] | None = None) -> None:
    """Append to a JDBC table, creating it with declared column types if it is missing."""
    types = ", ".join(
        f"{f.name} {_jdbc_type(f.dataType)}" for f in schema.fields
    )
    (
        df.select(*[f.name for f in schema.fields])
        .write.option("createTableColumnTypes", types)
        .jdbc(url, table, mode="append", properties=properties or {})
    )


def _jdbc_type(t: T.DataType) -> str:
    if isinstance(t, T.StringType):
        return "VARCHAR(256)"
    if isinstance(t, T.DoubleType):
        return "DOUBLE PRECISION"
    if isinstance(t, T.IntegerType):
        return "INTEGER"
    if isinstance(t, T.LongType):
        return "BIGINT"
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(t, T.DateType):
        return "DATE"
    return t.simpleString().upper()
