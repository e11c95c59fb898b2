"""Landing-file writer for converted flow files."""

from __future__ import annotations

import itertools
import os
import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.values import compact_time_text
from loadcurve.sources.zones import local_path, write_parallelism

LANDING_HEADER = ["meter_id", "obis_code", "reading_time", "reading_value", "error_code", "reading_type"]
LANDING_FORMAT = {"sep": ";", "emptyValue": "", "nullValue": "", "quote": "\u0000"}
NO_NAME = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a missing partition value


def write_landing(rows: DataFrame, path: str, source_col: str = "file_name") -> None:
    """Write one ``;``-separated six-column landing file per source file.

    Each source file's rows go to their own ``source=<name>`` folder as a
    single CSV part with the header
    ``meter_id;obis_code;reading_time;reading_value;error_code;reading_type``,
    in line order, with compact ``yyyyMMddHH24mmss`` times.  NULL and empty
    fields are written as nothing between the separators.

    On a local or mounted disk the tasks create the files themselves: Hadoop's
    local file system may start several processes per file to set permissions,
    which takes longer than converting it.
    """
    name = F.regexp_extract(F.col(source_col), r"([^/]+)$", 1)
    out = rows.select(
        F.coalesce(F.nullif(name, F.lit("")), F.lit(NO_NAME)).alias("source"),
        F.col("line_no"),
        F.col("meter_id"),
        F.col("obis_code"),
        compact_time_text("reading_date_time").alias("reading_time"),
        F.col("reading_value").cast("string").alias("reading_value"),
        F.lit(None).cast("string").alias("error_code"),
        F.col("reading_type"),
    )
    out = out.repartition(write_parallelism(out), "source").sortWithinPartitions("source", "line_no")
    folder = local_path(rows.sparkSession, path)
    if folder is None:
        out.drop("line_no").write.mode("overwrite").options(header=True, **LANDING_FORMAT).partitionBy("source").csv(path)
        return
    lines = out.select("source", F.to_csv(F.struct(*LANDING_HEADER), LANDING_FORMAT).alias("line"))
    # No rows are left for Spark to write: it clears the folder first and marks it complete at the end.
    lines.mapInArrow(_file_writer(folder), lines.schema).write.mode("overwrite").partitionBy("source").text(path)


def _file_writer(folder: str):
    """A function for ``mapInArrow`` that writes lines sorted by source to one file per source."""
    header = ";".join(LANDING_HEADER)

    def write(batches):
        pairs = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for source, group in itertools.groupby(pairs, key=lambda pair: pair[0]):
            # Escaped as Spark escapes partition values.
            name = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", source)
            target = os.path.join(folder, f"source={name}")
            os.makedirs(target, exist_ok=True)
            # Readers skip the hidden file, so a task that is stopped or repeated leaves no partial one.
            part = os.path.join(target, f".{uuid.uuid4().hex}")
            with open(part, "w", encoding="utf-8", newline="") as f:
                f.write(f"{header}\n")
                f.writelines(f"{line}\n" for _, line in group)
            os.replace(part, os.path.join(target, "part-00000.csv"))
        return iter(())

    return write
