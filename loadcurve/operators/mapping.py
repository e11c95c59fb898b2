"""User-supplied column mapping onto the readings schema.

An export whose columns are not one of the recognized landing layouts can
be mapped by name: each readings column gets a source column, and the time
column a format.  Missing required columns fail early, before any data is
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.calendar import with_calendar
from loadcurve.functions.values import compact_timestamp, finite_double
from loadcurve.sources.tables import READING_COLUMNS

REQUIRED = ("meter_id", "reading_date_time", "reading_value", "reading_type")
COMPACT = "yyyyMMddHH24mmss"


class MappingError(ValueError):
    """The mapping names a column the input does not have, or leaves a required one out."""


def map_columns(raw: DataFrame, mapping: dict[str, str], time_format: str = COMPACT,
                defaults: dict[str, str] | None = None) -> DataFrame:
    """Map the columns of another system's export onto readings rows with calendar fields.

    ``mapping`` is ``{readings column: source column}``.  ``time_format`` is
    ``yyyyMMddHH24mmss`` (the compact form, cut by position) or any Spark
    datetime pattern.  ``defaults`` gives constant text for unmapped columns
    (``obis_code`` defaults to the empty string).  Times and numbers that are stored as such are
    taken over unchanged.  Text values that are not finite numbers become NULL and keep their text in
    ``error_value`` unless an error column is mapped.
    """
    defaults = {"obis_code": "", **(defaults or {})}
    missing_src = sorted(src for src in mapping.values() if src not in raw.columns)
    if missing_src:
        raise MappingError(f"source column(s) {missing_src} not in input {sorted(raw.columns)}")
    missing_req = [c for c in REQUIRED if c not in mapping and c not in defaults]
    if missing_req:
        raise MappingError(f"no mapping for required column(s) {missing_req}")

    def src(name: str):
        if name in mapping:
            return F.trim(F.col(f"`{mapping[name]}`").cast("string"))
        if name in defaults:
            return F.lit(defaults[name])
        return F.lit(None).cast("string")

    kind = {name: dict(raw.dtypes)[source] for name, source in mapping.items()}
    typed = [F.col(f"`{mapping[c]}`") if kind.get(c, "string") != "string" else None
             for c in ("reading_date_time", "reading_value")]
    if typed[0] is not None:
        ts = typed[0].cast("timestamp_ntz")
    elif time_format == COMPACT:
        ts = compact_timestamp(src("reading_date_time"))
    else:
        ts = F.try_to_timestamp(src("reading_date_time"), F.lit(time_format)).cast("timestamp_ntz")
    value = finite_double(src("reading_value")) if typed[1] is None else typed[1].cast("double")
    if "error_value" in mapping or typed[1] is not None:
        error = src("error_value")
    else:
        error = F.when((F.length(src("reading_value")) > 0) & value.isNull(), src("reading_value"))
    out = raw.select(
        src("meter_id").alias("meter_id"),
        src("obis_code").alias("obis_code"),
        ts.alias("reading_date_time"),
        value.alias("reading_value"),
        error.cast("string").alias("error_value"),
        src("reading_type").alias("reading_type"),
    )
    return with_calendar(out).select(*READING_COLUMNS)
