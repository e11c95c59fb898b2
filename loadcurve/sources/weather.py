"""Hourly weather export: column check and typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.sources.tables import WEATHER, WEATHER_REQUIRED


class MissingColumnError(ValueError):
    """A required input column is absent."""


def load_weather(raw: DataFrame) -> DataFrame:
    """Type every weather row by column name.

    ``time``, ``temperature``, ``apparenttemperature`` and ``humidity`` are
    required; the eight optional columns become NULL when absent.  Text input
    (a CSV export) is cast with ``try_cast`` so a bad cell becomes NULL rather
    than failing the job.  Rows are neither filtered nor deduplicated.
    """
    present = {c.lower(): c for c in raw.columns}
    missing = [c for c in WEATHER_REQUIRED if c not in present]
    if missing:
        raise MissingColumnError(
            f"weather input lacks required column(s) {missing}; found {sorted(raw.columns)}"
        )
    cols = []
    for field in WEATHER.fields:
        if field.name in present:
            src = F.col(f"`{present[field.name]}`")
            if field.name == "time":
                src = _as_hour_time(src, dict(raw.dtypes)[present[field.name]])
            else:
                src = src.try_cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def _as_hour_time(col, dtype: str):
    if dtype == "timestamp_ntz":
        return col
    if dtype == "timestamp":
        return col.cast("timestamp_ntz")
    return F.try_to_timestamp(col.cast("string")).cast("timestamp_ntz")
