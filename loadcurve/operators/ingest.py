"""Normalization of raw landing files into readings rows.

Landing files arrive as text lines ``(file_name, line_no, line, landed_at)``.
Each file's layout is recognized from its first line:

* six-column ``;`` files with the header
  ``meter_id;obis_code;reading_time;reading_value;error_code;reading_type``;
* pipe files without header whose first line has five or more ``|`` fields
  (meter, OBIS code, compact time, a number or an error code, type, then
  constant fields that are ignored);
* London-style ``,`` files with a header: if its second name is ``stdorToU``
  (any case) fields 0, 2, 3 are id, time and value, otherwise fields 0, 1, 2.

Files of any other shape are skipped.  The layout is decided once per file
(one row per file) and joined back to the lines, broadcast after a size check
so that the lines are not shuffled and one very large file cannot overload a
task; all field work is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.calendar import with_calendar
from loadcurve.functions.values import compact_timestamp, finite_double, london_timestamp
from loadcurve.operators.joins import bounded_broadcast

SIX_COLUMN_HEADER = "meter_id;obis_code;reading_time;reading_value;error_code;reading_type"
BOM = "\ufeff"

BATCH_COLUMNS = [
    "file_name", "line_no", "meter_id", "obis_code", "reading_date_time", "reading_value",
    "error_value", "reading_type", "week_of_year", "day_of_month", "month", "year", "hour",
    "minute", "date_str",
]

DEFAULT_LAYOUTS = ("six", "pipe")
LONDON_LAYOUTS = ("london",)


def clean_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip a byte-order mark at the start of a file and every trailing carriage return."""
    line = F.col("line")
    raw = F.when((F.col("line_no") == 1) & line.startswith(BOM), F.substring(line, 2, 1 << 30))
    text = F.regexp_replace(F.coalesce(raw, line), r"\r+$", "")
    return lines.select("file_name", "line_no", "landed_at", *keep, text.alias("text"))


def file_layouts(cleaned: DataFrame) -> DataFrame:
    """One row per file: its layout and, for London files, whether it is the wide form."""
    head = F.col("text")
    names = F.split(head, ",", -1)
    layout = (
        F.when(head == F.lit(SIX_COLUMN_HEADER), F.lit("six"))
        .when(F.size(F.split(head, r"\|", -1)) >= 5, F.lit("pipe"))
        .when(head.contains(",") & ~head.contains("|") & ~head.contains(";"), F.lit("london"))
    )
    return cleaned.where(F.col("line_no") == 1).select(
        "file_name",
        layout.alias("layout"),
        (F.lower(F.trim(F.get(names, 1))) == F.lit("stdortou")).alias("wide"),
    )


def normalize(lines: DataFrame, layouts: tuple[str, ...] = DEFAULT_LAYOUTS + LONDON_LAYOUTS,
              kinds: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings rows (with ``file_name``, ``line_no`` and ``landed_at``) from landing lines.

    One row per non-empty data line; nothing is deduplicated, so a file sent
    twice under two names gives its rows twice.  Unparsable times and values
    become NULL and the row is kept.  ``kinds`` has the files' layouts where their first
    lines are not all among ``lines``.  ``keep`` names further columns of ``lines`` to carry along.

    The work is staged so that each step reads plain columns of the previous
    one: the line is split once with its file's separator, each field is
    trimmed once, and times and numbers are parsed once.  (Expressions inside
    CASE branches are not shared by Spark's subexpression elimination, so a
    single nested expression would split and match each line many times.)
    """
    cleaned = clean_lines(lines, keep)
    kinds = file_layouts(cleaned) if kinds is None else kinds
    kinds = bounded_broadcast(kinds.where(F.col("layout").isin(list(layouts))))
    rows = cleaned.join(kinds, "file_name", "inner").where(
        (F.length("text") > 0) & ((F.col("layout") == "pipe") | (F.col("line_no") > 1))
    )
    layout = F.col("layout")
    sep = F.when(layout == "six", F.lit(";")).when(layout == "pipe", F.lit(r"\|")).otherwise(F.lit(","))
    split = rows.select(
        "file_name", "line_no", "landed_at", *keep, "layout",
        F.coalesce(F.col("wide"), F.lit(False)).alias("wide"),
        F.split(F.col("text"), sep, -1).alias("f"),
    )
    fields = split.select(
        "file_name", "line_no", "landed_at", *keep, "layout", "wide",
        *[F.trim(F.get(F.col("f"), i)).alias(f"f{i}") for i in range(6)],
    )
    is_six, is_pipe, is_london = layout == "six", layout == "pipe", layout == "london"
    wide = F.col("wide")
    picked = fields.select(
        "file_name", "line_no", "landed_at", *keep, "layout",
        F.col("f0").alias("meter_id"),
        F.when(is_london, F.lit("")).otherwise(F.col("f1")).alias("obis_code"),
        F.when(~is_london | wide, F.col("f2")).otherwise(F.col("f1")).alias("tm"),
        F.when(~is_london | wide, F.col("f3")).otherwise(F.col("f2")).alias("v"),
        F.when(is_six, F.col("f4")).alias("e6"),
        F.when(is_six, F.col("f5")).when(is_pipe, F.col("f4")).otherwise(F.lit("INT")).alias("reading_type"),
    )
    parsed = picked.select(
        "*",
        F.when(is_london, london_timestamp(F.col("tm")))
        .otherwise(compact_timestamp(F.col("tm")))
        .alias("reading_date_time"),
        finite_double(F.col("v")).alias("reading_value"),
    )
    error = (
        F.when(is_six, F.when(F.length("e6") > 0, F.col("e6")))
        .when(is_pipe, F.when((F.length("v") > 0) & F.col("reading_value").isNull(), F.col("v")))
    )
    out = parsed.select(
        "file_name", "line_no", "landed_at", *keep, "meter_id", "obis_code", "reading_date_time",
        "reading_value", error.cast("string").alias("error_value"), "reading_type",
    )
    return with_calendar(out).select(*BATCH_COLUMNS, "landed_at", *keep)


def touched_dates(batch: DataFrame) -> DataFrame:
    """Distinct non-NULL ``date_str`` values of a batch."""
    return batch.where(F.col("date_str").isNotNull()).select("date_str").distinct()


def affected_dates(dates: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Expand touched dates to their whole Monday-Sunday weeks and calendar months.

    The output is bounded by the calendar (at most 31 rows per touched date),
    never by the number of readings.
    """
    d = F.to_date("date_str", "yyyyMMdd")
    monday = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    parts = []
    if "week" in grains:
        parts.append(
            dates.select(
                F.lit("week").alias("grain"),
                F.explode(F.sequence(monday, F.date_add(monday, 6))).alias("day"),
            )
        )
    if "month" in grains:
        parts.append(
            dates.select(
                F.lit("month").alias("grain"),
                F.explode(F.sequence(F.trunc(d, "month"), F.last_day(d))).alias("day"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("grain", F.date_format("day", "yyyyMMdd").alias("date_str")).distinct()


def lateness(batch: DataFrame) -> DataFrame:
    """Rows added per (reading_type, date_str) partition and the oldest lag in whole days.

    The lag is the floor of the days between a reading's time and its file's
    arrival; nothing is dropped for being late.
    """
    lag_us = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(
        F.col("reading_date_time").cast("timestamp")
    )
    return batch.groupBy("reading_type", "date_str").agg(
        F.count(F.lit(1)).alias("rows_added"),
        F.max(F.floor(lag_us / F.lit(86_400_000_000))).cast("int").alias("oldest_lag_days"),
    )


def split_value(df: DataFrame, col: str) -> DataFrame:
    """Split a number-or-error-code text column into ``reading_value`` and ``error_value``.

    A finite number goes to ``reading_value``; any other non-empty text
    (an error code such as ``ERR03``, or ``NaN``) goes to ``error_value``.
    """
    value = finite_double(F.col(col))
    text = F.trim(F.col(col))
    return df.withColumns(
        {
            "reading_value": value,
            "error_value": F.when((F.length(text) > 0) & value.isNull(), text),
        }
    )


def with_defaults(df: DataFrame) -> DataFrame:
    """Add ``obis_code`` = ``""``, ``reading_type`` = ``INT`` and a NULL ``error_value`` where missing."""
    defaults = {
        "obis_code": F.lit(""),
        "reading_type": F.lit("INT"),
        "error_value": F.lit(None).cast("string"),
    }
    return df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})
