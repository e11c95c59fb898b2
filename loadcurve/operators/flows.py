"""Flattening of industry flow files into readings.

A flow file is a header line (``ZHV|...``), nested ``|``-delimited records
and a trailer line.  The flow id is the header's field 1 or 2 (zero-based,
upper-cased) prefix:

* ``D0275`` half-hourly: ``25B|meter|AI or RI|`` starts a meter (OBIS
  ``3.8.0`` when field 2 starts with ``R``, else ``1.8.0``), ``26B|yyyyMMdd|``
  starts a day, and the k-th ``27B|flag|value|`` after it is the reading at
  day 00:00 + 30(k-1) minutes (periods 49 and 50 of a clock-change day roll
  into the next day);
* ``D0010`` register reads: ``026`` starts a record, ``028|prefix|`` sets the
  serial prefix and each ``029|register|yyyyMMddHHmmss|value|`` is a reading
  of meter prefix + register.

Each flow is described by a ``FlowSpec``: the record that starts a parent
block (and resets all context), context records whose fields are carried
down to later records, an optional record that restarts a period counter,
and the reading record that emits one row from the carried context.  Line
order carries the meaning, so every file is split with ``posexplode`` (its
own line numbers) and context is carried down with running windows
partitioned by file: all flows share one shuffle by file name.  A file is
at most about a megabyte, so each window partition is bounded.  Unknown
flows yield nothing and unknown record codes are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.calendar import add_minutes
from loadcurve.functions.values import finite_double, flow_day, flow_timestamp

Getter = Callable[[str], Column]


@dataclass(frozen=True)
class FlowSpec:
    """How one flow's records become readings.

    ``context`` maps a name to (record code, expression over that record's
    fields); ``emit`` maps an output column to an expression over the
    reading record's fields (``f1``..``f3``), the carried context names and
    ``k``, the reading's 1-based position since the last ``counter`` record.
    Both take a getter that resolves those names to columns.
    """

    flow: str
    parent: str
    reading: str
    reading_type: str
    context: dict[str, tuple[str, Callable[[Getter], Column]]] = field(default_factory=dict)
    counter: str | None = None
    emit: dict[str, Callable[[Getter], Column]] = field(default_factory=dict)


# Half-hourly flow: 25B starts a meter, 26B a day, each 27B is the next half hour.
HALF_HOURLY = FlowSpec(
    flow="D0275",
    parent="25B",
    reading="27B",
    reading_type="INT",
    counter="26B",
    context={
        "meter": ("25B", lambda f: f("f1")),
        "obis": ("25B", lambda f: F.when(f("f2").startswith("R"), "3.8.0").otherwise("1.8.0")),
        "day": ("26B", lambda f: flow_day(f("f1"))),
    },
    emit={
        "meter_id": lambda c: c("meter"),
        "obis_code": lambda c: c("obis"),
        "reading_date_time": lambda c: add_minutes(c("day"), (c("k") - 1) * 30),
        "reading_value": lambda c: finite_double(c("f2")),
    },
)

# Register-read flow: 026 starts a record, 028 sets the serial prefix, each 029 is a register read.
REGISTER_READS = FlowSpec(
    flow="D0010",
    parent="026",
    reading="029",
    reading_type="AGG",
    context={"prefix": ("028", lambda f: f("f1"))},
    emit={
        "meter_id": lambda c: F.concat(c("prefix"), c("f1")),
        "obis_code": lambda c: F.lit(""),
        "reading_date_time": lambda c: flow_timestamp(c("f2")),
        "reading_value": lambda c: finite_double(c("f3")),
    },
)

FLOW_SPECS = (HALF_HOURLY, REGISTER_READS)
FLOW_IDS = tuple(spec.flow for spec in FLOW_SPECS)
FLOW_COLUMNS = [
    "file_name", "line_no", "meter_id", "obis_code", "reading_date_time", "reading_value",
    "reading_type",
]


def flow_records(files: DataFrame, flow_ids: tuple[str, ...] = FLOW_IDS) -> DataFrame:
    """Numbered records of every known flow file, header and trailer removed.

    Carriage returns are dropped and a final empty line (a body ending in a
    newline) does not count as a line, so the trailer is always the last
    real line.  Files are hash-partitioned by name before they are split:
    the split and explode then run in parallel, and the per-file windows
    that follow find their rows already clustered, so whole files are the
    only thing shuffled.
    """
    parts = F.split(F.regexp_replace("body", "\r", ""), "\n", -1)
    n_lines = F.size(parts) - F.when(F.element_at(parts, -1) == "", 1).otherwise(0)
    head = F.split(F.element_at(parts, 1), r"\|", -1)
    f1, f2 = F.upper(F.trim(F.get(head, 1))), F.upper(F.trim(F.get(head, 2)))
    flow = F.lit(None).cast("string")
    for fid in reversed(flow_ids):
        flow = F.when(f2.startswith(fid), F.lit(fid)).otherwise(flow)
    for fid in reversed(flow_ids):
        flow = F.when(f1.startswith(fid), F.lit(fid)).otherwise(flow)
    files = files.repartition("file_name").select(
        "file_name", parts.alias("parts"), n_lines.alias("n"), flow.alias("flow")
    )
    lines = files.where(F.col("flow").isNotNull()).select(
        "file_name", "flow", "n", F.posexplode("parts").alias("pos", "line")
    )
    line_no = (F.col("pos") + 1).cast("int")
    records = lines.where((line_no > 1) & (line_no < F.col("n"))).select(
        "file_name", "flow", line_no.alias("line_no"), F.split("line", r"\|", -1).alias("f")
    )
    return records.select(
        "file_name", "flow", "line_no",
        F.trim(F.get("f", 0)).alias("code"),
        F.trim(F.get("f", 1)).alias("f1"),
        F.trim(F.get("f", 2)).alias("f2"),
        F.trim(F.get("f", 3)).alias("f3"),
    )


def _running(flag: Column, part: list[str]) -> Column:
    w = Window.partitionBy(*part).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(F.when(flag, 1).otherwise(0)).over(w)


def _carry(value: Column, part: list[str]) -> Column:
    w = Window.partitionBy(*part).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(w)


def flatten_flows(files: DataFrame, specs: tuple[FlowSpec, ...] = FLOW_SPECS) -> DataFrame:
    """Readings of all known flow files: ``FLOW_COLUMNS``, one row per reading record.

    All flows share one pass: a single shuffle by file name feeds the
    running windows (parent blocks, counter blocks, carried context, period
    counters), which all partition by file first and so reuse that
    partitioning.
    """
    r = flow_records(files, tuple(s.flow for s in specs))
    code, flow = F.col("code"), F.col("flow")

    def any_of(pick) -> Column:
        cond = F.lit(False)
        for spec in specs:
            rec = pick(spec)
            if rec is not None:
                cond = cond | ((flow == spec.flow) & (code == rec))
        return cond

    r = r.withColumn("parent", _running(any_of(lambda s: s.parent), ["file_name"])).withColumn(
        "block", _running(any_of(lambda s: s.counter), ["file_name"])
    )
    by_parent, by_block = ["file_name", "parent"], ["file_name", "parent", "block"]

    def field_of(name: str) -> Column:
        return F.col(name)

    carried = []
    for spec in specs:
        for name, (rec, expr) in spec.context.items():
            value = F.when((flow == spec.flow) & (code == rec), expr(field_of))
            scope = by_block if rec == spec.counter else by_parent
            carried.append(_carry(value, scope).alias(f"{spec.flow}__{name}"))
    r = r.select("*", *carried, _running(any_of(lambda s: s.reading), by_block).alias("k"))

    def column_of(spec: FlowSpec):
        def get(name: str) -> Column:
            if name in spec.context:
                return F.col(f"{spec.flow}__{name}")
            return F.col(name)
        return get

    out_cols = []
    for name in ("meter_id", "obis_code", "reading_date_time", "reading_value"):
        expr = F.lit(None)
        for spec in reversed(specs):
            expr = F.when(flow == spec.flow, spec.emit[name](column_of(spec))).otherwise(expr)
        out_cols.append(expr.alias(name))
    rtype = F.lit(None).cast("string")
    for spec in reversed(specs):
        rtype = F.when(flow == spec.flow, F.lit(spec.reading_type)).otherwise(rtype)
    return r.where(any_of(lambda s: s.reading)).select(
        "file_name", "line_no", *out_cols, rtype.alias("reading_type")
    )
