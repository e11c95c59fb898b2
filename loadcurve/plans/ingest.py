"""Raw-to-business ingest, flow-file conversion and rollup refresh jobs.

The business zone holds the given readings table as its base plus every
batch appended under ``<zone>/readings``.  Each batch is normalized once and
written to the clean zone; that written copy feeds the business append and
the touched-date record, so the raw lines are parsed only once per batch.
A ledger of ingested file names lets a rerun skip files already done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.calendar import with_calendar
from loadcurve.operators import flows, ingest, landing_checks, rollups
from loadcurve.operators.ingest import BATCH_COLUMNS
from loadcurve.operators.joins import restrict_to_values
from loadcurve.operators.mapping import map_columns
from loadcurve.session import checkpoint_root, new_workspace, prepare
from loadcurve.sources.landing import write_landing
from loadcurve.sources.tables import READING_COLUMNS, READINGS, read_table, table_path
from loadcurve.sources.zones import (
    ROLLUP_KEYS,
    path_exists,
    read_business,
    read_rollup,
    remove_own_path,
    write_readings,
    write_rollup,
)

GRAINS = ("daily", "weekly", "monthly")


def _batch_id(prefix: str = "batch") -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def batch_id_of(files: DataFrame, prefix: str = "batch") -> str:
    """A batch id that depends only on the set of file names in ``files``.

    Computed as the file count and the sum of 64-bit name hashes, both
    aggregated on the executors.  A job retried over the same new files gets
    the same id and so overwrites its own batch folder instead of adding the
    rows a second time.
    """
    row = (
        files.select("file_name").distinct()
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.xxhash64("file_name").cast("decimal(38,0)")), F.lit(0)).alias("h"),
        )
        .first()
    )
    return f"{prefix}-{int(row['n'])}-{int(row['h']) % (1 << 64):016x}"


def normalize_to_clean(spark: SparkSession, lines: DataFrame, zone: str, batch_id: str,
                       layouts: tuple[str, ...] = ingest.DEFAULT_LAYOUTS + ingest.LONDON_LAYOUTS
                       ) -> DataFrame:
    """Normalize landing lines into the clean zone and record the batch's touched dates.

    Returns the batch as read back from the clean zone, so later steps reuse
    the written rows instead of re-parsing the raw text.
    """
    clean = f"{zone}/clean/ingest_batch={batch_id}"
    ingest.normalize(lines, layouts).write.mode("overwrite").parquet(clean)
    rows = spark.read.parquet(clean)
    record_touched(rows, zone, batch_id)
    return rows


def ingest_lines(spark: SparkSession, lines: DataFrame, zone: str,
                 batch_id: str | None = None) -> DataFrame:
    """Ingest every landing file not ingested before into the business zone.

    Files already listed in the zone's ledger are skipped, so running again
    over the same files adds nothing.  The ledger is written after the
    business append; the batch id depends only on the new files, so a job
    retried after failing between the two overwrites its own folder instead
    of appending twice.
    """
    lines = _new_files(spark, lines, zone)
    batch_id = batch_id or batch_id_of(lines)
    rows = normalize_to_clean(spark, lines, zone, batch_id)
    write_readings(rows, zone, batch_id)
    _mark_ingested(lines, zone, batch_id)
    return rows


def _new_files(spark: SparkSession, lines: DataFrame, zone: str) -> DataFrame:
    """The lines of files that are not in the zone's ledger."""
    ledger = f"{zone}/ledger/files"
    if not path_exists(spark, ledger):
        return lines
    return lines.join(spark.read.parquet(ledger).select("file_name"), "file_name", "left_anti")


def _mark_ingested(lines: DataFrame, zone: str, batch_id: str) -> None:
    files = lines.select("file_name").distinct().withColumn("ingest_batch", F.lit(batch_id))
    files.write.mode("append").parquet(f"{zone}/ledger/files")


QUARANTINE = "file_name string, line_no int, line string, faults array<string>, ingest_batch string"


def ingest_checked_lines(spark: SparkSession, lines: DataFrame, zone: str) -> DataFrame:
    """Ingest new landing files, setting rows aside that fail the readings schema.

    Each line is parsed once.  Accepted rows go to the clean zone and the business zone,
    the others to the zone's quarantine table with their text and the faulty fields.  Both
    are written under a batch id that depends only on the new files, and these
    enter the ledger last: a stopped run is simply repeated, and a rerun adds nothing.
    Returns the whole quarantine table.
    """
    lines = _new_files(spark, lines, zone)
    batch_id = batch_id_of(lines, "checked")
    staged = f"{zone}/_staging/{uuid.uuid4().hex[:12]}"
    ingest.normalize(lines, keep=("line",)).withColumn("faults", landing_checks.reading_faults()).write.parquet(staged)
    checked = spark.read.parquet(staged)
    checked.where(F.size("faults") > 0).select("file_name", "line_no", "line", "faults").write.mode(
        "overwrite").parquet(f"{zone}/quarantine/ingest_batch={batch_id}")
    clean = f"{zone}/clean/ingest_batch={batch_id}"
    checked.where(F.size("faults") == 0).drop("line", "faults").write.mode("overwrite").parquet(clean)
    remove_own_path(spark, staged)
    accepted = spark.read.parquet(clean)
    record_touched(accepted, zone, batch_id)
    write_readings(accepted, zone, batch_id)
    _mark_ingested(lines, zone, batch_id)
    return spark.read.schema(QUARANTINE).parquet(f"{zone}/quarantine").drop("ingest_batch")


def quarantine_landing_readings(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Landed readings that lack a mandatory field, with their text and the names of the faulty fields."""
    zone = zone or new_workspace(spark, "quarantine")
    return ingest_checked_lines(spark, _lines(spark, root), zone)


def late_data_backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file, how many readings fall into periods already rolled up, and which these are."""
    lines = _lines(spark, root)
    checkpoint_root(spark)
    days = read_table(spark, root, "readings").select(F.to_date("reading_date_time").alias("day")).distinct()
    return landing_checks.reopened_periods(ingest.normalize(lines), lines, days.checkpoint())


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def ingest_default_layout(spark: SparkSession, root: str) -> DataFrame:
    """Default-layout landing files (pipe, or six-column ``;``) as readings rows in the clean zone."""
    zone = new_workspace(spark, "ingest-default")
    rows = normalize_to_clean(spark, _lines(spark, root), zone, _batch_id(), ingest.DEFAULT_LAYOUTS)
    return rows.select(*BATCH_COLUMNS)


def ingest_london_layout(spark: SparkSession, root: str) -> DataFrame:
    """London-style comma files as readings rows with defaults, in the clean zone."""
    zone = new_workspace(spark, "ingest-london")
    rows = normalize_to_clean(spark, _lines(spark, root), zone, _batch_id(), ingest.LONDON_LAYOUTS)
    return rows.select(*BATCH_COLUMNS)


def ingest_landing_batch(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """The whole raw-to-business job: every landing file normalized once and appended by type and date."""
    zone = zone or new_workspace(spark, "ingest")
    return ingest_lines(spark, _lines(spark, root), zone).select(*BATCH_COLUMNS)


def ingest_late_readings(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Partitions touched by a landing batch, with row counts and the oldest lag in days."""
    zone = zone or new_workspace(spark, "ingest-late")
    rows = ingest_lines(spark, _lines(spark, root), zone)
    return ingest.lateness(rows)


def affected_dates(spark: SparkSession, root: str) -> DataFrame:
    """The whole weeks and months that a landing batch's dates make stale."""
    zone = new_workspace(spark, "affected")
    rows = normalize_to_clean(spark, _lines(spark, root), zone, _batch_id())
    return ingest.affected_dates(ingest.touched_dates(rows))


def _touched_periods(rows: DataFrame) -> dict[str, DataFrame]:
    t = F.col("reading_date_time")
    timed = rows.where(t.isNotNull())
    return {
        "daily": timed.select(F.date_format(t, "yyyyMMdd").alias("date_str")).distinct(),
        "weekly": timed.select(
            F.year(t).alias("year"), F.weekofyear(t).alias("week_of_year")
        ).distinct(),
        "monthly": timed.select(F.year(t).alias("year"), F.month(t).alias("month")).distinct(),
    }


def _period_days(periods: dict[str, DataFrame]) -> DataFrame:
    """Every ``date_str`` whose rows feed a touched period.

    A touched (year, ISO week) partition holds days at both ends of the year
    (week 1 of 2024 has 1-7 January and 30-31 December), so its days are
    taken from the whole calendar year.  The result is bounded by the
    calendar, so it is broadcast to prune the business zone by ``date_str``.
    """
    y = F.col("year")
    year_days = F.explode(
        F.sequence(F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(31)))
    )
    week_days = (
        periods["weekly"].select("year", "week_of_year", year_days.alias("d"))
        .where(F.weekofyear("d") == F.col("week_of_year"))
        .select(F.date_format("d", "yyyyMMdd").alias("date_str"))
    )
    month_days = periods["monthly"].select(
        F.explode(
            F.sequence(
                F.make_date("year", "month", F.lit(1)),
                F.last_day(F.make_date("year", "month", F.lit(1))),
            )
        ).alias("d")
    ).select(F.date_format("d", "yyyyMMdd").alias("date_str"))
    return periods["daily"].unionByName(week_days).unionByName(month_days).distinct()


def refresh_touched(spark: SparkSession, data: DataFrame, batch: DataFrame, store: str) -> DataFrame:
    """Recompute only the rollup periods a batch touches and overwrite just those partitions.

    ``data`` is the whole business zone after the batch.  The readings of
    every day feeding a touched period are rolled up to days once (a pruned
    scan of the zone); the touched weeks and months are then re-aggregated
    from those daily rows.  Returns the refreshed rows of all three grains,
    labelled by ``grain``.  The days are a calendar-bounded set, applied as an
    ``IN`` filter on ``date_str`` so that only their partitions are read.
    """
    periods = _touched_periods(batch)
    staged = f"{store}/_staging/{uuid.uuid4().hex[:12]}"
    source = restrict_to_values(data, _period_days(periods), "date_str")
    rollups.rollup_daily(source).write.parquet(staged)
    daily = spark.read.parquet(staged)
    fresh = {
        "daily": daily,
        "weekly": rollups.weekly_from_daily(daily),
        "monthly": rollups.monthly_from_daily(daily),
    }
    out = []
    for grain in GRAINS:
        keys = ROLLUP_KEYS[grain]
        touched = F.broadcast(periods[grain])
        path = f"{store}/{grain}"
        write_rollup(fresh[grain].join(touched, keys, "left_semi"), path, grain, only_touched=True)
        stored = read_rollup(spark, path, grain).join(touched, keys, "left_semi")
        out.append(_labelled(stored, grain))
    remove_own_path(spark, staged)
    return out[0].unionByName(out[1]).unionByName(out[2])


def _labelled(df: DataFrame, grain: str) -> DataFrame:
    cols = {
        "grain": F.lit(grain),
        "meter_id": F.col("meter_id"),
        "date_str": F.col("date_str") if grain == "daily" else F.lit(None).cast("string"),
        "year": F.col("year") if grain != "daily" else F.lit(None).cast("int"),
        "week_of_year": F.col("week_of_year") if grain == "weekly" else F.lit(None).cast("int"),
        "month": F.col("month") if grain != "daily" else F.lit(None).cast("int"),
        "aggregated_consumption": F.col("aggregated_consumption"),
    }
    return df.select(*[c.alias(n) for n, c in cols.items()])


def record_touched(rows: DataFrame, zone: str, batch_id: str) -> None:
    """Record the dates a batch touches; they stay pending until their rollups are written."""
    ingest.touched_dates(rows).write.mode("overwrite").parquet(f"{zone}/touched/ingest_batch={batch_id}")


def pending_dates(spark: SparkSession, zone: str) -> DataFrame:
    """``ingest_batch`` and ``date_str`` of batches whose rollups were not refreshed yet."""
    schema = "date_str string, ingest_batch string"
    if not path_exists(spark, f"{zone}/touched"):
        return spark.createDataFrame([], schema)
    touched = spark.read.schema(schema).parquet(f"{zone}/touched")
    done = f"{zone}/ledger/rolled_up"
    if path_exists(spark, done):
        touched = touched.join(spark.read.schema("ingest_batch string").parquet(done), "ingest_batch", "left_anti")
    return touched


def bring_rollups_up_to_date(spark: SparkSession, zone: str, base: DataFrame | None) -> DataFrame | None:
    """Refresh the zone's rollups for every pending date, then mark those batches as done.

    Builds all rollups if there are none.  A run that stops on the way leaves its batches
    pending, so the next one repeats their refresh.  Returns the refreshed rows, or None
    after a full build.
    """
    store, data = f"{zone}/rollups", read_business(spark, zone, base=base)
    # The returned rows are restricted by these dates, so they must outlast the ledger entry below.
    checkpoint_root(spark)
    pending = pending_dates(spark, zone).checkpoint()
    batches = pending.select("ingest_batch").distinct()
    refreshed = None
    if path_exists(spark, f"{store}/monthly/_SUCCESS"):
        day = F.to_date("date_str", "yyyyMMdd").cast("timestamp_ntz")
        refreshed = refresh_touched(spark, data, pending.select(day.alias("reading_date_time")), store)
    else:
        build_rollups(spark, data, store)
    batches.write.mode("append").parquet(f"{zone}/ledger/rolled_up")
    return refreshed


EVENT_FEED = {"meter_id": "user_id", "reading_date_time": "ts", "reading_value": "value"}


def ingest_mapped_feed(spark: SparkSession, root: str, table: str = "events", mapping: dict[str, str] | None = None,
                       constants: dict[str, str] | None = None, zone: str | None = None,
                       batch_id: str | None = None) -> DataFrame:
    """Bring another system's table onto the readings schema and append it to the clean zone.

    ``mapping`` names the source column of each readings column and ``constants`` fixed values.
    A missing mandatory field or source column fails before any row is read.  Pass
    a ``batch_id`` to make a repeated delivery replace its rows.
    """
    prepare(spark)
    rows = map_columns(spark.read.parquet(table_path(root, table)), mapping or EVENT_FEED,
                       defaults=constants or {"obis_code": "", "reading_type": "INT"})
    clean = f"{zone or new_workspace(spark, 'mapped-feed')}/clean/ingest_batch={batch_id or _batch_id('feed')}"
    rows.write.mode("overwrite").parquet(clean)
    return spark.read.schema(READINGS).parquet(clean)


INGEST_MAPPED_FEED_SQL = """
SELECT CAST(user_id AS VARCHAR) AS meter_id, '' AS obis_code, ts AS reading_date_time, value AS reading_value,
       CAST(NULL AS VARCHAR) AS error_value, weekofyear(ts) AS week_of_year, day(ts) AS day_of_month,
       month(ts) AS month, year(ts) AS year, hour(ts) AS hour, minute(ts) AS minute, 'INT' AS reading_type,
       strftime(ts, '%Y%m%d') AS date_str
FROM events
"""


def _partition_totals(spark: SparkSession, store: str, touched: dict[str, DataFrame], when: str) -> DataFrame:
    """Rows and total of each touched partition of a rollup store, as ``rows_<when>`` and ``total_<when>``."""
    out = None
    for grain in GRAINS:
        keys, path = ROLLUP_KEYS[grain], f"{store}/{grain}"
        found = touched[grain].withColumns({"n": F.lit(0), "total": F.lit(None).cast("double")})
        if path_exists(spark, path):
            stored = read_rollup(spark, path, grain).join(F.broadcast(touched[grain]), keys, "left_semi").groupBy(
                *keys).agg(F.count("*").alias("n"), F.sum("aggregated_consumption").alias("total"))
            found = touched[grain].join(stored, keys, "left")
        found = found.select(
            F.lit(grain).alias("grain"),
            *[(F.col(k) if k in keys else F.lit(None)).cast(t).alias(k) for k, t in PERIOD_FIELDS.items()],
            F.coalesce("n", F.lit(0)).cast("long").alias(f"rows_{when}"), F.col("total").alias(f"total_{when}"))
        out = found if out is None else out.unionByName(found)
    return out


PERIOD_FIELDS = {"date_str": "string", "year": "int", "week_of_year": "int", "month": "int"}


def refresh_stored_rollups(spark: SparkSession, zone: str, base: DataFrame | None = None) -> DataFrame:
    """Bring a zone's rollups up to date and report what changed in each partition touched.

    Only the partitions of pending dates are replaced, and the dates stay pending until that is
    done.  One row per touched partition with its rows and total before and after.  The
    partitions are a calendar, so the report stays small whatever the number of meters.
    """
    checkpoint_root(spark)
    day = F.to_date("date_str", "yyyyMMdd").cast("timestamp_ntz").alias("reading_date_time")
    pending = pending_dates(spark, zone).select(day).checkpoint()
    touched = _touched_periods(pending)
    before = _partition_totals(spark, f"{zone}/rollups", touched, "before").checkpoint()
    bring_rollups_up_to_date(spark, zone, base)
    after = _partition_totals(spark, f"{zone}/rollups", touched, "after")
    keys = ["grain", *PERIOD_FIELDS]
    both = before.unionByName(after, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in ("rows_before", "rows_after", "total_before", "total_after")])
    return both


def build_rollups(spark: SparkSession, data: DataFrame, store: str) -> None:
    """Full rebuild of the three rollups from one scan of the readings.

    The daily rollup is written first; weekly and monthly are re-aggregated
    from the written daily rows rather than from the readings again.
    """
    write_rollup(rollups.rollup_daily(data), f"{store}/daily", "daily")
    daily = read_rollup(spark, f"{store}/daily", "daily")
    write_rollup(rollups.weekly_from_daily(daily), f"{store}/weekly", "weekly")
    write_rollup(rollups.monthly_from_daily(daily), f"{store}/monthly", "monthly")


def refresh_rollups_incremental(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """After ingesting a landing batch, recompute only the rollup periods it touches.

    The batch is ingested into the business zone; then only the touched daily, weekly and
    monthly partitions are recomputed over the whole zone and replaced.  ``zone`` names an
    existing zone.  One without rollups first gets a full build over the readings so far.
    """
    zone = zone or new_workspace(spark, "refresh")
    base = read_table(spark, root, "readings")
    if not path_exists(spark, f"{zone}/rollups/monthly/_SUCCESS"):
        bring_rollups_up_to_date(spark, zone, base)
    ingest_lines(spark, _lines(spark, root), zone)
    return bring_rollups_up_to_date(spark, zone, base)


def convert_flow_files(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Flatten half-hourly and register flow files into six-column landing files."""
    landing = landing or f"{new_workspace(spark, 'flows')}/landing"
    files = read_table(spark, root, "flow_files")
    return convert_flow_files_frame(spark, files, landing).select(*flows.FLOW_COLUMNS)


def flow_readings(converted: DataFrame) -> DataFrame:
    """Converted flow rows as readings rows (no error code; calendar fields from the time)."""
    return with_calendar(
        converted.withColumn("error_value", F.lit(None).cast("string"))
    ).select(*READING_COLUMNS)


def nightly_refresh(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """The daily workflow: convert flow files, ingest landing files, refresh affected rollups.

    Returns the monthly rollup over the existing readings plus all new rows.
    On the first run (no rollup store yet) the rollups are built once over
    the merged zone; later runs recompute only the periods the new rows
    touch.  Files already in the ledgers are skipped, so a rerun on the same
    inputs changes nothing.  If a run stops before its rollups are written, the next
    one refreshes them although it finds no new files.
    """
    zone = zone or new_workspace(spark, "nightly")
    base = read_table(spark, root, "readings")
    files = read_table(spark, root, "flow_files")
    ledger = f"{zone}/ledger/flows"
    if path_exists(spark, ledger):
        files = files.join(spark.read.parquet(ledger), "file_name", "left_anti")
    flow_id = batch_id_of(files, "flows")
    converted = convert_flow_files_frame(spark, files, f"{zone}/landing/{flow_id}")
    flow_rows = flow_readings(converted)
    write_readings(flow_rows, zone, flow_id)
    record_touched(flow_rows, zone, flow_id)
    files.select("file_name").write.mode("append").parquet(ledger)
    ingest_lines(spark, _lines(spark, root), zone)
    bring_rollups_up_to_date(spark, zone, base)
    return read_rollup(spark, f"{zone}/rollups/monthly", "monthly").select(
        "meter_id", "year", "month", "aggregated_consumption"
    )


def convert_flow_files_frame(spark: SparkSession, files: DataFrame, landing: str) -> DataFrame:
    """Flatten flow files, write them as landing files and return the converted rows."""
    staged = f"{landing}/_converted"
    flows.flatten_flows(files).write.mode("overwrite").parquet(staged)
    converted = spark.read.parquet(staged)
    write_landing(converted, f"{landing}/files")
    return converted


# Equivalent SQL.  The landing lines, normalized: one CTE per step, shared by
# the queries below.
_NORMALIZED_SQL = r"""
l AS (
  SELECT file_name, line_no, landed_at,
         rtrim(CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2)
                    ELSE line END, chr(13)) AS t
  FROM landing_lines
), h AS (
  SELECT file_name,
         CASE WHEN t = 'meter_id;obis_code;reading_time;reading_value;error_code;reading_type' THEN 'six'
              WHEN len(string_split(t, '|')) >= 5 THEN 'pipe'
              WHEN contains(t, ',') AND NOT contains(t, '|') AND NOT contains(t, ';') THEN 'london'
         END AS layout,
         coalesce(lower(trim(string_split(t, ',')[2])) = 'stdortou', false) AS wide
  FROM l WHERE line_no = 1
), r AS (
  SELECT l.file_name, l.line_no, l.landed_at, h.layout,
         CASE h.layout WHEN 'six' THEN string_split(l.t, ';') WHEN 'pipe' THEN string_split(l.t, '|')
                       ELSE string_split(l.t, ',') END AS f,
         h.wide
  FROM l JOIN h ON l.file_name = h.file_name
  WHERE h.layout IS NOT NULL AND length(l.t) > 0 AND (h.layout = 'pipe' OR l.line_no > 1)
), p AS (
  SELECT file_name, line_no, landed_at, layout,
         trim(f[1]) AS meter_id,
         CASE WHEN layout = 'london' THEN '' ELSE trim(f[2]) END AS obis_code,
         CASE WHEN layout <> 'london' THEN trim(f[3]) WHEN wide THEN trim(f[3]) ELSE trim(f[2]) END AS tm,
         CASE WHEN layout <> 'london' THEN trim(f[4]) WHEN wide THEN trim(f[4]) ELSE trim(f[3]) END AS v,
         CASE WHEN layout = 'six' THEN trim(f[5]) END AS e6,
         CASE layout WHEN 'six' THEN trim(f[6]) WHEN 'pipe' THEN trim(f[5]) ELSE 'INT' END AS reading_type
  FROM r
), q AS (
  SELECT *,
    CASE WHEN layout <> 'london' THEN
           CASE WHEN regexp_full_match(tm, '[0-9]{10}24[0-9]{4}') AND CAST(substr(tm, 15, 2) AS INT) < 60
                THEN try_strptime(substr(tm, 1, 10) || substr(tm, 13, 4), '%Y%m%d%H%M%S') END
         ELSE
           CASE WHEN regexp_full_match(tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?')
                     AND CAST(substr(tm, 18, 2) AS INT) < 60
                THEN try_strptime(substr(tm, 1, 19), '%Y-%m-%d %H:%M:%S')
                     + to_microseconds(CAST(rpad(substr(coalesce(nullif(substr(tm, 21), ''), '0'), 1, 6), 6, '0') AS BIGINT))
           END
    END AS ts,
    CASE WHEN isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS val
  FROM p
), batch AS (
  SELECT file_name, line_no, landed_at, layout, meter_id, obis_code, ts AS reading_date_time,
         val AS reading_value,
         CASE WHEN layout = 'six' THEN nullif(e6, '')
              WHEN layout = 'pipe' AND length(v) > 0 AND val IS NULL THEN v END AS error_value,
         reading_type,
         CAST(weekofyear(ts) AS INTEGER) AS week_of_year, CAST(day(ts) AS INTEGER) AS day_of_month,
         CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
         CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
         strftime(ts, '%Y%m%d') AS date_str
  FROM q
)"""

_BATCH_SELECT = """
SELECT file_name, line_no, meter_id, obis_code, reading_date_time, reading_value, error_value,
       reading_type, week_of_year, day_of_month, month, year, hour, minute, date_str
FROM batch"""

INGEST_DEFAULT_LAYOUT_SQL = f"WITH {_NORMALIZED_SQL}{_BATCH_SELECT} WHERE layout IN ('six', 'pipe')"
INGEST_LONDON_LAYOUT_SQL = f"WITH {_NORMALIZED_SQL}{_BATCH_SELECT} WHERE layout = 'london'"
INGEST_LANDING_BATCH_SQL = f"WITH {_NORMALIZED_SQL}{_BATCH_SELECT}"

INGEST_LATE_READINGS_SQL = f"""
WITH {_NORMALIZED_SQL}
SELECT reading_type, date_str, count(*) AS rows_added,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(reading_date_time)) / 86400000000.0)) AS INTEGER)
         AS oldest_lag_days
FROM batch GROUP BY 1, 2
"""

AFFECTED_DATES_SQL = f"""
WITH {_NORMALIZED_SQL},
d AS (SELECT DISTINCT CAST(strptime(date_str, '%Y%m%d') AS DATE) AS d FROM batch WHERE date_str IS NOT NULL),
w AS (SELECT 'week' AS grain, unnest(generate_series(
        CAST(date_trunc('week', d) AS TIMESTAMP), CAST(date_trunc('week', d) AS TIMESTAMP) + INTERVAL 6 DAY,
        INTERVAL 1 DAY)) AS day FROM d),
m AS (SELECT 'month' AS grain, unnest(generate_series(
        CAST(date_trunc('month', d) AS TIMESTAMP), CAST(last_day(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS day FROM d)
SELECT DISTINCT grain, strftime(day, '%Y%m%d') AS date_str FROM (SELECT * FROM w UNION ALL SELECT * FROM m)
"""

_MERGED_SQL = """
merged AS (
  SELECT meter_id, reading_date_time, reading_value FROM readings
  UNION ALL SELECT meter_id, reading_date_time, reading_value FROM batch
)"""

REFRESH_ROLLUPS_INCREMENTAL_SQL = f"""
WITH {_NORMALIZED_SQL}, {_MERGED_SQL},
td AS (SELECT DISTINCT strftime(reading_date_time, '%Y%m%d') AS date_str FROM batch WHERE reading_date_time IS NOT NULL),
tw AS (SELECT DISTINCT year(reading_date_time) AS y, weekofyear(reading_date_time) AS w FROM batch
       WHERE reading_date_time IS NOT NULL),
tm AS (SELECT DISTINCT year(reading_date_time) AS y, month(reading_date_time) AS m FROM batch
       WHERE reading_date_time IS NOT NULL),
x AS (SELECT meter_id, reading_value, strftime(reading_date_time, '%Y%m%d') AS date_str,
             year(reading_date_time) AS y, weekofyear(reading_date_time) AS w, month(reading_date_time) AS m
      FROM merged WHERE reading_date_time IS NOT NULL)
SELECT 'daily' AS grain, meter_id, date_str, CAST(NULL AS INTEGER) AS year,
       CAST(NULL AS INTEGER) AS week_of_year, CAST(NULL AS INTEGER) AS month,
       sum(reading_value) AS aggregated_consumption
FROM x WHERE date_str IN (SELECT date_str FROM td) GROUP BY meter_id, date_str
UNION ALL
SELECT 'weekly', meter_id, NULL, CAST(y AS INTEGER), CAST(w AS INTEGER), CAST(m AS INTEGER), sum(reading_value)
FROM x WHERE (y, w) IN (SELECT (y, w) FROM tw) GROUP BY meter_id, y, w, m
UNION ALL
SELECT 'monthly', meter_id, NULL, CAST(y AS INTEGER), NULL, CAST(m AS INTEGER), sum(reading_value)
FROM x WHERE (y, m) IN (SELECT (y, m) FROM tm) GROUP BY meter_id, y, m
"""

_FLOWS_SQL = r"""
ff AS (
  SELECT file_name, string_split(replace(body, chr(13), ''), chr(10)) AS parts FROM flow_files
), fh AS (
  SELECT file_name, parts, len(parts) - CASE WHEN parts[-1] = '' THEN 1 ELSE 0 END AS n,
         upper(trim(string_split(parts[1], '|')[2])) AS h1, upper(trim(string_split(parts[1], '|')[3])) AS h2
  FROM ff
), fk AS (
  SELECT file_name, n, parts,
         CASE WHEN starts_with(h1, 'D0275') THEN 'D0275' WHEN starts_with(h1, 'D0010') THEN 'D0010'
              WHEN starts_with(h2, 'D0275') THEN 'D0275' WHEN starts_with(h2, 'D0010') THEN 'D0010' END AS flow
  FROM fh
), fl AS (
  SELECT file_name, flow, n, unnest(parts) AS line, unnest(range(1, len(parts) + 1)) AS line_no
  FROM fk WHERE flow IS NOT NULL
), fr AS (
  SELECT file_name, flow, line_no, trim(f[1]) AS code, trim(f[2]) AS f1, trim(f[3]) AS f2, trim(f[4]) AS f3
  FROM (SELECT *, string_split(line, '|') AS f FROM fl WHERE line_no > 1 AND line_no < n)
), fa AS (
  SELECT *,
    sum(CASE WHEN (flow = 'D0275' AND code = '25B') OR (flow = 'D0010' AND code = '026') THEN 1 ELSE 0 END)
      OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS parent,
    sum(CASE WHEN flow = 'D0275' AND code = '26B' THEN 1 ELSE 0 END)
      OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS day_block
  FROM fr
), fb AS (
  SELECT *,
    last_value(CASE WHEN flow = 'D0275' AND code = '25B' THEN f1 END IGNORE NULLS)
      OVER (PARTITION BY file_name, parent ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS meter,
    last_value(CASE WHEN flow = 'D0275' AND code = '25B' THEN
                 CASE WHEN starts_with(f2, 'R') THEN '3.8.0' ELSE '1.8.0' END END IGNORE NULLS)
      OVER (PARTITION BY file_name, parent ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS obis,
    last_value(CASE WHEN flow = 'D0010' AND code = '028' THEN f1 END IGNORE NULLS)
      OVER (PARTITION BY file_name, parent ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS prefix,
    last_value(CASE WHEN flow = 'D0275' AND code = '26B' AND regexp_full_match(f1, '[0-9]{8}')
                    THEN try_strptime(f1, '%Y%m%d') END IGNORE NULLS)
      OVER (PARTITION BY file_name, parent, day_block ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS day,
    sum(CASE WHEN flow = 'D0275' AND code = '27B' THEN 1 ELSE 0 END)
      OVER (PARTITION BY file_name, parent, day_block ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS k
  FROM fa
), converted AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
    CASE WHEN flow = 'D0275' THEN meter ELSE prefix || f1 END AS meter_id,
    CASE WHEN flow = 'D0275' THEN obis ELSE '' END AS obis_code,
    CASE WHEN flow = 'D0275' THEN day + to_minutes(CAST(30 * (k - 1) AS BIGINT))
         WHEN regexp_full_match(f2, '[0-9]{14}') AND CAST(substr(f2, 13, 2) AS INT) < 60
         THEN try_strptime(f2, '%Y%m%d%H%M%S') END AS reading_date_time,
    CASE WHEN isfinite(TRY_CAST(CASE WHEN flow = 'D0275' THEN f2 ELSE f3 END AS DOUBLE))
         THEN TRY_CAST(CASE WHEN flow = 'D0275' THEN f2 ELSE f3 END AS DOUBLE) END AS reading_value,
    CASE WHEN flow = 'D0275' THEN 'INT' ELSE 'AGG' END AS reading_type
  FROM fb WHERE (flow = 'D0275' AND code = '27B') OR (flow = 'D0010' AND code = '029')
)"""

CONVERT_FLOW_FILES_SQL = f"WITH {_FLOWS_SQL} SELECT * FROM converted"

NIGHTLY_REFRESH_SQL = f"""
WITH {_NORMALIZED_SQL}, {_FLOWS_SQL},
everything AS (
  SELECT meter_id, reading_date_time, reading_value FROM readings
  UNION ALL SELECT meter_id, reading_date_time, reading_value FROM batch
  UNION ALL SELECT meter_id, reading_date_time, reading_value FROM converted
)
SELECT meter_id, CAST(year(reading_date_time) AS INTEGER) AS year,
       CAST(month(reading_date_time) AS INTEGER) AS month, sum(reading_value) AS aggregated_consumption
FROM everything WHERE reading_date_time IS NOT NULL GROUP BY 1, 2, 3
"""


def rollup_consistency(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Totals per meter and calendar year from the stored rollups beside those of the readings.

    A row whose four totals differ points at a rollup partition that went stale.  The
    check only reads ``zone``, with the readings of ``root`` as its base.  Without a zone it
    checks a fresh set of rollups over these readings.
    """
    base = read_table(spark, root, "readings")
    if zone is None:
        zone = new_workspace(spark, "consistency")
        build_rollups(spark, base, f"{zone}/rollups")
    year = {"daily": F.year(F.to_date("date_str", "yyyyMMdd")), "weekly": F.col("year"), "monthly": F.col("year")}
    out = read_business(spark, zone, base=base).where("reading_date_time IS NOT NULL").groupBy(
        "meter_id", F.year("reading_date_time").alias("year")).agg(F.sum("reading_value").alias("readings_total"))
    for grain in GRAINS:
        totals = read_rollup(spark, f"{zone}/rollups/{grain}", grain).groupBy(
            "meter_id", year[grain].alias("year")).agg(F.sum("aggregated_consumption").alias(f"{grain}_total"))
        out = out.join(totals, ["meter_id", "year"], "full")
    return out


ROLLUP_CONSISTENCY_SQL = """
WITH t AS (
  SELECT meter_id, CAST(year(reading_date_time) AS INTEGER) AS year, sum(reading_value) AS s
  FROM readings WHERE reading_date_time IS NOT NULL GROUP BY 1, 2
)
SELECT meter_id, year, s AS readings_total, s AS daily_total, s AS weekly_total, s AS monthly_total FROM t
"""


QUARANTINE_LANDING_READINGS_SQL = f"""
WITH {_NORMALIZED_SQL}, checked AS (
  SELECT b.file_name, b.line_no, list_filter([
    CASE WHEN coalesce(meter_id, '') = '' THEN 'meter_id' END,
    CASE WHEN reading_date_time IS NULL THEN 'reading_date_time' END,
    CASE WHEN reading_value IS NULL AND reading_type IS DISTINCT FROM 'ERR' THEN 'reading_value' END,
    CASE WHEN coalesce(reading_type NOT IN ('INT', 'AGG', 'ERR'), true) THEN 'reading_type' END
  ], lambda x: x IS NOT NULL) AS faults
  FROM batch b
)
SELECT c.file_name, c.line_no, l.line, c.faults FROM checked c
JOIN (SELECT DISTINCT file_name, line_no, line FROM landing_lines) l
  ON c.file_name = l.file_name AND c.line_no = l.line_no
WHERE len(c.faults) > 0
"""

LATE_DATA_BACKFILL_REPORT_SQL = f"""
WITH {_NORMALIZED_SQL},
days AS (SELECT DISTINCT CAST(reading_date_time AS DATE) AS d FROM readings WHERE reading_date_time IS NOT NULL),
b AS (
  SELECT file_name, strftime(reading_date_time, '%Y%m%d') AS day,
         strftime(reading_date_time, '%Y') || '-W' || printf('%02d', weekofyear(reading_date_time)) AS week,
         strftime(reading_date_time, '%Y-%m') AS month
  FROM batch
), k AS (
  SELECT file_name,
         CASE WHEN day IN (SELECT strftime(d, '%Y%m%d') FROM days) THEN day END AS day,
         CASE WHEN week IN (SELECT strftime(d, '%Y') || '-W' || printf('%02d', weekofyear(d)) FROM days) THEN week END AS week,
         CASE WHEN month IN (SELECT strftime(d, '%Y-%m') FROM days) THEN month END AS month
  FROM b
), report AS (
  SELECT file_name, count(*) AS n, count(day) AS nd, count(week) AS nw, count(month) AS nm,
         list_sort(list(DISTINCT day) FILTER (day IS NOT NULL)) AS d,
         list_sort(list(DISTINCT week) FILTER (week IS NOT NULL)) AS w,
         list_sort(list(DISTINCT month) FILTER (month IS NOT NULL)) AS m
  FROM k GROUP BY 1
)
SELECT f.file_name, coalesce(n, 0) AS reading_count, coalesce(nd, 0) AS late_daily, coalesce(nw, 0) AS late_weekly,
       coalesce(nm, 0) AS late_monthly, coalesce(d, []) AS daily_partitions, coalesce(w, []) AS weekly_partitions,
       coalesce(m, []) AS monthly_partitions
FROM (SELECT DISTINCT file_name FROM landing_lines) f LEFT JOIN report r ON f.file_name = r.file_name
"""
