"""Hourly forecasting: stored-run lookups, profile baselines, a global model and scoring.

The global forecaster follows the shape of a shared probabilistic model: one
regression fitted across many meters on scale-free features (each meter's
series divided by ``1 + its mean``).  It is trained as it is used: for a number of
past weeks, features are computed from what was known when the week began.  The 0.9
quantile comes from the errors in the last of these weeks, which the regression has
not seen.  Lags are at least one horizon long (168 and 336 hours),
so a whole week is predicted in one pass from known history.  Features come
from window functions over each meter's gap-free hourly grid, which holds at
most one row per hour of the window, so no meter's group grows with its
reading rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.functions.calendar import add_hours, hour_floor, iso_weekday, ts_literal
from loadcurve.operators.joins import bounded_broadcast
from loadcurve.operators.series import COVARIATES, weather_hourly_means
from loadcurve.operators.selection import time_window

TimeLike = str | datetime | date
HORIZON = 168
LAGS = (168, 336)


# ---------------------------------------------------------------- stored runs


def forecast_lookup(forecast: DataFrame, first: str, last: str) -> DataFrame:
    """Stored forecast rows for an inclusive text range of meter ids, every run included."""
    return forecast.where(F.col("meter_id").between(F.lit(first), F.lit(last))).select(
        "meter_id", "datetime", "consumption"
    )


def read_forecast_run(forecast: DataFrame, start: TimeLike | None = None) -> DataFrame:
    """Rows of one run, or by default each meter's latest run."""
    cols = ["meter_id", "datetime", "consumption", "forecast_start"]
    if start is not None:
        return forecast.where(F.col("forecast_start") == F.to_date(F.lit(str(start)[:10]))).select(*cols)
    latest = forecast.groupBy("meter_id").agg(F.max("forecast_start").alias("forecast_start"))
    return forecast.join(latest, ["meter_id", "forecast_start"], "left_semi").select(*cols)


# ---------------------------------------------------------------- profiles


def horizon_grid(origins: DataFrame, hours: int = HORIZON) -> DataFrame:
    """``hours`` consecutive hours per meter from its ``origin`` (inclusive)."""
    return origins.select(
        "meter_id",
        F.explode(
            F.sequence("origin", add_hours("origin", hours - 1), F.expr("INTERVAL 1 HOUR"))
        ).alias("datetime"),
    )


def profile_forecast(history: DataFrame, end: TimeLike, forecast_days: int = 7,
                     quantile: float = 0.9) -> DataFrame:
    """Exact ``quantile`` of each meter's history at the same weekday and hour, for each horizon hour.

    ``percentile`` interpolates linearly between order statistics.  Each
    (meter, weekday, hour) cell holds one value per week of history.
    """
    cells = history.groupBy(
        "meter_id", iso_weekday("datetime").alias("weekday"), F.hour("datetime").alias("hour")
    ).agg(F.percentile("consumption", quantile).alias("consumption"))
    origins = history.select("meter_id").distinct().withColumn("origin", ts_literal(end))
    grid = horizon_grid(origins, forecast_days * 24).select(
        "meter_id", "datetime",
        iso_weekday("datetime").alias("weekday"), F.hour("datetime").alias("hour"),
    )
    return grid.join(cells, ["meter_id", "weekday", "hour"], "left").select(
        "meter_id", "datetime", "consumption"
    )


def hour_of_week_profile_approx(hourly: DataFrame, quantile: float = 0.9) -> DataFrame:
    """A 0.9-quantile value per meter, weekday (1 = Monday) and hour of day.

    The pick is the sample value whose rank (the count of values at or below
    it, ties included) is nearest ``quantile * n``, so the result is always a
    value of the cell and its rank is as close to the target as the sample
    allows.  A cell holds one hourly sum per week of history, so it is
    bounded by the calendar: the per-cell window sorts at most a few hundred
    values whatever the reading rate, and the pick runs as an aggregate on
    the window's partitioning.  Hours whose sum is NULL are left out.
    """
    cell = ["meter_id", "weekday", "hour"]
    sample = hourly.where(F.col("consumption").isNotNull()).select(
        "meter_id",
        iso_weekday("datetime").cast("int").alias("weekday"),
        F.hour("datetime").alias("hour"),
        "consumption",
    )
    by_cell = Window.partitionBy(*cell)
    at_or_below = by_cell.orderBy("consumption").rangeBetween(Window.unboundedPreceding, 0)
    ranked = sample.select(
        *cell, "consumption",
        F.count(F.lit(1)).over(by_cell).alias("n"),
        F.count(F.lit(1)).over(at_or_below).alias("le"),
    )
    gap = F.abs(F.col("le") - F.col("n") * quantile)
    return ranked.groupBy(*cell).agg(
        F.first("n").alias("n"),
        F.min_by("consumption", F.struct(gap, F.col("consumption"))).alias("q90"),
    )


# ---------------------------------------------------------------- evaluation


def evaluate_forecast(forecast: DataFrame, actual_hourly: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Error, pinball loss and coverage per meter and forecast run.

    ``actual_hourly`` is (meter_id, datetime, consumption) with NULL sums
    already left out; forecast hours without an actual do not count.
    """
    a = actual_hourly.where(F.col("consumption").isNotNull()).select(
        "meter_id", "datetime", F.col("consumption").alias("a")
    )
    pairs = forecast.select("meter_id", "datetime", "forecast_start", F.col("consumption").alias("f")).join(
        a, ["meter_id", "datetime"], "inner"
    )
    diff = F.col("a") - F.col("f")
    loss = F.when(diff >= 0, quantile * diff).otherwise((quantile - 1) * diff)
    return pairs.groupBy("meter_id", "forecast_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(loss).alias("pinball"),
        F.avg(F.when(F.col("a") <= F.col("f"), 1.0).otherwise(0.0)).alias("coverage"),
    )


def forecast_span(forecast: DataFrame) -> tuple[datetime, datetime] | None:
    """First and last forecast hour, to prune the readings scanned for actuals."""
    row = forecast.agg(F.min("datetime").alias("lo"), F.max("datetime").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"] + timedelta(hours=1)


def actual_hourly(readings: DataFrame, start: TimeLike | None = None,
                  end: TimeLike | None = None) -> DataFrame:
    df = time_window(readings.where(F.col("reading_type") == "INT"), start, end)
    return (
        df.where(F.col("reading_value").isNotNull())
        .groupBy("meter_id", hour_floor("reading_date_time").alias("datetime"))
        .agg(F.sum("reading_value").alias("consumption"))
    )


# ---------------------------------------------------------------- global model


@dataclass(frozen=True)
class Forecaster:
    """A fitted global model, its residual quantiles and the weather means used for missing hours."""

    pipeline: PipelineModel
    offsets: dict[float, float]
    fill: dict[str, float]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        params = [("quantile", str(q), float(o)) for q, o in self.offsets.items()]
        params += [("fill", c, float(v)) for c, v in self.fill.items()]
        spark.createDataFrame(params, "kind string, name string, value double").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{path}/offsets")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forecaster:
        pipe = PipelineModel.load(f"{path}/pipeline")
        rows = spark.read.parquet(f"{path}/offsets").collect()
        offsets = {float(r["name"]): r["value"] for r in rows if r["kind"] == "quantile"}
        fill = {r["name"]: r["value"] for r in rows if r["kind"] == "fill"}
        return Forecaster(pipe, offsets, fill)


FEATURES = ["lag168", "lag336", "how_mean", "vol"]


def _unknown_hours(hours: DataFrame, target: bool) -> DataFrame:
    return hours.select("meter_id", "datetime", F.lit(None).cast("double").alias("y"), F.lit(target).alias("target"))


def model_frame(series: DataFrame, weather: DataFrame | None, targets: DataFrame | None = None,
                first_target: TimeLike | None = None) -> DataFrame:
    """Scale-free features for every history hour, or for the ``targets`` hours only.

    ``series`` is a gap-free hourly history per meter.  ``targets`` (meter_id,
    datetime) are hours to predict; hours between the end of a meter's history
    and its first target are added so that the lags stay aligned.  When no target
    lies before ``first_target``, only the hours that its lags reach are lined up.
    """
    recent = series
    if first_target is not None:
        recent = series.where(F.col("datetime") >= add_hours(ts_literal(first_target), -max(LAGS)))
    grid = recent.select("meter_id", "datetime", F.col("consumption").alias("y"), F.lit(False).alias("target"))
    if targets is not None:
        last = series.groupBy("meter_id").agg(F.max("datetime").alias("last"))
        first = targets.groupBy("meter_id").agg(F.min("datetime").alias("first_target"))
        gap = last.join(first, "meter_id").where(
            F.col("first_target") > add_hours("last", 1)
        ).select(
            "meter_id",
            F.explode(
                F.sequence(add_hours("last", 1), add_hours("first_target", -1), F.expr("INTERVAL 1 HOUR"))
            ).alias("datetime"),
        )
        grid = grid.unionByName(_unknown_hours(gap, False)).unionByName(_unknown_hours(targets, True))

    stats = series.groupBy("meter_id").agg(
        (1.0 + F.avg("consumption")).alias("scale"),
        F.coalesce(F.stddev_pop("consumption"), F.lit(0.0)).alias("spread"),
    )
    how = series.groupBy(
        "meter_id", iso_weekday("datetime").alias("wd"), F.hour("datetime").alias("hr")
    ).agg(F.avg("consumption").alias("how_mean"))

    w = Window.partitionBy("meter_id").orderBy("datetime")
    framed = grid.select(
        "*",
        *[F.lag("y", lag).over(w).alias(f"lag{lag}") for lag in LAGS],
        iso_weekday("datetime").alias("wd"),
        F.hour("datetime").alias("hr"),
    )
    if targets is not None:
        framed = framed.where(F.col("target"))
    else:
        framed = framed.where(F.col("lag336").isNotNull() | F.col("lag168").isNotNull())
    framed = framed.join(stats, "meter_id", "left").join(how, ["meter_id", "wd", "hr"], "left")
    s = F.col("scale")
    base = F.coalesce(F.col("how_mean"), s - 1.0)
    out = framed.select(
        "meter_id", "datetime", "scale",
        F.greatest(F.col("spread") / s, F.lit(0.01)).alias("vol"),
        (F.col("y") / s).alias("label"),
        (F.coalesce("lag168", base) / s).alias("lag168"),
        (F.coalesce("lag336", "lag168", base) / s).alias("lag336"),
        (base / s).alias("how_mean"),
        (F.col("wd") - 1).cast("double").alias("weekday_idx"),
        F.col("hr").cast("double").alias("hour_idx"),
    )
    if weather is not None:
        cov = bounded_broadcast(weather_hourly_means(weather))
        out = out.join(cov, "datetime", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(c) for c in COVARIATES])
    return out


ORIGIN_MARK = "@"


def frame_at_origins(series: DataFrame, observed: DataFrame, weather: DataFrame | None,
                     origins: list[datetime], hours: int = HORIZON) -> DataFrame:
    """Features and labels of the ``hours`` after each origin, as a forecast made then would see them.

    ``series`` is the gap-free history and ``observed`` the hours that have a value; hours
    without one are no labels.  A meter as of an origin is a series of its own: its scale,
    spread and profile come from earlier hours only.  The rows carry their ``origin``.
    """
    moments = F.explode(F.array(*[ts_literal(o) for o in origins]))
    name = F.concat_ws(ORIGIN_MARK, "meter_id", F.date_format("origin", "yyyyMMddHH")).alias("meter_id")
    history = series.withColumn("origin", moments).where("datetime < origin")
    past = history.select(name, "datetime", "consumption")
    targets = horizon_grid(history.select(name, "origin").distinct(), hours)
    labels = observed.where("consumption IS NOT NULL").withColumn("origin", moments).where(
        (F.col("datetime") >= F.col("origin")) & (F.col("datetime") < add_hours("origin", hours))
    ).select(name, "datetime", "origin", F.col("consumption").alias("actual"))
    return model_frame(past, weather, targets).join(labels, ["meter_id", "datetime"]).withColumn(
        "label", F.col("actual") / F.col("scale"))


def _design_columns(frame: DataFrame, fill: dict[str, float]) -> DataFrame:
    """Weather gaps filled with training means; weekday and hour of day as indicator columns."""
    cols = [F.coalesce(F.col(c), F.lit(fill.get(c, 0.0))).alias(f"{c}_f") for c in COVARIATES]
    cols += [(F.col("weekday_idx") == i).cast("double").alias(f"wd_{i}") for i in range(7)]
    cols += [(F.col("hour_idx") == h).cast("double").alias(f"hr_{h}") for h in range(24)]
    return frame.select("*", *cols)


DESIGN = (
    FEATURES
    + [f"{c}_f" for c in COVARIATES]
    + [f"wd_{i}" for i in range(7)]
    + [f"hr_{h}" for h in range(24)]
)


def fit_forecaster(frame: DataFrame, held_out: DataFrame, quantiles: tuple[float, ...] = (0.9,),
                   reg: float = 0.01) -> Forecaster:
    """Fit the global regression on ``frame`` and the quantiles of its errors on ``held_out``.

    The regression uses the normal-equation solver (one pass over the frame
    for a few dozen features).  Its errors on rows it was fitted to would be too small,
    so the quantiles come from other weeks.  Errors are measured in units of each meter's own relative spread
    (``vol``, from its history), so one quantile offset fits quiet and
    volatile meters alike, including meters outside the training sample.
    """
    train = frame.where(F.col("label").isNotNull())
    means = train.agg(*[F.avg(c).alias(c) for c in COVARIATES]).first()
    fill = {c: float(means[c]) if means[c] is not None else 0.0 for c in COVARIATES}
    assembler = VectorAssembler(inputCols=DESIGN, outputCol="features", handleInvalid="keep")
    lr = LinearRegression(
        featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, solver="normal"
    )
    designed = _design_columns(train, fill)
    pipeline = Pipeline(stages=[assembler, lr]).fit(designed)
    unseen = _design_columns(held_out.where(F.col("label").isNotNull()), fill)
    resid = pipeline.transform(unseen).select(
        ((F.col("label") - F.col("prediction")) / F.col("vol")).alias("r")
    )
    qs = list(quantiles)
    values = resid.agg(F.percentile_approx("r", qs, 10_000).alias("q")).first()["q"]
    return Forecaster(pipeline, dict(zip(qs, values)), fill)


def predict(model: Forecaster, frame: DataFrame, quantile: float = 0.9) -> DataFrame:
    """The ``quantile`` forecast in kWh: finite and never negative."""
    offset = float(model.offsets[quantile])
    scored = model.pipeline.transform(_design_columns(frame, model.fill))
    value = (F.col("prediction") + F.lit(offset) * F.col("vol")) * F.col("scale")
    clean = F.when(F.isnan(value) | value.isNull(), F.lit(0.0)).otherwise(F.greatest(value, F.lit(0.0)))
    return scored.select("meter_id", "datetime", clean.alias("consumption"))


# ---------------------------------------------------------------- model output


def unpack_forecast(predictions: DataFrame, start: TimeLike | None = None,
                    quantile: str = "0.9") -> DataFrame:
    """Turn quantile arrays into ``(meter_id, datetime, consumption)`` rows.

    ``predictions`` holds ``meter_id``, ``quantiles`` (map of quantile text
    to an hourly array) and, unless ``start`` is given, a per-row ``start``
    hour.  The k-th value (0-based) is the forecast for ``start + k`` hours.
    """
    origin = ts_literal(start) if start is not None else F.col("start")
    values = F.element_at(F.col("quantiles"), F.lit(quantile))
    return predictions.select(
        "meter_id", origin.alias("origin"), F.posexplode(values).alias("k", "consumption")
    ).select("meter_id", add_hours("origin", F.col("k")).alias("datetime"), "consumption")
