"""Spike and dip flags of scored days and their importance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def anomaly_flag(consumption: str = "consumption", lower: str = "yhat_lower",
                 upper: str = "yhat_upper") -> Column:
    """1 strictly above the band, -1 strictly below it, else 0.

    A value on a bound is inside, and so is any comparison with NULL.
    """
    c, lo, hi = F.col(consumption), F.col(lower), F.col(upper)
    return (
        F.when(F.coalesce(c > hi, F.lit(False)), F.lit(1))
        .when(F.coalesce(c < lo, F.lit(False)), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def anomaly_importance(flag: Column, consumption: str = "consumption",
                       lower: str = "yhat_lower", upper: str = "yhat_upper") -> Column:
    """Distance beyond the band relative to the day's consumption.

    0 inside the band; NULL for a flagged day with zero consumption.
    """
    c, lo, hi = F.col(consumption), F.col(lower), F.col(upper)
    return (
        F.when(flag == 1, F.try_divide(c - hi, c))
        .when(flag == -1, F.try_divide(lo - c, c))
        .otherwise(F.lit(0.0))
    )
