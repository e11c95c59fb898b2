"""Tariffs for cost reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class Tariff:
    """Cost per kWh as ``rate x multiplier``.

    The anomaly and forecast dashboards price at 0.11 per kWh with a
    multiplier of 10; the weather dashboard prices at 0.11 with none.
    """

    rate: float = 0.11
    multiplier: float = 1.0

    def cost(self, kwh: Column) -> Column:
        return kwh * self.rate * self.multiplier


DASHBOARD = Tariff(rate=0.11, multiplier=10.0)
WEATHER_DASHBOARD = Tariff(rate=0.11, multiplier=1.0)
