"""Full rebuild of the capacity marts from landed items and trends."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fleetlens.operators import capacity as cap
from fleetlens.plans.defaults import TREND_WINDOW_DAYS
from fleetlens.sources.sinks import VersionedStore

MART_NAMES = ("item_catalog", "metric_hours", "filesystem_daily", "host_headroom", "fleet_daily")


@dataclass
class BuiltMarts:
    """The rebuilt tables by name, and the staged folder of each when a store was given."""
    tables: dict[str, DataFrame]
    staged: dict[str, str] = field(default_factory=dict)


def build_marts(landed_items: DataFrame, trends: DataFrame, as_of: dt.date,
                store: VersionedStore | None = None, version: str | None = None,
                window_days: int = TREND_WINDOW_DAYS) -> BuiltMarts:
    """Catalog, hourly, daily, headroom and fleet tables, always rebuilt in full.

    With a ``store``, each table is written as a staged (unpublished)
    version and read back, so the later tables and the checks reuse it
    instead of recomputing it, and a lost executor only repeats one stage.
    """
    def keep(name: str, df: DataFrame) -> DataFrame:
        if store is None:
            return df
        path = store.stage(df, name, version)
        staged[name] = path
        return df.sparkSession.read.parquet(path)

    staged: dict[str, str] = {}
    catalog = keep("item_catalog", cap.item_catalog(landed_items))
    hours = keep("metric_hours", cap.metric_hours(cap.latest_trends(trends), catalog))
    daily = keep("filesystem_daily", cap.filesystem_daily(hours))
    forecast = cap.volume_forecast(cap.volume_growth(daily, as_of, window_days), as_of)
    headroom = keep("host_headroom", cap.host_headroom(forecast))
    fleet = keep("fleet_daily", cap.fleet_daily(cap.host_worst_daily(daily)))
    return BuiltMarts({"item_catalog": catalog, "metric_hours": hours, "filesystem_daily": daily,
                       "host_headroom": headroom, "fleet_daily": fleet}, staged)
