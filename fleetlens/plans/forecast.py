"""Learned models over a folder's landed trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import capacity as cap
from fleetlens.operators import forecast as fc
from fleetlens.plans import capacity
from fleetlens.plans.defaults import AS_OF
from fleetlens.sources.tables import read_table


def metric_anomaly_detection(spark: SparkSession, root: str,
                             train_until: dt.date = AS_OF - dt.timedelta(days=1),
                             threshold: float = 4.0) -> DataFrame:
    """Item-hours from ``train_until`` on that break their series' learned hourly pattern."""
    hours = cap.metric_hours(cap.latest_trends(read_table(spark, root, "trend_loads")),
                             capacity.item_catalog(spark, root))
    return fc.metric_anomalies(hours, train_until, threshold)


def learned_capacity_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Days to full per volume from a fleet-wide growth model."""
    return fc.learned_fill_forecast(capacity.filesystem_daily(spark, root), as_of)
