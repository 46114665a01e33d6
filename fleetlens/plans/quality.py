"""Data-quality checks over the landed tables and marts of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import quality as q
from fleetlens.plans import capacity
from fleetlens.plans.defaults import AS_OF
from fleetlens.plans.marts import build_marts
from fleetlens.session import new_work_dir
from fleetlens.sources.sinks import VersionedStore
from fleetlens.sources.tables import read_table


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows without an average value."""
    return q.check_not_null(capacity.metric_hours(spark, root), "value_avg", ["itemid", "clock_epoch"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Item ids listed more than once in the catalog."""
    return q.check_unique(capacity.item_catalog(spark, root), "itemid")


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (host, filesystem, day) in the daily table."""
    return q.check_unique_combination(capacity.filesystem_daily(spark, root), ["host", "filesystem", "day"])


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Daily last values outside 0-100 percent."""
    return q.check_range(capacity.filesystem_daily(spark, root), "pct_used_last", 0.0, 100.0,
                         keys=["host", "hostid", "filesystem", "day"])


def check_values(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Headroom statuses outside the five known values."""
    return q.check_values(capacity.host_headroom(spark, root, as_of), "status", q.HEADROOM_STATUSES)


def quality_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The thirty declared checks over the landed tables and freshly built marts."""
    landed = capacity.land_items(spark, root)
    trends = read_table(spark, root, "trend_loads")
    store = VersionedStore(spark, new_work_dir(spark, "quality_report"))
    marts = build_marts(landed, trends, as_of, store)
    tables = {"trend_loads": trends, "land_items": landed, **marts.tables}
    return q.quality_report(tables)
