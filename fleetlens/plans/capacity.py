"""Capacity marts computed from a folder of tables (``root``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import capacity as cap
from fleetlens.operators import relations, summaries, utilization
from fleetlens.plans.defaults import AS_OF, LOADED_AT, MIN_SEVERITY, TREND_WINDOW_DAYS
from fleetlens.session import new_work_dir
from fleetlens.sources import ingest
from fleetlens.sources.tables import read_table


def land_items(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Enabled numeric items of the export, flattened into the landed item table."""
    return ingest.land_items(ingest.select_items(read_table(spark, root, "metric_items")), loaded_at)


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Parsed item catalog over the landed items."""
    return cap.item_catalog(land_items(spark, root))


def latest_trends(spark: SparkSession, root: str) -> DataFrame:
    """Latest copy of every landed item-hour."""
    return cap.latest_trends(read_table(spark, root, "trend_loads"))


def metric_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of catalogued items."""
    return cap.metric_hours(latest_trends(spark, root), item_catalog(spark, root))


def filesystem_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily percent-used per volume; only filesystem series are shuffled."""
    return cap.filesystem_daily_from_trends(read_table(spark, root, "trend_loads"), item_catalog(spark, root))


def volume_growth(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                  window_days: int = TREND_WINDOW_DAYS) -> DataFrame:
    """Trailing-window growth per volume; only the window's trends are read."""
    since = as_of - dt.timedelta(days=window_days)
    daily = cap.filesystem_daily_from_trends(read_table(spark, root, "trend_loads"),
                                             item_catalog(spark, root), since)
    return cap.volume_growth(daily, as_of, window_days)


def volume_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    window_days: int = TREND_WINDOW_DAYS) -> DataFrame:
    return cap.volume_forecast(volume_growth(spark, root, as_of, window_days), as_of)


def host_headroom(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                  window_days: int = TREND_WINDOW_DAYS) -> DataFrame:
    """Which volumes are filling up, and how fast: one row per volume."""
    return cap.host_headroom(volume_forecast(spark, root, as_of, window_days))


def headroom_watchlist(spark: SparkSession, root: str, as_of: dt.date = AS_OF, k: int = 20) -> DataFrame:
    """The k volumes that will fill up first."""
    return cap.headroom_watchlist(volume_forecast(spark, root, as_of), k)


def volume_fill_calendar(spark: SparkSession, root: str, as_of: dt.date = AS_OF, horizon_days: int = 30) -> DataFrame:
    """How many volumes reach 95 percent on each of the next days, and in total by then."""
    return cap.volume_fill_calendar(volume_forecast(spark, root, as_of), as_of, horizon_days)


def host_worst_daily(spark: SparkSession, root: str) -> DataFrame:
    return cap.host_worst_daily(filesystem_daily(spark, root))


def fleet_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fleet disk health per day."""
    return cap.fleet_daily(host_worst_daily(spark, root))


def orphan_trends(spark: SparkSession, root: str) -> DataFrame:
    """Landed trend history that the catalog join drops."""
    return cap.orphan_trends(latest_trends(spark, root), item_catalog(spark, root))


def utilization_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF, window_days: int = TREND_WINDOW_DAYS) -> DataFrame:
    """Typical, extreme and peak load of every percent metric other than disk space; only its trends in the window are moved."""
    last = (as_of - dt.date(1970, 1, 1)).days
    items = utilization.percent_items(item_catalog(spark, root))
    trends = (read_table(spark, root, "trend_loads").where(F.col("clock").between((last - window_days) * 86400, (last + 1) * 86400 - 1))
              .join(items.select("itemid"), "itemid", "left_semi"))
    return utilization.utilization_report(cap.metric_hours(cap.latest_trends(trends), items))


def capacity_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the growth forecast of every past day was off, 1, 7 and 14 days later."""
    return utilization.forecast_backtest(filesystem_daily(spark, root))


def sample_percentiles(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Percentiles of raw values per host, fleet and period, from the hourly summaries at ``location``.

    The samples at hand are summarized and added first. Hours whose raw samples
    are gone keep their summaries. Without a location a new one is made.
    """
    location = location or new_work_dir(spark, "sample_summaries")
    catalog = item_catalog(spark, root)
    samples = read_table(spark, root, "history_samples").join(catalog.select("itemid"), "itemid", "left_semi")
    summaries.summarize_hours(samples).write.mode("append").parquet(location)
    return summaries.sample_percentiles(summaries.complete_summaries(spark.read.parquet(location)), catalog)


def capacity_alert_coverage(spark: SparkSession, root: str, day: dt.date = AS_OF - dt.timedelta(days=1)) -> DataFrame:
    """Nearly full volumes without an alert, and disk alerts that the day's measurements do not confirm."""
    first = (day - dt.date(1970, 1, 1)).days * 86400
    trends = read_table(spark, root, "trend_loads").where(F.col("clock").between(first, first + 86399))
    catalog = item_catalog(spark, root)
    polls = read_table(spark, root, "problem_snapshots").where(F.col("polled_at").cast("date") == F.lit(day))
    return relations.capacity_alert_coverage(cap.filesystem_daily_from_trends(trends, catalog), catalog, polls,
                                             read_table(spark, root, "alert_triggers"), min_severity=MIN_SEVERITY)


def metric_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Metrics that stopped or have holes."""
    return relations.metric_coverage(item_catalog(spark, root), read_table(spark, root, "trend_loads"), read_table(spark, root, "fleet_hosts"))
