"""Capacity modelling: from landed items and hourly trends to disk headroom.

Each function maps DataFrames to a DataFrame and chains with ``.transform``.
Item metadata is a dimension; trends are the fact table. Joins are left to
the optimizer and adaptive execution, which broadcasts the catalog only when
its measured size is under the broadcast threshold and otherwise keeps a
shuffled join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import epoch_to_date, epoch_to_ntz, key_family, key_parameters

FILESYSTEM_FAMILY = "vfs.fs.dependent.size"
PERCENT_USED_MODE = "pused"
VOLUME_KEY = ["host", "hostid", "filesystem"]


def item_catalog(landed_items: DataFrame) -> DataFrame:
    """Parse each item key into family, parameters, filesystem and mode.

    Filesystem and mode are the first two comma parts of the parameters of
    filesystem-size keys only ('' for a missing part). Empty units become
    null. Internal metrics are keys that start with 'zabbix[' in any case.
    """
    family = key_family(F.col("key_"))
    params = key_parameters(F.col("key_"))
    is_fs = family == F.lit(FILESYSTEM_FAMILY)
    return (landed_items
            .withColumn("metric_family", family)
            .withColumn("parameters", params)
            .select(
                "itemid", "hostid", "host", "name", "key_",
                F.nullif(F.col("units"), F.lit("")).alias("units"),
                "value_type", "delay", "metric_family", "parameters",
                F.when(is_fs, F.split_part(F.col("parameters"), F.lit(","), F.lit(1))).alias("filesystem"),
                F.when(is_fs, F.split_part(F.col("parameters"), F.lit(","), F.lit(2))).alias("measurement_mode"),
                F.coalesce(F.lower(F.substring("key_", 1, 7)) == F.lit("zabbix["), F.lit(False)).alias("is_internal"),
            ))


def latest_trends(trends: DataFrame) -> DataFrame:
    """The most recently loaded copy of every (itemid, clock).

    Ties on load time fall to the larger num, then value_avg, value_max and
    value_min, nulls lowest. Written as a max over a struct, so each map task
    collapses its own copies before the shuffle and a hot item-hour never
    lands in one task whole.
    """
    winner = F.max(F.struct("_loaded_at", "num", "value_avg", "value_max", "value_min")).alias("w")
    return (trends.groupBy("itemid", "clock").agg(winner)
            .select("itemid", "clock", "w.num", "w.value_min", "w.value_avg", "w.value_max", "w._loaded_at"))


def metric_hours(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest hourly rows of catalogued items with hour timestamp and UTC day.

    The join is inner: rows of items missing from the current catalog drop out.
    """
    cat = catalog.select("itemid", "hostid", "host", F.col("name").alias("item_name"),
                         "metric_family", "filesystem", "measurement_mode", "units", "is_internal")
    return (latest.join(cat, "itemid", "inner")
            .select("itemid", "hostid", "host", "item_name", "metric_family", "filesystem",
                    "measurement_mode", "units", "is_internal",
                    epoch_to_ntz(F.col("clock")).alias("hour_ts"),
                    epoch_to_date(F.col("clock")).alias("day"),
                    F.col("clock").alias("clock_epoch"),
                    F.col("num").alias("sample_count"),
                    "value_min", "value_avg", "value_max", "_loaded_at"))


def percent_used_items(catalog: DataFrame) -> DataFrame:
    """Catalog rows of external percent-used filesystem series."""
    return catalog.where((F.col("metric_family") == FILESYSTEM_FAMILY)
                         & (F.col("measurement_mode") == PERCENT_USED_MODE)
                         & ~F.col("is_internal")
                         & F.col("filesystem").isNotNull())


def filesystem_daily(hours: DataFrame) -> DataFrame:
    """Daily percent-used summary per (host, hostid, filesystem, day).

    The mean is not weighted by sample count; the last value is the average
    of the latest hour (the larger one on equal hours).
    """
    fs = hours.where((F.col("metric_family") == FILESYSTEM_FAMILY)
                     & (F.col("measurement_mode") == PERCENT_USED_MODE)
                     & ~F.col("is_internal")
                     & F.col("filesystem").isNotNull())
    return (fs.groupBy("host", "hostid", "filesystem", "day")
            .agg(F.avg("value_avg").alias("pct_used_avg"),
                 F.max("value_max").alias("pct_used_max"),
                 F.min("value_min").alias("pct_used_min"),
                 F.max(F.struct("hour_ts", "value_avg"))["value_avg"].alias("pct_used_last"),
                 F.count(F.lit(1)).alias("hours_observed"),
                 F.max("hour_ts").alias("last_seen_at")))


def filesystem_daily_from_trends(trends: DataFrame, catalog: DataFrame, since: dt.date | None = None) -> DataFrame:
    """``filesystem_daily`` computed without shuffling unrelated metrics.

    Trends are semi-joined to the percent-used catalog rows before the
    deduplication, which only keeps rows of those items anyway. With
    ``since`` only days from it on are built; the bound is applied to the
    raw clock, so Parquet statistics skip older row groups, and it is exact
    because deduplication works within one item-hour.
    """
    fs_items = percent_used_items(catalog)
    if since is not None:
        trends = trends.where(F.col("clock") >= (since - dt.date(1970, 1, 1)).days * 86400)
    relevant = trends.join(fs_items.select("itemid"), "itemid", "left_semi")
    return filesystem_daily(metric_hours(latest_trends(relevant), fs_items))


def volume_growth(daily: DataFrame, as_of: dt.date, window_days: int = 14) -> DataFrame:
    """Per volume over days >= as_of - window_days: days observed, last day,
    current percent and least-squares growth per calendar day."""
    recent = daily.where(F.col("day") >= F.date_sub(F.lit(as_of), window_days))
    x = F.unix_date(F.col("day")).cast("double")
    return (recent.groupBy(*VOLUME_KEY)
            .agg(F.count(F.lit(1)).alias("days_observed"),
                 F.max("day").alias("last_day"),
                 F.max_by("pct_used_last", "day").alias("pct_used_current"),
                 F.regr_slope(F.col("pct_used_last"), x).alias("pct_per_day")))


def volume_forecast(growth: DataFrame, as_of: dt.date, min_days: int = 5,
                    min_slope: float = 0.01) -> DataFrame:
    """Days since the last report, and days until full when growth is meaningful."""
    meaningful = (F.col("pct_per_day") > min_slope) & (F.col("days_observed") >= min_days)
    return growth.select(
        "*",
        F.datediff(F.lit(as_of), F.col("last_day")).alias("days_since_last_report"),
        F.when(meaningful, (F.lit(100.0) - F.col("pct_used_current")) / F.col("pct_per_day")).alias("days_to_full"),
    )


def volume_fill_calendar(forecast: DataFrame, as_of: dt.date, horizon_days: int = 30, level: float = 95.0,
                         min_days: int = 5, min_slope: float = 0.01) -> DataFrame:
    """Per day ahead of ``as_of``: volumes projected to reach ``level`` percent
    that day, and volumes at or above it by then.

    A volume already at the level counts from day 0; a growing one (the
    guard of ``days_to_full``) reaches it after ceil((level - current) / slope)
    days. Volumes are reduced to one count per day ahead before anything is
    joined, so the calendar itself has at most ``horizon_days`` rows.
    """
    current, slope = F.col("pct_used_current"), F.col("pct_per_day")
    meaningful = (slope > min_slope) & (F.col("days_observed") >= min_days)
    ahead = (F.when(current >= level, F.lit(0))
             .when(meaningful, F.ceil((F.lit(level) - current) / slope)).cast("int"))
    per_day = (forecast.select(ahead.alias("days_ahead"))
               .where(F.col("days_ahead") <= horizon_days)
               .groupBy("days_ahead").agg(F.count(F.lit(1)).alias("volumes_crossing")))
    days = forecast.sparkSession.range(0, horizon_days + 1).select(F.col("id").cast("int").alias("days_ahead"))
    running = Window.orderBy("days_ahead").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = (days.join(per_day, "days_ahead", "left")
                .withColumn("volumes_crossing", F.coalesce("volumes_crossing", F.lit(0)).cast("long"))
                .withColumn("volumes_at_or_above", F.sum("volumes_crossing").over(running).cast("long")))
    return calendar.where(F.col("days_ahead") >= 1).select(
        F.date_add(F.lit(as_of), F.col("days_ahead")).alias("day"), "days_ahead",
        "volumes_crossing", "volumes_at_or_above")


def headroom_status(days_since: str = "days_since_last_report", current: str = "pct_used_current",
                    to_full: str = "days_to_full"):
    """Five-value status on unrounded values; first match wins, nulls match nothing."""
    d, c, f = F.col(days_since), F.col(current), F.col(to_full)
    return (F.when(d >= 2, "stale")
            .when((f <= 7) | (c >= 95), "critical")
            .when((f <= 30) | (c >= 85), "warning")
            .when(f <= 90, "trending")
            .otherwise("ok"))


def _rounded_headroom():
    """Rounded figures and status, all computed from the unrounded inputs."""
    return {
        "pct_used_current": F.round("pct_used_current", 2),
        "pct_free": F.round(F.lit(100.0) - F.col("pct_used_current"), 2),
        "pct_per_day": F.round("pct_per_day", 4),
        "days_to_full": F.round("days_to_full", 1),
        "status": headroom_status(),
    }


def host_headroom(forecast: DataFrame) -> DataFrame:
    """Rounded headroom figures per volume with their status."""
    r = _rounded_headroom()
    return forecast.select(
        "host", "hostid", "filesystem", "last_day", "days_observed", "days_since_last_report",
        *[r[name].alias(name) for name in ("pct_used_current", "pct_free", "pct_per_day",
                                            "days_to_full", "status")])


def headroom_watchlist(forecast: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` volumes with the fewest projected days to full.

    Ordered by unrounded days to full, host, filesystem and hostid. The top-k
    is taken in every partition before one merge of at most k rows per task.
    """
    order = [F.col("days_to_full").asc(), F.col("host").asc(), F.col("filesystem").asc(), F.col("hostid").asc()]
    top = forecast.where(F.col("days_to_full").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    r = _rounded_headroom()
    return ranked.select("rank", "host", "hostid", "filesystem",
                         *[r[name].alias(name) for name in ("pct_used_current", "pct_per_day",
                                                             "days_to_full", "status")])


def host_worst_daily(daily: DataFrame) -> DataFrame:
    """Highest end-of-day volume percent per (day, host name)."""
    return daily.groupBy("day", "host").agg(F.max("pct_used_last").alias("worst_volume_pct"))


def fleet_daily(worst: DataFrame, critical: float = 95.0, warning: float = 85.0) -> DataFrame:
    """Fleet health per day from each host's worst volume level."""
    w = F.col("worst_volume_pct")
    return (worst.groupBy("day")
            .agg(F.count("host").alias("hosts_reporting"),
                 F.round(F.avg(w), 2).alias("avg_worst_volume_pct"),
                 F.round(F.max(w), 2).alias("max_volume_pct"),
                 F.count_if(w >= critical).cast("long").alias("hosts_critical"),
                 F.count_if((w >= warning) & (w < critical)).cast("long").alias("hosts_warning")))


def orphan_trends(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items with landed trends but no current catalog entry."""
    return (latest.join(catalog.select("itemid"), "itemid", "left_anti")
            .groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.min("clock").alias("first_clock"),
                 F.max("clock").alias("last_clock"),
                 F.max("_loaded_at").alias("last_loaded_at")))
