"""How hard hosts work, and how well their capacity was forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.capacity import FILESYSTEM_FAMILY, VOLUME_KEY


def percent_items(catalog: DataFrame) -> DataFrame:
    """Catalog rows of percent metrics other than disk space."""
    return catalog.where((F.col("units") == "%") & (F.col("metric_family") != FILESYSTEM_FAMILY))


def utilization_report(hours: DataFrame) -> DataFrame:
    """Typical, extreme and peak load of each item from its hourly rows; hours without an average do not count.

    A percentile is the smallest average with at least that share of the item's
    hours at or below it. An item has one row per hour, so the window bounds what is sorted for it.
    """
    # In whole numbers: the place of the last of that share, rounded up.
    share = lambda percent: F.get("_all", F.floor((F.size("_all") * percent + 99) / 100).cast("int") - 1)
    weight = F.coalesce("sample_count", F.lit(0))
    rows = hours.where("value_avg is not null").groupBy("itemid", "host", "item_name").agg(
        F.count("*").alias("hours"), F.try_divide(F.sum(F.col("value_avg") * weight), F.sum(weight)).alias("mean_pct"),
        F.array_sort(F.collect_list("value_avg")).alias("_all"), F.min("value_min").alias("lowest"), F.max("value_max").alias("highest"),
        F.max(F.struct("value_avg", "hour_ts"))["hour_ts"].alias("peak_at"))
    return rows.select("itemid", "host", "item_name", "hours", "mean_pct", share(5).alias("p05"), share(95).alias("p95"), "lowest", "highest", "peak_at")


def forecast_backtest(daily: DataFrame, horizons: Sequence[int] = (1, 7, 14), window_days: int = 14, min_days: int = 5,
                      min_slope: float = 0.01) -> DataFrame:
    """Per day and horizon: how far the growth forecast made on that day was off, beside a forecast without growth.

    Each volume's days are sorted once. Trailing growth and the value measured
    ``horizon`` days later are both windows over them, so nothing is joined and no
    forecast sees later days.
    """
    days = Window.partitionBy(*VOLUME_KEY).orderBy("_day")
    trailing = days.rangeBetween(-window_days, 0)
    later: list[Column] = [F.struct(F.lit(h).alias("horizon_days"), F.max("pct_used_last").over(days.rangeBetween(h, h)).alias("actual")) for h in horizons]
    rows = daily.withColumn("_day", F.unix_date("day")).select(
        "day", F.col("pct_used_last").alias("now"), F.count("*").over(trailing).alias("observed"),
        F.regr_slope("pct_used_last", F.col("_day").cast("double")).over(trailing).alias("growth"), F.array(*later).alias("later"))
    pairs = rows.where("now is not null").select("day", "now", "observed", "growth", F.inline("later")).where("actual is not null")
    grows = (F.col("growth") > min_slope) & (F.col("observed") >= min_days)
    error = F.when(grows, F.col("now") + F.col("horizon_days") * F.col("growth")).otherwise(F.col("now")) - F.col("actual")
    return pairs.groupBy("day", "horizon_days").agg(
        F.count("*").alias("volumes"), F.avg(F.abs(error)).alias("mean_abs_error"), F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("now") - F.col("actual"))).alias("no_growth_error"))
