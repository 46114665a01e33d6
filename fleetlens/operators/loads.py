"""Comparing landed trends with what they were loaded from, and filling their gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import epoch_to_date, ntz_literal
from fleetlens.operators.lookup import keep_keys
from fleetlens.session import cut_lineage

HOUR = 3600
MEASURES = ("value_min", "value_avg", "value_max")


def reconcile_loads(upstream: DataFrame, landed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per UTC day: hours on either side, hours missing from or extra in ``landed``, changed hours and the items concerned.

    Both sides have one row per ``itemid`` and ``clock``. Missing measures count
    as 0. Measures differ if they are further apart than ``tolerance`` times the larger one.
    """
    def values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("itemid", "clock", F.struct(*(F.coalesce(c, F.lit(0)).alias(c) for c in ("num", *MEASURES))).alias(name))

    def apart(c: str) -> Column:
        a, b = F.col(f"up.{c}"), F.col(f"down.{c}")
        return F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))

    both = values(upstream, "up").join(values(landed, "down"), ["itemid", "clock"], "full")
    up, down = F.col("up").isNotNull(), F.col("down").isNotNull()
    changed = up & down & ((F.col("up.num") != F.col("down.num")) | apart("value_min") | apart("value_avg") | apart("value_max"))
    return both.groupBy(epoch_to_date(F.col("clock")).alias("day")).agg(
        F.count_if(up).alias("upstream_hours"), F.count_if(down).alias("landed_hours"),
        F.count_if(up & ~down).alias("missing_hours"), F.count_if(down & ~up).alias("extra_hours"), F.count_if(changed).alias("changed_hours"),
        F.count_distinct(F.when((up & ~down) | changed, F.col("itemid"))).alias("items_affected"))


def hour_of(clock: str = "clock") -> Column:
    return (F.floor(F.col(clock) / HOUR) * HOUR).cast("long")


def missing_hours(samples: DataFrame, trends: DataFrame) -> DataFrame:
    """``itemid`` and ``hour`` of all item-hours that have samples but no landed row, whatever that row holds.

    Only trends from the first sample on are read.
    """
    first = samples.agg(F.min("clock")).first()[0]
    landed = trends.where(F.col("clock") >= (first or 0) // HOUR * HOUR).select("itemid", hour_of().alias("hour"))
    return samples.select("itemid", hour_of().alias("hour")).distinct().join(landed, ["itemid", "hour"], "left_anti")


def rebuild_missing_hours(samples: DataFrame, trends: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Trend rows for the item-hours that ``trends`` lacks, made from raw ``samples``; rows sent twice count once.

    The gaps are found first, from one row per item and hour. So only the samples in them are moved and added up.
    """
    gaps = cut_lineage(missing_hours(samples, trends))
    rows = keep_keys(samples.select("itemid", "clock", "ns", "value", hour_of().alias("hour")), gaps, ["itemid", "hour"]).distinct()
    return rows.groupBy("itemid", F.col("hour").alias("clock")).agg(
        F.count("*").cast("int").alias("num"), F.min("value").alias("value_min"), F.avg("value").alias("value_avg"),
        F.max("value").alias("value_max")).withColumn("_loaded_at", ntz_literal(loaded_at))
