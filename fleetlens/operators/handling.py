"""How alerts were handled: when each event was acknowledged and closed, and what that adds up to per kind of alert."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ntz_literal
from fleetlens.operators.alerts import attach_hosts, normalize_names
from fleetlens.operators.asof import poll_intervals


def event_lives(snapshots: DataFrame, min_severity: int = 2) -> DataFrame:
    """One row per event with ``acked_at`` and ``closed_at``, rebuilt from the polls.

    An event is acknowledged at the first poll that says so and closed at the
    first poll of all after the last one that lists it as unresolved; null if
    that has not happened yet. One that was never listed as unresolved closed at
    its first poll. Re-delivered rows change nothing.
    """
    poll = F.struct("polled_at", "snapshot_id")
    seen = snapshots.where(F.col("severity") >= min_severity).groupBy("eventid").agg(
        F.first("name").alias("name"), F.first("objectid").alias("objectid"), F.first("clock").alias("clock"), F.first("severity").alias("severity"),
        F.min(F.when(F.col("acknowledged") != 0, F.col("polled_at"))).alias("acked_at"),
        F.min("polled_at").alias("_first"), F.max(F.when(~F.col("resolved"), poll)).alias("_open"))
    after = poll_intervals(snapshots).select(F.col("snapshot_id").alias("_last"), "next_polled_at")
    return (seen.join(after, F.col("_open.snapshot_id") == F.col("_last"), "left")
            .withColumn("closed_at", F.when(F.col("_open").isNull(), F.col("_first")).otherwise(F.col("next_polled_at")))
            .drop("_first", "_open", "_last", "next_polled_at"))


def exact_medians(rows: DataFrame, key: str, values: Mapping[str, Column]) -> DataFrame:
    """The exact median of every named value per ``key``, nulls skipped; the mean of the middle two for an even count.

    Equal values are counted before anything is sorted, so what one task sorts
    for a very common key is its distinct values, not its rows.
    """
    named = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), v.cast("double").alias("value")) for n, v in values.items())))
    counted = (rows.select(key, named.alias("_v")).select(key, "_v.name", "_v.value").where("value is not null")
               .groupBy(key, "name", "value").agg(F.count("*").alias("n")))
    own = Window.partitionBy(key, "name")
    placed = counted.select(key, "name", "value", F.sum("n").over(own.orderBy("value")).alias("upto"), F.sum("n").over(own).alias("total"))
    middle = lambda place: F.min(F.when(F.col("upto") >= F.floor(place), F.col("value")))
    medians = placed.groupBy(key, "name").agg(((middle((F.col("total") + 1) / 2) + middle(F.col("total") / 2 + 1)) / 2).alias("median"))
    return medians.groupBy(key).agg(*(F.max(F.when(F.col("name") == n, F.col("median"))).alias(n) for n in values))


def alert_handling_report(snapshots: DataFrame, triggers: DataFrame, min_severity: int = 2) -> DataFrame:
    """Per grouping key: events, hosts, how many were acknowledged or are still open, and the median seconds until either."""
    lives = normalize_names(attach_hosts(event_lives(snapshots, min_severity), triggers))
    epoch = ntz_literal("1970-01-01 00:00:00")
    since = lambda at: (F.timestamp_diff("MICROSECOND", epoch, F.col(at)) - F.col("clock") * 1_000_000) / 1e6
    medians = exact_medians(lives, "group_key", {"median_ack_seconds": since("acked_at"), "median_open_seconds": since("closed_at")})
    counts = lives.groupBy("group_key").agg(
        F.count("*").alias("events"), F.count_distinct("host").alias("hosts"), F.count("acked_at").alias("acknowledged"),
        F.count_if(F.col("closed_at").isNull()).alias("still_open"))
    return counts.join(medians, "group_key", "left")
