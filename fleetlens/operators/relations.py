"""What alerts have to do with metrics and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.alerts import normalize_names
from fleetlens.operators.capacity import VOLUME_KEY
from fleetlens.operators.lookup import keep_keys
from fleetlens.session import cut_lineage


def alert_metric_change(snapshots: DataFrame, triggers: DataFrame, history: DataFrame, window: int = 1800, min_severity: int = 2) -> DataFrame:
    """Per alert and item behind it: count, mean and largest value of the raw samples in ``window`` seconds before and from its start.

    Only pairs with samples on both sides are listed. Alerts and samples meet by
    item and time slot, of which each alert touches three at most. Samples of one
    second are added up first, so a busy item has one row a second at most.
    """
    latest = snapshots.groupBy("eventid").agg(F.max_by(F.struct("objectid", "name", "clock", "severity"), F.struct("polled_at", "snapshot_id")).alias("a"))
    alerts = normalize_names(latest.select("eventid", "a.*").where(F.col("severity") >= min_severity))
    items = triggers.select(F.col("triggerid").alias("objectid"), F.explode(F.array_distinct(F.transform("items", lambda i: i["itemid"]))).alias("itemid"))
    start = F.col("start")
    slot = lambda t: F.floor(t / window)
    watched = cut_lineage(alerts.join(items, "objectid").select("eventid", "group_key", "itemid", F.col("clock").alias("start")))
    low, high = watched.agg(F.min("start"), F.max("start")).first()
    near = history.where(F.col("clock").between((low or 0) - window, (high or 0) + window))
    seconds = (keep_keys(near.select("itemid", "clock", "ns", "value"), watched, ["itemid"]).distinct().groupBy("itemid", "clock")
               .agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.max("value").alias("top")).withColumn("slot", slot(F.col("clock"))))
    spans = watched.withColumn("slot", F.explode(F.sequence(slot(start - window), slot(start + window - 1))))
    met = spans.join(seconds, ["itemid", "slot"]).where((F.col("clock") >= start - window) & (F.col("clock") < start + window))
    side = {"before": F.col("clock") < start, "after": F.col("clock") >= start}
    sums = met.groupBy("eventid", "itemid", "group_key").agg(
        *(F.sum(F.when(own, F.col("n"))).alias(f"samples_{s}") for s, own in side.items()),
        *(F.sum(F.when(own, F.col("total"))).alias(f"total_{s}") for s, own in side.items()),
        *(F.max(F.when(own, F.col("top"))).alias(f"highest_{s}") for s, own in side.items()))
    return sums.where("samples_before > 0 and samples_after > 0").select(
        "eventid", "itemid", "group_key", "samples_before", "samples_after", *((F.col(f"total_{s}") / F.col(f"samples_{s}")).alias(f"mean_{s}") for s in side),
        "highest_before", "highest_after")


def alerts_together(snapshots: DataFrame, min_severity: int = 2, min_polls: int = 4) -> DataFrame:
    """Pairs of grouping keys that at least ``min_polls`` polls list together, and how much more often than chance explains.

    Keys in fewer polls are left out at once. Of each other key's polls, the
    ``min_polls`` - 1 with the most keys are set aside: a pair that shares enough
    polls also shares one of the rest. So a poll that lists very many alerts brings
    together only keys that have no smaller one. Candidates are then counted exactly.
    """
    active = snapshots.where(~F.col("resolved") & (F.col("severity") >= min_severity)).select("snapshot_id", "name")
    listed = normalize_names(active.distinct()).select("snapshot_id", "group_key").distinct()
    frequent = cut_lineage(listed.join(listed.groupBy("group_key").agg(F.count("*").alias("n")).where(F.col("n") >= min_polls), "group_key"))
    sizes = frequent.groupBy("snapshot_id").agg(F.count("*").alias("size"))
    # One order of all polls for every key, the largest first.
    place = F.row_number().over(Window.partitionBy("group_key").orderBy(F.desc("size"), "snapshot_id"))
    rest = frequent.join(sizes, "snapshot_id").withColumn("place", place).where(F.col("place") >= min_polls).select("snapshot_id", "group_key")
    pairs = (rest.withColumnRenamed("group_key", "first_key").join(rest.withColumnRenamed("group_key", "second_key"), "snapshot_id")
             .where("first_key < second_key").select("first_key", "second_key").distinct())
    polls = cut_lineage(frequent.groupBy("group_key").agg(F.collect_list("snapshot_id").alias("polls")))
    side = lambda s: polls.select(F.col("group_key").alias(f"{s}_key"), F.col("polls").alias(f"_{s}"))
    total = snapshots.select(F.count_distinct("snapshot_id")).scalar()
    counted = pairs.join(side("first"), "first_key").join(side("second"), "second_key").select(
        "first_key", "second_key", F.size(F.array_intersect("_first", "_second")).cast("long").alias("polls_together"),
        F.size("_first").cast("long").alias("polls_first"), F.size("_second").cast("long").alias("polls_second"))
    return counted.where(F.col("polls_together") >= min_polls).withColumn(
        "lift", F.col("polls_together") * total / (F.col("polls_first") * F.col("polls_second")))


def capacity_alert_coverage(daily: DataFrame, catalog: DataFrame, polls: DataFrame, triggers: DataFrame, full: float = 85.0, min_severity: int = 2) -> DataFrame:
    """Per volume that is nearly ``full`` or watched by an alert: its usage, its alerts and whether the two agree.

    ``daily`` and ``polls`` hold one day's usage and polls.
    """
    active = polls.where(~F.col("resolved") & (F.col("severity") >= min_severity)).select("eventid", "objectid", "severity").distinct()
    items = triggers.select(F.col("triggerid").alias("objectid"), F.explode(F.transform("items", lambda i: i["itemid"])).alias("itemid"))
    volumes = items.join(catalog.where("filesystem is not null").select("itemid", *VOLUME_KEY), "itemid").select("objectid", *VOLUME_KEY).distinct()
    watching = (active.join(volumes, "objectid").groupBy(*VOLUME_KEY)
                .agg(F.count_distinct("eventid").alias("alerts"), F.max("severity").alias("worst_severity")))
    used = F.col("pct_used_max")
    both = daily.select(*VOLUME_KEY, "pct_used_max").join(watching, VOLUME_KEY, "full").withColumn("alerts", F.coalesce("alerts", F.lit(0)))
    finding = F.when(used < full, "unconfirmed").when(used >= full, F.when(F.col("alerts") > 0, "confirmed").otherwise("missed"))
    return both.where((used >= full) | (F.col("alerts") > 0)).select(*VOLUME_KEY, "pct_used_max", "alerts", "worst_severity", finding.alias("finding"))


def metric_coverage(catalog: DataFrame, trends: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per catalogued item of a monitored host: hours delivered, holes between them and silence since the last."""
    off = hosts.where("status = 1").select("hostid")
    items = catalog.join(off, "hostid", "left_anti").select("itemid", "host", F.col("name").alias("item_name"))
    hour = F.floor(F.col("clock") / 3600)
    newest = trends.select(F.max(hour)).scalar()
    delivered = trends.select("itemid", hour.alias("hour")).distinct()
    gap = F.col("hour") - F.lag("hour").over(Window.partitionBy("itemid").orderBy("hour")) - 1
    own = delivered.withColumn("gap", F.coalesce(gap, F.lit(0))).groupBy("itemid").agg(
        F.count("*").alias("hours"), F.min("hour").alias("first"), F.max("hour").alias("last"),
        F.sum("gap").alias("missing_hours"), F.max("gap").alias("longest_gap"))
    at = lambda c: F.timestamp_add("HOUR", F.col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return items.join(own, "itemid", "left").select(
        "itemid", "host", "item_name", F.coalesce("hours", F.lit(0)).alias("hours"), at("first").alias("first_hour"), at("last").alias("last_hour"),
        "missing_hours", "longest_gap", (newest - F.col("last")).alias("silent_hours"))
