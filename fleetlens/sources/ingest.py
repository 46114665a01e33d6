"""Selecting and landing data from the monitoring exports.

The monitoring API's server-side filters become DataFrame filters that
Catalyst pushes into the Parquet scan; per-record casting loops become one
projection over the whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ntz_literal
from fleetlens.operators.lookup import keep_keys
from fleetlens.operators.ranking import MERGE_LIMIT, first_rows

DAY = 86400


def select_items(items: DataFrame, value_types: Iterable[int] = (0, 3),
                 key_filter: str | None = None) -> DataFrame:
    """Enabled items of the given value types, optionally narrowed by a
    case-insensitive substring search on the key."""
    cond = (F.col("status") == 0) & F.col("value_type").isin(list(value_types))
    if key_filter is not None:
        cond = cond & (F.instr(F.lower(F.col("key_")), key_filter.lower()) > 0)
    return items.where(cond).select("itemid", "name", "key_", "units", "value_type", "delay", "hosts")


def land_items(selected: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Flatten selected items into the landed item table.

    The first listed host is the item's host (hostid 0 and host '' without
    one); missing texts become '', names and keys keep 1,024 characters,
    units and delay 64, and every row carries the run's load time.
    """
    first = F.get(F.col("hosts"), 0)
    has_host = F.size("hosts") > 0
    return selected.select(
        F.col("itemid"),
        F.when(has_host, first["hostid"]).otherwise(F.lit(0)).cast("long").alias("hostid"),
        F.when(has_host, first["host"]).otherwise(F.lit("")).alias("host"),
        F.substring(F.coalesce("name", F.lit("")), 1, 1024).alias("name"),
        F.substring(F.coalesce("key_", F.lit("")), 1, 1024).alias("key_"),
        F.substring(F.coalesce("units", F.lit("")), 1, 64).alias("units"),
        F.coalesce("value_type", F.lit(0)).alias("value_type"),
        F.substring("delay", 1, 64).alias("delay"),
        ntz_literal(loaded_at).alias("_loaded_at"),
    )


def _text_clock_range(time_from: int, time_till: int) -> Column:
    """A text range that holds every spelling of the clocks in a closed range, for Parquet statistics.

    Plain decimal text of one length orders like the numbers, so the range is
    split by digit count. Spellings with blanks, signs or zeros in front sort
    before '1' and are always kept; blanks behind sort before ':'. It may keep
    too much, so the numbers themselves still have to be compared.
    """
    clock = F.col("clock")
    keep = clock < "1"
    for digits in range(len(str(max(time_from, 1))), len(str(max(time_till, 0))) + 1):
        low, high = max(time_from, 10 ** (digits - 1)), min(time_till, 10**digits - 1)
        if low <= high:
            keep |= (clock >= str(low)) & (clock < f"{high}:")
    return keep


def select_trends(export: DataFrame, item_ids: DataFrame, time_from: int, time_till: int) -> DataFrame:
    """Hourly rollups of a set of items with time_from <= clock <= time_till.

    ``export`` carries ids and numbers as text; ids and clocks come back as
    integers and the measures as their unchanged text. ``item_ids`` is a
    one-column (itemid) DataFrame.
    """
    rows = export.where(_text_clock_range(time_from, time_till)).select(
        F.col("itemid").cast("long").alias("itemid"),
        F.col("clock").cast("long").alias("clock"),
        "num", "value_min", "value_avg", "value_max",
    ).where(F.col("clock").between(time_from, time_till))
    return rows.join(item_ids.select("itemid").distinct(), "itemid", "left_semi")


def land_trends(selected: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Cast one run's trend records; missing measures become 0 and every row
    gets the run's load time. Malformed numbers raise (ANSI casts)."""
    def measure(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind)).alias(name)

    return selected.select(
        "itemid", "clock",
        measure("num", "int"),
        measure("value_min", "double"),
        measure("value_avg", "double"),
        measure("value_max", "double"),
        ntz_literal(loaded_at).alias("_loaded_at"),
    )


def load_stats(landed: DataFrame) -> DataFrame:
    """One row: rows loaded and the newest clock loaded (null when empty)."""
    return landed.agg(F.count(F.lit(1)).alias("rows"), F.max("clock").alias("newest_clock"))


def select_history(history: DataFrame, item_ids: DataFrame, time_from: int, time_till: int,
                   limit: int = 100_000, merge_limit: int = MERGE_LIMIT) -> DataFrame:
    """The ``limit`` oldest raw samples of the chosen items in a closed range,
    ordered by clock, itemid, ns and value. Repeated samples each count.

    The item set is a checked broadcast and the time range reaches the
    Parquet scan; beyond ``merge_limit`` candidates the oldest rows are cut
    by a distributed rank, so no task merges candidates from every partition."""
    rows = keep_keys(history.where(F.col("clock").between(time_from, time_till)), item_ids, ["itemid"])
    return first_rows(rows.select("itemid", "clock", "ns", "value"), ["clock", "itemid", "ns", "value"], limit,
                      merge_limit=merge_limit)


def host_inventory(hosts: DataFrame) -> DataFrame:
    """Hosts with their interface addresses in one string and a state label."""
    ips = F.array_join(F.transform("interfaces", lambda i: i["ip"]), ", ")
    return hosts.select(
        "hostid", "host",
        F.when(F.size("interfaces") > 0, ips).otherwise(F.lit("-")).alias("ips"),
        F.when(F.col("status") == 0, "enabled").otherwise("disabled").alias("state"),
    )


def host_item_sample(items: DataFrame, hosts: DataFrame, n: int = 10) -> DataFrame:
    """For every host, its first ``n`` enabled items by name, then itemid.

    An item belongs to every host in its host list. The per-host limit is a
    rank filter, which Spark applies before the shuffle as well as after it,
    so a host with very many items does not move them all.
    """
    per_host = (items.where(F.col("status") == 0)
                .select("itemid", "name", "key_", "lastvalue", "units",
                        F.explode("hosts").alias("h"))
                .select(F.col("h.hostid").alias("hostid"), "itemid", "name", "key_", "lastvalue", "units")
                .dropDuplicates(["hostid", "itemid"]))
    ranked = per_host.withColumn(
        "rank", F.row_number().over(Window.partitionBy("hostid").orderBy("name", "itemid")))
    return (ranked.where(F.col("rank") <= n)
            .join(hosts.select("hostid", "host"), "hostid")
            .select("hostid", "host", "rank", "itemid", "name", "key_", "lastvalue", "units"))


def load_profile(selected: DataFrame, since: int, until: int, days: int) -> DataFrame:
    """Rows per 24-hour window of [since, until], empty windows included.

    Window k covers [since + 86400k, since + 86400(k+1)); the last window
    also holds ``until`` itself.
    """
    spark = selected.sparkSession
    idx = F.least(F.floor((F.col("clock") - F.lit(since)) / F.lit(DAY)), F.lit(days - 1)).cast("int")
    counts = selected.groupBy(idx.alias("window_index")).agg(F.count(F.lit(1)).alias("rows"))
    windows = spark.range(days).select(F.col("id").cast("int").alias("window_index"))
    out = (windows.join(counts, "window_index", "left")
           .select("window_index",
                   (F.lit(since) + F.col("window_index").cast("long") * DAY).alias("window_start"),
                   F.least(F.lit(since) + (F.col("window_index").cast("long") + 1) * DAY, F.lit(until)).alias("window_end"),
                   F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    return out.withColumn("total_rows", F.sum("rows").over(Window.partitionBy()).cast("long"))


def stored_watermark(state: DataFrame, stream: str = "trends") -> int | None:
    """The stored cursor of one stream (a single scalar read on the driver)."""
    row = state.where(F.col("stream") == stream).select("watermark").first()
    return None if row is None else row[0]


def choose_load_range(state: DataFrame, until: int, backfill_days: int | None = None,
                      stream: str = "trends") -> tuple[int, str]:
    """Start of the next load and why: a backfill, the stored watermark, or one day."""
    if backfill_days is not None:
        return until - DAY * backfill_days, "backfill"
    mark = stored_watermark(state, stream)
    if mark is not None:
        return mark, "watermark"
    return until - DAY, "default"


def advance_watermark(state: DataFrame, stats: DataFrame, updated_at: dt.datetime,
                      stream: str = "trends") -> DataFrame:
    """New load state: ``stream`` moves to the newest loaded clock when the
    run loaded rows; otherwise every row stays. ``stats`` is ``load_stats``."""
    moved = (stats.where(F.col("rows") > 0)
             .select(F.lit(stream).alias("stream"), F.col("newest_clock").alias("watermark"),
                     ntz_literal(updated_at).alias("updated_at")))
    kept = state.join(moved.select("stream"), "stream", "left_anti")
    return kept.unionByName(moved)
