"""Selecting, landing and incremental loading from a folder of exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import loads
from fleetlens.operators.capacity import latest_trends
from fleetlens.plans.defaults import HISTORY_FROM, LOADED_AT, SELECT_FROM, UNTIL
from fleetlens.schemas import TREND_LOADS
from fleetlens.session import new_work_dir
from fleetlens.sources import ingest
from fleetlens.sources.sinks import write_table as write_batch
from fleetlens.sources.tables import read_table, table_path
from fleetlens.sources.warehouse import Warehouse


def select_items(spark: SparkSession, root: str) -> DataFrame:
    """Enabled float and unsigned items with their hosts."""
    return ingest.select_items(read_table(spark, root, "metric_items"))


def _item_ids(spark: SparkSession, root: str, value_types=(0, 3)) -> DataFrame:
    return ingest.select_items(read_table(spark, root, "metric_items"), value_types).select("itemid")


def select_trends(spark: SparkSession, root: str, time_from: int = SELECT_FROM,
                  time_till: int = UNTIL) -> DataFrame:
    """Exported hourly rollups of the selected items in a closed range."""
    return ingest.select_trends(read_table(spark, root, "trend_export"), _item_ids(spark, root), time_from, time_till)


def land_trends(spark: SparkSession, root: str, time_from: int = SELECT_FROM, time_till: int = UNTIL,
                loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Append one load run's rows for a range to a new warehouse; returns the rows appended."""
    rows = ingest.land_trends(select_trends(spark, root, time_from, time_till), loaded_at)
    appended = Warehouse(spark, new_work_dir(spark, "land_trends")).append_trends(rows)
    return spark.read.schema(TREND_LOADS).parquet(appended.path)


def select_history(spark: SparkSession, root: str, value_type: int = 0, time_from: int = HISTORY_FROM,
                   time_till: int = UNTIL, limit: int = 100_000,
                   merge_limit: int = ingest.MERGE_LIMIT) -> DataFrame:
    """The oldest raw samples of the selected items of one value type."""
    return ingest.select_history(read_table(spark, root, "history_samples"),
                                 _item_ids(spark, root, (value_type,)), time_from, time_till, limit, merge_limit)


def host_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Hosts with their addresses and state."""
    return ingest.host_inventory(read_table(spark, root, "fleet_hosts"))


def host_item_sample(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first enabled items of every host."""
    return ingest.host_item_sample(read_table(spark, root, "metric_items"), read_table(spark, root, "fleet_hosts"), n)


def load_profile(spark: SparkSession, root: str, until: int = UNTIL, backfill_days: int = 1) -> DataFrame:
    """Dry run of a load: rows per day of the range; writes nothing."""
    since = until - ingest.DAY * backfill_days
    return ingest.load_profile(select_trends(spark, root, since, until), since, until, backfill_days)


def incremental_load(spark: SparkSession, root: str, until: int = UNTIL,
                     backfill_days: int | None = None) -> DataFrame:
    """The next load range (from a backfill, the stored cursor or one day) and its size."""
    since, source = ingest.choose_load_range(read_table(spark, root, "load_state"), until, backfill_days)
    stats = ingest.load_stats(select_trends(spark, root, since, until))
    return stats.select(F.lit(since).cast("long").alias("since"), F.lit(until).cast("long").alias("until"),
                        F.lit(source).alias("source"), "rows", F.col("newest_clock").cast("long"))


def advance_watermark(spark: SparkSession, root: str, until: int = UNTIL,
                      updated_at: dt.datetime = LOADED_AT) -> DataFrame:
    """The load state after the default incremental load."""
    state = read_table(spark, root, "load_state")
    since, _ = ingest.choose_load_range(state, until)
    stats = ingest.load_stats(select_trends(spark, root, since, until))
    return ingest.advance_watermark(state, stats, updated_at)


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-append the landed trends to a fresh destination and report the count."""
    dest = f"{new_work_dir(spark, 'write_table')}/trend_loads_copy"
    return write_batch(read_table(spark, root, "trend_loads"), "trend_loads_copy", dest)


@dataclass
class ExtractRun:
    """Outcome of one extract: what was loaded, from where, and the new cursor."""
    since: int
    until: int
    source: str
    items_written: int
    rows: DataFrame
    rows_loaded: int
    newest_clock: int | None
    per_day: DataFrame


def run_extract(warehouse: Warehouse, items: DataFrame, export: DataFrame, until: int,
                loaded_at: dt.datetime, backfill_days: int | None = None) -> ExtractRun:
    """Replace landed items, append the trends of the next range, then move the cursor.

    The cursor moves only after the rows are committed and only if rows were
    loaded, so a failed run is simply run again; the repeated boundary hour
    is absorbed by deduplication.
    """
    spark = warehouse.spark
    selected = ingest.select_items(items)
    written = warehouse.replace_items(ingest.land_items(selected, loaded_at))
    state = warehouse.state()
    since, source = ingest.choose_load_range(state, until, backfill_days)
    rows = ingest.land_trends(ingest.select_trends(export, warehouse.items().select("itemid"), since, until), loaded_at)
    result = warehouse.append_trends(rows)
    if result.rows > 0:
        stats = spark.createDataFrame([(result.rows, result.newest_clock)], "rows bigint, newest_clock bigint")
        warehouse.replace_state(ingest.advance_watermark(state, stats, loaded_at))
    landed = spark.read.parquet(result.path)
    days = max(1, -(-(until - since) // ingest.DAY))
    per_day = ingest.load_profile(landed, since, until, days)
    return ExtractRun(since, until, source, written, landed, result.rows, result.newest_clock, per_day)


def _warehouse(spark: SparkSession, root: str, job: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, job), trend_archive=[table_path(root, "trend_loads")],
                     initial_state=table_path(root, "load_state"))


def extract_run(spark: SparkSession, root: str, until: int = UNTIL, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Scheduled extract from the stored cursor to ``until``; returns the appended rows."""
    wh = _warehouse(spark, root, "extract_run")
    run = run_extract(wh, read_table(spark, root, "metric_items"), read_table(spark, root, "trend_export"),
                      until, loaded_at)
    return run.rows


def trend_backfill(spark: SparkSession, root: str, backfill_days: int = 30, until: int = UNTIL,
                   loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Reload the last ``backfill_days`` days whatever the cursor says."""
    wh = _warehouse(spark, root, "trend_backfill")
    run = run_extract(wh, read_table(spark, root, "metric_items"), read_table(spark, root, "trend_export"),
                      until, loaded_at, backfill_days)
    return run.rows


def land_items(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Replace a landed item table with the selected items; returns the new table."""
    from fleetlens.plans.capacity import land_items as landed_rows

    wh = Warehouse(spark, new_work_dir(spark, "land_items"))
    wh.replace_items(landed_rows(spark, root, loaded_at))
    return wh.items()


def load_reconciliation(spark: SparkSession, root: str, time_from: int = SELECT_FROM, time_till: int = UNTIL) -> DataFrame:
    """Day by day, where the landed trends differ from the upstream store."""
    landed = (read_table(spark, root, "trend_loads").where(F.col("clock").between(time_from, time_till))
              .join(_item_ids(spark, root), "itemid", "left_semi"))
    upstream = ingest.land_trends(select_trends(spark, root, time_from, time_till), LOADED_AT)
    return loads.reconcile_loads(upstream, latest_trends(landed))


def trend_gap_repair(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild hours that the landed trends lack from raw samples and append them; returns the rows appended.

    The load state stays as it is. Without a ``warehouse``, one layered on the folder's tables is used.
    """
    wh = warehouse or _warehouse(spark, root, "trend_gap_repair")
    samples = read_table(spark, root, "history_samples").join(_item_ids(spark, root), "itemid", "left_semi")
    appended = wh.append_trends(loads.rebuild_missing_hours(samples, wh.trends(), loaded_at))
    return spark.read.schema(TREND_LOADS).parquet(appended.path)
