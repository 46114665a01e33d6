"""The daily refresh: extract, rebuild every mart in full, check, publish."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import quality as q
from fleetlens.plans.defaults import LOADED_AT, REFRESH_AS_OF, UNTIL
from fleetlens.plans.ingest import ExtractRun, _warehouse, run_extract
from fleetlens.plans.marts import MART_NAMES, build_marts
from fleetlens.session import new_work_dir
from fleetlens.sources.ingest import stored_watermark
from fleetlens.sources.sinks import TableGroup
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse


@dataclass
class Refresh:
    extract: ExtractRun
    checks: DataFrame
    tables: DataFrame
    published: bool


def refresh(warehouse: Warehouse, marts: TableGroup, items: DataFrame, export: DataFrame,
            until: int, loaded_at: dt.datetime, as_of: dt.date) -> Refresh:
    """Run the refresh; a failing step raises and later steps do not run.

    Marts are staged as new versions next to the published ones and made
    current, all at once, only when all checks pass, so a failed check publishes nothing
    and no step overwrites a table it reads.
    """
    spark = warehouse.spark
    extract = run_extract(warehouse, items, export, until, loaded_at)
    version = uuid.uuid4().hex[:12]
    landed_items = warehouse.items()
    trends = warehouse.trends()
    built = build_marts(landed_items, trends, as_of, marts, version)
    staged = built.staged
    checks = q.quality_report({"trend_loads": trends, "land_items": landed_items, **built.tables}).cache()
    passed = checks.agg(F.min(F.col("passed").cast("int"))).first()[0] == 1
    counts = [(name, spark.read.parquet(staged[name]).count()) for name in MART_NAMES]
    if passed:
        marts.publish_all(version)
    tables = spark.createDataFrame([(n, c, passed) for n, c in counts],
                                   "table_name string, rows bigint, published boolean")
    return Refresh(extract, checks, tables, passed)


def refresh_marts(spark: SparkSession, root: str, until: int = UNTIL, loaded_at: dt.datetime = LOADED_AT,
                  as_of: dt.date = REFRESH_AS_OF) -> DataFrame:
    """Daily refresh over a warehouse layered on the folder's landed tables."""
    wh = _warehouse(spark, root, "refresh_marts")
    marts = TableGroup(spark, f"{wh.location}/marts")
    result = refresh(wh, marts, read_table(spark, root, "metric_items"), read_table(spark, root, "trend_export"),
                     until, loaded_at, as_of)
    return result.tables


SCHEDULE = (dt.datetime(2026, 3, 15, 6), dt.datetime(2026, 3, 16, 6), dt.datetime(2026, 3, 16, 12))


def refresh_series(spark: SparkSession, root: str, location: str | None = None, runs: Sequence[dt.datetime] = SCHEDULE) -> DataFrame:
    """Scheduled refreshes, one after the other, on the lasting warehouse at ``location``: one row per run.

    Landed items, trends, load state and marts all live there, so a later call,
    also in a new process, goes on where the last run ended. A new warehouse
    begins with the folder's landed trends and load state. Without a location a
    new one is made. A run whose checks fail keeps what it loaded, and the marts published before.
    """
    location = location or new_work_dir(spark, "refresh_series")
    warehouse = Warehouse(spark, location)
    warehouse.take_over(read_table(spark, root, "trend_loads"), read_table(spark, root, "load_state"))
    rows = []
    for number, at in enumerate(sorted(runs), 1):
        until = int(at.replace(tzinfo=dt.timezone.utc).timestamp())
        done = refresh(warehouse, TableGroup(spark, f"{location}/marts"), read_table(spark, root, "metric_items"),
                       read_table(spark, root, "trend_export"), until, at, at.date())
        rows.append((number, done.extract.since, until, done.extract.rows_loaded, stored_watermark(warehouse.state()),
                     warehouse.trends().count(), done.published))
    return spark.createDataFrame(rows, "run int, since long, until long, rows_loaded long, watermark long, landed_rows long, published boolean")
