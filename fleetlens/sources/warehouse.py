"""The landed tables of one deployment: items, trends and the load cursor.

Items and load state are replaced as whole versions (pointer switched last).
Trends are append-only: every load run adds its own folder, so a failed run
leaves nothing behind and a rerun only adds copies, which the deduplication
step absorbs. A warehouse can be layered over an archived trend table and a
stored cursor that it reads but never writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import LANDED_ITEMS, LOAD_STATE, TREND_LOADS
from fleetlens.sources.sinks import VersionedStore, path_exists


@dataclass
class LoadResult:
    """What one trend append wrote."""
    path: str
    rows: int
    newest_clock: int | None


class Warehouse:
    def __init__(self, spark: SparkSession, location: str, trend_archive: Sequence[str] = (),
                 initial_state: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.store = VersionedStore(spark, f"{self.location}/tables")
        self.trend_archive = list(trend_archive)
        self.initial_state = initial_state

    # items ---------------------------------------------------------------
    def items(self) -> DataFrame:
        df = self.store.read("landed_items", LANDED_ITEMS)
        if df is None:
            return self.spark.createDataFrame([], LANDED_ITEMS)
        return df

    def replace_items(self, items: DataFrame) -> int:
        """Replace the landed item table as a whole; returns the rows written."""
        obs = Observation(f"items_{uuid.uuid4().hex[:8]}")
        path = self.store.stage(items.observe(obs, F.count(F.lit(1)).alias("rows")), "landed_items")
        self.store.publish("landed_items", path)
        return int(obs.get.get("rows", 0))

    # trends --------------------------------------------------------------
    def _trend_dir(self) -> str:
        return f"{self.location}/trends"

    def trends(self) -> DataFrame:
        """Every landed trend row: the archive plus all appended runs."""
        reader = self.spark.read.schema(TREND_LOADS).option("recursiveFileLookup", "true")
        parts = [self.spark.read.schema(TREND_LOADS).parquet(p) for p in self.trend_archive]
        if path_exists(self.spark, self._trend_dir()):
            parts.append(reader.parquet(self._trend_dir()))
        if not parts:
            return self.spark.createDataFrame([], TREND_LOADS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_trends(self, rows: DataFrame) -> LoadResult:
        """Append one run's rows in a folder of their own; counts are observed
        during the write, so the rows are computed once. Files are sorted by
        clock, so later time-bounded scans skip row groups by their statistics."""
        obs = Observation(f"trends_{uuid.uuid4().hex[:8]}")
        path = f"{self._trend_dir()}/run={uuid.uuid4().hex[:12]}"
        (rows.select(*TREND_LOADS.fieldNames())
         .observe(obs, F.count(F.lit(1)).alias("rows"), F.max("clock").alias("newest"))
         .sortWithinPartitions("clock", "itemid")
         .write.mode("errorifexists").parquet(path))
        got = obs.get
        return LoadResult(path, int(got.get("rows", 0)), got.get("newest"))

    def take_over(self, trends: DataFrame, state: DataFrame) -> None:
        """Begin a new warehouse with landed trends and a load state; one that has a state stays as it is.

        The state is stored last, so a warehouse with one is complete.
        """
        if self.store.current_version("load_state") is None:
            self.append_trends(trends)
            self.replace_state(state)

    # load state ----------------------------------------------------------
    def state(self) -> DataFrame:
        df = self.store.read("load_state", LOAD_STATE)
        if df is not None:
            return df
        if self.initial_state:
            return self.spark.read.schema(LOAD_STATE).parquet(self.initial_state)
        return self.spark.createDataFrame([], LOAD_STATE)

    def replace_state(self, state: DataFrame) -> None:
        self.store.publish("load_state", self.store.stage(state, "load_state"))
