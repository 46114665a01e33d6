"""Spells during which a kind of alert stayed active, followed over a stream of polls.

Each batch's polls are merged with the episodes that may still change. These are
few: an episode is final once the newest poll is so far ahead that no row which
is still accepted could touch it. State and results lie in folders named by the
batch, so a batch that runs again overwrites exactly its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.columns import ntz_literal
from fleetlens.operators.alerts import attach_hosts, normalize_names
from fleetlens.schemas import PROBLEM_SNAPSHOTS
from fleetlens.session import cut_lineage
from fleetlens.sources.tables import read_table
from fleetlens.streaming.incidents import file_stream

SPELL = ("group_key string, started_at timestamp_ntz, ended_at timestamp_ntz, polls array<bigint>, events array<bigint>, hosts array<string>, severity int")


def poll_spells(problems: DataFrame) -> DataFrame:
    """One spell per grouping key and poll, from problems with ``host`` and ``group_key``."""
    return problems.groupBy("group_key", "snapshot_id").agg(
        F.min("polled_at").alias("started_at"), F.max("polled_at").alias("ended_at"), F.collect_set("snapshot_id").alias("polls"),
        F.collect_set("eventid").alias("events"), F.collect_set("host").alias("hosts"), F.max("severity").alias("severity")).drop("snapshot_id")


def merge_spells(spells: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Join spells of a key that are at most ``max_gap`` apart."""
    order = Window.partitionBy("group_key").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("started_at") > F.timestamp_add("SECOND", F.lit(int(max_gap.total_seconds())), reached))
    episode = F.sum(begins.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    union = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return (spells.withColumn("_episode", episode).groupBy("group_key", "_episode")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), union("polls"), union("events"), union("hosts"),
                 F.max("severity").alias("severity")).drop("_episode"))


def start_episode_stream(spark: SparkSession, snapshots_path: str, root: str, deploy_dir: str, min_severity: int = 2,
                         max_gap: dt.timedelta = dt.timedelta(minutes=40), max_delay: dt.timedelta = dt.timedelta(days=1),
                         available_now: bool = True, interval: str | None = "120 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow polls as their files arrive, in any order, and keep the episodes under ``deploy_dir``.

    Rows may arrive up to ``max_delay`` behind the newest poll of earlier batches; later ones are left out.
    """
    stream = file_stream(spark, PROBLEM_SNAPSHOTS, snapshots_path, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = f"{deploy_dir}/open/batch={batch_id - 1}"
        state = session.read.schema(f"{SPELL}, newest timestamp_ntz").parquet(before) if batch_id else session.createDataFrame([], f"{SPELL}, newest timestamp_ntz")
        known = state.select(F.max("newest")).first()[0]
        rows = batch.where(~F.col("resolved") & (F.col("severity") >= min_severity))
        if known is not None:
            rows = rows.where(F.col("polled_at") >= ntz_literal(known - max_delay))
        newest = max(filter(None, (known, batch.select(F.max("polled_at")).first()[0])), default=None)
        spells = poll_spells(normalize_names(attach_hosts(rows, read_table(session, root, "alert_triggers"))))
        episodes = cut_lineage(merge_spells(spells.unionByName(state.where("group_key is not null").drop("newest")), max_gap))
        final = F.col("ended_at") < ntz_literal(newest - max_delay - max_gap) if newest else F.lit(False)
        episodes.where(final).write.mode("overwrite").parquet(f"{deploy_dir}/final/batch={batch_id}")
        # A row without a key carries the newest time when no episode is open.
        clock = session.createDataFrame([(newest,)], "newest timestamp_ntz")
        (episodes.where(~final).withColumn("newest", ntz_literal(newest) if newest else F.lit(None).cast("timestamp_ntz"))
         .unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(f"{deploy_dir}/open/batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{deploy_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_episodes(spark: SparkSession, deploy_dir: str) -> DataFrame:
    """All episodes so far: the final ones and those that could still go on."""
    final = spark.read.schema(f"{SPELL}, batch long").parquet(f"{deploy_dir}/final").drop("batch")
    state = spark.read.schema(f"{SPELL}, batch long").parquet(f"{deploy_dir}/open")
    last = state.select(F.max("batch")).first()[0]
    rows = final.unionByName(state.where((F.col("batch") == last) & F.col("group_key").isNotNull()).drop("batch"))
    count = lambda c: F.size(c).cast("long").alias(c)
    return rows.select("group_key", "started_at", "ended_at", count("polls"), count("events"), count("hosts"), "severity")
