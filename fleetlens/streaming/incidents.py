"""Continuous correlation of polled snapshots and triage of arriving webhooks.

Both jobs use ``foreachBatch``. Every batch writes its outputs and its
state into folders named by the batch id, overwriting them on replay, and
reads state only from earlier batches. The streaming checkpoint records
which files each batch consumed, so after a stop the job resumes at the
next batch without repeating or skipping input, and a batch replayed after
a crash produces exactly the same folders again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.columns import ntz_to_epoch
from fleetlens.operators import alerts as al
from fleetlens.operators import triage as tr
from fleetlens.operators.asof import polls_between
from fleetlens.schemas import PROBLEM_SNAPSHOTS, SEEN_EVENTS, WEBHOOK_REQUESTS
from fleetlens.session import cut_lineage
from fleetlens.sources.sinks import is_file, path_exists, stage_table
from fleetlens.sources.tables import TableSet

KEYS = ["snapshot_id", "group_key"]
FIRST_SEEN = T.StructType([*SEEN_EVENTS.fields, T.StructField("snapshot_id", T.LongType())])
FULL_STATE = 100


@dataclass
class StreamPaths:
    """Folders of one streaming deployment."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def state(self) -> str:
        return f"{self.root}/seen"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def last_poll(self) -> str:
        return f"{self.root}/last_poll"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"


def file_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema over a folder, or over a
    single file (its folder, filtered to that file name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(stream: DataFrame, process, paths: StreamPaths, available_now: bool,
           interval: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def seen_before_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Events reported by earlier batches, with the poll in which each first appeared.

    Every ``FULL_STATE``-th batch stores the whole set, so only the folders since then are read.
    """
    start = max(batch_id - 1, 0) // FULL_STATE * FULL_STATE
    folders = [f"{folder}/batch={i}" for i in range(start, batch_id)]
    return spark.read.schema(FIRST_SEEN).parquet(*folders) if folders else spark.createDataFrame([], FIRST_SEEN)


def new_incidents_by_snapshot(snapshots: DataFrame, triggers: DataFrame, seen: DataFrame,
                              min_severity: int = 2, fleet_threshold: int = 3):
    """For several complete snapshots at once: the incidents of each that hold
    an event not active in any earlier one. ``seen`` names events of other
    batches and the first snapshot of each.

    With cycles run uncapped in snapshot order, the seen set before a
    snapshot is every event active earlier, so an incident is new exactly
    when one of its events first appears in that snapshot. That turns the
    sequential cycle into one set-wise computation over the batch.
    Returns (new incidents, first appearances: event, snapshot and incident).
    """
    _, incidents, membership = al.correlate(snapshots, triggers, min_severity, fleet_threshold,
                                            all_snapshots=True)
    first = (membership.select("eventid", "snapshot_id").unionByName(seen)
             .groupBy("eventid").agg(F.min("snapshot_id").alias("snapshot_id")))
    appeared = membership.select("eventid", *KEYS).join(first, ["eventid", "snapshot_id"])
    fresh = appeared.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("new_events"))
    return incidents.join(fresh, KEYS).select(*KEYS, "kind", "instances", "new_events"), appeared


def report_incidents(wanted: DataFrame, snapshots: DataFrame, tables: TableSet, folder: str, min_severity: int,
                     fleet_threshold: int, senders: Mapping[str, tr.Sender | None], responder: tr.Responder | None) -> DataFrame:
    """Triage and deliver the ``wanted`` incidents of several polls; returns their audit records.

    Replies, triage records and the outbox are stored in ``folder`` before
    anything is sent. The metric window of an incident ends with its poll.
    """
    polls = snapshots.groupBy("snapshot_id").agg(F.min("polled_at").alias("logged_at"))
    now = polls.select("snapshot_id", ntz_to_epoch(F.col("logged_at")).alias("now"))
    context, incidents, membership = incident_evidence(
        wanted, snapshots, tables.alert_triggers, tables.metric_items, tables.history_samples, now, min_severity, fleet_threshold)
    records = triaged(context, membership, tables.triage_replies, responder, folder)
    box = stage_table(tr.outbox(tr.card_messages(context, records, KEYS), tr.ack_messages(incidents, records, KEYS), incidents, KEYS),
                      f"{folder}/outbox")
    sent = stage_table(tr.send_outbox(box, senders, KEYS), f"{folder}/sent")
    receipts = tr.delivery_receipts(sent, incidents, KEYS)
    audit = tr.audit_records(context, records, F.lit(None).cast("timestamp_ntz"), "poll", receipts, KEYS)
    return audit.drop("logged_at").join(polls, "snapshot_id").select(*tr.AUDIT_COLUMNS)


def incident_evidence(wanted: DataFrame, snapshots: DataFrame, triggers: DataFrame, items: DataFrame, history: DataFrame,
                      now: int | DataFrame, min_severity: int, fleet_threshold: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Context, incident rows and membership of the ``wanted`` incidents (``snapshot_id``, ``group_key``).

    ``now`` ends the metric window, either one for all or each poll's own (see ``recent_metric_summary``).
    """
    by = ["snapshot_id"]
    relevant = snapshots.join(wanted.select("snapshot_id").distinct(), "snapshot_id", "left_semi")
    problems, _, _ = al.correlate(relevant, triggers, min_severity, fleet_threshold, all_snapshots=True)
    problems = cut_lineage(problems)
    incidents = cut_lineage(al.correlate_incidents(problems, fleet_threshold, by).join(wanted, KEYS, "left_semi"))
    membership = cut_lineage(al.incident_membership(problems, by))
    open_problems = al.unresolved_problems(relevant, None)
    neighbours = al.host_neighbours(incidents, membership, open_problems, triggers, by)
    summary = al.recent_metric_summary(incidents, membership, problems, items, history, now, by=by)
    return cut_lineage(al.incident_context(incidents, membership, problems, neighbours, summary, by)), incidents, membership


def triaged(context: DataFrame, membership: DataFrame, replies: DataFrame, responder: tr.Responder | None, folder: str) -> DataFrame:
    """Triage records of all incidents in ``context``; replies are stored in ``folder`` before they are used."""
    requests = tr.triage_requests(context, membership, KEYS)
    answers = tr.run_triage(requests, responder, KEYS) if responder else tr.run_triage_from_table(requests, replies, KEYS)
    return stage_table(tr.triage_records(stage_table(answers, f"{folder}/replies"), context, KEYS), f"{folder}/triage")


def start_incident_stream(spark: SparkSession, snapshots_path: str, root: str, deploy_dir: str,
                          min_severity: int = 2, fleet_threshold: int = 3, available_now: bool = True,
                          interval: str | None = "120 seconds",
                          max_files_per_trigger: int | None = None,
                          senders: Mapping[str, tr.Sender | None] = tr.DEFAULT_SENDERS,
                          responder: tr.Responder | None = None) -> StreamingQuery:
    """Start correlating snapshot files as they arrive under ``snapshots_path``.

    Every poll's new incidents are triaged, delivered and logged; the events
    they hold count as seen only after that. The other tables under ``root``
    are read anew for every batch. With a ``responder`` the model is called,
    otherwise stored replies are looked up.

    A poll may arrive in several files, all of them before the next poll's.
    Each time it is correlated again from all of its rows; only incidents with
    events not reported yet are triaged and sent. Only the last poll of a batch can
    still go on, so its rows are kept for the next one and no older file is read again.
    """
    paths = StreamPaths(deploy_dir)
    stream = file_stream(spark, PROBLEM_SNAPSHOTS, snapshots_path, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tables = TableSet(session, root)
        before = f"{paths.last_poll}/batch={batch_id - 1}"
        polls = batch
        if batch_id and path_exists(session, before):
            begun = session.read.schema(PROBLEM_SNAPSHOTS).parquet(before)
            polls = batch.unionByName(begun.join(batch.select("snapshot_id").distinct(), "snapshot_id", "left_semi"))
        newest = polls.select(F.max("snapshot_id")).first()[0]
        polls.where(F.col("snapshot_id") == newest).write.mode("overwrite").parquet(f"{paths.last_poll}/batch={batch_id}")
        seen = seen_before_batch(session, paths.state, batch_id)
        out, appeared = new_incidents_by_snapshot(polls, tables.alert_triggers, seen, min_severity, fleet_threshold)
        out.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")
        appeared = cut_lineage(appeared)
        unsent = appeared.join(seen, "eventid", "left_anti").select(*KEYS).distinct()
        audit = report_incidents(unsent, polls, tables, f"{paths.reports}/batch={batch_id}",
                                 min_severity, fleet_threshold, senders, responder)
        audit.write.mode("overwrite").json(f"{paths.audit}/batch={batch_id}")
        first = appeared.select("eventid", "snapshot_id")
        if batch_id % FULL_STATE == 0:
            first = first.unionByName(seen).groupBy("eventid").agg(F.min("snapshot_id").alias("snapshot_id"))
        first.write.mode("overwrite").parquet(f"{paths.state}/batch={batch_id}")

    return _start(stream, process, paths, available_now, interval)


def read_stream_output(spark: SparkSession, deploy_dir: str) -> DataFrame:
    """Every new incident so far, as the last batch that held rows of its poll found it."""
    rows = spark.read.parquet(StreamPaths(deploy_dir).output)
    latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct("kind", "instances", "new_events"), "batch").alias("latest"))
    return latest.select(*KEYS, "latest.*")


def start_event_triage_stream(spark: SparkSession, requests_path: str, root: str, deploy_dir: str,
                              now: int | None = None, fleet_threshold: int = 3, available_now: bool = True,
                              interval: str | None = "10 seconds", responder: tr.Responder | None = None) -> StreamingQuery:
    """Start triaging webhook requests against the poll current at their arrival.

    Requests without an event id are written aside and not answered. Found
    requests are triaged from the stored replies; each gets an audit record
    with source 'webhook'. No seen set is kept and nothing is delivered.

    The tables under ``root`` are read anew for every batch, so polls and rules
    that arrived meanwhile count. ``now`` is the end of the metric window; by
    default it is the newest arrival in the batch. With a ``responder`` the
    model is called, otherwise stored replies are looked up.
    """
    paths = StreamPaths(deploy_dir)
    stream = file_stream(spark, WEBHOOK_REQUESTS, requests_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("eventid").isNull()).write.mode("overwrite").parquet(f"{paths.rejected}/batch={batch_id}")
        wanted = batch.where(F.col("eventid").isNotNull())
        tables = TableSet(batch.sparkSession, root)
        until = now if now is not None else wanted.select(F.max(ntz_to_epoch(F.col("received_at")))).first()[0] or 0
        answers, audit = triage_events(wanted, tables.problem_snapshots, tables.alert_triggers, tables.metric_items,
                                       tables.history_samples, tables.triage_replies, until,
                                       f"{paths.reports}/batch={batch_id}", fleet_threshold, responder)
        answers.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")
        audit.write.mode("overwrite").json(f"{paths.audit}/batch={batch_id}")

    return _start(stream, process, paths, available_now, interval)


def triage_events(requests: DataFrame, snapshots: DataFrame, triggers: DataFrame, items: DataFrame,
                  history: DataFrame, replies: DataFrame, now: int, folder: str, fleet_threshold: int = 3,
                  responder: tr.Responder | None = None):
    """Answers and audit records for a batch of webhook requests. Only the polls that were current at their arrivals are read."""
    keys = KEYS
    snapshots = polls_between(snapshots, *requests.agg(F.min("received_at"), F.max("received_at")).first())
    placed = cut_lineage(al.incident_for_event(requests, snapshots, triggers, fleet_threshold)
                         .join(requests.select("request_id", "received_at"), "request_id"))
    wanted = placed.where("found").select(*keys).distinct()
    context, _, membership = incident_evidence(wanted, snapshots, triggers, items, history, now, 0, fleet_threshold)
    records = triaged(context, membership, replies, responder, folder)
    answers = (placed.join(records.select(*keys, "headline", "confidence"), keys, "left")
               .select("request_id", "found", "snapshot_id", "group_key", "headline", "confidence"))
    logged = placed.where("found").select("request_id", *keys, F.col("received_at").alias("logged_at"))
    audit = (tr.audit_records(context, records, F.lit(None).cast("timestamp_ntz"), "webhook", keys=keys)
             .drop("logged_at", "request_id").join(logged, keys).select(*tr.AUDIT_COLUMNS))
    return answers, audit


def read_event_answers(spark: SparkSession, deploy_dir: str) -> DataFrame:
    return spark.read.parquet(StreamPaths(deploy_dir).output).drop("batch")
