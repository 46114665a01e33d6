"""Triage and outbox jobs for the incidents of the latest poll."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.columns import ntz_literal
from fleetlens.operators import triage as tr
from fleetlens.plans.alerts import Cycle
from fleetlens.plans.defaults import FLEET_THRESHOLD, LOADED_AT, NOW
from fleetlens.session import new_work_dir
from fleetlens.sources.sinks import append_json, stage_table
from fleetlens.sources.tables import TableSet, read_table
from fleetlens.streaming.incidents import triage_events


class Triage:
    """Requests, stored-reply answers, triage records and outbox of one cycle.

    Answers and records are made, and stored before anything reads them, when they are first used.
    """

    def __init__(self, cycle: Cycle, context: DataFrame | None = None):
        self.cycle = cycle
        self.context = cycle.context() if context is None else context
        self.requests = tr.triage_requests(self.context, cycle.membership)
        self.work_dir = new_work_dir(cycle.spark, "triage")

    @cached_property
    def answers(self) -> DataFrame:
        return stage_table(tr.run_triage_from_table(self.requests, self.cycle.replies), f"{self.work_dir}/replies")

    @cached_property
    def records(self) -> DataFrame:
        return stage_table(tr.triage_records(self.answers, self.context), f"{self.work_dir}/triage")

    def report(self) -> DataFrame:
        return tr.report_messages(self.context, self.records)

    def card(self) -> DataFrame:
        return tr.card_messages(self.context, self.records)

    def ack(self) -> DataFrame:
        return tr.ack_messages(self.cycle.incidents, self.records)

    def outbox(self) -> DataFrame:
        return tr.outbox(self.card(), self.ack(), self.cycle.incidents)

    def deliver(self, senders: Mapping[str, tr.Sender | None] = tr.DEFAULT_SENDERS) -> DataFrame:
        """Store the outbox, send it once and store what became of it; returns the receipts."""
        box = stage_table(self.outbox(), f"{self.work_dir}/outbox")
        sent = stage_table(tr.send_outbox(box, senders), f"{self.work_dir}/sent")
        return tr.delivery_receipts(sent, self.cycle.incidents)


def triage_requests(spark: SparkSession, root: str) -> DataFrame:
    """One model request per incident of the latest poll."""
    return Triage(Cycle(spark, root)).requests


def run_triage(spark: SparkSession, root: str) -> DataFrame:
    """Requests answered from the stored reply table."""
    return Triage(Cycle(spark, root)).answers


def extract_reply_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON object recovered from every stored reply."""
    return tr.extract_reply_json(read_table(spark, root, "triage_replies"))


def triage_records(spark: SparkSession, root: str) -> DataFrame:
    return Triage(Cycle(spark, root)).records


def report_messages(spark: SparkSession, root: str) -> DataFrame:
    return Triage(Cycle(spark, root)).report()


def card_messages(spark: SparkSession, root: str) -> DataFrame:
    return Triage(Cycle(spark, root)).card()


def ack_messages(spark: SparkSession, root: str) -> DataFrame:
    return Triage(Cycle(spark, root)).ack()


def delivery_receipts(spark: SparkSession, root: str, senders: Mapping[str, tr.Sender | None] = tr.DEFAULT_SENDERS) -> DataFrame:
    """Outbox sent once, by default through senders that accept everything."""
    return Triage(Cycle(spark, root)).deliver(senders)


def audit_log(spark: SparkSession, root: str, source: str = "poll", logged_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Append one run's audit records to a log and return them.

    A 'poll' run logs every incident of the latest poll, a 'webhook' run every
    stored request whose event was active when it arrived.
    """
    if source == "poll":
        t = Triage(Cycle(spark, root))
        rows, folder = tr.audit_records(t.context, t.records, ntz_literal(logged_at), source, t.deliver()), t.work_dir
    else:
        tables, folder = TableSet(spark, root), new_work_dir(spark, "webhooks")
        _, found = triage_events(tables.webhook_requests, tables.problem_snapshots, tables.alert_triggers, tables.metric_items,
                                 tables.history_samples, tables.triage_replies, NOW, folder, FLEET_THRESHOLD)
        rows = found.withColumn("logged_at", ntz_literal(logged_at))
    append_json(rows, f"{folder}/audit")
    return spark.read.schema(rows.schema).json(f"{folder}/audit")
