"""One alert poll cycle, end to end, and its dry run.

Order of side effects: triage records and the outbox are written before
anything is sent; audit records are appended after delivery; the new seen
set is published last. A cycle that dies half-way therefore repeats its
incidents on the next run rather than losing them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ntz_literal, ntz_to_epoch
from fleetlens.operators import alerts as al
from fleetlens.operators import triage as tr
from fleetlens.plans.alerts import Cycle
from fleetlens.plans.defaults import LOADED_AT
from fleetlens.schemas import SEEN_EVENTS
from fleetlens.session import new_work_dir
from fleetlens.sources.sinks import VersionedStore, append_json, stage_table
from fleetlens.sources.tables import read_table


@dataclass
class PollOutcome:
    reported: DataFrame
    summary: DataFrame
    seen: DataFrame


def run_poll_cycle(cycle: Cycle, seen: DataFrame, work_dir: str,
                   senders: Mapping[str, tr.Sender | None] = tr.DEFAULT_SENDERS,
                   logged_at: dt.datetime = LOADED_AT, cap: int | None = None,
                   responder: tr.Responder | None = None, state: VersionedStore | None = None,
                   audit: str | None = None) -> PollOutcome:
    """Triage and deliver the incidents of ``cycle`` that hold unseen events.

    The new seen set is published in ``state`` and the records are appended to the log at ``audit``; both default to folders in ``work_dir``.
    """
    spark = cycle.spark
    seen = stage_table(seen.select("eventid"), f"{work_dir}/seen_before")
    fresh = stage_table(cycle.new(seen), f"{work_dir}/new_incidents")
    todo = cycle.incidents.join(fresh.select("group_key"), "group_key", "left_semi")
    context = stage_table(cycle.context(todo), f"{work_dir}/context")
    requests = tr.triage_requests(context, cycle.membership)
    if responder is None:
        answers = tr.run_triage_from_table(requests, cycle.replies)
    else:
        answers = tr.run_triage(requests, responder)
    answers = stage_table(answers, f"{work_dir}/replies")
    records = stage_table(tr.triage_records(answers, context), f"{work_dir}/triage")
    incidents = stage_table(todo, f"{work_dir}/incidents")
    box = stage_table(tr.outbox(tr.card_messages(context, records), tr.ack_messages(incidents, records), incidents),
                      f"{work_dir}/outbox")
    sent = stage_table(tr.send_outbox(box, senders), f"{work_dir}/sent")
    receipts = tr.delivery_receipts(sent, incidents)
    append_json(tr.audit_records(context, records, ntz_literal(logged_at), "poll", receipts), audit or f"{work_dir}/audit")
    new_seen = al.update_seen(seen, fresh, cycle.membership, cap)
    store = state or VersionedStore(spark, f"{work_dir}/state")
    store.publish("seen_events", store.stage(new_seen, "seen_events"))
    reported = (fresh.select("group_key")
                .join(incidents.select("group_key", "kind", "severity"), "group_key")
                .join(records.select("group_key", "headline", "confidence"), "group_key", "left")
                .join(receipts, "group_key", "left"))
    summary = al.cycle_summary(cycle.incidents, fresh, cycle.snapshot_id)
    return PollOutcome(reported, summary, store.read("seen_events", SEEN_EVENTS))


def poll_cycle(spark: SparkSession, root: str, logged_at: dt.datetime = LOADED_AT) -> DataFrame:
    """One cycle on the latest poll, with the seen set of all earlier polls."""
    cycle = Cycle(spark, root)
    outcome = run_poll_cycle(cycle, cycle.seen(), new_work_dir(spark, "poll_cycle"), logged_at=logged_at)
    return outcome.reported.select("group_key", "kind", "severity", "headline", "confidence", "delivered_to")


def dry_run(cycle: Cycle, seen: DataFrame) -> DataFrame:
    """The requests a cycle would send; nothing is written, called or stored."""
    fresh = cycle.new(seen)
    todo = cycle.incidents.join(fresh.select("group_key"), "group_key", "left_semi")
    return tr.triage_requests(cycle.context(todo), cycle.membership).select("group_key", "eventid", "user_content")


def poll_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """What the latest poll's cycle would ask the model, without side effects."""
    cycle = Cycle(spark, root)
    return dry_run(cycle, cycle.seen())


POLLS = (100601, 100625, 100649, 100672)


def poll_series(spark: SparkSession, root: str, location: str | None = None, snapshots: Sequence[int] = POLLS, seen_cap: int = 5000) -> DataFrame:
    """Poll cycles, one after the other, that share the seen set and audit log at ``location``: one row per cycle.

    A later call, also in a new process, goes on with what is stored there.
    Without a location a new one is made. The seen set is stored last, so a cycle
    that stops half-way is repeated rather than lost.
    """
    location = location or new_work_dir(spark, "poll_series")
    state, audit = VersionedStore(spark, f"{location}/state"), f"{location}/audit"
    polls = read_table(spark, root, "problem_snapshots")
    rows = []
    for number, snapshot in enumerate(snapshots, 1):
        polled_at = polls.where(F.col("snapshot_id") == snapshot).agg(F.max("polled_at"), F.max(ntz_to_epoch(F.col("polled_at")))).first()
        seen = state.read("seen_events", SEEN_EVENTS)
        cycle = Cycle(spark, root, snapshot, now=polled_at[1] or 0)
        outcome = run_poll_cycle(cycle, spark.createDataFrame([], SEEN_EVENTS) if seen is None else seen, f"{location}/cycles/{uuid.uuid4().hex[:12]}",
                                 logged_at=polled_at[0] or LOADED_AT, cap=seen_cap, state=state, audit=audit)
        counts = outcome.summary.first()
        rows.append((number, snapshot, counts.problems, counts.incidents, counts.new_incidents, outcome.seen.count(), spark.read.text(audit).count()))
    return spark.createDataFrame(rows, "run int, snapshot_id long, problems long, incidents long, new_incidents long, seen_events long, log_records long")
