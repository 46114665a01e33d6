"""Triage and notification tables built from incident context.

Requests, replies, triage records and the outbox are tables keyed by
``group_key``, so a whole poll is triaged and formatted in a few joins and
projections. Only the model call and the senders cross into Python, and
both are caller-supplied so they can be stubs, a stored reply table or a
real client.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import hosts_summary
from fleetlens.functions.reply_json import reply_object
from fleetlens.session import ship_package

MAX_TOKENS = 1500
RAW_KEEP = 2000
ACK_LIMIT = 2048
ACK_ACTION = 4

# Instructions sent with every request; the reply must be one JSON object.
TRIAGE_INSTRUCTIONS = """\
The message holds one incident as a JSON record. "problem" and "severity" say
what was reported, "affected_hosts" and "host_count" where, "first_seen" since
when. "other_problems_on_host" and "metric_trend", if present, are evidence
from the host itself.

Reply with a JSON object and no other text. Its five string fields are:
headline, a summary short enough for a phone notification;
probable_cause, the explanation that fits the record best;
blast_radius, which hosts and services this touches;
first_action, a read-only check that would confirm or rule out that cause;
confidence, one of high, medium and low, by how much of the record supports it.
"""

CONTEXT_FIELDS = ["problem", "severity", "kind", "affected_hosts", "host_count", "first_seen", "tags",
                  "merged_note", "note", "other_problems_on_host", "metric_trend"]
TRIAGE_FIELDS = ["headline", "probable_cause", "blast_radius", "first_action", "confidence"]
TRIAGE_DEFAULTS = {"probable_cause": "-", "blast_radius": "-", "first_action": "-", "confidence": "low"}

TRUNCATED_CAUSE = "Model response was truncated (hit the token limit)."
INVALID_CAUSE = "Model response was not valid JSON."
FALLBACK_ACTION = "Review the raw response in the audit log."

CONFIDENCE_COLORS = {"high": "attention", "medium": "warning", "low": "accent"}
CHANNEL_ORDER = ("card", "ack")
# What every record of the audit log holds, whether a poll or a request led to it.
AUDIT_COLUMNS = ("logged_at", "source", "request_id", "group_key", "context", "triage", "delivered_to")


def context_json(context: DataFrame) -> Column:
    """The context record (without its key) as a JSON object; nulls omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in CONTEXT_FIELDS]))


def triage_requests(context: DataFrame, membership: DataFrame, keys: Sequence[str] = ("group_key",),
                    max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One replayable request per incident, identified by its newest event id."""
    keys = list(keys)
    reps = membership.where("is_representative").select(*keys, "eventid")
    return context.join(reps, keys).select(
        *keys, "eventid",
        F.lit(TRIAGE_INSTRUCTIONS).alias("instructions"),
        F.concat(F.lit("Incident context:\n\n"), context_json(context)).alias("user_content"),
        F.lit(max_tokens).alias("max_tokens"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The newest stored reply per event id (latest replied_at, then reply_id)."""
    best = F.max(F.struct("replied_at", "reply_id", "text", "truncated")).alias("r")
    return replies.groupBy("eventid").agg(best).select("eventid", "r.text", "r.truncated")


def run_triage_from_table(requests: DataFrame, replies: DataFrame, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Answer each request from a table of stored replies; no reply gives an error row."""
    keys = list(keys)
    got = requests.select(*keys, "eventid").join(latest_replies(replies), "eventid", "left")
    return got.select(*keys, "eventid", "text", "truncated",
                      F.when(F.col("text").isNull(), F.lit("no reply")).alias("error"))


Responder = Callable[[str, str, int], tuple[str, bool]]


def run_triage(requests: DataFrame, responder: Responder, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Call ``responder(instructions, user_content, max_tokens) -> (text, truncated)``
    once per request on the executors; a failure sets only that row's error."""
    keys = list(keys)
    schema = requests.select(*keys, "eventid").schema
    out = T.StructType(list(schema.fields) + [T.StructField("text", T.StringType()),
                                              T.StructField("truncated", T.BooleanType()),
                                              T.StructField("error", T.StringType())])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, flags, errors = [], [], []
            for ins, content, limit in zip(pdf["instructions"], pdf["user_content"], pdf["max_tokens"]):
                try:
                    text, truncated = responder(ins, content, int(limit))
                    texts.append(text)
                    flags.append(truncated)
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    flags.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            res = pdf[[*keys, "eventid"]].copy()
            res["text"] = texts
            res["truncated"] = pd.array(flags, dtype="boolean")
            res["error"] = errors
            yield res

    ship_package(requests.sparkSession)
    return requests.select(*keys, "eventid", "instructions", "user_content", "max_tokens").mapInPandas(call, out)


def extract_reply_json(replies: DataFrame) -> DataFrame:
    """The first valid JSON object of each reply, through fences or prose."""
    obj = reply_object(F.col("text"))
    return replies.select("reply_id", obj.alias("object")).select(
        "reply_id", F.col("object").isNotNull().alias("found"), "object")


def triage_records(answers: DataFrame, context: DataFrame, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Five triage fields per request with defaults; nothing is ever dropped.

    A missing or null key takes its default (the problem for the headline);
    non-string values keep their JSON text. Without a recoverable object the
    record says why and keeps the first 2,000 characters of the reply.
    """
    keys = list(keys)
    joined = (answers.select(*keys, "text", "truncated")
              .withColumn("_obj", reply_object(F.col("text"), readable=True))
              .join(context.select(*keys, "problem"), keys, "left"))
    obj = F.col("_obj")
    has = obj.isNotNull()

    def field(name: str, default: Column) -> Column:
        return F.coalesce(F.get_json_object(obj, f"$.{name}"), default)

    return joined.select(
        *keys,
        F.when(has, field("headline", F.col("problem"))).otherwise(F.col("problem")).alias("headline"),
        F.when(has, field("probable_cause", F.lit("-")))
         .when(F.col("truncated") == F.lit(True), F.lit(TRUNCATED_CAUSE))
         .otherwise(F.lit(INVALID_CAUSE)).alias("probable_cause"),
        F.when(has, field("blast_radius", F.lit("-"))).otherwise(F.lit("unknown")).alias("blast_radius"),
        F.when(has, field("first_action", F.lit("-"))).otherwise(F.lit(FALLBACK_ACTION)).alias("first_action"),
        F.when(has, field("confidence", F.lit("low"))).otherwise(F.lit("low")).alias("confidence"),
        F.when(~has, F.substring("text", 1, RAW_KEEP)).alias("_raw"))


def _with_triage(context: DataFrame, triage: DataFrame, keys: list[str]) -> DataFrame:
    return context.join(triage, keys)


def report_messages(context: DataFrame, triage: DataFrame, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Text-channel report per incident."""
    keys = list(keys)
    rule = F.lit("=" * 78)
    lines = [
        rule,
        F.concat(F.lit("["), F.col("severity"), F.lit("] "), F.col("headline")),
        rule,
        F.concat(F.lit("Trigger      : "), F.col("problem")),
        F.concat(F.lit("Hosts ("), F.format_string("%2d", F.col("host_count")), F.lit(")   : "),
                 hosts_summary(F.col("affected_hosts"), 6)),
        F.concat(F.lit("First seen   : "), F.col("first_seen")),
        F.lit(""),
        F.concat(F.lit("Probable cause ("), F.upper(F.col("confidence")), F.lit(" confidence):")),
        F.concat(F.lit("  "), F.col("probable_cause")),
        F.lit(""),
        F.lit("Blast radius:"),
        F.concat(F.lit("  "), F.col("blast_radius")),
        F.lit(""),
        F.lit("First action:"),
        F.concat(F.lit("  "), F.col("first_action")),
        F.lit(""),
    ]
    return _with_triage(context, triage, keys).select(
        *keys, F.lit("text").alias("channel"), F.concat_ws("\n", *lines).alias("message"))


def card_messages(context: DataFrame, triage: DataFrame, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Chat-card payload per incident: title, colour, four facts, three blocks."""
    keys = list(keys)
    colors = F.create_map(*[x for k, v in CONFIDENCE_COLORS.items() for x in (F.lit(k), F.lit(v))])

    def fact(title: str, value: Column) -> Column:
        return F.struct(F.lit(title).alias("title"), value.alias("value"))

    hosts = F.concat(F.col("host_count").cast("string"), F.lit(": "), hosts_summary(F.col("affected_hosts"), 8))
    return _with_triage(context, triage, keys).select(
        *keys, F.lit("card").alias("channel"),
        F.col("headline").alias("title"),
        F.coalesce(F.try_element_at(colors, F.col("confidence")), F.lit("default")).alias("color"),
        F.array(fact("Severity", F.col("severity")), fact("Hosts", hosts),
                fact("First seen", F.col("first_seen")), fact("Confidence", F.col("confidence"))).alias("facts"),
        F.array(F.concat(F.lit("**Probable cause:** "), F.col("probable_cause")),
                F.concat(F.lit("**Blast radius:** "), F.col("blast_radius")),
                F.concat(F.lit("**First action:** "), F.col("first_action"))).alias("blocks"))


def ack_messages(incidents: DataFrame, triage: DataFrame, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Write-back payload per incident: acknowledge all its events with the summary."""
    keys = list(keys)
    text = F.concat(F.lit("[triage — "), F.col("confidence"), F.lit(" confidence]\n"), F.col("headline"),
                    F.lit("\n\nProbable cause: "), F.col("probable_cause"),
                    F.lit("\nBlast radius: "), F.col("blast_radius"),
                    F.lit("\nFirst action: "), F.col("first_action"))
    return incidents.select(*keys, "event_ids").join(triage, keys).select(
        *keys, F.lit("ack").alias("channel"), "event_ids", F.lit(ACK_ACTION).alias("action"),
        F.substring(text, 1, ACK_LIMIT).alias("message"))


def outbox(card: DataFrame, ack: DataFrame, incidents: DataFrame, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Both channels as one table of JSON payloads with an idempotency key
    made from the group key, the event ids and the channel."""
    keys = list(keys)
    events = incidents.select(*keys, "event_ids")
    c = card.select(*keys, "channel", F.to_json(F.struct("title", "color", "facts", "blocks")).alias("payload"))
    a = ack.select(*keys, "channel", F.to_json(F.struct("event_ids", "action", "message")).alias("payload"))
    both = c.unionByName(a).join(events, keys)
    key = F.sha2(F.concat_ws("|", *[F.col(k).cast("string") for k in keys],
                             F.array_join(F.col("event_ids").cast("array<string>"), ","), F.col("channel")), 256)
    return both.select(*keys, "channel", "payload", key.alias("idempotency_key"))


Sender = Callable[[str, dict, str], None]


def _accept(channel: str, payload: dict, idempotency_key: str) -> None:
    return None


DEFAULT_SENDERS: Mapping[str, Sender | None] = {"card": _accept, "ack": _accept}


def send_outbox(messages: DataFrame, senders: Mapping[str, Sender | None] = DEFAULT_SENDERS,
                keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Send each message with its channel's sender on the executors.

    Unconfigured channels are skipped; a failing send is recorded and never
    stops other sends. Nothing is retried here; the idempotency key lets a
    receiver drop a repeat if a task is re-run.
    """
    keys = list(keys)
    configured = {k: v for k, v in senders.items() if v is not None}
    schema = T.StructType(list(messages.select(*keys, "channel").schema.fields)
                          + [T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType())])

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            oks, errors = [], []
            for channel, payload, ikey in zip(pdf["channel"], pdf["payload"], pdf["idempotency_key"]):
                try:
                    configured[channel](channel, json.loads(payload), ikey)
                    oks.append(True)
                    errors.append(None)
                except Exception as exc:
                    oks.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            res = pdf[[*keys, "channel"]].copy()
            res["ok"] = oks
            res["error"] = errors
            yield res

    ship_package(messages.sparkSession)
    todo = messages.where(F.col("channel").isin(list(configured)))
    return todo.mapInPandas(deliver, schema)


def delivery_receipts(sent: DataFrame, incidents: DataFrame, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Per incident, the channels whose send succeeded, in channel order."""
    keys = list(keys)
    order = F.create_map(*[x for i, c in enumerate(CHANNEL_ORDER) for x in (F.lit(c), F.lit(i))])
    ok = (sent.where("ok")
          .groupBy(*keys)
          .agg(F.array_sort(F.collect_list(F.struct(F.coalesce(F.try_element_at(order, F.col("channel")), F.lit(99)).alias("o"),
                                                    F.col("channel").alias("c")))).alias("_s")))
    return (incidents.select(*keys).join(ok, keys, "left")
            .select(*keys, F.coalesce(F.transform("_s", lambda s: s["c"]), F.array().cast("array<string>")).alias("delivered_to")))


def audit_records(context: DataFrame, triage: DataFrame, logged_at: Column, source: str,
                  receipts: DataFrame | None = None, keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """One audit record per triaged incident: ``AUDIT_COLUMNS`` and, in front of the group key, any further ``keys``.

    ``request_id`` is null; a run that answers requests puts theirs in.
    """
    keys = list(keys)
    triage_json = F.to_json(F.struct(*TRIAGE_FIELDS, "_raw"))
    rows = context.select(*keys, context_json(context).alias("context")).join(
        triage.select(*keys, triage_json.alias("triage")), keys)
    if receipts is not None:
        rows = rows.join(receipts.select(*keys, "delivered_to"), keys, "left")
    else:
        rows = rows.withColumn("delivered_to", F.lit(None).cast("array<string>"))
    return rows.select(logged_at.alias("logged_at"), F.lit(source).alias("source"), F.lit(None).cast("long").alias("request_id"), *keys,
                       "context", "triage", "delivered_to")


def idempotency_key(group_key: str, event_ids: Sequence[int], channel: str) -> str:
    """The same key ``outbox`` computes, for a receiver checking a message."""
    return hashlib.sha256("|".join([group_key, ",".join(str(e) for e in event_ids), channel]).encode()).hexdigest()
