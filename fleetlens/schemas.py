"""Declared schemas for every input and landed table.

Nothing is inferred: each reader passes one of these to ``spark.read.schema``.
Epoch columns are whole seconds in ``LongType``; wall-clock times carry no
zone (``TimestampNTZType``) so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_HOST_REF = T.StructType([
    T.StructField("hostid", T.LongType()),
    T.StructField("host", T.StringType()),
])

_TAG = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("value", T.StringType()),
])

_TRIGGER_ITEM = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("key_", T.StringType()),
    T.StructField("units", T.StringType()),
])

FLEET_HOSTS = T.StructType([
    T.StructField("hostid", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("interfaces", T.ArrayType(T.StructType([T.StructField("ip", T.StringType())]))),
])

METRIC_ITEMS = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("key_", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("value_type", T.IntegerType()),
    T.StructField("delay", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("lastvalue", T.StringType()),
    T.StructField("hosts", T.ArrayType(_HOST_REF)),
])

TREND_LOADS = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("clock", T.LongType()),
    T.StructField("num", T.IntegerType()),
    T.StructField("value_min", T.DoubleType()),
    T.StructField("value_avg", T.DoubleType()),
    T.StructField("value_max", T.DoubleType()),
    T.StructField("_loaded_at", T.TimestampNTZType()),
])

TREND_EXPORT = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("itemid", "clock", "num", "value_min", "value_avg", "value_max")
])

HISTORY_SAMPLES = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("clock", T.LongType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

PROBLEM_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("eventid", T.LongType()),
    T.StructField("objectid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("clock", T.LongType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("acknowledged", T.IntegerType()),
    T.StructField("resolved", T.BooleanType()),
    T.StructField("tags", T.ArrayType(_TAG)),
])

ALERT_TRIGGERS = T.StructType([
    T.StructField("triggerid", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("hosts", T.ArrayType(_HOST_REF)),
    T.StructField("items", T.ArrayType(_TRIGGER_ITEM)),
])

TRIAGE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("eventid", T.LongType()),
    T.StructField("replied_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
])

WEBHOOK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("eventid", T.StringType()),
    T.StructField("trigger_name", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("severity", T.StringType()),
])

LOAD_STATE = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("watermark", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

LANDED_ITEMS = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("hostid", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("key_", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("value_type", T.IntegerType()),
    T.StructField("delay", T.StringType()),
    T.StructField("_loaded_at", T.TimestampNTZType()),
])

SEEN_EVENTS = T.StructType([T.StructField("eventid", T.LongType())])

TABLES: dict[str, T.StructType] = {
    "fleet_hosts": FLEET_HOSTS,
    "metric_items": METRIC_ITEMS,
    "trend_loads": TREND_LOADS,
    "trend_export": TREND_EXPORT,
    "history_samples": HISTORY_SAMPLES,
    "problem_snapshots": PROBLEM_SNAPSHOTS,
    "alert_triggers": ALERT_TRIGGERS,
    "triage_replies": TRIAGE_REPLIES,
    "webhook_requests": WEBHOOK_REQUESTS,
    "load_state": LOAD_STATE,
}
