"""Column expressions shared by the operators. All of them stay JVM-side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# Severity codes of the monitoring system and their labels.
SEVERITY_LABELS = {
    0: "Not classified",
    1: "Information",
    2: "Warning",
    3: "Average",
    4: "High",
    5: "Disaster",
}

# Masks that turn a trigger name into its grouping key, applied in order:
# an underscore and a 5-10 digit hex instance id, then a dotted version number.
NAME_MASKS = [
    (r"(?iU)_[0-9a-f]{5,10}\b", "_*"),
    (r"(?U)\d+\.\d+\.\d+(\.\d+)?", "*"),
]


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal; unlike ``lit(datetime)`` it ignores the session zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def epoch_to_ntz(seconds: Column) -> Column:
    """UTC wall-clock time of an epoch second, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds, ntz_literal("1970-01-01 00:00:00"))


def epoch_to_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def ntz_to_epoch(ts: Column) -> Column:
    """Epoch seconds of a zone-less timestamp read as UTC."""
    return F.timestamp_diff("SECOND", ntz_literal("1970-01-01 00:00:00"), ts)


def format_epoch_utc(seconds: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC."""
    return F.date_format(epoch_to_ntz(seconds), "yyyy-MM-dd HH:mm:ss")


def severity_label(severity: Column) -> Column:
    """Label of a severity code; 'Unknown' for anything outside 0-5."""
    mapping = F.create_map(*[x for k, v in SEVERITY_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, severity), F.lit("Unknown"))


def group_key(name: Column, masks=NAME_MASKS) -> Column:
    """Grouping key of a trigger name: every mask applied in order."""
    out = name
    for pattern, replacement in masks:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def key_family(key: Column) -> Column:
    """Text of an item key before its first '[' (the whole key without one)."""
    return F.substring_index(key, "[", 1)


def key_parameters(key: Column) -> Column:
    """Text between the first '[' and the last ']' after it; null without such a pair."""
    open_at = F.instr(key, "[")
    close_at = F.length(key) - F.instr(F.reverse(key), "]") + 1
    has_pair = (open_at > 0) & (F.instr(key, "]") > 0) & (close_at > open_at)
    return F.when(has_pair, F.substring(key, open_at + 1, close_at - open_at - 1))


def hosts_summary(hosts: Column, shown: int) -> Column:
    """First ``shown`` hosts joined with ', ', plus ' (+N more)' when N more exist."""
    extra = F.size(hosts) - F.lit(shown)
    head = F.array_join(F.slice(hosts, 1, shown), ", ")
    return F.when(extra > 0, F.concat(head, F.lit(" (+"), extra.cast("string"), F.lit(" more)"))).otherwise(head)
