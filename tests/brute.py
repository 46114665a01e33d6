"""Plain-Python versions of the alert jobs, row by row, to check the Spark ones.

They read the Parquet tables with pyarrow and follow the job definitions
literally: nothing here is shared with the library.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

HEX = re.compile(r"_[0-9a-f]{5,10}\b", re.IGNORECASE)
VERSION = re.compile(r"\d+\.\d+\.\d+(\.\d+)?")
LABELS = {0: "Not classified", 1: "Information", 2: "Warning", 3: "Average", 4: "High", 5: "Disaster"}


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def key_of(name: str) -> str:
    return VERSION.sub("*", HEX.sub("_*", name))


def active(root: str, snapshot=None, min_severity=2, rows=None):
    rows = rows if rows is not None else table(root, "problem_snapshots")
    if snapshot is None:
        snapshot = max(r["snapshot_id"] for r in rows)
    out = {}
    for r in rows:
        if r["snapshot_id"] == snapshot and not r["resolved"] and min_severity <= r["severity"] <= 5:
            out[r["eventid"]] = r
    return [out[k] for k in sorted(out, reverse=True)]


def attach(problems, triggers):
    by_id = {t["triggerid"]: t for t in triggers}
    out = []
    for p in problems:
        t = by_id.get(p["objectid"])
        hosts = t["hosts"] if t else []
        q = dict(p)
        q["host"] = hosts[0]["host"] if hosts else "unknown"
        q["hostid"] = hosts[0]["hostid"] if hosts else None
        q["items"] = t["items"] if t else []
        q["group_key"] = key_of(p["name"])
        out.append(q)
    return out


def incidents(problems, threshold=3):
    groups = defaultdict(list)
    for p in problems:
        groups[p["group_key"]].append(p)
    out = {}
    for k, g in groups.items():
        hosts = sorted({p["host"] for p in g})
        names = sorted({p["name"] for p in g})
        name = names[0] if len(names) == 1 else f"{names[0]}  (+{len(names) - 1} name variants)"
        first = min(p["clock"] for p in g)
        sev = max(p["severity"] for p in g)
        out[k] = {
            "group_key": k, "kind": "fleet" if len(hosts) >= threshold else "single", "name": name,
            "name_variants": len(names), "instances": len(g), "hosts": hosts, "host_count": len(hosts),
            "severity": sev, "severity_label": LABELS.get(sev, "Unknown"), "first_seen_epoch": first,
            "first_seen": dt.datetime.fromtimestamp(first, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
            "event_ids": sorted((p["eventid"] for p in g), reverse=True),
            "_rep": max(g, key=lambda p: p["eventid"]),
        }
    return out


def incident_rows(inc):
    cols = ["group_key", "kind", "name", "name_variants", "instances", "hosts", "host_count", "severity",
            "severity_label", "first_seen_epoch", "first_seen", "event_ids"]
    return [tuple(tuple(i[c]) if isinstance(i[c], list) else i[c] for c in cols) for i in inc.values()]


def ranks(inc):
    order = sorted(inc.values(), key=lambda i: (i["kind"] != "fleet", -i["severity"], i["first_seen_epoch"],
                                                 -i["event_ids"][0]))
    return [(n + 1, i["group_key"], i["kind"], i["severity"], i["first_seen_epoch"], i["name"])
            for n, i in enumerate(order)]


def reduction(root: str, min_severity=2, threshold=3):
    rows = table(root, "problem_snapshots")
    triggers = table(root, "alert_triggers")
    out = []
    for sid in sorted({r["snapshot_id"] for r in rows}):
        act = active(root, sid, min_severity, rows)
        if not act:
            continue
        probs = attach(act, triggers)
        inc = incidents(probs, threshold)
        polled = max(r["polled_at"] for r in rows if r["snapshot_id"] == sid)
        out.append((sid, polled, len(probs), len({p["name"] for p in probs}), len(inc),
                    sum(1 for i in inc.values() if i["kind"] == "fleet")))
    return out


def neighbours(root: str, inc, snapshot=None):
    rows = table(root, "problem_snapshots")
    triggers = table(root, "alert_triggers")
    open_ = active(root, snapshot, 0, rows)
    by_id = {t["triggerid"]: t for t in triggers}
    out = []
    for i in inc.values():
        if i["kind"] != "single":
            continue
        hid = i["_rep"]["hostid"]
        names = []
        if hid is not None:
            for p in open_:
                t = by_id.get(p["objectid"])
                if t and any(h["hostid"] == hid for h in t["hosts"]) and p["name"] != i["name"]:
                    names.append(p["name"])
        out.append((i["group_key"], hid, tuple(sorted(names))))
    return out


def metric_summary(root: str, inc, now: int, hours=6, cap=200):
    items = {r["itemid"]: r for r in table(root, "metric_items")}
    history = defaultdict(list)
    for r in table(root, "history_samples"):
        if r["clock"] >= now - 3600 * hours:
            history[r["itemid"]].append(r)
    out = []
    for i in inc.values():
        if i["kind"] != "single":
            continue
        its = i["_rep"]["items"]
        itemid = its[0]["itemid"] if its else None
        item = items.get(itemid)
        row = (i["group_key"], itemid) + (None,) * 9
        if item is not None and item["value_type"] in (0, 3) and history.get(itemid):
            kept = sorted(history[itemid], key=lambda r: (r["clock"], r["ns"], r["value"]), reverse=True)[:cap]
            vals = [r["value"] for r in kept]
            row = (i["group_key"], itemid, item["name"], item["units"], hours, len(vals), vals[0], min(vals),
                   max(vals), round(sum(vals) / len(vals), 4), vals[-1])
        out.append(row)
    return out


def new_incidents(root: str, min_severity=2):
    rows = table(root, "problem_snapshots")
    triggers = table(root, "alert_triggers")
    latest = max(r["snapshot_id"] for r in rows)
    seen = {r["eventid"] for r in rows if r["snapshot_id"] < latest and not r["resolved"]
            and min_severity <= r["severity"] <= 5}
    inc = incidents(attach(active(root, latest, min_severity, rows), triggers))
    out = []
    for i in inc.values():
        fresh = [e for e in i["event_ids"] if e not in seen]
        if fresh:
            out.append((i["group_key"], i["instances"], len(fresh)))
    return out


def stream_replay(root: str, min_severity=2, threshold=3):
    """Poll cycles run one by one in snapshot order with an uncapped seen set."""
    rows = table(root, "problem_snapshots")
    triggers = table(root, "alert_triggers")
    seen: set[int] = set()
    out = []
    for sid in sorted({r["snapshot_id"] for r in rows}):
        inc = incidents(attach(active(root, sid, min_severity, rows), triggers), threshold)
        for i in inc.values():
            fresh = [e for e in i["event_ids"] if e not in seen]
            if fresh:
                out.append((sid, i["group_key"], i["kind"], i["instances"], len(fresh)))
                seen.update(i["event_ids"])
    return out


def event_lookup(root: str, threshold=3):
    rows = table(root, "problem_snapshots")
    triggers = table(root, "alert_triggers")
    polls = {}
    for r in rows:
        polls[r["snapshot_id"]] = max(polls.get(r["snapshot_id"], r["polled_at"]), r["polled_at"])
    known = sorted(polls)
    for a, b in zip(known, known[1:]):
        for sid in range(a + 1, b):  # a poll without problems
            polls[sid] = polls[sid - 1] + dt.timedelta(minutes=15)
    cache = {}
    out = []
    for req in table(root, "webhook_requests"):
        cands = [(t, s) for s, t in polls.items() if t <= req["received_at"]]
        if not cands:
            out.append((req["request_id"], req["eventid"], None, False, None, None))
            continue
        sid = max(cands)[1]
        if sid not in cache:
            probs = attach(active(root, sid, 0, rows), triggers)
            inc = incidents(probs, threshold)
            cache[sid] = {str(p["eventid"]): (p["group_key"], inc[p["group_key"]]["kind"]) for p in probs}
        hit = cache[sid].get(req["eventid"])
        out.append((req["request_id"], req["eventid"], sid, hit is not None,
                    hit[0] if hit else None, hit[1] if hit else None))
    return out
