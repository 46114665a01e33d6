import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import relations, summaries
from fleetlens.plans import alerts, capacity
from fleetlens.schemas import ALERT_TRIGGERS, HISTORY_SAMPLES, PROBLEM_SNAPSHOTS
from fleetlens.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark
from tests.test_loads import latest, selected

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])
EPOCH = dt.datetime(1970, 1, 1)


def plain_change(polls, triggers, history, window=1800):
    events = {}
    for r in sorted(polls, key=lambda r: (r["polled_at"], r["snapshot_id"])):
        events[r["eventid"]] = r
    items = {t["triggerid"]: {i["itemid"] for i in t["items"]} for t in triggers}
    samples = defaultdict(set)
    for r in history:
        samples[r["itemid"]].add((r["clock"], r["ns"], r["value"]))
    out = []
    for e in events.values():
        for item in items.get(e["objectid"], ()) if e["severity"] >= 2 else ():
            before = [v for t, _, v in samples[item] if e["clock"] - window <= t < e["clock"]]
            after = [v for t, _, v in samples[item] if e["clock"] <= t < e["clock"] + window]
            if before and after:
                out.append((e["eventid"], item, brute.key_of(e["name"]), len(before), len(after), sum(before) / len(before), sum(after) / len(after),
                            max(before), max(after)))
    return out


@FOLDERS
def test_metric_change_matches_plain_loops(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = plain_change(*(brute.table(root, t) for t in ("problem_snapshots", "alert_triggers", "history_samples")))
    assert want
    assert_same_rows(rows_of_spark(alerts.alert_metric_change(spark, root)), want)


def test_one_busy_item_behind_many_alerts(spark):
    # Made up: alerts every minute on an item with several samples a second, some of them sent twice.
    polls = [{"snapshot_id": 1, "polled_at": EPOCH, "eventid": i, "objectid": 5, "name": "Queue full", "clock": 60 * i, "severity": 2 + i % 2 * 3 - i % 7 // 6 * 2,
              "acknowledged": 0, "resolved": bool(i % 2), "tags": []} for i in range(60)]
    triggers = [{"triggerid": 5, "description": "", "priority": 2, "hosts": [], "items": [{"itemid": k, "name": "", "key_": "", "units": ""} for k in (8, 8, 9)]}]
    history = [{"itemid": 8, "clock": t // 3, "ns": t % 3, "value": float(t * 7 % 101)} for t in range(7000)]
    tables = [(polls, PROBLEM_SNAPSHOTS), (triggers, ALERT_TRIGGERS), (history + history[:500], HISTORY_SAMPLES)]
    got = rows_of_spark(relations.alert_metric_change(*(spark.createDataFrame(rows, schema) for rows, schema in tables), window=300))
    want = plain_change(polls, triggers, history, 300)
    assert len(want) > 20
    assert_same_rows(got, want)


def plain_pairs(polls, min_polls=4):
    listed = defaultdict(set)
    for r in polls:
        if not r["resolved"] and r["severity"] >= 2:
            listed[brute.key_of(r["name"])].add(r["snapshot_id"])
    total = len({r["snapshot_id"] for r in polls})
    out = []
    for a, b in combinations(sorted(listed, key=str.encode), 2):
        both = len(listed[a] & listed[b])
        if both >= min_polls:
            out.append((a, b, both, len(listed[a]), len(listed[b]), both * total / (len(listed[a]) * len(listed[b]))))
    return out


@FOLDERS
def test_pairs_match_plain_loops(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = plain_pairs(brute.table(root, "problem_snapshots"))
    assert want
    assert_same_rows(rows_of_spark(alerts.alerts_together(spark, root)), want)


def test_one_poll_with_very_many_alerts(spark):
    # Made up: every name is active in one poll; few are in others.
    listed = {sid: {f"n{i}" for i in range(400) if i % 40 % sid == 0 and i < 80} for sid in range(2, 14)} | {99: {f"n{i}" for i in range(400)}}
    polls = [{"snapshot_id": sid, "polled_at": EPOCH + dt.timedelta(minutes=sid), "eventid": 1, "objectid": 1, "name": n, "clock": 1, "severity": 3,
              "acknowledged": 0, "resolved": False, "tags": []} for sid, names in listed.items() for n in names]
    want = plain_pairs(polls)
    assert want
    assert_same_rows(rows_of_spark(relations.alerts_together(spark.createDataFrame(polls, PROBLEM_SNAPSHOTS))), want)


@FOLDERS
def test_percentiles_stay_within_their_bound(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    got = capacity.sample_percentiles(spark, root).collect()
    catalog = {r.itemid: r for r in capacity.item_catalog(spark, root).collect()}
    groups = defaultdict(list)
    for item, clock, _, value in {(r["itemid"], r["clock"], r["ns"], r["value"]) for r in brute.table(root, "history_samples")}:
        if item in catalog:
            c, day = catalog[item], (EPOCH + dt.timedelta(seconds=clock)).date()
            for key in (("host", c.hostid, c.host, c.metric_family, c.units, day), ("fleet", None, None, c.metric_family, c.units, day),
                        ("period", None, None, c.metric_family, c.units, None)):
                groups[key].append(value)
    assert {tuple(r[:6]) for r in got} == set(groups) and len(got) == len(groups)
    for r in got:
        own = groups[tuple(r[:6])]
        assert (r.samples, r.lowest, r.highest) == (len(own), min(own), max(own)) and r.lowest <= r.p50 <= r.p95 <= r.p99 <= r.highest
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert sum(v < value for v in own) <= (q + 0.005) * len(own) and sum(v <= value for v in own) >= (q - 0.005) * len(own)


def test_summaries_outlast_the_samples(spark, sf001):
    samples = read_table(spark, sf001, "history_samples")
    middle = samples.agg(F.expr("(min(clock) + max(clock)) div 2")).first()[0]
    catalog = capacity.item_catalog(spark, sf001)
    # The first run ends within an hour; the second one has only the samples since that hour began.
    runs = [samples.where(F.col("clock") < middle), samples.where(F.col("clock") >= middle // 3600 * 3600)]
    stored = summaries.summarize_hours(runs[0]).unionByName(summaries.summarize_hours(runs[1]))
    counts = ["level", "hostid", "metric_family", "units", "day", "samples", "lowest", "highest"]
    got = summaries.sample_percentiles(summaries.complete_summaries(stored), catalog).select(*counts)
    want = summaries.sample_percentiles(summaries.summarize_hours(samples), catalog).select(*counts)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


@FOLDERS
def test_coverage_of_metrics(spark, request, folder):
    root = request.getfixturevalue(folder)
    off = {r["hostid"] for r in brute.table(root, "fleet_hosts") if r["status"] == 1}
    delivered = defaultdict(set)
    for r in brute.table(root, "trend_loads"):
        delivered[r["itemid"]].add(r["clock"] // 3600)
    newest = max(map(max, delivered.values()))
    at = lambda hour: EPOCH + dt.timedelta(hours=hour)
    want = []
    for r in brute.table(root, "metric_items"):
        host = r["hosts"][0] if r["hosts"] else {"hostid": 0, "host": ""}
        if r["itemid"] in selected(root) and host["hostid"] not in off:
            hours = sorted(delivered[r["itemid"]])
            gaps = [b - a - 1 for a, b in zip(hours, hours[1:])]
            own = (len(hours), at(hours[0]), at(hours[-1]), sum(gaps), max(gaps, default=0), newest - hours[-1]) if hours else (0, *[None] * 5)
            want.append((r["itemid"], host["host"], r["name"][:1024], *own))
    assert_same_rows(rows_of_spark(capacity.metric_coverage(spark, root)), want)


@FOLDERS
def test_coverage_of_volumes(spark, request, folder):
    root = request.getfixturevalue(folder)
    catalog = {r.itemid: r for r in capacity.item_catalog(spark, root).collect()}
    trends = latest(brute.table(root, "trend_loads"))
    triggers = {t["triggerid"]: t for t in brute.table(root, "alert_triggers")}
    findings = set()
    for day in (dt.date(2026, 3, 13), dt.date(2026, 3, 11)):
        volumes = defaultdict(lambda: [None, {}])
        for (item, clock), r in trends.items():
            c = catalog.get(item)
            if c and c.measurement_mode == "pused" and not c.is_internal and at_day(clock) == day:
                own = volumes[c.host, c.hostid, c.filesystem]
                own[0] = max((v for v in (own[0], r["value_max"]) if v is not None), default=None)
        for r in brute.table(root, "problem_snapshots"):
            if r["polled_at"].date() == day and not r["resolved"] and r["severity"] >= 2 and r["objectid"] in triggers:
                for c in (catalog.get(i["itemid"]) for i in triggers[r["objectid"]]["items"]):
                    if c and c.filesystem is not None:
                        volumes[c.host, c.hostid, c.filesystem][1][r["eventid"]] = r["severity"]
        want = []
        for key, (used, events) in volumes.items():
            if events or used is not None and used >= 85:
                finding = None if used is None else "unconfirmed" if used < 85 else "confirmed" if events else "missed"
                want.append((*key, used, len(events), max(events.values(), default=None), finding))
        assert_same_rows(rows_of_spark(capacity.capacity_alert_coverage(spark, root, day)), want)
        findings |= {r[-1] for r in want}
    assert findings


def at_day(clock):
    return (EPOCH + dt.timedelta(seconds=clock)).date()
