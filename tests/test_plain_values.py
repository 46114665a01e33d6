"""Jobs against plain loops over the same tables."""

from collections import defaultdict

import pytest

from fleetlens.operators import alerts as al
from fleetlens.plans import alerts, capacity, ingest
from fleetlens.plans.defaults import AS_OF, LOADED_AT, NOW, UNTIL
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark
from tests.test_loads import latest, selected

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


def current_incidents(root):
    return brute.incidents(brute.attach(brute.active(root), brute.table(root, "alert_triggers")))


@FOLDERS
def test_incident_context(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = current_incidents(root)
    others = {key: names for key, _, names in brute.neighbours(root, found)}
    metrics = {r[0]: r[2:] for r in brute.metric_summary(root, found, NOW)}
    want = []
    for key, i in found.items():
        single = i["kind"] == "single"
        tags = tuple(None if None in (t["tag"], t["value"]) else f"{t['tag']}: {t['value']}" for t in i["_rep"]["tags"])
        merged = al.MERGED_NOTE.format(instances=i["instances"], variants=i["name_variants"]) if i["name_variants"] > 1 else None
        metric = metrics.get(key)
        want.append((key, i["name"], i["severity_label"], i["kind"], tuple(i["hosts"]), i["host_count"], i["first_seen"], tags, merged,
                     None if single else al.FLEET_NOTE.format(hosts=i["host_count"]), others[key] if single else None,
                     metric if single and metric[3] else None))
    assert_same_rows(rows_of_spark(alerts.incident_context(spark, root)), want, tol=1e-6)


@FOLDERS
def test_incident_timeline(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows, triggers = brute.table(root, "problem_snapshots"), brute.table(root, "alert_triggers")
    polled, seen = {r["snapshot_id"]: r["polled_at"] for r in rows}, defaultdict(list)
    for sid, at in polled.items():
        for key, i in brute.incidents(brute.attach(brute.active(root, sid, 2, rows), triggers)).items():
            seen[key].append((at, i["instances"], i["host_count"], i["kind"] == "fleet", i["first_seen_epoch"]))
    want = [(key, min(s)[0], max(s)[0], len(s), max(x[1] for x in s), max(x[2] for x in s), any(x[3] for x in s), min(x[4] for x in s))
            for key, s in seen.items()]
    assert_same_rows(rows_of_spark(alerts.incident_timeline(spark, root)), want)


@FOLDERS
def test_seen_set_and_cycle_summary(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows, found = brute.table(root, "problem_snapshots"), current_incidents(root)
    last = max(r["snapshot_id"] for r in rows)
    new = {key for key, _, _ in brute.new_incidents(root)}
    seen = {r["eventid"] for r in rows if r["snapshot_id"] < last and not r["resolved"] and 2 <= r["severity"] <= 5}
    seen = seen.union(*(found[key]["event_ids"] for key in new))
    assert_same_rows(rows_of_spark(alerts.update_seen(spark, root)), [(e,) for e in seen])
    assert rows_of_spark(alerts.cycle_summary(spark, root)) == [(last, sum(i["instances"] for i in found.values()), len(found), len(new))]


@FOLDERS
def test_orphan_trends(spark, request, folder):
    root = request.getfixturevalue(folder)
    known, own = selected(root), defaultdict(list)
    for (item, clock), r in latest(brute.table(root, "trend_loads")).items():
        if item not in known:
            own[item].append((clock, r["_loaded_at"]))
    want = [(item, len(rows), min(rows)[0], max(rows)[0], max(at for _, at in rows)) for item, rows in own.items()]
    assert_same_rows(rows_of_spark(capacity.orphan_trends(spark, root)), want)


@FOLDERS
def test_headroom_watchlist(spark, request, folder):
    root = request.getfixturevalue(folder)
    filling = []
    for r in capacity.volume_growth(spark, root).collect():
        if r.pct_per_day is not None and r.pct_per_day > 0.01 and r.days_observed >= 5 and r.pct_used_current is not None:
            filling.append(((100 - r.pct_used_current) / r.pct_per_day, r.host, r.filesystem, r.hostid, r))
    want = []
    for rank, (days, host, fs, hostid, r) in enumerate(sorted(filling, key=lambda x: x[:4])[:20], 1):
        now = r.pct_used_current
        status = ("stale" if (AS_OF - r.last_day).days >= 2 else "critical" if days <= 7 or now >= 95 else "warning" if days <= 30 or now >= 85
                  else "trending" if days <= 90 else "ok")
        want.append((rank, host, hostid, fs, now, r.pct_per_day, days, status))
    got = rows_of_spark(capacity.headroom_watchlist(spark, root))
    assert [(*r[:4], r[7]) for r in sorted(got)] == [(*r[:4], r[7]) for r in want]
    assert all(abs(a - b) <= step for g, w in zip(sorted(got), want) for a, b, step in zip(g[4:7], w[4:7], (0.00501, 0.0000501, 0.0501)))


@FOLDERS
def test_hosts_and_their_items(spark, request, folder):
    root = request.getfixturevalue(folder)
    hosts = brute.table(root, "fleet_hosts")
    want = [(h["hostid"], h["host"], ", ".join(i["ip"] for i in h["interfaces"] if i["ip"] is not None) if h["interfaces"] else "-",
             "enabled" if h["status"] == 0 else "disabled") for h in hosts]
    assert_same_rows(rows_of_spark(ingest.host_inventory(spark, root)), want)
    listed = defaultdict(dict)
    for r in brute.table(root, "metric_items"):
        for h in r["hosts"] if r["status"] == 0 else ():
            listed[h["hostid"]][r["name"].encode(), r["itemid"]] = r
    want = [(h["hostid"], h["host"], rank, r["itemid"], r["name"], r["key_"], r["lastvalue"], r["units"])
            for h in hosts for rank, (_, r) in enumerate(sorted(listed[h["hostid"]].items(), key=lambda x: x[0])[:10], 1)]
    assert_same_rows(rows_of_spark(ingest.host_item_sample(spark, root)), want)


@FOLDERS
def test_trend_backfill(spark, request, folder):
    root = request.getfixturevalue(folder)
    known = selected(root)
    want = [(int(r["itemid"]), int(r["clock"]), int(r["num"] or 0), *(float(r[m] or 0) for m in ("value_min", "value_avg", "value_max")), LOADED_AT)
            for r in brute.table(root, "trend_export") if int(r["itemid"]) in known and UNTIL - 30 * 86400 <= int(r["clock"]) <= UNTIL]
    assert_same_rows(rows_of_spark(ingest.trend_backfill(spark, root)), want)
