import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import handling
from fleetlens.plans import alerts
from fleetlens.schemas import ALERT_TRIGGERS, PROBLEM_SNAPSHOTS
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark

EPOCH = dt.datetime(1970, 1, 1)


def plain_report(rows, triggers, min_severity=2):
    """Each event followed through all polls in time order."""
    polls = sorted({(r["polled_at"], r["snapshot_id"]) for r in rows})
    listed = defaultdict(dict)
    for r in rows:
        if r["severity"] >= min_severity:
            listed[r["eventid"]][r["snapshot_id"]] = r
    events = []
    for seen in listed.values():
        acked = closed = None
        is_open = False
        for at, sid in polls:
            r = seen.get(sid)
            if r and r["acknowledged"] and acked is None:
                acked = at
            if r and not r["resolved"]:
                is_open, closed = True, None
            elif is_open or (r and closed is None):
                closed, is_open = at, False
        events.append({**next(iter(seen.values())), "acked": acked, "closed": closed})
    groups = defaultdict(list)
    for e in brute.attach(events, triggers):
        groups[e["group_key"]].append(e)
    waited = lambda own, at: [(e[at] - EPOCH).total_seconds() - e["clock"] for e in own if e[at]]
    return [(key, len(own), len({e["host"] for e in own}), sum(e["acked"] is not None for e in own), sum(e["closed"] is None for e in own),
             median(a) if (a := waited(own, "acked")) else None, median(c) if (c := waited(own, "closed")) else None) for key, own in groups.items()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_plain_loops(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = plain_report(brute.table(root, "problem_snapshots"), brute.table(root, "alert_triggers"))
    assert want
    assert_same_rows(rows_of_spark(alerts.alert_handling_report(spark, root)), want)


def test_reopened_and_never_open_events(spark):
    # Made-up polls, with fractions of a second, of three events; the first one opens again.
    polls = {1: 100.25, 2: 200.5, 3: 300.0, 4: 400.0}
    states = {10: {1: (False, 0), 2: (True, 0), 3: (False, 1)}, 11: {2: (True, 0), 3: (True, 2)}, 12: {4: (False, 0)}}
    rows = [{"snapshot_id": sid, "polled_at": EPOCH + dt.timedelta(seconds=polls[sid]), "eventid": e, "objectid": 1, "name": "Relay stuck", "clock": 50 + e,
             "severity": 3, "acknowledged": ack, "resolved": resolved, "tags": []} for e, seen in states.items() for sid, (resolved, ack) in seen.items()]
    snapshots = spark.createDataFrame(rows + rows[:2], PROBLEM_SNAPSHOTS)
    triggers = spark.createDataFrame([], ALERT_TRIGGERS)
    (got,) = handling.alert_handling_report(snapshots, triggers).collect()
    assert tuple(got) == ("Relay stuck", 3, 1, 2, 1, ((300 - 60) + (300 - 61)) / 2, ((400 - 60) + (200.5 - 61)) / 2)
    assert [tuple(got)] == plain_report(rows, [])
    assert handling.alert_handling_report(snapshots.limit(0), triggers).count() == 0


def test_medians_of_many_equal_values(spark):
    rows = spark.range(10_000).select((F.col("id") % 2).alias("k"), F.when(F.col("id") < 6_000, F.lit(1.5)).otherwise(F.col("id") * 1.0).alias("v"))
    got = {r.k: (r.a, r.b) for r in handling.exact_medians(rows, "k", {"a": F.col("v"), "b": F.when(F.col("k") == 1, F.col("v"))}).collect()}
    assert got == {0: (1.5, None), 1: (1.5, 1.5)}
