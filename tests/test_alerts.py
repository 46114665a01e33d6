import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import alerts as al
from fleetlens.plans import alerts
from fleetlens.plans.defaults import NOW
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark

FOLDERS = ["sf001", "odd"]


def _root(request, folder):
    return request.getfixturevalue(folder)


def _expected_incidents(root):
    problems = brute.attach(brute.active(root), brute.table(root, "alert_triggers"))
    return brute.incidents(problems)


@pytest.mark.parametrize("folder", FOLDERS)
def test_correlate_incidents(spark, request, folder):
    root = _root(request, folder)
    got = alerts.correlate_incidents(spark, root).select(
        "group_key", "kind", "name", "name_variants", "instances", "hosts", "host_count", "severity",
        "severity_label", "first_seen_epoch", "first_seen", "event_ids")
    assert_same_rows(rows_of_spark(got), brute.incident_rows(_expected_incidents(root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_problem_count_matches_instances(spark, request, folder):
    root = _root(request, folder)
    total = alerts.correlate_incidents(spark, root).agg(F.sum("instances")).first()[0] or 0
    assert total == alerts.active_problems(spark, root).count() == len(brute.active(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rank_incidents(spark, request, folder):
    root = _root(request, folder)
    assert_same_rows(rows_of_spark(alerts.rank_incidents(spark, root)), brute.ranks(_expected_incidents(root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_membership_reproduces_event_ids(spark, request, folder):
    root = _root(request, folder)
    m = alerts.incident_membership(spark, root)
    assert m.where("is_representative").count() == alerts.correlate_incidents(spark, root).count()
    rebuilt = m.groupBy("group_key").agg(F.sort_array(F.collect_list("eventid"), False).alias("ids"))
    expected = [(k, tuple(i["event_ids"])) for k, i in _expected_incidents(root).items()]
    assert_same_rows(rows_of_spark(rebuilt), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_reduction_report(spark, request, folder):
    root = _root(request, folder)
    assert_same_rows(rows_of_spark(alerts.alert_reduction_report(spark, root)), brute.reduction(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_host_neighbours(spark, request, folder):
    root = _root(request, folder)
    assert_same_rows(rows_of_spark(alerts.host_neighbours(spark, root)),
                     brute.neighbours(root, _expected_incidents(root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_recent_metric_summary(spark, request, folder):
    root = _root(request, folder)
    assert_same_rows(rows_of_spark(alerts.recent_metric_summary(spark, root)),
                     brute.metric_summary(root, _expected_incidents(root), NOW), tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_incidents(spark, request, folder):
    root = _root(request, folder)
    assert_same_rows(rows_of_spark(alerts.new_incidents(spark, root)), brute.new_incidents(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_incident_for_event(spark, request, folder):
    root = _root(request, folder)
    assert_same_rows(rows_of_spark(alerts.incident_for_event(spark, root)), brute.event_lookup(root))


def test_requests_after_a_poll_without_problems(spark):
    from fleetlens.operators.asof import latest_poll_at, polls_between

    start = dt.datetime(2026, 3, 1)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    # Made-up polls: 12 and 13 listed nothing, and the next one after 15 comes days later.
    polls = spark.createDataFrame([(10, at(0)), (11, at(15)), (14, at(60)), (15, at(75)), (17, at(9000))], "snapshot_id long, polled_at timestamp_ntz")
    want = {-1: None, 0: 10, 14: 10, 15: 11, 29: 11, 30: 12, 44: 12, 45: 13, 59: 13, 60: 14, 80: 15, 90: 16, 8999: 16, 9000: 17, 9999: 17}
    events = spark.createDataFrame([(m, at(m)) for m in want], "m int, received_at timestamp_ntz")
    assert {r.m: r.snapshot_id for r in latest_poll_at(events, polls, "received_at").collect()} == want
    few = events.where("m between 30 and 80")
    near = polls_between(polls, at(30), at(80))
    assert {r.snapshot_id for r in near.collect()} == {11, 14, 15, 17}
    assert {r.m: r.snapshot_id for r in latest_poll_at(few, near, "received_at").collect()} == {m: s for m, s in want.items() if 30 <= m <= 80}


# Correlation scenarios on small hand-made problem lists (names made up for the test).

SCHEMA = "eventid long, name string, clock long, severity int, host string, hostid long"


def _incidents(spark, rows, threshold=3):
    df = spark.createDataFrame(rows, SCHEMA)
    return al.correlate_incidents(al.normalize_names(df), threshold).orderBy("group_key").collect()


# Made-up problems: (name, host, severity), and the incidents they must give: key -> (kind, instances, hosts, severity).
GROUPING = {
    "below the threshold": ([("Fan slow", "n1", 3), ("Fan slow", "n2", 4)], {"Fan slow": ("single", 2, ["n1", "n2"], 4)}),
    "at the threshold": ([("Fan slow", h, 2) for h in ("n3", "n1", "n2", "n1")], {"Fan slow": ("fleet", 4, ["n1", "n2", "n3"], 2)}),
    "no known host": ([("Fan slow", "n1", 2), ("Fan slow", "n2", 2), ("Fan slow", "unknown", 2)],
                      {"Fan slow": ("fleet", 3, ["n1", "n2", "unknown"], 2)}),
    "names apart": ([("Fan slow", "n1", 2), ("Fan stopped", "n1", 5)],
                    {"Fan slow": ("single", 1, ["n1"], 2), "Fan stopped": ("single", 1, ["n1"], 5)}),
    "instance ids": ([("job_0c0ffee1 late", "n1", 2), ("job_beefcafe late", "n2", 3), ("job_12345 late", "n4", 2)],
                     {"job_* late": ("fleet", 3, ["n1", "n2", "n4"], 3)}),
    "versions": ([("Relay 3.20.1 stuck", "n1", 2), ("Relay 3.9.14.2 stuck", "n2", 4), ("Relay 3.9 stuck", "n2", 2)],
                 {"Relay * stuck": ("single", 2, ["n1", "n2"], 4), "Relay 3.9 stuck": ("single", 1, ["n2"], 2)}),
}


@pytest.mark.parametrize("case", GROUPING)
def test_grouping(spark, case):
    problems, expected = GROUPING[case]
    rows = [(50 + i, name, 1_700_000_000 - i, severity, host, None) for i, (name, host, severity) in enumerate(problems)]
    got = {r.group_key: (r.kind, r.instances, r.hosts, r.severity) for r in _incidents(spark, rows)}
    assert got == expected


def test_rank_order(spark):
    rows = [(1, "late", 300, 4, "n1", 1), (2, "early", 200, 4, "n1", 1), (3, "mild", 100, 2, "n1", 1)]
    rows += [(10 + i, "everywhere", 900, 2, f"n{i}", i) for i in range(3)]
    incidents = al.correlate_incidents(al.normalize_names(spark.createDataFrame(rows, SCHEMA)), 3)
    assert [r.name for r in al.rank_incidents(incidents).orderBy("rank").collect()] == ["everywhere", "early", "late", "mild"]


def test_mask_edges(spark):
    cases = {
        "svc_abcd x": "svc_abcd x",              # 4 hex digits: kept
        "svc_abcde x": "svc_* x",                # 5
        "svc_ABCDEF0123 x": "svc_* x",           # 10, upper case
        "svc_abcdef01234 x": "svc_abcdef01234 x",  # 11: no word boundary after 10
        "v1.2 x": "v1.2 x",                      # two parts: kept
        "host 10.1.2.3 down": "host * down",     # IPv4 masked
        "disk 255.8GB": "disk 255.8GB",
        "svc_facade": "svc_*",
        "a 1.2.3.4.5": "a *.5",
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r.name: r.k for r in df.select("name", al.group_key_column("name").alias("k")).collect()}
    assert got == cases
    again = spark.createDataFrame([(v,) for v in cases.values()], "name string")
    assert {r.k for r in again.select(al.group_key_column("name").alias("k")).collect()} == set(cases.values())


def test_merged_names_are_counted(spark):
    (inc,) = _incidents(spark, [(i, f"job_{i}0000a late", 100, 2, "n1", 1) for i in (3, 1, 2, 1)])
    assert (inc.name, inc.name_variants, inc.instances) == ("job_10000a late  (+2 name variants)", 3, 4)


def test_each_poll_has_its_own_metric_window(spark, sf001):
    from fleetlens.functions.columns import ntz_to_epoch
    from fleetlens.plans.alerts import Cycle
    from fleetlens.sources.tables import TableSet

    tables = TableSet(spark, sf001)
    polls = (tables.problem_snapshots.groupBy("snapshot_id").agg(F.max(ntz_to_epoch(F.col("polled_at"))).alias("now"))
             .where(F.col("snapshot_id").isin(100500, 100600, 100672)))
    snapshots = tables.problem_snapshots.join(polls.select("snapshot_id"), "snapshot_id", "left_semi")
    problems, incidents, membership = al.correlate(snapshots, tables.alert_triggers, all_snapshots=True)
    got = rows_of_spark(al.recent_metric_summary(incidents, membership, problems, tables.metric_items, tables.history_samples, polls, by=["snapshot_id"]))
    want = []
    for sid, now in rows_of_spark(polls):
        cycle = Cycle(spark, sf001, sid, now=now)
        cycle.history = cycle.history.where(F.col("clock") <= now)  # what had been measured by then
        want += [(sid, *r) for r in rows_of_spark(cycle.metric_summary())]
    assert_same_rows(got, want)
    assert any(r[6] for r in got)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from fleetlens.sources.tables import read_table
    snaps = read_table(spark, sf001, "problem_snapshots")
    trig = read_table(spark, sf001, "alert_triggers")
    a = al.alert_reduction_report(snaps, trig)
    b = al.alert_reduction_report(snaps.repartition(7, "eventid"), trig.repartition(3))
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
