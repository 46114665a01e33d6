import os
import tempfile

from pyspark.sql import functions as F

from fleetlens.plans import streams
from fleetlens.sources.tables import read_table
from fleetlens.streaming import incidents as st
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark


def _split_snapshots(spark, root, folder, parts):
    """Write the polls of ``root`` into ``parts`` files, whole polls per file."""
    snaps = read_table(spark, root, "problem_snapshots")
    ids = sorted(r.snapshot_id for r in snaps.select("snapshot_id").distinct().collect())
    bounds = [ids[len(ids) * k // parts] for k in range(parts)] + [ids[-1] + 1]
    paths = []
    for k in range(parts):
        part = snaps.where((F.col("snapshot_id") >= bounds[k]) & (F.col("snapshot_id") < bounds[k + 1]))
        path = os.path.join(folder, f"stage-{k:02d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(stage_path, inbox, k):
    for name in os.listdir(stage_path):
        if name.endswith(".parquet"):
            os.link(os.path.join(stage_path, name), os.path.join(inbox, f"poll-{k:02d}.parquet"))


def test_stream_with_restart_equals_cycle_replay(spark, sf001):
    work = tempfile.mkdtemp(prefix="fleetlens-stream-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    stages = _split_snapshots(spark, sf001, work, 4)
    deploy = os.path.join(work, "deploy")
    for k in (0, 1):
        _publish(stages[k], inbox, k)
    q = st.start_incident_stream(spark, inbox, sf001, deploy, max_files_per_trigger=1)
    q.awaitTermination()
    for k in (2, 3):
        _publish(stages[k], inbox, k)
    q = st.start_incident_stream(spark, inbox, sf001, deploy, max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of_spark(st.read_stream_output(spark, deploy))
    assert_same_rows(got, brute.stream_replay(sf001))
    # Each reported incident was triaged, sent on both channels and logged once.
    logged = spark.read.json(st.StreamPaths(deploy).audit).select("logged_at", "group_key", "triage", "delivered_to").collect()
    polled = {r["snapshot_id"]: r["polled_at"].isoformat(timespec="milliseconds") for r in brute.table(sf001, "problem_snapshots")}
    reported = {(polled[r.snapshot_id], r.group_key) for r in st.read_stream_output(spark, deploy).collect()}
    assert len(logged) == len(reported) and {(r.logged_at, r.group_key) for r in logged} == reported
    assert all(r.triage and sorted(r.delivered_to) == ["ack", "card"] for r in logged)


def test_stream_job_equals_cycle_replay(spark, odd):
    assert_same_rows(rows_of_spark(streams.incident_stream(spark, odd)), brute.stream_replay(odd))


def test_poll_split_over_two_files_is_reported_as_one(spark, sf001):
    work = tempfile.mkdtemp(prefix="fleetlens-split-")
    inbox, deploy = os.path.join(work, "inbox"), os.path.join(work, "deploy")
    os.makedirs(inbox)
    # A first state write that was cut off leaves only its temporary folder.
    os.makedirs(os.path.join(deploy, "seen", "batch=0", "_temporary"))
    snaps = read_table(spark, sf001, "problem_snapshots")
    early = (F.col("snapshot_id") == snaps.select(F.min("snapshot_id")).first()[0]) & (F.col("eventid") % 2 == 0)
    for k, part in enumerate((snaps.where(early), snaps.where(~early))):
        part.coalesce(1).write.parquet(os.path.join(work, f"part-{k}"))
        _publish(os.path.join(work, f"part-{k}"), inbox, k)
        st.start_incident_stream(spark, inbox, sf001, deploy).awaitTermination()
    assert_same_rows(rows_of_spark(st.read_stream_output(spark, deploy)), brute.stream_replay(sf001))


def test_replayed_batch_overwrites_itself(spark, sf001):
    snaps = read_table(spark, sf001, "problem_snapshots")
    triggers = read_table(spark, sf001, "alert_triggers")
    empty = spark.createDataFrame([], st.FIRST_SEEN)
    a, _ = st.new_incidents_by_snapshot(snaps, triggers, empty)
    b, _ = st.new_incidents_by_snapshot(snaps.repartition(5), triggers, empty)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))


def test_event_triage_stream(spark, sf001):
    got = {r.request_id: r for r in streams.event_triage_stream(spark, sf001).collect()}
    expected = brute.event_lookup(sf001)
    assert len(got) == len(expected)
    for request_id, _eid, sid, found, key, _kind in expected:
        row = got[request_id]
        assert (row.snapshot_id, row.found, row.group_key) == (sid, found, key)
        assert (row.headline is not None) == found and (row.confidence is not None) == found
