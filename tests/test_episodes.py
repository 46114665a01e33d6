import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import streams
from fleetlens.schemas import PROBLEM_SNAPSHOTS
from fleetlens.sources.tables import read_table
from fleetlens.streaming import episodes
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark

GAP = dt.timedelta(minutes=40)


def plain_episodes(rows, triggers):
    polls = defaultdict(list)
    for r in brute.attach([r for r in rows if not r["resolved"] and r["severity"] >= 2], triggers):
        polls[r["group_key"]].append(r)
    out = []
    for key, own in polls.items():
        spells = []
        for r in sorted(own, key=lambda r: r["polled_at"]):
            if not spells or r["polled_at"] - spells[-1][-1]["polled_at"] > GAP:
                spells.append([])
            spells[-1].append(r)
        out += [(key, s[0]["polled_at"], s[-1]["polled_at"], *(len({r[c] for r in s}) for c in ("snapshot_id", "eventid", "host")),
                 max(r["severity"] for r in s)) for s in spells]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_episodes_match_plain_loops(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = plain_episodes(brute.table(root, "problem_snapshots"), brute.table(root, "alert_triggers"))
    assert_same_rows(rows_of_spark(streams.alert_episodes(spark, root)), want)


def arrive(spark, rows, inbox, name):
    """One more file for the stream."""
    path = os.path.join(os.path.dirname(inbox), name)
    spark.createDataFrame(rows, PROBLEM_SNAPSHOTS).coalesce(1).write.parquet(path)
    part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    os.link(os.path.join(path, part), os.path.join(inbox, f"{name}.parquet"))


def test_split_late_and_restarted_input(spark, sf001, tmp_path):
    rows = brute.table(sf001, "problem_snapshots")
    want = plain_episodes(rows, brute.table(sf001, "alert_triggers"))
    # Every row comes up to 20 hours late, so files mix polls and hold parts of them.
    rnd = random.Random(4)
    rows = sorted(rows, key=lambda r: r["polled_at"] + dt.timedelta(hours=rnd.uniform(0, 20)))
    inbox, deploy = str(tmp_path / "inbox"), str(tmp_path / "deploy")
    os.makedirs(inbox)
    for k in range(5):
        arrive(spark, rows[len(rows) * k // 5:len(rows) * (k + 1) // 5] + rows[:1] * (k == 0), inbox, f"part{k}")
        if k in (1, 2, 4):  # the stream stops and starts again
            episodes.start_episode_stream(spark, inbox, sf001, deploy, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(rows_of_spark(episodes.read_episodes(spark, deploy)), want)
    # What can't change any more is no longer carried along.
    newest = max(r["polled_at"] for r in rows)
    last = spark.read.schema(f"{episodes.SPELL}, batch long").parquet(f"{deploy}/open").where("batch = 4 and group_key is not null")
    assert 0 < last.count() < len(want) and last.agg(F.min("ended_at")).first()[0] >= newest - dt.timedelta(days=1) - GAP


def test_late_poll_joins_two_episodes(spark, sf001, tmp_path):
    # Made-up polls of one alert: two episodes an hour apart, then a late poll between them, then one that is too late.
    start = dt.datetime(2026, 3, 1)
    poll = lambda sid, minutes: {"snapshot_id": sid, "polled_at": start + dt.timedelta(minutes=minutes), "eventid": sid, "objectid": -1, "name": "Relay stuck",
                                 "clock": 1, "severity": 3, "acknowledged": 0, "resolved": False, "tags": []}
    inbox, deploy = str(tmp_path / "inbox"), str(tmp_path / "deploy")
    os.makedirs(inbox)
    seen = []
    for name, polls in {"a": [poll(1, 0), poll(3, 80)], "b": [poll(2, 40)], "c": [poll(9, 5000)], "d": [poll(4, 100)]}.items():
        arrive(spark, polls, inbox, name)
        episodes.start_episode_stream(spark, inbox, sf001, deploy).awaitTermination()
        got = sorted(rows_of_spark(episodes.read_episodes(spark, deploy)))
        seen.append([((r[1] - start) / dt.timedelta(minutes=1), (r[2] - start) / dt.timedelta(minutes=1), *r[3:]) for r in got])
    one, far = (0, 80, 3, 3, 1, 3), (5000, 5000, 1, 1, 1, 3)
    assert seen == [[(0, 0, 1, 1, 1, 3), (80, 80, 1, 1, 1, 3)], [one], [one, far], [one, far]]
