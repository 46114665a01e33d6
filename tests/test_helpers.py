import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlens.functions.columns import epoch_to_date, epoch_to_ntz, format_epoch_utc, ntz_literal
from fleetlens.operators.asof import latest_poll_at
from fleetlens.operators.lookup import keep_keys
from fleetlens.operators.ranking import first_rows, global_rank


def test_global_rank_over_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 50), rnd.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, a int, b double").repartition(11)
    order = [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]
    got = {r.id: r.rank for r in global_rank(df, order).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    assert [got[r[0]] for r in expected] == list(range(1, 5001))



def test_first_rows_matches_sort_and_limit(spark):
    rnd = random.Random(11)
    # A third of the rows share one leading value, some rows are exact copies,
    # and the leading column is skewed towards small values.
    rows = [(100, rnd.randint(0, 9), rnd.random()) for _ in range(1500)]
    rows += [(int(rnd.expovariate(0.01)), rnd.randint(0, 9), rnd.random()) for _ in range(3000)]
    rows += rows[:200]
    df = spark.createDataFrame(rows, "clock long, itemid long, value double").repartition(9)
    order = ["clock", "itemid", "value"]
    expected = sorted(rows)
    for n in (0, 1, 37, 1499, 1500, 2500, len(rows) - 1, len(rows), len(rows) + 5):
        for merge_limit in (0, 10**9):
            got = sorted(tuple(r) for r in first_rows(df, order, n, merge_limit=merge_limit).collect())
            assert got == expected[:n], (n, merge_limit)


def test_keep_keys_broadcast_and_shuffled_paths_agree(spark):
    rows = spark.createDataFrame([(i % 7, i) for i in range(200)] + [(None, 999)], "k long, v long")
    keys = spark.createDataFrame([(1,), (3,), (3,), (None,), (42,)], "k long")
    expected = sorted((r[0], r[1]) for r in rows.collect() if r[0] in (1, 3))
    for limit in (0, 1, 10):
        got = sorted(tuple(r) for r in keep_keys(rows, keys, ["k"], limit=limit).collect())
        assert got == expected, limit

def _ts(h, m=0, day=1):
    return dt.datetime(2026, 3, day, h, m)


def test_latest_poll_at_edges(spark):
    polls = [(1, _ts(1)), (2, _ts(1, 15)), (3, _ts(9, 30)), (4, _ts(0, 0, day=4))]
    snaps = spark.createDataFrame([(s, t, 10 * s) for s, t in polls], "snapshot_id long, polled_at timestamp_ntz, eventid long")
    requests = [
        (100, _ts(0, 59)),            # before every poll
        (101, _ts(1)),                # exactly at poll 1
        (102, _ts(1, 14, )),          # inside poll 1
        (103, _ts(1, 15)),            # exactly at poll 2
        (104, _ts(5, 0)),             # hours after poll 2, same day
        (105, _ts(23, 59, day=3)),    # two days later, still poll 3
        (106, _ts(0, 0, day=4)),      # at the last poll
        (107, _ts(12, 0, day=9)),     # days after the last poll
    ]
    req = spark.createDataFrame(requests, "request_id long, received_at timestamp_ntz")
    got = {r.request_id: r.snapshot_id for r in latest_poll_at(req, snaps, "received_at").collect()}
    assert got == {100: None, 101: 1, 102: 1, 103: 2, 104: 2, 105: 3, 106: 4, 107: 4}


def test_time_helpers_ignore_the_session_zone(spark):
    row = spark.range(1).select(
        epoch_to_ntz(F.lit(1773619199)).alias("ts"), epoch_to_date(F.lit(1773619199)).alias("d"),
        epoch_to_date(F.lit(1773619200)).alias("d2"), format_epoch_utc(F.lit(0)).alias("s"),
        ntz_literal(dt.datetime(2026, 3, 16, 6, 0)).alias("lit")).first()
    assert row.ts == dt.datetime(2026, 3, 15, 23, 59, 59)
    assert row.d == dt.date(2026, 3, 15) and row.d2 == dt.date(2026, 3, 16)
    assert row.s == "1970-01-01 00:00:00" and row.lit == dt.datetime(2026, 3, 16, 6, 0)
