"""As-of lookup of the poll that was current when an event arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ntz_literal, ntz_to_epoch
from fleetlens.operators.ranking import global_rank

BUCKET_SECONDS = 3600
POLL_SECONDS = 900  # between a poll and one that listed no problems


def poll_intervals(snapshots: DataFrame) -> DataFrame:
    """One row per poll that listed problems, with the next such poll and its time.

    Polls are numbered in (polled_at, snapshot_id) order by a distributed
    rank, and each one meets its successor through an equi-join on the
    number plus one, so no single task orders the whole poll list.
    """
    polls = snapshots.groupBy("snapshot_id").agg(F.max("polled_at").alias("polled_at"))
    numbered = global_rank(polls, [F.col("polled_at").asc(), F.col("snapshot_id").asc()], "_seq")
    successor = numbered.select((F.col("_seq") - 1).alias("_seq"), F.col("polled_at").alias("next_polled_at"),
                                F.col("snapshot_id").alias("next_snapshot_id"))
    return numbered.join(successor, "_seq", "left").drop("_seq")


def polls_between(snapshots: DataFrame, first: dt.datetime | None, last: dt.datetime | None) -> DataFrame:
    """Rows of the polls that are current at some time from ``first`` to ``last``, and of the one after; none without these times.

    The polls at either end are looked for within a day, and further away only if there is none.
    """
    if first is None:
        return snapshots.where(F.lit(False))
    at = F.col("polled_at")
    earlier = snapshots.where(at <= ntz_literal(first)).select("polled_at")
    later = snapshots.where(at > ntz_literal(last)).select("polled_at")
    day = dt.timedelta(days=1)
    start = earlier.where(at >= ntz_literal(first - day)).agg(F.max(at)).first()[0] or earlier.agg(F.max(at)).first()[0] or first
    end = later.where(at <= ntz_literal(last + day)).agg(F.min(at)).first()[0] or later.agg(F.min(at)).first()[0] or last
    return snapshots.where(at.between(ntz_literal(start), ntz_literal(end)))


def latest_poll_at(events: DataFrame, snapshots: DataFrame, time_col: str) -> DataFrame:
    """Add ``snapshot_id``: the poll with the latest polled_at <= ``time_col``.

    Poll intervals are spread over hour buckets and joined on the bucket, an
    equi-join with a range check, so each event meets only the one or two
    intervals of its hour. Events after the last poll's hour take the last
    poll; events before every poll get null.

    Ids that are missing between two polls belong to polls that listed no
    problems, each ``POLL_SECONDS`` after the one before it.
    """
    iv = poll_intervals(snapshots)
    start = ntz_to_epoch(F.col("polled_at"))
    end = ntz_to_epoch(F.col("next_polled_at"))
    first_b = F.floor(start / BUCKET_SECONDS)
    last_b = F.greatest(first_b, F.floor(F.coalesce(end, start) / BUCKET_SECONDS))
    buckets = iv.select(F.col("snapshot_id").alias("_sid"), F.col("polled_at").alias("_from"),
                        F.col("next_polled_at").alias("_till"), (F.col("next_snapshot_id") - F.col("snapshot_id") - 1).alias("_empty"),
                        F.explode(F.sequence(first_b, last_b)).alias("_bucket"))
    t = F.col(time_col)
    keyed = events.withColumn("_bucket", F.floor(ntz_to_epoch(t) / BUCKET_SECONDS))
    cond = [keyed["_bucket"] == buckets["_bucket"], t >= buckets["_from"],
            buckets["_till"].isNull() | (t < buckets["_till"])]
    matched = keyed.join(buckets, cond, "left").drop(buckets["_bucket"])
    last_sid = iv.select(F.max_by("snapshot_id", F.struct("polled_at", "snapshot_id"))).scalar()
    last_at = iv.select(F.max("polled_at")).scalar()
    passed = F.floor((ntz_to_epoch(t) - ntz_to_epoch(F.col("_from"))) / POLL_SECONDS)
    sid = F.coalesce(F.col("_sid") + F.least(passed, F.greatest(F.coalesce("_empty", F.lit(0)), F.lit(0))), F.when(t >= last_at, last_sid))
    return matched.withColumn("snapshot_id", sid).drop("_sid", "_from", "_till", "_empty", "_bucket")
