import datetime as dt
import math

from fleetlens.operators import capacity as cap
from fleetlens.plans import capacity

AS_OF = dt.date(2026, 3, 14)


def _calendar_by_hand(rows, as_of, horizon, level=95.0):
    """Brute force: walk every day ahead and every volume."""
    out = []
    for k in range(1, horizon + 1):
        crossing = 0
        at_or_above = 0
        for current, slope, days in rows:
            if current is None:
                continue
            if current >= level:
                reach = 0
            elif slope is not None and slope > 0.01 and days >= 5:
                reach = math.ceil((level - current) / slope)
            else:
                continue
            crossing += reach == k
            at_or_above += reach <= k
        out.append((as_of + dt.timedelta(days=k), k, crossing, at_or_above))
    return out


def test_fill_calendar_matches_brute_force_on_odd_rows(spark):
    # Made-up volumes: already full, exactly at the level, short history, tiny or
    # negative or missing slope, crossing on the last day and just after it.
    rows = [
        (99.0, 0.5, 10), (95.0, None, 3), (90.0, 1.0, 4), (90.0, 0.01, 10), (90.0, -2.0, 10),
        (90.0, None, 10), (None, 1.0, 10), (94.5, 0.5, 5), (94.5, 0.4, 5), (80.0, 0.5, 14),
        (80.0, 0.49, 14), (10.0, 3.0, 7), (10.0, 3.0, 7),
    ]
    schema = "host string, hostid long, filesystem string, pct_used_current double, pct_per_day double, days_observed long"
    df = spark.createDataFrame([(f"h{i}", i, "/", c, s, d) for i, (c, s, d) in enumerate(rows)], schema)
    got = [tuple(r) for r in cap.volume_fill_calendar(df, AS_OF, horizon_days=30).orderBy("days_ahead").collect()]
    assert got == _calendar_by_hand(rows, AS_OF, 30)


def test_fill_calendar_over_the_tables(spark, sf001):
    forecast = capacity.volume_forecast(spark, sf001, AS_OF)
    rows = [(r.pct_used_current, r.pct_per_day, r.days_observed) for r in forecast.collect()]
    got = [tuple(r) for r in capacity.volume_fill_calendar(spark, sf001, AS_OF, 45).orderBy("days_ahead").collect()]
    assert got == _calendar_by_hand(rows, AS_OF, 45)
    assert [r[1] for r in got] == list(range(1, 46))


def test_headroom_status_boundaries(spark):
    today, old = AS_OF, AS_OF - dt.timedelta(days=2)
    # current, growth per day, days observed, last day -> free, days to full, status
    cases = [
        ((55.0, 0.5, 10, today), (45.0, 90.0, "trending")),
        ((54.9, 0.5, 10, today), (45.1, 90.2, "ok")),
        ((70.0, 1.0, 5, today), (30.0, 30.0, "warning")),
        ((70.0, 1.0, 4, today), (30.0, None, "ok")),
        ((93.0, 1.0, 10, today), (7.0, 7.0, "critical")),
        ((90.0, 0.01, 10, today), (10.0, None, "warning")),
        ((84.999, None, 1, today), (15.0, None, "ok")),
        ((85.0, None, 1, today), (15.0, None, "warning")),
        ((95.0, -1.0, 10, AS_OF - dt.timedelta(days=1)), (5.0, None, "critical")),
        ((99.0, 1.0, 10, old), (1.0, 1.0, "stale")),
        ((None, 1.0, 10, today), (None, None, "ok")),
    ]
    growth = spark.createDataFrame([(f"h{i:02}", i, "/", *c) for i, (c, _) in enumerate(cases)],
                                   "host string, hostid long, filesystem string, pct_used_current double, pct_per_day double, "
                                   "days_observed long, last_day date")
    got = cap.host_headroom(cap.volume_forecast(growth, AS_OF)).orderBy("host").collect()
    assert [(r.pct_free, r.days_to_full, r.status) for r in got] == [want for _, want in cases]


def test_filesystem_day_and_growth_with_gaps(spark):
    day = lambda d: dt.datetime(2026, 3, d)
    hour = lambda d, h, low, mean, high, **other: {
        "host": "db", "hostid": 1, "filesystem": "C:", "metric_family": "vfs.fs.dependent.size", "measurement_mode": "pused",
        "is_internal": False, "day": day(d).date(), "hour_ts": day(d) + dt.timedelta(hours=h),
        "value_min": low, "value_avg": mean, "value_max": high} | other
    rows = [hour(1, 0, 1.0, 10.0, 30.0), hour(1, 5, 5.0, 20.0, 25.0), hour(3, 1, 2.0, 40.0, 41.0), hour(3, 9, None, None, None),
            hour(5, 2, 30.0, 60.0, 61.0), hour(5, 3, 0.0, 1.0, 2.0, measurement_mode="free"), hour(5, 4, 0.0, 1.0, 2.0, is_internal=True),
            hour(5, 5, 0.0, 1.0, 2.0, filesystem=None)]
    hours = spark.createDataFrame(rows, "host string, hostid long, filesystem string, metric_family string, measurement_mode string, "
                                        "is_internal boolean, day date, hour_ts timestamp_ntz, value_min double, value_avg double, value_max double")
    daily = cap.filesystem_daily(hours)
    got = [(r.day.day, r.pct_used_avg, r.pct_used_max, r.pct_used_min, r.pct_used_last, r.hours_observed) for r in daily.orderBy("day").collect()]
    assert got == [(1, 15.0, 30.0, 1.0, 20.0, 2), (3, 40.0, 41.0, 2.0, None, 2), (5, 60.0, 61.0, 30.0, 60.0, 1)]
    growth = cap.volume_growth(daily, AS_OF).first()
    assert (growth.days_observed, growth.last_day.day, growth.pct_used_current, growth.pct_per_day) == (3, 5, 60.0, 10.0)
    worst = {r.day.day: r.worst_volume_pct for r in cap.host_worst_daily(daily).collect()}
    assert worst == {1: 20.0, 3: None, 5: 60.0}
