import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import utilization
from fleetlens.plans import capacity
from fleetlens.plans.defaults import AS_OF
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark
from tests.test_loads import latest

EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sorted_lists(spark, request, folder):
    root = request.getfixturevalue(folder)
    items = {r["itemid"]: r for r in brute.table(root, "metric_items") if r["status"] == 0 and r["value_type"] in (0, 3)
             and (r["units"] or "")[:64] == "%" and r["key_"].split("[")[0] != "vfs.fs.dependent.size"}
    own = defaultdict(list)
    for (item, clock), r in latest(brute.table(root, "trend_loads")).items():
        day = (EPOCH + dt.timedelta(seconds=clock)).date()
        if item in items and r["value_avg"] is not None and AS_OF - dt.timedelta(days=14) <= day <= AS_OF:
            own[item].append(r)
    want = []
    for item, rows in own.items():
        values = sorted(r["value_avg"] for r in rows)
        part = lambda p: next(v for i, v in enumerate(values, 1) if 100 * i >= p * len(values))
        weight = sum(r["num"] or 0 for r in rows)
        peak = max((r["value_avg"], r["clock"]) for r in rows)[1]
        hosts = items[item]["hosts"]
        want.append((item, hosts[0]["host"] if hosts else "", items[item]["name"][:1024], len(rows),
                     math.fsum(r["value_avg"] * (r["num"] or 0) for r in rows) / weight if weight else None, part(5), part(95),
                     min((r["value_min"] for r in rows if r["value_min"] is not None), default=None),
                     max((r["value_max"] for r in rows if r["value_max"] is not None), default=None), EPOCH + dt.timedelta(seconds=peak)))
    assert want
    assert_same_rows(rows_of_spark(capacity.utilization_report(spark, root)), want)


def plain_backtest(daily):
    """Every forecast from its own past days only, with the sums of least squares written out."""
    volumes = defaultdict(dict)
    for r in daily:
        volumes[r["host"], r["hostid"], r["filesystem"]][r["day"].toordinal()] = r["pct_used_last"]
    errors = defaultdict(list)
    for days in volumes.values():
        for d, now in days.items():
            past = [(x, days[x]) for x in range(d - 14, d + 1) if x in days]
            known = [(x, y) for x, y in past if y is not None]
            mx, my = (sum(v[i] for v in known) / max(len(known), 1) for i in (0, 1))
            square = sum((x - mx) ** 2 for x, _ in known)
            growth = sum((x - mx) * (y - my) for x, y in known) / square if square else 0
            for h in (1, 7, 14):
                actual = days.get(d + h)
                if now is not None and actual is not None:
                    forecast = now + h * growth if growth > 0.01 and len(past) >= 5 else now
                    errors[dt.date.fromordinal(d), h].append((forecast - actual, now - actual))
    mean = lambda values: math.fsum(values) / len(values)
    return [(*key, len(e), mean([abs(a) for a, _ in e]), mean([a for a, _ in e]), mean([abs(b) for _, b in e])) for key, e in errors.items()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_matches_plain_loops(spark, request, folder):
    root = request.getfixturevalue(folder)
    daily = [r.asDict() for r in capacity.filesystem_daily(spark, root).collect()]
    got = rows_of_spark(capacity.capacity_forecast_backtest(spark, root))
    assert got
    assert_same_rows(got, plain_backtest(daily), tol=1e-7)


def test_later_days_change_no_row(spark, sf001):
    daily = capacity.filesystem_daily(spark, sf001).cache()
    last = daily.agg(F.max("day")).first()[0] - dt.timedelta(days=10)
    full = utilization.forecast_backtest(daily).where(F.date_add("day", F.col("horizon_days")) <= last)
    assert_same_rows(rows_of_spark(utilization.forecast_backtest(daily.where(F.col("day") <= last))), rows_of_spark(full))
