import datetime as dt
import math
from collections import defaultdict

import pytest

from fleetlens.operators import loads
from fleetlens.plans import ingest
from fleetlens.plans.defaults import LOADED_AT, SELECT_FROM, UNTIL
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark

MEASURES = ("value_min", "value_avg", "value_max")


def selected(root):
    return {r["itemid"] for r in brute.table(root, "metric_items") if r["status"] == 0 and r["value_type"] in (0, 3)}


def latest(rows):
    """The row that counts of every item-hour: the last loaded, then the one with the larger values."""
    best = {}
    low = lambda v: -math.inf if v is None else v
    for r in rows:
        rank = (r["_loaded_at"], low(r["num"]), low(r["value_avg"]), low(r["value_max"]), low(r["value_min"]))
        key = (r["itemid"], r["clock"])
        if key not in best or rank > best[key][0]:
            best[key] = rank, r
    return {key: r for key, (_, r) in best.items()}


def plain_reconciliation(up, down):
    days = defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    for key in up.keys() | down.keys():
        day = days[dt.date(1970, 1, 1) + dt.timedelta(days=key[1] // 86400)]
        a, b = up.get(key), down.get(key)
        day[0] += a is not None
        day[1] += b is not None
        day[2] += b is None
        day[3] += a is None
        changed = a and b and (a[0] != b[0] or any(abs(x - y) > 1e-9 * max(abs(x), abs(y)) for x, y in zip(a[1:], b[1:])))
        day[4] += bool(changed)
        if b is None or changed:
            day[5].add(key[0])
    return [(day, *counts, len(items)) for day, (*counts, items) in days.items()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconciliation_matches_plain_loops(spark, request, folder):
    root = request.getfixturevalue(folder)
    items = selected(root)
    inside = lambda key: key[0] in items and SELECT_FROM <= key[1] <= UNTIL
    number = lambda r: (int(r["num"] or 0), *(float(r[m] or 0) for m in MEASURES))
    up = {key: number(r) for r in brute.table(root, "trend_export") if inside(key := (int(r["itemid"]), int(r["clock"])))}
    down = {key: number(r) for key, r in latest(brute.table(root, "trend_loads")).items() if inside(key)}
    got = rows_of_spark(ingest.load_reconciliation(spark, root))
    assert_same_rows(got, plain_reconciliation(up, down))
    assert all(r[1] - r[3] == r[2] - r[4] for r in got)


def test_planted_differences_are_found(spark):
    # Made-up loads of two items: one hour is missing, one is extra, three changed, and one differs by rounding only.
    schema = "itemid long, clock long, num int, value_min double, value_avg double, value_max double"
    up = {(1, 0): (1, 1.0, 2.0, 3.0), (1, 3600): (1, 1.0, 2.0, 3.0), (2, 7200): (60, 0.0, 5.0, 9.0), (2, 90000): (1, 0.0, 0.0, 0.0), (1, 90000): (1, 1.0, 1.0, 1.0)}
    down = {(1, 0): (1, 1.0, 2.0 + 1e-10, 3.0), (2, 7200): (59, 0.0, 5.0, 9.0), (2, 3600): (1, 1.0, 1.0, 1.0), (2, 90000): (1, 0.0, 0.0, 1e-12), (1, 90000): (1, 1.0, 1.1, 1.0)}
    tables = [spark.createDataFrame([(*k, *v) for k, v in side.items()], schema) for side in (up, down)]
    got = rows_of_spark(loads.reconcile_loads(*tables))
    assert_same_rows(got, plain_reconciliation(up, down))
    assert_same_rows(got, [(dt.date(1970, 1, 1), 3, 3, 1, 1, 1, 2), (dt.date(1970, 1, 2), 2, 2, 0, 0, 2, 2)])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gaps_are_rebuilt_once(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    items = selected(root)
    landed = {(r["itemid"], r["clock"] // 3600) for r in brute.table(root, "trend_loads")}
    hours = defaultdict(set)
    for r in brute.table(root, "history_samples"):
        if r["itemid"] in items and (r["itemid"], r["clock"] // 3600) not in landed:
            hours[r["itemid"], r["clock"] // 3600].add((r["clock"], r["ns"], r["value"]))
    want = []
    for (item, hour), samples in hours.items():
        values = [v for _, _, v in samples]
        want.append((item, hour * 3600, len(values), min(values), math.fsum(values) / len(values), max(values), LOADED_AT))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.take_over(read_table(spark, root, "trend_loads"), read_table(spark, root, "load_state"))
    state = rows_of_spark(warehouse.state())
    assert want
    assert_same_rows(rows_of_spark(ingest.trend_gap_repair(spark, root, warehouse=warehouse)), want)
    assert ingest.trend_gap_repair(spark, root, warehouse=warehouse).count() == 0
    assert warehouse.trends().count() == len(brute.table(root, "trend_loads")) + len(want) and rows_of_spark(warehouse.state()) == state
