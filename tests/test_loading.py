import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import capacity as cap
from fleetlens.operators import quality as q
from fleetlens.plans.ingest import run_extract
from fleetlens.plans.refresh import refresh
from fleetlens.schemas import LOAD_STATE, METRIC_ITEMS, TREND_EXPORT, TREND_LOADS
from fleetlens.sources import ingest
from fleetlens.sources.sinks import TableGroup, write_table
from fleetlens.sources.tables import read_table, table_path
from fleetlens.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of_spark

T0 = 1773100800
LOADED = dt.datetime(2026, 3, 16, 6, 0)


def _items(spark):
    host = [{"hostid": 7, "host": "db01"}]
    return spark.createDataFrame([
        (1, "FS used", "vfs.fs.dependent.size[C:,pused]", "%", 0, "1m", 0, "50", host),
        (2, "Disabled", "agent.ping", None, 3, "1m", 1, "1", host),
        (3, "Log item", "log[x]", "", 2, "1m", 0, "", host),
        (4, "x" * 1100, "VFS.FS.size[/,pused]", "u" * 70, None, "d" * 70, 0, None, []),
    ], METRIC_ITEMS)


def _export(spark, rows):
    return spark.createDataFrame(rows, TREND_EXPORT)


def test_select_and_land_items(spark):
    sel = ingest.select_items(_items(spark))
    assert sorted(r.itemid for r in sel.collect()) == [1]
    allowed = ingest.select_items(_items(spark), value_types=(0, 3, 2))
    landed = {r.itemid: r for r in ingest.land_items(allowed.union(
        ingest.select_items(_items(spark).withColumn("value_type", F.lit(0)).where("itemid = 4"))), LOADED).collect()}
    assert landed[4].hostid == 0 and landed[4].host == "" and len(landed[4].name) == 1024
    assert len(landed[4].units) == 64 and len(landed[4].delay) == 64
    assert landed[3].units == "" and landed[1]._loaded_at == LOADED
    found = ingest.select_items(_items(spark), key_filter="FS.").collect()
    assert [r.itemid for r in found] == [1]


def test_select_trends_range_is_closed(spark):
    rows = [("1", str(T0 - 3600), "1", "1", "1", "1"), ("1", str(T0), "2", None, "2.5", None),
            ("1", str(T0 + 7200), "3", "3", "3", "3"), ("9", str(T0), "1", "1", "1", "1")]
    ids = spark.createDataFrame([(1,)], "itemid long")
    got = ingest.select_trends(_export(spark, rows), ids, T0, T0 + 7200).orderBy("clock").collect()
    assert [r.clock for r in got] == [T0, T0 + 7200]
    landed = ingest.land_trends(ingest.select_trends(_export(spark, rows), ids, T0, T0 + 7200), LOADED).collect()
    assert (landed[0].value_min, landed[0].value_avg, landed[0].value_max) == (0.0, 2.5, 0.0) or \
           (landed[1].value_min, landed[1].value_avg, landed[1].value_max) == (0.0, 2.5, 0.0)


def test_time_range_reaches_the_scan(spark, sf001):
    plan = ingest.select_trends(read_table(spark, sf001, "trend_export"), spark.range(1).select(F.col("id").alias("itemid")),
                                T0, T0 + 86400)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(clock" in plan


def test_malformed_numbers_stop_the_load(spark):
    rows = [("1", str(T0), "many", "1", "1", "1")]
    ids = spark.createDataFrame([(1,)], "itemid long")
    with pytest.raises(Exception):
        ingest.land_trends(ingest.select_trends(_export(spark, rows), ids, T0, T0), LOADED).collect()


def test_load_profile_windows(spark):
    clocks = [T0, T0 + 86399, T0 + 86400, T0 + 2 * 86400]
    df = spark.createDataFrame([(1, c) for c in clocks], "itemid long, clock long")
    got = [(r.window_index, r.window_start, r.window_end, r.rows, r.total_rows)
           for r in ingest.load_profile(df, T0, T0 + 3 * 86400, 3).orderBy("window_index").collect()]
    assert got == [(0, T0, T0 + 86400, 2, 4), (1, T0 + 86400, T0 + 2 * 86400, 1, 4), (2, T0 + 2 * 86400, T0 + 3 * 86400, 1, 4)]
    last = [r.rows for r in ingest.load_profile(spark.createDataFrame([(1, T0 + 86400)], "itemid long, clock long"),
                                                 T0, T0 + 86400, 1).collect()]
    assert last == [1]


def test_load_range_choice_and_watermark(spark):
    state = spark.createDataFrame([("items", 5, LOADED)], LOAD_STATE)
    assert ingest.choose_load_range(state, T0) == (T0 - 86400, "default")
    state2 = spark.createDataFrame([("trends", T0 - 3600, LOADED), ("items", 5, LOADED)], LOAD_STATE)
    assert ingest.choose_load_range(state2, T0) == (T0 - 3600, "watermark")
    assert ingest.choose_load_range(state2, T0, backfill_days=2) == (T0 - 2 * 86400, "backfill")
    empty = spark.createDataFrame([(0, None)], "rows bigint, newest_clock bigint")
    assert sorted(rows_of_spark(ingest.advance_watermark(state2, empty, LOADED))) == sorted(rows_of_spark(state2))
    some = spark.createDataFrame([(3, T0)], "rows bigint, newest_clock bigint")
    got = {r.stream: r.watermark for r in ingest.advance_watermark(state, some, LOADED).collect()}
    assert got == {"items": 5, "trends": T0}


def test_write_table_appends_every_row(spark):
    dest = os.path.join(tempfile.mkdtemp(prefix="fleetlens-write-"), "t")
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a long, b string")
    assert write_table(df, "t", dest).first().rows_written == 3
    assert write_table(df, "t", dest).first().rows_written == 3
    assert sorted(rows_of_spark(spark.read.parquet(dest))) == sorted(rows_of_spark(df) * 2)


def _warehouse(spark, root):
    return Warehouse(spark, tempfile.mkdtemp(prefix="fleetlens-wh-"), trend_archive=[table_path(root, "trend_loads")],
                     initial_state=table_path(root, "load_state"))


def test_extract_twice_leaves_marts_unchanged(spark, sf001):
    wh = _warehouse(spark, sf001)
    items, export = read_table(spark, sf001, "metric_items"), read_table(spark, sf001, "trend_export")
    first = run_extract(wh, items, export, 1773619200, LOADED)
    daily1 = rows_of_spark(cap.filesystem_daily_from_trends(wh.trends(), cap.item_catalog(wh.items())))
    mark1 = {r.stream: r.watermark for r in wh.state().collect()}["trends"]
    assert mark1 == first.newest_clock and first.source == "watermark"
    second = run_extract(wh, items, export, 1773619200, dt.datetime(2026, 3, 16, 7, 0))
    assert second.since == mark1 and 0 < second.rows_loaded < first.rows_loaded
    daily2 = rows_of_spark(cap.filesystem_daily_from_trends(wh.trends(), cap.item_catalog(wh.items())))
    assert_same_rows(daily2, daily1)
    assert sum(r.rows for r in first.per_day.collect()) == first.rows_loaded


def test_latest_trends_ignores_reloads(spark, sf001):
    trends = read_table(spark, sf001, "trend_loads")
    once = rows_of_spark(cap.latest_trends(trends))
    assert_same_rows(rows_of_spark(cap.latest_trends(trends.unionByName(trends))), once)
    assert_same_rows(rows_of_spark(cap.latest_trends(trends.repartition(5, "clock"))), once)


def test_dedup_tie_breaks(spark):
    t = dt.datetime(2026, 3, 1, 6, 0)
    rows = [(1, 0, 5, 1.0, 2.0, 3.0, t), (1, 0, 6, 1.0, 1.0, 3.0, t), (1, 0, 9, None, None, None, t - dt.timedelta(days=1)),
            (2, 0, 4, 1.0, None, 1.0, t), (2, 0, 4, 1.0, 0.5, 1.0, t)]
    got = {r.itemid: (r.num, r.value_avg) for r in cap.latest_trends(spark.createDataFrame(rows, TREND_LOADS)).collect()}
    assert got == {1: (6, 1.0), 2: (4, 0.5)}


def test_refresh_publishes_only_when_checks_pass(spark, sf001):
    wh = _warehouse(spark, sf001)
    marts = TableGroup(spark, f"{wh.location}/marts")
    items, export = read_table(spark, sf001, "metric_items"), read_table(spark, sf001, "trend_export")
    result = refresh(wh, marts, items, export, 1773619200, LOADED, dt.date(2026, 3, 16))
    failing = [r for r in result.checks.collect() if not r.passed]
    assert bool(failing) != result.published
    assert all(marts.read(n) is None for n in ("item_catalog", "fleet_daily")) != result.published
    assert {r.table_name for r in result.tables.collect()} == {"item_catalog", "metric_hours", "filesystem_daily",
                                                               "host_headroom", "fleet_daily"}


def test_refresh_publishes_clean_data(spark, sf001):
    clean_dir = tempfile.mkdtemp(prefix="fleetlens-clean-")
    trends = read_table(spark, sf001, "trend_loads").where("value_avg IS NOT NULL")
    trends.write.parquet(os.path.join(clean_dir, "trend_loads.parquet"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="fleetlens-wh-"),
                   trend_archive=[os.path.join(clean_dir, "trend_loads.parquet")],
                   initial_state=table_path(sf001, "load_state"))
    marts = TableGroup(spark, f"{wh.location}/marts")
    result = refresh(wh, marts, read_table(spark, sf001, "metric_items"), read_table(spark, sf001, "trend_export"),
                     1773619200, LOADED, dt.date(2026, 3, 16))
    bad = [(r.table_name, r.check_kind, r.columns) for r in result.checks.collect() if not r.passed]
    assert result.published == (not bad)
    if result.published:
        assert marts.read("host_headroom").count() == [r.rows for r in result.tables.collect()
                                                       if r.table_name == "host_headroom"][0]


def test_tables_of_a_group_become_current_together(spark):
    group = TableGroup(spark, tempfile.mkdtemp(prefix="fleetlens-group-"))
    for version in (1, 2):
        for name in ("a", "b"):
            group.stage(spark.range(version), name, f"v{version}")
            if version == 2:  # staged, not yet published
                assert group.read("a").count() == group.read("b").count() == 1
        group.publish_all(f"v{version}")
    assert group.read("a").count() == group.read("b").count() == 2


def test_checks_catch_planted_defects(spark):
    df = spark.createDataFrame([(1, "a", 50.0, "ok"), (1, "a", None, "bad"), (2, None, 101.0, "ok"),
                                (3, "", float("nan"), None)], "id long, host string, pct double, status string")
    assert q.check_not_null(df, "host", ["id"]).count() == 1
    assert [r.value for r in q.check_unique(df, "id").collect()] == [1]
    assert q.check_unique_combination(df, ["id", "host"]).count() == 1
    assert sorted(r.id for r in q.check_range(df, "pct", 0, 100, ["id"]).collect()) == [2, 3]
    assert q.check_range(df, "pct", 50, 100, ["id"], inclusive=False).count() == 3
    assert [(r.value, r.occurrences) for r in q.check_values(df, "status", q.HEADROOM_STATUSES).collect()] == [("bad", 1)]
    nulls = spark.createDataFrame([(None, None), (None, None)], "a string, b string")
    assert q.check_unique_combination(nulls, ["a", "b"]).first().occurrences == 2
    assert q.check_unique(nulls, "a").count() == 0


@pytest.mark.parametrize("limit,merge_limit", [(100_000, 0), (5_000, 0), (100_000, 10**9)])
def test_history_limit_is_exact_when_it_cuts(spark, limit, merge_limit):
    """At this scale the limit cuts the range. With no merge allowance the
    distributed first-rows path (quantile bound, then ranks) runs, otherwise
    Spark's top-k; both must equal ORDER BY ... LIMIT."""
    import fleetlens.plans as plans
    from fleetlens.plans import ingest as jobs
    from tests.compare import rows_of_sql
    from tests.conftest import data_root

    root = os.path.join(data_root(), "sf0.1")
    got = rows_of_spark(jobs.select_history(spark, root, limit=limit, merge_limit=merge_limit))
    expected = rows_of_sql(root, plans.reference_sql("select_history").replace("LIMIT 100000", f"LIMIT {limit}"))
    assert len(expected) == limit
    assert_same_rows(got, expected)


@pytest.mark.parametrize("since", [5, 95, 100, 1000])
def test_select_trends_compares_numbers_not_text(spark, since):
    clocks = ["7", "007", " 99", "99 ", "+100", "100", "0100", "950", "999", "1000", "1001", "20000", "-5"]
    rows = spark.createDataFrame([("1", c, "1", "0", "0", "0") for c in clocks],
                                 "itemid string, clock string, num string, value_min string, value_avg string, value_max string")
    ids = spark.createDataFrame([(1,)], "itemid long")
    got = sorted(r.clock for r in ingest.select_trends(rows, ids, since, 1000).collect())
    assert got == sorted(int(c) for c in clocks if since <= int(c) <= 1000)
