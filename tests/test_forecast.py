import datetime as dt
import math

from pyspark.sql import functions as F

from fleetlens.functions.columns import epoch_to_date, epoch_to_ntz
from fleetlens.operators import forecast as fc
from fleetlens.plans import forecast

START = dt.date(2026, 2, 1)
EPOCH0 = int(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp())


def _hours(spark, spike=None):
    """Made-up hourly series: a daily cycle per item plus a small fixed wobble."""
    rows = []
    for item in (1, 2, 3):
        for d in range(20):
            for h in range(24):
                v = 50 + 10 * item * math.sin(h / 24 * 2 * math.pi) + ((d * 7 + h * 3) % 5) * 0.1
                if spike == (item, d, h):
                    v += 40
                rows.append((item, f"host{item}", f"item {item}", "cpu", EPOCH0 + (d * 24 + h) * 3600, v))
    df = spark.createDataFrame(rows, "itemid long, host string, item_name string, metric_family string, "
                                     "clock_epoch long, value_avg double")
    return df.withColumn("hour_ts", epoch_to_ntz(F.col("clock_epoch"))).withColumn("day", epoch_to_date(F.col("clock_epoch")))


def test_planted_spike_is_the_only_anomaly(spark):
    hours = _hours(spark, spike=(2, 18, 5))
    got = fc.metric_anomalies(hours, START + dt.timedelta(days=15)).collect()
    assert [(r.itemid, r.clock_epoch, r.direction) for r in got] == [(2, EPOCH0 + (18 * 24 + 5) * 3600, "high")]


def test_clean_series_have_no_anomalies(spark):
    assert fc.metric_anomalies(_hours(spark), START + dt.timedelta(days=15)).count() == 0


def test_hours_of_young_series_are_returned_unscored(spark):
    hours = _hours(spark).where((F.col("itemid") != 3) | (F.col("day") >= F.lit(START + dt.timedelta(days=12))))
    got = fc.metric_anomalies(hours, START + dt.timedelta(days=15)).collect()
    assert len(got) == 5 * 24 and {(r.itemid, r.score, r.direction) for r in got} == {(3, None, "unscored")}


def test_learned_forecast_recovers_known_growth(spark):
    """Volumes made up for the test grow at known rates; held-out days check the model."""
    rates = {"a": 0.5, "b": 1.0, "c": 2.0, "d": 0.0, "e": 1.5, "f": 0.25}
    rows = []
    for vol, r in rates.items():
        for d in range(30):
            level = 20 + r * d + (((d * 13) % 7) - 3) * 0.02
            rows.append((vol, 1, "C:", START + dt.timedelta(days=d), level))
    daily = spark.createDataFrame(rows, "host string, hostid long, filesystem string, day date, pct_used_last double")
    as_of = START + dt.timedelta(days=29)
    got = {r.host: r for r in fc.learned_fill_forecast(daily, as_of).collect()}
    for vol, r in rates.items():
        row = got[vol]
        assert abs(row.predicted_pct_per_day - r) < 0.05
        if r > 0:
            truth = (100 - (20 + r * 29)) / r
            assert abs(row.days_to_full - truth) <= 0.15 * truth + 1
        else:
            assert row.days_to_full is None or row.days_to_full > 365


def test_jobs_run_on_the_tables(spark, sf001):
    an = forecast.metric_anomaly_detection(spark, sf001)
    assert set(an.columns) >= {"itemid", "clock_epoch", "score", "direction"}
    assert an.where(F.abs("score") <= 4).count() == 0
    fcst = forecast.learned_capacity_forecast(spark, sf001)
    assert fcst.count() > 0 and fcst.where("days_to_full < 0").count() == 0
