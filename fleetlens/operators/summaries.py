"""Hourly summaries of raw samples that outlast them, and percentiles of any group of hours.

A summary holds a quantile sketch, which can be merged. So the percentiles of a
host, the fleet or a period come from stored summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import epoch_to_date
from fleetlens.operators.loads import hour_of

SKETCH_SIZE = 4096  # keeps ranks well within half a percent, also after merging
LEVELS = {"host": ("hostid", "host", "metric_family", "units", "day"), "fleet": ("metric_family", "units", "day"), "period": ("metric_family", "units")}
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize_hours(samples: DataFrame) -> DataFrame:
    """One summary per ``itemid`` and ``hour``; rows sent twice count once."""
    return (samples.select("itemid", "clock", "ns", "value").distinct().groupBy("itemid", hour_of().alias("hour"))
            .agg(F.count("*").alias("samples"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
                 F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))


def complete_summaries(stored: DataFrame) -> DataFrame:
    """Of several summaries of an item's hour the one with the most samples, as an hour may have been summarized before it was over."""
    names = ["samples", "lowest", "highest", "sketch"]
    return stored.groupBy("itemid", "hour").agg(F.max_by(F.struct(*names), "samples").alias("best")).select("itemid", "hour", "best.*")


def sample_percentiles(summaries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Samples, extremes and percentiles per host and day, per day, and of the whole period, by metric family and unit.

    Each level is merged from the one before, so the hours are read once.
    """
    rows = (summaries.join(catalog.select("itemid", "hostid", "host", "metric_family", "units"), "itemid")
            .select("hostid", "host", "metric_family", "units", epoch_to_date(F.col("hour")).alias("day"), "samples", "lowest", "highest", "sketch"))
    kinds = {c: kind for c, kind in rows.dtypes if c in LEVELS["host"]}
    parts = []
    for level, keys in LEVELS.items():
        rows = rows.groupBy(*keys).agg(F.sum("samples").alias("samples"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
                                       F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        parts.append(rows.select(F.lit(level).alias("level"), *((F.col(c) if c in keys else F.lit(None).cast(kind)).alias(c) for c, kind in kinds.items()), "samples", "lowest", "highest",
                                 *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items())))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
