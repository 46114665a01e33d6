"""Learned models over the hourly and daily series.

Anomalies: every metric series learns its own baseline per hour of day from a
training period (median and interquartile range), and later hours are scored
by their distance from it. Fill dates: one regression for the whole fleet
learns how a volume's recent behaviour (level and slopes over several
trailing windows) predicts its growth over the following days, and that
predicted growth replaces the trailing slope when projecting days to full.

Both train with distributed aggregations (``percentile_approx`` and MLlib's
linear regression); no series or volume is moved to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.capacity import VOLUME_KEY

IQR_TO_SIGMA = 1.349


def hourly_baseline(hours: DataFrame, train_until: dt.date, min_samples: int = 7) -> DataFrame:
    """Per (itemid, hour of day) median and robust scale of value_avg over
    days before ``train_until``."""
    train = hours.where((F.col("day") < F.lit(train_until)) & F.col("value_avg").isNotNull()
                        & ~F.isnan("value_avg"))
    q = F.percentile_approx("value_avg", [0.25, 0.5, 0.75], 10000)
    return (train.groupBy("itemid", F.hour("hour_ts").alias("hour_of_day"))
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("train_samples"))
            .where(F.col("train_samples") >= min_samples)
            .select("itemid", "hour_of_day", "train_samples",
                    F.col("_q")[1].alias("expected"),
                    ((F.col("_q")[2] - F.col("_q")[0]) / IQR_TO_SIGMA).alias("scale")))


def metric_anomalies(hours: DataFrame, train_until: dt.date, threshold: float = 4.0,
                     min_scale: float = 1e-6, min_samples: int = 7) -> DataFrame:
    """Hours on or after ``train_until`` whose average lies more than
    ``threshold`` robust deviations from the series' learned baseline.

    A series whose baseline has no spread (a flat counter) uses
    ``min_scale``, so any change from its constant value is flagged. Hours
    that cannot be scored, because the series has fewer than ``min_samples``
    earlier values for that hour of day, are returned as ``unscored``.
    """
    base = hourly_baseline(hours, train_until, min_samples)
    scored = (hours.where((F.col("day") >= F.lit(train_until)) & F.col("value_avg").isNotNull())
              .withColumn("hour_of_day", F.hour("hour_ts"))
              .join(base, ["itemid", "hour_of_day"], "left"))
    scale = F.when(F.col("scale").isNotNull(), F.greatest(F.col("scale"), F.lit(min_scale)))
    score = (F.col("value_avg") - F.col("expected")) / scale
    return (scored.withColumn("score", score)
            .where(F.col("score").isNull() | (F.abs(F.col("score")) > threshold))
            .select("itemid", "host", "item_name", "metric_family", "clock_epoch", "hour_ts", "value_avg",
                    "expected", F.col("scale"), "train_samples", "score",
                    F.when(F.col("score").isNull(), "unscored").when(F.col("score") > 0, "high").otherwise("low").alias("direction")))


def volume_features(daily: DataFrame) -> DataFrame:
    """Per volume and day: level and least-squares slopes over 3, 7 and 14 days."""
    x = F.unix_date("day")
    base = daily.where(F.col("pct_used_last").isNotNull()).select(*VOLUME_KEY, "day", "pct_used_last",
                                                                   x.alias("_x"))
    out = base
    for n in (3, 7, 14):
        w = Window.partitionBy(*VOLUME_KEY).orderBy("_x").rangeBetween(-(n - 1), 0)
        out = (out.withColumn(f"slope_{n}", F.regr_slope(F.col("pct_used_last"), F.col("_x").cast("double")).over(w))
               .withColumn(f"days_{n}", F.count(F.lit(1)).over(w)))
    return out


def growth_training_set(features: DataFrame, horizon: int = 7) -> DataFrame:
    """Feature rows with their realised growth per day over the next ``horizon`` days."""
    w = Window.partitionBy(*VOLUME_KEY).orderBy("_x").rangeBetween(horizon, horizon)
    return (features.withColumn("_future", F.first("pct_used_last").over(w))
            .where(F.col("_future").isNotNull())
            .withColumn("label", (F.col("_future") - F.col("pct_used_last")) / F.lit(float(horizon))))


FEATURES = ["slope_3", "slope_7", "slope_14", "pct_used_last"]


def _vectors(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    filled = df.fillna(0.0, subset=FEATURES)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled)


def fit_growth_model(training: DataFrame, reg: float = 0.0):
    """Least-squares regression (ridge when ``reg`` > 0) of future growth per day on the trailing features."""
    from pyspark.ml.regression import LinearRegression

    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)
    return lr.fit(_vectors(training))


def learned_fill_forecast(daily: DataFrame, as_of: dt.date, horizon: int = 7, window_days: int = 14,
                          min_growth: float = 0.01) -> DataFrame:
    """Days to full per volume from a growth model trained on the fleet's own
    history before ``as_of``; volumes are those reporting in the trailing window."""
    feats = volume_features(daily.where(F.col("day") <= F.lit(as_of)))
    full = F.col("days_7") >= 7
    for name in ("slope_3", "slope_7", "slope_14"):
        full = full & F.col(name).isNotNull()
    train = (growth_training_set(feats, horizon)
             .where((F.col("day") <= F.date_sub(F.lit(as_of), horizon)) & full))
    model = fit_growth_model(train)
    last = Window.partitionBy(*VOLUME_KEY)
    current = (feats.where(F.col("day") >= F.date_sub(F.lit(as_of), window_days))
               .withColumn("_last", F.max("_x").over(last))
               .where(F.col("_x") == F.col("_last")))
    pred = model.transform(_vectors(current)).withColumnRenamed("prediction", "predicted_pct_per_day")
    growth = F.col("predicted_pct_per_day")
    return pred.select(
        *VOLUME_KEY, F.col("day").alias("last_day"), F.col("pct_used_last").alias("pct_used_current"),
        F.col("slope_14").alias("trailing_pct_per_day"), growth,
        F.when(growth > min_growth, (F.lit(100.0) - F.col("pct_used_last")) / growth).alias("days_to_full"),
        F.when(growth > min_growth,
               F.date_add(F.col("day"), F.ceil((F.lit(100.0) - F.col("pct_used_last")) / growth).cast("int")))
         .alias("fill_date"))
