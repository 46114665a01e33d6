"""Ordering helpers that never move a whole table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Consecutive ranks 1..n (bigint) in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted by Spark; each partition is
    numbered on its own and shifted by the row count of the partitions before
    it. Only one count per partition travels to a small prefix sum, so no
    task ever holds more than its share of the rows. The numbered rows are
    written to the checkpoint folder once.
    """
    part = "_rank_part"
    local = "_rank_local"
    sorted_rows = df.orderBy(*order).withColumn(part, F.spark_partition_id())
    # Partition ids are only stable within one materialisation: adaptive
    # execution may coalesce the range shuffle differently for each consumer.
    # The numbered rows are therefore checkpointed once, and both the counts
    # and the final numbering read the same stored partition ids.
    numbered = cut_lineage(
        sorted_rows.withColumn(local, F.row_number().over(Window.partitionBy(part).orderBy(*order))))
    sizes = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        part,
        (F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), part)
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col(local)).cast("long"))
            .drop(part, local, "_offset"))


# Largest number of candidate rows (partitions x n) that Spark's top-k may merge in one task.
MERGE_LIMIT = 5_000_000


def first_rows(df: DataFrame, order: Sequence[str], n: int, accuracy: int = 10_000,
               merge_limit: int = MERGE_LIMIT) -> DataFrame:
    """The first ``n`` rows of ``df`` in ascending ``order``, exactly.

    ``orderBy().limit(n)`` merges n candidates from every partition in one
    task; it is used only while partitions x n stays within ``merge_limit``.
    Beyond that, a bound on the leading column is taken from an approximate
    quantile and raised until a count confirms that at least ``n`` rows lie
    within it; only those rows are ranked (``global_rank``) and cut at n.
    Every row up to the n-th lies within such a bound, so nothing is lost,
    and only scalar statistics reach the driver. Rows equal in every
    ``order`` column are interchangeable.
    """
    if n <= 0:
        return df.where(F.lit(False))
    if n * df.rdd.getNumPartitions() <= merge_limit:
        return df.orderBy(*order).limit(n)
    lead = F.col(order[0])
    total = df.count()
    if total <= n:
        return df
    fraction = n / total
    while True:
        bound = df.select(F.percentile_approx(lead, min(1.0, fraction), accuracy)).first()[0]
        if fraction >= 1.0 or df.where(lead <= bound).count() >= n:
            break
        fraction *= 2
    ranked = global_rank(df.where(lead <= bound), [F.col(c).asc() for c in order], "_first")
    return ranked.where(F.col("_first") <= n).drop("_first")
