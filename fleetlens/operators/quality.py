"""Data-quality checks over landed tables and marts.

Each check returns its violations as a DataFrame, so an empty result means
the check passes. ``quality_report`` runs a declared list of checks and
returns one row per check with its failure count, all in one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Rows where ``column`` is null, identified by ``keys``. '' and NaN are not null."""
    return df.where(F.col(column).isNull()).select(*keys)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in two or more rows."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` found in two or more rows; nulls group together."""
    return (df.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_range(df: DataFrame, column: str, min_value: float, max_value: float,
                keys: Sequence[str], inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside [min, max] (or (min, max)). Null passes, NaN fails."""
    v = F.col(column)
    return df.where(outside_range(v, min_value, max_value, inclusive)).select(*keys, v.alias("value"))


def outside_range(v: Column, min_value: float, max_value: float, inclusive: bool = True) -> Column:
    outside = (v < min_value) | (v > max_value) if inclusive else (v <= min_value) | (v >= max_value)
    return outside | F.isnan(v)


def check_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``allowed`` with their row counts."""
    v = F.col(column)
    return (df.where(v.isNotNull() & ~v.isin(list(allowed)))
            .groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


@dataclass(frozen=True)
class Check:
    """One declared check: its table, kind, columns and parameters."""
    table: str
    kind: str
    columns: tuple[str, ...]
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple[str, ...] = ()

    @property
    def label(self) -> str:
        return "+".join(self.columns)


HEADROOM_STATUSES = ("ok", "trending", "warning", "critical", "stale")

# The declared checks of the landed tables and the marts.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("trend_loads", "not_null", ("itemid",)),
    Check("trend_loads", "not_null", ("clock",)),
    Check("land_items", "not_null", ("itemid",)),
    Check("land_items", "not_null", ("host",)),
    Check("land_items", "not_null", ("key_",)),
    Check("land_items", "unique", ("itemid",)),
    Check("item_catalog", "not_null", ("itemid",)),
    Check("item_catalog", "not_null", ("host",)),
    Check("item_catalog", "not_null", ("metric_family",)),
    Check("item_catalog", "not_null", ("is_internal",)),
    Check("item_catalog", "unique", ("itemid",)),
    Check("metric_hours", "not_null", ("itemid",)),
    Check("metric_hours", "not_null", ("hour_ts",)),
    Check("metric_hours", "not_null", ("host",)),
    Check("metric_hours", "not_null", ("value_avg",)),
    Check("metric_hours", "unique_combination", ("itemid", "clock_epoch")),
    Check("filesystem_daily", "not_null", ("host",)),
    Check("filesystem_daily", "not_null", ("filesystem",)),
    Check("filesystem_daily", "not_null", ("pct_used_last",)),
    Check("filesystem_daily", "accepted_range", ("pct_used_last",), 0.0, 100.0),
    Check("filesystem_daily", "unique_combination", ("host", "filesystem", "day")),
    Check("host_headroom", "not_null", ("pct_used_current",)),
    Check("host_headroom", "not_null", ("days_since_last_report",)),
    Check("host_headroom", "not_null", ("status",)),
    Check("host_headroom", "accepted_range", ("pct_used_current",), 0.0, 100.0),
    Check("host_headroom", "accepted_values", ("status",), allowed=HEADROOM_STATUSES),
    Check("host_headroom", "unique_combination", ("host", "filesystem")),
    Check("fleet_daily", "not_null", ("day",)),
    Check("fleet_daily", "not_null", ("hosts_reporting",)),
    Check("fleet_daily", "unique", ("day",)),
)


def _labels(check: Check) -> list[Column]:
    return [F.lit(check.table).alias("table_name"), F.lit(check.kind).alias("check_kind"), F.lit(check.label).alias("columns")]


def _failing(check: Check) -> Column:
    """Whether a row breaks a check that looks at single rows."""
    v = F.col(check.columns[0])
    return v.isNull() if check.kind == "not_null" else outside_range(v, check.min_value, check.max_value)


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """One row per check with its failure count, whether it passed, and
    whether every check passed. Checks of single rows share one scan of their
    table; those of keys and values need one each."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ("not_null", "accepted_range"):
            by_table.setdefault(c.table, []).append(c)
    for table, group in by_table.items():
        counts = tables[table].agg(*[F.count_if(_failing(c)).alias(f"c{i}") for i, c in enumerate(group)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(*_labels(c), F.col(f"c{i}").cast("long").alias("failures")) for i, c in enumerate(group)]))))
    for c in checks:
        df = tables.get(c.table)
        if c.kind in ("not_null", "accepted_range"):
            continue
        if c.kind == "unique":
            found = check_unique(df, c.columns[0])
        elif c.kind == "unique_combination":
            found = check_unique_combination(df, c.columns)
        elif c.kind == "accepted_values":
            found = check_values(df, c.columns[0], c.allowed)
        else:
            raise ValueError(f"unknown check kind {c.kind}")
        parts.append(found.agg(F.count(F.lit(1)).alias("failures")).select(*_labels(c), "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.withColumn("passed", F.col("failures") == 0)
    return report.withColumn("all_passed", F.min(F.col("passed").cast("int")).over(Window.partitionBy()) == 1)
