"""Filtering a large table by a small key set, with a checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set shipped to every task; above it the filter is a shuffled semi join.
BROADCAST_KEY_LIMIT = 1_000_000


def keep_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str], limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Rows of ``rows`` whose ``on`` columns appear in ``keys``.

    The distinct keys are counted first: a set of at most ``limit`` keys is
    broadcast, so the large side is filtered where it is read and never
    shuffled; a larger set falls back to a shuffled semi join.
    """
    on = list(on)
    wanted = keys.select(*on).dropna().distinct()
    if wanted.limit(limit + 1).count() <= limit:
        return rows.join(F.broadcast(wanted), on, "left_semi")
    return rows.join(wanted, on, "left_semi")
