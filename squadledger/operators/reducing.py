"""Deduplicate or aggregate to one row or value per key.

Unlike a window, these use partial aggregation before the shuffle, so hot keys add no extra cost.
Rows that tie on the sort key must be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_known(column: Column | str, order: Column) -> Column:
    """Aggregate a column to its last non-null value in the given order."""
    return F.max_by(column, F.when(F.isnotnull(column), order))


def keep_first(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order``."""
    return _deduplicate(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the last row in ascending ``order``."""
    return _deduplicate(df, keys, order, F.max_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(agg_fn(payload, order).alias("_kept"))
    return deduplicated.select(
        *[name if name in keys else f"_kept.{name}" for name in df.columns]
    )
