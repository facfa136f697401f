"""Running sums and lag/lead values over groups of any size.

A window processes each group in one task. That is fine for one player's few updates, but not for a
group with a third of all rows, or for a global ranking, which is a single group. ``in_slices``
computes the same result in parallel: it range-partitions the rows into slices, applies the window
within each, and propagates one summary row across each partition boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squadledger.functions.text import as_column
from squadledger.operators.joins import join_lookup
from squadledger.operators.reducing import last_known
from squadledger.operators.skew import find_hot_keys
from squadledger.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over an ordered group that can be computed in slices.

    ``over`` evaluates it over a window. ``summary`` reduces a slice to a partial aggregate, given
    the sort key. ``combine`` merges the result within a slice with the result from other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _running_sum(
    value: Column | str, window_fn: Callable[[Column, WindowSpec], Column]
) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        window_fn,
        summary=lambda column, _: F.sum(column),
        combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over all preceding rows in the group. ``value`` must not be null."""
    frame = (Window.unboundedPreceding, Window.currentRow)
    return _running_sum(
        value, lambda c, window: F.sum(c).over(window.rowsBetween(*frame)) - c
    )


def sum_of_others(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the group, excluding the current row. ``value`` must not be null."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return _running_sum(
        value, lambda c, window: F.sum(c).over(window.rowsBetween(*frame)) - c
    )


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Get the last non-null value among the group's preceding rows, or null if there is none."""
    frame = (Window.unboundedPreceding, -1)
    return RunningAggregate(
        as_column(value),
        over=lambda c, window: F.last(c, ignorenulls=True).over(
            window.rowsBetween(*frame)
        ),
        summary=last_known,
        combine=F.coalesce,
    )


def next_value(value: Column | str) -> RunningAggregate:
    """Get the next row's value, or null for the last row. ``value`` must not be null."""
    return RunningAggregate(
        as_column(value), lambda c, window: F.lead(c).over(window), F.min_by, F.coalesce
    )


def in_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to groups that are known to be small. ``order`` is ascending."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: agg.over(agg.value, window) for name, agg in columns.items()}
    )


def in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to groups of any size. ``order`` is ascending and must have no ties."""
    # Spark samples the range boundaries. Materialize so both reads see each row in the same slice.
    sliced = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    slice_keys = [*keys, _SLICE]
    # Each slice is one file and gets one task. Hash partitioning would put several in one task.
    n_slices = max(len(sliced.inputFiles()), 1)
    windowed = in_windows(
        sliced.repartitionById(n_slices, _SLICE), slice_keys, order, **columns
    )
    if n_slices == 1:
        return windowed.drop(_SLICE)

    window = Window.partitionBy(*keys).orderBy(_SLICE)
    spans_slices = (
        F.lag(_SLICE).over(window).isNotNull() | F.lead(_SLICE).over(window).isNotNull()
    )
    boundary_values = (
        sliced.groupBy(*slice_keys)
        .agg(
            *[
                agg.summary(agg.value, F.struct(*order)).alias(n)
                for n, agg in columns.items()
            ]
        )
        .select(
            *slice_keys,
            spans_slices.alias("_is_cut"),
            *[
                agg.over(F.col(n), window).alias(f"_carried_{n}")
                for n, agg in columns.items()
            ],
        )
        .filter("_is_cut")
    )
    # A boundary splits at most one group, so this broadcasts at most two rows per shuffle partition.
    return join_lookup(windowed, F.broadcast(boundary_values), slice_keys).select(
        *rows.columns,
        *[
            agg.combine(F.col(n), F.col(f"_carried_{n}")).alias(n)
            for n, agg in columns.items()
        ],
    )


AddRunning = Callable[..., DataFrame]


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, AddRunning], DataFrame],
) -> DataFrame:
    """Run ``transform(rows, in_slices)`` on hot keys and ``transform(rows, in_windows)`` on others.

    Only the skewed groups incur the cost of range partitioning. The remaining groups are shuffled
    once for all of the transform's aggregations and windows.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return transform(rows.repartition(*keys), in_windows)
    non_skewed = transform(rows.filter(~is_hot).repartition(*keys), in_windows)
    return non_skewed.unionByName(transform(rows.filter(is_hot), in_slices))
