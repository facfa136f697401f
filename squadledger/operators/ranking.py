"""Top-N queries, exact ranks and exact percentiles, with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.operators.joins import join_lookup
from squadledger.operators.ordering import in_slices, sum_before, sum_of_others
from squadledger.workspace import materialize


def top(df: DataFrame, label: str, metric: str, top_n: int) -> DataFrame:
    """Return ``place``, label and metric for the top rows by ``metric`` descending, then ``label``.

    Nulls sort last in both columns. Each task keeps only its local top N, which avoids a full sort.
    """
    top_rows = df.orderBy(F.desc_nulls_last(metric), F.asc_nulls_last(label)).limit(
        top_n
    )
    entry = F.struct(F.struct(*_ranking_order(label, metric)), label, metric)
    sorted_entries = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries.select(
        F.posexplode("entries").alias("index", "entry")
    ).select((F.col("index") + 1).alias("place"), f"entry.{label}", f"entry.{metric}")


def with_row_number(df: DataFrame, label: str, metric: str) -> DataFrame:
    """Number all rows from 1 using the same sort order as ``top``. Labels must be unique."""
    numbered = in_slices(
        df, [], _ranking_order(label, metric), place=sum_before(F.lit(1))
    )
    return numbered.withColumn("place", (F.col("place") + 1).cast("int"))


def _ranking_order(label: str, metric: str) -> list[Column]:
    return [F.isnull(metric), -F.col(metric), F.isnull(label), F.col(label)]


def top_groups(df: DataFrame, label: str, top_n: int, **metric: Column) -> DataFrame:
    """Group by ``label`` and return the top groups by one named aggregate. Nulls form a group."""
    ((name, aggregate),) = metric.items()
    return top(df.groupBy(label).agg(aggregate.alias(name)), label, name, top_n)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their row number in ``place``.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles only a few
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


class RankSpec(NamedTuple):
    """A rank on non-null numeric column ``by``, either global or per string column ``within``."""

    by: str
    within: str | None = None


def with_ranks(df: DataFrame, **ranks: RankSpec) -> DataFrame:
    """Add exact ranks: 1 plus the number of rows with a greater value, so ties share a rank.

    The input is never sorted. Its distinct values are counted and ranked in one pass for all ranks,
    then joined back. ``df`` is read twice, so it should be materialized.
    A row whose ``within`` column is null gets null for that rank.
    """

    def get_rank_keys(spec: RankSpec) -> list[Column]:
        group = F.col(spec.within) if spec.within else F.lit("")
        return [group.alias("_group"), F.col(spec.by).alias("_value")]

    entries = [
        F.struct(F.lit(name).alias("name"), *get_rank_keys(spec))
        for name, spec in ranks.items()
    ]
    counts = (
        df.select(F.inline(F.array(*entries)))
        .filter(F.col("_group").isNotNull())
        .groupBy("name", "_group", "_value")
        .agg(F.count("*").alias("n_rows"))
    )
    cumulative_counts = materialize(
        in_slices(
            counts, ["name", "_group"], [-F.col("_value")], n_ahead=sum_before("n_rows")
        )
    )
    for name, spec in ranks.items():
        ranked = cumulative_counts.filter(F.col("name") == name).select(
            "_group", "_value", (F.col("n_ahead") + 1).alias(name)
        )
        df = join_lookup(
            df.select("*", *get_rank_keys(spec)), ranked, ["_group", "_value"]
        )
        df = df.drop("_group", "_value")
    return df


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Compute ``n_below``, ``n_equal`` and ``n_above`` per group and distinct non-null value.

    Any exact order statistic can be derived from these without holding a whole group in one task.
    The optional ``weight`` column gives the number of rows that each input row represents.
    """
    counts = df.groupBy(*keys, value).agg(F.sum(weight or F.lit(1)).alias("n_equal"))
    ordered = in_slices(
        counts,
        keys,
        [value],
        n_below=sum_before("n_equal"),
        n_others=sum_of_others("n_equal"),
    )
    return ordered.withColumn("n_above", F.col("n_others") - F.col("n_below")).drop(
        "n_others"
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact percentiles and ``n_rows`` per group. ``value`` must not be null.

    ``percentiles`` maps output column names to percentages. Each result is the smallest value with
    at least that share of the group at or below it (the nearest-rank method). Unlike Spark's
    built-in exact percentile, this does not collect a group's values in one task.
    """
    counts = value_counts(df, keys, value, weight)
    cumulative_count = F.col("n_below") + F.col("n_equal")
    n_rows = cumulative_count + F.col("n_above")
    return counts.groupBy(*keys).agg(
        F.sum("n_equal").alias("n_rows"),
        *[
            F.min(
                F.when(cumulative_count * 100 >= n_rows * percent, F.col(value))
            ).alias(name)
            for name, percent in percentiles.items()
        ],
    )
