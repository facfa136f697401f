"""Approximate distinct counts, quantiles and frequent clubs using mergeable sketches.

Each job scans its input once and shuffles bounded-size sketches instead of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadledger.functions.text import fold
from squadledger.functions.times import utc_date
from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.enrichment import with_continent_group
from squadledger.schemas import AMOUNT, PLAYER_KEY
from squadledger.sinks.files import write_table
from squadledger.sources.tables import (
    read_all_player_records,
    read_countries,
    read_players,
    read_salary_updates,
)
from squadledger.workspace import resolve_output_folder

# 2**14 HyperLogLog registers: at most 16 KB, and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error under 0.15 percentage points at 99% confidence.
QUANTILE_SKETCH_SIZE = 2048

# Pre-aggregate per-task sketches into this many groups to avoid merging them all in one task.
_NUM_MERGE_GROUPS = 256


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct players and clubs per nationality across all sources, within 5%."""
    return (
        clean_rows(read_all_player_records(spark, tables_dir))
        .groupBy("nationality")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(distinct_sketch("player_name")).alias(
                "approx_players"
            ),
            F.hll_sketch_estimate(distinct_sketch("club")).alias("approx_clubs"),
        )
    )


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate market value quantiles per continent, within 0.5 percentage points of rank."""
    roster = clean_rows(read_players(spark, tables_dir))
    enriched = with_continent_group(roster, read_countries(spark, tables_dir))
    return estimate_quantiles(enriched, "continent_group", "market_value")


def approx_busiest_clubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent clubs in the salary feed, including duplicate deliveries."""
    updates = read_salary_updates(spark, tables_dir).filter(F.col("club").isNotNull())
    return estimate_frequent_values(updates.select(fold("club").alias("club")), "club")


def approx_updated_players_to_date(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily summaries, then estimate daily and cumulative distinct updated players."""
    summaries = write_table(
        build_daily_summaries(clean_rows(read_salary_updates(spark, tables_dir))),
        resolve_output_folder(spark, output_dir, "approx_updated_players_to_date"),
    )
    return estimate_cumulative_players(summaries)


def distinct_sketch(*columns: str) -> Column:
    """Aggregate ``columns`` into a HyperLogLog sketch, skipping rows where the first is null."""
    # Hash first so that composite keys and empty strings can be counted.
    hashed_value = F.when(F.col(columns[0]).isNotNull(), F.xxhash64(*columns))
    return F.hll_sketch_agg(hashed_value, DISTINCT_SKETCH_BITS)


def estimate_quantiles(
    rows: DataFrame,
    group: str,
    amount_column: str,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Return one estimate per group and percentile, always an amount that occurs in the group."""
    # Integer cents keep amounts exact; Spark's approximate percentile would convert to doubles.
    cents = (F.col(amount_column) * 100).cast("long")
    sketches = (
        clean_non_null_rows(rows, amount_column)
        .groupBy(group)
        .agg(
            F.count("*").alias("n_rows"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        )
        euros = (quantile_cents.cast("decimal(18,0)") / 100).cast(AMOUNT)
        return F.struct(
            F.lit(percentile).alias("pct"), "n_rows", euros.alias("approx_value")
        )

    return sketches.select(
        group, F.inline(F.array(*map(estimate_percentile, percentiles)))
    )


def estimate_frequent_values(
    rows: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Return all non-null values that occur in at least ``min_share`` of the rows.

    Values below half of ``min_share`` are never returned. The error in ``approx_rows`` is less
    than a quarter of ``min_share`` of the total row count.
    """
    # A sketch that tracks n values overcounts by at most 2.7 / n of the rows.
    max_items_tracked = F.lit(int(20 / min_share))
    top_k = F.lit(int(2 / min_share))
    merged_sketch = (
        rows.withColumn("merge_group", F.spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", column, max_items_tracked).alias(
                "sketch"
            ),
            F.count(column).alias("n_rows"),
        )
        # Without a grouping key, a task with no input would emit an empty sketch and Spark fails.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    top_values = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        merged_sketch.select(
            F.inline(top_values).alias(column, "approx_rows"), "n_rows"
        )
        .filter(F.col(column).isNotNull())
        .filter(F.col("approx_rows") >= F.col("n_rows") * min_share * 0.75)
        .drop("n_rows")
    )


def build_daily_summaries(updates: DataFrame) -> DataFrame:
    """Aggregate cleaned updates into a row count and a player sketch per UTC arrival date."""
    return updates.groupBy(utc_date("received_at").alias("received_day")).agg(
        F.count("*").alias("n_rows"), distinct_sketch(*PLAYER_KEY).alias("players")
    )


def estimate_cumulative_players(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct players. The window holds one small row per day."""
    cumulative_window = Window.orderBy("received_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return summaries.select(
        "received_day",
        "n_rows",
        F.hll_sketch_estimate("players").alias("approx_day"),
        F.hll_sketch_estimate(F.hll_union_agg("players").over(cumulative_window)).alias(
            "approx_to_date"
        ),
    )
