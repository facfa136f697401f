"""Audit the update feed before merging it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.times import MICROS_PER_HOUR, delay_micros, utc_date
from squadledger.operators.cleaning import (
    clean_rows,
    clean_columns,
    has_player_key,
    clean_non_null_rows,
)
from squadledger.operators.ranking import exact_percentiles
from squadledger.schemas import MERGE_KEY, PLAYER_KEY
from squadledger.sources.tables import read_players, read_salary_updates

_MATCH_RULES = ("exact", "null_safe", "merge_key", "player_key")
_MATCH_METRICS = ("n_unmatched", "n_single", "n_multiple", "n_rows_hit")
_DELAY_PERCENTILES = {
    "p50_hours": 50,
    "p90_hours": 90,
    "p99_hours": 99,
    "max_hours": 100,
}


def merge_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the merge under four match rules, counting updates matching zero, one or many rows."""
    return count_matches(
        read_players(spark, tables_dir), read_salary_updates(spark, tables_dir)
    )


def conflicting_salary_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report conflicting salaries for the same player and timestamp, and which takes precedence."""
    return find_conflicts(clean_rows(read_salary_updates(spark, tables_dir)))


def feed_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile arrival delays by month to help decide how long reports should wait for late data."""
    return delay_percentiles(read_salary_updates(spark, tables_dir))


def count_matches(players: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row of match counts per rule, computed from raw rows without a join.

    Each rule's key is coarser than the previous one, so its groups are rolled up from the previous
    rule's groups and the inputs are read only once.
    """
    deduplicated = (
        updates.filter(has_player_key()).select(*MERGE_KEY, "update_id").distinct()
    )
    raw_groups = (
        players.filter(has_player_key())
        .select(*MERGE_KEY, "row_id")
        .unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(*MERGE_KEY)
        .agg(F.count("row_id").alias("n_rows"), F.count("update_id").alias("n_updates"))
    )
    n_rows = F.col("n_rows")
    has_no_null = F.least(*[F.col(name).isNotNull() for name in MERGE_KEY])
    groups = _with_match_counts(
        raw_groups, "exact", F.when(has_no_null, n_rows).otherwise(0)
    )
    groups = _with_match_counts(groups, "null_safe", n_rows)
    groups = _with_match_counts(
        _reaggregate_counts(clean_columns(groups), *MERGE_KEY), "merge_key", n_rows
    )
    groups = _with_match_counts(
        _reaggregate_counts(groups, *PLAYER_KEY), "player_key", n_rows
    )

    per_rule = [
        F.struct(
            F.lit(rule).alias("match_rule"),
            *[
                F.coalesce(f"{rule}_{metric}", F.lit(0)).alias(metric)
                for metric in _MATCH_METRICS
            ],
        )
        for rule in _MATCH_RULES
    ]
    return _reaggregate_counts(groups).select(F.inline(F.array(*per_rule)))


def _with_match_counts(groups: DataFrame, rule: str, n_matches: Column) -> DataFrame:
    n_updates = F.col("n_updates")
    counts = (
        F.when(n_matches == 0, n_updates),
        F.when(n_matches == 1, n_updates),
        F.when(n_matches > 1, n_updates),
        F.when(n_updates > 0, n_matches),
    )
    return groups.withColumns(
        {f"{rule}_{name}": n for name, n in zip(_MATCH_METRICS, counts)}
    )


def _reaggregate_counts(groups: DataFrame, *keys: str) -> DataFrame:
    count_cols = [name for name in groups.columns if name not in MERGE_KEY]
    return groups.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in count_cols])


def find_conflicts(updates: DataFrame) -> DataFrame:
    """Find conflicting cleaned salaries per player and issue time, with range and winning update."""
    valid_updates = clean_non_null_rows(updates, "issued_at", "salary")
    deduplicated = valid_updates.select(
        *PLAYER_KEY, "issued_at", "update_id", "salary"
    ).distinct()
    salary_stats = deduplicated.groupBy(*PLAYER_KEY, "issued_at").agg(
        F.count("*").alias("n_updates"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.max("update_id").alias("winning_update_id"),
        F.max_by("salary", "update_id").alias("winning_salary"),
    )
    return salary_stats.filter(F.col("min_salary") < F.col("max_salary"))


def delay_percentiles(updates: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per UTC arrival month, rounded up to whole hours.

    Updates with a missing timestamp are excluded.
    """
    deduplicated = (
        updates.select("update_id", "issued_at", "received_at").dropna().distinct()
    )
    delays = deduplicated.select(
        F.trunc(utc_date("received_at"), "month").alias("month_start"),
        F.ceil(delay_micros() / MICROS_PER_HOUR).alias("hours"),
    )
    monthly_stats = exact_percentiles(
        delays, ["month_start"], "hours", _DELAY_PERCENTILES
    )
    return monthly_stats.withColumnRenamed("n_rows", "n_updates")
