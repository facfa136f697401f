"""Upsert salary changes into a roster, updating existing players and inserting new ones."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.times import numeric_update_sort_key, update_sort_key
from squadledger.operators.joins import full_outer_join
from squadledger.operators.reducing import keep_last, last_known
from squadledger.schemas import (
    LEGACY_MERGE_KEY,
    MERGE_KEY,
    PLAYER_COLUMNS,
    PLAYER_DETAILS,
    PLAYER_KEY,
    TOTAL,
)


def union_roster_and_updates(
    roster: DataFrame, updates: DataFrame, *columns: str
) -> DataFrame:
    """Union cleaned roster rows and updates, keeping the columns ``record_sort_key`` needs."""
    return roster.select(*PLAYER_KEY, *columns, "row_id").unionByName(
        updates.select(*PLAYER_KEY, *columns, "issued_at", "update_id"),
        allowMissingColumns=True,
    )


def record_sort_key() -> Column:
    """Return a key that sorts a player's roster rows by ID, then their updates in update order."""
    return F.struct("issued_at", "update_id", "row_id")


def latest_per_player(*updates: DataFrame) -> DataFrame:
    """Return the latest row per player key across one or more tables of cleaned updates."""
    return keep_last(
        reduce(DataFrame.unionByName, updates), PLAYER_KEY, update_sort_key()
    )


def merge_salaries(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert cleaned updates into a cleaned roster using a null-safe join on the merge key.

    Every roster row is retained and gets the latest valid salary for its key. A key found only in
    the updates inserts one row. ``previous_salary`` is the pre-merge salary, and ``outcome`` is
    ``inserted``, ``updated`` or ``kept``. The merge is idempotent with respect to salaries.
    """
    changes = updates.select(*PLAYER_COLUMNS, "issued_at", "update_id")
    latest_salary = last_known("salary", numeric_update_sort_key()).alias("_new")
    existing = roster.withColumn("_listed", F.lit(True))
    outcome = (
        F.when(F.col("_listed").isNull(), "inserted")
        .when(F.col("_new").isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        full_outer_join(
            existing, changes, MERGE_KEY, nulls_match=True, reduce_right=[latest_salary]
        )
        .withColumns(
            {
                "previous_salary": F.col("salary"),
                "salary": F.coalesce("_new", "salary"),
                "outcome": outcome,
            }
        )
        .select(*roster.columns, "previous_salary", "outcome")
    )


def compute_merged_totals(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the totals of ``merge_salaries`` per merge key in one aggregation, without a join.

    ``n_rows`` counts the key's merged rows and ``value`` is their total market value.
    ``salary_before`` and ``salary_after`` are their total salaries before and after the updates.
    """
    records = roster.select(*PLAYER_COLUMNS, F.lit(True).alias("listed")).unionByName(
        updates.select(
            *MERGE_KEY, F.col("salary").alias("new_salary"), "issued_at", "update_id"
        ),
        allowMissingColumns=True,
    )
    per_key = records.groupBy(*MERGE_KEY).agg(
        F.greatest(F.count("listed"), F.lit(1)).alias("n_rows"),
        F.sum("salary").alias("salary_before"),
        last_known("new_salary", numeric_update_sort_key()).alias("new_salary"),
    )
    new_salary_total = (F.col("new_salary") * F.col("n_rows")).cast(TOTAL)
    return per_key.select(
        *MERGE_KEY,
        "n_rows",
        (F.col("market_value") * F.col("n_rows")).cast(TOTAL).alias("value"),
        "salary_before",
        F.coalesce(new_salary_total, "salary_before").alias("salary_after"),
    )


def upsert_players(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert cleaned rows by player key, taking the latest non-null value of each detail column.

    A partial or unparseable update therefore never overwrites an existing value with null.
    """
    updates = updates.select(*PLAYER_COLUMNS, "issued_at", "update_id").distinct()
    outcome = (
        F.when(F.count("row_id") == 0, "inserted")
        .when(F.count("update_id") == 0, "kept")
        .otherwise("updated")
    )
    return (
        union_roster_and_updates(roster, updates, *PLAYER_DETAILS)
        .withColumn("turn", record_sort_key())
        .groupBy(*PLAYER_KEY)
        .agg(
            *[last_known(name, F.col("turn")).alias(name) for name in PLAYER_DETAILS],
            F.count("update_id").alias("n_updates"),
            outcome.alias("outcome"),
        )
        .select(*PLAYER_COLUMNS, "n_updates", "outcome")
    )


def merge_revised(enriched: DataFrame, revised: DataFrame) -> DataFrame:
    """Merge a later export using the legacy key, which is raw text and includes the continent.

    Null keys never match and duplicate keys fan out, so a player can appear more than once.
    ``updated_salary`` is the export's salary; it replaces ``salary`` unless it is null.
    """
    keys = LEGACY_MERGE_KEY
    changes = revised.select(*keys, F.col("salary").alias("updated_salary"))
    other_cols = [
        f"`{name}`" for name in enriched.columns if name not in (*keys, "salary")
    ]
    return full_outer_join(enriched, changes, keys, nulls_match=False).select(
        *keys,
        F.coalesce("updated_salary", "salary").alias("salary"),
        *other_cols,
        "updated_salary",
    )
