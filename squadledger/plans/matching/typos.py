"""Suggest corrections for misspelled club and player names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.cleaning import clean_rows, clean_columns
from squadledger.operators.joins import join_lookup
from squadledger.operators.reducing import keep_first
from squadledger.operators.similarity import fuzzy_join
from squadledger.schemas import PLAYER_KEY, SQUAD_KEY
from squadledger.sources.tables import read_players, read_salary_updates
from squadledger.workspace import materialize


def club_typo_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find rare club spellings that are likely typos of a common one and would split its totals."""
    return find_club_typos(
        clean_columns(read_players(spark, tables_dir).select("club"))
    )


def unmatched_update_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the closest roster name per unmatched update, to separate typos from new players."""
    return suggest_players(
        clean_rows(read_salary_updates(spark, tables_dir)),
        clean_rows(read_players(spark, tables_dir)),
    )


def find_club_typos(df: DataFrame, min_count_ratio: int = 10) -> DataFrame:
    """Map normalized club names to the most frequent club one edit away.

    The suggested club must have at least ``min_count_ratio`` times as many rows.
    """
    club_counts = materialize(
        df.groupBy(F.col("club").alias("probe"))
        .agg(F.count("*").alias("n_rows"))
        .dropna()
    )
    frequent_clubs = club_counts.filter(F.col("n_rows") >= min_count_ratio).toDF(
        "target", "likely_rows"
    )
    most_frequent_first = F.struct(-F.col("likely_rows"), "target")
    candidates = fuzzy_join(
        club_counts, frequent_clubs, [], 1, prefer=most_frequent_first
    ).filter(
        (F.col("n_edits") == 1)
        & (F.col("likely_rows") >= F.col("n_rows") * min_count_ratio)
    )
    return keep_first(candidates, ["probe"], most_frequent_first).select(
        F.col("probe").alias("club"),
        "n_rows",
        F.col("target").alias("likely_club"),
        "likely_rows",
    )


def suggest_players(
    updates: DataFrame, roster: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest name with the same nationality and club per cleaned, unmatched update."""
    roster_keys = materialize(roster.select("row_id", *PLAYER_KEY, "club"))
    unmatched = materialize(
        join_lookup(
            updates, roster_keys.select(*PLAYER_KEY).distinct(), PLAYER_KEY, "left_anti"
        )
        .select("update_id", *PLAYER_KEY, "club")
        .distinct()
    )
    nearest = find_closest_squad_names(unmatched, roster_keys, max_edits)
    return join_lookup(unmatched, nearest, [*SQUAD_KEY, "player_name"]).select(
        "update_id",
        "player_name",
        F.col("row_id").alias("suggested_row_id"),
        F.col("near_name").alias("suggested_name"),
        "n_edits",
    )


def find_closest_squad_names(
    unmatched: DataFrame, roster: DataFrame, max_edits: int
) -> DataFrame:
    """Find the closest roster name with the same nationality and club for each unmatched name.

    Returns ``near_name``, its ``n_edits`` and its minimum ``row_id``, which also breaks ties. Both
    inputs must be materialized.
    """
    probes = (
        unmatched.select(*SQUAD_KEY, F.col("player_name").alias("probe"))
        .dropna()
        .distinct()
    )
    targets = materialize(
        join_lookup(
            roster,
            unmatched.select(*SQUAD_KEY).dropna().distinct(),
            SQUAD_KEY,
            "left_semi",
        )
        .groupBy(*SQUAD_KEY, F.col("player_name").alias("target"))
        .agg(F.min("row_id").alias("row_id"))
    )
    candidates = fuzzy_join(
        probes, targets, SQUAD_KEY, max_edits, prefer=F.col("row_id")
    )
    best_matches = keep_first(
        candidates, [*SQUAD_KEY, "probe"], F.struct("n_edits", "row_id")
    )
    return best_matches.withColumnsRenamed(
        {"probe": "player_name", "target": "near_name"}
    )
