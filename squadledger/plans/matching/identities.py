"""Cluster the spelling variants of each player's name and merge their records under one name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.cleaning import clean_rows
from squadledger.operators.graphs import connected_components
from squadledger.operators.joins import join_lookup
from squadledger.operators.merge import upsert_players
from squadledger.operators.similarity import build_similarity_edges, fuzzy_join
from squadledger.schemas import PLAYER_COLUMNS, PLAYER_KEY, SQUAD_KEY
from squadledger.sinks.files import write_table
from squadledger.sources.tables import (
    read_all_player_records,
    read_players,
    read_salary_updates,
)
from squadledger.workspace import materialize, resolve_output_folder

_CLUSTER_KEY = ("cluster_name", "nationality")

# Maximum difference per field between a roster record and an update for the same player.
MAX_DRIFT = {"age": 1, "score": 5}


def player_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster each player's name variants across all sources, linking similar names transitively."""
    return cluster_spellings(
        clean_rows(read_all_player_records(spark, tables_dir), *PLAYER_KEY, "club")
    )


def player_upsert_by_identity(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates after correcting misspelled names, to avoid inserting duplicate players.

    Writes the ``players`` table and two review tables: the applied ``corrections`` and the
    ``ambiguous`` updates, which match several players and are not applied. Roster names are never
    changed, so two existing players are never merged.
    """
    output_dir = resolve_output_folder(spark, output_dir, "player_upsert_by_identity")
    roster = materialize(
        clean_rows(read_players(spark, tables_dir), "row_id", *PLAYER_COLUMNS)
    )
    updates = materialize(clean_rows(read_salary_updates(spark, tables_dir)))
    corrections = materialize(resolve_misspelled_players(roster, updates))
    is_ambiguous = F.col("rival_name").isNotNull()
    write_table(
        corrections.filter(~is_ambiguous).drop("rival_name"),
        f"{output_dir}/corrections",
    )

    matched = join_lookup(updates, corrections, PLAYER_KEY)
    write_table(matched.filter(is_ambiguous).distinct(), f"{output_dir}/ambiguous")
    resolved_name = F.coalesce("listed_name", "player_name")
    corrected_updates = matched.filter(~is_ambiguous).withColumn(
        "player_name", resolved_name
    )
    return write_table(
        upsert_players(roster, corrected_updates), f"{output_dir}/players"
    )


def cluster_spellings(records: DataFrame) -> DataFrame:
    """Label each player key in the cleaned records with its cluster's minimum name and size.

    Two keys are linked if their names are one edit apart and they share nationality and a club.
    """
    spellings = materialize(records.select(*PLAYER_KEY, "club").distinct())
    members = _cluster_linked_keys(spellings)
    sizes = members.groupBy(*_CLUSTER_KEY).agg(F.count("*").alias("cluster_size"))
    return (
        spellings.select(*PLAYER_KEY)
        .distinct()
        .join(join_lookup(members, sizes, _CLUSTER_KEY), list(PLAYER_KEY), "left")
        .select(
            *PLAYER_KEY,
            F.coalesce("cluster_name", "player_name").alias("cluster_name"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def resolve_misspelled_players(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Map unmatched player keys in the updates to a roster name, where a fuzzy match exists.

    A match is a teammate whose name is one edit away and whose non-null ages and scores are within
    ``MAX_DRIFT``. If several match, ``listed_name`` is the minimum and ``rival_name`` the maximum.
    """
    unmatched = join_lookup(
        updates, roster.select(*PLAYER_KEY).distinct(), PLAYER_KEY, "left_anti"
    )
    probes = _build_name_profiles(unmatched, "probe")
    targets = _build_name_profiles(roster, "target")
    pairs = fuzzy_join(probes, targets, SQUAD_KEY, max_edits=1, prefer=None)
    for field, max_drift in MAX_DRIFT.items():
        probe_range = F.col(f"probe_{field}")
        target_range = F.col(f"target_{field}")
        gap = F.greatest(
            probe_range["low"] - target_range["high"],
            target_range["low"] - probe_range["high"],
            F.lit(0),
        )
        pairs = pairs.filter(gap <= max_drift)
    min_name = F.min("target")
    max_name = F.max("target")
    return pairs.groupBy(F.col("probe").alias("player_name"), "nationality").agg(
        min_name.alias("listed_name"),
        F.when(max_name != min_name, max_name).alias("rival_name"),
    )


def _build_name_profiles(df: DataFrame, side: str) -> DataFrame:
    """Compute the minimum and maximum of each ``MAX_DRIFT`` field per squad and player name."""
    ranges = [
        F.struct(F.min(field).alias("low"), F.max(field).alias("high")).alias(
            f"{side}_{field}"
        )
        for field in MAX_DRIFT
    ]
    grouped = df.dropna(subset=list(SQUAD_KEY)).groupBy(
        *SQUAD_KEY, F.col("player_name").alias(side)
    )
    return materialize(grouped.agg(*ranges))


def _cluster_linked_keys(spellings: DataFrame) -> DataFrame:
    """Assign a ``cluster_name`` to the player keys with a similarity edge. Most keys have none."""

    def player_key(name_col: str) -> Column:
        return F.struct(F.col(name_col).alias("player_name"), "nationality")

    edges = build_similarity_edges(
        spellings.dropna(), SQUAD_KEY, "player_name", max_edits=1
    ).select(player_key("probe").alias("one"), player_key("target").alias("other"))
    non_roots = connected_components(edges, "one", "other")
    roots = non_roots.select(F.col("root").alias("node"), "root").distinct()
    cluster_name = F.col("root.player_name").alias("cluster_name")
    return non_roots.unionByName(roots).select("node.*", cluster_name)
