"""Reconcile roster files against the roster, the update feed and their previous versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.as_of import as_of_join
from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.file_lines import get_latest_file_versions, parse_valid_lines
from squadledger.operators.joins import join_lookup
from squadledger.operators.ordering import (
    AddRunning,
    apply_with_skew_handling,
    previous_non_null,
)
from squadledger.schemas import PLAYER_KEY
from squadledger.sources.tables import (
    read_players,
    read_roster_files,
    read_salary_updates,
)
from squadledger.workspace import materialize


def stale_file_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return roster file lines whose salary differs from the update in effect at landing time."""
    return find_salary_mismatches(
        read_roster_files(spark, tables_dir),
        clean_rows(read_salary_updates(spark, tables_dir)),
    )


def file_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count players kept, added and dropped per new file version to detect truncated uploads."""
    return compare_versions(read_roster_files(spark, tables_dir))


def squad_list_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the players in each club's latest squad lists against the roster."""
    return reconcile_squads(
        read_roster_files(spark, tables_dir),
        clean_rows(read_players(spark, tables_dir)),
    )


def find_salary_mismatches(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Return valid lines whose salary differs from the latest cleaned update as of landing time."""
    listed_salaries = clean_non_null_rows(parse_valid_lines(files), "salary").select(
        "file_id",
        "line_no",
        *PLAYER_KEY,
        "landed_at",
        F.col("salary").alias("listed_salary")
    )
    deduplicated_updates = (
        clean_non_null_rows(updates, "issued_at", "salary")
        .groupBy(*PLAYER_KEY, "issued_at")
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("salary", "update_id").alias("salary"),
        )
    )
    joined = as_of_join(
        materialize(listed_salaries),
        materialize(deduplicated_updates),
        PLAYER_KEY,
        at="landed_at",
        since="issued_at",
    )
    return joined.filter(F.col("listed_salary") != F.col("salary"))


def compare_versions(files: DataFrame) -> DataFrame:
    """Compare the player keys in each file with those in the previous file of the same name.

    A new version replaces all rows of the old one, so a truncated file silently drops players.
    """

    def add_previous_file_id(versions: DataFrame, add_running: AddRunning) -> DataFrame:
        order_by = ["landed_at", "file_id"]
        return add_running(
            versions, ["file_name"], order_by, old_id=previous_non_null("file_id")
        )

    pair_key = ["file_name", "old_id", "new_id"]
    version_pairs = materialize(
        apply_with_skew_handling(
            files.select("file_name", "landed_at", "file_id"),
            ["file_name"],
            add_previous_file_id,
        )
        .filter(F.col("old_id").isNotNull())
        .select("file_name", "old_id", F.col("file_id").alias("new_id"))
    )
    exploded_pairs = version_pairs.withColumn(
        "file_id", F.explode(F.array("old_id", "new_id"))
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    players = (
        parse_valid_lines(files)
        .select("file_id", *PLAYER_KEY)
        .join(exploded_pairs, "file_id")
        .groupBy(*pair_key, *PLAYER_KEY)
        .agg(
            F.some(F.col("file_id") == F.col("old_id")).alias("in_old"),
            F.some(F.col("file_id") == F.col("new_id")).alias("in_new"),
        )
    )
    return (
        players.unionByName(version_pairs, allowMissingColumns=True)
        .groupBy(*pair_key)
        .agg(
            F.count_if(in_old & in_new).alias("n_kept"),
            F.count_if(~in_old).alias("n_added"),
            F.count_if(~in_new).alias("n_dropped"),
        )
    )


def reconcile_squads(files: DataFrame, roster: DataFrame) -> DataFrame:
    """Reconcile player keys against a cleaned roster for each club in the latest file versions.

    A listed player counts as ``confirmed`` if the roster has them at that club, ``elsewhere`` if
    only at another club or with no club, and ``unknown`` if they are not in the roster. The
    club's unlisted roster players count as ``missing``.
    """
    membership_key = [*PLAYER_KEY, "club"]
    lines = clean_non_null_rows(parse_valid_lines(files), "club").select(
        "file_id", *membership_key
    )
    listed_players = join_lookup(
        lines, get_latest_file_versions(files), ["file_id"], "left_semi"
    )
    memberships = materialize(
        listed_players.unionByName(
            roster.select("row_id", *membership_key), allowMissingColumns=True
        )
        .groupBy(*membership_key)
        .agg(
            (F.count("file_id") > 0).alias("in_list"),
            (F.count("row_id") > 0).alias("in_roster"),
        )
    )
    in_list = F.col("in_list")
    in_roster = F.col("in_roster")
    roster_club_counts = (
        memberships.filter(in_roster)
        .groupBy(*PLAYER_KEY)
        .agg(F.count("*").alias("n_clubs"))
    )
    unmatched = join_lookup(
        memberships.filter(~in_roster), roster_club_counts, PLAYER_KEY
    )
    return (
        memberships.filter(in_roster)
        .unionByName(unmatched, allowMissingColumns=True)
        .groupBy("club")
        .agg(
            F.count_if(in_list).alias("n_listed"),
            F.count_if(in_list & in_roster).alias("n_confirmed"),
            F.count("n_clubs").alias("n_elsewhere"),
            F.count_if(~in_roster & F.isnull("n_clubs")).alias("n_unknown"),
            F.count_if(~in_list).alias("n_missing"),
        )
        .filter(F.col("n_listed") > 0)
    )
