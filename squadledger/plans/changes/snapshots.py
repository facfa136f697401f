"""Diff a revised roster snapshot against the base roster for additions, removals and transfers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import total_or_zero
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.graphs import page_rank
from squadledger.schemas import PLAYER_COLUMNS, PLAYER_DETAILS, PLAYER_KEY, TOTAL
from squadledger.sources.tables import read_players, read_revised_players
from squadledger.workspace import materialize


def roster_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each player's change status between the base roster and the revised snapshot."""
    return diff_rosters(*_load_roster_snapshots(spark, tables_dir))


def club_transfer_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the player count and market value that each club gained and lost through transfers."""
    return compute_transfer_balance(
        find_transfers(*_load_roster_snapshots(spark, tables_dir))
    )


def club_transfer_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank clubs by PageRank: a club ranks high if it signs players from high-ranking clubs."""
    return compute_club_page_rank(
        find_transfers(*_load_roster_snapshots(spark, tables_dir))
    )


def _load_roster_snapshots(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return clean_rows(read_players(spark, tables_dir)), clean_rows(
        read_revised_players(spark, tables_dir)
    )


def _union_snapshots(old_roster: DataFrame, new_roster: DataFrame) -> DataFrame:
    return old_roster.select(*PLAYER_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        new_roster.select(*PLAYER_COLUMNS, F.lit(True).alias("is_new"))
    )


def diff_rosters(old_roster: DataFrame, new_roster: DataFrame) -> DataFrame:
    """Compare each player key's distinct records in two cleaned rosters.

    A difference with one record on each side is marked ``changed``, with the changed columns and
    salary delta. With more records, they cannot be paired, so it is marked ``ambiguous``.
    """
    in_old, in_new = F.col("in_old"), F.col("in_new")
    record = F.struct(*PLAYER_DETAILS)
    status = (
        F.when(F.count_if(in_old) == 0, "added")
        .when(F.count_if(in_new) == 0, "removed")
        .when(F.every(in_old & in_new), "unchanged")
        .when((F.count_if(in_old) == 1) & (F.count_if(in_new) == 1), "changed")
        .otherwise("ambiguous")
    )
    players = (
        _union_snapshots(old_roster, new_roster)
        .groupBy(*PLAYER_COLUMNS)
        .agg(F.some(~F.col("is_new")).alias("in_old"), F.some("is_new").alias("in_new"))
        .groupBy(*PLAYER_KEY)
        .agg(
            status.alias("status"),
            F.max(F.when(in_old, record)).alias("old"),
            F.max(F.when(in_new, record)).alias("new"),
        )
    )
    is_changed = F.col("status") == "changed"
    changed_columns = [
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in PLAYER_DETAILS
    ]
    salary_delta = F.col("new.salary") - F.col("old.salary")
    return players.select(
        *PLAYER_KEY,
        "status",
        F.when(is_changed, F.concat_ws(",", *changed_columns)).alias("changed_columns"),
        F.when(is_changed, salary_delta).cast(TOTAL).alias("salary_delta"),
    )


def find_transfers(old_roster: DataFrame, new_roster: DataFrame) -> DataFrame:
    """Return players who changed club and have exactly one club in each cleaned roster.

    ``worth`` is the player's maximum market value in the new roster, or null if there is none.
    """
    is_new = F.col("is_new")

    def get_unique_club(in_snapshot: Column) -> Column:
        club = F.when(in_snapshot, F.col("club"))
        return F.when(F.min(club) == F.max(club), F.min(club))

    return (
        _union_snapshots(old_roster, new_roster)
        .withColumn("market_value", F.when(is_new, F.col("market_value")))
        .groupBy(*PLAYER_KEY)
        .agg(
            get_unique_club(~is_new).alias("left_club"),
            get_unique_club(is_new).alias("joined_club"),
            F.max("market_value").alias("worth"),
        )
        .filter(F.col("left_club") != F.col("joined_club"))
    )


def compute_transfer_balance(transfers: DataFrame) -> DataFrame:
    """Aggregate the count and market value of incoming and outgoing transfers per club."""
    is_incoming = F.col("side") == "joined_club"
    value_in = total_or_zero(F.when(is_incoming, F.col("worth")))
    value_out = total_or_zero(F.when(~is_incoming, F.col("worth")))
    return (
        transfers.unpivot("worth", ["left_club", "joined_club"], "side", "club")
        .groupBy("club")
        .agg(
            F.count_if(is_incoming).alias("n_in"),
            F.count_if(~is_incoming).alias("n_out"),
            value_in.alias("value_in"),
            value_out.alias("value_out"),
            (value_in - value_out).cast(TOTAL).alias("net_value"),
        )
    )


def compute_club_page_rank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each club's PageRank in the transfer graph and its incoming transfer count."""
    edges = materialize(
        transfers.groupBy(
            F.col("left_club").alias("source"), F.col("joined_club").alias("target")
        ).agg(F.count("*").alias("weight"))
    )
    incoming_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("n_in")
    )
    return (
        page_rank(edges, iterations, damping)
        .join(incoming_counts, "node", "left")
        .select(
            F.col("node").alias("club"),
            F.coalesce("n_in", F.lit(0)).alias("n_in"),
            F.col("rank").alias("pull"),
        )
    )
