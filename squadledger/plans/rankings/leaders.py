"""Top players and clubs per country, club and continent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import total
from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.enrichment import with_continent_group
from squadledger.operators.joins import join_lookup
from squadledger.operators.ranking import top_per_group
from squadledger.schemas import PLAYER_KEY
from squadledger.sources.tables import read_countries, read_players
from squadledger.workspace import materialize


def top_players_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three most valuable players of each nationality."""
    return get_top_players_by_value(clean_rows(read_players(spark, tables_dir)))


def club_star_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each club's most valuable player and their share of the total squad value."""
    return find_top_players_per_club(clean_rows(read_players(spark, tables_dir)))


def top_clubs_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five clubs by total salary paid to players from each continent."""
    roster = clean_rows(read_players(spark, tables_dir))
    return get_top_clubs_by_payroll(
        with_continent_group(roster, read_countries(spark, tables_dir))
    )


def get_top_players_by_value(roster: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top players per nationality, using each player's highest-value cleaned row."""
    order_by = [F.desc("market_value"), "row_id"]
    players = top_per_group(
        clean_non_null_rows(roster, "market_value"), PLAYER_KEY, order_by, 1
    )
    return top_per_group(players, ["nationality"], order_by, top_n).select(
        "nationality", "place", "row_id", "player_name", "club", "market_value"
    )


def find_top_players_per_club(roster: DataFrame) -> DataFrame:
    """Return the cleaned rows with the highest market value in each club, including ties."""
    players = clean_non_null_rows(roster, "club", "market_value")
    club_stats = players.groupBy("club").agg(
        F.max("market_value").alias("market_value"),
        total("market_value").alias("club_value"),
    )
    club_value = F.col("club_value").cast("double")
    share = F.when(club_value > 0, F.col("market_value").cast("double") / club_value)
    return join_lookup(
        players, materialize(club_stats), ["club", "market_value"], "inner"
    ).select(
        "row_id",
        "club",
        *PLAYER_KEY,
        "market_value",
        "club_value",
        share.alias("value_share")
    )


def get_top_clubs_by_payroll(roster: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top clubs by total salary within each ``continent_group`` of a cleaned roster."""
    payrolls = (
        clean_non_null_rows(roster, "club", "salary")
        .groupBy("continent_group", "club")
        .agg(F.count("*").alias("n_rows"), total("salary").alias("total_salary"))
    )
    ranked = top_per_group(
        payrolls, ["continent_group"], [F.desc("total_salary"), "club"], top_n
    )
    return ranked.select("continent_group", "place", "club", "n_rows", "total_salary")
