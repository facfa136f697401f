"""Full rankings that assign an exact rank to every country, club or player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import total_or_zero
from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.merge import compute_merged_totals
from squadledger.operators.ordering import in_slices, sum_before
from squadledger.operators.ranking import RankSpec, with_ranks
from squadledger.schemas import TOTAL
from squadledger.sources.tables import read_players, read_salary_updates
from squadledger.workspace import materialize


def country_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each country's rank by total salary before and after the salary merge."""
    return rank_countries(
        clean_rows(read_players(spark, tables_dir)),
        clean_rows(read_salary_updates(spark, tables_dir)),
    )


def club_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every club by squad value and by salary spending, with a running total of value."""
    return rank_clubs(clean_rows(read_players(spark, tables_dir)))


def player_salary_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each player by salary within their club, their nationality and the whole roster."""
    return rank_salaries(clean_rows(read_players(spark, tables_dir)))


def rank_countries(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Rank nationalities by total salary before and after updates. Both inputs must be cleaned."""
    merged = compute_merged_totals(roster, updates)
    totals = merged.groupBy("nationality").agg(
        total_or_zero("salary_before").alias("total_before"),
        total_or_zero("salary_after").alias("total_after"),
    )
    ranked = with_ranks(
        materialize(totals),
        rank_before=RankSpec("total_before"),
        rank_after=RankSpec("total_after"),
    )
    return ranked.withColumn(
        "places_gained", F.col("rank_before") - F.col("rank_after")
    )


def rank_clubs(roster: DataFrame) -> DataFrame:
    """Compute totals and ranks per club from a cleaned roster, excluding free agents."""
    totals = (
        clean_non_null_rows(roster, "club")
        .groupBy("club")
        .agg(
            F.count("*").alias("n_rows"),
            total_or_zero("market_value").alias("total_value"),
            total_or_zero("salary").alias("total_salary"),
        )
    )
    ranked = with_ranks(
        materialize(totals),
        value_rank=RankSpec("total_value"),
        salary_rank=RankSpec("total_salary"),
    )
    order_by = [-F.col("total_value"), "club"]
    running_value = (F.col("value_ahead") + F.col("total_value")).cast(TOTAL)
    return in_slices(
        ranked, [], order_by, value_ahead=sum_before("total_value")
    ).select(*ranked.columns, running_value.alias("running_value"))


def rank_salaries(roster: DataFrame) -> DataFrame:
    """Rank cleaned, non-null salaries overall, by country and by club (null for free agents)."""
    salaried = clean_non_null_rows(roster, "salary").select(
        "row_id", "nationality", "club", "salary"
    )
    return with_ranks(
        materialize(salaried),
        overall_rank=RankSpec("salary"),
        country_rank=RankSpec("salary", within="nationality"),
        club_rank=RankSpec("salary", within="club"),
    )
