"""Rollups and pivot tables of the roster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.continents import CONTINENT_GROUPS
from squadledger.functions.money import total
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.enrichment import with_continent_group
from squadledger.schemas import PLAYER_KEY
from squadledger.sources.tables import read_countries, read_players


def payroll_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up salary, value and score by continent, nationality and club, with a grand total."""
    return roll_up(
        clean_rows(read_players(spark, tables_dir)), read_countries(spark, tables_dir)
    )


def club_continent_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate each club's squad by continent of origin."""
    return pivot_by_continent(
        clean_rows(read_players(spark, tables_dir)), read_countries(spark, tables_dir)
    )


def roll_up(roster: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate a cleaned roster at four grains, with exact distinct player counts.

    Each player has one nationality, so nationality counts are additive at coarser grains. Players
    are therefore deduplicated at only two grains, which halves the shuffle of a full rollup.
    """
    player_club_key = [*PLAYER_KEY, "club"]
    player_totals = roster.groupingSets(
        [player_club_key, list(PLAYER_KEY)], *player_club_key
    ).agg(
        (F.grouping("club") == 0).alias("is_at_club"),
        F.count("*").alias("n_rows"),
        F.sum("salary").alias("salary"),
        F.sum("market_value").alias("value"),
        F.sum(F.col("score").cast("double")).alias("score"),
        F.count("score").alias("n_scored"),
    )
    grains = F.when(F.col("is_at_club"), F.lit(["club"])).otherwise(
        F.lit(["nationality", "continent", "all"])
    )
    grain = F.col("grain")
    return (
        with_continent_group(player_totals, countries)
        .withColumn("grain", F.explode(grains))
        .groupBy(
            grain,
            F.when(grain != "all", F.col("continent_group")).alias("continent_group"),
            F.when(grain.isin("club", "nationality"), F.col("nationality")).alias(
                "nationality"
            ),
            "club",
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_players"),
            total("salary").alias("total_salary"),
            total("value").alias("total_value"),
            F.try_divide(F.sum("score"), F.sum("n_scored")).alias("mean_score"),
        )
    )


def pivot_by_continent(roster: DataFrame, countries: DataFrame) -> DataFrame:
    """Count cleaned rows per club, with one column per continent group plus ``n_other``."""
    group = F.col("continent_group")

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        with_continent_group(roster.groupBy("club", "nationality").count(), countries)
        .groupBy("club")
        .agg(
            F.sum("count").alias("n_rows"),
            *[
                count_rows_if(group == name).alias(f"n_{name.lower()}")
                for name in CONTINENT_GROUPS
            ],
            count_rows_if(group.isNull() | ~group.isin(*CONTINENT_GROUPS)).alias(
                "n_other"
            ),
            F.count("*").alias("n_nationalities"),
        )
    )
