"""Standalone jobs for the headline rankings, computed on the roster after the salary merge.

Each ranking is published as a single CSV file sorted by rank, with ties broken by ascending label.
Players with a null club or continent form their own group, which can rank first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import total
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.enrichment import with_continent_group
from squadledger.operators.merge import compute_merged_totals
from squadledger.operators.ranking import top, top_groups
from squadledger.sinks.files import publish_csv
from squadledger.sources.tables import read_countries, read_players, read_salary_updates
from squadledger.workspace import resolve_output_folder


def top_countries_by_value(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, top_n: int = 3
) -> DataFrame:
    """Publish the nationalities with the highest total market value."""
    merged = _load_merged_totals(spark, tables_dir)
    ranking = top_groups(merged, "nationality", top_n, total_value=total("value"))
    return publish_csv(
        ranking, resolve_output_folder(spark, output_dir, "top_countries_by_value")
    )


def top_countries_by_salary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, top_n: int = 3
) -> DataFrame:
    """Publish the nationalities with the highest total salary."""
    merged = _load_merged_totals(spark, tables_dir)
    ranking = top_groups(
        merged, "nationality", top_n, total_salary=total("salary_after")
    )
    return publish_csv(
        ranking, resolve_output_folder(spark, output_dir, "top_countries_by_salary")
    )


def top_clubs_by_value(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, top_n: int = 5
) -> DataFrame:
    """Publish the clubs with the highest total market value, in descending order."""
    merged = _load_merged_totals(spark, tables_dir)
    ranking = top_groups(merged, "club", top_n, total_value=total("value"))
    return publish_csv(
        ranking, resolve_output_folder(spark, output_dir, "top_clubs_by_value")
    )


def top_clubs_by_salary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, top_n: int = 5
) -> DataFrame:
    """The clubs that spend most on salaries."""
    merged = _load_merged_totals(spark, tables_dir)
    ranking = top_groups(merged, "club", top_n, total_salary=total("salary_after"))
    return publish_csv(
        ranking, resolve_output_folder(spark, output_dir, "top_clubs_by_salary")
    )


def top_club_by_best_player(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the club with the single most valuable player."""
    # Club and market value are part of the merge key, and the top row determines the top club.
    # The merge and the aggregation can therefore be skipped, which avoids a shuffle.
    values = clean_rows(
        read_players(spark, tables_dir), "club", "market_value"
    ).unionByName(
        clean_rows(read_salary_updates(spark, tables_dir), "club", "market_value")
    )
    top_club = top(values.toDF("club", "max_value"), "club", "max_value", 1).drop(
        "place"
    )
    return publish_csv(
        top_club, resolve_output_folder(spark, output_dir, "top_club_by_best_player")
    )


def best_continent_by_score(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the continent with the highest mean player score, treating the Americas as one."""
    countries = read_countries(spark, tables_dir)
    merged = with_continent_group(_load_merged_totals(spark, tables_dir), countries)
    score = F.col("score").cast("double")
    n_rows = F.col("n_rows")
    mean_score = F.sum(score * n_rows) / F.sum(F.when(score.isNotNull(), n_rows))
    top_continent = top_groups(
        merged, "continent_group", 1, mean_score=mean_score
    ).drop("place")
    return publish_csv(
        top_continent,
        resolve_output_folder(spark, output_dir, "best_continent_by_score"),
    )


def _load_merged_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compute_merged_totals(
        clean_rows(read_players(spark, tables_dir)),
        clean_rows(read_salary_updates(spark, tables_dir)),
    )
