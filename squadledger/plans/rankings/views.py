"""Expose the cleaned, enriched roster as a Spark SQL view."""

from pyspark.sql import DataFrame, SparkSession

from squadledger.functions.continents import continent_group
from squadledger.operators.enrichment import enrich_roster
from squadledger.sources.tables import read_countries, read_players

ROSTER_VIEW = "roster"

CONTINENT_SCORES_SQL = f"""
    SELECT continent_group, count(*) AS n_rows, count(score) AS n_scored, avg(score) AS mean_score
    FROM {ROSTER_VIEW}
    GROUP BY continent_group;
"""


def sql_view_continent_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query the roster view for the mean player score per continent."""
    return query_roster(spark, tables_dir, CONTINENT_SCORES_SQL)


def query_roster(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    """Run a SQL query against the ``roster`` view. A trailing semicolon is optional."""
    publish_roster_view(
        read_players(spark, tables_dir), read_countries(spark, tables_dir)
    )
    return spark.sql(sql)


def publish_roster_view(
    players: DataFrame, countries: DataFrame, name: str = ROSTER_VIEW
) -> None:
    """Clean a raw roster, add ``continent`` and ``continent_group``, and register a temp view.

    The view is not materialized, so a query reads and cleans only the columns it references.
    """
    roster = enrich_roster(players, countries)
    roster.withColumn(
        "continent_group", continent_group("continent")
    ).createOrReplaceTempView(name)
