"""Publish the salary-merged roster, with all its columns, as a Parquet table and a SQL view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadledger.operators.cleaning import clean_rows
from squadledger.operators.enrichment import with_continent
from squadledger.operators.further_columns import PassthroughColumns
from squadledger.operators.merge import merge_salaries
from squadledger.sinks.files import write_table
from squadledger.sources.tables import (
    read_countries,
    read_players_all_columns,
    read_salary_updates,
)
from squadledger.workspace import resolve_output_folder

MERGED_VIEW = "merged_roster"

PAY_BY_POSITION_SQL = f"""
    SELECT club, positions, if(continent IN ('SA', 'NA'), 'America', continent) AS continent_group,
           count(*) AS n_rows,
           count(scout_note) AS n_noted,
           CAST(sum(salary) AS DECIMAL(28, 2)) AS total_salary,
           max_by(scout_note, struct(salary, ~row_id)) FILTER (WHERE scout_note IS NOT NULL)
               AS top_note
    FROM {MERGED_VIEW}
    GROUP BY 1, 2, 3;
"""


def merged_roster_sql(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    sql: str = PAY_BY_POSITION_SQL,
) -> DataFrame:
    """Write the merged roster and query salary totals by club, position and continent group.

    ``sql`` can be any other query on the ``merged_roster`` view, with or without a semicolon.
    """
    players = read_players_all_columns(spark, tables_dir)
    passthrough = PassthroughColumns(players)
    merged = merge_roster(
        clean_rows(passthrough.set_aside(players)),
        clean_rows(read_salary_updates(spark, tables_dir)),
        read_countries(spark, tables_dir),
    )
    output_path = resolve_output_folder(spark, output_dir, MERGED_VIEW)
    stored = write_table(
        passthrough.restore(merged), output_path, partition_by="continent"
    )
    stored.createOrReplaceTempView(MERGED_VIEW)
    return spark.sql(sql)


def merge_roster(
    roster: DataFrame, updates: DataFrame, countries: DataFrame
) -> DataFrame:
    """Upsert the latest salaries and new players into a cleaned roster and add ``continent``."""
    return with_continent(
        merge_salaries(roster, updates).select(*roster.columns), countries
    )
