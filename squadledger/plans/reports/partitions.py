"""Read or overwrite selected partitions of an export partitioned by continent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.continents import AMERICAS
from squadledger.functions.money import total
from squadledger.operators.enrichment import enrich_roster
from squadledger.schemas import CLEAN_FIELDS, PLAYER_COLUMNS, TEXT, schema_of
from squadledger.sinks.files import replace_partitions, write_csv, write_table
from squadledger.sources.csv_files import read_csv_output
from squadledger.sources.tables import (
    read_countries,
    read_players,
    read_revised_players,
)
from squadledger.workspace import held, resolve_output_folder

EXPORT_SCHEMA = schema_of(**CLEAN_FIELDS, continent=TEXT)


def continent_partition_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the roster by continent, refresh the Americas from revised data, and return totals."""
    export_dir = resolve_output_folder(spark, output_dir, "continent_partition_refresh")
    countries = read_countries(spark, tables_dir)
    roster = enrich_roster(read_players(spark, tables_dir), countries, *PLAYER_COLUMNS)
    write_table(roster, export_dir, partition_by="continent")
    export = refresh_continents(
        export_dir, read_revised_players(spark, tables_dir), countries
    )
    return export.groupBy("nationality", "continent").agg(
        F.count("*").alias("n_rows"), total("salary").alias("total_salary")
    )


def america_partition_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the roster as CSV by continent and report on the two Americas partitions."""
    export_dir = resolve_output_folder(spark, output_dir, "america_partition_report")
    roster = enrich_roster(
        read_players(spark, tables_dir),
        read_countries(spark, tables_dir),
        *PLAYER_COLUMNS,
    )
    write_csv(roster, export_dir, partition_by="continent")
    return report_on_continents(spark, export_dir)


def refresh_continents(
    export_dir: str,
    revised: DataFrame,
    countries: DataFrame,
    continents: Sequence[str] = AMERICAS,
) -> DataFrame:
    """Overwrite partitions of a Parquet export from raw revised rows and return the full export.

    Each row's partition comes from the country lookup, not the source's continent column.
    """
    enriched = enrich_roster(revised, countries, *PLAYER_COLUMNS)
    with held(enriched.filter(F.col("continent").isin(*continents))) as replacement:
        replace_partitions(replacement, export_dir, "continent", continents)
    return revised.sparkSession.read.schema(EXPORT_SCHEMA).parquet(export_dir)


def report_on_continents(
    spark: SparkSession, export_dir: str, continents: Sequence[str] = AMERICAS
) -> DataFrame:
    """Aggregate a CSV export by nationality. Partition pruning skips all other continents."""
    return (
        read_csv_output(spark, export_dir, EXPORT_SCHEMA, cleaned=True)
        .filter(F.col("continent").isin(*continents))
        .groupBy("nationality", "continent")
        .agg(
            F.count("*").alias("n_rows"),
            total("market_value").alias("total_value"),
            F.avg("score").alias("mean_score"),
        )
    )
