"""Profile text columns for nulls, blanks, spelling variants and most frequent values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.text import collapse_whitespace, fold
from squadledger.schemas import PLAYER_COLUMNS
from squadledger.sources.tables import (
    read_players,
    read_revised_players,
    read_salary_updates,
)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the player columns of all three sources for review before a run."""
    tables = {
        "players": read_players(spark, tables_dir),
        "revised_players": read_revised_players(spark, tables_dir),
        "salary_updates": read_salary_updates(spark, tables_dir),
    }
    return profile_text(tables, PLAYER_COLUMNS)


def club_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each normalized club name to a display name for use in reports."""
    return get_most_common_spellings(read_players(spark, tables_dir), "club")


def profile_text(tables: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics per table and text column, scanning each table once.

    Aggregates by raw value, then by normalized value, then by column, so that no stage has to
    hold all of a column's distinct values in a single partition.
    """

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        # Add a zero-count placeholder row so that empty tables still appear in the profile.
        placeholder = table.sparkSession.range(1).select(F.lit(0).alias("n_rows"))
        return (
            table.select(*columns, F.lit(1).alias("n_rows"))
            .unionByName(placeholder, allowMissingColumns=True)
            .unpivot("n_rows", list(columns), "column_name", "text")
            .withColumn("table_name", F.lit(name))
        )

    group_cols = ["table_name", "column_name"]
    text_counts = (
        reduce(
            DataFrame.unionByName,
            [unpivot_table(name, table) for name, table in tables.items()],
        )
        .groupBy(*group_cols, "text")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    frequency_order = F.struct((-F.col("n_rows")).alias("rarity"), "text")
    normalized_stats = text_counts.groupBy(
        *group_cols, fold("text").alias("folded")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("text").alias("n_distinct"),
        F.max(F.length("text")).alias("max_length"),
        F.min(F.when(F.col("text").isNotNull(), frequency_order)).alias("top"),
    )
    normalized = F.col("folded")
    n_rows = F.col("n_rows")
    return normalized_stats.groupBy(*group_cols).agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(normalized.isNull(), n_rows).otherwise(0)).alias("n_null"),
        F.sum(F.when(normalized == "", n_rows).otherwise(0)).alias("n_blank"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count(normalized).alias("n_distinct_folded"),
        F.max("max_length").alias("max_length"),
        F.min("top")["text"].alias("top_text"),
        (-F.min("top")["rarity"]).alias("top_count"),
    )


def get_most_common_spellings(df: DataFrame, column: str) -> DataFrame:
    """Return the most frequent spelling of each normalized value, with whitespace collapsed."""
    spelling_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .groupBy(collapse_whitespace(column).alias("spelling"))
        .agg(F.sum("count").alias("n_rows"))
    )
    return spelling_counts.groupBy(fold("spelling").alias(column)).agg(
        F.min_by("spelling", F.struct(-F.col("n_rows"), "spelling")).alias(
            "display_name"
        ),
        F.count("*").alias("n_spellings"),
        F.sum("n_rows").alias("n_rows"),
    )
