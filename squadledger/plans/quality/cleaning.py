"""Clean and deduplicate the roster, and audit how its monetary amounts are parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import parse_amount, parse_legacy_amount, total
from squadledger.functions.text import fold
from squadledger.operators.cleaning import clean_rows, count_by_raw_values
from squadledger.schemas import MERGE_KEY, PLAYER_COLUMNS
from squadledger.sources.tables import read_players


def clean_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize names, parse numbers and euro amounts, and drop rows missing name or nationality."""
    return clean_rows(read_players(spark, tables_dir))


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each roster row's market value and salary into euros, with a parse status for each."""
    return parse_amounts_with_status(read_players(spark, tables_dir))


def money_rule_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how the legacy parser, which drops decimal points and signs, alters country totals."""
    return compare_money_rules(read_players(spark, tables_dir))


def dedupe_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the roster so that totals count each player once."""
    return deduplicate_roster(clean_rows(read_players(spark, tables_dir)))


def parse_amounts_with_status(players: DataFrame) -> DataFrame:
    """Parse both raw amount columns, each with a status: ``ok``, ``missing`` or ``unreadable``."""

    def parse_status(raw_col: str, parsed_col: str) -> Column:
        return (
            F.when(F.col(raw_col).isNull(), "missing")
            .when(F.col(parsed_col).isNull(), "unreadable")
            .otherwise("ok")
        )

    return players.withColumns(
        {
            "value_amount": parse_amount("market_value"),
            "salary_amount": parse_amount("salary"),
        }
    ).select(
        "row_id",
        "value_amount",
        parse_status("market_value", "value_amount").alias("value_status"),
        "salary_amount",
        parse_status("salary", "salary_amount").alias("salary_status"),
    )


def compare_money_rules(players: DataFrame) -> DataFrame:
    """Sum raw market values per nationality with both parsers, and count the rows that differ."""
    n_rows = F.col("n_rows")
    exact_amount = F.col("exact")
    legacy_amount = F.col("as_coded")
    parsed = count_by_raw_values(players, "nationality", "market_value").select(
        fold("nationality").alias("nationality"),
        n_rows,
        parse_amount("market_value").alias("exact"),
        parse_legacy_amount("market_value").alias("as_coded"),
    )
    return parsed.groupBy("nationality").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(
            F.when(exact_amount.eqNullSafe(legacy_amount), 0).otherwise(n_rows)
        ).alias("n_differing"),
        total(exact_amount * n_rows).alias("total_value"),
        total(legacy_amount * n_rows).alias("total_value_as_coded"),
    )


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Keep the last row per merge key of a cleaned roster, preferring rows with a salary.

    ``n_copies`` is the key's row count and ``n_salaries`` its number of distinct salaries.
    """
    per_salary = roster.groupBy(*PLAYER_COLUMNS).agg(
        F.max("row_id").alias("row_id"), F.count("*").alias("n_copies")
    )
    salary_row_id = F.when(F.col("salary").isNotNull(), F.col("row_id"))
    per_key = per_salary.groupBy(*MERGE_KEY).agg(
        F.coalesce(F.max(salary_row_id), F.max("row_id")).alias("row_id"),
        F.max_by("salary", salary_row_id).alias("salary"),
        F.sum("n_copies").alias("n_copies"),
        F.count("salary").alias("n_salaries"),
    )
    return per_key.select("row_id", *PLAYER_COLUMNS, "n_copies", "n_salaries")
