"""Quarantine invalid roster rows with their errors to avoid silent data loss during cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import parse_amount
from squadledger.functions.text import parse_number
from squadledger.sinks.files import write_table
from squadledger.sources.tables import read_players
from squadledger.workspace import resolve_output_folder


def player_validation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the roster into ``accepted`` and ``quarantine`` tables and return all errors."""
    output_dir = resolve_output_folder(spark, output_dir, "player_validation")
    valid_df, invalid_df = validate(read_players(spark, tables_dir))
    write_table(valid_df, f"{output_dir}/accepted")
    return write_table(invalid_df, f"{output_dir}/quarantine").select(
        "row_id", F.inline("faults")
    )


def _check_name(text: Column) -> Column:
    return F.when(text.isNull(), "missing").when(~text.rlike(r"\S"), "blank")


def _check_number(text: Column) -> Column:
    return F.when(text.isNotNull() & parse_number(text).isNull(), "unreadable")


def _check_amount(text: Column) -> Column:
    amount = parse_amount(text)
    error_code = F.when(amount.isNull(), "unreadable").otherwise("negative")
    return F.when(text.isNotNull() & F.coalesce(amount < 0, F.lit(True)), error_code)


RULES = {
    "player_name": _check_name,
    "age": _check_number,
    "nationality": _check_name,
    "score": _check_number,
    "market_value": _check_amount,
    "salary": _check_amount,
}


def validate(players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid and invalid DataFrames. Each row appears unchanged in exactly one.

    Invalid rows get a ``faults`` array of ``column_name``, ``problem`` and ``raw_text`` structs.
    """
    error_codes = {name: rule(F.col(name)) for name, rule in RULES.items()}
    rule_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            error_code.alias("problem"),
            F.col(name).alias("raw_text"),
        )
        for name, error_code in error_codes.items()
    ]
    errors = F.filter(
        F.array(*rule_results), lambda result: result["problem"].isNotNull()
    )
    is_valid = F.coalesce(*error_codes.values()).isNull()
    return players.filter(is_valid), players.filter(~is_valid).withColumn(
        "faults", errors
    )
