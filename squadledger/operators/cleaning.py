"""Parse and normalize raw strings from any player source into typed, comparable columns."""

import operator
from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.continents import continent_code
from squadledger.functions.money import parse_amount
from squadledger.functions.text import fold, parse_number, strip_whitespace

Cleaner = Callable[[str], Column]

CLEANERS: dict[str, Cleaner] = {
    "player_name": fold,
    "age": parse_number,
    "nationality": fold,
    "score": parse_number,
    "club": fold,
    "market_value": parse_amount,
    "salary": parse_amount,
    "continent": continent_code,
}


def has_player_key() -> Column:
    """Return a predicate that is true when ``player_name`` and ``nationality`` are both non-null."""
    return F.col("player_name").isNotNull() & F.col("nationality").isNotNull()


@lru_cache
def cleaned(name: str, cleaner: Cleaner | None = None) -> Column:
    """Clean a string column with ``cleaner`` or its default cleaner, preserving the column name.

    The expression is cached because building it takes hundreds of JVM calls.
    """
    return (cleaner or CLEANERS.get(name, strip_whitespace))(f"`{name}`").alias(name)


def clean_columns(rows: DataFrame, **overrides: Cleaner) -> DataFrame:
    """Clean every string column in one projection, keeping all rows.

    Names are normalized, age and score are parsed as integers, amounts are parsed as euros, and
    other strings are stripped of whitespace. ``overrides`` sets the cleaner for specific columns.
    """
    return rows.select(
        *[
            cleaned(name, overrides.get(name)) if dtype == "string" else f"`{name}`"
            for name, dtype in rows.dtypes
        ]
    )


def clean_rows(rows: DataFrame, *columns: str, **overrides: Cleaner) -> DataFrame:
    """Clean the rows that have a player key, selecting only ``columns`` if any are given."""
    valid_df = rows.filter(has_player_key())
    return clean_columns(
        valid_df.select(*columns) if columns else valid_df, **overrides
    )


def count_by_raw_values(rows: DataFrame, *columns: str) -> DataFrame:
    """Group rows that have a player key by the raw ``columns`` and count them as ``n_rows``.

    Nationalities and amounts repeat often. Aggregating first cleans once per value, not per row.
    """
    return (
        rows.filter(has_player_key())
        .groupBy(*columns)
        .agg(F.count("*").alias("n_rows"))
    )


def clean_non_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Filter cleaned rows to those where all ``columns`` are non-null."""
    return _filter_without_pushdown(rows, [F.col(name).isNotNull() for name in columns])


def clean_positive_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Filter cleaned rows to those where all ``columns`` are positive."""
    return _filter_without_pushdown(rows, [F.col(name) > 0 for name in columns])


def _filter_without_pushdown(rows: DataFrame, conditions: list[Column]) -> DataFrame:
    # Predicate pushdown would parse the strings twice, and no scan can use these predicates anyway.
    # A generator that emits zero or one row acts as a filter but is not pushed below the cleaning.
    singleton_or_null = F.when(reduce(operator.and_, conditions), F.array(F.lit(True)))
    return rows.withColumn("_kept", F.explode(singleton_or_null)).drop("_kept")
