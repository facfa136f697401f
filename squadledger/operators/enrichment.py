"""Enrich player data with continents from the country lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.continents import continent_code, continent_group
from squadledger.functions.text import fold
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.joins import join_lookup


def clean_countries(countries: DataFrame) -> DataFrame:
    """Drop lookup rows with a null country and normalize ``country`` and ``continent``."""
    return countries.filter(F.col("country").isNotNull()).select(
        fold("country").alias("country"), continent_code("continent").alias("continent")
    )


def build_continent_lookup(countries: DataFrame) -> DataFrame:
    """Map each normalized ``nationality`` to one ``continent``, using the lowest code on conflict."""
    return (
        clean_countries(countries)
        .filter(F.col("continent").isNotNull())
        .groupBy(F.col("country").alias("nationality"))
        .agg(F.min("continent").alias("continent"))
    )


def with_continent(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``continent`` by joining on normalized nationality, without dropping or duplicating rows."""
    return join_lookup(df, build_continent_lookup(countries), ["nationality"])


def with_continent_group(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``continent_group``: the nationality's continent, with North and South America merged."""
    lookup_df = build_continent_lookup(countries).select(
        "nationality", continent_group("continent").alias("continent_group")
    )
    return join_lookup(df, lookup_df, ["nationality"])


def enrich_roster(players: DataFrame, countries: DataFrame, *columns: str) -> DataFrame:
    """Clean raw roster rows that have a player key and add ``continent``. Supports streaming."""
    return with_continent(clean_rows(players, *columns), countries)


def with_raw_continent(players: DataFrame, countries: DataFrame) -> DataFrame:
    """Apply the legacy enrichment: left join raw rows to the lookup on the exact country name.

    Duplicate countries produce duplicate player rows, and continent codes keep their stray
    apostrophe. Empty strings are treated as null, as in CSV, and never match.
    """
    lookup_df = countries.select(F.col("country").alias("_country"), "continent")
    join_condition = (F.col("nationality") == F.col("_country")) & (
        F.col("_country") != ""
    )
    return players.join(lookup_df, join_condition, "left").drop("_country")
