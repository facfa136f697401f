"""Data quality checks for the country lookup and its coverage of the roster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.continents import continent_group
from squadledger.functions.money import total
from squadledger.functions.text import fold
from squadledger.operators.cleaning import clean_columns, count_by_raw_values
from squadledger.operators.enrichment import (
    clean_countries,
    build_continent_lookup,
    with_continent,
)
from squadledger.operators.joins import join_lookup
from squadledger.operators.reducing import keep_first
from squadledger.operators.similarity import substring_join, fuzzy_join
from squadledger.sources.tables import (
    read_countries,
    read_players,
    read_revised_players,
)
from squadledger.workspace import materialize


def enrich_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each row's cleaned continent, handling spelling variants and lookup duplicates."""
    return match_continents(
        read_players(spark, tables_dir), read_countries(spark, tables_dir)
    )


def country_lookup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report duplicate countries and conflicting or missing codes, with affected player counts."""
    return audit_lookup(
        read_countries(spark, tables_dir), read_players(spark, tables_dir)
    )


def unmapped_nationalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List unmapped nationalities with their total market value and a suggested country."""
    return suggest_countries(
        read_players(spark, tables_dir), read_countries(spark, tables_dir)
    )


def stale_continent_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count revised rows with a stale continent, which a merge on that key would duplicate."""
    revised = read_revised_players(spark, tables_dir)
    return count_continent_mismatches(revised, read_countries(spark, tables_dir))


def match_continents(players: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each raw row's continent and match kind: ``exact``, ``folded`` or ``none``."""
    spellings = countries.select(
        F.col("country").alias("spelling"), F.lit(True).alias("listed")
    )
    roster = players.select(
        "row_id",
        F.col("nationality").alias("spelling"),
        fold("nationality").alias("nationality"),
    )
    match_kind = (
        F.when(F.col("continent").isNull(), "none")
        .when(F.col("listed"), "exact")
        .otherwise("folded")
    )
    return join_lookup(
        with_continent(roster, countries), spellings.distinct(), ["spelling"]
    ).select(
        "row_id",
        "nationality",
        "continent",
        continent_group("continent").alias("continent_group"),
        match_kind.alias("match_kind"),
    )


def audit_lookup(countries: DataFrame, players: DataFrame) -> DataFrame:
    """Return the status and the entry, code and named-player counts per normalized country."""
    lookup_stats = (
        clean_countries(countries)
        .groupBy("country")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("continent").alias("n_codes"),
            F.min("continent").alias("continent"),
        )
    )
    spelling_counts = count_by_raw_values(players, "nationality")
    player_counts = spelling_counts.groupBy(fold("nationality").alias("country")).agg(
        _sum_row_counts()
    )
    status = (
        F.when(F.col("n_codes") > 1, "conflict")
        .when(F.col("n_codes") == 0, "no_code")
        .when(F.col("n_entries") > 1, "repeated")
        .otherwise("ok")
    )
    return lookup_stats.join(player_counts, "country", "left").select(
        *lookup_stats.columns,
        status.alias("status"),
        F.coalesce("n_rows", F.lit(0)).alias("n_players")
    )


def suggest_countries(
    players: DataFrame, countries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest country for each unmapped nationality by fuzzy or substring match."""
    lookup = materialize(build_continent_lookup(countries))
    nationalities = (
        clean_columns(count_by_raw_values(players, "nationality", "market_value"))
        .groupBy("nationality")
        .agg(
            _sum_row_counts(),
            total(F.col("market_value") * F.col("n_rows")).alias("total_value"),
        )
    )
    unmapped = materialize(nationalities.join(lookup, "nationality", "left_anti"))

    probes = unmapped.select(F.col("nationality").alias("probe")).filter(
        F.col("probe") != ""
    )
    targets = lookup.withColumnRenamed("nationality", "target")
    candidates = fuzzy_join(
        probes, targets, [], max_edits, prefer=F.col("target")
    ).unionByName(substring_join(probes, targets))
    suggestions = keep_first(
        candidates, ["probe"], F.struct("n_edits", "target")
    ).select(
        F.col("probe").alias("nationality"),
        F.col("target").alias("suggested_country"),
        F.col("continent").alias("suggested_continent"),
    )
    return unmapped.join(suggestions, "nationality", "left")


def count_continent_mismatches(revised: DataFrame, countries: DataFrame) -> DataFrame:
    """Count raw, named rows whose continent differs from the lookup (null-safe comparison)."""
    revised_counts = clean_columns(
        count_by_raw_values(revised, "nationality", "continent")
    )
    return (
        with_continent(
            revised_counts.withColumnRenamed("continent", "stated_continent"), countries
        )
        .filter(~F.col("stated_continent").eqNullSafe(F.col("continent")))
        .groupBy(
            "nationality",
            "stated_continent",
            F.col("continent").alias("lookup_continent"),
        )
        .agg(_sum_row_counts())
    )


def _sum_row_counts() -> Column:
    return F.sum("n_rows").alias("n_rows")
