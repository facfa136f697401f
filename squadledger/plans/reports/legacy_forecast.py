"""Forecast the row count of the legacy merge, where duplicate keys cause join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.cleaning import cleaned, has_player_key
from squadledger.operators.enrichment import with_raw_continent
from squadledger.schemas import LEGACY_MERGE_KEY, MERGE_KEY
from squadledger.sources.tables import (
    read_countries,
    read_players,
    read_revised_players,
)


def legacy_merge_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows the legacy merge would add, by country and cause, without running it."""
    return count_added_rows(
        read_players(spark, tables_dir),
        read_countries(spark, tables_dir),
        read_revised_players(spark, tables_dir),
    )


def count_added_rows(
    players: DataFrame, countries: DataFrame, revised: DataFrame
) -> DataFrame:
    """Reconcile ``n_listed`` with ``n_merged`` per normalized nationality of raw, named rows.

    ``n_from_lookup`` and ``n_from_repeats`` count the fan-out from duplicate lookup and revised
    rows, respectively. ``n_from_nulls`` counts revised rows that equal a roster row but fail to
    join because of null keys, and ``n_new`` those with no equivalent roster row. All are derived
    from per-key counts on each side, so the cost does not grow with the number of joined pairs.
    """
    roster_keys = _select_named_keys(players, *MERGE_KEY)
    key_counts = (
        with_raw_continent(roster_keys, _nullify_empty_strings(countries))
        .withColumn("is_listed", F.lit(True))
        .unionByName(
            _select_named_keys(revised, *LEGACY_MERGE_KEY), allowMissingColumns=True
        )
        .groupBy(*LEGACY_MERGE_KEY)
        .agg(
            F.count("is_listed").alias("ours"),
            F.count_if(F.isnull("is_listed")).alias("theirs"),
        )
    )
    n_roster = F.col("ours")
    n_revised = F.col("theirs")
    on_both_sides = (n_roster > 0) & (n_revised > 0)
    is_joinable = F.least(*map(F.isnotnull, LEGACY_MERGE_KEY))

    def sum_if(condition: Column, n_rows: Column) -> Column:
        return F.sum(F.when(condition, n_rows).otherwise(0))

    counts = {
        "n_listed": F.count("is_original"),
        "n_from_lookup": F.sum(n_roster) - F.count("is_original"),
        "n_from_repeats": sum_if(
            on_both_sides & is_joinable, n_roster * (n_revised - 1)
        ),
        "n_from_nulls": sum_if(on_both_sides & ~is_joinable, n_revised),
        "n_new": sum_if(n_roster == 0, n_revised),
    }
    originals = roster_keys.select("nationality", F.lit(True).alias("is_original"))
    return (
        key_counts.unionByName(originals, allowMissingColumns=True)
        .groupBy(cleaned("nationality"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumn("n_merged", sum(map(F.col, counts)))
    )


def _select_named_keys(df: DataFrame, *columns: str) -> DataFrame:
    return _nullify_empty_strings(df.select(*columns)).filter(has_player_key())


def _nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null to match how the legacy report reads CSV."""
    return df.select(*[F.nullif(name, F.lit("")).alias(name) for name in df.columns])
