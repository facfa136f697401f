"""Legacy version of the player report, kept to reproduce its figures.

The legacy logic joins on uncleaned text, never matches null keys, duplicates players when the
lookup has duplicate rows, drops the decimal point from amounts, and uses market value for its
income rankings. See ``player_report`` for the corrected report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import parse_legacy_amount, total
from squadledger.locations import require_no_path_overlap
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.enrichment import with_raw_continent
from squadledger.operators.merge import merge_revised
from squadledger.plans.reports.headlines import (
    headline_folders,
    publish_headlines,
    read_headlines,
)
from squadledger.schemas import REVISED_PLAYERS
from squadledger.sinks.files import write_csv
from squadledger.sources.csv_files import read_csv_output
from squadledger.sources.csv_inputs import (
    read_countries_csv,
    read_players_csv,
    read_revised_csv,
)
from squadledger.together import run_concurrently
from squadledger.workspace import materialize, scratch_space

LEGACY_VIEW = "legacy_roster"


def run_legacy_report(
    spark: SparkSession,
    players_csv: str,
    countries_csv: str,
    revised_csv: str,
    enriched_dir: str,
    merged_dir: str,
    rankings_dir: str,
    labels: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Enrich, merge, clean and rank three CSV inputs under the legacy rules.

    Overwrites the per-continent export, the merged table and the four ranking files, and registers
    the cleaned table as the ``legacy_roster`` temp view. ``labels`` maps nonstandard headers to
    column names, and ``multiline`` allows line breaks in values.
    """
    inputs = [players_csv, countries_csv, revised_csv]
    require_no_path_overlap(
        spark, inputs, [enriched_dir, merged_dir, *headline_folders(rankings_dir)]
    )
    players, countries, revised = run_concurrently(
        spark,
        lambda: read_players_csv(spark, players_csv, labels, multiline=multiline),
        lambda: read_countries_csv(spark, countries_csv, multiline=multiline),
        lambda: read_revised_csv(spark, revised_csv, labels, multiline=multiline),
    )

    # Materialize intermediate results so each input is parsed once and later steps prune columns.
    with scratch_space(spark):
        enriched, updates = run_concurrently(
            spark,
            lambda: materialize(with_raw_continent(players, countries)),
            lambda: materialize(revised.select(*REVISED_PLAYERS.names)),
        )
        merged, _ = run_concurrently(
            spark,
            lambda: materialize(merge_revised(enriched, updates)),
            lambda: write_csv(enriched, enriched_dir, partition_by="continent"),
        )
        metrics = {"income": total("market_value"), "club_worth": F.max("market_value")}
        published, _ = run_concurrently(
            spark,
            lambda: _store(merged, merged_dir, multiline=multiline),
            lambda: publish_headlines(_clean(merged), rankings_dir, **metrics),
        )

    _clean(published).createOrReplaceTempView(LEGACY_VIEW)
    return read_headlines(spark, rankings_dir)


def export_by_continent(
    spark: SparkSession,
    players_csv: str,
    countries_csv: str,
    output_dir: str,
    labels: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write the raw players with their raw continent as CSV, partitioned by continent."""
    require_no_path_overlap(spark, [players_csv, countries_csv], [output_dir])
    players, countries = run_concurrently(
        spark,
        lambda: read_players_csv(spark, players_csv, labels, multiline=multiline),
        lambda: read_countries_csv(spark, countries_csv, multiline=multiline),
    )
    enriched = with_raw_continent(players, countries)
    return _store(enriched, output_dir, multiline=multiline, partition_by="continent")


def export_revised_merge(
    players: DataFrame,
    countries: DataFrame,
    revised_csv: str,
    output_dir: str,
    labels: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Upsert a revised CSV export into the raw players, preferring its salaries, and write CSV."""
    require_no_path_overlap(players.sparkSession, [revised_csv], [output_dir])
    revised = read_revised_csv(
        players.sparkSession, revised_csv, labels, multiline=multiline
    )
    merged = merge_revised(with_raw_continent(players, countries), revised)
    return _store(merged, output_dir, multiline=True)


def _clean(merged: DataFrame) -> DataFrame:
    return clean_rows(
        merged, market_value=parse_legacy_amount, salary=parse_legacy_amount
    )


def _store(
    df: DataFrame, path: str, *, multiline: bool, partition_by: str | None = None
) -> DataFrame:
    write_csv(df, path, partition_by=partition_by)
    return read_csv_output(df.sparkSession, path, df.schema, multiline=multiline)
