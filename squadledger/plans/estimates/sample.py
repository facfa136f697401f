"""Representative roster sampling for spot checks and trial runs."""

from pyspark.sql import DataFrame, SparkSession

from squadledger.operators.cleaning import clean_rows
from squadledger.operators.sampling import stratified_sample
from squadledger.sources.tables import read_players


def stratified_player_sample(
    spark: SparkSession, tables_dir: str, sampling_interval: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible, weighted sample of the roster that covers every nationality."""
    roster = clean_rows(
        read_players(spark, tables_dir), "row_id", "nationality", "market_value"
    )
    return stratified_sample(roster, "nationality", "row_id", sampling_interval, seed)
