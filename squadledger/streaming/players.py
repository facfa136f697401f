"""Streaming jobs that process raw roster rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType

from squadledger.functions.money import total
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.enrichment import enrich_roster
from squadledger.operators.ranking import top, with_row_number
from squadledger.operators.reducing import keep_last
from squadledger.schemas import (
    AMOUNT,
    ENRICHED_ROSTER,
    PLAYER_COLUMNS,
    TEXT,
    TOTAL,
    schema_of,
)
from squadledger.sinks.files import publish_csv
from squadledger.streaming.job import MicroBatchJob, StreamJob

_STANDINGS_SCHEMA = schema_of(
    nationality=TEXT,
    n_rows=LongType(),
    total_value=TOTAL,
    max_value=AMOUNT,
    mean_score=DoubleType(),
)


class ContinentExport(StreamJob):
    """Cleans and enriches incoming players, and appends them to Parquet partitioned by continent.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, countries: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.countries = countries
        self.roster_dir = f"{self.output_dir}/roster"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        roster_df = enrich_roster(stream, self.countries, "row_id", *PLAYER_COLUMNS)
        parquet_writer = roster_df.writeStream.format("parquet").option(
            "path", self.roster_dir
        )
        return parquet_writer.partitionBy("continent")

    def result(self) -> DataFrame:
        return self.spark.read.schema(ENRICHED_ROSTER).parquet(self.roster_dir)


class CountryLeaderboard(MicroBatchJob):
    """Ranks countries by total market value and publishes the top N after each batch."""

    def __init__(self, spark: SparkSession, output_dir: str, top_n: int = 3) -> None:
        super().__init__(spark, output_dir)
        self.places = top_n
        self.standings = self.table(
            "standings", _STANDINGS_SCHEMA, merge=_merge_latest_totals
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            clean_rows(stream, "nationality", "market_value", "score")
            .groupBy("nationality")
            .agg(
                F.count("*").alias("n_rows"),
                total("market_value").alias("total_value"),
                F.max("market_value").alias("max_value"),
                F.avg("score").alias("mean_score"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.standings.apply(batch_id, batch_df)
        top_countries_df = top(
            self.standings.read(), "nationality", "total_value", self.places
        )
        publish_csv(top_countries_df, f"{self.output_dir}/top_countries")

    def result(self) -> DataFrame:
        return with_row_number(
            self.standings.read(), "nationality", "total_value"
        ).select(
            "nationality", "place", "n_rows", "total_value", "max_value", "mean_score"
        )


def _merge_latest_totals(snapshot: DataFrame, later: DataFrame) -> DataFrame:
    # The input is append-only, so a country's latest totals have the highest row count.
    return keep_last(snapshot.unionByName(later), ["nationality"], "n_rows")
