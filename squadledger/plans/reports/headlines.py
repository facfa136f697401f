"""Publish and read the four headline rankings of the player report."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from squadledger.functions.continents import continent_group
from squadledger.operators.ranking import top
from squadledger.schemas import TEXT, schema_of
from squadledger.sinks.files import publish_csv
from squadledger.sources.csv_files import read_csv_output
from squadledger.together import run_concurrently
from squadledger.workspace import materialize


class Headline(NamedTuple):
    """Ranking definition: group by ``label``, order by ``metric`` and keep the top ``places``."""

    label: str
    metric: str
    places: int


HEADLINES = {
    "top_countries": Headline("nationality", "total", 3),
    "top_club": Headline("club", "worth", 1),
    "top_clubs": Headline("club", "total", 5),
    "best_continent": Headline("continent_group", "mean_score", 1),
}


def headline_folders(rankings_dir: str) -> list[str]:
    """Return the output directories that ``publish_headlines`` overwrites."""
    return [f"{rankings_dir}/{name}" for name in HEADLINES]


def publish_headlines(
    roster: DataFrame, rankings_dir: str, *, income: Column, club_worth: Column
) -> None:
    """Write one CSV file per ranking from a single scan of a cleaned roster with continents.

    The ``income`` aggregate ranks the top three countries and top five clubs, and ``club_worth``
    selects the most valuable club. The fourth ranking is the continent with the highest mean score.
    """
    label_cols = sorted({headline.label for headline in HEADLINES.values()})
    totals = materialize(
        roster.withColumn("continent_group", continent_group("continent"))
        .unpivot(["score", "market_value", "salary"], label_cols, "grouped_by", "label")
        .groupBy("grouped_by", "label")
        .agg(
            income.alias("total"),
            club_worth.alias("worth"),
            F.avg("score").alias("mean_score"),
        )
    )

    def publish_ranking(name: str, label: str, metric: str, top_n: int) -> None:
        groups = totals.filter(F.col("grouped_by") == label).withColumnRenamed(
            "label", label
        )
        publish_csv(top(groups, label, metric, top_n), f"{rankings_dir}/{name}")

    steps = [
        partial(publish_ranking, name, *headline)
        for name, headline in HEADLINES.items()
    ]
    run_concurrently(roster.sparkSession, *steps)


def read_headlines(spark: SparkSession, rankings_dir: str) -> DataFrame:
    """Union the published rankings into ``report``, ``place``, ``label`` and ``metric`` columns."""

    def read_ranking(name: str) -> DataFrame:
        label, metric, _ = HEADLINES[name]
        schema = schema_of(place=IntegerType(), **{label: TEXT, metric: DoubleType()})
        ranking = read_csv_output(spark, f"{rankings_dir}/{name}", schema, cleaned=True)
        return ranking.select(F.lit(name), "*").toDF(
            "report", "place", "label", "metric"
        )

    return reduce(DataFrame.unionByName, map(read_ranking, HEADLINES))
