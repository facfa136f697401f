"""Segment players into peer groups by age, score, market value and salary."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.cleaning import (
    clean_rows,
    clean_non_null_rows,
    clean_positive_rows,
)
from squadledger.sources.tables import read_players
from squadledger.workspace import materialize

FEATURES = ("age", "score", "log_value", "log_salary")

# k-means runs on the non-empty cells of a grid with this many cells per standard deviation.
CELLS_PER_STDDEV = 5


def player_segments(
    spark: SparkSession, tables_dir: str, segments: int = 8
) -> DataFrame:
    """Assign each player to a segment and compute the distance to its centroid."""
    return segment_players(clean_rows(read_players(spark, tables_dir)), segments)


def segment_players(roster: DataFrame, segments: int = 8, seed: int = 42) -> DataFrame:
    """Run k-means on the cleaned rows with an age, a score and a positive market value and salary.

    To avoid scanning the roster on every iteration, rows are first aggregated into a fine grid,
    whose cell count barely grows with the data. k-means runs on the count-weighted cell means.
    """
    valid_rows = clean_positive_rows(
        clean_non_null_rows(roster, "age", "score"), "market_value", "salary"
    )
    log_features = {"log_value": F.log("market_value"), "log_salary": F.log("salary")}
    points = _standardize(
        materialize(valid_rows.withColumns(log_features).select("row_id", *FEATURES))
    )

    cell_keys = [
        F.floor(F.col(name) * CELLS_PER_STDDEV).alias(f"{name}_cell")
        for name in FEATURES
    ]
    means = [F.avg(name).alias(name) for name in FEATURES]
    cells = materialize(
        points.groupBy(*cell_keys).agg(*means, F.count("*").alias("n_rows"))
    )
    if cells.isEmpty():
        return points.select(
            "row_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        cells
    )
    # Spark's default solver fails if there are fewer cells than segments.
    kmeans = KMeans(
        k=segments, weightCol="n_rows", tol=0.01, maxIter=100, solver="row", seed=seed
    )
    model = kmeans.fit(vectors)
    squared_distances = F.array(
        *[_squared_distance(center.tolist()) for center in model.clusterCenters()]
    )
    nearest_cluster = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    assigned = points.withColumn("segment", nearest_cluster.cast("int"))

    centroids = dict(assigned.groupBy("segment").agg(F.array(*means)).collect())
    distance_cases = [
        F.when(F.col("segment") == segment, _squared_distance(centroid))
        for segment, centroid in centroids.items()
    ]
    return assigned.select(
        "row_id", "segment", F.sqrt(F.coalesce(*distance_cases)).alias("distance")
    )


def _squared_distance(point: Sequence[float]) -> Column:
    diffs = [f"({name} - {value!r}D)" for name, value in zip(FEATURES, point)]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _standardize(points: DataFrame) -> DataFrame:
    """Scale every feature to mean 0 and standard deviation 1; constant features become 0."""
    moments = points.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    return points.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        }
    )
