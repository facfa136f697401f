"""A robust model of monetary amounts: a trend on score, multiplied by one factor per attribute.

Amounts span orders of magnitude, and a missing unit suffix causes a 1000x error. The model is
therefore fitted in log space, and each attribute's effect is the median residual after the
preceding terms, as in Tukey's median polish. The result is a human-readable table of effects.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from squadledger.operators.joins import join_lookup
from squadledger.schemas import TEXT, schema_of
from squadledger.sinks.files import write_table
from squadledger.workspace import materialize

# Scores are ratings out of 100; larger values are data errors and must not bias the trend.
MAX_SCORE = 100

# Shrink rare levels toward zero: a level with this many rows keeps half of its median residual.
SHRINKAGE_ROWS = 5

# Predictions are clamped between one cent and the largest power of ten the amount type can hold.
SMALLEST, LARGEST = 0.01, 1e15

_MEDIAN_ACCURACY = 1_000
_EFFECTS_SCHEMA = schema_of(term=TEXT, level=TEXT, effect=DoubleType())
_TREND_TERM = "trend"


@dataclass(frozen=True)
class AmountModel:
    """``effects`` has one row per ``term`` and ``level``; ``attributes`` compute a row's levels."""

    effects: DataFrame
    attributes: Mapping[str, Column]

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, attributes: Mapping[str, Column]
    ) -> AmountModel:
        """Fit the model to a positive amount column of cleaned rows, with one pass per attribute."""
        levels = [
            level.cast("string").alias(f"{name}_level")
            for name, level in attributes.items()
        ]
        training = materialize(
            df.select(F.log(label_col).alias("actual"), "score", *levels)
        )
        trend = training.agg(
            F.avg("actual").alias("at_mean_score"),
            F.avg(_valid_score()).alias("mean_score"),
            F.regr_slope("actual", _valid_score()).alias("per_point"),
        )
        effects = materialize(
            trend.unpivot([], trend.columns, "level", "effect").select(
                F.lit(_TREND_TERM).alias("term"),
                "level",
                _round_effect(F.col("effect")),
            )
        )

        training = training.withColumn("predicted", _predict_trend(effects))
        median_residual = F.percentile_approx(
            F.col("actual") - F.col("predicted"), 0.5, _MEDIAN_ACCURACY
        )
        shrunk_effect = median_residual * F.count("*") / (F.count("*") + SHRINKAGE_ROWS)
        for name in attributes:
            by_level = training.groupBy(F.col(f"{name}_level").alias("level")).agg(
                _round_effect(shrunk_effect)
            )
            term_effects = materialize(by_level.withColumn("term", F.lit(name)))
            training = _add_effect(training, term_effects, name)
            effects = effects.unionByName(term_effects)
        return cls(effects, attributes)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, attributes: Mapping[str, Column]
    ) -> AmountModel:
        """Load a saved model that was fitted with these attributes."""
        return cls(spark.read.schema(_EFFECTS_SCHEMA).parquet(path), attributes)

    def save(self, path: str) -> None:
        """Save the model as a Parquet table, overwriting any existing one."""
        write_table(self.effects, path)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a positive, finite prediction to every row. Unseen levels have no effect."""
        scored = df.withColumn("predicted", _predict_trend(self.effects))
        for name, level in self.attributes.items():
            term_effects = self.effects.filter(F.col("term") == name)
            scored = scored.withColumn(f"{name}_level", level.cast("string"))
            scored = _add_effect(scored, term_effects, name)
        amount = F.least(
            F.greatest(F.exp("predicted"), F.lit(SMALLEST)), F.lit(LARGEST)
        )
        return scored.select(*df.columns, amount.alias(output_col))


def _valid_score() -> Column:
    return F.when(F.col("score") <= MAX_SCORE, F.col("score"))


def _round_effect(effect: Column) -> Column:
    """Round off floating-point noise, which varies with task completion order."""
    return F.round(F.coalesce(effect, F.lit(0.0)), 8).alias("effect")


def _predict_trend(effects: DataFrame) -> Column:
    trend_params = dict(
        effects.filter(F.col("term") == _TREND_TERM).select("level", "effect").collect()
    )
    centered_score = F.coalesce(_valid_score() - trend_params["mean_score"], F.lit(0.0))
    return centered_score * trend_params["per_point"] + trend_params["at_mean_score"]


def _add_effect(df: DataFrame, term_effects: DataFrame, name: str) -> DataFrame:
    level_col = f"{name}_level"
    return (
        join_lookup(
            df,
            term_effects.select(F.col("level").alias(level_col), "effect"),
            [level_col],
        )
        .withColumn("predicted", F.col("predicted") + F.coalesce("effect", F.lit(0.0)))
        .drop("effect")
    )
