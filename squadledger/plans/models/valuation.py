"""Predict market values and salaries, holding out 20% of the rows for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.cleaning import (
    clean_rows,
    clean_non_null_rows,
    clean_positive_rows,
)
from squadledger.plans.models.amount_model import AmountModel
from squadledger.schemas import AMOUNT
from squadledger.sources.tables import read_players
from squadledger.workspace import resolve_output_folder

HOLDOUT_MODULUS = 5


def market_value_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a market value model, and return each player's actual and predicted value."""
    roster = clean_rows(read_players(spark, tables_dir))
    return predict_fair_values(
        roster, resolve_output_folder(spark, output_dir, "market_value_model")
    )


def missing_salary_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing and unparseable salaries so that payroll totals are not understated."""
    return impute_salaries(clean_rows(read_players(spark, tables_dir)))


def value_features() -> dict[str, Column]:
    """Return the market value features applied on top of the score trend."""
    return {
        "age": F.col("age"),
        "score": F.col("score"),
        "positions": F.col("positions"),
    }


def salary_features() -> dict[str, Column]:
    """Return the non-trend salary features. A null score falls back to a market value bucket."""
    value_bucket = F.floor(F.log2("market_value")).cast("string")
    rating = F.coalesce(
        F.col("score").cast("string"), F.concat(F.lit("value 2^"), value_bucket)
    )
    return {"rating": rating, "age": F.col("age"), "club": F.col("club")}


def predict_fair_values(roster: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the model, then apply it to cleaned rows with age, score and a positive value."""
    valid_rows = clean_positive_rows(
        clean_non_null_rows(roster, "age", "score"), "market_value"
    )
    training = valid_rows.filter(~_is_held_out())
    AmountModel.fit(training, "market_value", value_features()).save(model_path)
    model = AmountModel.load(roster.sparkSession, model_path, value_features())
    return model.predict(valid_rows, "predicted_value").select(
        "row_id", _is_held_out().alias("held_out"), "market_value", "predicted_value"
    )


def impute_salaries(roster: DataFrame) -> DataFrame:
    """Predict a salary for every cleaned row and use it to fill null salaries."""
    training = clean_positive_rows(roster, "salary").filter(~_is_held_out())
    model = AmountModel.fit(training, "salary", salary_features())
    has_positive_salary = F.coalesce(F.col("salary") > 0, F.lit(False))
    return model.predict(roster, "predicted_salary").select(
        "row_id",
        "salary",
        F.col("salary").isNull().alias("imputed"),
        (has_positive_salary & _is_held_out()).alias("held_out"),
        "predicted_salary",
        F.coalesce("salary", F.col("predicted_salary").cast(AMOUNT)).alias(
            "filled_salary"
        ),
    )


def _is_held_out() -> Column:
    return F.col("row_id") % HOLDOUT_MODULUS == 0
