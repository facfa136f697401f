"""Salary distribution statistics: percentiles, outliers and inequality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import label_ratio_outlier, total
from squadledger.operators.cleaning import (
    clean_rows,
    clean_columns,
    clean_non_null_rows,
    clean_positive_rows,
    count_by_raw_values,
)
from squadledger.operators.joins import join_lookup
from squadledger.operators.ranking import exact_percentiles, value_counts
from squadledger.sources.tables import read_players
from squadledger.workspace import materialize

PERCENTILES = {"p25": 25, "p50": 50, "p75": 75, "p90": 90}


def salary_percentiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact salary percentiles per nationality."""
    salaries = clean_columns(
        count_by_raw_values(read_players(spark, tables_dir), "nationality", "salary")
    )
    return exact_percentiles(
        clean_non_null_rows(salaries, "salary"),
        ["nationality"],
        "salary",
        PERCENTILES,
        "n_rows",
    )


def peer_salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag salary outliers among equally rated players for review, as they can skew rankings."""
    outliers = find_outliers(clean_rows(read_players(spark, tables_dir)))
    return outliers.select(
        "row_id", "score", "salary", "peer_median", "n_peers", "direction"
    )


def club_pay_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Gini coefficient of salaries for each club."""
    return measure_inequality(
        clean_non_null_rows(clean_rows(read_players(spark, tables_dir)), "club"), "club"
    )


def find_outliers(roster: DataFrame, factor: int = 10) -> DataFrame:
    """Find cleaned rows with a positive salary ``factor`` times above or below their score's median."""
    peers = clean_positive_rows(clean_non_null_rows(roster, "score"), "salary")
    medians = materialize(
        exact_percentiles(peers, ["score"], "salary", {"peer_median": 50})
    )
    direction = label_ratio_outlier(
        "salary", "peer_median", factor, above="high", below="low"
    )
    return (
        join_lookup(
            peers, medians.withColumnRenamed("n_rows", "n_peers"), ["score"], "inner"
        )
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def measure_inequality(roster: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ``gini`` and top salary share per group from cleaned, positive salaries.

    The Gini coefficient is the mean absolute difference between salaries divided by twice their
    mean. No self-join is needed: in the sum of pairwise differences, each salary is added once per
    lower salary and subtracted once per higher salary.
    """
    weighted_salary = F.col("salary") * F.col("n_equal")
    group_stats = (
        value_counts(clean_positive_rows(roster, "salary"), [group_col], "salary")
        .groupBy(group_col)
        .agg(
            F.sum("n_equal").alias("n_rows"),
            total(weighted_salary).alias("payroll"),
            F.sum(weighted_salary * (F.col("n_below") - F.col("n_above")))
            .cast("double")
            .alias("gaps"),
            F.max("salary").cast("double").alias("highest"),
        )
    )
    payroll = F.col("payroll").cast("double")
    return group_stats.select(
        group_col,
        "n_rows",
        "payroll",
        (F.col("gaps") / payroll / F.col("n_rows")).alias("gini"),
        (F.col("highest") / payroll).alias("top_salary_share"),
    )
