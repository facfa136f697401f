"""Detect per-column distribution drift between the roster and a new export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.cleaning import clean_rows
from squadledger.sources.tables import read_players, read_revised_players
from squadledger.workspace import materialize

_CATEGORICAL_COLUMNS = ("age", "nationality", "score", "club")
_LOG_BINNED_COLUMNS = ("market_value", "salary")


def roster_distribution_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure drift in each column of the revised export, to catch a broken export early."""
    return compare_distributions(
        clean_rows(read_players(spark, tables_dir)),
        clean_rows(read_revised_players(spark, tables_dir)),
    )


def compare_distributions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the total variation ``distance`` between two cleaned rosters for each column.

    The distance is the fraction of rows, from 0 to 1, that must change for the distributions to
    match; it is null if either roster is empty. A level is a distinct value, or an order of
    magnitude for amounts, and null counts as a level. ``top_level`` is the level whose share changed
    most, by ``top_shift``. This detects missing unit suffixes or misaligned columns even if no
    player can be matched.
    """
    levels = [F.col(name).cast("string") for name in _CATEGORICAL_COLUMNS]
    levels += [
        _magnitude_bucket(F.col(name)).alias(name) for name in _LOG_BINNED_COLUMNS
    ]
    is_new = F.col("is_new")
    counts = materialize(
        old.select(*levels, F.lit(False).alias("is_new"))
        .unionByName(new.select(*levels, F.lit(True).alias("is_new")))
        .unpivot("is_new", None, "column_name", "level")
        .groupBy("column_name", "level")
        .agg(F.count_if(~is_new).alias("n_old"), F.count_if(is_new).alias("n_new"))
    )
    single_column_counts = counts.filter(F.col("column_name") == "age")
    total_old, total_new = (
        n or 0 for n in single_column_counts.agg(F.sum("n_old"), F.sum("n_new")).first()
    )

    # Use a common denominator so that the shifts are integers, keeping ties and sums exact.
    n_old, n_new = (F.col(name).cast("decimal(18,0)") for name in ("n_old", "n_new"))
    shift = n_new * total_old - n_old * total_new
    largest_shift = F.min(F.struct(-F.abs(shift), "level", shift.alias("shift")))

    def to_fraction(numerator: Column) -> Column:
        return F.try_divide(
            numerator.cast("double"), F.lit(float(total_old * total_new))
        )

    return counts.groupBy("column_name").agg(
        F.count("*").alias("n_levels"),
        F.count_if(n_old == 0).alias("n_appeared"),
        F.count_if(n_new == 0).alias("n_vanished"),
        (to_fraction(F.sum(F.abs(shift))) / 2).alias("distance"),
        largest_shift["level"].alias("top_level"),
        to_fraction(largest_shift["shift"]).alias("top_shift"),
    )


def _magnitude_bucket(amount: Column) -> Column:
    n_digits = F.length(F.floor(amount).cast("long").cast("string"))
    return F.when(amount < 1, "below 1").otherwise(F.concat(F.lit("10^"), n_digits - 1))
