"""Merge the full update feed into the roster, by merge key or by player key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import total_or_zero
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.enrichment import with_continent
from squadledger.operators.merge import merge_salaries, upsert_players
from squadledger.schemas import PLAYER_COLUMNS, TOTAL
from squadledger.sinks.files import write_table
from squadledger.sources.tables import read_countries, read_players, read_salary_updates
from squadledger.workspace import resolve_output_folder


def salary_update_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned roster with the latest salaries, new players and home continents."""
    merged = with_continent(
        _load_merged_roster(spark, tables_dir), read_countries(spark, tables_dir)
    )
    return write_table(
        merged.select("row_id", *PLAYER_COLUMNS, "continent", "outcome"),
        resolve_output_folder(spark, output_dir, "salary_update_merge"),
    )


def club_payroll_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the salary merge per club: payroll before and after, rows changed and inserted."""
    return reconcile_payrolls(_load_merged_roster(spark, tables_dir))


def player_upsert_by_key(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write players upserted by name and nationality, so a new club or value adds no duplicate."""
    upserted = upsert_players(
        clean_rows(read_players(spark, tables_dir)),
        clean_rows(read_salary_updates(spark, tables_dir)),
    )
    return write_table(
        upserted, resolve_output_folder(spark, output_dir, "player_upsert_by_key")
    )


def _load_merged_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    roster = clean_rows(read_players(spark, tables_dir), "row_id", *PLAYER_COLUMNS)
    return merge_salaries(roster, clean_rows(read_salary_updates(spark, tables_dir)))


def reconcile_payrolls(merged: DataFrame) -> DataFrame:
    """Aggregate the result of ``merge_salaries`` per club. Null salaries count as zero."""
    salary_changed = ~F.col("salary").eqNullSafe(F.col("previous_salary"))
    payroll_before = total_or_zero("previous_salary")
    payroll_after = total_or_zero("salary")
    return merged.groupBy("club").agg(
        payroll_before.alias("payroll_before"),
        payroll_after.alias("payroll_after"),
        (payroll_after - payroll_before).cast(TOTAL).alias("payroll_change"),
        F.count_if((F.col("outcome") == "updated") & salary_changed).alias("n_changed"),
        F.count_if(F.col("outcome") == "inserted").alias("n_inserted"),
    )
