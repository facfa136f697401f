"""Player salary history: SCD Type 2 validity periods and salary jump detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import label_ratio_outlier
from squadledger.operators.cleaning import (
    clean_rows,
    clean_non_null_rows,
    clean_positive_rows,
)
from squadledger.operators.merge import union_roster_and_updates, record_sort_key
from squadledger.operators.ordering import (
    AddRunning,
    apply_with_skew_handling,
    next_value,
    previous_non_null,
    sum_before,
)
from squadledger.schemas import PLAYER_KEY
from squadledger.sinks.files import write_table
from squadledger.sources.tables import read_players, read_salary_updates
from squadledger.workspace import resolve_output_folder


def salary_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each player's salary history as an SCD Type 2 table."""
    periods = build_salary_periods(clean_rows(read_salary_updates(spark, tables_dir)))
    return write_table(
        periods, resolve_output_folder(spark, output_dir, "salary_history")
    )


def salary_jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag salary changes of 10x or more, which can indicate a wrong or missing unit suffix."""
    return find_salary_jumps(
        clean_rows(read_players(spark, tables_dir)),
        clean_rows(read_salary_updates(spark, tables_dir)),
    )


def build_salary_periods(updates: DataFrame) -> DataFrame:
    """Collapse each player's consecutive equal salaries into validity periods.

    Expects cleaned updates and ignores undated ones. Timestamp ties are broken by the highest
    ``update_id``. ``valid_to`` is exclusive, and null for the current period.
    """

    def build_periods(df: DataFrame, add_running: AddRunning) -> DataFrame:
        deduplicated = (
            clean_non_null_rows(df, "issued_at", "salary")
            .groupBy(*PLAYER_KEY, F.col("issued_at").alias("valid_from"))
            .agg(F.max_by("salary", "update_id").alias("salary"))
        )
        with_previous = add_running(
            deduplicated, PLAYER_KEY, ["valid_from"], before=previous_non_null("salary")
        )
        return add_running(
            with_previous.filter(~F.col("salary").eqNullSafe(F.col("before"))),
            PLAYER_KEY,
            ["valid_from"],
            n_earlier=sum_before(F.lit(1)),
            valid_to=next_value("valid_from"),
        )

    salaries = updates.select(*PLAYER_KEY, "issued_at", "update_id", "salary")
    return apply_with_skew_handling(salaries, PLAYER_KEY, build_periods).select(
        *PLAYER_KEY,
        (F.col("n_earlier") + 1).cast("int").alias("version_no"),
        "salary",
        "valid_from",
        "valid_to",
    )


def find_salary_jumps(
    roster: DataFrame, updates: DataFrame, factor: int = 10
) -> DataFrame:
    """Return cleaned updates that raise or lower a player's salary by at least ``factor`` times.

    Only positive salaries are considered. A player's first update is compared with the roster.
    """

    def add_previous_salary(df: DataFrame, add_running: AddRunning) -> DataFrame:
        positive_salaries = clean_positive_rows(df, "salary").distinct()
        return add_running(
            positive_salaries,
            PLAYER_KEY,
            [record_sort_key()],
            previous_salary=previous_non_null("salary"),
        )

    records = union_roster_and_updates(roster, updates, "salary")
    direction = label_ratio_outlier(
        "salary", "previous_salary", factor, above="up", below="down"
    )
    return (
        apply_with_skew_handling(records, PLAYER_KEY, add_previous_salary)
        .select(
            "update_id",
            *PLAYER_KEY,
            "previous_salary",
            "salary",
            direction.alias("direction"),
        )
        .dropna(subset=["update_id", "direction"])
    )
