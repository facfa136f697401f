"""Build the master roster: one consolidated record per player from the four player sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.times import update_sort_key
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.enrichment import with_continent
from squadledger.operators.file_lines import parse_valid_lines
from squadledger.operators.further_columns import PassthroughColumns
from squadledger.operators.reducing import last_known
from squadledger.schemas import PLAYER_COLUMNS, PLAYER_DETAILS, PLAYER_KEY
from squadledger.sinks.files import write_table
from squadledger.sources import tables
from squadledger.workspace import resolve_output_folder

_DERIVED_COLUMNS = ("continent", "salary_source", "n_disputed")


def master_roster_build(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate all sources into one record per player and write it partitioned by continent."""
    players = tables.read_players_all_columns(spark, tables_dir)
    passthrough = PassthroughColumns(players, adds=_DERIVED_COLUMNS)
    records = consolidate(
        updates=clean_rows(tables.read_salary_updates(spark, tables_dir)),
        revised=clean_rows(tables.read_revised_players(spark, tables_dir)),
        lines=parse_valid_lines(tables.read_roster_files(spark, tables_dir)),
        roster=clean_rows(passthrough.set_aside(players)),
    )
    enriched = with_continent(records, tables.read_countries(spark, tables_dir))
    master = passthrough.restore(
        enriched.select(*PLAYER_COLUMNS, *passthrough.names, *_DERIVED_COLUMNS)
    )
    output_path = resolve_output_folder(spark, output_dir, "master_roster")
    return write_table(master, output_path, partition_by="continent").to(
        master.schema.toNullable()
    )


def consolidate(
    updates: DataFrame, revised: DataFrame, lines: DataFrame, roster: DataFrame
) -> DataFrame:
    """Merge four cleaned sources by player key, taking the first non-null value by precedence.

    In precedence order, the candidates for each column are the update feed's latest value, the
    revised export's maximum, and the last value from the squad lists and from the roster.
    ``salary_source`` names the table that supplied the salary, and ``n_disputed`` counts the player
    attributes with conflicting candidates. Passthrough columns take their last non-null value.
    """
    passthrough_columns = [
        name for name in roster.columns if name not in ("row_id", *PLAYER_COLUMNS)
    ]
    by_precedence = {
        "salary_updates": _get_last_known_values(
            updates, PLAYER_DETAILS, update_sort_key()
        ),
        "revised_players": _get_last_known_values(revised, PLAYER_DETAILS),
        "roster_files": _get_last_known_values(
            lines, PLAYER_DETAILS, F.struct("landed_at", "file_id", "line_no")
        ),
        "players": _get_last_known_values(
            roster, [*PLAYER_DETAILS, *passthrough_columns], F.col("row_id")
        ),
    }
    ranked = [
        df.withColumn("rank", F.lit(rank))
        for rank, df in enumerate(by_precedence.values())
    ]

    def first_by_precedence(value: Column | str, non_null_column: str) -> Column:
        return F.min_by(value, F.when(F.isnotnull(non_null_column), F.col("rank")))

    conflict_flags = [
        ~F.min(column).eqNullSafe(F.max(column)) for column in PLAYER_DETAILS
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ranked)
        .groupBy(*PLAYER_KEY)
        .agg(
            *[
                first_by_precedence(name, name).alias(name)
                for name in (*PLAYER_DETAILS, *passthrough_columns)
            ],
            first_by_precedence(
                F.lit(list(by_precedence))[F.col("rank")], "salary"
            ).alias("salary_source"),
            sum(flag.cast("int") for flag in conflict_flags).alias("n_disputed"),
        )
    )


def _get_last_known_values(
    df: DataFrame, columns: Sequence[str], order_by: Column | None = None
) -> DataFrame:
    """Return each column's last non-null value per player key, or its max without ``order_by``."""
    aggregations = [
        F.max(name) if order_by is None else last_known(name, order_by)
        for name in columns
    ]
    return df.groupBy(*PLAYER_KEY).agg(*aggregations).toDF(*PLAYER_KEY, *columns)
