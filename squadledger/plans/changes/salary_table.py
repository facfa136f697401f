"""Incrementally merge batches of salary updates into a persisted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, TimestampType

from squadledger.operators.backfill import split_by_time
from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.merge import latest_per_player
from squadledger.operators.reducing import keep_last
from squadledger.schemas import AMOUNT, PLAYER_KEY, TEXT, schema_of
from squadledger.sinks.batch_table import BatchTable
from squadledger.sources.tables import read_players, read_salary_updates
from squadledger.workspace import resolve_output_folder

_TABLE_SCHEMA = schema_of(
    player_name=TEXT,
    nationality=TEXT,
    salary=AMOUNT,
    update_id=LongType(),
    issued_at=TimestampType(),
)


def incremental_salary_merge(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge the update feed into the salary table, split into ``batches`` by arrival time.

    Subsequent runs on the same ``output_dir`` write only new or changed time ranges.
    """
    salary_table = SalaryTable(
        spark, resolve_output_folder(spark, output_dir, "incremental_salary_merge")
    )
    salary_table.start_from(read_players(spark, tables_dir))
    feed = read_salary_updates(spark, tables_dir)
    pending_batches = split_by_time(
        feed, "received_at", "update_id", batches, salary_table.table.batches()
    )
    for batch_name, updates in pending_batches.items():
        salary_table.apply(batch_name, updates)
    return salary_table.read()


class SalaryTable:
    """Table of each player's current salary and the update that set it.

    Storing the source update prevents late-arriving updates from overwriting a newer salary, and
    makes the result independent of batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, _TABLE_SCHEMA, merge=latest_per_player)

    def start_from(self, players: DataFrame) -> None:
        """Seed a new table with each player's last parseable salary from the raw roster."""
        valid_salaries = clean_non_null_rows(
            clean_rows(players, *PLAYER_KEY, "salary", "row_id"), "salary"
        )
        self.table.seed(keep_last(valid_salaries, PLAYER_KEY, "row_id"))

    def apply(self, batch_name: str, updates: DataFrame) -> bool:
        """Upsert raw updates unless ``batch_name`` was already applied. Return True if new."""
        valid_updates = clean_non_null_rows(
            clean_rows(updates, *_TABLE_SCHEMA.names), "salary"
        )
        return self.table.apply(batch_name, latest_per_player(valid_updates))

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()
