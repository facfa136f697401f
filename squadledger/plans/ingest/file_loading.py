"""Incrementally load files into a cleaned roster, processing each file exactly once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampType

from squadledger.operators.backfill import split_by_time
from squadledger.operators.file_lines import get_latest_file_versions, parse_valid_lines
from squadledger.operators.joins import join_lookup
from squadledger.schemas import CLEAN_FIELDS, PLAYER_COLUMNS, TEXT, schema_of
from squadledger.sinks.batch_table import BatchTable
from squadledger.sources.tables import read_roster_files
from squadledger.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

_FILE_FIELDS = {"file_name": TEXT, "file_id": LongType(), "landed_at": TimestampType()}
_STORED_SCHEMA = schema_of(**_FILE_FIELDS, line_no=IntegerType(), **CLEAN_FIELDS)


def csv_incremental_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load unprocessed roster files, split into ``runs`` batches by landing time."""
    roster = FileRoster(
        spark, resolve_output_folder(spark, output_dir, "csv_incremental_load")
    )
    files = read_roster_files(spark, tables_dir)
    for batch_files in split_by_time(files, "landed_at", "file_id", runs).values():
        roster.load(batch_files)
    return roster.read()


class FileRoster:
    """Table of cleaned, valid lines with a player name, from the latest version of each file.

    Each loaded file also gets a marker row with a null ``line_no``. Lines and markers are
    committed atomically, so an interrupted run cannot lose or duplicate a file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, _STORED_SCHEMA, merge=_drop_replaced_lines)

    def loaded_files(self) -> DataFrame:
        """Return all loaded files, including superseded and empty ones."""
        return _get_file_records(self.table.read_unmerged())

    def load(self, files: DataFrame) -> bool:
        """Load unprocessed ``files``, which may arrive in any order. Return True if any are new."""
        loaded_ids = self.loaded_files().select(
            "file_id", F.lit(True).alias("is_loaded")
        )
        load_status = materialize(
            files.select(*_FILE_FIELDS).join(loaded_ids, "file_id", "left")
        )
        n_files, n_loaded = load_status.agg(F.count("*"), F.count("is_loaded")).first()
        logger.info("%d of %d files are loaded already", n_loaded, n_files)
        if n_loaded == n_files:
            return False
        new_files = load_status.filter(F.col("is_loaded").isNull()).select(
            *_FILE_FIELDS
        )
        # Avoid joining file contents in the common case where all files are new.
        lines = parse_valid_lines(
            files.join(new_files, "file_id", "left_semi") if n_loaded else files
        )
        batch_id = len(self.table.batches())
        return self.table.apply(
            batch_id, lines.unionByName(new_files, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Read the current roster, with each row's source file and line number."""
        lines = _get_current_lines(self.table.read_unmerged())
        return lines.select("file_name", "line_no", "file_id", *PLAYER_COLUMNS)


def _get_file_records(stored_rows: DataFrame) -> DataFrame:
    return stored_rows.filter(F.col("line_no").isNull()).select(*_FILE_FIELDS)


def _get_current_lines(stored_rows: DataFrame) -> DataFrame:
    lines = stored_rows.filter(F.col("line_no").isNotNull())
    return join_lookup(
        lines,
        get_latest_file_versions(_get_file_records(stored_rows)),
        ["file_id"],
        "left_semi",
    )


def _drop_replaced_lines(snapshot: DataFrame, later: DataFrame) -> DataFrame:
    stored_rows = snapshot.unionByName(later)
    return _get_current_lines(stored_rows).unionByName(
        _get_file_records(stored_rows), allowMissingColumns=True
    )
