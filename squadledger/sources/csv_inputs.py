"""CSV readers for the report inputs. Missing columns fail fast with ``MissingColumnsError``.

Each line is one record, unless ``multiline`` allows line breaks inside values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from squadledger import schemas
from squadledger.functions.money import parse_amount
from squadledger.sources.csv_files import (
    read_csv_by_header,
    read_csv_by_position,
    require_positions,
)

Labels = Mapping[str, str] | None

# Ordering columns that determine the latest update.
UPDATE_ORDER_COLUMNS = ("update_id", "issued_at")

_ROSTER_SCHEMA = schemas.schema_of(row_id=LongType(), **schemas.RAW_FIELDS)


def read_players_csv(
    spark: SparkSession, path: str, labels: Labels = None, *, multiline: bool = False
) -> DataFrame:
    """Read a roster by header: the seven player columns, optional ``row_id``, and any extras."""
    return read_csv_by_header(
        spark,
        path,
        _ROSTER_SCHEMA,
        optional=["row_id"],
        labels=labels,
        multiline=multiline,
    )


def read_countries_csv(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the headerless country lookup: continent first, then country."""
    require_positions(spark, path, schemas.COUNTRIES, multiline=multiline)
    return read_csv_by_position(spark, path, schemas.COUNTRIES, multiline=multiline)


def read_revised_csv(
    spark: SparkSession, path: str, labels: Labels = None, *, multiline: bool = False
) -> DataFrame:
    """Read a revised export by header: the seven player columns and the continent."""
    return read_csv_by_header(
        spark, path, schemas.REVISED_PLAYERS, labels=labels, multiline=multiline
    )


def read_updates_csv(
    spark: SparkSession,
    path: str,
    labels: Labels = None,
    *,
    undated: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read salary updates by header: the seven player columns, ``update_id`` and ``issued_at``.

    Unparseable ids and timestamps become null; ``has_update_id`` and ``has_issued_at`` flag whether
    a value was present. An ``undated`` change set requires only the seven player columns. Its rows
    are unordered, so a player's highest salary is treated as the latest.
    """
    updates = read_csv_by_header(
        spark,
        path,
        schemas.SALARY_UPDATES,
        optional=(
            ("received_at", *UPDATE_ORDER_COLUMNS) if undated else ("received_at",)
        ),
        labels=labels,
        multiline=multiline,
        mark_given=UPDATE_ORDER_COLUMNS,
    )
    if not undated:
        return updates
    salary_cents = (parse_amount("salary") * 100).cast("long")
    return updates.withColumn("update_id", F.coalesce("update_id", salary_cents))
