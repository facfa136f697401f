"""Overwrite output directories with CSV for data exchange or Parquet for downstream jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.sources.csv_files import read_csv_output


def write_csv(
    df: DataFrame, path: str, *, partition_by: str | None = None, header: bool = True
) -> None:
    """Write CSV in parallel, preserving leading and trailing whitespace in values.

    ``partition_by`` names a low-cardinality partition column; nulls get their own partition. Rows
    are not shuffled by it, so a skewed partition is still written in parallel.
    """
    writer = df.write.mode("overwrite").options(
        header=header,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        partitionOverwriteMode="static",
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def publish_csv(report: DataFrame, path: str) -> DataFrame:
    """Write a small, cleaned report as one CSV file, preserving row order, and read it back.

    A single task writes the file, so use this only for small, bounded results.
    """
    write_csv(report.coalesce(1), path)
    return read_csv_output(report.sparkSession, path, report.schema, cleaned=True)


def write_table(
    df: DataFrame, path: str, *, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps avoid recomputing it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite the given partitions of a Parquet table, leaving the others unchanged.

    Dynamic partition overwrite would leave stale rows in a partition that has no new data, so each
    partition directory is overwritten explicitly.
    """
    values = list(values)
    if not all(value.isalnum() for value in values):
        raise ValueError(f"Partition values must be letters and digits, not {values}")
    for value in values:
        write_table(
            df.filter(F.col(column) == value).drop(column), f"{path}/{column}={value}"
        )
