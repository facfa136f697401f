r"""Parse CSV files into records in one of two modes, chosen by the caller and never by file size.

*Single-line* (default): each line is one record, whether it ends with LF or CRLF, so an unclosed
quote corrupts only its own line. Files of any size can be split across tasks.

*Multiline*: quoted values may contain line breaks. Each file is read by a single task, so deliver
large inputs as part files. An unbalanced quote would consume the following records, so it fails
the job instead, as does any record with the wrong number of fields.

In both modes, whitespace-only lines are skipped and embedded quotes are escaped as ``\"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from squadledger.schemas import TEXT

# Holds the raw text of a record with the wrong number of fields; null for valid records.
CORRUPT_RECORD_COLUMN = "_misshapen"


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed without losing records."""


def reader_options(*, header: bool, multiline: bool) -> dict[str, object]:
    """Return the Spark CSV reader options for single-line or multiline mode."""
    options = {
        "header": header,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    # Without an explicit lineSep, the parser uses a file's first CR or LF as its line ending.
    multiline_options = {
        "multiLine": True,
        "lineSep": "\n",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return options | multiline_options if multiline else options


def read_records(
    spark: SparkSession,
    path: str,
    labels: Sequence[str],
    *,
    header: bool,
    multiline: bool,
) -> DataFrame:
    """Read non-blank records as strings in ``_c0``, ``_c1``, ... and ``CORRUPT_RECORD_COLUMN``."""
    reader = spark.read.options(**reader_options(header=header, multiline=multiline))
    schema = StructType(
        [StructField(label, TEXT) for label in (*labels, CORRUPT_RECORD_COLUMN)]
    )
    names = [f"_c{position}" for position in range(len(labels))]
    # Project to the schema, since a partition column would follow the corrupt record column.
    records = (
        reader.schema(schema).csv(path).to(schema).toDF(*names, CORRUPT_RECORD_COLUMN)
    )
    # Spark disallows querying only the corrupt record column, so reference a data column too.
    has_text = F.concat_ws("", *names[:1], CORRUPT_RECORD_COLUMN).rlike(r"\S")
    return (
        records.filter(F.isnull(CORRUPT_RECORD_COLUMN) | has_text)
        if multiline
        else records
    )


def read_fields(
    spark: SparkSession,
    path: str,
    labels: Sequence[str],
    *,
    header: bool,
    multiline: bool,
) -> DataFrame:
    """Return the data columns from ``read_records``.

    In single-line mode, missing fields are null and extra fields are dropped.
    """
    records = read_records(spark, path, labels, header=header, multiline=multiline)
    if not multiline:
        return records.drop(CORRUPT_RECORD_COLUMN)
    error_prefix = F.lit(f"{path} has a record with the wrong number of fields: ")
    error_expr = F.raise_error(
        F.concat(error_prefix, F.left(CORRUPT_RECORD_COLUMN, F.lit(200)))
    )
    fields = records.filter(
        F.when(F.isnull(CORRUPT_RECORD_COLUMN), True).otherwise(error_expr)
    ).drop(CORRUPT_RECORD_COLUMN)
    if not _inspect_multiline(spark, path):
        return fields
    last_column = fields.columns[-1]
    return fields.withColumn(
        last_column, F.nullif(F.regexp_replace(last_column, r"\r\z", ""), F.lit(""))
    )


def _inspect_multiline(spark: SparkSession, path: str) -> bool:
    """Raise if a file has an unclosed quote, and return whether any file ends with CRLF.

    The CSV parser reports neither, so this counts each file's quotes in a splittable text scan.
    """
    line = F.col("value")
    n_quotes = F.when(
        line.contains('"'), F.length(F.regexp_replace(line, r'(?s)\\.?|[^"\\]+', ""))
    )
    file_stats = (
        spark.read.text(path, lineSep="\n")
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .withColumn("turn", F.monotonically_increasing_id())
        .groupBy("file_path", "file_block_start")
        .agg(
            F.sum(n_quotes).alias("n"),
            F.max_by(line.endswith("\r"), "turn").alias("crlf"),
        )
        .groupBy("file_path")
        .agg(F.sum("n").alias("n"), F.max_by("crlf", "file_block_start").alias("crlf"))
    )
    unclosed_quote_path = F.min(F.when(F.col("n") % 2 == 1, F.col("file_path")))
    malformed_file, has_crlf = file_stats.agg(
        unclosed_quote_path, F.some("crlf")
    ).first()
    if malformed_file:
        raise MalformedCsvError(
            f"{malformed_file} has an unclosed quote; read it line by line"
        )
    return bool(has_crlf)
