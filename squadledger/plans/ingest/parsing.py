"""Parse roster files into rows, validate their headers and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.file_lines import (
    parse_data_lines,
    header_position,
    with_first_line,
)
from squadledger.schemas import HEADER_LABELS, PLAYER_COLUMNS
from squadledger.sinks.files import write_table
from squadledger.sources.tables import read_roster_files
from squadledger.workspace import resolve_output_folder


def csv_header_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse files with a header into raw string columns, mapped by header label."""
    files = read_roster_files(spark, tables_dir).filter(F.col("has_header"))
    return parse_data_lines(files).select("file_id", "line_no", *PLAYER_COLUMNS)


def csv_headerless_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse headerless files into raw string columns, mapped by position."""
    files = read_roster_files(spark, tables_dir).filter(~F.col("has_header"))
    return parse_data_lines(files).select(
        "file_id", "line_no", *PLAYER_COLUMNS, "n_fields"
    )


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the schema of each headerless file."""
    return infer_types(
        read_roster_files(spark, tables_dir).filter(~F.col("has_header"))
    )


def csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every header for missing, extra and reordered columns before loading."""
    return check_headers(
        read_roster_files(spark, tables_dir).filter(F.col("has_header"))
    )


def csv_bad_line_quarantine(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split data lines into valid and quarantine tables, and return the quarantined lines.

    A line with too few or too many fields would otherwise load as truncated or shifted values.
    Both tables are written in one pass, as the partitions ``table=sound`` and ``table=quarantine``.
    """
    output_dir = resolve_output_folder(spark, output_dir, "csv_bad_line_quarantine")
    lines = classify_lines(read_roster_files(spark, tables_dir))
    stored_rows = write_table(lines, output_dir, partition_by="table")
    return stored_rows.filter(F.col("table") == "quarantine").drop(
        "table", *PLAYER_COLUMNS
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column. Each file's first line defines its columns."""
    fields = parse_data_lines(files).select(
        "file_id",
        F.posexplode(F.slice("fields", 1, F.col("width"))).alias("position", "field"),
    )
    field = F.col("field")
    column_stats = fields.groupBy("file_id", "position").agg(
        F.count_if(field != "").alias("n_values"),
        F.every(field.rlike(r"^(?:-?[0-9]+(?:\.[0-9]+)?)?\z")).alias("is_numeric"),
        F.some(field.contains(".")).alias("has_point"),
    )
    inferred_type = (
        F.when((F.col("n_values") == 0) | ~F.col("is_numeric"), "text")
        .when(F.col("has_point"), "decimal")
        .otherwise("integer")
    )
    return column_stats.select(
        "file_id",
        F.concat(F.lit("_c"), F.col("position").cast("string")).alias("column_name"),
        inferred_type.alias("inferred_type"),
        "n_values",
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Report each file's header drift from the expected labels, without parsing data lines."""
    positions = {label: header_position(label) for label in HEADER_LABELS}
    missing_labels = [
        F.when(position == 0, label) for label, position in positions.items()
    ]
    headers = with_first_line(files).select(
        "file_id",
        F.concat_ws(",", *missing_labels).alias("missing_labels"),
        F.coalesce(F.array_size("labels"), F.lit(0)).alias("n_labels"),
        F.array_remove(F.array(*positions.values()), 0).alias("found_at"),
    )
    drift = headers.select(
        "file_id",
        "missing_labels",
        (F.col("n_labels") - F.size("found_at")).alias("n_extra"),
        (F.col("found_at") != F.sort_array("found_at")).alias("reordered"),
    )
    conforms = (
        (F.col("missing_labels") == "") & (F.col("n_extra") == 0) & ~F.col("reordered")
    )
    return drift.withColumn("conforms", conforms)


def classify_lines(files: DataFrame) -> DataFrame:
    """Tag each line with its target ``table``.

    Valid lines keep their raw columns; malformed lines keep their text and a ``reason``.
    """
    is_valid = F.col("defect").isNull()
    return parse_data_lines(files).select(
        "file_id",
        "line_no",
        *[F.when(is_valid, F.col(name)).alias(name) for name in PLAYER_COLUMNS],
        F.col("defect").alias("reason"),
        "n_fields",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        F.when(is_valid, "sound").otherwise("quarantine").alias("table"),
    )
