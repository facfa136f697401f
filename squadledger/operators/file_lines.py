"""Turn whole roster files, held as text, into one row per data line.

With a header, the first non-blank line names the columns; without one they stand in the usual
order. Every other non-blank line is a data line. Lines count from 1, blank ones included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.csv_text import (
    field_at,
    first_line,
    first_line_no,
    has_content,
    split_fields,
    split_lines,
)
from squadledger.functions.text import fold
from squadledger.operators.cleaning import cleaned, has_player_key
from squadledger.operators.reducing import keep_last
from squadledger.schemas import HEADER_LABELS, PLAYER_COLUMNS

BLOCK_LINES = 1_000


def with_first_line(files: DataFrame) -> DataFrame:
    """Add a file's first non-blank line as ``first_line``, and its folded fields as ``labels``."""
    labels = F.transform(split_fields("first_line"), fold)
    return files.withColumn("first_line", first_line("csv_text")).withColumn(
        "labels", labels
    )


def header_position(label: str) -> Column:
    """Where ``labels`` first has this one, counted from 1; 0 if nowhere."""
    return F.coalesce(F.array_position("labels", label).cast("int"), F.lit(0))


def parse_data_lines(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per data line, with the file's columns other than its text.

    Adds ``line_no``, ``line_text``, ``fields``, ``n_fields``, the field count ``width`` of the
    file's first line, the seven player columns as raw text, and ``defect``. That is null for a
    sound line, else ``header_repeat``, ``too_few_fields`` or ``too_many_fields``.

    Files are scanned once and cut into blocks of ``block_lines`` lines. The blocks are dealt out
    before they are parsed, so that a huge file does not keep one task busy alone.
    """
    lines = _explode_lines(files, block_lines)
    n_fields = F.size("fields")
    n_expected = F.when(F.col("has_header"), F.col("width")).otherwise(
        len(HEADER_LABELS)
    )
    defect = (
        F.when(F.col("repeats_header"), "header_repeat")
        .when(n_fields < n_expected, "too_few_fields")
        .when(n_fields > n_expected, "too_many_fields")
    )
    # As a generator's output the split is not copied into every filter that a caller puts on top.
    return lines.withColumn(
        "fields", F.explode(F.array(split_fields("line_text")))
    ).select(
        *files.drop("csv_text").columns,
        "line_no",
        "line_text",
        "fields",
        n_fields.alias("n_fields"),
        "width",
        *[
            field_at("fields", F.col(f"{name}_at")).alias(name)
            for name in HEADER_LABELS.values()
        ],
        defect.alias("defect"),
    )


def parse_valid_lines(files: DataFrame) -> DataFrame:
    """The sound, named lines cleaned, with ``line_no`` and the file's columns but for its text."""
    lines = parse_data_lines(files).filter(F.col("defect").isNull() & has_player_key())
    return lines.select(
        *files.drop("csv_text").columns, "line_no", *map(cleaned, PLAYER_COLUMNS)
    )


def get_latest_file_versions(files: DataFrame) -> DataFrame:
    """The ``file_id`` of the last file to land under each name; on a tie, the greatest."""
    versions = files.select("file_name", "landed_at", "file_id")
    return keep_last(versions, ["file_name"], F.struct("landed_at", "file_id")).select(
        "file_id"
    )


def _explode_lines(files: DataFrame, block_lines: int) -> DataFrame:
    """Unparsed data lines, each with the little that it needs to know of its header."""
    has_header = F.col("has_header")
    layout = {
        f"{name}_at": F.when(has_header, header_position(label)).otherwise(
            usual_position
        )
        for usual_position, (label, name) in enumerate(HEADER_LABELS.items(), start=1)
    }
    layout["width"] = F.size("labels")
    line_no = F.col("block_no") * block_lines + F.col("index") + 1
    starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(block_lines))
    blocks = F.transform(starts, lambda start: F.slice("lines", start, block_lines))
    return (
        with_first_line(files)
        .withColumns(layout)
        .withColumns(
            {
                "first_line_no": first_line_no("csv_text"),
                "lines": split_lines("csv_text"),
            }
        )
        .select("*", F.posexplode_outer(blocks).alias("block_no", "block"))
        .repartition("file_id", "block_no")
        .select("*", F.posexplode_outer("block").alias("index", "line_text"))
        .filter(
            has_content("line_text")
            & ~(has_header & (line_no == F.col("first_line_no")))
        )
        .select(
            *files.drop("csv_text").columns,
            *layout,
            line_no.alias("line_no"),
            "line_text",
            (has_header & (F.col("line_text") == F.col("first_line"))).alias(
                "repeats_header"
            ),
        )
    )
