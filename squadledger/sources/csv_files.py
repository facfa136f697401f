"""Read a CSV file or a directory of part files written by an upstream job.

``multiline`` allows line breaks inside values; see ``csv_records`` for the trade-offs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadledger.schemas import HEADER_LABELS
from squadledger.sources.csv_records import (
    CORRUPT_RECORD_COLUMN,
    read_fields,
    read_records,
    reader_options,
)

# Spark reads "" as null unless nullValue is set to something else. Cleaned strings contain no
# whitespace, so this sentinel cannot collide with real data.
_NULL_SENTINEL = "no value"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, path: str, missing: Sequence[str], found: Sequence[str]) -> None:
        super().__init__(
            f"{path} lacks the required column(s) {', '.join(missing)}; it has {list(found)}"
        )


def _resolve_column_names(
    header: Sequence[str], expected_columns: Collection[str], labels: Mapping[str, str]
) -> list[str]:
    """Map header labels to expected columns, suffixing duplicates and keeping unmatched labels."""
    names: list[str] = []
    for position, raw_label in enumerate(header, start=1):
        label = raw_label.removesuffix("\r")
        normalized = "".join(raw_label.lower().split())
        canonical_name = labels.get(label) or HEADER_LABELS.get(normalized, normalized)
        if canonical_name not in expected_columns:
            names.append(label)
        else:
            names.append(
                f"{label}_{position}" if canonical_name in names else canonical_name
            )
    return names


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    optional: Collection[str] = (),
    labels: Mapping[str, str] | None = None,
    multiline: bool = False,
    mark_given: Collection[str] = (),
) -> DataFrame:
    """Read CSV with a header. Without a schema, all columns are strings named by their labels.

    With a schema, its columns are matched by label regardless of position and returned first,
    followed by any extra columns as strings. A label can be the column name, a standard alias such
    as ``Value``, or a custom alias from ``labels``. Missing ``optional`` columns are null, and any
    other missing column raises ``MissingColumnsError``. A part file with a mismatched header fails
    the scan rather than producing misaligned values.

    Values that cannot be cast become null. To distinguish them from empty values, each column in
    ``mark_given`` gets a ``has_<name>`` presence flag.
    """
    reader = spark.read.options(**reader_options(header=True, multiline=multiline))
    header = reader.csv(path).columns
    types = {field.name: field.dataType for field in schema or ()}
    names = _resolve_column_names(header, types, labels or {})
    missing = [name for name in types if name not in names and name not in optional]
    if missing:
        raise MissingColumnsError(path, missing, header)

    fields = read_fields(spark, path, header, header=True, multiline=multiline)
    raw_columns = dict.fromkeys(types, F.lit(None)) | dict(
        zip(names, map(F.col, fields.columns))
    )
    return fields.select(
        *[
            raw_columns[name].try_cast(data_type).alias(name)
            for name, data_type in types.items()
        ],
        *[raw_columns[name].alias(name) for name in names if name not in types],
        *[raw_columns[name].isNotNull().alias(f"has_{name}") for name in mark_given],
    )


def read_csv_by_position(
    spark: SparkSession,
    path: str,
    columns: StructType | Sequence[str] = (),
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read headerless CSV, skipping whitespace-only lines.

    A schema is applied by position. Given only names, or nothing, Spark infers the types, which
    takes an extra pass; unnamed columns default to ``_c0``, ``_c1`` and so on. ``multiline``
    requires a schema to validate records against.
    """
    if isinstance(columns, StructType):
        fields = read_fields(
            spark, path, columns.names, header=False, multiline=multiline
        )
        typed_columns = [
            F.col(name).try_cast(c.dataType) for name, c in zip(fields.columns, columns)
        ]
        return fields.select(*typed_columns).toDF(*columns.names)
    if multiline:
        raise ValueError("Reading multiline CSV without a header needs a schema.")
    inferred = spark.read.csv(path, inferSchema=True)
    return inferred.toDF(*columns) if columns else inferred


def require_positions(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> None:
    """Raise ``MissingColumnsError`` if the first record of a headerless CSV has too few fields."""
    first = read_records(
        spark, path, schema.names, header=False, multiline=multiline
    ).first()
    if (
        first
        and first[CORRUPT_RECORD_COLUMN]
        and len(found := first[CORRUPT_RECORD_COLUMN].split(",")) < len(schema)
    ):
        raise MissingColumnsError(path, schema.names[len(found) :], found)


def read_csv_output(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    cleaned: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read the output of the CSV sinks, including any partition column.

    Raw strings are never empty, but may contain line breaks unless ``multiline`` is False.
    ``cleaned`` strings have no line breaks but may be empty, and are kept distinct from null.
    """
    reader = spark.read.options(
        **reader_options(header=True, multiline=multiline and not cleaned)
    )
    if cleaned:
        reader = reader.option("nullValue", _NULL_SENTINEL)
    return reader.schema(schema).csv(path)
