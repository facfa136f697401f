"""Structured Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from squadledger.sources.csv_records import reader_options

FILES_PER_BATCH = 1_000


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files with an explicit schema."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_csv_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream CSV files whose header matches the schema. A mismatched header fails the stream.

    Each line is one record, so an unbalanced quote cannot corrupt other rows. Use Parquet for
    values that contain line breaks.
    """
    reader = _build_stream_reader(spark, files_per_batch).schema(schema)
    return reader.options(**reader_options(header=True, multiline=False)).csv(path)


def read_squad_list_feed(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    has_header: bool = True,
) -> DataFrame:
    """Stream unparsed CSV files of any layout, one row per file, in the ``roster_files`` schema.

    ``file_id`` is a hash of the path, so it is stable across batch replays. Spark reads each path
    only once, so a new version of a file must keep its name but land in a different directory.
    """
    reader = _build_stream_reader(spark, files_per_batch)
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(has_header).alias("has_header"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("csv_text"),
    )


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Build a stream reader that processes a backlog in bounded micro-batches."""
    # By default Spark ignores files over a week older than the newest one. Raise maxFileAge,
    # since copied files keep their modification times.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
