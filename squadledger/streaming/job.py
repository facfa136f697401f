"""Base classes and stateful operators for checkpointed streaming jobs with idempotent replays."""

from __future__ import annotations

import json
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from squadledger.sinks.batch_table import BatchTable, MergeFunction

# State is keyed by bucket, so changing this value invalidates existing checkpoints.
STATE_BUCKETS = 1 << 16


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output_dir``.

    Restarting a job with the same directory resumes it from the checkpoint.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger every ``interval``, e.g. '1 minute'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(stream)
            .option("checkpointLocation", f"{self.output_dir}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the available data, wait for the query to terminate, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for the raw stream, leaving the checkpoint and trigger unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""


class MicroBatchJob(StreamJob):
    """A streaming job that writes each micro-batch to ``BatchTable``s by batch ID.

    On restart, Spark replays the unfinished batch with the same ID and rows. Tables that have
    already committed the batch skip it, and the others apply it.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.tables: list[BatchTable] = []

    def table(
        self, name: str, schema: StructType, merge: MergeFunction | None = None
    ) -> BatchTable:
        """Register and return an output table for this job."""
        self.tables.append(
            BatchTable(self.spark, f"{self.output_dir}/{name}", schema, merge)
        )
        return self.tables[-1]

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if all(table.has(batch_id) for table in self.tables):
            # Every table skips this replay, but Spark only commits state if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        self.store(batch_df, batch_id)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears. Requires update mode.

    Non-key columns take their minimum value in that batch. ``dropDuplicates`` would shuffle all
    duplicates of a key to one task, whereas an aggregation combines them map-side. A key is new if
    its first batch is also its latest. There is no watermark because duplicates can arrive at any
    time, so state grows by one row per key.
    """
    non_key_aggs = [
        F.min(name).alias(name) for name in stream.columns if name not in keys
    ]
    # In a stream, current_timestamp() is the batch timestamp, which Spark logs and reuses on replay.
    batch_time = F.col("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(*non_key_aggs, (F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .where("_is_new")
        .select(*stream.columns)
    )


def track_max_per_key(stream: DataFrame) -> DataFrame:
    """Track the maximum ``value`` per ``key`` (both strings) in Spark state. Requires update mode.

    Emits ``before`` and ``after`` whenever a batch increases the maximum; ``before`` is null for a
    new key. A built-in aggregation cannot report the previous value. A Python call costs far more
    than a comparison, so keys are hashed into ``STATE_BUCKETS`` buckets, each stored as one
    compressed state row. A batch makes one call per affected bucket and leaves the rest untouched.
    Rows for hot keys are pre-aggregated map-side.
    """

    def pre_aggregate(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            yield pdf.sort_values("value").drop_duplicates("key", keep="last")

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        max_by_key = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        previous_by_key = {}
        for pdf in pdfs:
            for key, value in zip(pdf["key"].tolist(), pdf["value"].tolist()):
                before = max_by_key.get(key)
                if before is None or value > before:
                    previous_by_key.setdefault(key, before)
                    max_by_key[key] = value
        if previous_by_key:
            state.update(
                (zlib.compress(json.dumps(max_by_key).encode(), zlib.Z_BEST_SPEED),)
            )
            changes = [
                (before, max_by_key[key]) for key, before in previous_by_key.items()
            ]
            yield pd.DataFrame(changes, columns=["before", "after"])

    partial_max_df = stream.select("key", "value").mapInPandas(
        pre_aggregate, "key string, value string"
    )
    bucketed_df = partial_max_df.withColumn(
        "bucket", F.pmod(F.xxhash64("key"), F.lit(STATE_BUCKETS))
    )
    return bucketed_df.groupBy("bucket").applyInPandasWithState(
        update_state,
        "before string, after string",
        "maxima binary",
        "update",
        "NoTimeout",
    )
