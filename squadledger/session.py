"""Build a SparkSession with defaults tuned for these jobs. The jobs also run in any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed partitions in regular joins, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use hash aggregation for per-country or per-day sketches. By default Spark falls back to
    # sort-based aggregation beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Concurrent writers let a task write its few continent partitions without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Write timestamps with Parquet statistics so that time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep state on disk rather than on the heap, since some streams retain every update.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Values from ``spark-submit`` or ``conf`` override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(conf or {}))
        .getOrCreate()
    )
    existing_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
