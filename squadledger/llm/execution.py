"""Helpers for materialization, broadcasting, sampling and shipping code to Python workers."""

from __future__ import annotations

import shutil
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.workspace import materialize, scratch_path, scratch_space

MAX_BROADCAST_KEYS_SETTING = "spark.squadledger.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 1_000_000

_MATERIALIZE_CONF = {
    # A materialized table is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Arrow batch size: word arrays in Python workers use many times the memory of the text.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def materialize_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to a table in shared storage, so it survives executor loss."""
    with _temporary_conf_defaults(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, path)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        all_args = (*args, *kwargs.values())
        spark = next(arg.sparkSession for arg in all_args if isinstance(arg, DataFrame))
        path = scratch_path(spark)
        with scratch_space(spark):
            return materialize_table(operator(*args, **kwargs), path)

    return wrapper


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def max_broadcast_keys(spark: SparkSession) -> int:
    """Return the broadcast row limit for tables with a few fixed-width columns."""
    return int(
        spark.conf.get(MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS))
    )


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a materialized key table's exact row count is within the broadcast limit."""
    return keys.count() <= max_broadcast_keys(keys.sparkSession)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table ``is_broadcastable``; else fall back to a shuffle join."""
    return F.broadcast(keys) if is_broadcastable(keys) else keys


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, filtering in each task before transfer."""
    modulus = max(1, df.count() // max_rows)
    return (
        df.filter(F.pmod(row_hash, F.lit(modulus)) == 0)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def ship_library(spark: SparkSession) -> None:
    """Ship this package to Python workers so they can import it even if it is not installed."""
    sc = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # A package loaded from an archive was passed via --py-files and is already on the workers.
        if sc.applicationId not in _shipped_app_ids and package.is_dir():
            zip_base = Path(SparkFiles.getRootDirectory(), "packed", package.name)
            sc.addPyFile(
                shutil.make_archive(str(zip_base), "zip", package.parent, package.name)
            )
            _shipped_app_ids.add(sc.applicationId)
