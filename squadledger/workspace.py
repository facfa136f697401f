"""Scratch space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from squadledger.locations import ScratchFolder, make_unique_path

_scratch: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)
_until_exit: dict[str, ScratchFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    A checkpoint directory is required except in local mode, which falls back to a temporary
    directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="squadledger-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return f"file:{folder.name}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application to simplify retention."""
    app_id = spark.sparkContext.applicationId
    return make_unique_path(f"{shared_folder(spark)}/squadledger/{app_id}", purpose)


def resolve_output_folder(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return the ``chosen`` path if given, otherwise a new path in the shared directory."""
    return chosen.rstrip("/") if chosen else new_folder(spark, purpose)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up by the active ``scratch_space`` or else when Python exits."""
    folder = _scratch.get()
    if folder is None:
        parent = f"{shared_folder(spark)}/squadledger"
        if parent not in _until_exit:
            _until_exit[parent] = fallback_folder = ScratchFolder(spark, parent)
            atexit.register(_remove_if_reachable, fallback_folder)
        folder = _until_exit[parent]
    return make_unique_path(folder.path, "stage")


def _remove_if_reachable(folder: ScratchFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default at a ``scratch_path``, and read it back.

    This truncates the lineage, so it is not recomputed when an executor is lost. Unlike caching, it
    also gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this block on exit, even if it raises.

    A job's result may depend on these tables, so write it within the block. Outputs are kept.
    """
    folder = ScratchFolder(spark, f"{shared_folder(spark)}/squadledger")
    token = _scratch.set(folder)
    try:
        yield
    finally:
        _scratch.reset(token)
        folder.remove()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit even if the block raises."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
