"""Test that operators do not leak intermediate tables, settings or caches."""

from pathlib import Path
from threading import Event
from urllib.parse import urlparse

from pyspark.sql import functions as F

from squadledger.llm import worker_memory
from squadledger.llm.execution import (
    bounded_sample,
    keeps_only_result,
    materialize_table,
)
from tests.support.compare import to_multiset


def test_operator_keeps_result_and_removes_intermediate_tables(spark):
    intermediates = []

    @keeps_only_result
    def double_ids(rows):
        intermediates.append(materialize_table(rows))
        return intermediates[0].select((2 * F.col("id")).alias("id"))

    original_conf = spark.conf.getAll
    assert to_multiset(double_ids(rows=spark.range(3))) == {(0,): 1, (2,): 1, (4,): 1}
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediates[0].inputFiles()
    )
    assert spark.conf.getAll == original_conf


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        to_multiset(
            bounded_sample(
                spark.range(0, 1_050, numPartitions=n), F.xxhash64("id"), 100
            )
        )
        for n in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and 80 < len(single_partition_sample) <= 100
    )


def test_worker_cache_is_cleared_only_after_idle_timeout(monkeypatch):
    cache_cleared = Event()
    monkeypatch.setattr(worker_memory, "_forgetters", [cache_cleared.set])
    assert list(worker_memory.iter_batches_while_busy(iter("first task"))) == list(
        "first task"
    )
    with worker_memory.busy():
        assert not cache_cleared.wait(1.5 * worker_memory.IDLE_SECONDS)
    assert cache_cleared.wait(30)
