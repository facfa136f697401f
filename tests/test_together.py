"""Tests for running steps concurrently."""

from threading import Barrier

import pytest

from squadledger.together import run_concurrently
from squadledger.workspace import scratch_path, scratch_space
from tests.support.stops import SimulatedStop, stop


def test_steps_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=30)

    def step(name):
        inherited = sc.getLocalProperty("test.owner")
        sc.setLocalProperty("test.owner", name)
        write_barrier.wait()
        return inherited, sc.getLocalProperty("test.owner")

    sc.setLocalProperty("test.owner", "caller")
    results = run_concurrently(spark, lambda: step("one"), lambda: step("other"))
    assert results == [("caller", "one"), ("caller", "other")]


def test_steps_share_caller_scratch_space_and_finish_before_error_propagates(spark):
    paths = []
    with scratch_space(spark), pytest.raises(SimulatedStop):
        paths.append(scratch_path(spark))
        run_concurrently(spark, stop, lambda: paths.append(scratch_path(spark)))
    caller_dir, step_dir = (path.rpartition("/")[0] for path in paths)
    assert caller_dir == step_dir
