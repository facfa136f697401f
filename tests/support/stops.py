"""Fault injection helpers that simulate a job crash."""

from contextlib import contextmanager
from itertools import count

import pytest

from squadledger.locations import Folder


class SimulatedStop(Exception):
    """Raised by tests to simulate a crash."""


def stop(*_, **__):
    raise SimulatedStop("stopped by the test")


@contextmanager
def stopped_at_commit(number, *, after=False):
    """Crash once the data for commit `number` (1-based) is written, before or after its marker."""
    original_mark = Folder.mark
    commit_counter = count(1)

    def mark_or_stop(folder, name):
        is_target_commit = next(commit_counter) == number
        if after or not is_target_commit:
            original_mark(folder, name)
        if is_target_commit:
            stop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Folder, "mark", mark_or_stop)
        yield
