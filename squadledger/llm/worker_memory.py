"""Release memory held by idle Python workers.

Spark reuses workers across tasks, and their allocators retain all the memory they have acquired.
This counts against the executor while the next stage, which may run no Python, fills the JVM heap.
"""

from __future__ import annotations

import ctypes
import sys
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa

IDLE_SECONDS = 1.0

_forgetters: list[Callable[[], None]] = []
_timers: list[threading.Timer] = []


def clear_cache_when_idle(clear_cache: Callable[[], None]) -> None:
    """Register a callback to clear a cache on idle, so consecutive tasks can still reuse it."""
    _forgetters.append(clear_cache)


@contextmanager
def busy() -> Iterator[None]:
    """Mark the worker as busy, then release memory once it has been idle for ``IDLE_SECONDS``."""
    while _timers:
        _timers.pop().cancel()
    try:
        yield
    finally:
        # Arrow's allocator frees only the calling thread's memory, so this cannot run on the timer.
        pa.default_memory_pool().release_unused()
        _timers.append(timer := threading.Timer(IDLE_SECONDS, _release_memory_to_os))
        timer.daemon = True
        timer.start()


def iter_batches_while_busy(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches, keeping the worker marked ``busy`` until the last is processed."""
    with busy():
        yield from batches


def _release_memory_to_os() -> None:
    for clear_cache in _forgetters:
        clear_cache()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
