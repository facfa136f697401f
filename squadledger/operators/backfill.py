"""Split a backfill into batches, so a restart or late data reprocesses only the affected ones."""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TIME_RANGE_PATTERN = re.compile(r"(-?\d+)_to_(-?\d+)_")


def split_by_time(
    df: DataFrame,
    time_col: str,
    id_col: str,
    n_batches: int,
    applied_batches: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Split on a non-null timestamp and return the pending batches, keyed by name, oldest first.

    A batch name encodes its time range, row count and id checksum. The boundaries of
    ``applied_batches`` are fixed; only the time before or after them is split, into ``n_batches``
    equal ranges each. A batch is therefore reprocessed only if its own rows have changed.
    """
    if n_batches < 1:
        raise ValueError(f"steps must be at least 1, not {n_batches}")
    micros = F.unix_micros(time_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return {}
    bounds = _cuts(min_micros, max_micros + 1, n_batches, applied_batches)

    batch_start = F.array_max(
        F.filter(F.lit(bounds).cast("array<long>"), lambda bound: bound <= micros)
    )
    checksum = F.pmod(F.sum(F.xxhash64(id_col).cast("decimal(20)")), F.lit(2**63 - 1))
    fingerprints_df = df.groupBy(batch_start).agg(
        F.concat_ws("_", F.count("*"), checksum)
    )
    fingerprints = dict(fingerprints_df.collect())
    batches = {
        f"{start}_to_{end}_with_{fingerprints.get(start, 0)}": df.filter(
            (F.col(time_col) >= F.timestamp_micros(F.lit(start)))
            & (F.col(time_col) < F.timestamp_micros(F.lit(end)))
        )
        for start, end in pairwise(bounds)
        if start in fingerprints or not applied_batches
    }
    return {
        name: batch_df
        for name, batch_df in batches.items()
        if name not in applied_batches
    }


def _cuts(
    start: int, end: int, n_batches: int, applied_batches: Collection[str]
) -> list[int]:
    matches = filter(None, map(_TIME_RANGE_PATTERN.match, applied_batches))
    bounds = {int(bound) for match in matches for bound in match.groups()} or {start}
    for low, high in ((start, min(bounds)), (max(bounds), end)):
        if low < high:
            bounds |= {
                low + (high - low) * i // n_batches for i in range(n_batches + 1)
            }
    return sorted(bounds)
