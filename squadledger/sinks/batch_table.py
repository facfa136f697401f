"""A Parquet table that applies each batch exactly once, keyed by batch id."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadledger.locations import Folder

logger = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Compaction threshold: the deltas' read cost as a fraction of the snapshot's read cost.
MAX_READ_OVERHEAD = 0.25

# Estimated cost of opening a file, in bytes read. Matches Spark's default.
_FILE_OPEN_COST_BYTES = 4 << 20

_SNAPSHOT = "snapshot"
_BATCH = "batch"
_ROLL = "roll"


class BatchTable:
    """Persistent state for an incremental or streaming job. Supports one writer at a time.

    Each write goes to a new directory and becomes visible once its marker is in ``_commits``.
    Committed files are immutable, so a failure at any point leaves the last committed version
    readable. A batch replayed after a restart is detected by its id and skipped.

    Without ``merge``, batches are appended. Every ``compact_after`` batches are rolled up into one
    directory, and the same number of rollups into a larger one. This tiered compaction keeps read
    and write amplification logarithmic in the number of batches.

    With ``merge``, batches are upserted on read: the table is ``merge(snapshot, deltas)``, where
    the deltas are all batches since the snapshot. Write cost therefore scales with the batch, not
    the table. Once there are at least ``compact_after`` deltas and their read cost reaches a
    quarter of the snapshot's, the merged table becomes the next snapshot. This bounds read cost
    without rewriting a large table for a few small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: MergeFunction | None = None,
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema.toNullable()
        self.compact_after = compact_after
        self._merge = merge
        self._markers = Folder(spark, f"{self.path}/_commits")
        self._known = self._markers.names()
        self._read_costs: dict[str, int] = {}

    def batches(self) -> list[str]:
        """Return the ids of all applied batches, oldest first."""
        parsed_commits = (commit.split("-", 2) for commit in self._commits())
        return [parts[2] for parts in parsed_commits if parts[1] == _BATCH]

    def has(self, batch_id: str | int) -> bool:
        """Return whether a batch with this id has been applied."""
        return str(batch_id) in self.batches()

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has commits."""
        if not self._commits():
            self._commit(_SNAPSHOT, df)

    def apply(self, batch_id: str | int, df: DataFrame) -> bool:
        """Commit a batch and return True, or return False if its id was already applied."""
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"A batch name may hold letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        if self.has(batch_id):
            logger.info("%s has batch %s already", self.path, batch_id)
            return False
        self._commit(f"{_BATCH}-{batch_id}", df)
        if not self._merge:
            self._roll_up()
        elif self._is_due_for_compaction():
            self.compact()
        return True

    def compact(self) -> None:
        """Write the current table contents as a new snapshot."""
        self._commit(_SNAPSHOT, self.read())

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Later batches do not affect the result."""
        snapshot, deltas = self._current()
        if self._merge and deltas:
            merged = self._merge(self._load(snapshot), self._load(deltas))
            return merged.select(*self.schema.names)
        return self._load(snapshot + deltas)

    def read_unmerged(self) -> DataFrame:
        """Read the snapshot and deltas without merging, so that callers can filter first."""
        snapshot, deltas = self._current()
        return self._load(snapshot + deltas)

    def superseded(self) -> list[str]:
        """List directories replaced by a snapshot or rollup, which a retention job may delete."""
        snapshot, deltas = self._current()
        active_commits = {*snapshot, *deltas}
        return [
            f"{self.path}/{name}"
            for name in self._commits()
            if name not in active_commits
        ]

    def _commits(self) -> list[str]:
        """List all commits, oldest first. Versions are contiguous, so only new ones are fetched."""
        commits = self._known
        while new_commits := self._markers.names(_number(len(commits))):
            commits = commits + new_commits
        self._known = commits
        return commits

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot, if any, and the active deltas committed after it."""
        snapshot, deltas = [], []
        for commit in self._commits():
            _, commit_type, *suffix_parts = commit.split("-")
            if commit_type == _SNAPSHOT:
                snapshot, deltas = [commit], []
            elif commit_type == _ROLL:
                deltas[-int(suffix_parts[-1]) :] = [commit]
            else:
                deltas.append(commit)
        return snapshot, deltas

    def _roll_up(self, level: int = 0) -> None:
        """Compact a level's latest commits into one at the next level, once enough accumulate."""
        prefix = f"{_ROLL}-{level}-" if level else f"{_BATCH}-"
        newest_first = reversed(self._current()[1])
        level_commits = list(
            takewhile(
                lambda name: name.split("-", 1)[1].startswith(prefix), newest_first
            )
        )
        if len(level_commits) >= max(self.compact_after, 2):
            self._commit(
                f"{_ROLL}-{level + 1}-of-{len(level_commits)}",
                self._load(level_commits),
            )
            self._roll_up(level + 1)

    def _is_due_for_compaction(self) -> bool:
        snapshot, deltas = self._current()
        if len(deltas) < self.compact_after:
            return False
        return self._read_cost(deltas) >= self._read_cost(snapshot) * MAX_READ_OVERHEAD

    def _read_cost(self, commits: list[str]) -> int:
        for commit in set(commits) - self._read_costs.keys():
            n_files, n_bytes = Folder(self.spark, f"{self.path}/{commit}").size()
            self._read_costs[commit] = n_bytes + n_files * _FILE_OPEN_COST_BYTES
        return sum(self._read_costs[commit] for commit in commits)

    def _commit(self, label: str, df: DataFrame) -> None:
        commit = f"{_number(len(self._commits()))}-{label}"
        df.to(self.schema).write.mode("overwrite").parquet(f"{self.path}/{commit}")
        self._markers.mark(commit)
        logger.info("Committed %s/%s", self.path, commit)

    def _load(self, commits: list[str]) -> DataFrame:
        if not commits:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*columns).limit(0)
        paths = [f"{self.path}/{commit}" for commit in commits]
        return self.spark.read.schema(self.schema).parquet(*paths)


def _number(version: int) -> str:
    return f"{version:09d}"
