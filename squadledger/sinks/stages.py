"""Resume an interrupted job by skipping its completed stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.locations import Folder

logger = logging.getLogger(__name__)


class StageRunner:
    """Run job stages, skipping those already completed with the same inputs and settings.

    Each completed output gets a marker that fingerprints the input file paths, sizes and
    modification times. The marker is stored inside the output directory, so it is deleted as soon
    as Spark starts an overwrite.
    """

    def __init__(
        self, spark: SparkSession, input_paths: Sequence[str], settings: object = None
    ) -> None:
        self._spark = spark
        run_signature = repr(
            (list(input_paths), _fingerprint_files(spark, input_paths), settings)
        )
        self._marker = (
            f"_FINISHED-{hashlib.sha256(run_signature.encode()).hexdigest()[:20]}"
        )

    def run(self, stage: Callable[[], object], *output_paths: str) -> bool:
        """Run a stage that overwrites ``output_paths``, or return False if all are complete."""
        folders = [Folder(self._spark, path) for path in output_paths]
        if all(folder.has(self._marker) for folder in folders):
            logger.info(
                "Keeping %s, finished by an earlier run", ", ".join(output_paths)
            )
            return False
        stage()
        for folder in folders:
            folder.mark(self._marker)
        return True


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Return the file count and a checksum of file metadata, without opening any file."""
    files = reduce(
        DataFrame.union, [spark.read.format("binaryFile").load(path) for path in paths]
    )
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.bit_xor(metadata_hash)).first())
