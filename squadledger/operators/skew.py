"""Detect data skew by finding hot keys, which have too many rows for a single task."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from squadledger.workspace import get_shuffle_partitions

logger = logging.getLogger(__name__)

MIN_HOT_ROWS_SETTING = "spark.squadledger.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of all rows.
MAX_HOT_KEYS = 1_000

# Expected sample count for a key at the hot-key threshold, giving a relative error of about 10%.
_SAMPLED_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches exactly the hot keys, or ``None`` if there are none.

    A key is hot if it has at least ``spark.squadledger.minHotKeyRows`` rows and fills at least half
    an average shuffle partition. Counts are estimated from a sample, which only affects how rows
    are partitioned, never a job's results. Every matched key is guaranteed to occur in ``df``.
    The predicate works on any DataFrame whose key columns have the same names and types.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    min_sampled = min(min_rows, _SAMPLED_PER_HOT_KEY)
    key_hash = F.xxhash64(*keys)
    key_json = F.to_json(F.struct(*keys))

    sample_metrics = Observation()
    top_keys = (
        df.select(*keys)
        .sample(min_sampled / min_rows, seed=0)
        .observe(sample_metrics, F.count("*").alias("n_rows"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") >= min_sampled)
        .orderBy(F.desc("n_rows"))
        .limit(MAX_HOT_KEYS)
        .select(key_hash.alias("key_hash"), key_json.alias("key_text"), "n_rows")
        .collect()
    )
    if not top_keys:
        return None
    n_sampled = sample_metrics.get["n_rows"]
    hot_keys = [
        key
        for key in top_keys
        if key.n_rows >= n_sampled / get_shuffle_partitions(spark) / 2
    ]
    if not hot_keys:
        return None
    percent = 100 * sum(key.n_rows for key in hot_keys) / n_sampled
    logger.info(
        "%d hot key(s) of %s hold about %.0f%% of the rows",
        len(hot_keys),
        list(keys),
        percent,
    )
    # The hash is a cheap pre-filter, and the JSON comparison rules out hash collisions.
    return key_hash.isin([key.key_hash for key in hot_keys]) & key_json.isin(
        [key.key_text for key in hot_keys]
    )
