"""Mergeable quantile sketches stored as rows: a count ``n`` per group and logarithmic ``bucket``.

Implements DDSketch (Masson, Rim and Lee, 2019). Every estimate is within ``RELATIVE_ERROR`` of the
true quantile. Merging sums the counts, so results are deterministic and independent of partitioning
and row order, and sketches from different days or sources can be stored and merged later.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.002

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Sentinel bucket for zeros, so far below all others that its value underflows to exactly 0.
_ZERO_BUCKET = -(2**30)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per group. Values must be non-null and non-negative."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    buckets = df.groupBy(*keys, bucket.otherwise(_ZERO_BUCKET).alias("bucket"))
    return buckets.agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that have the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's count ``n`` and one quantile column per named probability.

    A quantile is the smallest value with at least that fraction of values at or below it. Each
    sketch is collected into one row, with fewer than 600 buckets per order of magnitude it spans.
    """
    buckets = F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("buckets")
    histograms = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), buckets)
    return histograms.select(
        *keys, "n", *[_quantile(q).alias(name) for name, q in probabilities.items()]
    )


def _quantile(probability: float) -> Column:
    def accumulate_until_rank(acc: Column, bucket: Column) -> Column:
        next_acc = bucket.withField("n", acc["n"] + bucket["n"])
        return F.when(acc["n"] >= probability * F.col("n"), acc).otherwise(next_acc)

    remaining_buckets = F.slice("buckets", 2, F.size("buckets"))
    quantile_bucket = F.aggregate(
        remaining_buckets, F.col("buckets")[0], accumulate_until_rank
    )
    return (
        2
        * F.pow(_BUCKET_GROWTH_FACTOR, quantile_bucket["bucket"])
        / (_BUCKET_GROWTH_FACTOR + 1)
    )
