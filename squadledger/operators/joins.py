"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.operators.skew import find_hot_keys
from squadledger.workspace import get_shuffle_partitions

logger = logging.getLogger(__name__)

MAX_BROADCAST_ROWS_SETTING = "spark.squadledger.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 50_000

# Multiplied by the configured row limit to cap the total string bytes in a broadcast.
BROADCAST_BYTES_PER_ROW = 512

MAX_SALT_BUCKETS = 1_024

# The Bloom filter's false positive rate is about 1 / BLOOM_BITS_PER_KEY. It is capped at 32 MB.
BLOOM_BITS_PER_KEY = 32
MAX_SIEVE_BITS = 1 << 28
_WORDS_PER_PAGE = 16


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    No join hint is set: Spark broadcasts ``lookup_df`` if it is under the session's threshold, and
    otherwise shuffles and lets adaptive query execution (AQE) split skewed partitions. AQE can only
    do so if each side has its own exchange. After ``groupBy(keys)``, plain equality would reuse the
    aggregate's exchange; the null-safe comparison does not.
    """
    return _join_on_keys(df, lookup_df, keys, how, nulls_match=True)


def flag_bloom_matches(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every key in ``build_df`` and for a few false positives.

    The keys of ``build_df``, which should be materialized, are hashed into a broadcast Bloom filter,
    so ``df`` is not shuffled. The filter's size is capped, so a very large key set only raises the
    false positive rate. Key types must be the same on both sides. Matching is null-safe.
    """
    n_bits = min(build_df.count() * BLOOM_BITS_PER_KEY, MAX_SIEVE_BITS)
    n_pages = max(1, n_bits // (64 * _WORDS_PER_PAGE))
    key_hash = F.xxhash64(*keys)
    bit_address = {
        "_page": F.shiftrightunsigned(key_hash, 16) % n_pages,
        "_word": (F.shiftrightunsigned(key_hash, 6) % _WORDS_PER_PAGE).cast("int"),
        "_bit": key_hash.bitwiseAND(63).cast("int"),
    }
    words = [
        F.expr(f"bit_or(if(_word = {n}, 1L << _bit, 0L))")
        for n in range(_WORDS_PER_PAGE)
    ]
    # Shuffling bit positions is cheaper than shuffling each task's sparse, partly aggregated pages.
    bits = build_df.withColumns(bit_address).select(*bit_address).repartition("_page")
    bloom_filter = bits.groupBy("_page").agg(F.array(*words).alias("_words"))
    is_set = F.bit_get(F.get("_words", F.col("_word")), F.col("_bit")).eqNullSafe(1)
    joined = df.withColumns(bit_address).join(
        F.broadcast(bloom_filter), "_page", "left"
    )
    return joined.withColumn(flag_col, is_set).drop("_words", *bit_address)


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by ``flag_bloom_matches``. Use before a highly selective join."""
    return (
        flag_bloom_matches(df, build_df, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use on a join input that was expanded by ``explode``.

    Spark estimates its size from before the explode, and would broadcast it however large it grew.
    """
    return df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Check a string and numeric table's exact row count and string bytes against broadcast limits.

    The scan of a large table stops after ``spark.squadledger.maxBroadcastRows`` rows.
    """
    conf = df.sparkSession.conf
    max_rows = int(
        conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )
    # Unlike a count or ``isEmpty``, this scans partitions incrementally and can stop early.
    if df.select(F.lit(1)).offset(max_rows).take(1):
        return False
    sizes = [
        F.sum(F.octet_length(f"`{name}`"))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    string_bytes = sum(size or 0 for size in df.agg(*sizes).first()) if sizes else 0
    return string_bytes <= max_rows * BROADCAST_BYTES_PER_ROW


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool,
    reduce_right: Sequence[Column] = (),
) -> DataFrame:
    """Return the full outer join, with the coalesced keys followed by each side's other columns.

    Spark can neither broadcast a full outer join nor split its skewed partitions, so both are done
    here. If ``right`` fits in a broadcast, ``left`` is not shuffled. Otherwise hot keys are salted.
    The aggregates in ``reduce_right`` first reduce ``right`` to one row per key.
    """
    can_broadcast = fits_broadcast(right)
    logger.info(
        "Joining on %s by %s", list(keys), "broadcast" if can_broadcast else "shuffle"
    )
    if reduce_right:
        right = right.groupBy(*keys).agg(*reduce_right)
    if can_broadcast:
        return _join_broadcast(left, right, keys, nulls_match)
    hot_right = None if reduce_right else find_hot_keys(right, keys)
    return _join_salted(
        left, right, keys, nulls_match, find_hot_keys(left, keys), hot_right
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def _columns_equal(left: str, right: str, nulls_match: bool) -> Column:
    return (
        F.col(left).eqNullSafe(F.col(right))
        if nulls_match
        else F.col(left) == F.col(right)
    )


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: f"_their_{key}" for key in keys}
    condition = _all_of(
        _columns_equal(key, alias, nulls_match) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _join_broadcast(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool
) -> DataFrame:
    """Union a broadcast left join with the unmatched rows of ``right``. Scans ``left`` twice."""
    broadcast_df = F.broadcast(right)
    matched_keys = _join_on_keys(
        left.select(*keys), broadcast_df, keys, "left_semi", nulls_match
    ).distinct()
    joined = _join_on_keys(left, broadcast_df, keys, "left", nulls_match).unionByName(
        _join_on_keys(right, matched_keys, keys, "left_anti", nulls_match),
        allowMissingColumns=True,
    )
    return joined.select(
        *keys, *[f"`{name}`" for name in joined.columns if name not in keys]
    )


def _join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nulls_match: bool,
    hot_left: Column | None,
    hot_right: Column | None,
) -> DataFrame:
    """Spread each hot key's rows over salt buckets and replicate the other side to every bucket.

    All other keys are joined without salting.
    """
    n_buckets = min(4 * get_shuffle_partitions(left.sparkSession), MAX_SALT_BUCKETS)
    can_match = (
        F.lit(True) if nulls_match else _all_of(F.col(key).isNotNull() for key in keys)
    )
    salt_cols = {
        salt_col: is_hot
        for salt_col, is_hot in (("_left_lane", hot_left), ("_right_lane", hot_right))
        if is_hot is not None
    }

    def add_salt(df: DataFrame, own_salt_col: str) -> DataFrame:
        # The salt is stable across task retries, and the partition ID spreads identical rows.
        salt = F.xxhash64(F.spark_partition_id(), *[f"`{name}`" for name in df.columns])
        df = df.withColumn("_copied", F.lit(False))
        for salt_col, is_hot in salt_cols.items():
            if salt_col == own_salt_col:
                bucket = F.pmod(salt, F.lit(n_buckets)).cast("int")
                df = df.withColumn(salt_col, F.when(is_hot, bucket).otherwise(0))
            else:
                df = df.withColumn("_copied", is_hot & can_match)
                last_bucket = F.when(F.col("_copied"), n_buckets - 1).otherwise(0)
                df = df.withColumn(
                    salt_col, F.explode(F.sequence(F.lit(0), last_bucket))
                )
        return df

    condition = _all_of(
        _columns_equal(f"l.{name}", f"r.{name}", nulls_match)
        for name in [*keys, *salt_cols]
    )
    salted_left = add_salt(left, "_left_lane")
    salted_right = add_salt(right, "_right_lane")
    joined = salted_left.alias("l").join(salted_right.alias("r"), condition, "full")
    if salt_cols:
        # A replicated row always matches in some bucket, so drop its unmatched replicas.
        left_replicated = F.col("l._copied")
        right_replicated = F.col("r._copied")
        is_matched = left_replicated.isNotNull() & right_replicated.isNotNull()
        joined = joined.filter(
            is_matched | ~F.coalesce(left_replicated, right_replicated)
        )
    return joined.select(
        *[F.coalesce(f"l.{key}", f"r.{key}").alias(key) for key in keys],
        *[f"l.`{name}`" for name in left.columns if name not in keys],
        *[f"r.`{name}`" for name in right.columns if name not in keys],
    )
