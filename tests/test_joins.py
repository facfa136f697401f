"""Test joins against brute-force reference results, with and without hot keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from squadledger.operators.as_of import as_of_join
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.joins import (
    MAX_BROADCAST_ROWS_SETTING,
    join_lookup,
    fits_broadcast,
    full_outer_join,
    apply_bloom_filter,
)
from squadledger.operators.merge import merge_salaries
from squadledger.operators.skew import find_hot_keys
from squadledger.sources.tables import read_players, read_salary_updates
from squadledger.workspace import materialize
from tests.support.compare import (
    assert_rows,
    to_multiset,
    max_partition_share,
    get_physical_plan,
)
from tests.support.settings import CLUSTER_LIKE_CONF, changed_settings
from tests.support.tables import frame


def make_skewed_df(spark, n_rows=90_000):
    """Build an (``id``, ``key``) DataFrame where a third of the keys are 0 and the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, n_rows, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("nulls_match", [True, False])
@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "salted"]
)
def test_full_outer_join_with_hot_keys_on_one_or_both_sides(
    spark, settings, nulls_match
):
    left_keys = ["left", "both", "only left", None] * 30 + [
        "right",
        "right",
        "plain",
        "lonely",
    ]
    right_keys = ["right", "both", "only right", None] * 20 + [
        "left",
        "left",
        "plain",
        "new",
    ]
    left = [(key, n // 8) for n, key in enumerate(left_keys)]
    right = [(key, n // 8) for n, key in enumerate(right_keys)]

    def keys_match(left_key, right_key):
        return left_key == right_key and (nulls_match or left_key is not None)

    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if keys_match(key, right_key)
    ]
    expected += [
        (key, a, None)
        for key, a in left
        if not any(keys_match(key, k) for k in right_keys)
    ]
    expected += [
        (key, None, b)
        for key, b in right
        if not any(keys_match(key, k) for k in left_keys)
    ]
    input_dfs = frame(spark, left, "key string, a int"), frame(
        spark, right, "key string, b int"
    )
    with changed_settings(spark, settings):
        assert_rows(
            full_outer_join(*input_dfs, ["key"], nulls_match=nulls_match), expected
        )


def test_fits_broadcast_enforces_row_and_byte_limits(spark):
    def make_text_df(n_rows, length):
        return spark.range(n_rows).withColumn("text", F.repeat(F.lit("x"), length))

    with changed_settings(spark, {MAX_BROADCAST_ROWS_SETTING: "10"}):
        assert fits_broadcast(make_text_df(0, 1)) and fits_broadcast(
            make_text_df(10, 100)
        )
        assert not fits_broadcast(make_text_df(11, 1)) and not fits_broadcast(
            make_text_df(1, 100_000)
        )


def test_fits_broadcast_avoids_full_scan_of_large_input(spark):
    scan_limit_exceeded = F.assert_true(F.col("id") < 1_000_000).isNotNull()
    assert not fits_broadcast(
        spark.range(0, 8_000_000, numPartitions=8).filter(~scan_limit_exceeded)
    )


def test_full_outer_join_distributes_hot_key_across_partitions(spark):
    lookup_df = spark.range(0, 100_000, 2).toDF("key")
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MAX_BROADCAST_ROWS_SETTING: "0",
    }
    with changed_settings(spark, settings):
        joined_df = full_outer_join(
            make_skewed_df(spark), lookup_df, ["key"], nulls_match=True
        )
        assert max_partition_share(joined_df) < 0.2


def test_find_hot_keys_flags_only_frequent_keys(spark):
    df = make_skewed_df(spark)
    assert to_multiset(df.filter(find_hot_keys(df, ["key"])), "key") == {(0,): 30_000}
    assert find_hot_keys(df, ["id"]) is None


def test_join_lookup_matches_null_keys(spark):
    df = frame(spark, [("a",), (None,), ("",), ("b",)], "key string")
    lookup_df = frame(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_rows(
        join_lookup(df, lookup_df, ["key"]),
        [("a", 1), (None, 2), ("", None), ("b", None)],
    )


def test_join_lookup_allows_aqe_skew_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with changed_settings(spark, settings):
        df = make_skewed_df(spark)
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert Counter(joined_df.toArrow()["count"].to_pylist()) == {
            30_000: 30_000,
            1: 60_000,
        }
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_as_of_join_matches_latest_change_at_or_before_row_time(
    spark, request, with_hot_keys
):
    if with_hot_keys:
        request.getfixturevalue("cluster_like")
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None, *"abcdefghij"]
    rows = [(rng.choice(keys), rng.randint(0, 60)) for _ in range(400)]
    change_points = {(rng.choice(keys), rng.randint(1, 5) * 10) for _ in range(60)}
    changes = [
        (key, since, rng.choice([None, since]))
        for key, since in sorted(change_points, key=str)
    ]

    def get_latest_change(key, as_of):
        prior_changes = [
            change[1:] for change in changes if change[0] == key and change[1] <= as_of
        ]
        return max(prior_changes, key=lambda change: change[0], default=(None, None))

    joined_df = as_of_join(
        frame(spark, rows, "key string, at int"),
        frame(spark, changes, "key string, since int, value int"),
        ["key"],
        at="at",
        since="since",
    )
    assert_rows(joined_df, [(*row, *get_latest_change(*row)) for row in rows])


def test_merge_salaries_is_idempotent(spark, messy_tables):
    roster_df = clean_rows(read_players(spark, messy_tables))
    updates_df = clean_rows(read_salary_updates(spark, messy_tables))
    merged_df = materialize(
        merge_salaries(roster_df, updates_df).select(*roster_df.columns)
    )
    assert to_multiset(
        merge_salaries(merged_df, updates_df), *roster_df.columns
    ) == to_multiset(merged_df)


@pytest.mark.parametrize(("max_bits", "max_others"), [(1 << 28, 400), (1, 3_000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_bits, max_others
):
    monkeypatch.setattr("squadledger.operators.joins.MAX_SIEVE_BITS", max_bits)
    schema = "name string, age int"
    null_key_rows = [(None, 1), ("", None), (None, None)] * 2
    probe_rows = null_key_rows + [(f"name{n}", n % 7) for n in range(5_000)]
    build_rows = null_key_rows + probe_rows[len(null_key_rows) :: 10]
    filtered_df = apply_bloom_filter(
        frame(spark, probe_rows, schema),
        frame(spark, build_rows, schema),
        ["name", "age"],
    )
    filtered_counts = Counter(map(tuple, filtered_df.collect()))
    assert Counter(build_rows) <= filtered_counts <= Counter(probe_rows)
    assert filtered_counts.total() - len(build_rows) < max_others
