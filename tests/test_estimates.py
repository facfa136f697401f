"""Check that sketches stay within their error bounds and samples have exact sizes."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from squadledger.operators.sampling import stratified_sample
from squadledger.plans.estimates import sketches
from squadledger.plans.estimates.sample import stratified_player_sample
from tests.support.by_hand import (
    read_cleaned_rows,
    fold,
    group_rows,
    read_continent_lookup,
)
from tests.support.compare import to_multiset, collect_records
from tests.support.tables import read_rows


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_players_and_clubs(spark, tables):
    sources = ("players", "revised_players", "salary_updates")
    rows_by_nationality = group_rows(read_cleaned_rows(tables, *sources), "nationality")
    result = collect_records(sketches.approx_distinct_players(spark, tables))
    assert sorted(row["nationality"] for row in result) == sorted(rows_by_nationality)
    for row in result:
        rows = rows_by_nationality[row["nationality"]]
        assert row["n_rows"] == len(rows)
        assert row["approx_players"] == about(len({r["player_name"] for r in rows}))
        assert row["approx_clubs"] == about(len({r["club"] for r in rows} - {None}))


def test_distinct_sketch_with_high_cardinality(spark):
    df = spark.range(600_000).select(F.hex(F.col("id") % 400_000).alias("name"))
    (estimate,) = df.agg(
        F.hll_sketch_estimate(sketches.distinct_sketch("name"))
    ).first()
    assert estimate == about(400_000)


def test_approx_value_quantiles(spark, tables):
    continent_lookup = read_continent_lookup(tables)
    values_by_group = {}
    for row in read_cleaned_rows(tables, "players"):
        code = continent_lookup.get(row["nationality"])
        if row["market_value"] is not None:
            group = "America" if code in ("SA", "NA") else code
            values_by_group.setdefault(group, []).append(row["market_value"])

    result = collect_records(sketches.approx_value_quantiles(spark, tables))
    key_counts = Counter((row["continent_group"], row["pct"]) for row in result)
    assert key_counts == Counter(
        (group, pct) for group in values_by_group for pct in (10, 50, 90, 99)
    )
    for row in result:
        values = sorted(values_by_group[row["continent_group"]])
        estimate = row["approx_value"]
        assert row["n_rows"] == len(values)
        assert estimate in values
        assert bisect_left(values, estimate) <= (row["pct"] + 0.5) / 100 * len(values)
        assert bisect_right(values, estimate) >= (row["pct"] - 0.5) / 100 * len(values)


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(500_000).select(
        F.lit("all").alias("group"), F.col("id").alias("amount")
    )
    for row in collect_records(sketches.estimate_quantiles(df, "group", "amount")):
        assert abs(row["approx_value"] - row["pct"] * 5_000) <= 2_500


def assert_finds_frequent(estimates, exact_counts):
    n_rows = exact_counts.total()
    assert {
        value for value, n in exact_counts.items() if n >= 0.002 * n_rows
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.001 * n_rows
        assert abs(estimate - exact_counts[value]) <= 0.0005 * n_rows


def test_approx_busiest_clubs(spark, tables):
    clubs = [fold(row["club"]) for row in read_rows(tables, "salary_updates")]
    estimates = dict(sketches.approx_busiest_clubs(spark, tables).collect())
    assert_finds_frequent(
        estimates, Counter(club for club in clubs if club is not None)
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    zipf_like = F.floor(F.pow(F.lit(2_000_000), F.rand(3))).cast("string")
    df = spark.range(0, 600_000, numPartitions=6).select(zipf_like.alias("club"))
    exact_counts = Counter(df.toArrow().column(0).to_pylist())
    assert len(exact_counts) > 100_000
    assert_finds_frequent(
        dict(sketches.estimate_frequent_values(df, "club").collect()), exact_counts
    )


def test_updated_player_estimates_use_stored_daily_sketches(spark, tables, tmp_path):
    result_df = sketches.approx_updated_players_to_date(
        spark, tables, str(tmp_path / "days")
    )
    assert all("/days/" in path for path in result_df.inputFiles())

    updates = read_cleaned_rows(tables, "salary_updates")
    updates_by_day = group_rows(
        [row | {"day": row["received_at"].date()} for row in updates], "day"
    )
    rows = sorted(collect_records(result_df), key=lambda row: row["received_day"])
    seen_keys = set()
    assert [row["received_day"] for row in rows] == sorted(updates_by_day)
    for row in rows:
        daily_keys = set(
            group_rows(
                updates_by_day[row["received_day"]], "player_name", "nationality"
            )
        )
        seen_keys |= daily_keys
        assert row["n_rows"] == len(updates_by_day[row["received_day"]])
        assert (row["approx_day"], row["approx_to_date"]) == (
            about(len(daily_keys)),
            about(len(seen_keys)),
        )


def test_sample_sizes_and_weights(spark, tables):
    strata = group_rows(read_cleaned_rows(tables, "players"), "nationality")
    samples = group_rows(
        collect_records(stratified_player_sample(spark, tables)), "nationality"
    )
    assert samples.keys() == strata.keys()
    for nationality, rows in samples.items():
        distinct_rows = {(row["row_id"], row["market_value"]) for row in rows}
        assert (
            len(rows) == len(distinct_rows) == math.ceil(len(strata[nationality]) / 20)
        )
        assert distinct_rows <= {
            (row["row_id"], row["market_value"]) for row in strata[nationality]
        }
        assert sum(row["weight"] for row in rows) == pytest.approx(
            len(strata[nationality])
        )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(100_001).withColumn("stratum", F.lit("all"))
    sampled_ids = to_multiset(stratified_sample(df, "stratum", "id", 20, seed=1), "id")
    reordered_df = df.repartition(5).sortWithinPartitions(F.desc("id"))

    assert sampled_ids.total() == len(sampled_ids) == 5_001
    assert (
        to_multiset(stratified_sample(reordered_df, "stratum", "id", 20, seed=1), "id")
        == sampled_ids
    )
    assert (
        len(
            to_multiset(stratified_sample(df, "stratum", "id", 20, seed=2), "id")
            & sampled_ids
        )
        < 400
    )
    decile_counts = Counter(row_id // 10_001 for (row_id,) in sampled_ids)
    assert all(400 < decile_counts[decile] < 600 for decile in range(10))
