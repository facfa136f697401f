"""Test that running aggregates, ranks and percentiles are independent of partition boundaries."""

import math
import random

from pyspark.sql import functions as F

from squadledger.operators import ordering
from squadledger.operators.ranking import (
    RankSpec,
    exact_percentiles,
    top_groups,
    with_row_number,
    with_ranks,
)
from tests.support.compare import assert_rows, max_partition_share
from tests.support.tables import frame

_RNG = random.Random(2)
ROWS = [
    (_RNG.choice(["hot"] * 6 + [None, "a", "b"]), n, _RNG.randint(-9, 30))
    for n in range(300)
]
SCHEMA = "key string, position int, value long"


def get_values_for_key(key, predicate=lambda position: True):
    return [
        value
        for row_key, position, value in ROWS
        if row_key == key and predicate(position)
    ]


def test_sliced_and_windowed_running_columns_match_reference(spark, cluster_like):
    columns = {
        "before": ordering.sum_before("value"),
        "others": ordering.sum_of_others("value"),
        "last_zero": ordering.previous_non_null(
            F.when(F.col("value") == 0, F.col("position"))
        ),
        "next": ordering.next_value("value"),
    }
    expected = []
    for key, position, value in ROWS:
        preceding = get_values_for_key(key, position.__gt__)
        following = get_values_for_key(key, position.__lt__)
        zeros = [p for k, p, v in ROWS if k == key and p < position and v == 0]
        running = (
            sum(preceding),
            sum(preceding + following),
            max(zeros, default=None),
            [*following, None][0],
        )
        expected.append((key, position, value, *running))

    df = frame(spark, ROWS, SCHEMA)
    assert_rows(ordering.in_slices(df, ["key"], ["position"], **columns), expected)
    assert_rows(ordering.in_windows(df, ["key"], ["position"], **columns), expected)


def test_global_running_sum_is_distributed_across_partitions(spark, cluster_like):
    summed_df = ordering.in_slices(
        spark.range(50_000), [], ["id"], before=ordering.sum_before("id")
    )
    correct_df = summed_df.filter(
        F.col("before") * 2 == F.col("id") * (F.col("id") - 1)
    )
    assert correct_df.count() == 50_000
    assert max_partition_share(correct_df) < 0.2


def test_ties_share_a_rank_and_leave_a_gap(spark, cluster_like):
    def rank(value, values):
        return 1 + sum(other > value for other in values)

    all_values = [value for *_, value in ROWS]
    expected = [
        (
            key,
            position,
            value,
            rank(value, all_values),
            key and rank(value, get_values_for_key(key)),
        )
        for key, position, value in ROWS
    ]
    df = frame(spark, ROWS, SCHEMA)
    assert_rows(
        with_ranks(df, all=RankSpec("value"), own=RankSpec("value", within="key")),
        expected,
    )


def test_exact_percentiles_use_nearest_rank(spark, cluster_like):
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    groups = {key: sorted(get_values_for_key(key)) for key, *_ in ROWS}
    expected = [
        (
            key,
            len(values),
            *[
                values[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows(
        exact_percentiles(frame(spark, ROWS, SCHEMA), ["key"], "value", percentiles),
        expected,
    )


def test_ties_break_by_ascending_label_with_nulls_last(spark):
    ranked = [("z", 9), ("a", 5), ("b", 5), (None, 5), ("c", -1), ("", None)]
    df = frame(spark, ranked[::-1], "club string, worth long")
    expected = [(rank, *row) for rank, row in enumerate(ranked, 1)]
    assert_rows(top_groups(df, "club", 3, worth=F.sum("worth")), expected[:3])
    assert_rows(top_groups(df, "club", 99, worth=F.sum("worth")), expected)
    assert_rows(
        with_row_number(df, "club", "worth").select("place", "club", "worth"), expected
    )
