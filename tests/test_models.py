"""Test that the models beat a simple baseline on held-out data and handle edge-case rows."""

import math
from decimal import Decimal
from statistics import mean, median_low

import numpy as np
import pytest

from squadledger.plans.models.segments import player_segments
from squadledger.plans.models.valuation import (
    market_value_model,
    missing_salary_imputation,
)
from tests.support.by_hand import read_cleaned_rows, group_rows
from tests.support.compare import to_multiset, collect_records
from tests.support.tables import make_player_row, read_rows, write_tables

PARAMETRIZE_MODELS = pytest.mark.parametrize(
    ("job", "amount", "prediction"),
    [
        (market_value_model, "market_value", "predicted_value"),
        (missing_salary_imputation, "salary", "predicted_salary"),
    ],
)


def is_complete(row, *amount_cols):
    return None not in (row["age"], row["score"]) and all(
        (row[c] or 0) > 0 for c in amount_cols
    )


@PARAMETRIZE_MODELS
def test_held_out_error_beats_median_by_score_baseline(
    spark, larger_tables, job, amount, prediction
):
    scores = {
        row["row_id"]: row["score"]
        for row in read_cleaned_rows(larger_tables, "players")
    }
    result = collect_records(job(spark, larger_tables))
    rows = [
        row | {"score": scores[row["row_id"]]}
        for row in result
        if (row[amount] or 0) > 0
    ]
    training, held_out = (
        group_rows(rows, "held_out")[is_held_out] for is_held_out in (False, True)
    )
    global_median = median_low(row[amount] for row in training)
    medians = {
        k: median_low(r[amount] for r in v)
        for k, v in group_rows(training, "score").items()
    }

    def mean_abs_log_error(predict):
        return mean(
            abs(math.log(float(predict(row)) / float(row[amount]))) for row in held_out
        )

    baseline_error = mean_abs_log_error(
        lambda row: medians.get(row["score"], global_median)
    )
    assert mean_abs_log_error(lambda row: row[prediction]) < 0.95 * baseline_error


@PARAMETRIZE_MODELS
def test_held_out_labels_do_not_leak(
    spark, sample_tables, tmp_path, job, amount, prediction
):
    before = job(spark, sample_tables)
    held_out_ids = {row["row_id"] for row in collect_records(before) if row["held_out"]}
    modified_rows = [
        row | {amount: "€77M"} if row["row_id"] in held_out_ids else row
        for row in read_rows(sample_tables, "players")
    ]
    after = job(spark, write_tables(tmp_path, players=modified_rows))
    assert to_multiset(after, "row_id", prediction) == to_multiset(
        before, "row_id", prediction
    )


def test_saved_model_predicts_value_for_every_valid_row(spark, tables, tmp_path):
    result = market_value_model(spark, tables, str(tmp_path / "model"))
    rows = collect_records(result)
    valid_rows = [
        row
        for row in read_cleaned_rows(tables, "players")
        if is_complete(row, "market_value")
    ]

    assert any("/model/" in path for path in result.inputFiles())
    assert sorted(
        (row["row_id"], row["held_out"], row["market_value"]) for row in rows
    ) == sorted(
        (row["row_id"], row["row_id"] % 5 == 0, row["market_value"])
        for row in valid_rows
    )
    assert all(0 < row["predicted_value"] < math.inf for row in rows)


def test_only_missing_salaries_are_imputed(spark, tables):
    salaries = {
        row["row_id"]: row["salary"] for row in read_cleaned_rows(tables, "players")
    }
    rows = collect_records(missing_salary_imputation(spark, tables))
    assert sorted(row["row_id"] for row in rows) == sorted(salaries)
    for row in rows:
        salary = salaries[row["row_id"]]
        estimate = Decimal(str(row["predicted_salary"])).quantize(Decimal("0.01"))
        assert 0 < row["predicted_salary"] < math.inf
        assert (row["salary"], row["imputed"]) == (salary, salary is None)
        assert row["held_out"] == ((salary or 0) > 0 and row["row_id"] % 5 == 0)
        assert row["filled_salary"] == (estimate if salary is None else salary)


def test_salaries_are_imputed_without_training_rows(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        players=[make_player_row(5), make_player_row(6, salary=None, score=None)],
    )
    rows = collect_records(missing_salary_imputation(spark, tables))
    assert all(row["filled_salary"] > 0 for row in rows)


def test_segments_converge_to_compact_clusters(spark, tables):
    roster = read_cleaned_rows(tables, "players")
    valid_rows = [row for row in roster if is_complete(row, "market_value", "salary")]
    result = collect_records(player_segments(spark, tables))
    assert sorted(row["row_id"] for row in result) == sorted(
        row["row_id"] for row in valid_rows
    )
    if not valid_rows:
        return

    result_by_id = {row["row_id"]: row for row in result}
    segments = np.array([result_by_id[row["row_id"]]["segment"] for row in valid_rows])
    points = np.array(
        [
            [r["age"], r["score"], math.log(r["market_value"]), math.log(r["salary"])]
            for r in valid_rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment_ids = np.unique(segments)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in segment_ids]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_dist = distances[
        np.arange(len(points)), np.searchsorted(segment_ids, segments)
    ]

    assert set(segment_ids) <= set(range(8))
    assert [
        result_by_id[row["row_id"]]["distance"] for row in valid_rows
    ] == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist <= distances.min(axis=1)) >= 0.97
    assert (assigned_dist**2).sum() <= 0.3 * (points**2).sum()


def test_identical_players_form_one_segment(spark, tmp_path):
    tables = write_tables(
        tmp_path, players=[make_player_row(row_id) for row_id in range(30)]
    )
    assert to_multiset(player_segments(spark, tables), "segment", "distance") == {
        (0, 0.0): 30
    }
