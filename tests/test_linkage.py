"""Test record linkage on synthetic players, with the ground truth withheld from the model."""

import random
from decimal import Decimal
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from squadledger.operators.similarity import CROWD_SIZE
from squadledger.plans.matching.candidates import COMPARISON_COLUMNS
from squadledger.plans.matching.linkage import (
    link_records,
    probabilistic_player_linkage,
)
from squadledger.schemas import ENRICHED_ROSTER, MERGE_KEY
from tests.support.by_hand import read_cleaned_rows, group_rows
from tests.support.compare import collect_records
from tests.support.tables import frame

FIELD_CHANGE_RATES = {"age": 0.3, "club": 0.1, "score": 0.2, "market_value": 0.25}


def get_merge_key(row):
    return tuple(row[name] for name in MERGE_KEY)


@pytest.fixture(scope="module")
def world(spark):
    """Link a revised export to a roster in which about a third of players are named "trialist".

    Return the roster, ground-truth row IDs by merge key, predicted links and fitted model.
    """
    rng = random.Random(5)

    def make_random_player():
        name = "".join(rng.choices(ascii_lowercase, k=9))
        return {
            "player_name": rng.choice([name, name, "trialist"]),
            "nationality": rng.choice(["norland", "sudavia"]),
            "age": rng.randint(17, 36),
            "club": f"club{rng.randint(1, 150)}",
            "score": rng.choice([None, *range(50, 90)]),
            "market_value": Decimal(rng.randint(1, 80) * 25_000),
        }

    roster = [make_random_player() | {"row_id": row_id} for row_id in range(3_000)]
    revised = [make_random_player() | {"row_id": None} for _ in range(600)]
    for row in rng.sample(roster, 2_400):
        new_values = make_random_player()
        revised_row = row | {
            field: new_values[field]
            for field, rate in FIELD_CHANGE_RATES.items()
            if rng.random() < rate
        }
        if rng.random() < 0.08:
            revised_row["player_name"] = row["player_name"][1:]
        revised.append(revised_row)

    links_df, model = link_records(
        frame(spark, revised, ENRICHED_ROSTER).drop("row_id"),
        frame(spark, roster, ENRICHED_ROSTER),
    )
    return (
        roster,
        {get_merge_key(row): row["row_id"] for row in revised},
        collect_records(links_df),
        model,
    )


def test_likely_links_have_high_precision_and_recall(world):
    _, ground_truth, links, _ = world
    likely_links = [link for link in links if link["match_probability"] > 0.5]
    n_correct = sum(
        link["row_id"] == ground_truth[get_merge_key(link)] for link in likely_links
    )
    assert n_correct / len(likely_links) > 0.97
    assert n_correct / sum(row_id is not None for row_id in ground_truth.values()) > 0.9


def test_match_probabilities_sum_to_correct_link_count(world):
    _, ground_truth, links, _ = world
    matched_links = [link for link in links if link["row_id"] is not None]
    n_correct = sum(
        link["row_id"] == ground_truth[get_merge_key(link)] for link in matched_links
    )
    assert sum(link["match_probability"] for link in links) == pytest.approx(
        n_correct, rel=0.03
    )


def test_model_recovers_field_change_rates(world):
    *_, model = world
    assert model.known_share == pytest.approx(0.8, abs=0.05)
    for field, rate in FIELD_CHANGE_RATES.items():
        assert model.if_same_person[field] == pytest.approx(1 - rate, abs=0.05)
    assert (
        model.weights("club")[0] > model.weights("age")[0] > 0 > model.weights("age")[1]
    )


def test_best_same_name_candidate_matches_brute_force(world):
    roster, _, links, model = world
    blocks = group_rows(roster, "player_name", "nationality")

    def compute_match_cost(link, candidate):
        non_null_fields = [
            field
            for field in COMPARISON_COLUMNS
            if None not in (link[field], candidate[field])
        ]
        return -sum(
            model.weights(field)[link[field] != candidate[field]]
            for field in non_null_fields
        )

    for link in (link for link in links if link["player_name"] == "trialist"):
        min_cost = min(
            compute_match_cost(link, candidate)
            for candidate in blocks["trialist", link["nationality"]]
        )
        assert compute_match_cost(link, roster[link["row_id"]]) == pytest.approx(
            min_cost
        )


def make_teammate(row_id, name, age, score, value_millions):
    attributes = {
        "age": age,
        "score": score,
        "market_value": Decimal(value_millions * 10**6),
    }
    return {
        "row_id": row_id,
        "player_name": name,
        "nationality": "norland",
        "club": "a",
    } | attributes


def link_single_record(spark, record, roster):
    revised_df = frame(spark, [record], ENRICHED_ROSTER).drop("row_id")
    (link,) = collect_records(
        link_records(revised_df, frame(spark, roster, ENRICHED_ROSTER))[0]
    )
    return link


@pytest.mark.parametrize("misspelt", ["analuy", "analux"])
def test_fuzzy_name_match_prefers_candidate_with_matching_fields(spark, misspelt):
    roster = [
        make_teammate(1, "analux", 30, 60, 1),
        make_teammate(2, "analuz", 20, 80, 5),
    ]
    link = link_single_record(spark, make_teammate(None, misspelt, 20, 80, 5), roster)
    assert (link["row_id"], link["name_level"]) == (2, "near") and link[
        "match_probability"
    ] > 0.5


def test_links_correct_records_in_large_block_of_similar_names(spark):
    def make_block(start_code_point):
        return [
            make_teammate(n, f"ab{chr(start_code_point + n)}", n, n, n)
            for n in range(3 * CROWD_SIZE)
        ]

    revised_df, roster_df = (
        frame(spark, make_block(start), ENRICHED_ROSTER) for start in (0x4E00, 0x5E00)
    )
    links = collect_records(link_records(revised_df.drop("row_id"), roster_df)[0])
    assert [link["row_id"] for link in links] == [link["age"] for link in links]


def test_unchanged_records_are_materialized_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("squadledger.workspace.shared_folder", lambda _: str(tmp_path))
    roster_df = frame(
        spark,
        [make_teammate(n, f"name{n}", n, 60, 1) for n in range(300)],
        ENRICHED_ROSTER,
    )
    links = collect_records(link_records(roster_df.drop("row_id"), roster_df)[0])
    assert sorted((link["row_id"], link["age"]) for link in links) == [
        (n, n) for n in range(300)
    ]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 300
    )


def test_returns_one_row_per_distinct_revised_record(spark, tables):
    rows_by_key = group_rows(read_cleaned_rows(tables, "revised_players"), *MERGE_KEY)
    links = collect_records(probabilistic_player_linkage(spark, tables))
    assert len(links) == len(rows_by_key)
    for link in links:
        assert link["n_copies"] == len(rows_by_key[get_merge_key(link)])
        assert 0 <= link["match_probability"] <= 1
        assert (link["row_id"] is None) == (link["match_probability"] == 0)
