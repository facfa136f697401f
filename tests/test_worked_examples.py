"""Tests for jobs on small synthetic datasets with manually calculated expected results."""

import pytest

from squadledger.plans.changes.payrolls import payroll_restatements
from squadledger.plans.quality.drift import roster_distribution_drift
from squadledger.plans.rankings.corrected import corrected_club_payrolls
from squadledger.plans.rankings.spread import club_pay_inequality
from tests.support.compare import assert_rows, collect_records
from tests.support.tables import (
    make_timestamp,
    make_player_fields,
    make_player_row,
    update,
    write_tables,
)


def test_late_transfer_restates_both_clubs_for_months_before_arrival(spark, tmp_path):
    january = make_timestamp(0).date()
    february = make_timestamp(31).date()
    march_arrival = make_timestamp(65)
    tables = write_tables(
        tmp_path,
        players=[make_player_row(1), make_player_row(2, player_name="Bo")],
        salary_updates=[
            update(1, day=20, club="Rovers", salary="€8K", received_at=march_arrival),
            update(
                2, day=30, player_name="Bo", salary="€6K", received_at=march_arrival
            ),
            update(3, day=40, player_name="Bo", salary="€7K"),
        ],
    )
    expected = [
        (january, "fcoré", 2, -1, -5_000 + 1_000),
        (january, "rovers", 1, 1, 8_000),
        (february, "fcoré", 1, -1, -5_000),
        (february, "rovers", 1, 1, 8_000),
    ]
    assert_rows(payroll_restatements(spark, tables), expected)


def test_missing_unit_suffix_causes_drift_only_in_affected_column(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        players=[make_player_row(1), make_player_row(2)],
        revised_players=[make_player_fields(salary="€5")] * 3 + [make_player_fields()],
    )
    drift = roster_distribution_drift(spark, tables)
    assert drift.count() == 6
    assert_rows(drift.filter("distance > 0"), [("salary", 2, 1, 0, 0.75, "10^0", 0.75)])


def test_gini_coefficient_is_half_the_relative_mean_absolute_difference(
    spark, tmp_path
):
    salaries_by_club = {"even": [5, 5, 5], "starry": [1, 1, 2, 96], "lone": [7]}
    club_salary_pairs = [
        (club, salary)
        for club, salaries in salaries_by_club.items()
        for salary in [*salaries, 0]
    ]
    roster = [
        make_player_row(n, club=club, salary=f"€{salary}")
        for n, (club, salary) in enumerate(club_salary_pairs)
    ]
    club_stats = collect_records(
        club_pay_inequality(spark, write_tables(tmp_path, players=roster))
    )

    def compute_gini(salaries):
        return sum(abs(a - b) for a in salaries for b in salaries) / (
            2 * len(salaries) * sum(salaries)
        )

    expected = {
        club: compute_gini(salaries) for club, salaries in salaries_by_club.items()
    }
    assert {row["club"]: row["gini"] for row in club_stats} == pytest.approx(expected)


def test_correcting_unit_error_duplicate_and_typo_swaps_club_ranks(spark, tmp_path):
    roster = [
        make_player_row(n, player_name=f"Rover {n}", club="Rovers") for n in range(10)
    ]
    roster += [
        make_player_row(10, club="Roverz"),
        make_player_row(11, salary="€4K"),
        make_player_row(12, salary="€6M"),
    ]
    expected = [
        ("fcoré", 6_004_000, 0, -4_000, -5_994_000, 6_000, 1, 2),
        ("rovers", 50_000, 5_000, 0, 0, 55_000, 2, 1),
        ("roverz", 5_000, -5_000, 0, 0, 0, 3, 3),
    ]
    assert_rows(
        corrected_club_payrolls(spark, write_tables(tmp_path, players=roster)), expected
    )
