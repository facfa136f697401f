"""Streaming jobs interrupted mid-batch must produce the same results as a single batch run."""

from collections import Counter
from datetime import timedelta
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from squadledger.operators.cleaning import clean_rows
from squadledger.operators.file_lines import parse_data_lines, parse_valid_lines
from squadledger.operators.merge import merge_salaries
from squadledger.schemas import PLAYER_COLUMNS, PLAYER_KEY, TABLES
from squadledger.session import DEFAULT_SPARK_CONF
from squadledger.sources import tables as stored
from squadledger.sources.feeds import read_feed
from squadledger.streaming.feed_control import DailyUpdateTotals, UpdateDedup
from squadledger.streaming.players import ContinentExport, CountryLeaderboard
from squadledger.streaming.roster_files import FileIngest
from squadledger.streaming.salaries import ClubPayroll, SalaryUpsert
from tests.support.by_hand import (
    read_cleaned_rows,
    group_rows,
    read_continent_lookup,
    update_order,
)
from tests.support.compare import assert_rows, to_multiset, collect_records
from tests.support.settings import changed_settings
from tests.support.stops import stopped_at_commit
from tests.support.tables import make_timestamp, read_rows, to_arrow, update


@pytest.fixture
def feed(spark, messy_tables, tmp_path):
    """Stream a table from three files so that duplicates span batches and rows are out of order."""

    def create_stream(table_name):
        rows = read_rows(messy_tables, table_name)
        landing_dir = tmp_path / "feed"
        landing_dir.mkdir()
        for part in range(3):
            pq.write_table(
                to_arrow(rows[part::3], TABLES[table_name]),
                landing_dir / f"{part}.parquet",
            )
        return read_feed(spark, str(landing_dir), TABLES[table_name], files_per_batch=1)

    with changed_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield create_stream


@pytest.fixture
def restarted(spark, tmp_path):
    """Interrupt a job at a commit, restart it from its checkpoint and return the finished job."""

    def run_with_restart(job_class, stream, *job_args, commit, after=False):
        with stopped_at_commit(commit, after=after):
            job_class(spark, str(tmp_path / "out"), *job_args).catch_up(stream)
        job = job_class(spark, str(tmp_path / "out"), *job_args)
        job.catch_up(stream)
        return job

    return run_with_restart


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def total(rows, column):
    return sum(non_null_values(rows, column)) if non_null_values(rows, column) else None


def test_salary_upsert_matches_batch_merge(
    spark, messy_tables, tmp_path, feed, restarted
):
    players = stored.read_players(spark, messy_tables)
    SalaryUpsert(spark, str(tmp_path / "out")).start_from(players)
    job = restarted(SalaryUpsert, feed("salary_updates"), commit=2)

    updates = stored.read_salary_updates(spark, messy_tables)
    expected = to_multiset(
        merge_salaries(clean_rows(players), clean_rows(updates)),
        "row_id",
        *PLAYER_COLUMNS,
    )
    assert to_multiset(job.result().drop("update_id")) == expected

    job.roster.compact()
    job.store(
        job.prepare(updates.filter(F.col("issued_at") < make_timestamp(1))), batch_id=3
    )
    assert to_multiset(job.result().drop("update_id")) == expected


@pytest.mark.parametrize(
    ("settings", "after"), [({}, False), (DEFAULT_SPARK_CONF, True)]
)
def test_payroll_counts_each_player_once(
    spark, messy_tables, feed, restarted, settings, after
):
    with changed_settings(spark, settings):
        job = restarted(ClubPayroll, feed("salary_updates"), commit=2, after=after)
    rows_with_salary = [
        row
        for row in read_cleaned_rows(messy_tables, "salary_updates")
        if row["salary"] is not None
    ]
    latest_updates = [
        max(rows, key=update_order)
        for rows in group_rows(rows_with_salary, *PLAYER_KEY).values()
    ]
    rows_by_club = group_rows(latest_updates, "club")
    assert_rows(
        job.result(),
        [
            (club, len(rows), total(rows, "salary"))
            for club, rows in rows_by_club.items()
        ],
    )


def test_small_payroll_batch_updates_only_affected_state_rows(spark, tmp_path):
    schema = TABLES["salary_updates"]
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()
    job = ClubPayroll(spark, str(tmp_path / "out"))
    initial_updates = [update(n, player_name=f"Player {n}") for n in range(200)]
    for batch_name, rows in (
        ("all", initial_updates),
        ("one", [update(-1, 1, player_name="Player 7", club=None)]),
    ):
        pq.write_table(to_arrow(rows, schema), landing_dir / f"{batch_name}.parquet")
        query = job.start(read_feed(spark, str(landing_dir), schema))
        query.awaitTermination()

    (state_metrics,) = query.lastProgress["stateOperators"]
    assert (state_metrics["numRowsUpdated"], state_metrics["numRowsTotal"]) == (1, 200)
    assert_rows(job.result(), [("fcoré", 199, 199 * 5_000), (None, 1, 5_000)])


def test_payroll_state_rows_are_bounded_by_bucket_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("squadledger.streaming.job.STATE_BUCKETS", 4)
    schema = TABLES["salary_updates"]
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()
    initial_updates = [
        update(n, 5, player_name=f"Player {n}", club="A") for n in range(200)
    ]
    # Fifty players transfer twice within the batch, and every player gets a stale update.
    transfers = [
        update(1_000 * day + n, day, player_name=f"Player {n}", club=club, salary="€7K")
        for day, club, n_players in ((6, "B", 50), (7, "C", 50), (1, "D", 200))
        for n in range(n_players)
    ]
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for batch_name, rows in (("squad", initial_updates), ("moves", transfers)):
            pq.write_table(
                to_arrow(rows, schema), landing_dir / f"{batch_name}.parquet"
            )
            job = ClubPayroll(spark, str(tmp_path / "out"))
            query = job.start(read_feed(spark, str(landing_dir), schema))
            query.awaitTermination()

    (state_metrics,) = query.lastProgress["stateOperators"]
    assert (state_metrics["numRowsUpdated"], state_metrics["numRowsTotal"]) == (4, 4)
    assert_rows(job.result(), [("a", 150, 150 * 5_000), ("c", 50, 50 * 7_000)])


@pytest.mark.parametrize(
    ("settings", "after"), [({}, False), (DEFAULT_SPARK_CONF, True)]
)
def test_dedup_emits_each_change_exactly_once(
    spark, messy_tables, feed, restarted, settings, after
):
    with changed_settings(spark, settings):
        job = restarted(UpdateDedup, feed("salary_updates"), commit=2, after=after)
    input_by_key = group_rows(
        read_cleaned_rows(messy_tables, "salary_updates"), *PLAYER_COLUMNS, "issued_at"
    )
    output_by_key = group_rows(
        collect_records(job.result()), *PLAYER_COLUMNS, "issued_at"
    )
    assert output_by_key.keys() == input_by_key.keys()
    for dedup_key, (row,) in output_by_key.items():
        assert row["update_id"] in non_null_values(input_by_key[dedup_key], "update_id")


def test_late_and_undated_updates_are_quarantined(spark, messy_tables, feed, restarted):
    countries = stored.read_countries(spark, messy_tables)
    continent_lookup = read_continent_lookup(messy_tables)
    job = restarted(DailyUpdateTotals, feed("salary_updates"), countries, commit=4)

    dated_rows, expected_quarantine = [], []
    for row, *_ in group_rows(
        read_cleaned_rows(messy_tables, "salary_updates"), "update_id"
    ).values():
        if row["issued_at"] is None:
            expected_quarantine.append((row["update_id"], "undated"))
            continue
        continent = continent_lookup.get(row["nationality"])
        continent_group = "America" if continent in ("SA", "NA") else continent
        is_late = row["received_at"] - row["issued_at"] > timedelta(days=7)
        dated_rows.append(
            row
            | {
                "day": row["issued_at"].date(),
                "group": continent_group,
                "is_late": is_late,
            }
        )
        expected_quarantine += [(row["update_id"], "late")] * is_late

    daily_groups = {
        key: group_rows(rows, "is_late")
        for key, rows in group_rows(dated_rows, "day", "group").items()
    }
    assert_rows(
        job.result(),
        [
            (*key, len(d[False]), len(d[True]), total(d[False], "salary"))
            for key, d in daily_groups.items()
        ],
    )
    assert_rows(job.set_aside.read().select("update_id", "timing"), expected_quarantine)


def test_continent_export_ignores_replayed_batch(spark, messy_tables, tmp_path, feed):
    countries = stored.read_countries(spark, messy_tables)
    stream = feed("players")
    ContinentExport(spark, str(tmp_path / "out"), countries).catch_up(stream)
    # Simulate a failure between writing the last batch and committing it to the checkpoint.
    for commit_file in ("2", ".2.crc"):
        (tmp_path / "out/_checkpoint/commits" / commit_file).unlink()
    result = ContinentExport(spark, str(tmp_path / "out"), countries).catch_up(stream)

    continent_lookup = read_continent_lookup(messy_tables)
    expected = [
        (
            row["row_id"],
            *[row[column] for column in PLAYER_COLUMNS],
            continent_lookup.get(row["nationality"]),
        )
        for row in read_cleaned_rows(messy_tables, "players")
    ]
    assert_rows(result, expected)
    assert len(list(tmp_path.glob("out/roster/continent=*"))) == len(
        {row[-1] for row in expected}
    )


def test_leaderboard_ranks_countries_and_publishes_top_three(
    spark, messy_tables, tmp_path, feed, restarted
):
    job = restarted(CountryLeaderboard, feed("players"), commit=2, after=True)
    rows_by_country = group_rows(
        read_cleaned_rows(messy_tables, "players"), "nationality"
    )
    totals = {
        name: total(rows, "market_value") for name, rows in rows_by_country.items()
    }
    expected_order = sorted(
        totals, key=lambda name: (totals[name] is None, -(totals[name] or 0), name)
    )

    leaderboard = sorted(collect_records(job.result()), key=lambda row: row["place"])
    assert [(row["place"], row["nationality"]) for row in leaderboard] == list(
        enumerate(expected_order, 1)
    )
    for row in leaderboard:
        rows = rows_by_country[row["nationality"]]
        assert (row["n_rows"], row["total_value"]) == (
            len(rows),
            totals[row["nationality"]],
        )
        assert row["max_value"] == max(
            non_null_values(rows, "market_value"), default=None
        )
        assert row["mean_score"] == pytest.approx(mean(non_null_values(rows, "score")))

    published = spark.read.csv(str(tmp_path / "out/top_countries"), header=True).fillna(
        ""
    )
    assert [row.nationality for row in published.collect()] == expected_order[:3]


def test_file_ingest_reconciles_all_lines_and_files(
    spark, messy_tables, feed, restarted
):
    job = restarted(FileIngest, feed("roster_files"), commit=5)
    files = stored.read_roster_files(spark, messy_tables)
    roster = job.roster.read()
    quarantine = job.quarantine.read()
    assert to_multiset(roster) == to_multiset(parse_valid_lines(files), *roster.columns)
    line_key = ("file_id", "line_no")
    assert to_multiset(roster, *line_key) + to_multiset(
        quarantine, *line_key
    ) == to_multiset(parse_data_lines(files), *line_key)

    loaded_by_file = group_rows(collect_records(roster), "file_id")
    rejected_counts = Counter(row["file_id"] for row in collect_records(quarantine))
    expected = []
    for file in read_rows(messy_tables, "roster_files"):
        lines = loaded_by_file[file["file_id"]]
        n_rejected = rejected_counts[file["file_id"]]
        counts = len(lines) + n_rejected, len(lines), n_rejected
        expected.append(
            (file["file_id"], file["file_name"], *counts, total(lines, "salary"))
        )
    assert_rows(job.result(), expected)
