"""End-to-end tests for every CLI command, using synthetic player data."""

import shutil

import pytest

from squadledger.cli import main
from squadledger.schemas import SALARY_UPDATES
from tests.support.by_hand import read_cleaned_rows
from tests.support.compare import assert_rows, get_file_mtimes
from tests.support.tables import (
    HEADER,
    make_player_row,
    write_text_file,
    update,
    write_report_inputs,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options):
        flags = [
            part
            for name, value in options.items()
            for part in (f"--{name}", str(value))
        ]
        status = main([*args, *flags], spark)
        return status, "".join(capsys.readouterr())

    return run_command


def test_list_prints_job_names_and_descriptions(run):
    status, output = run("list")
    assert status == 0
    assert "top_clubs_by_salary The clubs that spend most on salaries." in " ".join(
        output.split()
    )


def test_run_saves_full_result(spark, run, sample_tables, tmp_path):
    status, _ = run("run", "clean_players", tables=sample_tables, save=tmp_path)
    assert status == 0
    assert spark.read.parquet(str(tmp_path)).count() == len(
        read_cleaned_rows(sample_tables, "players")
    )


def test_run_rejects_output_option_for_job_without_sink(run, sample_tables, tmp_path):
    status, output = run("run", "clean_players", tables=sample_tables, output=tmp_path)
    assert status == 2 and "use --save" in output


@pytest.mark.parametrize("option", ["output", "save"])
def test_run_refuses_to_overwrite_input_tables(run, tmp_path, option):
    tables = write_tables(tmp_path / "tables")
    mtimes_before = get_file_mtimes(tmp_path)
    status, output = run(
        "run", "salary_history", tables=tables, **{option: tmp_path.as_uri()}
    )
    assert status == 2 and "would destroy the input" in output
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_run_validates_and_forwards_job_options(run, sample_tables, tmp_path):
    command = (
        "run",
        "top_clubs_by_value",
        "--tables",
        sample_tables,
        "--output",
        str(tmp_path),
    )
    status, output = run(*command, "--set", "seed", "1")
    assert status == 2 and "takes a whole number for: places" in output
    status, _ = run(*command, "--set", "places", "9")
    (file,) = tmp_path.glob("*.csv")
    assert status == 0 and file.read_bytes().count(b"\n") == 1 + 9


@pytest.mark.parametrize("ending", ["", ";", " ;\n"])
def test_sql_queries_roster_view(run, sample_tables, ending):
    status, output = run(
        "sql", f"SELECT count(*) FROM roster{ending}", tables=sample_tables
    )
    assert (
        status == 0 and f"{len(read_cleaned_rows(sample_tables, 'players'))}|" in output
    )


def test_sql_queries_merged_roster(run, tmp_path):
    rows = {"players": [make_player_row(1)], "salary_updates": [update(1, salary="€7")]}
    tables = write_tables(tmp_path / "tables", **rows)
    query = "SELECT salary FROM merged_roster WHERE player_name = 'anabel'"
    status, output = run("sql", query, tables=tables, merged=tmp_path / "merged")
    assert status == 0 and "7.00|" in output

    inputs = {
        k: path for k, path in write_report_inputs(tmp_path).items() if k != "revised"
    }
    status, output = run(
        "report", "--multiline", output=tmp_path / "out", sql=query, **inputs
    )
    assert status == 0 and "30000.00|" in output


@pytest.mark.parametrize(
    ("command", "unused"), [("report", "revised"), ("legacy-report", "updates")]
)
def test_report_commands(run, tmp_path, command, unused):
    inputs = {
        name: path
        for name, path in write_report_inputs(tmp_path).items()
        if name != unused
    }
    status, output = run(command, output=tmp_path / "out", **inputs)
    assert status == 0 and "America" in output

    status, output = run(
        command, "--label", "Club", "team", output=tmp_path / "out", **inputs
    )
    assert status == 2 and "lacks the required column(s) club" in output


def test_stream_processes_feed(run, sample_tables, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{sample_tables}/players.parquet", tmp_path / "feed")
    options = {"feed": tmp_path / "feed", "output": tmp_path / "out"}

    status, output = run("stream", "continent_export", **options)
    assert status == 2 and "needs --tables" in output
    status, _ = run("stream", "continent_export", tables=sample_tables, **options)
    assert status == 0 and (tmp_path / "out/roster/continent=EU").is_dir()


def test_stream_ingests_raw_roster_files(spark, run, tmp_path):
    options = {"feed": tmp_path / "feed", "output": tmp_path / "out", "format": "csv"}
    write_text_file(
        tmp_path / "feed/monday/rovers.csv",
        HEADER,
        "Ana,24,Norland,70,Rovers,€1M,€5K",
        "Bo",
    )
    assert run("stream", "file_ingest", **options)[0] == 0
    write_text_file(
        tmp_path / "feed/friday/rovers.csv",
        "Salary,Name,Nationality",
        "€6K,Ana,Norland",
    )
    assert run("stream", "file_ingest", **options)[0] == 0

    receipts_df = spark.read.parquet(str(tmp_path / "out/receipts/0*")).drop("file_id")
    assert_rows(
        receipts_df, [("rovers.csv", 2, 1, 1, 5_000), ("rovers.csv", 1, 1, 0, 6_000)]
    )


def test_stream_reads_csv_updates(run, tmp_path):
    line = '7,"Bel, Ana",24,Norland,70,Rovers,€1M,€5K,,2024-01-01T00:00:00Z'
    write_text_file(tmp_path / "feed/first.csv", ",".join(SALARY_UPDATES.names), line)
    options = {"feed": tmp_path / "feed", "output": tmp_path / "out", "format": "csv"}
    status, output = run("stream", "club_payroll", **options)
    assert status == 0 and "|rovers|1|5000.00|" in output.replace(" ", "")
