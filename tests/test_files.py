"""Tests for CSV sources and file sinks. The malformed inputs are synthetic."""

import random

import pytest

from squadledger import schemas
from squadledger.operators.file_lines import parse_data_lines
from squadledger.sinks.files import publish_csv, write_csv
from squadledger.sources import csv_files
from squadledger.sources.csv_inputs import (
    read_countries_csv,
    read_players_csv,
    read_updates_csv,
)
from squadledger.sources.csv_records import MalformedCsvError
from squadledger.sources.feeds import read_csv_feed
from squadledger.sources.tables import read_roster_files, read_salary_updates
from tests.support.compare import assert_rows, to_multiset, max_partition_share
from tests.support.settings import changed_settings
from tests.support.tables import HEADER, frame, make_roster_file, write_text_file


@pytest.mark.parametrize("partition_by", [None, "continent"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, partition_by):
    rng = random.Random(1)

    def make_random_text():
        tokens = [*'ab ,,""\\\\\t\n\r#\'é🥅\0﻿ ', "\r\n", "null"]
        return "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None

    continents = [None, "EU'", " NA' ", "a/b=%", "007"]
    rows = [
        (
            make_random_text(),
            make_random_text(),
            make_random_text(),
            rng.choice(continents),
        )
        for _ in range(20_000)
    ]
    df = frame(
        spark, rows, "first string, middle string, last string, continent string"
    )
    write_csv(df, str(tmp_path), partition_by=partition_by)
    assert_rows(csv_files.read_csv_output(spark, str(tmp_path), df.schema), rows)
    if not partition_by:
        assert_rows(
            csv_files.read_csv_by_header(spark, str(tmp_path), multiline=True), rows
        )


def test_single_line_text_round_trips_without_multiline_mode(spark, tmp_path):
    rng = random.Random(2)

    def make_random_text():
        return (
            "".join(rng.choices('ab ,,""\\\\\t#\'é🥅\x85\u2028', k=rng.randint(0, 5)))
            or None
        )

    rows = [
        (make_random_text(), make_random_text(), make_random_text())
        for _ in range(20_000)
    ]
    write_csv(
        frame(spark, rows, "first string, middle string, last string"), str(tmp_path)
    )
    assert_rows(csv_files.read_csv_by_header(spark, str(tmp_path)), rows)


def test_timestamps_keep_microseconds_regardless_of_time_zone(
    spark, cluster_like, messy_tables, tmp_path
):
    updates_df = read_salary_updates(spark, messy_tables)
    write_csv(updates_df, str(tmp_path))
    columns = ("update_id", "issued_at", "received_at")
    reloaded_df = read_updates_csv(spark, str(tmp_path), multiline=True)
    assert to_multiset(reloaded_df, *columns) == to_multiset(updates_df, *columns)


def test_report_is_single_file_and_distinguishes_empty_string_from_null(
    spark, tmp_path
):
    rows = [(1, "a,b"), (2, ""), (3, None)]
    report_df = frame(spark, rows, "place int, club string").orderBy("place").limit(3)
    assert_rows(publish_csv(report_df, str(tmp_path)), rows)
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().splitlines() == ["place,club", '1,"a,b"', '2,""', "3,"]


def test_rerun_overwrites_all_partitions(spark, cluster_like, tmp_path):
    for rows in ([(1, "EU"), (2, "AS")], [(3, "EU"), (4, None)]):
        df = frame(spark, rows, "id int, continent string")
        write_csv(df, str(tmp_path), partition_by="continent")
    partition_dirs = sorted(path.name for path in tmp_path.glob("continent=*"))
    assert partition_dirs == ["continent=EU", "continent=__HIVE_DEFAULT_PARTITION__"]
    assert_rows(csv_files.read_csv_output(spark, str(tmp_path), df.schema), rows)


def test_maps_columns_by_header_and_keeps_extra_columns(spark, tmp_path):
    path = write_text_file(
        tmp_path / "players.csv",
        "﻿Salary, NAME ,Shirt No.,Age,Nationality,Our Rating,Club,Value\r",
        '€5K," Bel, Ana",9,,Norland,70,"",€1M\r',
    )
    players_df = read_players_csv(spark, path, {"Our Rating": "score"})
    assert players_df.columns == ["row_id", *schemas.PLAYER_COLUMNS, "Shirt No."]
    expected = (None, " Bel, Ana", None, "Norland", "70", None, "€1M", "€5K", "9")
    assert_rows(players_df, [expected])


def test_uses_first_header_when_two_map_to_same_column(spark, tmp_path):
    path = write_text_file(
        tmp_path / "players.csv", f"{HEADER},player_name", "Ana,1,N,2,C,3,4,Other"
    )
    assert_rows(read_players_csv(spark, path).select("player_name"), [("Ana",)])


def test_unknown_score_header_requires_explicit_mapping(spark, tmp_path):
    header = HEADER.replace("Overall", "Injury")
    path = write_text_file(
        tmp_path / "one.csv", header, "Ana,24,Norland,70,Rovers,€1M,€5K"
    )
    with pytest.raises(csv_files.MissingColumnsError, match="score"):
        read_players_csv(spark, path)
    assert_rows(
        read_players_csv(spark, path, {"Injury Score": "score"}).select("score"),
        [("70",)],
    )


def test_columns_default_to_string_without_schema(spark, tmp_path):
    df = csv_files.read_csv_by_header(
        spark, write_text_file(tmp_path / "a.csv", "Name,Age", "Ana,24")
    )
    assert df.dtypes == [("Name", "string"), ("Age", "string")]


def test_part_file_with_mismatched_header_fails_scan(spark, tmp_path):
    write_text_file(tmp_path / "one.csv", "Name,Age", "Ana,24")
    write_text_file(tmp_path / "other.csv", "Age,Name", "31,Bo")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv_by_header(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("ending", ["", "\r"])
def test_lookup_skips_blank_lines_and_keeps_quoted_commas(
    spark, tmp_path, multiline, ending
):
    lines = [" ", "\t", "", "EU',Norland", "  ", "", 'AS\',"Ostia, Upper"', " ,", ","]
    path = write_text_file(tmp_path / "lookup.csv", *[line + ending for line in lines])
    countries_df = read_countries_csv(spark, path, multiline=multiline)
    assert_rows(
        countries_df,
        [("EU'", "Norland"), ("AS'", "Ostia, Upper"), (" ", None), (None, None)],
    )
    assert countries_df.count() == 4


@pytest.mark.parametrize(
    "first", [("EU\n", "Norland"), ("EU'", "Aland\r"), ("\r\n", "Norland")]
)
def test_lookup_allows_multiline_value_in_first_record(spark, tmp_path, first):
    path = write_text_file(
        tmp_path / "lookup.csv", '"{}","{}"'.format(*first), "EU',Spain", "SA',Peru"
    )
    countries_df = read_countries_csv(spark, path, multiline=True)
    assert_rows(countries_df, [first, ("EU'", "Spain"), ("SA'", "Peru")])


def test_infers_types_for_positional_columns(spark, tmp_path):
    path = write_text_file(tmp_path / "bare.csv", "Ana,24", "Bo,31")
    assert csv_files.read_csv_by_position(spark, path).dtypes == [
        ("_c0", "string"),
        ("_c1", "int"),
    ]
    assert csv_files.read_csv_by_position(spark, path, ["name", "age"]).columns == [
        "name",
        "age",
    ]


def roster_lines(ending=""):
    return [
        f"Player {number},24,Norland,70,Rovers,€1M,€1K{ending}" for number in range(100)
    ]


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    ("of_header", "of_rows"), [("\r", ""), ("", "\r"), ("\r", "\r")]
)
def test_mixed_line_endings_do_not_drop_rows(
    spark, tmp_path, multiline, of_header, of_rows
):
    path = write_text_file(
        tmp_path / "players.csv", HEADER + of_header, *roster_lines(of_rows)
    )
    assert to_multiset(
        read_players_csv(spark, path, multiline=multiline), "salary"
    ) == {("€1K",): 100}


@pytest.mark.parametrize(
    "cut", ['Bo,31,Norland,70,"cut, here', 'Bo,31,Norland,70,Rovers,€1M,"€1K']
)
def test_unclosed_quote_affects_one_line_or_raises_in_multiline_mode(
    spark, tmp_path, cut
):
    lines = roster_lines()
    path = write_text_file(tmp_path / "players.csv", HEADER, lines[0], cut, *lines[2:])
    assert len(to_multiset(read_players_csv(spark, path), "player_name")) == 100
    with pytest.raises(MalformedCsvError, match="players.csv has an unclosed quote"):
        read_players_csv(spark, path, multiline=True)


@pytest.mark.parametrize("damaged", ['Bo,31,Norland,70,Rovers,€1M,"€1K', "Bo,31"])
def test_two_unclosed_quotes_or_short_records_fail_multiline_scan(
    spark, tmp_path, damaged
):
    path = write_text_file(
        tmp_path / "players.csv", HEADER, *[*roster_lines(), damaged] * 2
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|wrong number of fields"):
        read_players_csv(spark, path, multiline=True).select("age").collect()


def test_parsed_rows_are_independent_of_input_splits(spark, tmp_path):
    raw_notes = ["plain\r", '"a, \\"b\\""', '"cut, here\r\n  ']
    lines = [f"{number},{raw_notes[number % 3]}" for number in range(3_000)]
    path = write_text_file(tmp_path / "large.csv", "id,note\r", *lines)
    expected = [(str(n), ["plain", 'a, "b"', "cut, here"][n % 3]) for n in range(3_000)]
    assert_rows(csv_files.read_csv_by_header(spark, path), expected)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = csv_files.read_csv_by_header(spark, path)
        assert max_partition_share(df) < 0.1
        assert_rows(df, expected)


def test_csv_feed_keeps_rows_with_mixed_line_endings_or_unclosed_quotes(
    spark, tmp_path
):
    lines = ['EU,"cut', "AS,Ostia\r", " ", "SA,Vel"]
    write_text_file(tmp_path / "feed/a.csv", "continent,country\r", *lines)
    writer = read_csv_feed(spark, str(tmp_path / "feed"), schemas.COUNTRIES).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    expected = [("EU", "cut"), ("AS", "Ostia"), ("SA", "Vel")]
    assert_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_parsed_roster_lines_are_independent_of_block_size(spark, messy_tables):
    files_df = read_roster_files(spark, messy_tables)
    small_blocks_df = parse_data_lines(files_df, block_lines=2)
    default_blocks_df = parse_data_lines(files_df)
    assert to_multiset(small_blocks_df.drop("fields")) == to_multiset(
        default_blocks_df.drop("fields")
    )


def test_large_roster_file_is_parsed_across_partitions(spark, cluster_like):
    files_df = frame(
        spark,
        [make_roster_file(1, HEADER, *roster_lines() * 400)],
        schemas.ROSTER_FILES,
    )
    assert max_partition_share(parse_data_lines(files_df)) < 0.3
