"""End-to-end tests of both player reports, using synthetic files small enough to verify by hand."""

import pytest

from squadledger.locations import OutputOverlapsInputError
from squadledger.plans.reports import player_report
from squadledger.plans.reports.headlines import HEADLINES
from squadledger.plans.reports.legacy_report import (
    LEGACY_VIEW,
    export_by_continent,
    export_revised_merge,
    run_legacy_report,
)
from squadledger.plans.reports.master_roster import master_roster_build
from squadledger.plans.reports.merged_roster import MERGED_VIEW
from squadledger.sources.csv_files import MissingColumnsError
from squadledger.sources.csv_inputs import read_countries_csv, read_players_csv
from tests.support.compare import assert_rows, to_multiset, get_file_mtimes
from tests.support.stops import SimulatedStop, stop
from tests.support.tables import (
    HEADER,
    make_player_fields,
    make_player_row,
    make_roster_file,
    write_text_file,
    update,
    write_report_inputs,
    write_tables,
)


@pytest.fixture
def inputs(tmp_path):
    return write_report_inputs(tmp_path)


@pytest.fixture
def run_report(spark, inputs, tmp_path):
    def run(**options):
        sources = inputs["players"], inputs["countries"], inputs["updates"]
        outputs = [
            str(tmp_path / "out" / name) for name in ("roster", "rankings", "audit")
        ]
        return player_report.run_player_report(spark, *sources, *outputs, **options)

    return run


EXPECTED_RANKINGS = [
    ("top_countries", 1, "sudavia", 40_000.0),
    ("top_countries", 2, "norland", 32_000.0),
    ("top_countries", 3, "atlantis", 7_000.0),
    ("top_club", 1, "fcoré", 11_500_000.0),
    ("top_clubs", 1, "rovers", 42_000.0),
    ("top_clubs", 2, "fcoré", 30_000.0),
    ("top_clubs", 3, None, 7_000.0),
    ("best_continent", 1, "America", 90.0),
]


def read_single_file(directory):
    (file,) = directory.glob("*.csv")
    return file.read_text(encoding="utf-8").splitlines()


def test_report_writes_roster_rankings_and_audit(spark, run_report, tmp_path):
    spark.catalog.clearCache()
    assert_rows(run_report(), EXPECTED_RANKINGS)

    out_dir = tmp_path / "out"
    assert len(list(out_dir.glob("roster/continent=*"))) == 3
    assert read_single_file(out_dir / "rankings/top_club") == [
        "place,club,worth",
        "1,fcoré,11500000.00",
    ]
    assert read_single_file(out_dir / "audit") == [
        "source,n_rows,n_dropped,n_unreadable_market_value,n_unreadable_salary"
        ",n_unreadable_update_id,n_unreadable_issued_at",
        "players,5,1,0,1,0,0",
        "salary_updates,5,0,0,1,0,0",
    ]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_merged_roster_preserves_extra_columns_in_view_and_output(
    spark, run_report, tmp_path
):
    player_line = "Ana Bel,24,Norland,70,FC Oré,€2.5M,€5K"
    write_text_file(
        tmp_path / "players.csv",
        f"{HEADER},Shirt No.,outcome,Continent",
        f"{player_line},9,a B,Mu",
    )
    run_report()
    columns = "salary, `Shirt No.`, outcome, listed_Continent, continent"
    result = spark.sql(
        f"SELECT {columns} FROM {MERGED_VIEW} WHERE nationality = 'norland';"
    )
    assert_rows(
        result, [(30_000, "9", "aB", "Mu", "EU"), (2_000, None, None, None, "EU")]
    )
    assert "Shirt No." in spark.read.parquet(str(tmp_path / "out/roster")).columns


def test_audit_counts_unparseable_ids_and_timestamps(run_report, tmp_path):
    prefixes = ["1,2024-03-01", "2,last Tuesday", "3,", "four,31/02/2024"]
    lines = [f"{prefix},Cy,28,Sudavia,90,Rovers,€10M,€4K" for prefix in prefixes]
    write_text_file(tmp_path / "updates.csv", f"update_id,issued_at,{HEADER}", *lines)
    run_report()
    assert read_single_file(tmp_path / "out/audit")[-1] == "salary_updates,4,0,0,0,1,2"


def test_master_roster_coalesces_fields_by_source_priority(spark, tmp_path):
    tables = write_tables(
        tmp_path / "tables",
        salary_updates=[update(1, age="25", score=None, club=None, salary="N/A")],
        revised_players=[
            make_player_fields(score=s, club=None, salary=None) for s in ("72", "71")
        ],
        roster_files=[
            make_roster_file(1, HEADER, "Ana Bel,24,Norland,70,Rovers,€1M,€6K")
        ],
        players=[
            make_player_row(1, positions="C B"),
            make_player_row(2),
            make_player_row(3, player_name="Bo", salary=None),
        ],
        countries=[("EU'", "Norland")],
    )
    expected = [
        (
            "anabel",
            25,
            "norland",
            72,
            "rovers",
            1e6,
            6_000,
            "CB",
            None,
            "EU",
            "roster_files",
            4,
        ),
        ("bo", 24, "norland", 70, "fcoré", 1e6, None, None, None, "EU", None, 0),
    ]
    assert_rows(master_roster_build(spark, tables, str(tmp_path / "out")), expected)
    assert [partition.name for partition in tmp_path.glob("out/continent=*")] == [
        "continent=EU"
    ]


def test_restart_does_not_rewrite_completed_roster(run_report, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(player_report, "publish_headlines", stop)
        run_report()
    roster_mtimes = get_file_mtimes(tmp_path / "out/roster")

    assert_rows(run_report(), EXPECTED_RANKINGS)
    assert get_file_mtimes(tmp_path / "out/roster") == roster_mtimes


def test_changed_input_reruns_completed_stages(run_report, tmp_path):
    run_report(undated_updates=True)
    write_text_file(tmp_path / "updates.csv", HEADER, "Di,19,Atlantis,60,,€1M,€1M")
    assert ("top_countries", 1, "atlantis", 1e6) in to_multiset(
        run_report(undated_updates=True)
    )


@pytest.mark.parametrize(
    ("name", "line", "missing"),
    [
        ("players", "Name,Age,Nationality,Overall Score,Club,Value", "salary"),
        ("countries", "EU'", "country"),
        ("updates", HEADER, "update_id, issued_at"),
    ],
)
def test_missing_column_fails_before_any_write(
    run_report, tmp_path, name, line, missing
):
    write_text_file(tmp_path / f"{name}.csv", line)
    with pytest.raises(MissingColumnsError, match=rf"{name}\.csv lacks .* {missing};"):
        run_report()
    assert not (tmp_path / "out").exists()


def test_legacy_report_duplicates_players_and_drops_decimal_points(
    spark, inputs, tmp_path
):
    out_dir = tmp_path / "out"
    stale_file = write_text_file(
        out_dir / "enriched/continent=XX/old.csv", "left by an earlier run"
    )
    outputs = [(out_dir / name).as_uri() for name in ("enriched", "merged", "rankings")]
    sources = inputs["players"], inputs["countries"], inputs["revised"]
    expected = [
        ("top_countries", 1, "norland", 34e6),
        ("top_countries", 2, "sudavia", 20e6),
        ("top_countries", 3, "atlantis", 2e6),
        ("top_club", 1, "fcoré", 25e6),
        ("top_clubs", 1, "fcoré", 34e6),
        ("top_clubs", 2, "rovers", 20e6),
        ("top_clubs", 3, None, 2e6),
        ("best_continent", 1, "America", 90.0),
    ]
    assert_rows(run_legacy_report(spark, *sources, *outputs), expected)

    assert stale_file not in get_file_mtimes(out_dir)
    assert all(
        read_single_file(out_dir / "rankings" / name)[0].startswith("place,")
        for name in HEADLINES
    )
    revised = spark.sql(
        f"SELECT salary FROM {LEGACY_VIEW} WHERE player_name = 'anabel';"
    )
    assert_rows(revised, [(8_000,)])


def test_export_can_be_reused_as_revised_input(spark, inputs, tmp_path):
    export_path = str(tmp_path / "export")
    exported = export_by_continent(
        spark, inputs["players"], inputs["countries"], export_path
    )
    assert to_multiset(exported, "continent") == {("EU'",): 2, ("SA'",): 2, (None,): 2}

    players = read_players_csv(spark, inputs["players"])
    countries = read_countries_csv(spark, inputs["countries"])
    with pytest.raises(OutputOverlapsInputError):
        export_revised_merge(players, countries, export_path, f"{export_path}/")
    merged = export_revised_merge(
        players, countries, export_path, str(tmp_path / "merged")
    )
    expected_counts = {("Ana Bel",): 1, ("Bo",): 2, ("Cy",): 4, ("Di",): 2, (None,): 2}
    assert to_multiset(merged, "player_name") == expected_counts
