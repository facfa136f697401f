"""Test the persisted outputs of the batch jobs and their recovery after an interruption."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from squadledger import schemas, workspace
from squadledger.definitions import load_sql_definition
from squadledger.operators.reducing import keep_last
from squadledger.plans.changes.salary_table import SalaryTable, incremental_salary_merge
from squadledger.plans.ingest import parsing
from squadledger.plans.ingest.file_loading import FileRoster, csv_incremental_load
from squadledger.plans.quality.validation import player_validation
from squadledger.plans.rankings.top_lists import top_clubs_by_value
from squadledger.plans.reports import partitions
from squadledger.sinks.batch_table import BatchTable
from squadledger.sources.tables import read_countries, read_players
from squadledger.workspace import materialize, scratch_space, shared_folder
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    to_multiset,
    get_file_mtimes,
)
from tests.support.settings import changed_settings
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    HEADER,
    frame,
    make_player_fields,
    make_player_row,
    make_roster_file,
    update,
    write_tables,
)


def test_validation_accepts_or_quarantines_every_row_unchanged(
    spark, messy_tables, tmp_path
):
    violations = player_validation(spark, messy_tables, str(tmp_path))
    accepted, quarantined = (
        spark.read.parquet(str(tmp_path / n)) for n in ("accepted", "quarantine")
    )
    assert to_multiset(accepted) + to_multiset(
        quarantined.drop("faults")
    ) == to_multiset(read_players(spark, messy_tables))
    assert (
        to_multiset(quarantined, "row_id").keys()
        == to_multiset(violations, "row_id").keys()
    )


def test_every_data_line_is_valid_or_quarantined(spark, messy_tables, tmp_path):
    def get_line_keys(df):
        return to_multiset(df, "file_id", "line_no")

    quarantined = get_line_keys(
        parsing.csv_bad_line_quarantine(spark, messy_tables, str(tmp_path))
    )
    valid = get_line_keys(spark.read.parquet(str(tmp_path / "table=sound")))
    with_header = get_line_keys(parsing.csv_header_ingest(spark, messy_tables))
    assert quarantined + valid == with_header + get_line_keys(
        parsing.csv_headerless_ingest(spark, messy_tables)
    )


def test_ranking_overwrites_previous_output_in_rank_order(
    spark, sample_tables, tmp_path
):
    for top_n in (2, 5):
        top_clubs_by_value(spark, sample_tables, str(tmp_path), top_n)
    (file,) = tmp_path.glob("*.csv")
    first_fields = [
        line.split(",")[0] for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert first_fields == ["place", "1", "2", "3", "4", "5"]


def test_refresh_overwrites_only_the_two_america_partitions(
    spark, messy_tables, tmp_path
):
    def get_other_partition_mtimes():
        americas = ("continent=SA", "continent=NA")
        return {
            f: t
            for f, t in get_file_mtimes(tmp_path).items()
            if not any(a in f for a in americas)
        }

    partitions.continent_partition_refresh(spark, messy_tables, str(tmp_path))
    before = get_other_partition_mtimes()
    revised = frame(
        spark, [make_player_fields(nationality="Sudavia")], schemas.REVISED_PLAYERS
    )
    countries = read_countries(spark, messy_tables)
    for _ in range(2):
        export = partitions.refresh_continents(str(tmp_path), revised, countries)
        assert to_multiset(export.filter("continent IN ('SA', 'NA')"), "continent") == {
            ("SA",): 1
        }
    assert get_other_partition_mtimes() == before


def test_america_report_prunes_other_partitions(spark, messy_tables, tmp_path):
    expected = to_multiset(
        partitions.america_partition_report(spark, messy_tables, str(tmp_path))
    )
    asia_files = list(tmp_path.glob("continent=AS/*.csv"))
    for file in asia_files:
        file.write_text("made,up,damage\n1,2,3\n")
    assert (
        asia_files
        and to_multiset(partitions.report_on_continents(spark, str(tmp_path)))
        == expected
    )


@pytest.mark.parametrize("job", [incremental_salary_merge, csv_incremental_load])
def test_interrupted_load_resumes_with_different_batching(
    spark, messy_tables, tmp_path, job
):
    with stopped_at_commit(2):
        job(spark, messy_tables, str(tmp_path), 2)
    result = job(spark, messy_tables, str(tmp_path), 3)
    assert_matches_sql(result, load_sql_definition(job), messy_tables)


def test_salary_table_handles_replays_late_updates_and_failed_commits(spark, tmp_path):
    def make_updates_df(update_id, day, salary):
        return frame(
            spark, [update(update_id, day, salary=salary)], schemas.SALARY_UPDATES
        )

    salaries = SalaryTable(spark, str(tmp_path))
    salaries.start_from(frame(spark, [make_player_row(1)], schemas.PLAYERS))
    assert salaries.apply("monday", make_updates_df(7, day=5, salary="€7K"))
    assert not salaries.apply("monday", make_updates_df(7, day=5, salary="€7K"))
    assert salaries.apply("tuesday", make_updates_df(8, day=1, salary="€6K"))
    with stopped_at_commit(1):
        salaries.apply("wednesday", make_updates_df(9, day=9, salary="€9K"))

    reopened = SalaryTable(spark, str(tmp_path))
    assert reopened.table.batches() == ["monday", "tuesday"]
    assert_rows(reopened.read().select("salary", "update_id"), [(7_000, 7)])


def test_incremental_merge_writes_only_new_or_changed_ranges(spark, tmp_path):
    out_dir = tmp_path / "out"

    def run_merge(name, updates):
        """Run the merge and return the update IDs it wrote and the resulting salary."""
        before = get_file_mtimes(out_dir)
        tables = write_tables(tmp_path / name, salary_updates=updates)
        ((salary,),) = to_multiset(
            incremental_salary_merge(spark, tables, str(out_dir)), "salary"
        )
        new_files = [
            f
            for f in get_file_mtimes(out_dir)
            if f not in before and f.endswith(".parquet")
        ]
        ids = (
            to_multiset(spark.read.parquet(*new_files), "update_id")
            if new_files
            else {}
        )
        return sorted(update_id for (update_id,) in ids), salary

    updates = [update(day, day, salary=f"€{day}") for day in range(30)]
    assert run_merge("first", updates) == ([9, 19, 29], 29)
    mtimes = get_file_mtimes(out_dir)
    assert (
        run_merge("replay", updates) == ([], 29) and get_file_mtimes(out_dir) == mtimes
    )
    updates.append(update(30, 35, salary="€30"))
    assert run_merge("grown", updates) == ([30], 30)
    assert run_merge("straggler", [*updates, update(31, 19, salary="€31")]) == (
        [31],
        30,
    )
    replacements = [
        update(100 + day, day, salary=f"€{100 + day}") for day in (*range(30), 35)
    ]
    assert run_merge("same bounds and count", replacements) == (
        [109, 119, 129, 135],
        135,
    )


def test_file_load_is_idempotent_and_uses_latest_version(spark, tmp_path):
    make_files_df = partial(frame, spark, schema=schemas.ROSTER_FILES)
    newer = make_files_df(
        [make_roster_file(1, HEADER, "Ana,24,Norland,70,Rovers,€1M,€5K", day=2)]
    )
    older = make_files_df(
        [make_roster_file(2, HEADER, "Bo,31,Norland,55,Rovers,€1M,€5K", day=1)]
    )
    roster = FileRoster(spark, str(tmp_path))
    assert [roster.load(newer), roster.load(older), roster.load(newer)] == [
        True,
        True,
        False,
    ]
    assert_rows(roster.read().select("player_name"), [("ana",)])

    roster.load(make_files_df([make_roster_file(3, day=3)]))
    roster.table.compact()
    assert roster.read().isEmpty()
    assert roster.loaded_files().count() == 3


def highest(snapshot, later):
    return keep_last(snapshot.unionByName(later), ["key"], "value")


def test_large_table_defers_compaction_until_batches_accumulate(spark, tmp_path):
    def make_batch(n_files):
        return spark.range(0, n_files, numPartitions=n_files).selectExpr(
            "id key", "id value"
        )

    table = BatchTable(
        spark, str(tmp_path), make_batch(1).schema, highest, compact_after=1
    )
    table.seed(make_batch(24))
    table.apply("small", make_batch(1))
    assert not table.superseded()
    table.apply("larger", make_batch(6))
    assert len(table.superseded()) == 3 and table.read().count() == 24


def test_compaction_preserves_data_and_batch_history(spark, tmp_path):
    batches = [
        frame(spark, [("a", n), (str(n), n)], "key string, value int") for n in range(3)
    ]
    table = BatchTable(
        spark, str(tmp_path), batches[0].schema, highest, compact_after=2
    )
    reader = BatchTable(spark, str(tmp_path), batches[0].schema, highest)
    for batch_id, batch in enumerate(batches):
        table.apply(batch_id, batch)

    assert reader.batches() == ["0", "1", "2"]
    assert_rows(reader.read(), [("a", 2), ("0", 0), ("1", 1), ("2", 2)])
    assert len(table.superseded()) == 2
    assert not any(
        old in file for old in table.superseded() for file in table.read().inputFiles()
    )
    with pytest.raises(ValueError, match="batch name"):
        table.apply("../elsewhere", batches[0])


def test_append_only_table_compacts_batches_into_few_directories(spark, tmp_path):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 1, numPartitions=1)

    table = BatchTable(spark, str(tmp_path), make_batch(0).schema, compact_after=4)
    for batch_id in range(40):
        if batch_id == 3:
            with stopped_at_commit(2):
                table.apply(batch_id, make_batch(batch_id))
        table.apply(batch_id, make_batch(batch_id))

    reopened = BatchTable(spark, str(tmp_path), make_batch(0).schema)
    assert_rows(reopened.read(), [(batch_id,) for batch_id in range(40)])
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) <= 6
    assert reopened.batches() == [str(batch_id) for batch_id in range(40)]


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with (
        changed_settings(spark, allow_core_confs),
        changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_space_deletes_only_its_own_tables(spark, sample_tables):
    def files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    existing_df = materialize(spark.range(3))
    with scratch_space(spark):
        scratch_df = materialize(spark.range(3))
        output_df = top_clubs_by_value(spark, sample_tables)
        assert files_exist(scratch_df)
    assert (
        files_exist(existing_df)
        and files_exist(output_df)
        and not files_exist(scratch_df)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tables_outside_scratch_space_are_deleted_at_exit(spark, monkeypatch):
    exit_handlers = []
    shared_folder(spark)
    monkeypatch.setattr(workspace, "_until_exit", {})
    monkeypatch.setattr(
        workspace.atexit, "register", lambda *args: exit_handlers.append(partial(*args))
    )
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    (cleanup,) = exit_handlers
    assert Path(urlparse(file).path).exists()
    cleanup()
    assert not Path(urlparse(file).path).exists()
