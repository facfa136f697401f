"""Run the reports, batch jobs, SQL and streams from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from squadledger import schemas
from squadledger.catalog import discover_batch_jobs, get_job_options, writes_output
from squadledger.locations import OutputOverlapsInputError, require_no_path_overlap
from squadledger.plans.rankings.views import query_roster
from squadledger.plans.reports.legacy_report import run_legacy_report
from squadledger.plans.reports.merged_roster import merged_roster_sql
from squadledger.plans.reports.player_report import run_player_report
from squadledger.session import build_session
from squadledger.sinks.files import write_table
from squadledger.sources import feeds
from squadledger.sources.csv_files import MissingColumnsError
from squadledger.sources.csv_records import MalformedCsvError
from squadledger.sources.tables import read_countries, read_players, table_paths
from squadledger.streaming.feed_control import DailyUpdateTotals, UpdateDedup
from squadledger.streaming.players import ContinentExport, CountryLeaderboard
from squadledger.streaming.roster_files import FileIngest
from squadledger.streaming.salaries import ClubPayroll, SalaryUpsert
from squadledger.workspace import scratch_space

STREAMS = {
    "salary_upsert": (SalaryUpsert, schemas.SALARY_UPDATES),
    "club_payroll": (ClubPayroll, schemas.SALARY_UPDATES),
    "update_dedup": (UpdateDedup, schemas.SALARY_UPDATES),
    "daily_update_totals": (DailyUpdateTotals, schemas.SALARY_UPDATES),
    "continent_export": (ContinentExport, schemas.PLAYERS),
    "country_leaderboard": (CountryLeaderboard, schemas.PLAYERS),
    "file_ingest": (FileIngest, schemas.ROSTER_FILES),
}
_STREAMS_REQUIRING_COUNTRIES = (DailyUpdateTotals, ContinentExport)
_USER_ERRORS = (
    argparse.ArgumentError,
    MalformedCsvError,
    MissingColumnsError,
    OutputOverlapsInputError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_batch_jobs().items():
            options = [
                f"[{option} {default}]"
                for option, default in get_job_options(job).items()
            ]
            print(f"{name:31}", inspect.getdoc(job).splitlines()[0], *options)
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("squadledger").setLevel(logging.INFO)
    ui_conf = {"spark.ui.enabled": str(args.ui).lower()}
    spark = spark or build_session(f"squadledger {args.command}", ui_conf)
    with scratch_space(spark):
        try:
            _validate_output_paths(spark, args)
            result = args.action(spark, args)
        except _USER_ERRORS as error:
            print(f"squadledger: {error}", file=sys.stderr)
            return 2
        if args.save:
            result = write_table(result, args.save)
        result.show(truncate=40)
    return 0


def _validate_output_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    def get_paths(*options: str) -> list[str]:
        return [path for option in options if (path := getattr(args, option, None))]

    inputs = get_paths("players", "countries", "updates", "revised", "feed")
    inputs += [
        path for tables_dir in get_paths("tables") for path in table_paths(tables_dir)
    ]
    # Reports and streams write inside their --output directory instead of overwriting it.
    outputs = (
        get_paths("save", "output")
        if args.command == "run"
        else get_paths("save", "merged")
    )
    require_no_path_overlap(spark, inputs, outputs)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    outputs = [f"{args.output}/{name}" for name in ("roster", "rankings", "audit")]
    inputs = args.players, args.countries, args.updates
    options = dict(args.label), args.undated, args.multiline
    rankings = run_player_report(spark, *inputs, *outputs, *options)
    return spark.sql(args.sql) if args.sql else rankings


def _run_legacy_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    outputs = [f"{args.output}/{name}" for name in ("enriched", "merged", "rankings")]
    inputs = args.players, args.countries, args.revised
    rankings = run_legacy_report(
        spark, *inputs, *outputs, dict(args.label), args.multiline
    )
    return spark.sql(args.sql) if args.sql else rankings


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_batch_jobs()[args.job]
    options = {}
    for name, value in args.set:
        if name not in get_job_options(job) or not value.isdecimal():
            supported = ", ".join(get_job_options(job)) or "nothing"
            raise argparse.ArgumentError(
                None, f"{args.job} takes a whole number for: {supported}"
            )
        options[name] = int(value)
    if args.output:
        if not writes_output(job):
            raise argparse.ArgumentError(
                None, f"{args.job} stores nothing itself; use --save"
            )
        options["output_dir"] = args.output
    return job(spark, args.tables, **options)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.merged:
        return merged_roster_sql(spark, args.tables, args.merged, args.text)
    return query_roster(spark, args.tables, args.text)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_cls, schema = STREAMS[args.job]
    if job_cls in (SalaryUpsert, *_STREAMS_REQUIRING_COUNTRIES) and not args.tables:
        raise argparse.ArgumentError(None, f"{args.job} needs --tables")
    lookup = (
        [read_countries(spark, args.tables)]
        if job_cls in _STREAMS_REQUIRING_COUNTRIES
        else []
    )
    job = job_cls(spark, args.output, *lookup)
    if job_cls is SalaryUpsert:
        job.start_from(read_players(spark, args.tables))
    job.start(_read_feed(spark, args, schema), args.every).awaitTermination()
    return job.result()


def _read_feed(
    spark: SparkSession, args: argparse.Namespace, schema: StructType
) -> DataFrame:
    if args.format == "parquet":
        return feeds.read_feed(spark, args.feed, schema, args.files_per_batch)
    if schema is schemas.ROSTER_FILES:
        return feeds.read_squad_list_feed(spark, args.feed, args.files_per_batch)
    return feeds.read_csv_feed(spark, args.feed, schema, args.files_per_batch)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="squadledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary)
        cmd.add_argument(
            "--save", metavar="DIR", help="store the whole result as Parquet"
        )
        cmd.add_argument(
            "--ui", action="store_true", help="serve Spark's web UI during the run"
        )
        cmd.set_defaults(action=action)
        return cmd

    report = add_command(
        "report", _run_report, "the player report, from CSV to four rankings"
    )
    report.add_argument(
        "--updates", required=True, help="salary updates, CSV with a header"
    )
    report.add_argument(
        "--undated", action="store_true", help="the updates lack ids and times"
    )
    legacy = add_command(
        "legacy-report", _run_legacy_report, "the same under the legacy rules"
    )
    legacy.add_argument(
        "--revised", required=True, help="a later export, CSV with a header"
    )
    for cmd in (report, legacy):
        cmd.add_argument(
            "--players", required=True, help="the roster, CSV with a header"
        )
        cmd.add_argument(
            "--countries", required=True, help="the lookup, CSV without one"
        )
        cmd.add_argument("--output", required=True, help="the folder for all outputs")
        cmd.add_argument(
            "--multiline", action="store_true", help="values may hold line breaks"
        )
        cmd.add_argument(
            "--sql", help="show this query on the report's view, not the rankings"
        )
        cmd.add_argument(
            "--label",
            nargs=2,
            action="append",
            default=[],
            metavar=("LABEL", "COLUMN"),
            help="an unusual header label and the column that it means",
        )

    tables_help = "the folder of the input tables"
    run = add_command("run", _run_batch_job, "one batch job")
    run.add_argument(
        "job", choices=discover_batch_jobs(), metavar="JOB", help="see 'list'"
    )
    run.add_argument("--tables", required=True, help=tables_help)
    run.add_argument(
        "--output", help="where a job that stores tables or files keeps them"
    )
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("OPTION", "NUMBER"),
        help="one of the options that 'list' shows in brackets",
    )

    sql = add_command("sql", _run_sql, "SQL text on the view 'roster'")
    sql.add_argument("text")
    sql.add_argument(
        "--merged", metavar="DIR", help="store 'merged_roster' here and query that"
    )
    sql.add_argument("--tables", required=True, help=tables_help)

    stream = add_command("stream", _run_stream, "one streaming job")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--feed", required=True, help="the folder in which files land")
    stream.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    stream.add_argument(
        "--output", required=True, help="the job's tables and checkpoint"
    )
    stream.add_argument("--tables", help=tables_help)
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int, default=feeds.FILES_PER_BATCH)
    return parser
