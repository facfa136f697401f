"""Run a corpus job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from squadledger.catalog import is_job, writes_output
from squadledger.llm import queries
from squadledger.session import build_session
from squadledger.workspace import scratch_space

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_corpus_jobs() -> Jobs:
    """Return the functions in ``queries`` that satisfy ``is_job``, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {name: function for name, function in functions if is_job(function)}


def run_job(
    jobs: Jobs, argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the selected job, write its result as Parquet, and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.set_defaults(job=next(iter(jobs)))
    if len(jobs) > 1:
        parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--save", required=True, help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--output", help="where the job keeps its index, ledger or token store"
    )
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = {"output_dir": args.output} if args.output else {}
    if options and not writes_output(job):
        parser.error(f"{args.job} stores nothing but its result")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("squadledger").setLevel(logging.INFO)
    spark = spark or build_session(
        f"squadledger {args.job}", {"spark.ui.enabled": "false"}
    )
    with scratch_space(spark):
        job(spark, args.tables, **options).write.parquet(args.save)
