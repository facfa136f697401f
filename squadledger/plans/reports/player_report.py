"""Restartable player report that validates and cleans its inputs before a single merge."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.money import total
from squadledger.locations import require_no_path_overlap
from squadledger.operators.cleaning import clean_rows, clean_columns, has_player_key
from squadledger.operators.enrichment import with_continent
from squadledger.operators.further_columns import PassthroughColumns
from squadledger.plans.reports.headlines import (
    headline_folders,
    publish_headlines,
    read_headlines,
)
from squadledger.plans.reports.merged_roster import MERGED_VIEW, merge_roster
from squadledger.schemas import PLAYER_COLUMNS
from squadledger.sinks.files import publish_csv, write_table
from squadledger.sinks.stages import StageRunner
from squadledger.sources.csv_inputs import (
    UPDATE_ORDER_COLUMNS,
    read_countries_csv,
    read_players_csv,
    read_updates_csv,
)
from squadledger.together import run_concurrently
from squadledger.workspace import materialize, scratch_space

logger = logging.getLogger(__name__)

_AMOUNT_COLUMNS = ("market_value", "salary")


def run_player_report(
    spark: SparkSession,
    players_csv: str,
    countries_csv: str,
    updates_csv: str,
    roster_dir: str,
    rankings_dir: str,
    audit_dir: str,
    labels: Mapping[str, str] | None = None,
    undated_updates: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Clean three CSV inputs, merge the latest salaries, and publish the four rankings.

    Writes the merged roster, including passthrough columns, as Parquet partitioned by continent
    and registers it as the ``merged_roster`` view. Each ranking is written as one CSV file, as is
    an audit of dropped rows and unparseable amounts, ids and timestamps. A missing input column
    fails the run before anything is written. A restart reuses outputs already completed from the
    same input files.

    ``labels`` maps custom header labels to columns, ``undated_updates`` accepts a one-off change
    set without ids and timestamps, and ``multiline`` allows line breaks inside values.
    """
    inputs = [players_csv, countries_csv, updates_csv]
    require_no_path_overlap(
        spark, inputs, [roster_dir, audit_dir, *headline_folders(rankings_dir)]
    )
    players, countries, updates = run_concurrently(
        spark,
        lambda: read_players_csv(spark, players_csv, labels, multiline=multiline),
        lambda: read_countries_csv(spark, countries_csv, multiline=multiline),
        lambda: read_updates_csv(
            spark, updates_csv, labels, undated=undated_updates, multiline=multiline
        ),
    )
    passthrough = PassthroughColumns(players)
    players = passthrough.set_aside(players)
    updates = updates.select(
        *PLAYER_COLUMNS,
        *UPDATE_ORDER_COLUMNS,
        *[f"has_{n}" for n in UPDATE_ORDER_COLUMNS],
    )

    def run_merge_stage() -> None:
        (staged_players, players_audit), (staged_updates, updates_audit) = (
            run_concurrently(
                spark,
                lambda: _stage_input("players", players),
                lambda: _stage_input("salary_updates", updates),
            )
        )
        merged, _ = run_concurrently(
            spark,
            lambda: passthrough.restore(
                merge_roster(staged_players, staged_updates, countries)
            ),
            lambda: publish_csv(
                _build_audit_table(spark, [players_audit, updates_audit]), audit_dir
            ),
        )
        write_table(merged, roster_dir, partition_by="continent")

    def run_ranking_stage() -> None:
        publish_headlines(
            roster,
            rankings_dir,
            income=total("salary"),
            club_worth=total("market_value"),
        )

    runner = StageRunner(spark, inputs, [labels, undated_updates, multiline])
    stored_schema = passthrough.restore(
        with_continent(clean_rows(players), countries)
    ).schema
    with scratch_space(spark):
        runner.run(run_merge_stage, audit_dir, roster_dir)
        roster = spark.read.schema(stored_schema).parquet(roster_dir)
        runner.run(run_ranking_stage, *headline_folders(rankings_dir))
    roster.createOrReplaceTempView(MERGED_VIEW)
    return read_headlines(spark, rankings_dir)


def _stage_input(source: str, rows: DataFrame) -> tuple[DataFrame, dict[str, object]]:
    """Parse, clean and materialize an input, collecting its audit metrics in the same pass."""
    presence_flags = {
        name: f"has_{name}" for name in (*_AMOUNT_COLUMNS, *UPDATE_ORDER_COLUMNS)
    }
    typed = clean_columns(
        rows.withColumns(
            {presence_flags[name]: F.isnotnull(name) for name in _AMOUNT_COLUMNS}
        )
    )
    metric_conditions = {"n_rows": F.lit(True), "n_dropped": ~has_player_key()}
    for name, flag in presence_flags.items():
        is_unparseable = has_player_key() & F.col(flag) & F.isnull(name)
        metric_conditions[f"n_unreadable_{name}"] = (
            is_unparseable if flag in typed.columns else F.lit(False)
        )

    observation = Observation()
    observed = typed.observe(
        observation,
        *[F.count_if(c).alias(name) for name, c in metric_conditions.items()],
    )
    staged = materialize(
        observed.filter(has_player_key()).drop(*presence_flags.values())
    )
    audit = {"source": source} | {
        name: observation.get[name] for name in metric_conditions
    }
    logger.info("Input audit: %s", audit)
    return staged, audit


def _build_audit_table(
    spark: SparkSession, audits: Sequence[Mapping[str, object]]
) -> DataFrame:
    structs = [
        F.struct(*[F.lit(v).alias(name) for name, v in audit.items()])
        for audit in audits
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
