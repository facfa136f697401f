"""Check physical plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.merge import merge_salaries, compute_merged_totals
from squadledger.operators.ranking import top_groups
from squadledger.plans.ingest.parsing import csv_header_ingest, classify_lines
from squadledger.plans.quality.cleaning import clean_players
from squadledger.plans.quality.lookup import enrich_continent
from squadledger.plans.rankings.leaders import top_players_per_country
from squadledger.plans.rankings.views import sql_view_continent_scores
from squadledger.sources.tables import (
    read_players,
    read_roster_files,
    read_salary_updates,
)
from tests.support.compare import get_physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_cleaning_is_single_pass_with_predicate_pushdown(spark, sample_tables):
    result = clean_players(spark, sample_tables)
    assert get_plan_operators(result) == ["Scan", "ColumnarToRow", "Filter", "Project"]
    assert (
        "PushedFilters: [IsNotNull(player_name), IsNotNull(nationality)]"
        in get_physical_plan(result)
    )


def test_filtered_amount_is_parsed_once(spark, sample_tables):
    filtered_df = clean_non_null_rows(
        clean_rows(read_players(spark, sample_tables), "salary"), "salary"
    )
    assert get_physical_plan(filtered_df).count("try_cast") == 1


def test_continent_lookup_uses_broadcast_join(spark, sample_tables):
    operators = get_plan_operators(enrich_continent(spark, sample_tables))
    assert "BroadcastHashJoin" in operators and "SortMergeJoin" not in operators


def test_roster_is_not_shuffled_for_small_change_set(spark, sample_tables):
    input_dfs = (
        clean_rows(read(spark, sample_tables))
        for read in (read_players, read_salary_updates)
    )
    plan = get_physical_plan(merge_salaries(*input_dfs))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert shuffle_inputs and not any("row_id" in columns for columns in shuffle_inputs)


def test_sql_view_prunes_unused_columns(spark, sample_tables):
    plan = get_physical_plan(sql_view_continent_scores(spark, sample_tables))
    assert (
        "ReadSchema: struct<player_name:string,nationality:string,score:string>" in plan
    )


def test_roster_files_are_scanned_and_parsed_once(spark, sample_tables):
    classified_df = classify_lines(read_roster_files(spark, sample_tables))
    for result in (csv_header_ingest(spark, sample_tables), classified_df):
        assert get_plan_operators(result).count("Scan") == 1
        assert get_physical_plan(result).count("split(line_text") == 1
        (shuffle_input,) = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)", get_physical_plan(result), re.MULTILINE
        )
        assert "csv_text" not in shuffle_input and "lines" not in shuffle_input


@pytest.mark.parametrize("metric", ["value", "salary_after"])
def test_top_n_on_merged_roster_avoids_join_and_sort(spark, sample_tables, metric):
    input_dfs = (
        clean_rows(read(spark, sample_tables))
        for read in (read_players, read_salary_updates)
    )
    operators = get_plan_operators(
        top_groups(compute_merged_totals(*input_dfs), "club", 5, worth=F.sum(metric))
    )
    assert operators.count("Exchange") == 2 and "TakeOrderedAndProject" in operators
    assert not any("Join" in op or "Sort" in op for op in operators)


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_tables):
    operators = get_plan_operators(top_players_per_country(spark, sample_tables))
    pre_shuffle_ops = [
        operators[i - 1] for i, op in enumerate(operators) if op == "Exchange"
    ]
    assert pre_shuffle_ops == ["WindowGroupLimit", "WindowGroupLimit"]
