"""Tests for running corpus jobs from the command line."""

import pytest

from squadledger.llm.cli import discover_corpus_jobs, run_job
from tests.support.tables import read_rows


def test_job_writes_result_and_output_store(spark, sample_tables, tmp_path):
    output_args = [
        "--save",
        str(tmp_path / "result"),
        "--output",
        str(tmp_path / "store"),
    ]
    run_job(
        discover_corpus_jobs(),
        ["token_output", "--tables", sample_tables, *output_args],
        spark,
    )
    n_documents = len(read_rows(sample_tables, "documents"))
    for table in ("result", "store/index"):
        assert spark.read.parquet(str(tmp_path / table)).count() == n_documents


def test_rejects_output_option_for_job_without_store(capsys):
    assert len(discover_corpus_jobs()) == 10
    with pytest.raises(SystemExit):
        run_job(
            discover_corpus_jobs(),
            ["line_dedup", "--tables", "a", "--save", "b", "--output", "c"],
        )
    assert "stores nothing" in capsys.readouterr().err
