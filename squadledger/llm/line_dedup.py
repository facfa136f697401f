"""Remove runs of lines that appear earlier in the corpus, such as footers and pasted passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.llm.corpus import DOC_KEY, select_with_doc_key, bind_once
from squadledger.llm.execution import keeps_only_result, materialize_table
from squadledger.llm.suffix_array import (
    POSITION_KEY,
    longest_previous_repeats,
    build_suffix_array,
)
from squadledger.operators.joins import join_lookup

_RUNS_SCHEMA = "array<struct<start:int,end:int>>"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def delete_repeated_runs(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """Remove duplicate runs of consecutive lines, keeping the first occurrence of every line.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_deleted`` and ``runs`` for each
    row. ``runs`` lists the maximal deleted runs as zero-based, end-exclusive line ranges, which may
    overlap.

    Lines are split on ``\\n`` and compared exactly, including blank lines. A run is deleted if it
    also starts earlier in the same document or in one with a smaller id, regardless of its length
    or frequency. The exception is a run with no letters or digits, which is treated as formatting
    and must have at least ``min_chars`` characters: a blank line or ``}`` is only removed as part
    of a longer duplicate.

    A null or empty text counts as one blank line and is returned empty. Different texts with the
    same id are ordered by hash. Duplicate rows are treated as one document and do not match each
    other.
    """
    documents = select_with_doc_key(docs)
    with_runs = join_lookup(documents, _find_maximal_repeated_runs(documents), DOC_KEY)
    candidates = F.coalesce("runs", F.array().cast(_RUNS_SCHEMA))

    def deduplicate_lines(lines: Column) -> Column:
        runs = F.filter(
            candidates,
            lambda run: _has_alphanumeric_or_min_length(lines, run, min_chars),
        )
        return bind_once(runs, lambda runs_to_delete: _delete(lines, runs_to_delete))

    return with_runs.select(
        "doc_id", F.inline(F.array(bind_once(F.split("text", "\n"), deduplicate_lines)))
    )


@keeps_only_result
def _find_maximal_repeated_runs(documents: DataFrame) -> DataFrame:
    repeats = longest_previous_repeats(
        build_suffix_array(_find_repeated_lines(documents))
    )
    end = (F.col("position") + F.col("copied")).alias("end")
    # Among runs that end on the same line, the one with the earliest start contains the others.
    maximal_runs = (
        repeats.filter(F.col("copied") > 0).repartition(*DOC_KEY).groupBy(*DOC_KEY, end)
    )
    maximal_runs = maximal_runs.agg(F.min("position").alias("start"))
    runs = F.sort_array(F.collect_list(F.struct("start", "end")))
    return maximal_runs.groupBy(*DOC_KEY).agg(runs.alias("runs"))


def _find_repeated_lines(documents: DataFrame) -> DataFrame:
    """Return the line id (``symbol``) per position, omitting unique lines, which cannot repeat."""
    lines = documents.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    lines = materialize_table(
        lines.select(*POSITION_KEY, F.unhex(F.md5("line")).alias("digest"))
    )
    duplicate_digests = lines.groupBy("digest").count().filter(F.col("count") > 1)
    line_ids = materialize_table(
        duplicate_digests.select(
            "digest", F.monotonically_increasing_id().alias("symbol")
        )
    )
    return lines.join(line_ids, "digest").drop("digest").distinct()


def _has_alphanumeric_or_min_length(
    lines: Column, run: Column, min_chars: int
) -> Column:
    # A run of more than ``min_chars`` lines reaches the minimum length on newlines alone.
    n_lines_to_check = F.least(run["end"] - run["start"], F.lit(min_chars + 1))
    text = F.array_join(F.slice(lines, run["start"] + 1, n_lines_to_check), "\n")
    return (F.length(text) >= min_chars) | text.rlike(_LETTER_OR_DIGIT)


def _delete(lines: Column, runs: Column) -> Column:
    """Remove ``runs`` from one document's lines and return its result struct.

    Maximal runs are sorted by both start and end, so the remaining lines lie between adjacent runs.
    """

    def slice_before_run(run_index: Column) -> Column:
        start = F.coalesce(F.get(runs, run_index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(runs, run_index)["start"], F.size(lines))
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    return bind_once(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), slice_before_run)),
        lambda remaining_lines: F.struct(
            F.array_join(remaining_lines, "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(remaining_lines)).cast("long").alias("n_deleted"),
            runs.alias("runs"),
        ),
    )
