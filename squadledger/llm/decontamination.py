"""Detect benchmark contamination in training documents by searching a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.llm.corpus import DOC_KEY, bind_once, text_or_empty, anti_join_docs
from squadledger.llm.execution import keeps_only_result, materialize_table
from squadledger.llm.positional_index import (
    build_index,
    document_lengths,
    find_phrases,
    tokenize_for_index,
    term_of,
)
from squadledger.operators.joins import join_lookup


@keeps_only_result
def contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Search an index for every n-gram of a benchmark with ``item_id`` and ``text`` columns.

    An n-gram is ``window`` consecutive words of an item. A shorter item yields one n-gram, and an
    item with no words yields none. For each indexed row, returns ``DOC_KEY``, ``n_words`` and:

    - ``n_hit``: the number of words covered by exact n-gram matches.
    - ``contaminated``: whether ``n_hit`` is positive.
    - ``n_items``: the number of distinct items with an exact match.
    - ``items_sha256``: the hash of those item IDs, sorted as strings and joined by commas. A null
      ID is treated as an empty string.
    - ``n_near``: the number of near matches, whose words are shifted by at most ``slop`` positions.
      These suggest lightly edited copies, but do not mark a document as ``contaminated``.
    """
    ngrams = materialize_table(_build_benchmark_ngrams(benchmark, window))
    matches = find_phrases(index, ngrams.select("phrase_id", "terms").distinct(), slop)
    exact_matches = (
        matches.filter(F.col("distance") == 0).select(*DOC_KEY, "phrase_id").distinct()
    )
    items = exact_matches.join(ngrams.select("phrase_id", "item"), "phrase_id").groupBy(
        *DOC_KEY
    )
    items = items.agg(F.sort_array(F.collect_set("item")).alias("items"))

    doc_stats = join_lookup(
        document_lengths(index),
        join_lookup(_compute_match_coverage(matches), items, DOC_KEY),
        DOC_KEY,
    )
    item_ids = F.coalesce("items", F.array().cast("array<string>"))
    return doc_stats.fillna(0, ["n_hit", "n_near"]).select(
        *DOC_KEY,
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram, keeping all columns."""
    return anti_join_docs(docs, _find_contaminated_keys(docs, benchmark, window))


@keeps_only_result
def _find_contaminated_keys(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the distinct ``DOC_KEY`` values of documents with at least one exact match."""
    phrases = (
        _build_benchmark_ngrams(benchmark, window)
        .select("phrase_id", "terms")
        .distinct()
    )
    return find_phrases(build_index(docs), phrases).select(*DOC_KEY).distinct()


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    def to_ngrams(terms: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(terms, start, window))

    ngrams = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
        F.explode(
            bind_once(
                F.transform(tokenize_for_index(text_or_empty()), term_of), to_ngrams
            )
        ).alias("terms"),
    )
    non_empty_ngrams = ngrams.filter(F.size("terms") > 0).distinct()
    return non_empty_ngrams.withColumn("phrase_id", F.xxhash64("terms"))


def _compute_match_coverage(matches: DataFrame) -> DataFrame:
    """Count each document's near matches and the words in the union of its exact matches."""
    end = F.when(F.col("distance") == 0, F.col("start") + F.col("length"))
    preceding = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding)), F.lit(0)
    )
    return (
        matches.withColumn("fresh", newly_covered)
        .groupBy(*DOC_KEY)
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.count_if(F.col("distance") > 0).alias("n_near"),
        )
    )
