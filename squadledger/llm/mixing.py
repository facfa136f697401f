"""Mix sources according to target weights, with exact word budgets.

Each source's documents are read in a seeded random order, for as many epochs as its budget allows.
Only document sizes are sorted, using range partitioning so that a source of any size is spread
across tasks. The result is one cutoff row per source, so the texts need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    extract_matches,
    text_or_empty,
)
from squadledger.llm.execution import materialize_table
from squadledger.operators.joins import join_lookup
from squadledger.operators.ordering import in_slices, sum_before


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` per ``source`` by cycling ``pattern`` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    sort_keys = [F.col("source").isNull(), "source"]
    numbered = in_slices(sources, [], sort_keys, number=sum_before(F.lit(1)))
    weights = F.lit([float(weight) for weight in pattern])
    return numbered.select(
        "source", weights[F.col("number") % len(pattern)].alias("weight")
    )


class MixturePlan:
    """A sampling plan for a budget of ``budget_share`` times the total word count of ``docs``.

    The budget is allocated to sources in proportion to their ``weight`` in ``weights``. Sources
    without a positive weight get nothing, and multiple weights for one source are summed. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to
    the other sources by weight. A source's budget is its target rounded to a whole word count, and
    is met exactly by truncating one document.

    The sampling order depends only on ``seed``, id and text, so reruns are deterministic. Texts
    without words are never sampled. Duplicate rows are each counted; if the cutoff falls on them,
    the remaining words are split equally among them, rounded down.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: float = 3.0,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._key = F.xxhash64(F.lit(seed), "doc_id", "text")
        self._sizes = materialize_table(docs.select("doc_id", *self._place()))
        targets = _compute_source_targets(
            self._sizes, weights, budget_share, max_epochs
        )
        self._cuts = materialize_table(_cuts(self._sizes, targets))

    def _place(self) -> list[Column]:
        n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
        return [F.col("source"), self._key.alias("key"), n_words.alias("size")]

    def shares(self) -> DataFrame:
        """Return the number of words sampled from each row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target`` and that count, ``taken``.
        """
        sampled_words = F.col("epochs") * F.col("size") + _words_in_last_epoch()
        with_cutoffs = join_lookup(self._sizes, self._cuts, ["source"])
        return with_cutoffs.select(
            "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with the same columns as ``docs``.

        Each row appears once per epoch that samples it. The row at the cutoff is truncated after
        its last sampled word, and ``n_chars``, if present, is updated to match.
        """
        rows = self._docs.select(F.struct("*").alias("row"), *self._place())
        full_epoch_sizes = F.array_repeat("size", F.col("epochs").cast("int"))
        words_per_epoch = F.array_remove(
            F.array_append(full_epoch_sizes, _words_in_last_epoch()), 0
        )
        sampled = join_lookup(rows, self._cuts, ["source"])
        sampled = sampled.select(
            "row", "size", F.explode(words_per_epoch).alias("words")
        )

        is_truncated = F.col("words") < F.col("size")
        truncated_text = _truncate_to_words("row.text", F.col("words"))
        row = F.col("row")
        for name, value in (
            ("text", truncated_text),
            ("n_chars", F.length(truncated_text)),
        ):
            if name in self._docs.columns:
                value = value.cast(self._docs.schema[name].dataType)
                row = row.withField(
                    name, F.when(is_truncated, value).otherwise(F.col("row")[name])
                )
        return sampled.select(F.inline(F.array(row)))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return ``source_size`` and ``target = min(cap, scale * weight)`` for each source.

    Uses water-filling: sources reach their caps in order of ``cap / weight``. At each position in
    that order, capping all earlier sources gives a candidate scale that uses the whole budget. The
    largest candidate is the correct scale.
    """
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    sources = materialize_table(
        join_lookup(source_sizes, source_weights, ["source"]).withColumns(
            {"weight": weight, "cap": cap}
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    cumulative = in_slices(
        sources.filter(F.col("weight") > 0),
        [],
        [F.col("cap") / F.col("weight"), "source"],
        capped=sum_before("cap"),
        capped_weight=sum_before("weight"),
    )
    remaining_budget = budget_share * (total_words or 0) - F.col("capped")
    candidate_scale = F.try_divide(
        remaining_budget, (total_weight or 0) - F.col("capped_weight")
    )
    scale = cumulative.agg(F.max(candidate_scale)).first()[0] or 0.0
    target = F.least("cap", scale * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _cuts(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the number of full ``epochs`` and the final partial epoch's cutoff to ``targets``."""
    budget = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    remainder = budget % source_size
    budgets = targets.withColumns(
        {
            "epochs": F.round((budget - remainder) / source_size).cast("long"),
            "rest": remainder,
        }
    )
    n_words = F.col("size") * F.col("count")
    distinct_docs = (
        doc_sizes.filter(F.col("size") > 0).groupBy("source", "key", "size").count()
    )
    cumulative = in_slices(
        distinct_docs, ["source"], ["key", "size"], before=sum_before(n_words)
    )
    cutoff_offset = F.col("rest") - F.col("before")
    cutoffs = join_lookup(cumulative, budgets, ["source"]).filter(
        (cutoff_offset >= 0) & (cutoff_offset < n_words)
    )
    cutoffs = cutoffs.select(
        "source",
        F.struct("key", "size").alias("stop"),
        F.floor(cutoff_offset / F.col("count")).alias("words_at_stop"),
    )
    return join_lookup(budgets.drop("rest"), cutoffs, ["source"])


def _words_in_last_epoch() -> Column:
    sort_key = F.struct("key", "size")
    cutoff = F.col("stop")
    before_cutoff = F.when(sort_key < cutoff, F.col("size"))
    return before_cutoff.when(sort_key == cutoff, F.col("words_at_stop")).otherwise(0)


def _truncate_to_words(text_col: str, n_words: Column) -> Column:
    """Truncate a text after its first ``n_words`` words, preserving the original whitespace."""

    def join_prefix(tokens: Column) -> Column:
        has_leading_space = (~tokens[0].rlike(WORD_PATTERN)).cast("int")
        return F.concat_ws(
            "", F.slice(tokens, 1, (2 * n_words - 1 + has_leading_space).cast("int"))
        )

    return bind_once(extract_matches(text_col, rf"\s+|{WORD_PATTERN}"), join_prefix)
