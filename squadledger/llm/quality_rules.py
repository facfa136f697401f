"""Quality rules with adaptive thresholds per language and source.

Long words are normal in some languages, and symbols are normal in some sources. Each metric is
therefore sketched per language and source, and a document is rejected only if it lies far outside
its group's interquartile range (IQR). Unlike a fixed percentile cutoff, this drops nothing from a
group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.llm import quantile_sketch
from squadledger.llm.corpus import DOC_KEY, select_with_doc_key, share, anti_join_docs
from squadledger.llm.execution import materialize_table
from squadledger.llm.text_statistics import text_statistics
from squadledger.operators.joins import join_lookup

GROUP = ("lang", "source")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class QualityRule(NamedTuple):
    """A rule that bounds the ratio of two ``text_statistics`` counts.

    ``min_spread`` is a floor on the IQR, needed because most ratios are 0 for most texts.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio that this rule checks."""
        return share(self.part, self.whole)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", min_spread=0.2, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", min_spread=0.02),
    QualityRule("capitals", "n_capitals", "word_chars", min_spread=0.03),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.09),
    QualityRule("repeated_words", "n_repeat_words", "n_words", min_spread=0.06),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 6.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Evaluate the quality rules on each row.

    Returns ``DOC_KEY``, the ``text_statistics`` fields, ``base_failed``, ``kept`` and
    ``failed_rules``.

    A text is ``base_failed`` if it is null or empty, has fewer than 50 words, or has more than half
    of its words in repeats. Such texts are never kept and do not affect the thresholds. Any other
    text fails a rule if it lies more than ``iqr_multiplier`` times the IQR outside its group's
    quartiles; a value exactly on the threshold passes. Groups with fewer than ``min_group_size``
    texts fall back to the merged sketch of their language, then to that of the corpus. Duplicate
    rows are each counted.
    """
    statistics = F.inline(F.array(text_statistics(F.col("text"))))
    is_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    doc_stats = select_with_doc_key(docs, *GROUP).select(*DOC_KEY, *GROUP, statistics)
    doc_stats = materialize_table(
        doc_stats.withColumn("base_failed", is_short | is_repetitive)
    )

    thresholds = compute_thresholds(
        build_metric_sketches(doc_stats, rules), rules, iqr_multiplier, min_group_size
    )
    failed_rules = F.array_compact(
        F.array(*[F.when(_violates_rule(rule), rule.name) for rule in rules])
    )
    passes_all_rules = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    with_thresholds = join_lookup(doc_stats, materialize_table(thresholds), GROUP)
    return with_thresholds.withColumns(
        {"kept": passes_all_rules, "failed_rules": failed_rules}
    ).drop(*GROUP, "limits")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all their columns."""
    return anti_join_docs(docs, evaluate_quality_rules(docs).filter(~F.col("kept")))


def build_metric_sketches(
    doc_stats: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Build a quantile sketch per language, source and ``rule``, excluding ``base_failed`` rows."""
    ratios = [rule.value().alias(rule.name) for rule in rules]
    metrics = doc_stats.filter(~F.col("base_failed")).select(*GROUP, *ratios)
    metrics = metrics.unpivot(list(GROUP), None, "rule", "value")
    return quantile_sketch.sketch(metrics, ["rule", *GROUP], "value")


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule],
    iqr_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    """Compute ``limits`` per language and source: a map from rule to its ``low`` and ``high``."""
    quartiles = materialize_table(_rollup_quartiles(sketches, min_group_size))
    levels = {"own": 2, "language": 1, "corpus": 0}
    group_quartiles = None
    for level, depth in levels.items():
        join_keys = ["rule", *GROUP[:depth]]
        level_quartiles = quartiles.filter(F.col("depth") == depth).select(
            *join_keys, F.col("pair").alias(level)
        )
        group_quartiles = (
            level_quartiles
            if group_quartiles is None
            else join_lookup(group_quartiles, level_quartiles, join_keys)
        )

    q1, q3 = (F.coalesce(*levels)[name] for name in ("first", "third"))
    min_spread = F.coalesce(
        *[F.when(F.col("rule") == r.name, r.min_spread) for r in rules]
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, min_spread)
    bounds = F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    thresholds = F.map_from_entries(F.collect_list(F.struct("rule", bounds)))
    return group_quartiles.groupBy(*GROUP).agg(thresholds.alias("limits"))


def _rollup_quartiles(sketches: DataFrame, min_group_size: int) -> DataFrame:
    """Compute the quartile ``pair`` per rule, grouped by the first ``depth`` columns of ``GROUP``.

    The pair is null for groups smaller than ``min_group_size``, except at the corpus level.
    """
    depth = F.col("depth")
    keys = ["rule", "depth", *GROUP]
    rollup_columns = {
        name: F.when(depth > i, F.col(name)) for i, name in enumerate(GROUP)
    }
    exploded = sketches.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(len(GROUP))))
    )
    merged = quantile_sketch.merge(exploded.withColumns(rollup_columns), keys)
    quartiles = quantile_sketch.estimate_quantiles(merged, keys, first=0.25, third=0.75)
    has_enough_rows = (depth == 0) | (F.col("n") >= min_group_size)
    return quartiles.select(
        *keys, F.when(has_enough_rows, F.struct("first", "third")).alias("pair")
    )


def _violates_rule(rule: QualityRule) -> Column:
    bounds = F.col("limits")[rule.name]
    too_high = rule.value() > bounds["high"]
    return too_high | (rule.value() < bounds["low"]) if rule.two_sided else too_high
