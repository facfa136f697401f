"""Allow or block pages by URL using explicit rules, falling back to a trained model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.llm.boosted_trees import (
    N_BINS,
    TreeNode,
    bin_feature,
    fit_trees,
    predict_probability,
)
from squadledger.llm.execution import materialize_table
from squadledger.llm.url_features import lexical_features, url_suffixes, url_parts
from squadledger.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate adult, advertising, gambling and pharmacy spam sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_EXAMPLES = 20


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the ``path`` prefix."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Boosted trees, plus the suffix counts and global block rate used to build their features."""

    trees: list[TreeNode]
    suffix_counts: dict[str, DataFrame]
    block_rate: float


def seed_labels(
    pages: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return ``url`` with a weak ``blocked`` label, for training without hand-labelled data.

    A matching rule determines the label. Otherwise a URL is blocked if its host has a spam word.
    """
    has_spam_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_words))
    )
    is_blocked = F.coalesce(
        _longest_matching_rule(rules)["verdict"] == BLOCK, has_spam_word
    )
    return (
        pages.select("url")
        .withColumns(url_parts())
        .select("url", is_blocked.alias("blocked"))
    )


def train_url_model(
    labelled_df: DataFrame, n_trees: int = 8, depth: int = 3
) -> UrlModel:
    """Train a model to predict ``blocked`` from ``url`` features, skipping rows missing either."""
    train_df = _with_url_features(labelled_df.select("url", "blocked").dropna())
    train_df = materialize_table(train_df.drop("url", "host", "path"))
    block_rate = train_df.agg(F.avg(F.col("blocked").cast("int"))).first()[0] or 0.0
    count_exprs = [
        F.count("*").alias("n_seen"),
        F.count_if("blocked").alias("n_blocked"),
    ]
    suffix_counts = {
        name: materialize_table(train_df.groupBy(name).agg(*count_exprs))
        for name in url_suffixes()
    }

    train_df = _with_suffix_statistics(train_df, suffix_counts, block_rate)
    feature_cols = [name for name in train_df.columns if name != "blocked"]
    trees = fit_trees(train_df, feature_cols, "blocked", n_trees, depth)
    return UrlModel(trees, suffix_counts, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the URL is blocked when its probability exceeds ``threshold``. A null URL is treated
    as an empty string. Rows are classified independently, so ids may be null or duplicated.
    """
    features_df = _with_url_features(pages.select("page_id", "url"))
    features_df = _with_suffix_statistics(
        features_df, model.suffix_counts, model.block_rate
    )
    scored_df = features_df.withColumns(
        {
            "fitting": _longest_matching_rule(rules),
            "block_probability": predict_probability(model.trees),
        }
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fitting.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "fitting.rule", verdict, "block_probability"
    )


def _with_url_features(urls: DataFrame) -> DataFrame:
    return urls.withColumns(url_parts()).withColumns(
        lexical_features() | url_suffixes()
    )


def _with_suffix_statistics(
    features_df: DataFrame, suffix_counts: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    """Replace each suffix with its frequency and smoothed target encodings from the training set."""
    n_seen, n_blocked = (F.coalesce(name, F.lit(0)) for name in ("n_seen", "n_blocked"))
    smoothed_rate = (n_blocked + _PRIOR_EXAMPLES * block_rate) / (
        n_seen + _PRIOR_EXAMPLES
    )
    for name, counts_df in suffix_counts.items():
        statistics = {
            f"{name}_frequency": bin_feature(F.log2(n_seen + 1)),
            f"{name}_block_rate": bin_feature(smoothed_rate, 1 / N_BINS),
        }
        features_df = join_lookup(features_df, counts_df, [name]).withColumns(
            statistics
        )
        features_df = features_df.drop(name, "n_seen", "n_blocked")
    return features_df


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of ``rule`` and ``verdict`` for the longest match, or null if none matches."""

    def build_rule_expr(rule: UrlRule) -> Column:
        in_domain = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        is_match = in_domain & F.col("path").startswith(rule.path)
        return F.when(is_match, F.struct(name.alias("rule"), verdict.alias("verdict")))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*map(build_rule_expr, sorted_rules), no_match)
