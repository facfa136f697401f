"""Link the revised export, which has no ids, to the roster, with a probability for every link.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969), which compares each
field's agreement rate among matches (m probability) and non-matches (u probability). The u values
come from roster value counts; the m values are learned without labels by expectation maximisation.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.cleaning import clean_rows
from squadledger.plans.matching.candidates import (
    COMPARISON_COLUMNS,
    NAME_LEVELS,
    with_candidates,
)
from squadledger.schemas import MERGE_KEY
from squadledger.sinks.files import publish_csv
from squadledger.sources.tables import read_players, read_revised_players
from squadledger.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


def probabilistic_player_linkage(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each revised record to its most likely roster row, with a match probability.

    The learned match weights for each field are published as a single CSV file.
    """
    links, model = link_records(
        clean_rows(read_revised_players(spark, tables_dir)),
        clean_rows(read_players(spark, tables_dir)),
    )
    publish_csv(
        model.as_table(spark), resolve_output_folder(spark, output_dir, "linkage_model")
    )
    return links


@dataclass(frozen=True)
class LinkageModel:
    """Fitted Fellegi-Sunter parameters.

    ``known_share`` is the fraction of revised records whose player is in the roster.
    ``name_levels`` gives the probability that such a record has the same, a near or a different
    name. ``if_same_person`` and ``by_chance`` hold each field's m and u probabilities.
    """

    known_share: float
    name_levels: dict[str, float]
    if_same_person: dict[str, float]
    by_chance: dict[str, float]

    def weights(self, field: str) -> tuple[float, float]:
        """Return a field's agreement and disagreement weights in bits."""
        m_prob = self.if_same_person[field]
        u_prob = self.by_chance[field]
        return math.log2(m_prob / u_prob), math.log2((1 - m_prob) / (1 - u_prob))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the m probability and match weight (``bits``) for each field and outcome.

        Names have no fixed weight, because it depends on the name's frequency.
        """
        rows = [
            ("player_name", level, m_prob, None)
            for level, m_prob in self.name_levels.items()
        ]
        for field, m_prob in self.if_same_person.items():
            agree_weight, disagree_weight = self.weights(field)
            rows += [
                (field, "same", m_prob, agree_weight),
                (field, "different", 1 - m_prob, disagree_weight),
            ]
        table = F.inline(F.array(*[F.struct(*map(F.lit, row)) for row in rows]))
        return (
            spark.range(1)
            .select(table)
            .toDF("field", "outcome", "share_of_matches", "bits")
        )

    def match_weight(self, candidate: Column) -> Column:
        """Return a candidate's log2 odds of a match versus a new player, ignoring null fields."""
        level = candidate["name_level"]
        level_probs = [
            F.when(level == name, m_prob) for name, m_prob in self.name_levels.items()
        ]
        prior_odds = self.known_share / (1 - self.known_share)
        weight = F.log2(F.coalesce(*level_probs) * prior_odds / candidate["n_rivals"])
        for field in COMPARISON_COLUMNS:
            agrees, (agree_weight, disagree_weight) = candidate[
                f"same_{field}"
            ], self.weights(field)
            weight += (
                F.when(agrees, agree_weight)
                .when(~agrees, disagree_weight)
                .otherwise(0.0)
            )
        return weight


def link_records(
    revised: DataFrame, roster: DataFrame
) -> tuple[DataFrame, LinkageModel]:
    """Fit the model on two cleaned tables and link each distinct revised record.

    The result has the record, its ``n_copies``, the best candidate's ``row_id``, ``name_level`` and
    ``match_weight``, and ``match_probability``. Probabilities are normalized across candidates, so
    two tied candidates get at most 0.5 each. A record without candidates has a null ``row_id`` and
    probability 0.
    """
    deduplicated = materialize(_distinct_records(revised, roster))
    distinct_roster = deduplicated.filter("is_listed").select(*MERGE_KEY, "row_id")
    comparisons = with_candidates(
        deduplicated.filter(F.col("n_copies") > 0), distinct_roster
    )
    model = _fit_linkage_model(comparisons, _estimate_chance_agreement(distinct_roster))
    logger.info("Learned %s", model)

    def score_candidate(candidate: Column) -> Column:
        negated_weight = -model.match_weight(candidate)
        passthrough_fields = [
            candidate[name].alias(name) for name in ("row_id", "name_level", "n_alike")
        ]
        return F.struct(negated_weight.alias("doubt"), *passthrough_fields)

    def odds(scored_candidate: Column) -> Column:
        return F.pow(F.lit(2.0), -scored_candidate["doubt"])

    best = F.array_min("weighed")
    total_odds = F.aggregate(
        "weighed", F.lit(1.0), lambda acc, c: acc + odds(c) * c["n_alike"]
    )
    links = comparisons.withColumn(
        "weighed", F.transform("candidates", score_candidate)
    ).select(
        *MERGE_KEY,
        "n_copies",
        best["row_id"].alias("row_id"),
        best["name_level"].alias("name_level"),
        (-best["doubt"]).alias("match_weight"),
        F.coalesce(odds(best) / total_odds, F.lit(0.0)).alias("match_probability"),
    )
    return links, model


def _distinct_records(revised: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each merge key's export count (``n_copies``) and minimum ``row_id`` if ``is_listed``."""
    combined = roster.select(
        *MERGE_KEY, "row_id", F.lit(True).alias("is_listed")
    ).unionByName(
        revised.select(*MERGE_KEY, F.lit(False).alias("is_listed")),
        allowMissingColumns=True,
    )
    return combined.groupBy(*MERGE_KEY).agg(
        F.count_if(~F.col("is_listed")).alias("n_copies"),
        F.bool_or("is_listed").alias("is_listed"),
        F.min("row_id").alias("row_id"),
    )


def _estimate_chance_agreement(roster: DataFrame) -> dict[str, float]:
    """Estimate each field's u probability from roster value counts within each nationality."""
    n = F.col("n").cast("double")
    field_values = roster.select(
        "nationality", *[F.col(c).cast("string") for c in COMPARISON_COLUMNS]
    )
    u_probs = (
        field_values.unpivot("nationality", list(COMPARISON_COLUMNS), "detail", "value")
        .dropna()
        .groupBy("detail", "nationality", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("detail", "nationality")
        .agg(F.sum(n * (n - 1)).alias("n_agreeing"), F.sum("n").alias("n"))
        .groupBy("detail")
        .agg((F.sum("n_agreeing") + 1) / (F.sum(n * (n - 1)) + 10))
    )
    return dict.fromkeys(COMPARISON_COLUMNS, 0.1) | dict(u_probs.collect())


def _fit_linkage_model(
    comparisons: DataFrame, u_by_field: dict[str, float]
) -> LinkageModel:
    """Fit the model to each record's closest candidate using expectation maximisation (EM).

    Spark counts the agreement patterns. There are at most a few thousand, so EM iterates over
    their counts on the driver without rescanning the data.
    """
    flags = [f"same_{field}" for field in COMPARISON_COLUMNS]

    def agreement_pattern(candidate: Column) -> Column:
        return F.struct(
            sum(F.when(candidate[flag], 1).otherwise(0) for flag in flags).alias(
                "n_agreeing"
            ),
            candidate["name_level"].alias("name_level"),
            (F.rint(F.log2(candidate["n_rivals"]) * 2) / 2).alias("rivalry"),
            *[candidate[flag].alias(flag) for flag in flags],
        )

    best_pattern = F.array_max(F.transform("candidates", agreement_pattern))
    pattern_counts = sorted(
        comparisons.groupBy(best_pattern).count().collect(), key=str
    )
    n_records = sum(n for _, n in pattern_counts)
    patterns = [(p, n) for p, n in pattern_counts if p is not None]
    counts = np.array([n for _, n in patterns], dtype=float)
    levels = np.array([NAME_LEVELS.index(p.name_level) for p, _ in patterns], dtype=int)
    expected_collisions = np.array([2.0**p.rivalry for p, _ in patterns])
    outcomes = np.array([[p[f] for f in flags] for p, _ in patterns], dtype=float)
    outcomes = outcomes.reshape(len(patterns), len(flags))
    agree, disagree = outcomes == 1, outcomes == 0
    u_probs = np.array([u_by_field[field] for field in COMPARISON_COLUMNS])

    match_probs = np.where(agree.sum(axis=1) >= disagree.sum(axis=1), 0.9, 0.1)
    for _ in range(_MAX_ITERATIONS):
        # Laplace smoothing keeps every probability strictly between 0 and 1.
        expected_matches = counts * match_probs
        prior = (expected_matches.sum() + 1) / (n_records + 2)
        level_probs = np.bincount(levels, expected_matches, len(NAME_LEVELS)) + 1.0
        level_probs /= level_probs.sum()
        m_probs = np.maximum(
            (expected_matches @ agree + 1)
            / (expected_matches @ (agree | disagree) + 2),
            u_probs,
        )

        log_bayes_factor = agree @ np.log(m_probs / u_probs) + disagree @ np.log(
            (1 - m_probs) / (1 - u_probs)
        )
        odds = (
            prior
            / (1 - prior)
            * level_probs[levels]
            / expected_collisions
            * np.exp(log_bayes_factor)
        )
        prev_match_probs = match_probs
        match_probs = odds / (1 + odds)
        if np.allclose(prev_match_probs, match_probs, rtol=0, atol=_TOLERANCE):
            break
    else:
        logger.warning(
            "The linkage model has not converged in %d iterations", _MAX_ITERATIONS
        )
    return LinkageModel(
        known_share=float(prior),
        name_levels=dict(zip(NAME_LEVELS, level_probs.tolist())),
        if_same_person=dict(zip(COMPARISON_COLUMNS, m_probs.tolist())),
        by_chance=u_by_field,
    )
