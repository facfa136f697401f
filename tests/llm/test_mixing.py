"""Test mixture targets against iterative redistribution, and check exact word budgets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from squadledger.llm.mixing import MixturePlan, cyclic_weights
from tests.llm.corpora import (
    make_document,
    documents,
    make_documents,
    make_edge_case_rows,
    random_sentence,
    split_words,
)
from tests.support.compare import assert_rows, to_multiset, collect_records
from tests.support.tables import frame


def count_words_per_source(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    return sizes


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def make_weights_df(spark, **weights):
    return frame(spark, list(weights.items()), "source string, weight int")


def test_each_source_meets_its_word_budget_exactly(spark, spread_out):
    rng = random.Random(10)
    sources = rng.choices(
        ["Z", "a", "b", "é", "🥅", "￿", None], [60, 1, 9, 14, 20, 4, 9], k=400
    )
    texts = [
        " \n" * rng.randint(0, 1) + random_sentence(rng, rng.randint(1, 200))
        for _ in sources
    ]
    rows = [
        make_document(n, texts[n], source=source) for n, source in enumerate(sources)
    ]
    rows += [*make_edge_case_rows(), make_document(500, None, source="wordless")]
    sizes = count_words_per_source(rows)
    targets = reference_targets(sizes)
    budgets = Counter(
        {source: int(target + Fraction(1, 2)) for source, target in targets.items()}
    )

    docs = documents(spark, rows)
    plan = MixturePlan(docs, cyclic_weights(docs, (5, 2, 1)))
    source_by_doc = {
        (row["doc_id"], len(split_words(row["text"]))): row["source"] for row in rows
    }
    shares = collect_records(plan.shares())
    sampled_words = Counter()
    truncated_counts = Counter()
    for row in shares:
        source = source_by_doc[row["doc_id"], row["size"]]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[source] += row["taken"]
        truncated_counts[source] += row["taken"] % max(row["size"], 1) > 0
    assert (
        len(shares) == len(rows)
        and sampled_words == budgets
        and max(truncated_counts.values()) == 1
    )

    assert plan.documents().dtypes == docs.dtypes
    mixed = collect_records(plan.documents())
    assert count_words_per_source(mixed) == budgets
    for row in mixed:
        originals = [
            input_row["text"] or ""
            for input_row in rows
            if input_row["doc_id"] == row["doc_id"]
        ]
        assert any(text.startswith(row["text"]) for text in originals)
        assert row["n_chars"] == len(row["text"])


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, make_documents(["two words"] * 200))
    weights = make_weights_df(spark, web=1)
    baseline, repartitioned, reseeded = (
        to_multiset(
            MixturePlan(df, weights, budget_share=0.5, seed=seed)
            .shares()
            .filter("taken > 0"),
            "doc_id",
        )
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded
    assert (
        len(baseline) == 100 and 30 < sum(doc_id < 100 for (doc_id,) in baseline) < 70
    )


def test_truncates_duplicate_rows_evenly_and_excludes_unweighted_sources(spark):
    rows = [make_document(1, "a b c d")] * 2 + [
        make_document(2, "e f g h", source="other")
    ]
    plan = MixturePlan(documents(spark, rows), make_weights_df(spark, web=1, absent=9))
    assert_rows(plan.shares().select("doc_id", "taken"), [(1, 6), (1, 6), (2, 0)])
    assert to_multiset(plan.documents(), "text") == {("a b c d",): 2, ("a b",): 2}


def test_empty_input(spark):
    docs = documents(spark, [])
    assert MixturePlan(docs, cyclic_weights(docs, (5, 2, 1))).shares().isEmpty()
