"""Test similar pairs and connected components against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from squadledger.llm import queries
from squadledger.llm.jaccard_join import near_duplicate_groups, find_similar_pairs
from squadledger.llm.set_join import SetSimilarityJoin
from squadledger.llm.shingles import describe_sets
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_documents,
    make_edge_case_rows,
    random_prose,
    random_sentence,
    split_words,
)
from tests.support.compare import assert_rows, to_multiset, collect_records
from tests.support.tables import read_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def make_shingle_set(text, width):
    words = tuple(split_words(lower_ascii(text)))
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return frozenset(words[start : start + width] for start in starts)


def meets_jaccard_threshold(left, right, percent):
    return left and right and 100 * len(left & right) >= percent * len(left | right)


def reference_components(rows, width, percent):
    shingle_sets = [make_shingle_set(row["text"], width) for row in rows]
    components = [{node} for node in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], percent):
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    for row, shingles, component in zip(rows, shingle_sets, components):
        ids = {rows[node]["doc_id"] for node in component} - {None}
        yield row["doc_id"], len(shingles), min(ids, default=None), len(component)


def make_near_duplicate_texts(rng, n_groups, max_variants):
    """Generate groups of texts by editing earlier variants, so many pairs are near a threshold."""
    texts = []
    for _ in range(n_groups):
        variants = [split_words(random_sentence(rng, rng.randint(3, 60)))]
        for _ in range(rng.randint(0, max_variants)):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["x", "Y", "y"], k=rng.randint(0, 2)
            )
            variants.append(words)
        texts += [
            " ".join(words) + rng.choice(["", "", " a shared footer"])
            for words in variants
        ]
    return rng.sample(texts, len(texts))


def test_components_of_edge_case_and_near_duplicate_texts(spark, spread_out):
    rows = make_edge_case_rows() + make_documents(
        make_near_duplicate_texts(random.Random(14), 25, 20)
    )
    groups_df = near_duplicate_groups(documents(spark, rows), width=4, percent=85)
    assert_rows(groups_df.select(*RESULT_COLUMNS), reference_components(rows, 4, 85))


def test_components_when_all_shingles_are_frequent(spark):
    rng = random.Random(15)
    rows = make_documents(
        " ".join(rng.sample("abcdefghijklmn", rng.randint(3, 9))) for _ in range(150)
    )
    groups_df = near_duplicate_groups(documents(spark, rows), width=1, percent=75)
    assert_rows(groups_df.select(*RESULT_COLUMNS), reference_components(rows, 1, 75))


def test_finds_all_shingle_set_pairs_at_or_above_threshold(spark):
    texts = [
        "a b c d e",
        "a b c d e f",
        *make_near_duplicate_texts(random.Random(16), 12, 12),
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, make_documents(texts)), width=2, percent=80
    )
    sets_by_digest = {
        row["digest"]: make_shingle_set(texts[row["doc_id"]], 2)
        for row in collect_records(members_df)
    }
    assert len(sets_by_digest) == len({make_shingle_set(text, 2) for text in texts})

    actual = Counter(
        (
            frozenset(
                [sets_by_digest[row["digest"]], sets_by_digest[row["other_digest"]]]
            ),
            row["similarity"],
        )
        for row in collect_records(pairs_df)
    )
    expected_pairs = [
        pair
        for pair in combinations(sets_by_digest.values(), 2)
        if meets_jaccard_threshold(*pair, 80)
    ]
    assert actual == Counter(
        (frozenset([a, b]), len(a & b) / len(a | b)) for a, b in expected_pairs
    )
    assert min(similarity for _, similarity in actual) == 0.8


@pytest.fixture
def n_compared(monkeypatch):
    """Record the number of distinct candidate pairs in each ``_count_overlaps`` call."""
    counts = []
    count_overlaps = SetSimilarityJoin._count_overlaps

    def count_overlaps_spy(join, pairs):
        counts.append(pairs.select("node", "other.node").distinct().count())
        return count_overlaps(join, pairs)

    monkeypatch.setattr(SetSimilarityJoin, "_count_overlaps", count_overlaps_spy)
    return counts


def test_finds_single_match_among_near_misses_with_few_comparisons(spark, n_compared):
    rng = random.Random(20)
    template = [f"word{number}" for number in range(100)]
    variants = [
        rng.sample(template, 90) + [f"own{n}.{k}" for k in range(10)]
        for n in range(600)
    ]
    rows = make_documents(map(" ".join, [*variants, variants[0][:90]]))
    groups_df = near_duplicate_groups(documents(spark, rows), width=1, percent=81)
    assert_rows(groups_df.select(*RESULT_COLUMNS), reference_components(rows, 1, 81))
    assert sum(n_compared) < 25 * len(rows)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, n_compared):
    rng, n_copies = random.Random(17), 600
    original = random_prose(rng, 8)
    rows = make_documents(
        f"{original} {random_sentence(rng, 4)}" for _ in range(n_copies)
    )
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert to_multiset(groups_df, "component_id") == {(0,): n_copies}
    assert sum(n_compared) < 3 * n_copies


def test_texts_sharing_only_a_footer_are_not_join_candidates(spark):
    rng = random.Random(18)
    footer = random_sentence(rng, 20)
    rows = make_documents([f"{random_prose(rng, 12)}\n{footer}" for _ in range(50)] * 2)
    assert describe_sets(documents(spark, rows), 5, 80).filter("can_link").isEmpty()


def test_query_matches_reference_on_sample_tables(spark, sample_tables):
    expected = reference_components(read_rows(sample_tables, "documents"), 4, 85)
    assert_rows(queries.jaccard_join(spark, sample_tables), expected)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        near_duplicate_groups(documents(spark, []), percent=0)
