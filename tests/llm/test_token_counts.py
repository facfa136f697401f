"""Test trie-based token counts against a reference that segments each word independently."""

import math
import random
from functools import cache

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from squadledger.llm import queries
from squadledger.llm.token_counts import (
    BYTE_LOG_PROBABILITY,
    UNITS_PER_NAT,
    WORD_START,
    ForwardTrie,
    count_tokens,
    read_piece_scores,
)
from tests.llm.corpora import (
    documents,
    make_documents,
    make_edge_case_rows,
    random_prose,
    split_words,
)
from tests.support.compare import assert_rows, collect_records
from tests.support.tables import read_rows


def best_segmentation_cost(word, scores, max_piece_length=16):
    """Return the minimum (fixed-point negative log probability, token count) of any segmentation."""
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        candidates = []
        for start in range(max(0, end - max_piece_length), end):
            (cost, n_tokens), piece = best[start], word[start:end]
            if piece in scores:
                candidates.append(
                    (cost + round(-scores[piece] * UNITS_PER_NAT), n_tokens + 1)
                )
            elif len(piece) == 1:
                n_bytes = len(piece.encode())
                candidates.append(
                    (
                        cost - n_bytes * BYTE_LOG_PROBABILITY * UNITS_PER_NAT,
                        n_tokens + n_bytes,
                    )
                )
        best.append(min(candidates))
    return best[-1]


@settings(database=None, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.sampled_from([-1.0, -2.0, -3.5])
    ),
    st.lists(st.text("abé🥅", max_size=9)),
    st.integers(1, 40),
)
def test_trie_finds_best_segmentation_across_resets(scores, words, max_nodes):
    trie = ForwardTrie(scores, max_nodes)
    assert [trie.insert(word) for word in words] == [
        best_segmentation_cost(word, scores) for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie({"t": -1.0}, max_nodes=100)
    for word in ("team", "tear", "tea", "team"):
        trie.insert(word)
    assert len(trie) == len(["", "t", "te", "tea", "team", "tear"])


def test_breaks_segmentation_ties_by_fewest_tokens(spark):
    scores = {WORD_START: -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.5}
    token_counts = count_tokens(
        documents(spark, make_documents(["ab", "ba", "é"])), scores
    )
    assert_rows(token_counts, [(0, 1, 2, -3.0), (1, 1, 3, -3.0), (2, 1, 3, -61.0)])


def test_token_counts_match_reference_on_edge_cases(spark, spread_out):
    scores = read_piece_scores(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    rows = make_edge_case_rows() + make_documents(
        random_prose(random.Random(seed)) for seed in range(20)
    )
    get_word_cost = cache(
        lambda word: best_segmentation_cost(WORD_START + word, scores)
    )
    expected = []
    for row in rows:
        word_costs = list(map(get_word_cost, split_words(row["text"])))
        total_cost, n_tokens = (sum(pair[i] for pair in word_costs) for i in (0, 1))
        expected.append(
            (row["doc_id"], len(word_costs), n_tokens, -total_cost / UNITS_PER_NAT)
        )
    assert_rows(
        count_tokens(documents(spark, rows), scores, max_trie_nodes=5_000), expected
    )


def test_merge_rank_probabilities_sum_to_one_and_approximate_tokenizer_counts(
    spark, sample_tables
):
    model_file = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    assert sum(map(math.exp, read_piece_scores(model_file).values())) == pytest.approx(
        1
    )
    texts = [
        " ".join(split_words(row["text"]))
        for row in read_rows(sample_tables, "documents")
    ]
    encoded = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(texts)
    total_tokens = sum(
        row["n_tokens"]
        for row in collect_records(queries.token_counts(spark, sample_tables))
    )
    assert total_tokens == pytest.approx(sum(map(len, encoded)), rel=0.05)


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), {"a": -1.0}).isEmpty()
