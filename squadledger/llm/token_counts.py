"""Count each document's tokens under a unigram model, without materializing the tokens.

A unigram model (Kudo, "Subword Regularization", 2018) segments a word into its most likely pieces.
The best segmentation of a prefix does not depend on what follows, so words with a common prefix
share that work: each task inserts its distinct words into a trie and computes each node's forward
score once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from squadledger.llm.corpus import select_with_doc_key
from squadledger.llm.execution import ship_library, materialize_table
from squadledger.llm.word_arrays import split_words, segment_sums
from squadledger.llm.worker_memory import iter_batches_while_busy

WORD_START = "▁"

# Byte fallback: an out-of-vocabulary character becomes one token per UTF-8 byte, each with this
# log probability.
BYTE_LOG_PROBABILITY = -30.0

# A cost is packed into one integer: the high bits hold the negative log probability in these
# fixed-point units, and the low bits hold the token count. This keeps sums exact and breaks ties
# in favour of the segmentation with fewer tokens.
UNITS_PER_NAT = 10_000
_TOKEN_BITS = 32


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Read the log probability of each text piece from a SentencePiece model.

    A BPE model stores integer merge ranks instead of probabilities. Its pieces are assigned Zipfian
    probabilities, so the resulting token counts only approximate those of the BPE algorithm.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in reserved_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    return dict(zip(map(model.id_to_piece, ids), scores))


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], max_trie_nodes: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``log_probability`` for each row.

    The token count and log probability are those of the best segmentation. Words are split on
    ASCII whitespace, which produces no tokens, and prefixed with ``WORD_START``. Null or empty
    texts yield zeros. Rows are processed independently in one scan with no shuffle. The trie is
    reset when it exceeds ``max_trie_nodes``, which bounds memory without affecting the counts.
    """
    ship_library(docs.sparkSession)
    counts = select_with_doc_key(docs).mapInArrow(
        partial(_count_batches, dict(piece_scores), max_trie_nodes),
        "doc_id long, n_words long, n_tokens long, log_probability double",
    )
    return materialize_table(counts)


def _count_batches(
    piece_scores: Mapping[str, float], max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = ForwardTrie(piece_scores, max_nodes)
    for batch in iter_batches_while_busy(batches):
        words = split_words(batch["text"])
        word_costs = [
            trie.insert(WORD_START + word) for word in words.vocabulary.to_pylist()
        ]
        cost_units, token_counts = np.array(word_costs, dtype=np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "n_tokens": segment_sums(token_counts[words.ids], words.bounds),
                "log_probability": -segment_sums(cost_units[words.ids], words.bounds)
                / UNITS_PER_NAT,
            }
        )


def _token_cost(log_probability: float) -> int:
    return (round(-log_probability * UNITS_PER_NAT) << _TOKEN_BITS) + 1


class ForwardTrie:
    """A word trie in which each node stores the cost of the best segmentation of its prefix.

    Each node also stores its context: the longest suffix of its prefix that begins some piece. The
    context and a child's character fully determine which pieces end at that child.
    """

    def __init__(self, piece_scores: Mapping[str, float], max_nodes: int) -> None:
        self._piece_costs = {
            piece: _token_cost(score) for piece, score in piece_scores.items()
        }
        self._openings = {
            piece[:n] for piece in piece_scores for n in range(1, len(piece) + 1)
        }
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._costs)

    def _clear(self) -> None:
        self._children: dict[str, dict[int, int]] = defaultdict(dict)
        self._costs, self._contexts = [0], [""]
        self._steps: dict[str, tuple[str, list[tuple[int, int]]]] = {}

    def insert(self, word: str) -> tuple[int, int]:
        """Insert a word and return the unpacked cost of its best segmentation.

        The result is the negative log probability in fixed-point units, and the token count.
        """
        if len(self._costs) > self._max_nodes:
            self._clear()
        children = self._children
        costs = self._costs
        contexts = self._contexts
        node, forward_costs = 0, [0]
        for character in word:
            child = children[character].get(node)
            if child is None:
                extended_context = contexts[node] + character
                context, matching_pieces = self._steps.get(
                    extended_context
                ) or self._step(extended_context)
                child = children[character][node] = len(costs)
                costs.append(
                    min(
                        [
                            forward_costs[-length] + cost
                            for length, cost in matching_pieces
                        ]
                    )
                )
                contexts.append(context)
            node = child
            forward_costs.append(costs[node])
        return divmod(costs[node], 1 << _TOKEN_BITS)

    def _step(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Cache and return the next context and the length and cost of pieces that end ``text``."""
        suffixes = [text[start:] for start in range(len(text))]
        piece_costs = self._piece_costs
        matching_pieces = [
            (len(suffix), piece_costs[suffix])
            for suffix in suffixes
            if suffix in piece_costs
        ]
        if text[-1] not in piece_costs:
            matching_pieces.append(
                (1, len(text[-1].encode()) * _token_cost(BYTE_LOG_PROBABILITY))
            )
        context = next((suffix for suffix in suffixes if suffix in self._openings), "")
        self._steps[text] = context, matching_pieces
        return context, matching_pieces
