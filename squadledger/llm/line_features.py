"""Extract language-agnostic numeric features for each line in a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from squadledger.llm.word_arrays import (
    lengths_to_offsets,
    differs_from_previous,
    lengths_to_segment_ids,
    split_words,
    segment_sums,
)

# Uppercase letters, digits, sentence punctuation and symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?",
    "!#$%&*+<=>@[\\]^_`{|}~",
)
_SENTENCE_ENDS = list(".!?\"'")
_MAX_SHORT_WORD_LENGTH = 3


class LineBatch(NamedTuple):
    """The lines of consecutive documents, with one ``features`` row and one length per line."""

    features: np.ndarray
    lengths: np.ndarray
    per_document: np.ndarray

    def is_first(self) -> np.ndarray:
        """Return a boolean mask of the first line of each document."""
        return differs_from_previous(lengths_to_segment_ids(self.per_document))

    def weights(self) -> np.ndarray:
        """Return each line's length as a fraction of its document's length."""
        doc_lengths = segment_sums(self.lengths, lengths_to_offsets(self.per_document))
        return self.lengths / np.repeat(doc_lengths, self.per_document)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the length-weighted mean of per-line ``values`` for each document."""
        return np.bincount(
            lengths_to_segment_ids(self.per_document), self.weights() * values
        )

    def with_neighbours(self) -> np.ndarray:
        """Concatenate the current, previous and next line's features, plus first/last line flags.

        At a document boundary, the line's own features replace those of the missing neighbour.
        """
        is_first = self.is_first()[:, None]
        features = self.features
        is_last = np.roll(is_first, -1)
        prev_features = np.where(is_first, features, np.roll(features, 1, axis=0))
        next_features = np.where(is_last, features, np.roll(features, -1, axis=0))
        return np.hstack([features, prev_features, next_features, is_first, is_last])


def extract_line_features(texts: pa.Array) -> LineBatch:
    """Split ``texts`` on ``\\n`` and compute the features of each line.

    Texts must not be null. Line lengths include the terminator, so they are never 0.
    """
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    line_counts = lines_by_doc.value_lengths().to_numpy()
    last_character = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    features = [
        *_word_features(lines),
        pc.is_in(last_character, pa.array(_SENTENCE_ENDS)).to_numpy(
            zero_copy_only=False
        ),
        _flag_duplicates(
            lengths_to_segment_ids(line_counts),
            lines.dictionary_encode().indices.to_numpy(),
        ),
    ]
    return LineBatch(
        np.column_stack(features), pc.utf8_length(lines).to_numpy() + 1, line_counts
    )


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    words = split_words(lines)

    def sum_per_line(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values[words.ids], words.bounds)

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_words = np.maximum(words.counts(), 1)
    n_chars = np.maximum(sum_per_line(word_lengths), 1)
    line_word_keys = (words.owners() << 32) | words.ids
    return [
        words.counts() == 0,
        np.log(n_words),
        np.log(n_chars / n_words),
        sum_per_line(word_lengths <= _MAX_SHORT_WORD_LENGTH) / n_words,
        segment_sums(~differs_from_previous(line_word_keys), words.bounds) / n_words,
        segment_sums(~differs_from_previous(np.sort(line_word_keys)), words.bounds)
        / n_words,
        *[
            sum_per_line(_count_characters(char_class, words.vocabulary)) / n_chars
            for char_class in _CHARACTER_CLASSES
        ],
    ]


def _count_characters(characters: str, words: pa.Array) -> np.ndarray:
    pattern = (
        "[" + "".join(f"\\x{ord(character):02x}" for character in characters) + "]"
    )
    return pc.count_substring_regex(words, pattern).to_numpy()


def _flag_duplicates(doc_indices: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(line_ids), dtype=bool)
    is_duplicate[np.unique((doc_indices << 32) | line_ids, return_index=True)[1]] = (
        False
    )
    return is_duplicate
