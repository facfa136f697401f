"""Dictionary-encoded word arrays, so Python processes each distinct word only once per batch."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordBatch(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts())


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace. ``texts`` must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
