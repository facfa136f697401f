"""Encode texts as arrays of token ids, serialized as little-endian unsigned integers."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from squadledger.llm.word_arrays import split_words
from squadledger.llm.worker_memory import clear_cache_when_idle

# Limits for each worker's token id cache: the number of words and the bytes per word.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 500


class Encoding(NamedTuple):
    """A ``tokenizers`` tokenizer serialized as JSON, with its end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it. Each distinct word is
    then encoded only once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Encoding:
        """Load a tokenizer. It is serialized with the tasks, so executors do not need the file."""
        encoding = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        if by_word and not encoder_for(encoding).drops_white_space():
            raise ValueError(
                f"The tokenizer in {path} encodes white space, so by_word is wrong."
            )
        return encoding


@lru_cache(maxsize=1)
def encoder_for(encoding: Encoding) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(encoding)


clear_cache_when_idle(encoder_for.cache_clear)


class Encoder:
    """Encodes whole texts without truncation, padding or special tokens other than the end id."""

    def __init__(self, encoding: Encoding) -> None:
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._by_word = encoding.by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(encoding.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = self._serialize([encoding.end_id])
        self._remembered: dict[bytes, bytes] = {}

    def drops_white_space(self) -> bool:
        """Check whether a probe text gives the same ids when encoded whole and word by word."""
        probe = " One  two,\n\tthree "
        return self._encode_text(probe) == b"".join(
            map(self._encode_text, probe.split())
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's serialized ids followed by the end id. Texts must not be null."""
        if not self._by_word:
            return [self._encode_text(text) + self._end for text in texts.to_pylist()]
        words = split_words(texts)
        encoded_vocabulary = self._look_up(
            words.vocabulary.cast(pa.binary()).to_pylist()
        )
        encoded_words = pa.array(encoded_vocabulary, pa.binary()).take(words.ids)
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, encoded_words), b""
        )
        return [ids + self._end for ids in encoded_texts.to_pylist()]

    def _serialize(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.id_type).tobytes()

    def _encode_text(self, text: str) -> bytes:
        return self._serialize(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._remembered
        results = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            encoded = self._encode_words([words[i].decode() for i in batch_indices])
            has_capacity = len(cache) < _MAX_CACHED_WORDS
            for i, ids in zip(batch_indices, encoded):
                results[i] = ids
                if has_capacity and len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                    cache[words[i]] = ids
        return results

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        starts = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        ids = self._serialize(encoded.ids)
        bounds = (starts * self.id_type.itemsize).tolist()
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]
