"""Compute text quality statistics with row-level built-in expressions (no explode or shuffle)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadledger.llm.corpus import WORD_PATTERN, bind_once, extract_matches

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    - ``n_words``, ``word_chars``: words and their total length in code points;
    - ``n_symbols``, ``n_capitals``: characters matching ``SYMBOL_PATTERN`` and uppercase letters;
    - ``n_lines``, ``n_dup_lines``: lines with a word, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_matches(text, WORD_PATTERN),
        lambda w: bind_once(lines_with_words, lambda lines: build_counts(w, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    def hash_window(start: Column) -> Column:
        return F.xxhash64(*[words[start + offset] for offset in range(REPEAT_WINDOW)])

    def count_repeats(windows: Column) -> Column:
        # Most texts have no repeats, so a hash-based distinct check lets them skip the sort.
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        indexed = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        return F.when(all_distinct, 0).otherwise(
            bind_once(F.sort_array(indexed), _count_covered_words)
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_window
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(windows, count_repeats)
    ).otherwise(0)


def _count_covered_words(ordered: Column) -> Column:
    """Count the word positions covered by duplicate windows, given the windows sorted by hash."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = F.get(ordered, i - 1)
        next_entry = F.get(ordered, i + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    def get_positions(entry: Column) -> Column:
        return F.array(*[entry["start"] + offset for offset in range(REPEAT_WINDOW)])

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter(ordered, is_duplicate), get_positions))
        )
    )
