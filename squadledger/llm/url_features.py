"""URL parsing and lexical feature extraction for the URL classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadledger.llm.boosted_trees import N_BINS, bin_feature
from squadledger.llm.corpus import lower_ascii, extract_matches, share

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_parts() -> dict[str, Column]:
    """Extract ``host`` and ``path`` from ``url``; both are empty if it is null or has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from the end of the host to the next ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(_url_or_empty(), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def url_suffixes() -> dict[str, Column]:
    """Extract the last label of ``host`` and the file extension of ``path``, if any."""
    return {
        "host_suffix": F.substring_index("host", ".", -1),
        "path_suffix": F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)),
    }


def lexical_features() -> dict[str, Column]:
    """Return the binned features derived only from ``url``, ``host`` and ``path``."""
    url = _url_or_empty()
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return {
        "url_length": _binned_length(url),
        "host_length": _binned_length(host),
        "path_length": _binned_length(path),
        "host_depth": bin_feature(_count_matches(host, r"[^.]+")),
        "path_depth": bin_feature(_count_matches(path, r"[^/]+")),
        "host_hyphens": bin_feature(_count_matches(host, "-")),
        "digit_ratio": bin_feature(
            share(_count_matches(url, "[0-9]"), F.length(url)), 1 / N_BINS
        ),
        "host_digit_ratio": bin_feature(
            share(_count_matches(host, "[0-9]"), F.length(host)), 1 / N_BINS
        ),
        "entropy": bin_feature(entropy(url), 1 / 8),
        "n_parameters": bin_feature(_count_matches(query, "[^&;]+")),
    }


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - frequency * F.log2(frequency)

    return F.aggregate(
        F.array_distinct(extract_matches(text, "(?s).")), F.lit(0.0), add_entropy_term
    )


def _url_or_empty() -> Column:
    return F.coalesce("url", F.lit(""))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _binned_length(text: Column) -> Column:
    return bin_feature(F.log2(F.length(text) + 1), 1 / 6)
