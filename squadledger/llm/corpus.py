"""The document key, and the joins and column expressions shared by corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.llm.execution import is_broadcastable, materialize_table

DOC_KEY = ("doc_id", "text_hash")

# In Java regexes, whitespace is the space plus the characters from tab through carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def select_with_doc_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``DOC_KEY`` columns, a non-null ``text`` and ``extra_cols``."""
    key_cols = [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]
    return docs.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def anti_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``doc_keys``, keeping all columns."""
    return _join_on_doc_key(docs, doc_keys, "left_anti")


def semi_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is in ``doc_keys``, keeping all columns."""
    return _join_on_doc_key(docs, doc_keys, "left_semi")


def _join_on_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = materialize_table(doc_keys.select(*DOC_KEY))
    # Duplicate keys do not affect the result, but they would cause skew in a shuffle join.
    keys = F.broadcast(keys) if is_broadcastable(keys) else keys.distinct()
    same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
    return docs.join(
        keys, same_id & (F.xxhash64(docs["text"]) == keys["text_hash"]), how
    )


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the leftmost non-overlapping matches of a Java regex, or a capture group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII strings use Spark's much faster ``lower``."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
