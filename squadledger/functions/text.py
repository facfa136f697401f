"""Normalize names and parse integers from strings.

Whitespace means space, tab, line feed, vertical tab, form feed and carriage return. A non-breaking
space is not treated as whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters matched by the regex class \s.
WHITESPACE = " \t\n\v\f\r"


def as_column(column: Column | str) -> Column:
    """Accept a Column or a column name, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def strip_whitespace(text: Column | str) -> Column:
    """Remove all whitespace, including internal whitespace."""
    # Literal replacements operate on bytes and take half the time of a regex.
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def collapse_whitespace(text: Column | str) -> Column:
    """Trim text for display and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def fold(text: Column | str) -> Column:
    """Normalize a name for comparison: lowercase it and remove whitespace, preserving accents."""
    return strip_whitespace(F.lower(text))


def parse_number(text: Column | str) -> Column:
    """Parse one to nine digits as an integer, ignoring whitespace; null for any other input."""
    text = as_column(text)
    # Fast path: nearly every value is already digits only and skips the regex replacement.
    digits = F.when(text.rlike(r"^[0-9]{1,9}\z"), text).when(
        text.rlike(r"^\s*+(?:[0-9]\s*+){1,9}\z"), F.regexp_replace(text, r"\s", "")
    )
    return digits.cast("int")
