r"""Parse CSV content from a string column, where each file may have a different schema.

Spark's ``from_csv`` requires one schema for all rows and does not report a line's field count.
Lines end with LF or CRLF. A quoted field extends to its closing quote, or to the end of the line
if unterminated. Within it, commas are literal and ``\"`` is an escaped quote.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadledger.functions.text import as_column

# A comma followed by a quoted or unquoted field. Possessive quantifiers prevent a stack overflow
# on long fields.
_FIELD_PATTERN = r',"?+((?<=")(?:\\"|[^"])*+|[^,]*+)[^,]*+'

# Skips any byte-order mark (BOM) and blank lines, then captures the first non-blank line.
_FIRST_LINE_PATTERN = r"^\ufeff?+(?>\s*\n)?+(\s*+\S[^\n]*?)(?:\r?\n|\z)"


def first_line(text: Column | str) -> Column:
    """Extract the first non-blank line without splitting the whole file; null if there is none."""
    line = F.regexp_extract(text, _FIRST_LINE_PATTERN, 1)
    return F.when(line != "", line)


def first_line_no(text: Column | str) -> Column:
    """Return the 1-based line number of a file's first non-blank line."""
    return F.regexp_count(F.regexp_extract(text, r"^\ufeff?+\s*+", 0), F.lit("\n")) + 1


def split_lines(text: Column | str) -> Column:
    """Split a file into lines, keeping blank lines and removing line endings and any BOM."""
    text = as_column(text)
    body = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
    return F.split(body, r"\r?\n")


def has_content(line: Column | str) -> Column:
    """Return whether a line contains a non-whitespace character."""
    return as_column(line).rlike(r"\S")


def split_fields(line: Column | str) -> Column:
    """Split a line into fields and remove enclosing quotes. Empty fields are empty strings."""
    line = as_column(line)
    escaped = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    # Lines never contain LF, so it is a safe delimiter for unescaping all fields in one pass.
    unescaped = F.split(
        F.replace(F.array_join(escaped, "\n"), F.lit('\\"'), F.lit('"')), "\n"
    )
    return F.when(line.contains('"'), unescaped).otherwise(F.split(line, ","))


def field_at(fields: Column | str, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or missing."""
    value = F.get(fields, position - 1)
    return F.when(value != "", value)
