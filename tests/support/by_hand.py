"""Plain-Python cleaning rules used by the brute-force reference implementations of the jobs."""

import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from functools import cache

from tests.support.tables import make_timestamp, read_rows


def remove_whitespace(text):
    return None if text is None else re.sub(r"\s", "", text, flags=re.ASCII)


def fold(text):
    return None if text is None else remove_whitespace(text.lower())


def number(text):
    return (
        int(remove_whitespace(text))
        if re.fullmatch("[0-9]{1,9}", remove_whitespace(text) or "")
        else None
    )


def amount(text):
    stripped = re.sub(r"[^A-Za-z0-9.-]", "", text or "")
    match = re.fullmatch(r"(-?)([0-9]+(?:\.[0-9]+)?)([MK]?)", stripped)
    if not match:
        return None
    sign, magnitude, unit = match.groups()
    cents = int(
        Fraction(magnitude) * {"M": 10**8, "K": 10**5, "": 100}[unit] + Fraction(1, 2)
    )
    return Decimal(f"{sign}{cents}").scaleb(-2) if cents < 10**18 else None


_CLEANERS = {
    **dict.fromkeys(["player_name", "nationality", "club"], fold),
    **dict.fromkeys(["age", "score"], number),
    **dict.fromkeys(["market_value", "salary"], amount),
}


def read_cleaned_rows(tables_dir, *table_names):
    """Read and clean the given tables, skipping rows with a null player name or nationality."""
    return [
        row | {column: clean(row[column]) for column, clean in _CLEANERS.items()}
        for name in table_names
        for row in read_rows(tables_dir, name)
        if row["player_name"] is not None and row["nationality"] is not None
    ]


def read_continent_lookup(tables_dir):
    codes_by_country = defaultdict(list)
    for row in read_rows(tables_dir, "countries"):
        code = remove_whitespace(row["continent"] or "").replace("'", "")
        if code and row["country"] is not None:
            codes_by_country[fold(row["country"])].append(code)
    return {country: min(codes) for country, codes in codes_by_country.items()}


def update_order(update):
    return (
        update["issued_at"] is not None,
        update["issued_at"] or make_timestamp(),
        update["update_id"],
    )


def group_rows(rows, *columns):
    """Group rows into lists, keyed by one column's value or a tuple of several columns' values."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


@cache
def edits(one, other):
    """Compute the Levenshtein distance using standard dynamic programming."""
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(other, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
