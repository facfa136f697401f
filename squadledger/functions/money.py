"""Parse currency strings such as ``€12.5M`` into exact euro amounts, and aggregate them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadledger.functions.text import as_column
from squadledger.schemas import AMOUNT, TOTAL

# Unit suffixes (million and thousand) and their powers of ten.
UNIT_EXPONENTS = {"M": 6, "K": 3}

_UNIT_PATTERN = f"[{''.join(UNIT_EXPONENTS)}]"
_AMOUNT_PATTERN = rf"^-?[0-9]++(?:\.[0-9]++)?{_UNIT_PATTERN}?\z"
_FORMATTING_CHARS_PATTERN = r"[^A-Za-z0-9.-]+"

# A euro sign and a whole number of euros below 10**15, which a double represents exactly.
_WHOLE_EUROS_PATTERN = (
    rf"^€[0-9]{{1,9}}+(?:\.[0-9]{{1,3}}+{_UNIT_PATTERN}|{_UNIT_PATTERN}?)\z"
)


def parse_amount(text: Column | str) -> Column:
    """Parse a euro amount as ``decimal(18,2)``, rounding half away from zero to the nearest cent.

    Currency symbols, separators and whitespace are ignored. The rest must be a signed decimal
    number with an optional uppercase unit suffix. Invalid input and overflow return null:
    ``€1,250`` is 1250.00 and ``-€3K`` is -3000.00, but ``€5k`` is null.
    """
    text = as_column(text)
    cleaned = F.regexp_replace(text, _FORMATTING_CHARS_PATTERN, "")
    whole_euros = (
        _to_scientific_notation(F.substr(text, F.lit(2))).cast("double").cast("long")
    )
    # Fast path: nearly every value skips the regex replacement and BigDecimal parsing.
    return F.when(text.rlike(_WHOLE_EUROS_PATTERN), whole_euros.cast(AMOUNT)).when(
        cleaned.rlike(_AMOUNT_PATTERN),
        _to_scientific_notation(cleaned).try_cast(AMOUNT),
    )


def _to_scientific_notation(text: Column) -> Column:
    """Replace the unit suffix with an exponent, so one cast scales exactly at any precision."""
    for unit, exponent in UNIT_EXPONENTS.items():
        text = F.replace(text, F.lit(unit), F.lit(f"E{exponent}"))
    return text


def parse_legacy_amount(text: Column | str) -> Column:
    """Parse with the legacy rule, which drops decimal points and signs: ``€2.5M`` is 25 million.

    Used to reproduce and audit figures published under that rule.
    """
    return parse_amount(F.replace(F.replace(text, F.lit(".")), F.lit("-")))


def total(amount: Column | str) -> Column:
    """Sum a group's amounts as ``decimal(28,2)``; null if it has no non-null amounts."""
    return F.sum(amount).cast(TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Sum a group's amounts as ``decimal(28,2)``; zero if it has no non-null amounts."""
    return F.coalesce(total(amount), F.lit(0).cast(TOTAL))


def label_ratio_outlier(
    amount: Column | str, baseline: Column | str, factor: int, *, above: str, below: str
) -> Column:
    """Label a positive amount at least ``factor`` times above or below its baseline; else null."""
    amount = as_column(amount)
    baseline = as_column(baseline)
    return F.when(amount >= baseline * factor, above).when(
        amount * factor <= baseline, below
    )
