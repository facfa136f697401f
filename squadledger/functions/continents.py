"""Continent codes and their reporting groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadledger.functions.text import as_column

# The codes for South and North America, and their shared report label.
AMERICAS = ("SA", "NA")
AMERICA = "America"

# Africa, the Americas, Antarctica, Asia, Europe and Oceania.
CONTINENT_GROUPS = ("AF", AMERICA, "AN", "AS", "EU", "OC")


def continent_code(text: Column | str) -> Column:
    """Remove apostrophes and whitespace from a continent code; null if the result is empty."""
    code = F.regexp_replace(text, r"['\s]", "")
    return F.when(code != "", code)


def continent_group(code: Column | str) -> Column:
    """Map a continent code to its reporting group, combining North and South America."""
    code = as_column(code)
    return F.when(code.isin(*AMERICAS), AMERICA).otherwise(code)
