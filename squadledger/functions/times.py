"""UTC date and month helpers, plus sort keys and arrival delays for salary updates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadledger.functions.text import as_column

MICROS_PER_HOUR = 60 * 60 * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Roughly 150,000 years before the epoch, in microseconds, so null timestamps sort first.
_NULL_TIME_SENTINEL = -5 * 10**18


def utc_date(moment: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    micros = F.unix_micros(moment)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(F.rint(midnight_micros / MICROS_PER_DAY).cast("int"))


def month_index(moment: Column | str) -> Column:
    """Return the number of months since year 0 in UTC, so consecutive months differ by one."""
    date = utc_date(moment)
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column | str) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    index = as_column(index)
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def update_sort_key() -> Column:
    """Return a key that sorts updates by issue time (nulls first) and ID, ignoring arrival time."""
    return F.struct("issued_at", "update_id")


def numeric_update_sort_key() -> Column:
    """Return a numeric key with the same ordering as ``update_sort_key``.

    A numeric value lets Spark use hash aggregation, whereas a struct forces sort aggregation.
    """
    micros = F.coalesce(F.unix_micros("issued_at"), F.lit(_NULL_TIME_SENTINEL))
    return micros.cast("decimal(19)") * Decimal(2**64) + F.coalesce(
        "update_id", F.lit(-(2**63))
    )


def delay_micros() -> Column:
    """Return an update's issue-to-arrival delay in microseconds; negative if it arrived early."""
    return F.unix_micros("received_at") - F.unix_micros("issued_at")
