"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.operators.ordering import (
    AddRunning,
    apply_with_skew_handling,
    previous_non_null,
)


def as_of_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], *, at: str, since: str
) -> DataFrame:
    """Join each row to the latest change for its key where ``since`` <= the row's ``at``.

    Both time columns must be non-null, and ``changes`` must be unique per key and time. Rows that
    precede all changes get nulls. To avoid join fan-out, both sides are unioned and ordered by
    time, and each change is forward-filled. Skewed keys are processed in slices.
    """
    change_cols = [name for name in changes.columns if name not in keys]
    row_cols = [name for name in df.columns if name not in keys]
    timeline = changes.select(
        *keys, F.col(since).alias("_moment"), F.struct(*change_cols).alias("_change")
    ).unionByName(
        df.select(*keys, F.col(at).alias("_moment"), F.struct(*row_cols).alias("_row")),
        allowMissingColumns=True,
    )

    def forward_fill(events: DataFrame, add_running: AddRunning) -> DataFrame:
        # Changes have a null _row, so they sort before rows with the same timestamp.
        return add_running(
            events, keys, ["_moment", "_row"], _held=previous_non_null("_change")
        )

    return (
        apply_with_skew_handling(timeline, keys, forward_fill)
        .filter(F.col("_row").isNotNull())
        .select(
            *[name if name in keys else f"_row.{name}" for name in df.columns],
            "_held.*",
        )
    )
