"""Streaming jobs that deduplicate and monitor raw salary updates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampType

from squadledger.functions.money import total
from squadledger.functions.times import delay_micros, utc_date
from squadledger.operators.cleaning import clean_rows
from squadledger.operators.enrichment import with_continent_group
from squadledger.schemas import (
    AMOUNT,
    CLEAN_FIELDS,
    PLAYER_COLUMNS,
    TEXT,
    TOTAL,
    schema_of,
)
from squadledger.streaming.job import MicroBatchJob, deduplicate_stream
from squadledger.workspace import held

_CHANGES_SCHEMA = schema_of(
    **CLEAN_FIELDS, issued_at=TimestampType(), update_id=LongType()
)
_UPDATE_FIELDS = {
    "update_id": LongType(),
    "player_name": TEXT,
    "nationality": TEXT,
    "salary": AMOUNT,
    "issued_at": TimestampType(),
    "received_at": TimestampType(),
}
_QUARANTINE_SCHEMA = schema_of(**_UPDATE_FIELDS, timing=TEXT)
_TOTALS_SCHEMA = schema_of(
    issue_day=DateType(),
    continent_group=TEXT,
    n_on_time=LongType(),
    n_late=LongType(),
    total_salary=TOTAL,
)


class UpdateDedup(MicroBatchJob):
    """Deduplicates salary changes, including redeliveries and changes resent under a new ID.

    The deduplication key is the cleaned player columns plus ``issued_at``.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.changes = self.table("changes", _CHANGES_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            clean_rows(stream, *_CHANGES_SCHEMA.names), [*PLAYER_COLUMNS, "issued_at"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.changes.read()


class DailyUpdateTotals(MicroBatchJob):
    """Aggregates updates by UTC issue date and continent, and quarantines late or undated ones.

    Lateness is based on an update's issue and receipt timestamps rather than a watermark, so the
    totals do not depend on arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        countries: DataFrame,
        late_after: timedelta = timedelta(days=7),
    ) -> None:
        super().__init__(spark, output_dir)
        self.countries = countries
        self.late_after = late_after
        self.set_aside = self.table("set_aside", _QUARANTINE_SCHEMA)
        self.totals = self.table("totals", _TOTALS_SCHEMA, merge=_merge_totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        timing = (
            F.when(F.col("issued_at").isNull(), "undated")
            .when(delay_micros() > self.late_after // timedelta(microseconds=1), "late")
            .otherwise("on_time")
        )
        # A redelivered update is an exact duplicate, so deduplicate on all columns.
        return deduplicate_stream(
            clean_rows(stream, *_UPDATE_FIELDS), list(_UPDATE_FIELDS)
        ).withColumn("timing", timing)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = F.col("timing") == "on_time"
        with held(with_continent_group(batch_df, self.countries)) as updates_df:
            totals_df = (
                updates_df.dropna(subset="issued_at")
                .groupBy(utc_date("issued_at").alias("issue_day"), "continent_group")
                .agg(
                    F.count_if(is_on_time).alias("n_on_time"),
                    F.count_if(~is_on_time).alias("n_late"),
                    total(F.when(is_on_time, F.col("salary"))).alias("total_salary"),
                )
            )
            self.set_aside.apply(batch_id, updates_df.filter(~is_on_time))
            self.totals.apply(batch_id, totals_df)

    def result(self) -> DataFrame:
        return self.totals.read()


def _merge_totals(snapshot: DataFrame, later: DataFrame) -> DataFrame:
    return (
        snapshot.unionByName(later)
        .groupBy("issue_day", "continent_group")
        .agg(
            F.sum("n_on_time").alias("n_on_time"),
            F.sum("n_late").alias("n_late"),
            total("total_salary").alias("total_salary"),
        )
    )
