"""Streaming jobs that maintain current salaries and payrolls from raw updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from squadledger.functions.money import total
from squadledger.functions.times import update_sort_key
from squadledger.operators.cleaning import clean_rows, clean_non_null_rows
from squadledger.operators.joins import full_outer_join
from squadledger.schemas import (
    AMOUNT,
    CLEAN_FIELDS,
    MERGE_KEY,
    PLAYER_COLUMNS,
    PLAYER_KEY,
    TEXT,
    TOTAL,
    schema_of,
)
from squadledger.streaming.job import MicroBatchJob, track_max_per_key

_UPDATE_FIELDS = {"update_id": LongType(), "issued_at": TimestampType()}
_ROSTER_SCHEMA = schema_of(row_id=LongType(), **CLEAN_FIELDS, **_UPDATE_FIELDS)
_CONTRACT_SCHEMA = schema_of(club=TEXT, salary=AMOUNT)
_PAYROLL_SCHEMA = schema_of(club=TEXT, n_players=LongType(), payroll=TOTAL)


class SalaryUpsert(MicroBatchJob):
    """Continuously upserts salary updates into a stored roster by merge key.

    Each row records the update that set its salary, so there is no lateness cutoff, and an older
    update that arrives after a newer one has no effect.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.roster = self.table("roster", _ROSTER_SCHEMA, merge=_upsert_salaries)

    def start_from(self, players_df: DataFrame) -> None:
        """Seed a new roster from raw player rows. Call before the first batch."""
        self.roster.seed(clean_rows(players_df, "row_id", *PLAYER_COLUMNS))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_rows(stream, *PLAYER_COLUMNS, *_UPDATE_FIELDS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.groupBy(*MERGE_KEY).agg(_latest_change())
        self.roster.apply(batch_id, changes.select(*MERGE_KEY, "change.*"))

    def result(self) -> DataFrame:
        return self.roster.read().drop("issued_at")


def _versioned_salary() -> Column:
    return update_sort_key().withField("salary", F.col("salary"))


def _latest_change() -> Column:
    """Aggregate to the latest ``change`` with a non-null salary, or null if there is none."""
    return F.max(F.when(F.col("salary").isNotNull(), _versioned_salary())).alias(
        "change"
    )


def _upsert_salaries(roster: DataFrame, updates: DataFrame) -> DataFrame:
    joined_df = full_outer_join(
        roster, updates, MERGE_KEY, nulls_match=True, reduce_right=[_latest_change()]
    )
    # A row that was never updated has a null timestamp and ID, so it sorts before any change.
    latest_version = F.greatest(_versioned_salary(), "change")
    return joined_df.withColumn("winner", latest_version).select(
        "row_id", *MERGE_KEY, "winner.*"
    )


class ClubPayroll(MicroBatchJob):
    """Incrementally maintains club payrolls as salaries change and players transfer.

    Each player's current contract is stored in Spark's keyed state. A batch subtracts superseded
    contracts from the payrolls and adds the new ones, reading only its players' state buckets.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.payroll = self.table(
            "payroll", _PAYROLL_SCHEMA, merge=_apply_payroll_deltas
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        salaries_df = clean_non_null_rows(
            clean_rows(stream, *PLAYER_KEY, *_CONTRACT_SCHEMA.names, *_UPDATE_FIELDS),
            "salary",
        )
        # The JSON value starts with the sort key, so the maximum string is the latest update.
        sort_key = F.concat(
            _to_sortable_hex(F.unix_micros("issued_at")),
            _to_sortable_hex(F.col("update_id")),
        )
        key = F.struct(*PLAYER_KEY)
        contract = F.struct(sort_key.alias("turn"), *_CONTRACT_SCHEMA.names)
        return track_max_per_key(
            salaries_df.select(
                F.to_json(key).alias("key"), F.to_json(contract).alias("value")
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.payroll.apply(batch_id, _compute_payroll_deltas(batch_df))

    def result(self) -> DataFrame:
        return self.payroll.read()


def _to_sortable_hex(number: Column) -> Column:
    """Encode a long as 16 hexadecimal digits that preserve its sort order, with nulls first."""
    min_long = F.lit(-(2**63))
    return F.lpad(F.hex(F.coalesce(number, min_long).bitwiseXOR(min_long)), 16, "0")


def _compute_payroll_deltas(changes: DataFrame) -> DataFrame:
    contracts_df = changes.select(
        *[F.from_json(name, _CONTRACT_SCHEMA).alias(name) for name in changes.columns]
    )
    sign = F.when(F.col("when") == "after", 1).otherwise(-1)
    return (
        contracts_df.unpivot([], ["before", "after"], "when", "terms")
        .filter(F.col("terms").isNotNull())
        .groupBy(F.col("terms.club").alias("club"))
        .agg(
            F.sum(sign).alias("n_players"),
            total(F.col("terms.salary") * sign).alias("payroll"),
        )
    )


def _apply_payroll_deltas(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        snapshot.unionByName(changes)
        .groupBy("club")
        .agg(F.sum("n_players").alias("n_players"), total("payroll").alias("payroll"))
        .filter(F.col("n_players") > 0)
    )
