"""Streaming ingestion of roster files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from squadledger.functions.money import total
from squadledger.operators.cleaning import cleaned, has_player_key
from squadledger.operators.file_lines import parse_data_lines
from squadledger.schemas import CLEAN_FIELDS, PLAYER_COLUMNS, TEXT, TOTAL, schema_of
from squadledger.streaming.job import MicroBatchJob
from squadledger.workspace import held

_FILE_FIELDS = {"file_id": LongType(), "file_name": TEXT}
_ROSTER_SCHEMA = schema_of(**_FILE_FIELDS, line_no=IntegerType(), **CLEAN_FIELDS)
_QUARANTINE_SCHEMA = schema_of(
    **_FILE_FIELDS, line_no=IntegerType(), reason=TEXT, line_text=TEXT
)
_RECEIPTS_SCHEMA = schema_of(
    **_FILE_FIELDS,
    n_lines=LongType(),
    n_loaded=LongType(),
    n_rejected=LongType(),
    total_salary=TOTAL,
)


class FileIngest(MicroBatchJob):
    """Cleans and loads incoming roster files, quarantining lines that are malformed or lack a key.

    Every file, even an empty one, gets a load receipt, written only after its lines are stored.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.roster = self.table("roster", _ROSTER_SCHEMA)
        self.quarantine = self.table("quarantine", _QUARANTINE_SCHEMA)
        self.receipts = self.table("receipts", _RECEIPTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("landed_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        reject_reason = F.coalesce("defect", F.when(~has_player_key(), "unnamed"))
        parsed_df = parse_data_lines(batch_df).select(
            *_FILE_FIELDS,
            "line_no",
            *map(cleaned, PLAYER_COLUMNS),
            reject_reason.alias("reason"),
            F.when(reject_reason.isNotNull(), F.col("line_text")).alias("line_text"),
        )
        with held(parsed_df) as lines_df:
            self.roster.apply(batch_id, lines_df.filter(F.col("reason").isNull()))
            self.quarantine.apply(
                batch_id, lines_df.filter(F.col("reason").isNotNull())
            )
            self.receipts.apply(batch_id, _build_receipts(batch_df, lines_df))

    def result(self) -> DataFrame:
        return self.receipts.read()


def _build_receipts(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.unionByName(files_df.select(*_FILE_FIELDS), allowMissingColumns=True)
        .groupBy(*_FILE_FIELDS)
        .agg(
            F.count("line_no").alias("n_lines"),
            (F.count("line_no") - F.count("reason")).alias("n_loaded"),
            F.count("reason").alias("n_rejected"),
            total(F.when(F.col("reason").isNull(), F.col("salary"))).alias(
                "total_salary"
            ),
        )
    )
