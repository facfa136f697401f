"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the schema of ``docs``. See ``squadledger.llm`` and each stage's operator for how
nulls, duplicate rows, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from squadledger.llm.cli import run_job
from squadledger.llm.decontamination import drop_contaminated
from squadledger.llm.execution import materialize_table
from squadledger.llm.jaccard_join import drop_near_duplicates
from squadledger.llm.mixing import MixturePlan, cyclic_weights
from squadledger.llm.quality_rules import drop_low_quality
from squadledger.llm.queries import SOURCE_WEIGHTS, export_tokens, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and outliers within each language and source."""
    return drop_low_quality(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word share. Copies keep their ``doc_id``."""
    return MixturePlan(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row to a token store and return its location, length and checksum."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", quality_rules),
    ("jaccard_join", jaccard_join),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing the token store to ``output_dir`` if given.

    Each stage reads the Parquet table written by the previous stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"output_dir": output_dir} if stage is token_output else {}
        docs = materialize_table(stage(spark, docs, sf_dir, **options))
    return docs


if __name__ == "__main__":
    run_job({"pipeline": run})
