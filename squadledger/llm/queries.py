"""Run each corpus operator on a full table under ``tables_dir``, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.llm.decontamination import contamination
from squadledger.llm.jaccard_join import near_duplicate_groups
from squadledger.llm.line_dedup import delete_repeated_runs
from squadledger.llm.mixing import MixturePlan, cyclic_weights
from squadledger.llm.positional_index import build_index
from squadledger.llm.quality_classifier import score_documents, train_classifier
from squadledger.llm.quality_rules import evaluate_quality_rules
from squadledger.llm.secret_rules import BASE_RULES
from squadledger.llm.secret_scan import scan_versions
from squadledger.llm.token_counts import count_tokens, read_piece_scores
from squadledger.llm.token_encoder import Encoding
from squadledger.llm.token_store import read_index, read_tokens, write_token_store
from squadledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    seed_labels,
    train_url_model,
)
from squadledger.workspace import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path under ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and unigram tokens in each document."""
    piece_scores = read_piece_scores(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_table(spark, tables_dir, "documents"), piece_scores)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    return delete_repeated_runs(read_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    return evaluate_quality_rules(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_decontamination(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all documents and measure each one's overlap with the benchmark's word 10-grams."""
    index = build_index(read_table(spark, tables_dir, "documents"), output_dir)
    return contamination(index, read_table(spark, tables_dir, "benchmark")).drop(
        "text_hash"
    )


def secret_scan(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Locate secrets in each document. A ledger in ``output_dir`` makes later runs incremental."""
    docs = read_table(spark, tables_dir, "documents")
    scanned = scan_versions(
        docs, ["doc_id"], resolve_output_folder(spark, output_dir, "secret-ledger")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "path.doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with 20% of the labels held out."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    scores = score_documents(docs, train_classifier(docs, labels.filter(~is_held_out)))
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        F.size("good_lines").alias("n_lines"),
        F.size(F.array_remove("good_lines", True)).alias("n_bad_lines"),
    )


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words that the mixture samples from each document."""
    docs = read_table(spark, tables_dir, "documents")
    return MixturePlan(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).shares()


def token_output(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back a per-document summary."""
    return export_tokens(read_table(spark, tables_dir, "documents"), output_dir)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    store_dir = resolve_output_folder(docs.sparkSession, output_dir, "token-store")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_store(
        docs, store_dir, Encoding.from_file(tokenizer_path, END_ID, by_word=True)
    )
    return read_tokens(read_index(docs.sparkSession, store_dir), store_dir).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a tree model trained on seed labels."""
    pages = read_table(spark, tables_dir, "pages")
    return classify_urls(
        pages, train_url_model(seed_labels(pages, URL_RULES)), URL_RULES
    )


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their four-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), width=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")
