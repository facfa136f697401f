"""Score documents by the expected fraction of their text that is in good-quality lines."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.llm.chain_crf import ChainModel, fit_chain_crf
from squadledger.llm.corpus import select_with_doc_key
from squadledger.llm.execution import bounded_sample, ship_library, materialize_table
from squadledger.llm.line_features import LineBatch, extract_line_features
from squadledger.llm.word_arrays import lengths_to_offsets
from squadledger.llm.worker_memory import iter_batches_while_busy

_EXAMPLE_SCHEMA = (
    "text_hash long, label double, lengths array<int>, features array<double>"
)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4_000, max_lines: int = 128
) -> ChainModel:
    """Train the line-level model on ``labels``, which has a 0 or 1 ``quality`` per ``doc_id``.

    Samples at most ``max_documents`` labelled documents by hash, then keeps those with at most
    ``max_lines`` lines. Features are extracted on the executors, so no text is collected to the
    driver. Label rows containing a null are ignored, and conflicting labels are averaged. With no
    labelled documents, the model scores everything 0.5.
    """
    ship_library(docs.sparkSession)
    doc_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    doc_labels = materialize_table(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(doc_labels, F.xxhash64("doc_id"), max_documents)
    )
    examples = (
        select_with_doc_key(docs)
        .join(sampled_labels, "doc_id")
        .filter(F.size(F.split("text", "\n")) <= max_lines)
    )
    examples = materialize_table(
        examples.mapInArrow(_featurize_batches, _EXAMPLE_SCHEMA)
    )
    # A doc_id may match multiple rows, so apply the limit again.
    sample = examples.orderBy("text_hash", "label").limit(max_documents).toArrow()
    if not sample.num_rows:
        return ChainModel()

    lengths, features = (
        sample[name].combine_chunks() for name in ("lengths", "features")
    )
    lines = LineBatch(
        features.flatten().to_numpy().reshape(len(lengths.flatten()), -1),
        lengths.flatten().to_numpy(),
        lengths.value_lengths().to_numpy(),
    )
    return fit_chain_crf(lines, sample["label"].to_numpy())


def score_documents(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and per-line ``good_lines`` flags for each row.

    A line is good if its marginal probability is at least 0.5. A null or empty text is scored as
    one blank line. Each score depends only on the row's text, so this is one scan with no shuffle.
    """
    ship_library(docs.sparkSession)
    scores = select_with_doc_key(docs).mapInArrow(
        partial(_score_batches, model),
        "doc_id long, score double, good_lines array<boolean>",
    )
    return materialize_table(scores)


def _group_by_document(values: np.ndarray, lines: LineBatch) -> pa.ListArray:
    """Group per-line scalars or vectors into one flat list per document."""
    values_per_line = values.size // len(values)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lines.per_document) * values_per_line, values.ravel()
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_batches_while_busy(batches):
        lines = extract_line_features(batch["text"])
        yield pa.record_batch(
            {
                "text_hash": batch["text_hash"],
                "label": batch["label"],
                "lengths": _group_by_document(lines.lengths.astype(np.int32), lines),
                "features": _group_by_document(lines.features, lines),
            }
        )


def _score_batches(
    model: ChainModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batches_while_busy(batches):
        lines = extract_line_features(batch["text"])
        line_probs = model.good_lines(lines)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                # Round away floating-point noise, which depends on the other rows in the batch.
                "score": np.clip(lines.average(line_probs), 0, 1).round(9),
                "good_lines": _group_by_document(line_probs >= 0.5, lines),
            }
        )
