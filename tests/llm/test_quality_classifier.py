"""Test the linear-chain CRF against brute-force enumeration, and check held-out accuracy."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadledger.llm import queries
from squadledger.llm.chain_crf import loss_gradient, compute_marginals
from squadledger.llm.line_features import LineBatch
from squadledger.llm.quality_classifier import score_documents, train_classifier
from tests.llm.corpora import (
    documents,
    make_documents,
    make_edge_case_rows,
    random_prose,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, to_multiset, collect_records
from tests.support.tables import frame, read_rows

SAMPLE_LINES = LineBatch(
    features=None, lengths=np.arange(1, 13), per_document=np.array([3, 1, 6, 2])
)


def make_labels_df(spark, rows):
    return with_clashing_columns(frame(spark, rows, "doc_id long, quality int"))


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    unary = np.random.default_rng(1).normal(0, 2, 12)
    expected = []
    for scores in np.split(unary, np.cumsum(SAMPLE_LINES.per_document)[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(scores))))
        agreement_counts = np.array(
            [sum(a == b for a, b in pairwise(labels)) for labels in labellings]
        )
        weights = np.exp(labellings @ scores + coupling * agreement_counts)
        expected.extend(weights @ labellings / weights.sum())
    assert compute_marginals(unary, coupling, SAMPLE_LINES)[0] == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    design = rng.normal(size=(12, 3))
    theta = rng.normal(size=4)
    labels = np.array([1, 0, 1, 0.5])

    def loss(parameters):
        score = SAMPLE_LINES.average(
            compute_marginals(design @ parameters[:-1], parameters[-1], SAMPLE_LINES)[0]
        )
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    numerical_gradient = [
        (loss(theta + step) - loss(theta - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    assert loss_gradient(theta, design, SAMPLE_LINES, labels) == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_labels_lines_and_weights_score_by_line_length(spark, spread_out):
    rng = random.Random(9)

    def make_low_quality_text(n_lines=4):
        """Generate deliberately corrupted prose."""
        return random_prose(rng, n_lines).upper().replace(" ", "!! ")

    rows = make_documents(
        random_prose(rng) if doc_id % 2 else make_low_quality_text()
        for doc_id in range(80)
    )
    labels = [(n, n % 2) for n in range(80)] + [(None, 1), (1, None), (1, 1), (99, 0)]
    model = train_classifier(
        documents(spark, rows + make_edge_case_rows()), make_labels_df(spark, labels)
    )

    good_text = random_prose(rng, 15)
    bad_text = make_low_quality_text(5)
    (mixed,) = collect_records(
        score_documents(
            documents(spark, make_documents([f"{good_text}\n{bad_text}"])), model
        )
    )
    assert mixed["good_lines"] == [True] * 15 + [False] * 5
    assert mixed["score"] == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.05
    )

    edge_case_docs = documents(
        spark, make_edge_case_rows() + make_documents(["A line.\n" * 100_000])
    )
    scored = score_documents(edge_case_docs, model)
    assert to_multiset(scored.filter("score BETWEEN 0 AND 1"), "doc_id") == to_multiset(
        edge_case_docs, "doc_id"
    )
    assert len(to_multiset(scored.filter("doc_id BETWEEN 1000 AND 1003"), "score")) == 1


def test_predicts_held_out_labels_without_leakage(spark, larger_tables, tmp_path):
    result = queries.quality_classifier(spark, larger_tables)
    scored = {row["doc_id"]: row for row in collect_records(result)}
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0) for i, r in scored.items()
    )
    held_out = [
        r for r in read_rows(larger_tables, "labels") if scored[r["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predicted = [
            scored[r["doc_id"]]["predicted"]
            for r in held_out
            if r["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.9 * len(predicted) > 0

    is_held_out = F.col("doc_id").isin([row["doc_id"] for row in held_out]).cast("int")
    overrides = {"labels": {"quality": F.col("quality").bitwiseXOR(is_held_out)}}
    overrides["documents"] = {"lang": F.lit("other"), "source": F.lit("other")}
    for name, columns in overrides.items():
        table = queries.read_table(spark, larger_tables, name)
        table.withColumns(columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert to_multiset(queries.quality_classifier(spark, str(tmp_path))) == to_multiset(
        result
    )


def test_empty_labels_or_documents(spark):
    docs = documents(spark, make_documents(["Some text."]))
    model = train_classifier(docs, make_labels_df(spark, []))
    assert_rows(score_documents(docs, model).select("score"), [(0.5,)])
    empty_docs = documents(spark, [])
    assert score_documents(
        empty_docs, train_classifier(empty_docs, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()
