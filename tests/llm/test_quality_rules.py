"""Test text metrics against plain Python, and per-group thresholds on synthetic low-quality text."""

import math
import random
from collections import Counter

import pytest

from squadledger.llm import quantile_sketch, queries
from squadledger.llm.quality_rules import evaluate_quality_rules
from tests.llm.corpora import (
    make_document,
    documents,
    make_documents,
    make_edge_case_rows,
    random_prose,
    split_words,
)
from tests.support.compare import assert_rows, to_multiset, collect_records
from tests.support.tables import frame, read_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_metrics_match_reference_on_edge_cases_and_random_text(spark, spread_out):
    rng = random.Random(3)
    fragments = ["a", "b", "A", "#", "é|", " ", " ", " ", "\n", "\r\n", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)]
    half_repeated = " ".join(["x"] * 25 + [str(number) for number in range(25)])
    rows = make_edge_case_rows() + make_documents(
        [*texts, "a a a", "a a a a", half_repeated, f"x {half_repeated}"]
    )
    evaluated = evaluate_quality_rules(documents(spark, rows))
    expected = [(row["doc_id"], *reference_base_metrics(row["text"])) for row in rows]
    assert_rows(evaluated.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    assert evaluated.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_thresholds_adapt_to_each_source(spark):
    rng = random.Random(4)

    def make_symbol_heavy_text():
        return random_prose(rng).replace(" ", " #")

    rows = [
        *make_documents((random_prose(rng) for _ in range(300)), source="news"),
        *make_documents(
            (make_symbol_heavy_text() for _ in range(60)), 300, source="forum"
        ),
        make_document(900, make_symbol_heavy_text(), source="news"),
        make_document(
            901, make_symbol_heavy_text(), source="too small, so judged by its language"
        ),
        make_document(
            902, make_symbol_heavy_text(), lang="too small, so judged by the corpus"
        ),
        make_document(903, random_prose(rng), lang=None, source=None),
        make_document(904, random_prose(rng).upper(), source="forum"),
    ]
    rejected = collect_records(
        evaluate_quality_rules(documents(spark, rows)).filter("NOT kept")
    )
    reasons = {row["doc_id"]: row["failed_rules"] for row in rejected}
    assert reasons == {
        900: ["symbols"],
        901: ["symbols"],
        902: ["symbols"],
        904: ["capitals"],
    }


def test_merged_sketches_match_global_sketch_and_respect_error_bound(spark):
    rng = random.Random(5)
    values = sorted([0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(800)])
    df = frame(
        spark, [(0, rng.randrange(3), v) for v in values], "g int, p int, v double"
    )
    merged = quantile_sketch.merge(quantile_sketch.sketch(df, ["g", "p"], "v"), ["g"])
    assert to_multiset(merged) == to_multiset(quantile_sketch.sketch(df, ["g"], "v"))

    quantiles = {"low": 0.125, "middle": 0.5, "top": 1.0}
    (estimates,) = collect_records(
        quantile_sketch.estimate_quantiles(merged, ["g"], **quantiles)
    )
    for name, quantile in quantiles.items():
        exact = values[math.ceil(quantile * len(values)) - 1]
        assert estimates[name] == pytest.approx(
            exact, rel=quantile_sketch.RELATIVE_ERROR
        )


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, larger_tables):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_rules(spark, larger_tables))
    }
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]]["kept"])
        for label in read_rows(larger_tables, "labels")
        if results_by_id[label["doc_id"]]["n_words"] >= 50
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_empty_input(spark):
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()
