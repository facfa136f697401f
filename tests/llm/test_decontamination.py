"""Test index-based decontamination against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from squadledger.llm import queries
from squadledger.llm.decontamination import contamination, drop_contaminated
from squadledger.llm.positional_index import build_index, build_postings
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.tables import frame, read_rows


def extract_terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def build_ngram_index(items, width):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(1, len(terms) - width + 1) if terms else 0):
            ngram_index[terms[start : start + width]].add(
                "" if item_id is None else str(item_id)
            )
    return dict(ngram_index)


def reference_exact_matches(rows, items, width):
    ngram_index = build_ngram_index(items, width)
    lengths = set(map(len, ngram_index))
    for row in rows:
        terms = extract_terms(row["text"])
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(terms) - length + 1):
                if ids := ngram_index.get(terms[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(ids)
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield row["doc_id"], len(terms), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions)


def run_contamination_check(spark, rows, items, **options):
    benchmark_df = with_clashing_columns(
        frame(spark, items, "item_id long, text string")
    )
    index = build_index(documents(spark, rows))
    return contamination(index, benchmark_df, **options).drop("text_hash")


def random_text(rng, max_words):
    words = rng.choices(
        ["a", "A", "b", "é", "É", "c3", "d"], k=rng.randint(0, max_words)
    )
    return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)


def test_exact_matches_in_edge_case_and_random_texts(spark, spread_out):
    rng = random.Random(6)
    rows = make_edge_case_rows() + make_documents(
        random_text(rng, 150) for _ in range(60)
    )
    items = [(item_id, "d " + random_text(rng, 9)) for item_id in range(5, 25)]
    items += [
        (30, None),
        (31, "?!"),
        (32, "ONE"),
        (None, "same " * 6),
        (9, "two three"),
        items[0],
    ]
    items += [(33, row["text"]) for row in rows if row["doc_id"] in (2_000, None)]
    actual_df = run_contamination_check(spark, rows, items, window=4).drop("n_near")
    assert_rows(actual_df, reference_exact_matches(rows, items, 4))


def test_drop_contaminated_removes_only_rows_with_exact_matches(spark, spread_out):
    rng = random.Random(8)
    rows = make_documents(
        [*(random_text(rng, 60) for _ in range(30)), None, "", "x y", "x, z y"]
    )
    rows += [
        *rows[:10],
        {"doc_id": None, "text": "X Y"},
        {"doc_id": None, "text": "y x"},
    ]
    items = [(1, "a b d a b d"), (2, "x y"), (2, "x y"), (3, None)]
    pairs = [(row["doc_id"], row["text"]) for row in rows]
    contamination_flags = [
        contaminated for *_, contaminated in reference_exact_matches(rows, items, 3)
    ]
    assert any(contamination_flags) and not all(contamination_flags)

    docs_df = spark.createDataFrame(pairs, "doc_id long, text string")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    expected = [
        pair
        for pair, contaminated in zip(pairs, contamination_flags)
        if not contaminated
    ]
    assert_rows(drop_contaminated(docs_df, benchmark_df, window=3), expected)


def test_near_matches_in_random_texts(spark):
    rng = random.Random(7)
    rows = make_documents(random_text(rng, 150) for _ in range(30))
    items = [(item_id, random_text(rng, 8)) for item_id in range(12)]
    term_counts = Counter(term for row in rows for term in extract_terms(row["text"]))

    def iter_match_distances(terms, ngram):
        rarest_offset = min(
            range(len(ngram)), key=lambda offset: term_counts[ngram[offset]]
        )
        for start in (
            pos - rarest_offset
            for pos, term in enumerate(terms)
            if term == ngram[rarest_offset]
        ):
            yield max(
                min(
                    (
                        abs(pos - expected_pos)
                        for pos, term in enumerate(terms)
                        if term == expected_term
                    ),
                    default=9,
                )
                for expected_pos, expected_term in enumerate(ngram, start)
            )

    def count_near_matches(text):
        return sum(
            0 < d <= 2
            for ngram in build_ngram_index(items, 4)
            for d in iter_match_distances(extract_terms(text), ngram)
        )

    actual_df = run_contamination_check(spark, rows, items, window=4, slop=2).select(
        "doc_id", "n_near"
    )
    assert_rows(
        actual_df, [(row["doc_id"], count_near_matches(row["text"])) for row in rows]
    )


def test_query_matches_reference_on_sample_tables(spark, sample_tables):
    items = [
        (item["item_id"], item["text"])
        for item in read_rows(sample_tables, "benchmark")
    ]
    expected = list(
        reference_exact_matches(read_rows(sample_tables, "documents"), items, 10)
    )
    assert any(contaminated for *_, contaminated in expected)
    assert_rows(
        queries.benchmark_decontamination(spark, sample_tables).drop("n_near"), expected
    )


def test_index_is_built_without_shuffle(spark, sample_tables):
    plan = get_physical_plan(
        build_postings(queries.read_table(spark, sample_tables, "documents"))
    )
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert run_contamination_check(spark, [], [(1, "a b")]).isEmpty()
    assert_rows(
        run_contamination_check(spark, make_documents(["a b"]), []).select(
            "n_words", "n_hit"
        ),
        [(2, 0)],
    )
