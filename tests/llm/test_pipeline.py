"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

import random
from collections import Counter

import corpus_pipeline
from squadledger.llm.execution import materialize_table
from tests.llm.corpora import (
    make_document,
    documents,
    make_documents,
    make_edge_case_rows,
    random_prose,
    random_sentence,
    split_words,
)
from tests.support.compare import to_multiset, collect_records
from tests.support.tables import frame


def write_benchmark(spark, folder, items):
    frame(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def n_words(docs):
    return sum(len(split_words(row["text"])) for row in collect_records(docs))


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    original = random_prose(rng, 8)
    question = random_sentence(rng, 14)
    rows = [
        *make_edge_case_rows(),
        *make_documents((random_prose(rng) for _ in range(30)), source="books"),
        make_document(100, random_prose(rng).replace(" ", " ### ")),
        *make_documents([original, original, f"{original} The end."], 200),
        make_document(300, f"{random_prose(rng)} {question.upper()}"),
    ]
    write_benchmark(spark, tmp_path, [(1, question), (2, None)])
    stage_dfs = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_table(stage(spark, stage_dfs[-1], str(tmp_path))))
    raw, filtered, deduplicated, decontaminated, mixed, encoded = stage_dfs

    def get_dropped_ids(before, after):
        assert not to_multiset(after) - to_multiset(before)
        return Counter(
            doc_id
            for doc_id, *_ in (to_multiset(before) - to_multiset(after)).elements()
        )

    assert all(
        df.dtypes == raw.dtypes
        for df in (filtered, deduplicated, decontaminated, mixed)
    )
    assert get_dropped_ids(raw, filtered) == Counter(
        [100, *range(1_000, 1_011), 1_012, None]
    )
    assert get_dropped_ids(filtered, deduplicated) == Counter([201, 202, 2_000, None])
    assert get_dropped_ids(deduplicated, decontaminated) == Counter([300])
    assert abs(n_words(mixed) - n_words(decontaminated)) <= 2
    assert set(to_multiset(mixed.filter("source = 'books'"), "doc_id").values()) == {3}
    assert to_multiset(encoded, "doc_id") == to_multiset(mixed, "doc_id")


def test_empty_input(spark, tmp_path):
    write_benchmark(spark, tmp_path, [])
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ]
