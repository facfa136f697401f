"""Test the suffix array and line deduplication against brute-force reference implementations."""

import random
from os.path import commonprefix

import pytest

from squadledger.llm.corpus import select_with_doc_key
from squadledger.llm.line_dedup import delete_repeated_runs
from squadledger.llm.suffix_array import build_suffix_array
from tests.llm.corpora import documents, make_documents, make_edge_case_rows
from tests.support.compare import collect_records
from tests.support.tables import frame


def test_suffix_array_is_sorted_with_correct_lcp(spark, spread_out):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 1, 7], [6, 3, 1], k=rng.randint(1, 14)) for _ in range(40)
    ]
    sequences += [[0] * 16, [0] * 8, [0] * 9, *sequences[:5]]
    rows = [
        (doc_id, 0, pos, symbol)
        for doc_id, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    symbols = frame(
        spark, rows, "doc_id long, text_hash long, position int, symbol long"
    )

    actual = sorted(
        collect_records(build_suffix_array(symbols)), key=lambda row: row["index"]
    )
    suffixes = [sequences[row["doc_id"]][row["position"] :] for row in actual]
    assert [row["index"] for row in actual] == list(range(len(rows)))
    assert suffixes == sorted(suffixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert [row["lcp"] for row in actual] == expected_lcp


def reference_line_dedup(texts, min_chars):
    """Deduplicate in input order, returning (text, line count, deleted line count) per text."""
    seen_suffixes, results = [], []
    for lines in (text.split("\n") for text in texts):
        deleted = set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            run_text = "\n".join(run)
            if run and (len(run_text) >= min_chars or any(map(str.isalnum, run_text))):
                deleted.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        retained_lines = [
            line for index, line in enumerate(lines) if index not in deleted
        ]
        results.append(("\n".join(retained_lines), len(lines), len(deleted)))
    return results


def test_removes_only_later_duplicates_of_alphanumeric_or_long_runs(spark, spread_out):
    rng = random.Random(2)

    def random_text():
        lines = ["", "}", "ab", "a longer line", f"unique {rng.random()}"]
        return "\n".join(rng.choices(lines, [2, 6, 6, 1, 1], k=rng.randint(1, 15)))

    docs = documents(
        spark,
        make_edge_case_rows()
        + make_documents([random_text() for _ in range(40)] + [random_text()] * 20),
    )
    rows = [
        (row["doc_id"], row["text_hash"], row["text"])
        for row in collect_records(select_with_doc_key(docs))
    ]
    sorted_rows = sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[1])
    )
    results = dict(
        zip(
            sorted_rows,
            reference_line_dedup([text for *_, text in sorted_rows], min_chars=12),
        )
    )

    actual = collect_records(delete_repeated_runs(docs, min_chars=12).drop("runs"))
    expected = [(row[0], *results[row]) for row in rows]
    assert sorted((tuple(row.values()) for row in actual), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize(("line", "second"), [("}", "Second.\n}"), ("Bye", "Second.")])
def test_removes_isolated_short_duplicate_line_only_if_alphanumeric(
    spark, line, second
):
    footer = "All rights reserved by the authors."
    texts = [
        f"First.\n{footer}\n{line}",
        f"Second.\n{line}",
        f"Third.\n{footer}\n{line}\nEnd.\n{footer}",
    ]
    cleaned = delete_repeated_runs(documents(spark, make_documents(texts)))
    actual = {row["doc_id"]: row for row in collect_records(cleaned)}
    assert [actual[doc_id]["text"] for doc_id in range(3)] == [
        texts[0],
        second,
        "Third.\nEnd.",
    ]
    assert actual[2]["runs"] == [{"start": 1, "end": 3}, {"start": 4, "end": 5}]


def test_removes_short_headers_and_footers_and_preserves_layout(spark):
    bodies = [f"Title {n}\n\nStory {n}\n* * *\nEnding {n}" for n in range(40)]
    texts = [f"首页\n{body}\nAll rights reserved." for body in bodies]
    cleaned = delete_repeated_runs(documents(spark, make_documents(texts)))
    actual = {row["doc_id"]: row["text"] for row in collect_records(cleaned)}
    assert actual == dict(enumerate([texts[0], *bodies[1:]]))


def test_empty_input(spark):
    assert delete_repeated_runs(documents(spark, [])).isEmpty()
