"""Test that token IDs read from a token store match the tokenizer's output for the full text."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from squadledger.llm import queries, token_store
from squadledger.llm.token_encoder import Encoding, encoder_for
from tests.llm.corpora import (
    documents,
    make_documents,
    make_edge_case_rows,
    random_sentence,
)
from tests.support.compare import assert_rows, collect_records
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def by_word():
    return Encoding.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER), 1, by_word=True
    )


@pytest.fixture(scope="module")
def tokenizer(by_word):
    return Tokenizer.from_str(by_word.definition)


def encode_with_eos(tokenizer, text, eos_id=1):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def read_token_records(spark, store_dir):
    index = token_store.read_index(spark, str(store_dir))
    rows = sorted(
        collect_records(token_store.read_tokens(index, str(store_dir))),
        key=lambda r: r["start"],
    )
    return [
        (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows
    ]


TEXT_FRAGMENTS = [*" \n\t\v\x1c\x85 ́̌'sJΣİ1.,", "<|endoftext|>", "'re", "🥅", "word"]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(by_word, tokenizer, texts):
    encoded = encoder_for(by_word).encode(pa.array(texts))
    expected = [encode_with_eos(tokenizer, text) for text in texts]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == expected


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, spread_out, by_word, tokenizer, tmp_path
):
    rng = random.Random(11)
    store_dir = tmp_path / "a store"
    rows = make_edge_case_rows() + make_documents(
        random_sentence(rng, 20) for _ in range(60)
    )
    token_store.write_token_store(documents(spark, rows), str(store_dir), by_word)
    actual = read_token_records(spark, store_dir)

    expected = [
        (row["doc_id"], encode_with_eos(tokenizer, row["text"])) for row in rows
    ]
    assert sorted(((doc_id, ids) for doc_id, _, ids in actual), key=str) == sorted(
        expected, key=str
    )
    doc_ids, starts, arrays = zip(*actual)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == np.cumsum([0, *map(len, arrays[:-1])]).tolist()
    assert len(list(store_dir.glob("shard-*.bin"))) > 1


def test_short_documents_need_one_seek_and_compress_better_with_dictionary(
    spark, by_word, tokenizer, tmp_path
):
    rng = random.Random(12)
    texts = [random_sentence(rng, 12) for _ in range(1_500)]
    token_store.write_token_store(
        documents(spark, make_documents(texts)), str(tmp_path), by_word
    )
    index = {
        row["doc_id"]: row
        for row in collect_records(token_store.read_index(spark, str(tmp_path)))
    }
    arrays = [
        np.array(encode_with_eos(tokenizer, text), "<u2").tobytes() for text in texts
    ]
    size_without_dictionary = sum(len(zstandard.compress(array)) for array in arrays)
    assert sum(row["length"] for row in index.values()) < 0.8 * size_without_dictionary

    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zdict").read_bytes()
    )
    with (tmp_path / index[700]["shard"]).open("rb") as shard:
        shard.seek(index[700]["offset"])
        frame = shard.read(index[700]["length"])
    assert zstandard.ZstdDecompressor(dictionary).decompress(frame) == arrays[700]

    filtered_index = token_store.read_index(spark, str(tmp_path)).filter(
        "doc_id IN (3, 4, 900)"
    )
    expected = [
        (n, np.array(encode_with_eos(tokenizer, texts[n]), "<u4").tobytes())
        for n in (3, 4, 900)
    ]
    assert_rows(
        token_store.read_tokens(filtered_index, str(tmp_path)).drop("start"), expected
    )


def test_ignores_orphaned_shard_and_rejects_mismatched_dictionary(
    spark, by_word, tmp_path
):
    docs = documents(spark, make_documents(["some words"]))
    token_store.write_token_store(docs, str(tmp_path), by_word)
    expected = read_token_records(spark, tmp_path)
    (tmp_path / "shard-0000000000-lost.bin").write_bytes(
        b"made-up remains of a lost task"
    )
    assert read_token_records(spark, tmp_path) == expected

    with pytest.raises(FileExistsError):
        token_store.write_token_store(docs, str(tmp_path), by_word)
    (tmp_path / "dictionary.zdict").write_bytes(b"a made-up other dictionary")
    with pytest.raises(Exception, match="needs another dictionary"):
        read_token_records(spark, tmp_path)


def test_supports_whitespace_preserving_tokenizer_and_ids_above_uint16(spark, tmp_path):
    path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    text = " two  spaces\n"
    with pytest.raises(ValueError, match="by_word"):
        Encoding.from_file(path, 70_000, by_word=True)
    docs = documents(spark, make_documents([text]))
    token_store.write_token_store(docs, str(tmp_path), Encoding.from_file(path, 70_000))
    assert read_token_records(spark, tmp_path) == [
        (0, 0, encode_with_eos(Tokenizer.from_file(path), text, 70_000))
    ]


def test_token_output_query_matches_tokenizer_on_sample_tables(
    spark, sample_tables, tokenizer
):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode_with_eos(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.token_output(spark, sample_tables), expected)


def test_empty_input(spark):
    assert queries.export_tokens(documents(spark, [])).isEmpty()
