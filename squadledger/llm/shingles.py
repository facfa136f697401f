"""Build each document's set of word n-grams as 64-bit hashes, which define the global order.

Most documents have no near-duplicate, and their sets would dominate the join's shuffle. To prune
them, the first fragments of the hash range are searched for shingles unique to one text. A text
with more unique shingles than the similarity threshold allows cannot match any other, so its set
is not needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.llm.corpus import DOC_KEY, semi_join_docs, select_with_doc_key
from squadledger.llm.execution import keeps_only_result, ship_library, materialize_table
from squadledger.llm.word_arrays import (
    lengths_to_offsets,
    differs_from_previous,
    lengths_to_segment_ids,
    split_words,
)
from squadledger.llm.worker_memory import busy, iter_batches_while_busy
from squadledger.operators.joins import join_lookup
from squadledger.workspace import get_shuffle_partitions

# Fraction of the hash range to search, as a multiple of the allowed fraction of unshared shingles.
_SEARCH_MARGIN = 2
_TEXT_BYTES_PER_FRAGMENT = 32 << 20

_SET_SUMMARY_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest string"
_SEGMENT_SCHEMA = "fragment long, shingles array<int>, owners array<long>"


@keeps_only_result
def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Summarize each row's set as ``DOC_KEY``, ``n_shingles``, ``digest`` and ``can_link``.

    ``can_link`` is false only if no other set can reach ``percent`` similarity. A text with fewer
    than ``width`` words yields one shingle. A text with no words yields none and gets a digest
    unique to its document.
    """
    spark = docs.sparkSession
    keyed_docs = select_with_doc_key(docs)
    ship_library(spark)
    text_bytes = keyed_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_fragments = max(
        4 * get_shuffle_partitions(spark), text_bytes // _TEXT_BYTES_PER_FRAGMENT
    )
    search_limit = 2**64 * min(100, _SEARCH_MARGIN * (101 - percent)) // 100
    scan = partial(_scan_batches, width, n_fragments, search_limit // n_fragments)
    scanned = materialize_table(
        keyed_docs.mapInArrow(scan, f"{_SET_SUMMARY_SCHEMA}, {_SEGMENT_SCHEMA}")
    )

    segments = scanned.select("fragment", "shingles", "owners").dropna(
        subset="fragment"
    )
    partial_counts = segments.groupBy("fragment").applyInArrow(
        _count_unshared_shingles, "text_hash long, n long"
    )
    unshared_counts = partial_counts.groupBy("text_hash").agg(
        F.sum("n").alias("n_unshared")
    )

    size = F.col("n_shingles")
    n_unshared = F.coalesce("n_unshared", F.lit(0))
    return join_lookup(
        scanned.filter(F.isnull("fragment")), unshared_counts, ["text_hash"]
    ).select(
        *DOC_KEY,
        "n_shingles",
        F.when(size > 0, F.col("digest"))
        .otherwise(F.to_json(F.struct(*DOC_KEY)))
        .alias("digest"),
        ((size > 0) & (100 * (size - n_unshared) >= percent * size)).alias("can_link"),
    )


def build_distinct_shingle_sets(
    docs: DataFrame, summaries: DataFrame, width: int
) -> DataFrame:
    """Return the ``digest`` and sorted ``shingles`` of each distinct set flagged ``can_link``."""
    representatives = (
        summaries.filter("can_link")
        .groupBy("digest")
        .agg(F.min(F.struct(*DOC_KEY)).alias("one"))
    )
    texts = semi_join_docs(
        docs.select("doc_id", "text"), representatives.select("one.*")
    )
    sets = texts.mapInArrow(
        partial(_build_shingle_set_batches, width),
        "digest string, shingles array<long>",
    )
    return sets.dropDuplicates(["digest"])


def _scan_batches(
    width: int, n_fragments: int, fragment_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-text summary rows and segment rows for the searched fragments in a single pass."""
    for batch in iter_batches_while_busy(batches):
        shingles, bounds = _compute_shingles(batch["text"], width)
        summaries = {name: batch[name] for name in DOC_KEY}
        summaries |= {
            "n_shingles": np.diff(bounds),
            "digest": _digests(shingles, bounds),
        }
        owners = np.repeat(batch["text_hash"].to_numpy(), np.diff(bounds))
        in_search_range = shingles // np.uint64(fragment_width) < n_fragments
        segments = _segments(
            shingles[in_search_range], owners[in_search_range], fragment_width
        )
        combined = pa.concat_tables(
            [pa.table(summaries), segments], promote_options="default"
        )
        yield from combined.combine_chunks().to_batches()


def _segments(
    shingles: np.ndarray, owners: np.ndarray, fragment_width: int
) -> pa.Table:
    """Return one row per fragment, keeping at most two owners (text hashes) per shingle.

    Shingles are truncated to 32 bits within a fragment. Collisions are safe because they can only
    make a unique shingle appear shared.
    """
    distinct_shingles, min_owners, max_owners = _min_max_owners(shingles, owners)
    is_shared = min_owners != max_owners
    shingles = np.repeat(distinct_shingles, 1 + is_shared)
    owners = np.repeat(min_owners, 1 + is_shared)
    owners[~differs_from_previous(shingles)] = max_owners[is_shared]

    fragments = (shingles // np.uint64(fragment_width)).astype(np.int64)
    starts = np.flatnonzero(differs_from_previous(fragments))
    bounds = np.append(starts, len(shingles))
    return pa.table(
        {
            "fragment": fragments[starts],
            "shingles": pa.ListArray.from_arrays(bounds, shingles.astype(np.int32)),
            "owners": pa.ListArray.from_arrays(bounds, owners),
        }
    )


def _count_unshared_shingles(fragment: pa.Table) -> pa.Table:
    with busy():
        columns = (
            pc.list_flatten(fragment[name]).to_numpy()
            for name in ("shingles", "owners")
        )
        _, min_owners, max_owners = _min_max_owners(*columns)
        text_hashes, counts = np.unique(
            min_owners[min_owners == max_owners], return_counts=True
        )
    return pa.table({"text_hash": text_hashes, "n": counts})


def _min_max_owners(shingles: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct shingles and the minimum and maximum owner of each."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(differs_from_previous(shingles))
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return shingles[starts], min_owners, max_owners


def _build_shingle_set_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batches_while_busy(batches):
        shingles, bounds = _compute_shingles(batch["text"], width)
        sets = pa.ListArray.from_arrays(bounds, shingles.view(np.int64))
        yield pa.record_batch({"digest": _digests(shingles, bounds), "shingles": sets})


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> list[str]:
    return list(map(xxhash.xxh3_128_hexdigest, np.split(shingles, bounds[1:-1])))


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted distinct shingles, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    text_indices = words.owners()
    words_remaining = words.bounds[1:][text_indices] - np.arange(len(hashes))

    shingles = np.zeros_like(hashes)
    for offset in range(width):
        shingles = _mix64(
            shingles + np.roll(hashes, -offset) * (words_remaining > offset)
        )
    is_shingle_start = (words_remaining >= width) | differs_from_previous(text_indices)
    shingles = shingles[is_shingle_start]
    bounds = lengths_to_offsets(is_shingle_start)[words.bounds]

    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first = differs_from_previous(shingles) | differs_from_previous(
        lengths_to_segment_ids(np.diff(bounds))
    )
    return shingles[is_first], lengths_to_offsets(is_first)[bounds]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
