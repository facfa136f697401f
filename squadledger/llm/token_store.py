"""Compressed storage for token ids that supports reading any document with a single seek.

Short documents compress poorly on their own, so all documents share a trained dictionary. A
store is a directory containing:

- ``dictionary.zdict``, the shared Zstandard dictionary;
- ``shard-*.bin``, each a header (``MAGIC``, bytes per token id, dictionary SHA-256) followed by
  one Zstandard frame per document, holding its token ids as little-endian unsigned integers;
- ``index``, a Parquet table of ``doc_id``, ``start`` (the token count of all preceding documents),
  ``n_tokens``, and the ``shard``, ``offset`` and ``length`` of the document's frame.

Each task attempt writes a uniquely named shard, and only the index, which Spark commits last,
determines which shards are valid. Failed or retried tasks therefore cannot corrupt a store.
"""

from __future__ import annotations

import hashlib
import logging
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadledger.llm.corpus import DOC_KEY, select_with_doc_key
from squadledger.llm.execution import bounded_sample, ship_library, materialize_table
from squadledger.llm.token_encoder import Encoding, encoder_for
from squadledger.llm.word_arrays import lengths_to_offsets, differs_from_previous
from squadledger.llm.worker_memory import iter_batches_while_busy
from squadledger.locations import Folder

logger = logging.getLogger(__name__)

MAGIC = b"TOKZSTD1"

_HEADER = struct.Struct("<8sI32s")
_DICTIONARY, _INDEX = "dictionary.zdict", "index"
_DICTIONARY_BYTES = 112 << 10
_MAX_SAMPLED_TEXT_BYTES = 8 << 10
_TOKENS_PER_READ = 2 << 20


class DictionaryMismatchError(ValueError):
    """Raised when a shard was not written with the store's compression dictionary."""


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    encoding: Encoding,
    sample_size: int = 1_000,
    level: int = 3,
) -> None:
    """Tokenize every row and write it to an empty ``store_dir``, sorted by ascending ``doc_id``.

    Null or empty text encodes to just the end token. Null ids sort last. Rows with duplicate ids
    are all written, ordered by text hash. The dictionary is trained on at most ``sample_size``
    documents of up to 8 KiB; it affects the store's size but not the token ids. The directory can
    be on any file system accessible to both Spark and Arrow: a shared mount, S3, GCS or HDFS.
    """
    spark = docs.sparkSession
    target = Folder(spark, store_dir)
    if target.names():
        raise FileExistsError(
            f"A token store needs an empty folder, and {store_dir} is not."
        )
    ship_library(spark)
    documents = select_with_doc_key(docs)
    dictionary = _train_dictionary(documents, encoding, sample_size)
    file_system, path = _resolve_filesystem(target.uri())
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{_DICTIONARY}") as file:
        file.write(dictionary)

    # Salt with the source partition id so identical rows do not all land in one range partition.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash"]
    salted_df = documents.withColumn("origin", F.spark_partition_id())
    sorted_df = salted_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    index_df = sorted_df.select("doc_id", "text").mapInArrow(
        partial(_write_shard, target.uri(), encoding, dictionary, level),
        "doc_id long, start long, n_tokens long, shard string, offset long, length long",
    )
    _add_shard_offsets(materialize_table(index_df)).write.parquet(
        f"{store_dir}/{_INDEX}"
    )
    logger.info("Wrote the token store %s", store_dir)


def read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store's offset index, which can be filtered and passed to ``read_tokens``."""
    return spark.read.parquet(f"{store_dir}/{_INDEX}")


def read_tokens(index: DataFrame, store_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids``, reading only the frames listed in ``index``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, regardless of the stored width.
    """
    ship_library(index.sparkSession)
    return index.select(
        "doc_id", "start", "n_tokens", "shard", "offset", "length"
    ).mapInArrow(
        partial(_read_frames, Folder(index.sparkSession, store_dir).uri()),
        "doc_id long, start long, ids binary",
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, location = uri.rstrip("/").split(":", 1)
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def _train_dictionary(
    documents: DataFrame, encoding: Encoding, sample_size: int
) -> bytes:
    short_text = F.when(
        F.octet_length("text") <= _MAX_SAMPLED_TEXT_BYTES, F.col("text")
    )
    sample_df = bounded_sample(
        documents.withColumn("text", short_text), F.xxhash64(*DOC_KEY), sample_size
    )
    short_texts_df = sample_df.select("text").dropna()
    encoded_df = short_texts_df.mapInArrow(
        partial(_encode_batches, encoding), "ids binary"
    )
    samples = sorted(bytes(row.ids) for row in encoded_df.collect())
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to their raw bytes as the dictionary.
        return b"".join([MAGIC, *samples])[:_DICTIONARY_BYTES]


def _encode_batches(
    encoding: Encoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batches_while_busy(batches):
        yield pa.record_batch({"ids": encoder_for(encoding).encode(batch["text"])})


def _write_shard(
    uri: str,
    encoding: Encoding,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a shard and yield its index rows, with a shard-relative ``start``."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder, (file_system, path) = encoder_for(encoding), _resolve_filesystem(uri)
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    shard = f"shard-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.bin"
    bytes_per_id = encoder.id_type.itemsize
    start = 0
    offset = _HEADER.size
    with file_system.open_output_stream(f"{path}/{shard}") as file:
        file.write(
            _HEADER.pack(MAGIC, bytes_per_id, hashlib.sha256(dictionary).digest())
        )
        for batch in iter_batches_while_busy(chain([first_batch], batches)):
            encoded_docs = encoder.encode(batch["text"])
            frames = [compressor.compress(ids) for ids in encoded_docs]
            file.write(b"".join(frames))
            token_offsets = start + lengths_to_offsets(
                [len(ids) // bytes_per_id for ids in encoded_docs]
            )
            byte_offsets = offset + lengths_to_offsets([len(frame) for frame in frames])
            start, offset = token_offsets[-1], byte_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "shard": [shard] * len(frames),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                }
            )


def _add_shard_offsets(index_df: DataFrame) -> DataFrame:
    """Make ``start`` a global token offset. The window and broadcast hold only one row per task."""
    shard_totals = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    shard_offsets = F.broadcast(
        shard_totals.select("shard", preceding_tokens.alias("earlier"))
    )
    global_index_df = index_df.join(shard_offsets, "shard").withColumn(
        "start", F.col("start") + F.col("earlier")
    )
    return global_index_df.select(*index_df.columns)


def _read_frames(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(f"{path}/{_DICTIONARY}") as file:
        dictionary = file.read()
    expected = (MAGIC, hashlib.sha256(dictionary).digest())
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress

    for group in chain.from_iterable(
        map(_group_adjacent_frames, iter_batches_while_busy(batches))
    ):
        shard, offsets = (
            group["shard"][0].as_py(),
            lengths_to_offsets(group["length"].to_numpy()).tolist(),
        )
        with file_system.open_input_file(f"{path}/{shard}") as file:
            magic, bytes_per_id, dictionary_hash = _HEADER.unpack(
                file.read(_HEADER.size)
            )
            if (magic, dictionary_hash) != expected:
                raise DictionaryMismatchError(
                    f"{shard} needs another dictionary than {uri} has."
                )
            frames = file.read_at(offsets[-1], group["offset"][0].as_py())
        encoded_docs = [
            decompress(frames[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        ids = [
            np.frombuffer(doc, f"<u{bytes_per_id}").astype("<u4").tobytes()
            for doc in encoded_docs
        ]
        yield pa.record_batch(
            {"doc_id": group["doc_id"], "start": group["start"], "ids": ids}
        )


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into size-bounded groups of contiguous frames, one group per range read."""
    offsets, lengths, n_tokens = (
        index[name].to_numpy() for name in ("offset", "length", "n_tokens")
    )
    is_group_start = (
        differs_from_previous(index["shard"].dictionary_encode().indices.to_numpy())
        | differs_from_previous(np.cumsum(n_tokens) // _TOKENS_PER_READ)
        | (offsets != np.roll(offsets + lengths, 1))
    )
    bounds = [*np.flatnonzero(is_group_start).tolist(), index.num_rows]
    return (index.slice(start, end - start) for start, end in zip(bounds, bounds[1:]))
