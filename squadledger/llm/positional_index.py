"""Build a positional inverted index of a corpus and run phrase and proximity searches on it.

The index is a table of postings: ``term``, ``DOC_KEY`` and ``position``. Each task sorts the
postings of its own documents by term and writes them as one segment. Building the index needs no
shuffle, and even the most frequent term's posting list is spread across all segments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.llm.corpus import (
    DOC_KEY,
    select_with_doc_key,
    lower_ascii,
    extract_matches,
)
from squadledger.llm.execution import (
    broadcast_if_small,
    max_broadcast_keys,
    materialize_table,
)
from squadledger.operators.joins import join_lookup, force_shuffle_join
from squadledger.workspace import scratch_path

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
INDEX_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"

# Join postings to probes on blocks of 2**6 positions, bounding fan-out when a text repeats a term.
_BLOCK_BITS = 6

_CANDIDATE_COLUMNS = (*DOC_KEY, "phrase_id", "start", "length")


def tokenize_for_index(text: Column | str) -> Column:
    """Split a text into words using the index's word pattern."""
    return extract_matches(text, INDEX_WORD_PATTERN)


def term_of(word: Column) -> Column:
    """Return the index term for a word: its hash after lowercasing A-Z."""
    return F.xxhash64(lower_ascii(word))


def build_index(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Index every word of every document and return the stored index.

    Pass a new ``output_dir`` to persist the index, and read it as Parquet to reuse it. Searches
    assume that each document's postings are in a single file, so do not rewrite the files.
    """
    spark = docs.sparkSession
    postings = build_postings(docs)
    index_dir = output_dir or scratch_path(spark)
    postings.write.option("maxRecordsPerFile", 0).parquet(index_dir)
    return spark.read.schema(postings.schema).parquet(index_dir)


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the postings, ending each row of ``docs`` with a sentinel whose term is null."""
    with_sentinel = F.concat(
        tokenize_for_index("text"), F.array(F.lit(None).cast("string"))
    )
    words = select_with_doc_key(docs).select(
        *DOC_KEY, F.posexplode(with_sentinel).alias("position", "word")
    )
    term = F.when(F.col("word").isNotNull(), term_of(F.col("word")))
    return words.select(term.alias("term"), *DOC_KEY, "position").sortWithinPartitions(
        "term"
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``DOC_KEY`` and ``n_words`` for each indexed row."""
    sentinels = index.filter(F.col("term").isNull())
    return sentinels.select(*DOC_KEY, F.col("position").cast("long").alias("n_words"))


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases``, which has one ``terms`` array per ``phrase_id``.

    Returns ``DOC_KEY``, ``phrase_id``, ``start``, ``length`` and ``distance``. Each posting of a
    phrase's rarest term anchors a candidate start. The candidate matches if every other term is
    within ``slop`` positions of its expected position; one word may satisfy two identical terms.
    ``distance`` is the largest such displacement, and is 0 if and only if the match is exact.

    The posting lists of the two rarest terms are intersected first. This prunes most candidates, so
    the long posting lists of frequent terms are shuffled only for the remaining documents.
    """
    phrase_terms = broadcast_if_small(_rank_terms_by_rarity(index, phrases))
    anchors = index.join(phrase_terms.filter(F.col("rarity") == 1), "term").select(
        *DOC_KEY,
        "phrase_id",
        (F.col("position") - F.col("offset")).alias("start"),
        "length",
        F.lit(0).alias("distance"),
    )
    candidates = _intersect_postings(
        materialize_table(anchors.distinct()),
        index,
        phrase_terms,
        slop,
        first=2,
        last=F.lit(2),
    )
    candidate_postings = _filter_postings(
        index, candidates.select("text_hash").distinct(), phrase_terms.select("term")
    )
    return _intersect_postings(
        candidates,
        candidate_postings,
        phrase_terms,
        slop,
        first=3,
        last=F.col("length"),
    )


def _filter_postings(
    index: DataFrame, text_hashes: DataFrame, terms: DataFrame
) -> DataFrame:
    """Filter the index to the given texts and terms without shuffling the other postings.

    All postings of a text are in one segment. If there are too many texts for a single broadcast,
    segments are processed in batches, each broadcasting only its own text hashes.
    """
    segment = F.xxhash64("_metadata.file_name")
    text_segments = index.filter(F.col("term").isNull()).select(
        "text_hash", segment.alias("segment")
    )
    selected_texts = materialize_table(
        text_segments.join(text_hashes, "text_hash", "left_semi")
    )
    batch_size = max_broadcast_keys(index.sparkSession) // 2 + 1
    n_batches = min(selected_texts.count() // batch_size, len(index.inputFiles())) + 1

    def filter_batch(batch_id: int) -> DataFrame:
        batch_hashes = selected_texts.filter(
            F.pmod("segment", F.lit(n_batches)) == batch_id
        ).select("text_hash")
        batch_postings = index.filter(F.pmod(segment, F.lit(n_batches)) == batch_id)
        matched_postings = batch_postings.join(
            broadcast_if_small(batch_hashes), "text_hash", "left_semi"
        )
        return materialize_table(matched_postings.join(terms, "term", "left_semi"))

    return reduce(DataFrame.unionByName, map(filter_batch, range(n_batches)))


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase term, where ``rarity`` 1 is the term with the fewest postings."""
    terms = F.posexplode("terms").alias("offset", "term")
    phrase_terms = materialize_table(
        phrases.select("phrase_id", F.size("terms").alias("length"), terms)
    )
    query_postings = index.select("term").join(
        broadcast_if_small(phrase_terms.select("term")), "term", "left_semi"
    )
    phrase_window = Window.partitionBy("phrase_id")
    ranked = join_lookup(
        phrase_terms, query_postings.groupBy("term").count(), ["term"], "inner"
    ).withColumns(
        {
            "rarity": F.row_number().over(phrase_window.orderBy("count", "offset")),
            "can_occur": F.count("*").over(phrase_window) == F.col("length"),
        }
    )
    return materialize_table(ranked.filter("can_occur").drop("count", "can_occur"))


def _intersect_postings(
    candidates: DataFrame,
    index: DataFrame,
    phrase_terms: DataFrame,
    slop: int,
    first: int,
    last: Column,
) -> DataFrame:
    """Keep candidates whose terms of rarity ``first`` to ``last`` all match within ``slop``."""
    phrase_terms = phrase_terms.filter(F.col("rarity").between(first, last)).select(
        "phrase_id", "offset", "term"
    )
    expected_position = F.col("start") + F.col("offset")
    blocks = F.explode(
        F.sequence(
            _block_id(expected_position - slop), _block_id(expected_position + slop)
        )
    )
    probes = force_shuffle_join(
        candidates.join(phrase_terms, "phrase_id").withColumn("block", blocks)
    )
    postings = index.join(phrase_terms.select("term"), "term", "left_semi")
    postings = postings.withColumn("block", _block_id(F.col("position")))

    displacement = F.abs(F.col("position") - expected_position)
    matches = (
        join_lookup(probes, postings, [*DOC_KEY, "term", "block"], "inner")
        .filter(displacement <= slop)
        .groupBy(*_CANDIDATE_COLUMNS, "offset")
        .agg(F.min(F.greatest("distance", displacement)).alias("distance"))
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.max("distance").alias("distance"), F.count("*").alias("n_terms"))
        .filter(F.col("n_terms") == last - first + 1)
    )
    already_matched = candidates.filter(F.col("length") < first)
    return materialize_table(matches.drop("n_terms").unionByName(already_matched))


def _block_id(position: Column) -> Column:
    return F.shiftright(position, _BLOCK_BITS)
