"""Exact Jaccard similarity join over distinct sets, using vertical partitioning.

The global shingle order is partitioned into fragments, which splits each set into segments. A
pair's overlap is counted per fragment and then summed (Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017). Only pairs that pass the prefix and
position filters (Xiao et al., 2008) and a bitmap filter (Sandes, Teodoro and Melo, 2020) are
verified. These filters produce no false negatives.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.llm.execution import broadcast_if_small, materialize_table
from squadledger.operators.graphs import connected_components
from squadledger.operators.joins import join_lookup, force_shuffle_join

logger = logging.getLogger(__name__)

# Stop the leader rounds once at most this many candidate pairs remain per posting.
_PAIRS_PER_POSTING = 4

# Target number of sets per salt bucket when enumerating a shingle's candidate pairs.
_SETS_PER_SALT_BUCKET = 256

_BITMAP_WORDS = tuple(f"bits_{i}" for i in range(16))
_POSTING_COLUMNS = ("shingle", "node", "size", "rest")


class SetSimilarityJoin:
    """Link sets whose Jaccard similarity is at least ``percent``.

    ``sets`` is a materialized table of ``node`` and ``shingles``. The leading ``fragment_bits`` of
    a shingle determine its fragment.
    """

    def __init__(self, sets: DataFrame, percent: int, fragment_bits: int = 2) -> None:
        self._sets = sets
        self._percent = percent
        self._fragment_bits = fragment_bits
        self._postings = materialize_table(self._prefix_postings()).withColumn(
            "root", F.col("node")
        )

    def links(self) -> DataFrame:
        """Return one row per link: ``node``, ``other``, ``n_shared`` and ``n_union``."""
        return self._count_overlaps(self._all_pairs(self._undecided(self._postings)))

    def components(self) -> DataFrame:
        """Return the ``root`` of each ``node`` linked, directly or transitively, to a smaller one.

        A cluster of n near-duplicates has n * n links, but n are enough to connect it. Sets that
        share a shingle are therefore compared with a single leader first. All candidate pairs that
        still span two components are then enumerated, so the result is exactly the connected
        components of ``links``.
        """
        postings = self._postings
        roots = self._postings.select("node", "root").limit(0)
        # The first leader is the set with the fewest rarer shingles, as it is most likely the
        # original. Later leaders are chosen pseudorandomly.
        leader_order = F.col("size") - F.col("rest")
        prev_n_pairs = None
        while True:
            leaders = _first_posting_per_shingle(postings, leader_order)
            roots = self._merged(roots, self._plausible(postings, leaders, ["shingle"]))
            with_roots = join_lookup(
                postings.select(*_POSTING_COLUMNS), roots, ["node"]
            )
            with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
            postings = self._undecided(materialize_table(with_roots))
            n_candidates = F.when(F.col("is_outsider"), F.col("n_sets").cast("double"))
            n_postings, n_pairs = postings.agg(
                F.count("*"), F.sum(n_candidates)
            ).first()
            logger.info("%d postings may form %d more pairs", n_postings, n_pairs or 0)
            if not n_pairs:
                return roots
            is_stalled = prev_n_pairs is not None and 2 * n_pairs > prev_n_pairs
            if is_stalled or n_pairs <= _PAIRS_PER_POSTING * n_postings:
                return self._merged(roots, self._all_pairs(postings))
            leader_order = F.xxhash64("node", "shingle", F.lit(n_pairs))
            prev_n_pairs = n_pairs

    def _prefix_postings(self) -> DataFrame:
        """Build an inverted index over each set's prefix, i.e. its rarest shingles.

        ``rest`` counts the set's shingles from the indexed one onward. The rarest shingle shared by
        two linked sets is always indexed, and its ``rest`` is an upper bound on their overlap.
        """
        with_sizes = self._sets.withColumn("size", F.size("shingles").cast("long"))
        members = with_sizes.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = materialize_table(
            members.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("count", "shingle")), asc=False
        )
        return (
            force_shuffle_join(members)
            .join(shared_shingles, "shingle")
            .groupBy("node", "size")
            .agg(by_frequency_desc["shingle"].alias("shared"))
            .select(
                "node", "size", F.posexplode("shared").alias("n_commoner", "shingle")
            )
            .select(
                "shingle",
                "node",
                "size",
                (F.col("n_commoner").cast("long") + 1).alias("rest"),
            )
            .filter(100 * F.col("rest") >= self._percent * F.col("size"))
        )

    def _suffices(self, n_shared: Column, combined_size: Column) -> Column:
        return (100 + self._percent) * n_shared >= self._percent * combined_size

    def _plausible(
        self, postings: DataFrame, other_postings: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Pair each posting with every ``other`` in another component, with position filtering."""
        other = F.struct(*other_postings.drop(*join_keys).columns).alias("other")
        pairs = join_lookup(
            postings, other_postings.select(*join_keys, other), join_keys, "inner"
        )
        is_candidate = self._suffices(F.least("rest", "other.rest"), _combined_size())
        return pairs.filter(is_candidate & (F.col("root") != F.col("other.root")))

    def _undecided(self, postings: DataFrame) -> DataFrame:
        """Return postings that could still link two components, with their shingle's ``n_sets``.

        ``is_outsider`` flags postings outside the shingle's largest component. Every remaining
        candidate pair includes at least one of them.
        """
        component_stats = postings.groupBy("shingle", "root").agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.count("*").alias("n_parts"),
            F.sum("n").alias("n_sets"),
            F.min("size").alias("smallest"),
            F.max_by("root", "n").alias("main_root"),
        )
        is_outsider = (F.col("root") != F.col("main_root")).alias("is_outsider")
        return materialize_table(
            postings.join(
                materialize_table(shingle_stats.filter(F.col("n_parts") > 1)), "shingle"
            )
            .filter(self._suffices(F.col("rest"), F.col("size") + F.col("smallest")))
            .select(*_POSTING_COLUMNS, "root", "n_sets", is_outsider)
        )

    def _all_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Pair each ``is_outsider`` posting with its shingle's sets and apply the bitmap filter.

        Skewed shingles are salted: each set goes to one bucket (``lane``), and ``is_outsider``
        postings are replicated to all buckets. The filters run inside the join, so rejected
        candidates are never materialized.
        """
        postings = unresolved.join(self._bitmaps(unresolved), "node")
        n_buckets = F.ceil(F.col("n_sets") / _SETS_PER_SALT_BUCKET)
        salted = postings.withColumn("lane", F.pmod(F.xxhash64("node"), n_buckets))
        all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
        replicated = force_shuffle_join(
            postings.filter("is_outsider").withColumn("lane", all_salts)
        )
        pairs = self._plausible(replicated, salted, ["shingle", "lane"])

        is_canonical_pair = ~F.col("other.is_outsider") | (
            F.col("node") < F.col("other.node")
        )
        bitmap_diffs = [
            F.col(word).bitwiseXOR(F.col("other")[word]) for word in _BITMAP_WORDS
        ]
        max_overlap = (_combined_size() - sum(map(F.bit_count, bitmap_diffs))) / 2
        return pairs.filter(
            is_canonical_pair & self._suffices(max_overlap, _combined_size())
        )

    def _bitmaps(self, postings: DataFrame) -> DataFrame:
        """Build an XOR bitmap for each set by flipping one bit per shingle.

        The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
        """
        word_index = F.pmod(F.shiftright("shingle", 6), F.lit(len(_BITMAP_WORDS)))
        bit_mask = F.expr("shiftleft(1L, CAST(shingle & 63 AS INT))")
        bitmap_columns = [
            F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
            for i, name in enumerate(_BITMAP_WORDS)
        ]
        members = self._sets_in(postings, "node").withColumn(
            "shingle", F.explode("shingles")
        )
        return materialize_table(members.groupBy("node").agg(*bitmap_columns))

    def _merged(self, roots: DataFrame, pairs: DataFrame) -> DataFrame:
        links = self._count_overlaps(pairs).select("node", F.col("other").alias("root"))
        if links.isEmpty():
            return roots
        return connected_components(links.unionByName(roots), "node", "root")

    def _count_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and return the pairs that meet the threshold.

        ``other`` can be a skewed key, as a leader may appear in many pairs. It is joined last, when
        the rows are already wide, so adaptive query execution sees the true partition sizes and
        splits the skewed ones.
        """
        min_node = F.least("node", "other.node")
        max_node = F.greatest("node", "other.node")
        distinct_pairs = pairs.groupBy(min_node, max_node, _combined_size()).agg(
            F.min("node").alias("node"), F.max("other.node").alias("other")
        )
        pairs = materialize_table(distinct_pairs.select("node", "other", "both_sizes"))
        segment_pairs = pairs.join(self._segments(pairs, "node"), "node").join(
            self._segments(pairs, "other"), ["other", "fragment"]
        )
        partial_overlap = F.size(F.array_intersect("node_segment", "other_segment"))
        overlaps = segment_pairs.groupBy(*pairs.columns).agg(
            F.sum(partial_overlap).alias("n_shared")
        )
        links = overlaps.filter(self._suffices(F.col("n_shared"), F.col("both_sizes")))
        n_union = (F.col("both_sizes") - F.col("n_shared")).alias("n_union")
        return materialize_table(links.select("node", "other", "n_shared", n_union))

    def _segments(self, pairs: DataFrame, side: str) -> DataFrame:
        """Split each set on the given side of the pairs into one segment per ``fragment``."""

        def extract_segment(fragment: Column) -> Column:
            shift = 64 - self._fragment_bits
            return F.filter(
                "shingles", lambda s: F.shiftrightunsigned(s, shift) == fragment
            )

        sets = self._sets_in(pairs, side)
        segments = F.transform(
            F.sequence(F.lit(0), F.lit(2**self._fragment_bits - 1)), extract_segment
        )
        exploded = sets.select(
            side, F.posexplode(segments).alias("fragment", f"{side}_segment")
        )
        return force_shuffle_join(exploded)

    def _sets_in(self, df: DataFrame, column: str) -> DataFrame:
        """Semi-join the sets to the materialized ``df``, with ``node`` renamed to ``column``."""
        sets = self._sets.select(F.col("node").alias(column), "shingles")
        return sets.join(broadcast_if_small(df.select(column)), column, "left_semi")


def _combined_size() -> Column:
    return (F.col("size") + F.col("other.size")).alias("both_sizes")


def _first_posting_per_shingle(postings: DataFrame, sort_key: Column) -> DataFrame:
    """Return the posting with the smallest ``sort_key`` for each shingle."""
    first = F.min(
        F.struct(sort_key.alias("order"), "node", "size", "rest", "root")
    ).alias("first")
    return postings.groupBy("shingle").agg(first).select("shingle", "first.*")
