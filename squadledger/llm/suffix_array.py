"""Build a suffix array over the symbols of all documents and use it to find repeats.

The input has one row per document and ``position``, with a non-negative ``symbol``. Positions may
have gaps. A *run* is a sequence of consecutive positions in a document, and suffixes stop at the
end of their run.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squadledger.llm.corpus import DOC_KEY
from squadledger.llm.execution import ship_library, materialize_table
from squadledger.llm.word_arrays import differs_from_previous
from squadledger.operators.joins import join_lookup, force_shuffle_join
from squadledger.operators.ordering import in_slices, previous_non_null, sum_before
from squadledger.workspace import get_shuffle_partitions

POSITION_KEY = (*DOC_KEY, "position")

_END_OF_RUN = -1
_MAX_BLOCK_ROWS = 500_000
_POSITION_KEY_SCHEMA = "doc_id long, text_hash long, position int"


def _document_window() -> WindowSpec:
    return Window.partitionBy(*DOC_KEY).orderBy("position")


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return ``symbol``, suffix ``length``, sorted ``index`` and ``lcp`` per ``POSITION_KEY``.

    ``lcp`` is the length of the longest common prefix (LCP) with the suffix at the previous index.
    """
    suffix_struct = F.struct(*POSITION_KEY, "length", "ranks", "preceding")
    sorted_suffixes = in_slices(
        _rank_by_prefix_doubling(symbols),
        [],
        ["ranks", *POSITION_KEY],
        index=sum_before(F.lit(1)),
        neighbour=previous_non_null(suffix_struct),
    )
    with_bounds = materialize_table(
        sorted_suffixes.select(
            *POSITION_KEY,
            "symbol",
            "length",
            "index",
            F.col("neighbour")
            .dropFields("length", "ranks", "preceding")
            .alias("neighbour"),
            *_lcp_bounds(),
        )
    )
    with_mismatches = join_lookup(
        with_bounds, _first_mismatches(with_bounds), POSITION_KEY
    )
    lcp_end = F.col("position") + F.coalesce("mismatch", "at_most")
    lcp = F.last(lcp_end, ignorenulls=True).over(_document_window()) - F.col("position")
    return materialize_table(
        with_mismatches.select(
            *POSITION_KEY, "symbol", "length", "index", lcp.alias("lcp")
        )
    )


def _rank_by_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Add ``ranks``, the ranks of each suffix's first 1, 2, 4, ... symbols among all suffixes.

    Each pass ranks the distinct pairs of a rank and the rank ``span`` positions ahead (Manber and
    Myers, 1993). A run is excluded from later passes once the span covers it, so a few long runs do
    not force the rest to be reprocessed. Sorting by ``ranks`` gives the suffix order.
    """
    suffixes = _build_suffixes(symbols)
    finished = []
    span = 1
    max_run_length = None
    while True:
        next_rank = F.when(
            F.col("length") > span, F.lead("rank", span).over(_document_window())
        )
        paired = materialize_table(
            suffixes.withColumn("next_rank", next_rank.otherwise(_END_OF_RUN))
        )
        finished.append(paired.filter(F.col("run_length") <= span))
        max_run_length = (
            max_run_length or paired.agg(F.max("run_length")).first()[0] or 1
        )
        if span >= max_run_length:
            return reduce(DataFrame.unionByName, finished).drop(
                "rank", "next_rank", "run_length"
            )
        unfinished = paired.filter(F.col("run_length") > span)
        rank_columns = ["rank", "next_rank"]
        # Ranks only need to preserve order, so id gaps between partitions are harmless.
        ranked = unfinished.select(*rank_columns).distinct().orderBy(*rank_columns)
        ranked = materialize_table(
            ranked.withColumn("new_rank", F.monotonically_increasing_id())
        )
        rank_updates = {
            "rank": F.col("new_rank"),
            "ranks": F.array_append("ranks", F.col("new_rank")),
        }
        suffixes = (
            unfinished.join(ranked, rank_columns)
            .withColumns(rank_updates)
            .drop("new_rank", "next_rank")
        )
        span *= 2


def _build_suffixes(symbols: DataFrame) -> DataFrame:
    run_window = Window.partitionBy(*DOC_KEY, "run")
    with_runs = symbols.withColumn(
        "run", F.col("position") - F.row_number().over(_document_window())
    )
    return with_runs.select(
        *POSITION_KEY,
        "symbol",
        F.lag("symbol").over(run_window.orderBy("position")).alias("preceding"),
        (F.max("position").over(run_window) - F.col("position") + 1).alias("length"),
        F.count("*").over(run_window).alias("run_length"),
        F.col("symbol").alias("rank"),
        F.array("symbol").alias("ranks"),
    )


def _lcp_bounds() -> list[Column]:
    """Derive LCP bounds from the matching ranks of adjacent suffixes; null if the LCP is reducible.

    An LCP is reducible if the same symbol precedes both suffixes: it equals the previous position's
    LCP minus one. The irreducible values sum to O(n log n) (Karkkainen, Manzini and Puglisi,
    "Permuted Longest-Common-Prefix Array", 2009), so they can be computed symbol by symbol.
    """
    rank_matches = F.zip_with(
        "ranks", "neighbour.ranks", lambda left, right: left == right
    )
    mismatch_span = F.pow(
        2, F.size(F.filter(rank_matches, lambda is_match: is_match))
    ).cast("long")
    min_length = F.least("length", "neighbour.length")
    is_reducible = F.col("preceding") == F.col("neighbour.preceding")
    bounds = {"at_least": F.floor(mismatch_span / 2), "at_most": mismatch_span - 1}
    special_cases = F.when(F.col("index") == 0, 0).when(is_reducible, None)
    return [
        special_cases.otherwise(F.least(bound, min_length)).cast("int").alias(name)
        for name, bound in bounds.items()
    ]


def _first_mismatches(suffixes: DataFrame) -> DataFrame:
    """Find the first offset within each suffix's LCP bounds where it differs from its neighbour."""
    offsets = suffixes.filter(F.col("at_least") < F.col("at_most")).select(
        F.struct(*POSITION_KEY).alias("own"),
        "neighbour",
        F.explode(F.sequence("at_least", F.col("at_most") - 1)).alias("offset"),
    )
    for side in ("own", "neighbour"):
        join_keys = {name: F.col(f"{side}.{name}") for name in POSITION_KEY}
        join_keys["position"] += F.col("offset")
        symbols = suffixes.select(
            *POSITION_KEY, F.col("symbol").alias(f"{side}_symbol")
        )
        offsets = join_lookup(
            force_shuffle_join(offsets.withColumns(join_keys)),
            symbols,
            POSITION_KEY,
            "inner",
        )
    mismatches = offsets.filter(F.col("own_symbol") != F.col("neighbour_symbol"))
    first_mismatch = F.min("offset").alias("mismatch")
    return (
        mismatches.select("own.*", "offset").groupBy(*POSITION_KEY).agg(first_mismatch)
    )


def longest_previous_repeats(suffixes: DataFrame) -> DataFrame:
    """Return ``copied`` per ``POSITION_KEY``: the length of the longest match that starts earlier.

    Suffixes with a common prefix form an interval of the suffix array, and all but the earliest
    occurrence are repeats. Blocks of the array are processed independently. Only the earliest
    suffix of each interval that crosses a block boundary remains unresolved (``is_open``), and a
    second pass handles those few rows. An interval is thus spread over as many tasks as it has
    blocks.
    """
    spark = suffixes.sparkSession
    ship_library(spark)
    block_rows = min(
        _MAX_BLOCK_ROWS, suffixes.count() // (4 * get_shuffle_partitions(spark)) + 1
    )
    blocks = suffixes.withColumn("block", F.expr(f"index div {block_rows}")).groupBy(
        "block"
    )
    block_repeats = materialize_table(
        blocks.applyInArrow(
            _find_repeats_in_block,
            f"{_POSITION_KEY_SCHEMA}, symbol long, index long, block long,"
            " copied int, is_open boolean, since_open int, to_end int",
        )
    )
    unresolved = block_repeats.filter("is_open").groupBy("symbol")
    cross_block_repeats = unresolved.applyInArrow(
        _find_repeats_across_blocks, f"{_POSITION_KEY_SCHEMA}, copied int"
    )
    return (
        block_repeats.filter(~F.col("is_open"))
        .select(*POSITION_KEY, "copied")
        .unionByName(cross_block_repeats)
    )


def _find_repeats_in_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("index")
    lcp = block["lcp"].to_numpy()
    next_lcp = np.concatenate((lcp[1:], block["length"].to_numpy()[-1:]))
    lcp_to_start = np.minimum.accumulate(lcp)
    lcp_to_end = np.minimum.accumulate(next_lcp[::-1])[::-1]
    repeat_lengths = _copied(block, lcp)
    is_open = repeat_lengths < np.maximum(lcp_to_start, lcp_to_end)

    # Split the block after each unresolved suffix. A segment's minimum is then the LCP of two
    # consecutive unresolved suffixes.
    segment_ids = np.cumsum(is_open) - is_open
    segment_lcp = np.minimum.reduceat(
        lcp, np.flatnonzero(differs_from_previous(segment_ids))
    )[segment_ids]
    passthrough_columns = {
        name: block[name] for name in (*POSITION_KEY, "symbol", "index", "block")
    }
    result_columns = {
        "copied": repeat_lengths,
        "is_open": is_open,
        "since_open": segment_lcp,
        "to_end": lcp_to_end,
    }
    return pa.table(passthrough_columns | result_columns)


def _find_repeats_across_blocks(crossing: pa.Table) -> pa.Table:
    crossing = crossing.sort_by("index")
    block_ids, segment_lcp, lcp_to_end = (
        crossing[name].to_numpy() for name in ("block", "since_open", "to_end")
    )
    lcp = np.where(
        differs_from_previous(block_ids),
        np.minimum(segment_lcp, np.roll(lcp_to_end, 1)),
        segment_lcp,
    )
    return crossing.select(POSITION_KEY).append_column(
        "copied", pa.array(_copied(crossing, lcp))
    )


def _copied(suffixes: pa.Table, lcp: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's maximum LCP with any suffix at an earlier position."""
    position_order = pc.sort_indices(
        suffixes, [(name, "ascending") for name in POSITION_KEY]
    )
    position_ranks = np.argsort(position_order.to_numpy())
    reverse_lcp = _lcp_with_earlier_suffix(
        position_ranks[::-1], np.roll(lcp, -1)[::-1]
    )[::-1]
    return np.maximum(_lcp_with_earlier_suffix(position_ranks, lcp), reverse_lcp)


def _lcp_with_earlier_suffix(position_ranks: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding entry that has an earlier position."""
    stack, lengths = [], []
    for rank, prefix_length in zip(position_ranks.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > rank:
            prefix_length = min(prefix_length, stack.pop()[1])
        lengths.append(prefix_length if stack else 0)
        stack.append((rank, lengths[-1]))
    return np.array(lengths, dtype=np.int32)
