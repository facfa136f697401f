"""Edit-distance similarity joins that avoid all-pairs comparison and have no false negatives.

An edit inserts, deletes or substitutes one code point. In blocks with few targets, each probe is
compared with every target. In larger blocks, two exact filters generate the candidate pairs.

*Segment filter.* If a string is split into ``max_edits + 1`` segments, any ``max_edits`` edits leave
one segment unchanged and near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
This gives a few join keys per string, regardless of length. When many strings share a segment, such
as a common first name, it becomes a hot key and comparing them all would be quadratic. Their edits
must lie in the remainder of the string, so it is split recursively until the key is no longer hot.

*Deletion neighbourhoods.* Hot keys whose remainders are too short to split are joined on the
variants produced by deleting up to ``max_edits`` code points (Bocek, Hunt and Stiller, "Fast
Similarity Search in Large Dictionaries", 2007).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.operators.joins import force_shuffle_join
from squadledger.operators.reducing import keep_first
from squadledger.workspace import materialize

# A segment is a hot key if more than this many strings share it on each side of the join.
CROWD_SIZE = 64

_KEY = "_key"
_REST = "_rest"
_SURPLUS = "_surplus"
_PATTERN = "_pattern"
_GRAM_LENGTH = 6


def fuzzy_join(
    probes: DataFrame,
    targets: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    prefer: Column | None,
    detail_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join ``probe`` strings to ``target`` strings within an edit distance of ``max_edits``.

    Both inputs must be deduplicated and have non-null ``blocking_keys``, which must match exactly.
    They are read several times, so they should be materialized. The result has the columns of both
    plus ``n_edits``, and may contain duplicate pairs.

    Among targets that differ from a probe at the same positions, all but the one with the smallest
    ``prefer`` may be pruned. A probe's best match, by edit distance and then ``prefer``, is therefore
    always returned. ``detail_cols`` maps probe columns to the corresponding target columns. A target
    is then pruned only in favour of one that has the same null details and matches the probe on
    every detail that it does. Without ``prefer`` nothing is pruned, which suits an edit distance of
    one, where few strings can match.
    """
    search = _FuzzySearch(blocking_keys, max_edits, prefer, detail_cols or {})
    return search.run(probes, targets, range(-max_edits, max_edits + 1))


def build_similarity_edges(
    rows: DataFrame, blocking_keys: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Return enough (``probe``, ``target``) edges to put similar strings in one connected component.

    ``rows`` must be materialized and have one row per non-null ``blocking_keys`` and ``text``.
    """
    probes, targets = (
        rows.select(*blocking_keys, F.col(text).alias(side))
        for side in ("probe", "target")
    )
    # Every pair is found from its longer string, so probes need not search for longer targets.
    pairs = _FuzzySearch(blocking_keys, max_edits, F.col("target")).run(
        probes, targets, range(max_edits + 1)
    )
    return pairs.filter(F.col("probe") != F.col("target")).drop("n_edits")


def substring_join(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each non-empty ``probe`` to every ``target`` that contains it, adding ``n_edits``.

    Targets are indexed by their character n-grams. Each probe is joined on its prefix, and the
    candidates are then checked for the full substring.
    """
    ngrams = (
        targets.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("target"))))
        .withColumn("_length", F.explode(F.sequence(F.lit(1), F.lit(_GRAM_LENGTH))))
        .select(*targets.columns, F.substr("target", "_at", "_length").alias(_KEY))
        .distinct()
    )
    return (
        probes.withColumn(_KEY, F.left("probe", F.lit(_GRAM_LENGTH)))
        .join(force_shuffle_join(ngrams), _KEY)
        .filter(F.contains("target", "probe"))
        .withColumn("n_edits", F.length("target") - F.length("probe"))
        .drop(_KEY)
    )


@dataclass(frozen=True)
class _FuzzySearch:
    """Candidate generation and verification for a fuzzy join.

    ``_key`` is a hash of a row's blocking keys and the segments removed so far, and ``_rest`` is the
    remaining string. ``_surplus`` is a probe's length minus the length of its candidate targets.
    """

    block: Sequence[str]
    max_edits: int
    prefer: Column | None
    details: Mapping[str, str] = field(default_factory=dict)

    def run(
        self, probes: DataFrame, targets: DataFrame, length_diffs: range
    ) -> DataFrame:
        pairs = (self._by_blocks if self.block else self._by_filters)(
            probes, targets, length_diffs
        )
        n_edits = F.levenshtein("probe", "target", self.max_edits)
        return pairs.withColumn("n_edits", n_edits).filter(F.col("n_edits") >= 0)

    def _by_blocks(
        self, probes: DataFrame, targets: DataFrame, length_diffs: range
    ) -> DataFrame:
        """Join small blocks directly and segment only large ones, as that inflates the shuffle."""
        sides = [
            side.withColumn(_KEY, F.xxhash64(*self.block)) for side in (probes, targets)
        ]
        length_filter = (F.length("probe") - F.length("target")).isin(*length_diffs)
        oversized_keys = _find_oversized_keys(sides[1])
        if oversized_keys.isEmpty():
            return self._pair(*sides).filter(length_filter)

        small_blocks = [side.join(oversized_keys, _KEY, "left_anti") for side in sides]
        large_blocks = [
            materialize(side.join(oversized_keys, _KEY, "left_semi").drop(_KEY))
            for side in sides
        ]
        pairs = self._pair(*small_blocks).filter(length_filter)
        return pairs.unionByName(self._by_filters(*large_blocks, length_diffs))

    def _by_filters(
        self, probes: DataFrame, targets: DataFrame, length_diffs: range
    ) -> DataFrame:
        return self._by_segments(
            self._uncut(probes, "probe", F.explode(F.lit(list(length_diffs)))),
            self._uncut(targets, "target", F.lit(0)),
        )

    def _uncut(self, rows: DataFrame, text: str, length_diff: Column) -> DataFrame:
        key = F.xxhash64(F.lit(0), *self.block)
        return rows.select(
            "*", key.alias(_KEY), F.col(text).alias(_REST), length_diff.alias(_SURPLUS)
        )

    def _by_segments(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        sides = self._cut(probes, may_shift=True), self._cut(targets, may_shift=False)
        hot_keys = _find_hot_join_keys(*sides)
        if hot_keys is None:
            return self._pair(*sides)

        hot_sides = [
            materialize(side.join(hot_keys, _KEY, "left_semi")) for side in sides
        ]
        is_short = _target_length() <= 2 * (self.max_edits + 1)
        return (
            self._pair(*[side.join(hot_keys, _KEY, "left_anti") for side in sides])
            .unionByName(
                self._by_deletions(*[side.filter(is_short) for side in hot_sides])
            )
            .unionByName(
                self._by_segments(*[side.filter(~is_short) for side in hot_sides])
            )
        )

    def _by_deletions(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        probes = self._delete(_explode_detail_subsets(probes, list(self.details)))
        targets = self._delete(
            _explode_detail_subsets(targets, list(self.details.values()))
        )
        if self.prefer is None:
            return self._pair(probes, targets)
        pattern = F.xxhash64(_PATTERN, *map(F.isnull, self.details.values()))
        best_targets = keep_first(
            targets.withColumn(_PATTERN, pattern), [_KEY, _PATTERN], self.prefer
        )
        return self._pair(probes, best_targets)

    def _pair(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        pairs = probes.join(force_shuffle_join(targets), [_KEY, *self.block])
        return pairs.drop(_KEY, _REST, _SURPLUS, _PATTERN)

    def _cut(self, rows: DataFrame, may_shift: bool) -> DataFrame:
        """Explode to one row per segment and, for probes, per offset at which it could match."""
        segment_offsets = [
            f"struct({index}, {shift})"
            for index in range(self.max_edits + 1)
            for shift in (range(-index, index + 1) if may_shift else [0])
        ]
        exploded = rows.withColumn("_length", _target_length()).select(
            "*",
            F.inline(F.expr(f"array({', '.join(segment_offsets)})")).alias(
                "_number", "_shift"
            ),
        )
        length = F.col("_length")
        index = F.col("_number")
        shift = F.col("_shift")
        start = (length * index / (self.max_edits + 1)).cast("int") + shift
        end = (length * (index + 1) / (self.max_edits + 1)).cast("int") + shift
        # Edits before a matching segment shift it; later ones cover the remaining length difference.
        is_feasible = F.abs(F.col(_SURPLUS) - shift) <= self.max_edits - index
        segment_cols = {
            _KEY: F.xxhash64(
                _KEY, length, index, F.substr(_REST, start + 1, end - start)
            ),
            _REST: F.overlay(_REST, F.lit(""), start + 1, end - start),
        }
        return (
            exploded.filter(is_feasible & (start >= 0))
            .withColumns(segment_cols)
            .select(*rows.columns)
        )

    def _delete(self, rows: DataFrame) -> DataFrame:
        """Emit a row per ``_pattern`` of deleting up to ``max_edits`` code points from ``_rest``."""
        pos_cols = [f"_gap_{index}" for index in range(self.max_edits)]
        # Delete from right to left to enumerate each set of positions once. Position 0 is a no-op.
        last_position = F.length(_REST)
        for pos_col in pos_cols:
            rows = rows.withColumn(
                pos_col, F.explode(F.sequence(F.lit(0), last_position))
            )
            variant = F.overlay(_REST, F.lit(""), F.col(pos_col), F.lit(1))
            rows = rows.withColumn(
                _REST, F.when(F.col(pos_col) > 0, variant).otherwise(F.col(_REST))
            )
            last_position = F.greatest(F.col(pos_col) - 1, F.lit(0))
        keys = {
            _KEY: F.xxhash64(_KEY, _REST),
            _PATTERN: F.xxhash64(*pos_cols, _REST, _KEY),
        }
        return rows.withColumns(keys).drop(*pos_cols)


def _explode_detail_subsets(rows: DataFrame, detail_cols: Sequence[str]) -> DataFrame:
    """Explode to one row per subset of ``detail_cols``, hashing its values into the join key."""
    for name in detail_cols:
        key_variants = F.array(
            F.xxhash64(_KEY, F.lit(False)), F.xxhash64(_KEY, F.lit(True), name)
        )
        rows = rows.withColumn(_KEY, F.explode(key_variants))
    return rows


def _target_length() -> Column:
    return F.length(_REST) - F.col(_SURPLUS)


def _find_oversized_keys(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy(_KEY).count()
    return materialize(counts.filter(F.col("count") > CROWD_SIZE).select(_KEY))


def _find_hot_join_keys(probes: DataFrame, targets: DataFrame) -> DataFrame | None:
    """Return the keys with over ``CROWD_SIZE`` rows on each side, or ``None`` if there are none."""
    hot_target_keys = _find_oversized_keys(targets)
    if hot_target_keys.isEmpty():
        return None
    hot_keys = _find_oversized_keys(probes.join(hot_target_keys, _KEY, "left_semi"))
    return None if hot_keys.isEmpty() else hot_keys
