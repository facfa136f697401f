"""Generate candidate roster matches for records that have no id.

Records are blocked by nationality. A record's candidates are the roster records with the same name.
If none of them has at most one mismatched field, the search expands to similar names in the same
club, and to records that match on every field except the name.

Roster records with the same pattern of matching and null fields are indistinguishable, so only the
first is kept. This caps each record at 109 candidates, however common its name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.operators.joins import (
    join_lookup,
    flag_bloom_matches,
    force_shuffle_join,
    apply_bloom_filter,
)
from squadledger.operators.similarity import fuzzy_join
from squadledger.schemas import PLAYER_KEY, SQUAD_KEY
from squadledger.workspace import materialize

COMPARISON_COLUMNS = ("age", "club", "score", "market_value")
NAME_LEVELS = ("same", "near", "different")
MAX_NAME_EDITS = 2


def with_candidates(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Add a ``candidates`` array of possible roster matches to each record.

    Both inputs must be deduplicated and materialized. A record with an exact roster match has
    ``is_listed`` set and carries that ``row_id``; ``candidates`` replaces these two columns.

    Each candidate has a ``row_id``, a ``name_level`` and a ``same_<field>`` flag per comparison
    column, which is null if either side is null. It represents ``n_alike`` roster records, and
    ``n_rivals`` is the expected number of other players whose name matches as closely.
    """
    columns = records.drop("is_listed", "row_id").columns
    shared_names = materialize(
        roster.groupBy(*PLAYER_KEY).agg(_count_as("n_named")).filter(_is_shared_name())
    )
    n_rivals = (
        F.col("n_named") - 1 + _estimate_name_collision_rate(roster, shared_names)
    )

    def collect_candidates(pairs: DataFrame, output_col: str) -> DataFrame:
        return pairs.groupBy(*columns).agg(
            F.collect_list(_comparison_vector()).alias(output_col)
        )

    def wrap_single_candidate(pairs: DataFrame) -> DataFrame:
        candidates = F.slice(
            F.array(_comparison_vector()), 1, F.col("n_named").cast("int")
        )
        with_counts = pairs.withColumns(
            {"n_alike": F.col("n_named"), "n_rivals": n_rivals}
        )
        return with_counts.select(*columns, candidates.alias("candidates"))

    # An exact match with a unique name is its own only candidate, so it can skip the join.
    flagged = flag_bloom_matches(records, shared_names, PLAYER_KEY, "may_be_shared")
    is_unique_match = F.col("is_listed") & ~F.col("may_be_shared")
    unique_matches = flagged.filter(is_unique_match).withColumns(
        {"other": _record_struct(), "n_named": F.lit(1)}
    )
    remaining = materialize(flagged.filter(~is_unique_match).select(*columns))

    # Most names appear at most once in the roster, so their records need no further aggregation.
    filtered_roster = apply_bloom_filter(roster, remaining, PLAYER_KEY)
    name_lookup = filtered_roster.groupBy(*PLAYER_KEY).agg(
        _first_record(), _count_as("n_named")
    )
    joined = materialize(
        join_lookup(remaining, name_lookup, PLAYER_KEY).fillna(0, "n_named")
    )
    ambiguous = joined.filter(_is_shared_name()).withColumn("n_rivals", n_rivals)
    shared_name_matches = materialize(
        collect_candidates(_find_same_name_candidates(ambiguous, roster), "candidates")
    )
    by_name = wrap_single_candidate(joined.filter(~_is_shared_name())).unionByName(
        shared_name_matches
    )

    has_close_match = F.exists("candidates", _has_at_most_one_mismatch)
    unresolved = materialize(by_name.filter(~has_close_match))
    probes = unresolved.drop("candidates")
    fallback_pairs = _find_similar_name_candidates(
        probes, roster, shared_names, n_rivals
    ).unionByName(_find_different_name_candidates(probes, roster))
    expanded = join_lookup(
        unresolved, collect_candidates(fallback_pairs, "more"), columns
    ).withColumn("candidates", F.coalesce(F.concat("candidates", "more"), "candidates"))
    resolved = by_name.filter(has_close_match).unionByName(
        wrap_single_candidate(unique_matches)
    )
    return resolved.unionByName(materialize(expanded.drop("more")))


def _estimate_name_collision_rate(roster: DataFrame, shared_names: DataFrame) -> float:
    """Estimate the chance of a name collision as the smoothed fraction of shared roster names."""
    n_shared_names, n_shared_rows = shared_names.agg(
        F.count("*"), F.sum("n_named")
    ).first()
    n_names = roster.count() - (n_shared_rows or 0) + n_shared_names
    return (n_shared_names + 1) / (n_names + 2)


def _has_at_most_one_mismatch(candidate: Column) -> Column:
    return (
        sum(F.when(~candidate[f"same_{c}"], 1).otherwise(0) for c in COMPARISON_COLUMNS)
        <= 1
    )


def _count_as(name: str) -> Column:
    return F.count("*").alias(name)


def _record_struct() -> Column:
    return F.struct("row_id", "player_name", *COMPARISON_COLUMNS)


def _first_record() -> Column:
    return F.min(_record_struct()).alias("other")


def _is_shared_name() -> Column:
    return F.col("n_named") > 1


def _field_matches(detail: str) -> Column:
    return F.col(detail) == F.col(f"other.{detail}")


def _name_edit_distance() -> Column:
    return F.levenshtein("player_name", "other.player_name", MAX_NAME_EDITS)


def _comparison_vector() -> Column:
    name_level = (
        F.when(_field_matches("player_name"), "same")
        .when(_name_edit_distance() > 0, "near")
        .otherwise("different")
    )
    return F.struct(
        "other.row_id",
        name_level.alias("name_level"),
        *[_field_matches(field).alias(f"same_{field}") for field in COMPARISON_COLUMNS],
        "n_alike",
        "n_rivals",
    )


def _find_similar_name_candidates(
    records: DataFrame, roster: DataFrame, shared_names: DataFrame, n_rivals: Column
) -> DataFrame:
    """Find teammates with a similar name, keeping the closest for each agreement pattern."""
    probes = records.dropna(subset=list(SQUAD_KEY)).withColumn(
        "probe", F.col("player_name")
    )
    teammates = materialize(
        apply_bloom_filter(roster.dropna(subset=list(SQUAD_KEY)), records, SQUAD_KEY)
    )
    targets = teammates.select(
        *SQUAD_KEY,
        F.col("player_name").alias("target"),
        _record_struct().alias("other"),
    )
    field_mapping = {
        field: f"other.{field}"
        for field in COMPARISON_COLUMNS
        if field not in SQUAD_KEY
    }
    nearest = F.min_by("other", F.struct("n_edits", "other.row_id"))
    matches = (
        fuzzy_join(
            probes,
            targets,
            SQUAD_KEY,
            MAX_NAME_EDITS,
            F.col("other.row_id"),
            field_mapping,
        )
        .filter(F.col("n_edits") > 0)
        .distinct()
        .groupBy(*records.columns, *map(_field_matches, field_mapping))
        .agg(nearest.alias("other"), _count_as("n_alike"))
        .withColumn("near_name", F.col("other.player_name"))
    )
    name_counts = shared_names.withColumnRenamed("player_name", "near_name")
    with_counts = join_lookup(
        matches, name_counts, ["near_name", "nationality"]
    ).fillna(1, "n_named")
    return with_counts.select(
        *records.columns, "other", "n_alike", n_rivals.alias("n_rivals")
    )


def _find_same_name_candidates(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Replace ``other`` with one same-name roster record per observed agreement pattern.

    To avoid a pairwise comparison, roster records are grouped once for every subset of the
    comparison columns, and each record joins the groups that share its values. A null does not
    count as a mismatch, so records with different null patterns are grouped separately.
    """

    def explode_subsets(df: DataFrame, name_col: str) -> DataFrame:
        masked_fields = [
            F.when(F.bit_get("subset", F.lit(bit)) == 1, F.col(field)).alias(field)
            for bit, field in enumerate(COMPARISON_COLUMNS)
        ]
        subset_masks = F.sequence(F.lit(0), F.lit(2 ** len(COMPARISON_COLUMNS) - 1))
        return df.withColumn("subset", F.explode(subset_masks)).withColumn(
            "group",
            F.struct(
                F.col(name_col).alias("name"), "nationality", "subset", *masked_fields
            ),
        )

    shared_names = materialize(records.select(*PLAYER_KEY).distinct())
    same_name_rows = join_lookup(
        apply_bloom_filter(roster, shared_names, PLAYER_KEY),
        shared_names,
        PLAYER_KEY,
        "left_semi",
    )
    groups = (
        explode_subsets(same_name_rows, "player_name")
        .groupBy("group", *map(F.isnull, COMPARISON_COLUMNS))
        .agg(_first_record(), _count_as("n_alike"))
        .select("group", "other", "n_alike")
    )
    probes = explode_subsets(records, "other.player_name").drop("other")
    match_mask = sum(
        F.when(_field_matches(field), 2**bit).otherwise(0)
        for bit, field in enumerate(COMPARISON_COLUMNS)
    )
    return probes.join(force_shuffle_join(groups), "group").filter(
        F.col("subset") == match_mask
    )


def _find_different_name_candidates(records: DataFrame, roster: DataFrame) -> DataFrame:
    join_keys = ["nationality", *COMPARISON_COLUMNS]
    groups = (
        apply_bloom_filter(roster.dropna(subset=join_keys), records, join_keys)
        .groupBy(*join_keys)
        .agg(_first_record(), _count_as("n_alike"))
    )
    nationality_counts = roster.groupBy("nationality").agg(
        F.count("*").cast("double").alias("n_rivals")
    )
    matches = join_lookup(records, groups, join_keys, "inner").filter(
        _name_edit_distance() < 0
    )
    return join_lookup(matches, nationality_counts, ["nationality"])
