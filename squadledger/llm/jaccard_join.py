"""Find near-duplicate documents by the exact Jaccard similarity of their word n-grams.

Each document is represented by its set of ``width``-word shingles, after splitting on ASCII
whitespace and lowercasing A-Z. A shorter text is a single shingle. Two documents match if their
Jaccard similarity is at least ``percent`` percent (inclusive). A text without words never matches.

Documents with identical shingle sets form an equivalence class, which enters the join only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.llm.corpus import DOC_KEY, semi_join_docs, anti_join_docs
from squadledger.llm.execution import keeps_only_result, materialize_table
from squadledger.llm.set_join import SetSimilarityJoin
from squadledger.llm.shingles import describe_sets, build_distinct_shingle_sets
from squadledger.operators.joins import join_lookup


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns ``DOC_KEY``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.
    A component's id is its smallest ``doc_id`` (null only if all ids are null), and its size is its
    row count. ``is_first`` flags exactly one document with that id as the representative.
    """
    members, shingle_sets = _build_equivalence_classes(docs, width, percent)
    with_roots = join_lookup(
        shingle_sets.select("digest", "node"),
        SetSimilarityJoin(shingle_sets, percent).components(),
        ["node"],
    )
    labels = with_roots.select(
        "digest", F.coalesce("root", "node").cast("string").alias("label")
    )
    label = F.coalesce("label", "digest").alias("label")
    labelled = materialize_table(
        join_lookup(members, labels, ["digest"]).select(*DOC_KEY, "n_shingles", label)
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("is_null"), *DOC_KEY)
    components = labelled.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    return join_lookup(labelled, components, ["label"]).select(
        *DOC_KEY,
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("n").alias("component_size"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and the class membership of each row.

    Pairs have ``digest``, ``other_digest`` and ``similarity``. Membership has ``DOC_KEY``,
    ``n_shingles`` and ``digest``. The pair count is quadratic in the number of distinct texts in a
    group, so use ``near_duplicate_groups`` if only the groups are needed.
    """
    members, shingle_sets = _build_equivalence_classes(docs, width, percent)
    node_digests = shingle_sets.select("node", "digest")
    pairs = join_lookup(
        SetSimilarityJoin(shingle_sets, percent).links(), node_digests, ["node"]
    )
    pairs = join_lookup(pairs, node_digests.toDF("other", "other_digest"), ["other"])
    similarity = (F.col("n_shared") / F.col("n_union")).alias("similarity")
    return pairs.select("digest", "other_digest", similarity), members


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one arbitrary row of each component's representative document, with all columns."""
    duplicates = near_duplicate_groups(docs, width, percent).filter(
        F.col("component_size") > 1
    )
    row_counts = duplicates.groupBy(*DOC_KEY, "is_first").count()
    keys_to_drop = materialize_table(
        row_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    unique_docs = anti_join_docs(docs, keys_to_drop)
    keys_to_dedup = keys_to_drop.filter("is_first")
    if keys_to_dedup.isEmpty():
        return unique_docs
    packed = semi_join_docs(docs, keys_to_dedup).select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    deduplicated = packed.groupBy("doc_id", F.xxhash64("text")).agg(
        F.first("row").alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _build_equivalence_classes(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's class, and a shingle set and node id for each class that could match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a width of 1 or more, and percent must be from 1 to 100."
        )
    set_metadata = describe_sets(docs, width, percent)
    shingle_sets = build_distinct_shingle_sets(docs, set_metadata, width).withColumn(
        "node", F.monotonically_increasing_id()
    )
    return set_metadata.drop("can_link"), materialize_table(shingle_sets)
