"""Graph algorithms built on joins and aggregations. Loops materialize tables to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.operators.joins import join_lookup
from squadledger.workspace import materialize

_MATERIALIZE_INTERVAL = 5


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an undirected edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) halve long paths, so the iteration count
    is logarithmic in the path length, and the edge count never increases.
    """
    edges = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_lookup(edges, min_neighbours, ["root"])
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_lookup(edges, _min_neighbours(edges), ["node"]).select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    not_converged = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(edges: DataFrame, n_iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``node`` after ``n_iterations`` from uniform ranks.

    ``edges`` must be materialized, with one ``weight`` per non-null ``source`` and ``target`` pair.
    Dangling nodes (no outgoing edges) distribute their rank evenly over all nodes. Ranks sum to 1.
    """
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    n_nodes, n_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("outgoing").isNull())
    ).first()
    if n_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))

    transitions = materialize(
        _build_transition_weights(edges, nodes, n_nodes, n_dangling)
    )
    multiplicity = F.when(F.col("node").isNull(), n_dangling).otherwise(1)
    incoming_rank = F.sum(F.col("share") * F.col("rank"))
    next_rank = (
        multiplicity * (1 - damping) / n_nodes + incoming_rank * damping
    ).alias("rank")

    ranks = transitions.filter(F.col("node").isNull()).select(
        F.col("target").alias("node"), F.col("share").alias("rank")
    )
    for iteration in range(n_iterations):
        if iteration and iteration % _MATERIALIZE_INTERVAL == 0:
            ranks = materialize(ranks)
        contributions = join_lookup(transitions, ranks, ["node"], "inner")
        contributions = contributions.select(
            F.col("target").alias("node"), "share", "rank"
        )
        ranks = contributions.groupBy("node").agg(next_rank)
    return ranks.filter(F.col("node").isNotNull())


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, n_dangling: int
) -> DataFrame:
    """Return the transition probability ``share`` from each ``node`` to each ``target``.

    A virtual null node represents all dangling nodes: it collects their incoming rank and spreads
    it evenly. Each iteration then needs one join and one aggregation, with no total to collect.
    """
    transitions = join_lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select("node", "target", (F.col("weight") / F.col("outgoing")).alias("share"))
    dangling_nodes = nodes.filter(F.col("outgoing").isNull()).select(
        F.col("node").alias("target")
    )
    to_virtual = join_lookup(transitions, dangling_nodes, ["target"], "left_semi").drop(
        "target"
    )
    from_virtual = nodes.select(
        F.col("node").alias("target"), F.lit(1 / n_nodes).alias("share")
    )
    virtual_self_loop = edges.sparkSession.range(1).select(
        F.lit(n_dangling / n_nodes).alias("share")
    )
    for virtual_edges in (to_virtual, from_virtual, virtual_self_loop):
        transitions = transitions.unionByName(virtual_edges, allowMissingColumns=True)
    return transitions
