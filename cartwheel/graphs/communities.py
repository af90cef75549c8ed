"""Community detection for products that shoppers browse together."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.clickstream import build_product_edges
from cartwheel.operators.shaping import get_broadcast_threshold
from cartwheel.operators.skew import lookup
from cartwheel.session import checkpoint_as_table, settings

# Fraction of nodes that may move per iteration. If all moved, neighbours could swap indefinitely.
_ACTIVE_SHARE = 0.7
_MIN_MODULARITY_GAIN = 0.002
# Keep broadcasts small: each goes through the driver, and every pass joins three new node tables.
_MAX_BROADCAST_BYTES = 2**20


def louvain(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and a ``community`` chosen to optimize modularity.

    ``edges`` holds each undirected edge in both directions, as ``node``, ``other`` and ``weight``.
    This is a parallel variant of Blondel et al., "Fast unfolding of communities in large networks"
    (2008). Nodes move to the neighbouring community with the highest modularity gain. Communities
    are then contracted into the nodes of a smaller graph, and this repeats until convergence.
    """
    spark = edges.sparkSession
    edges = checkpoint_as_table(edges)
    threshold = min(get_broadcast_threshold(spark), _MAX_BROADCAST_BYTES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        return _run_louvain_levels(edges)


def _run_louvain_levels(edges: DataFrame) -> DataFrame:
    total_weight = edges.agg(F.sum("weight")).first()[0]
    nodes = members = _init_singleton_communities(edges)
    for level in count() if total_weight else ():
        nodes, gain = _move_nodes(edges, nodes, total_weight, level)
        members = _map_to_communities(members, nodes, "community")
        members = checkpoint_as_table(members.select("node", "degree", "community"))
        if gain < _MIN_MODULARITY_GAIN:
            break
        edges = _contract(edges, nodes)
        nodes = _init_singleton_communities(edges)
    return members


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    return checkpoint_as_table(degrees.withColumn("community", F.col("node")))


def _map_to_communities(
    df: DataFrame, nodes: DataFrame, name: str, like: DataFrame | None = None
) -> DataFrame:
    """Replace the node ids in column ``name`` with their community ids."""
    communities = nodes.select(
        F.col("node").alias(name), F.col("community").alias("_new")
    )
    joined = lookup(df, communities, [name], "inner", like)
    return joined.drop(name).withColumnRenamed("_new", name)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _contract(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    mapped_edges = _map_to_communities(edges, nodes, "other")
    return checkpoint_as_table(
        _sum_edge_weights(_map_to_communities(mapped_edges, nodes, "node", like=edges))
    )


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total_weight: int, level: int
) -> tuple[DataFrame, float]:
    """Run one level's local moving phase and return the assignments and modularity gain.

    Simultaneous moves can cancel out. A pass that lowers modularity is discarded, and too small a
    gain reduces the fraction of active nodes. Modularity is bounded, so the loop terminates.
    """

    def evaluate(assignments: DataFrame) -> tuple[DataFrame, float, float]:
        candidates = checkpoint_as_table(
            _best_communities(edges, assignments, total_weight)
        )
        current_score, gain = candidates.agg(F.sum("stays"), F.sum("gain")).first()
        return candidates, current_score / total_weight, 2 * gain / total_weight

    candidates, score, potential_gain = evaluate(nodes)
    initial_score = score
    active_fraction = _ACTIVE_SHARE
    pass_counter = count()
    while active_fraction * potential_gain >= _MIN_MODULARITY_GAIN:
        sample = (
            F.pmod(F.xxhash64("node", F.lit(level), F.lit(next(pass_counter))), 2**30)
            / 2**30
        )
        community = F.when(sample < active_fraction, F.col("best")).otherwise(
            F.col("community")
        )
        trial = evaluate(
            candidates.select("node", "degree", community.alias("community"))
        )
        gain = trial[1] - score
        if gain > 0:
            candidates, score, potential_gain = trial
        if gain < _MIN_MODULARITY_GAIN:
            active_fraction *= _ACTIVE_SHARE if gain <= 0 else _ACTIVE_SHARE / 3
    return candidates.select(*nodes.columns), score - initial_score


def _best_communities(
    edges: DataFrame, nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Add each node's ``best`` community, current score (``stays``) and ``gain`` from moving."""
    assignments = nodes.withColumnRenamed("community", "other")
    mapped_edges = _map_to_communities(edges.filter("node != other"), nodes, "other")
    candidates = _sum_edge_weights(
        mapped_edges.unionByName(
            assignments.select("node", "other", F.lit(0).alias("weight"))
        )
    )
    volumes = assignments.groupBy("other").agg(F.sum("degree").alias("volume"))
    candidates = lookup(candidates, volumes, ["other"], "inner", like=assignments)
    candidates = lookup(candidates, nodes, ["node"], "inner", like=edges)

    is_current = F.col("other") == F.col("community")
    degree = F.col("degree")
    volume_without_node = F.col("volume") - F.when(is_current, degree).otherwise(0)
    score = F.col("weight") - degree / total_weight * volume_without_node
    return candidates.groupBy("node", "degree", "community").agg(
        F.max_by("other", F.struct(score, is_current, "other")).alias("best"),
        F.max(F.when(is_current, score)).alias("stays"),
        (F.max(score) - F.max(F.when(is_current, score))).alias("gain"),
    )


def product_communities(facts: DataFrame) -> DataFrame:
    """Return each linked product with its ``link_weight`` and its community's lowest product id."""
    members = louvain(build_product_edges(facts))
    community_ids = members.groupBy("community").agg(
        F.min("node").alias("community_id")
    )
    return lookup(members, community_ids, ["community"], "inner").select(
        F.col("node").alias("product_id"),
        F.col("degree").alias("link_weight"),
        "community_id",
    )
