"""Connected components of accounts linked by shared session tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.clickstream import (
    SESSION_KEYS,
    filter_not_null,
    filter_session_events,
)
from cartwheel.operators.skew import lookup
from cartwheel.session import checkpoint_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest id in its component.

    ``edges`` has two id columns. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is logarithmic
    in path length, the edge count never grows, and no task collects a node's adjacency list.
    """
    edges = _checkpoint_canonical_edges(edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _checkpoint_canonical_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    return checkpoint_as_table(
        edges.select(*endpoints).filter("high != low").distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the lowest id among it and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"])
    return _checkpoint_canonical_edges(
        joined.select("high", F.coalesce("lowest", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the lowest id among them."""
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _min_neighbours(edges), ["high"], "inner")
    return _checkpoint_canonical_edges(joined.select(source.alias("moved"), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one root."""
    degrees = (
        edges.unpivot([], ["high", "low"], "role", "node")
        .groupBy("node")
        .agg(
            F.count_if(F.col("role") == "high").alias("roots"),
            F.count("*").alias("edges"),
        )
    )
    return degrees.filter("roots > 0 AND edges > 1").isEmpty()


def linked_accounts(facts: DataFrame) -> DataFrame:
    """Group users by shared session tokens, returning each with their group's lowest id and size.

    Linking a token's users to its lowest user id gives the same components as linking all pairs.
    """
    user_sessions = checkpoint_as_table(
        filter_session_events(facts).select(*SESSION_KEYS).distinct()
    )
    tokens = user_sessions.groupBy("user_session").agg(
        F.min("user_id").alias("first"), F.count("*").alias("users")
    )
    edges = lookup(user_sessions, tokens.filter("users > 1"), ["user_session"], "inner")
    roots = connected_components(edges.select("user_id", "first")).toDF(
        "user_id", "group_id"
    )

    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    linked = lookup(roots, sizes, ["group_id"], "inner").select(
        "user_id", "group_id", "group_size"
    )
    linked = linked.union(sizes.select("group_id", "group_id", "group_size"))
    users = filter_not_null(facts, "user_id").select("user_id").distinct()
    return users.join(linked, "user_id", "left").select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
