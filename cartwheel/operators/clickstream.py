"""Shared clickstream operators for sessions, main categories and product transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ordered import with_running_aggregates
from cartwheel.operators.skew import lookup
from cartwheel.schemas import NO_CATEGORY

# A session token shared by two users counts as two sessions.
SESSION_KEYS = ("user_id", "user_session")
# Timestamps often tie, so load order is the tiebreaker.
EVENT_ORDER = ("event_time", "evento_id")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that supports pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def has_session() -> Column:
    return F.col("user_id").isNotNull() & (F.col("user_session") != "")


def filter_session_events(facts: DataFrame) -> DataFrame:
    """Keep facts with a user id and a non-empty session token."""
    return facts.filter(has_session())


def with_category(
    df: DataFrame, products: DataFrame, *attributes: str, like: DataFrame | None = None
) -> DataFrame:
    """Add the product's main ``category`` and the requested ``attributes`` to each row.

    The category defaults to ``sin_categoria`` if it is null or the product is unknown.
    ``like`` is passed to ``lookup``.
    """
    return _fill_missing_category(
        lookup(
            df, _build_category_lookup(products, attributes), ["product_id"], like=like
        )
    )


def join_category_to_totals(
    totals: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Like ``with_category``, but use a plain join: totals per product and period have no hot keys."""
    return _fill_missing_category(
        totals.join(_build_category_lookup(products, attributes), "product_id", "left")
    )


def _build_category_lookup(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    category = F.col("categoria_principal").alias("category")
    return products.select("product_id", category, *attributes)


def _fill_missing_category(df: DataFrame) -> DataFrame:
    return df.withColumn("category", F.coalesce("category", F.lit(NO_CATEGORY)))


def build_session_steps(facts: DataFrame, *columns: str, **sums: Column) -> DataFrame:
    """Return session events that have a product and timestamp, with ``previous_product`` added.

    Also keeps ``columns`` and adds a running total of each of ``sums`` over the preceding steps.
    """
    steps = filter_not_null(filter_session_events(facts), "product_id", "event_time")
    steps = steps.select(*SESSION_KEYS, *EVENT_ORDER, "product_id", *columns)
    return with_running_aggregates(
        steps,
        SESSION_KEYS,
        EVENT_ORDER,
        sums,
        {"previous_product": F.col("product_id")},
    )


def build_product_edges(facts: DataFrame) -> DataFrame:
    """Build undirected edges whose ``weight`` counts direct transitions between two products.

    Each edge is emitted in both directions, with endpoints ``node`` and ``other``.
    """
    endpoints = "previous_product", "product_id"
    transitions = build_session_steps(facts).filter(
        F.col(endpoints[0]) != F.col(endpoints[1])
    )
    edges = transitions.groupBy(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
    ).count()
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    both_directions = F.inline(F.array(F.struct("node", "other"), reversed_edge))
    return edges.select(both_directions, F.col("count").alias("weight"))
