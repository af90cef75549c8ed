"""Recommend products that a user has not interacted with."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import ratio
from cartwheel.functions.times import timestamp_literal
from cartwheel.operators.clickstream import filter_not_null
from cartwheel.operators.keys import top_n_per_key
from cartwheel.operators.ordered import with_running_aggregates
from cartwheel.operators.skew import lookup
from cartwheel.session import checkpoint_as_table

# Sentinel ``shelf`` value for the whole catalogue; other values derive from a category id or code.
_ALL_CATEGORIES = ""
_RANKS_PER_ROW = 1_000


def recommend(
    facts: DataFrame,
    products: DataFrame,
    cutoff: date,
    count: int = 10,
    prior_weight: float = 20.0,
) -> DataFrame:
    """Return the top ``count`` unseen products for each user active before ``cutoff``.

    Scores combine the user's affinity for a leaf category (``shelf``) with the product's distinct
    user count (``audience``). Affinity is smoothed towards the global category distribution with
    ``prior_weight`` pseudo-interactions.

    The ranking within a category is the same for all users, so candidates are limited to its top
    ``count`` products plus one for each product the user has seen there. This is equivalent to
    scoring every user-product pair, at a cost linear in the size of the history.
    """
    history = filter_not_null(facts, "user_id", "product_id").filter(
        F.col("event_time") < timestamp_literal(cutoff)
    )
    interactions = checkpoint_as_table(
        history.select("user_id", "product_id").distinct()
    )
    leaf_category = F.coalesce(F.col("category_id").cast("string"), "category_code")
    catalogue = checkpoint_as_table(
        interactions.groupBy("product_id")
        .agg(F.count("*").alias("audience"))
        .join(
            products.select("product_id", leaf_category.alias("leaf")),
            "product_id",
            "left",
        )
        .withColumn(
            "shelves",
            F.array(F.lit(_ALL_CATEGORIES), F.concat_ws("/", F.lit("leaf"), "leaf")),
        )
        .drop("leaf")
    )
    category_products = catalogue.select(
        "product_id", "audience", F.explode("shelves").alias("shelf")
    )
    ranked = with_running_aggregates(
        category_products,
        ["shelf"],
        [F.desc("audience"), "product_id"],
        {"rank": F.lit(1)},
    )
    category_stats = category_products.groupBy("shelf").agg(
        F.sum("audience").alias("traffic"), F.count("*").alias("stock")
    )

    user_categories = lookup(
        interactions, catalogue.drop("audience"), ["product_id"], "inner"
    )
    user_categories = user_categories.select(
        "user_id", F.explode("shelves").alias("shelf")
    )
    user_categories = user_categories.groupBy("user_id", "shelf").agg(
        F.count("*").alias("picks")
    )
    affinities = checkpoint_as_table(
        lookup(checkpoint_as_table(user_categories), category_stats, ["shelf"], "inner")
    )

    total_interactions = catalogue.agg(F.sum("audience")).first()[0] or 1
    affinity_weight = F.when(F.col("shelf") == _ALL_CATEGORIES, 0).otherwise(
        ratio("picks", "traffic")
    )
    max_rank = F.least(F.col("picks") + count, F.col("stock")) - 1
    # Chunk and repartition the rank ranges before exploding them to avoid skew from crawlers.
    rank_chunk = F.sequence(
        "start", F.least(F.col("start") + _RANKS_PER_ROW - 1, max_rank)
    )
    candidates = (
        affinities.withColumn(
            "weight", affinity_weight + prior_weight / total_interactions
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("user_id", "shelf", "start")
        .withColumn("rank", F.explode(rank_chunk))
        .select("user_id", "shelf", "rank", "weight")
    )
    scores = (
        lookup(candidates, checkpoint_as_table(ranked), ["shelf", "rank"], "inner")
        .groupBy("user_id", "product_id")
        .agg(F.max(F.col("weight") * F.col("audience")).alias("score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_n_per_key(
        scores, ["user_id"], [F.desc("score"), "product_id"], count
    )
    return top_products.select("user_id", "position", "product_id")
