"""Product and category affinity: market basket analysis and audience similarity."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import labels
from cartwheel.functions.measures import is_type, ratio
from cartwheel.operators.clickstream import (
    SESSION_KEYS,
    filter_not_null,
    filter_session_events,
)
from cartwheel.operators.ordered import with_running_aggregates
from cartwheel.operators.shaping import get_shuffle_partitions
from cartwheel.operators.skew import lookup, tiled_join
from cartwheel.schemas import CART, NO_CATEGORY, PURCHASE, VIEW
from cartwheel.session import checkpoint, checkpoint_as_table


def _alias_pair_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Rename ``product_id`` and ``columns`` for one side of a pair."""
    renames = {
        "product_id": f"product_{side}",
        **{name: f"{name}_{side}" for name in columns},
    }
    return df.withColumnsRenamed(renames)


def find_co_purchased_pairs(facts: DataFrame) -> DataFrame:
    """Return all product pairs purchased in the same session, with basket counts and lift.

    The result includes every pair in a basket, so none can be pruned. A tiled join spreads large
    baskets across many tasks, and their pairs are partially aggregated before the shuffle.
    """
    purchases = filter_not_null(filter_session_events(facts), "product_id").filter(
        is_type(PURCHASE)
    )
    items = checkpoint_as_table(
        purchases.select(*SESSION_KEYS, "product_id").distinct()
    )
    total_baskets = items.select(*SESSION_KEYS).distinct().count()
    product_counts = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    pair_counts = pairs = checkpoint_as_table(
        tiled_join(
            _alias_pair_side(items, "a"), _alias_pair_side(items, "b"), SESSION_KEYS
        )
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets"))
    )
    for side in "ab":
        side_counts = _alias_pair_side(product_counts, side, "baskets")
        pairs = lookup(
            pairs, side_counts, [f"product_{side}"], "inner", like=pair_counts
        )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = ratio(
        F.col("baskets").cast("double") * total_baskets, lift_denominator
    ).alias("lift")
    return pairs.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift
    )


def find_similar_products(
    facts: DataFrame, threshold_pct: int = 30, min_viewers: int = 5
) -> DataFrame:
    """Find all product pairs whose viewer sets have a Jaccard similarity >= ``threshold_pct``%.

    The result is exact. It uses the prefix filter of Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection" (2008). With each set ordered by ascending user activity, two similar
    sets must have overlapping prefixes. Crawlers sort last in every set, so they generate no
    candidate pairs but are still counted when the candidates are verified.

    Large sets often share one prefix user by chance and are the most expensive to verify. Their
    prefixes are therefore extended by k users, and similar sets must share k more prefix users
    (Wang et al., "Can We Beat the Prefix Filtering?", 2012).
    """
    views = filter_not_null(facts.filter(is_type(VIEW)), "product_id", "user_id")
    viewers = checkpoint_as_table(views.select("product_id", "user_id").distinct())
    set_sizes = viewers.groupBy("product_id").agg(F.count("*").alias("size"))
    set_sizes = set_sizes.filter(F.col("size") >= min_viewers)
    set_members = checkpoint_as_table(
        lookup(viewers, set_sizes, ["product_id"], "inner")
    )
    user_activity = set_members.groupBy("user_id").agg(F.count("*").alias("activity"))
    ranked = checkpoint_as_table(
        lookup(set_members, user_activity, ["user_id"], "inner")
    )
    ranked = with_running_aggregates(
        ranked, ["product_id"], ["activity", "user_id"], {"ahead": F.lit(1)}
    )
    suffix_length = (F.col("size") - F.col("ahead")).alias("left")
    ranked = checkpoint_as_table(
        ranked.select("user_id", "product_id", "size", suffix_length)
    )

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap * (100 + threshold_pct) >= threshold_pct * (size_a + size_b)

    def get_prefix_extension(size: Column) -> Column:
        """Return the extra prefix length, which is less than the overlap with any similar set."""
        return F.floor(size * threshold_pct / 300)

    # Side a is the smaller set. Positional filter: from the first shared user, both suffixes must
    # be long enough to meet the threshold. Each later match lowers the required length by one.
    size = F.col("size")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    overlap_bound = F.col("left") + get_prefix_extension(size)
    prefixes_a = _alias_pair_side(
        ranked.filter(meets_threshold(overlap_bound, size, size)), "a", "size", "left"
    )
    prefixes_b = _alias_pair_side(
        ranked.filter(overlap_bound * 100 >= threshold_pct * size), "b", "size", "left"
    )
    candidates = checkpoint_as_table(
        tiled_join(prefixes_a, prefixes_b, ["user_id"])
        .filter("(size_a, product_a) < (size_b, product_b)")
        .filter(meets_threshold(size_a, size_a, size_b))
        .filter(
            meets_threshold(
                F.least("left_a", "left_b") + get_prefix_extension(size_a),
                size_a,
                size_b,
            )
        )
        .groupBy("product_a", "product_b", "size_a", "size_b")
        .count()
        .filter(F.col("count") > get_prefix_extension(size_a))
        .drop("count")
    )

    product_viewers = set_members.drop("size")
    probes = tiled_join(
        candidates, _alias_pair_side(product_viewers, "a"), ["product_a"]
    )
    overlap = F.col("shared_users")
    return (
        probes.join(
            _alias_pair_side(product_viewers, "b"),
            ["product_b", "user_id"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_users"))
        .filter(meets_threshold(overlap, size_a, size_b))
        .select(
            F.least("product_a", "product_b").alias("product_a"),
            F.greatest("product_a", "product_b").alias("product_b"),
            overlap,
            ratio(overlap, size_a + size_b - overlap).alias("similarity"),
        )
    )


def find_frequent_itemsets(
    facts: DataFrame,
    products: DataFrame,
    support_denominator: int = 5_000,
    min_baskets: int = 2,
) -> DataFrame:
    """Find sets of two or more category codes frequently carted or purchased in the same session.

    An itemset is frequent if its support is at least ``1 / support_denominator`` and it appears in
    at least ``min_baskets`` baskets. Basket size is bounded by the number of categories, regardless
    of session length.
    """
    category_code = labels.unknown_as_null(F.col("category_code"), NO_CATEGORY).alias(
        "code"
    )
    basket_events = filter_session_events(facts).filter(is_type(CART, PURCHASE))
    basket_events = basket_events.select("evento_id", *SESSION_KEYS, "product_id")
    product_categories = filter_not_null(
        products.select("product_id", category_code), "code"
    )
    baskets = checkpoint(
        lookup(basket_events, product_categories, ["product_id"], "inner")
        .groupBy(*SESSION_KEYS)
        .agg(F.collect_set("code").alias("items"))
        .select("items")
    )
    total_baskets = baskets.count()
    min_count = max(min_baskets, ceil(total_baskets / support_denominator))

    # FPGrowth uses ceil(minSupport * basket count), so subtracting 0.5 safely yields min_count.
    min_support = min(1.0, (min_count - 0.5) / max(total_baskets, 1))
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(facts.sparkSession)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter((F.size("items") > 1) & (F.col("freq") >= min_count)).select(
        F.sort_array("items").alias("categories"),
        F.col("freq").alias("baskets"),
        ratio("freq", F.lit(total_baskets)).alias("support"),
    )
