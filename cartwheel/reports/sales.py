"""Sales reports by day, category, brand and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.measures import count_type, is_type, ratio, revenue, total
from cartwheel.functions.times import day, week_start
from cartwheel.operators.clickstream import (
    has_session,
    filter_not_null,
    join_category_to_totals,
    with_category,
)
from cartwheel.operators.keys import first_per_key, top_n_per_key
from cartwheel.operators.ordered import with_running_aggregates
from cartwheel.operators.skew import lookup
from cartwheel.schemas import CART, CATEGORY_LEVELS, NO_BRAND, PURCHASE, TOTAL, VIEW
from cartwheel.session import checkpoint, checkpoint_as_table

# ABC revenue classes, each with its exclusive upper bound as a cumulative percentage.
_REVENUE_CLASSES = (("A", 80), ("B", 95))
_LAST_REVENUE_CLASS = "C"


def _type_counts() -> list[Column]:
    event_types = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
    return [
        count_type(event_type).alias(name) for name, event_type in event_types.items()
    ]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _sales_aggregates() -> list[Column]:
    return [F.count("*").alias("purchases"), total("price").alias("revenue")]


def sales_by_category_and_band(events: DataFrame, order: str) -> DataFrame:
    """Aggregate events, purchases, users and revenue by main category and price band.

    ``events`` must be enriched. Each product takes the category and price band of its first event
    by ``order``, matching what a load would store.
    """
    classification = F.struct("categoria_principal", "rango_precio")
    per_product_user = checkpoint_as_table(
        events.groupBy("product_id", "user_id").agg(
            F.count("*").alias("events"),
            count_type(PURCHASE).alias("purchases"),
            revenue().alias("revenue"),
            F.min(order).alias("first_seen"),
            F.min_by(classification, order).alias("class"),
        )
    )
    first_events = per_product_user.select("product_id", "first_seen", "class.*")
    product_classes = first_per_key(first_events, ["product_id"], "first_seen").drop(
        "first_seen"
    )
    return (
        lookup(
            per_product_user.drop("first_seen", "class"),
            product_classes,
            ["product_id"],
            "inner",
        )
        .groupBy("categoria_principal", "rango_precio")
        .agg(
            *_sum_columns("events", "purchases"),
            F.count_distinct("user_id").alias("users"),
            total("revenue").alias("revenue"),
        )
    )


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Compute exact daily event, user, buyer and session counts, and daily revenue.

    Facts are aggregated by session, then user, then day, so each distinct count becomes a plain
    count at its own grain. A session that crosses midnight counts on both days.
    """
    count_columns = ("events", "views", "carts", "purchases")
    session = F.when(has_session(), F.col("user_session")).alias("session")
    per_user = (
        filter_not_null(facts, "event_time")
        .groupBy(day("event_time").alias("event_date"), "user_id", session)
        .agg(F.count("*").alias("events"), *_type_counts(), revenue().alias("revenue"))
        .groupBy("event_date", "user_id")
        .agg(
            *_sum_columns(*count_columns, "revenue"),
            F.count("session").alias("sessions"),
        )
        .withColumn(
            "first_day", F.min("event_date").over(Window.partitionBy("user_id"))
        )
    )
    has_user_id = F.col("user_id").isNotNull()
    return per_user.groupBy("event_date").agg(
        *_sum_columns(*count_columns),
        F.count("user_id").alias("users"),
        F.count_if(has_user_id & (F.col("purchases") > 0)).alias("buyers"),
        F.count_if(has_user_id & (F.col("event_date") == F.col("first_day"))).alias(
            "new_users"
        ),
        F.sum("sessions").alias("sessions"),
        total("revenue").alias("revenue"),
    )


def category_revenue_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up purchases, buyers and revenue by category level; ``depth`` 0 is the grand total."""
    top_level, *sublevels = CATEGORY_LEVELS
    purchases = facts.filter(is_type(PURCHASE))
    sales = purchases.groupBy("product_id", "user_id").agg(*_sales_aggregates())
    categorized_sales = with_category(sales, products, *sublevels, like=purchases)
    categorized_sales = categorized_sales.withColumnRenamed("category", top_level)
    depth = F.lit(len(CATEGORY_LEVELS)) - F.bit_count(F.grouping_id())
    totals = categorized_sales.rollup(*CATEGORY_LEVELS).agg(
        depth.cast("int").alias("depth"),
        F.sum("purchases").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        total("revenue").alias("revenue"),
    )
    return totals.select("depth", *CATEGORY_LEVELS, "purchases", "buyers", "revenue")


def product_performance(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute views, viewers, carts, purchases and revenue per product, including unsold ones."""
    purchase_time = F.when(is_type(PURCHASE), F.col("event_time"))
    activity = (
        facts.filter(is_type(VIEW, CART, PURCHASE))
        .groupBy("product_id", F.when(is_type(VIEW), F.col("user_id")).alias("viewer"))
        .agg(
            *_type_counts(),
            revenue().alias("revenue"),
            F.max(purchase_time).alias("bought_at"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("views").alias("views"),
            F.count("viewer").alias("viewers"),
            *_sum_columns("carts", "purchases"),
            total("revenue").alias("revenue"),
            F.max("bought_at").alias("last_purchase_at"),
        )
    )
    return (
        products.select("product_id", "categoria_principal", "brand_clean")
        .join(activity, "product_id", "left")
        .fillna(0, ["views", "viewers", "carts", "purchases", "revenue"])
        .withColumn("purchases_per_view", ratio("purchases", "views"))
    )


def _weekly_product_sales(facts: DataFrame) -> DataFrame:
    purchases = filter_not_null(facts.filter(is_type(PURCHASE)), "event_time")
    week = week_start("event_time").alias("week_start")
    return purchases.groupBy(week, "product_id").agg(*_sales_aggregates())


def top_products_per_category(
    facts: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each week and main category."""
    sales = join_category_to_totals(
        _weekly_product_sales(filter_not_null(facts, "product_id")), products
    )
    top = top_n_per_key(
        sales, ["week_start", "category"], [F.desc("revenue"), "product_id"], top_n
    )
    return top.select(
        "week_start", "category", "position", "product_id", "purchases", "revenue"
    )


def brand_share_weekly(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's weekly revenue, main category share and week-over-week revenue change."""
    brand = F.coalesce("brand_clean", F.lit(NO_BRAND)).alias("brand")
    brand_totals = checkpoint(
        join_category_to_totals(_weekly_product_sales(facts), products, "brand_clean")
        .groupBy("week_start", "category", brand)
        .agg(total("revenue").alias("revenue"))
    )
    category_totals = brand_totals.groupBy("week_start", "category").agg(
        F.sum("revenue").alias("market")
    )
    window = Window.partitionBy("category", "brand").orderBy(F.unix_date("week_start"))
    prev_week_revenue = F.coalesce(
        F.max("revenue").over(window.rangeBetween(-7, -7)), F.lit(0)
    )
    return lookup(
        brand_totals, category_totals, ["week_start", "category"], "inner"
    ).select(
        *brand_totals.columns,
        ratio("revenue", "market").alias("share"),
        (F.col("revenue") - prev_week_revenue).cast(TOTAL).alias("revenue_change"),
    )


def product_revenue_classes(facts: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    purchases = filter_not_null(facts.filter(is_type(PURCHASE)), "product_id")
    product_revenue = purchases.groupBy("product_id").agg(
        total("price").alias("revenue")
    )
    product_revenue = checkpoint(product_revenue.filter(F.col("revenue") > 0))
    grand_total = F.lit(product_revenue.agg(total("revenue")).first()[0])
    sums = {"ahead": F.lit(1), "earned_ahead": F.col("revenue")}
    ranked = with_running_aggregates(
        product_revenue, [], [F.desc("revenue"), "product_id"], sums
    )

    preceding_revenue = F.col("earned_ahead").cast(TOTAL)
    classes = [
        F.when(preceding_revenue * 100 < grand_total * pct, name)
        for name, pct in _REVENUE_CLASSES
    ]
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("ahead") + 1).alias("position"),
        ratio(preceding_revenue + F.col("revenue"), grand_total).alias(
            "cumulative_share"
        ),
        F.coalesce(*classes, F.lit(_LAST_REVENUE_CLASS)).alias("revenue_class"),
    )
