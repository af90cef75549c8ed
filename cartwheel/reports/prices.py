"""Price history, distribution and sensitivity reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import is_type, ratio
from cartwheel.operators.clickstream import (
    EVENT_ORDER,
    SESSION_KEYS,
    filter_not_null,
    filter_session_events,
    join_category_to_totals,
    with_category,
)
from cartwheel.operators.ordered import with_running_aggregates, compute_lower_medians
from cartwheel.operators.shaping import coalesce_to_shuffle_partitions
from cartwheel.operators.skew import lookup
from cartwheel.schemas import CART, PRICE, PURCHASE, VIEW
from cartwheel.session import checkpoint, checkpoint_as_table

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def price_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with numbered versions and no validity gaps.

    The first pass keeps the facts that change the price, along with their position. The second
    scans only those changes and uses each to close the previous version. A sentinel row emits the
    final version.
    """
    priced_facts = filter_not_null(facts, "product_id", "event_time", "price")
    priced_facts = checkpoint_as_table(
        priced_facts.select("product_id", *EVENT_ORDER, "price")
    )
    with_previous_price = with_running_aggregates(
        priced_facts,
        ["product_id"],
        EVENT_ORDER,
        {"position": F.lit(1)},
        {"before": F.col("price")},
    )
    changes = with_previous_price.filter(
        ~F.col("price").eqNullSafe(F.col("before"))
    ).drop("evento_id", "before")
    sentinel_rows = priced_facts.groupBy("product_id").agg(
        F.count("*").alias("position")
    )
    boundaries = checkpoint(
        changes.unionByName(sentinel_rows, allowMissingColumns=True)
    )

    version_start = F.struct("price", "event_time", "position")
    versions = with_running_aggregates(
        boundaries,
        ["product_id"],
        ["position"],
        {"version": F.lit(1)},
        {"opening": version_start},
    )
    return versions.filter(F.col("version") > 0).select(
        "product_id",
        "version",
        "opening.price",
        F.col("opening.event_time").alias("valid_from"),
        F.col("event_time").alias("valid_to"),
        (F.col("position") - F.col("opening.position")).alias("facts"),
    )


def price_quantiles(
    facts: DataFrame, products: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate price quartiles and p99 for view, cart and purchase events per main category.

    Each quantile is an observed price, with a relative rank error of at most ``1 / accuracy``.
    """
    priced_facts = filter_not_null(facts.filter(is_type(VIEW, CART, PURCHASE)), "price")
    priced_facts = priced_facts.select("evento_id", "product_id", "event_type", "price")
    price_cents = (F.col("price") * 100).cast("long")
    groups = coalesce_to_shuffle_partitions(
        with_category(priced_facts, products)
    ).groupBy("category", "event_type")
    summary = groups.agg(
        F.count("*").alias("prices"),
        F.percentile_approx(price_cents, list(_QUANTILES.values()), accuracy).alias(
            "cents"
        ),
    )
    quantiles = {
        name: (F.col("cents")[index].cast("decimal(12,0)") / 100).cast(PRICE)
        for index, name in enumerate(_QUANTILES)
    }
    return summary.withColumns(quantiles).drop("cents")


def price_sensitivity(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of view-to-cart conversion on log price per main category.

    Prices are relative to the product's median. Those below half or above twice the median are
    excluded as data errors. A negative ``slope`` means that conversion falls as price rises.
    """
    join_keys = [*SESSION_KEYS, "product_id"]
    events = filter_not_null(
        filter_session_events(facts), "product_id", "event_time"
    ).filter(is_type(VIEW, CART))
    events = checkpoint_as_table(
        events.select(*join_keys, *EVENT_ORDER, "event_type", "price")
    )
    price, median = F.col("price"), F.col("median")
    views = events.filter(is_type(VIEW) & (price > 0)).select(
        *join_keys, *EVENT_ORDER, "price"
    )
    carts = (
        events.filter(is_type(CART))
        .groupBy(*join_keys)
        .agg(F.max("event_time").alias("last_cart"))
    )
    medians = checkpoint(compute_lower_medians(views, "product_id", "price"))
    medians = join_category_to_totals(medians, products)

    is_converted = F.coalesce(F.col("last_cart") >= F.col("event_time"), F.lit(False))
    outcomes = lookup(views, carts, join_keys).withColumn("y", is_converted.cast("int"))
    outcomes = outcomes.select("evento_id", "product_id", price, "y")
    log_price_ratio = F.log(ratio(price * 100, median * 100))
    observations = (
        lookup(outcomes, medians, ["product_id"], "inner", like=views)
        .filter((price * 2 >= median) & (price <= median * 2))
        .select("category", log_price_ratio.alias("x"), "y")
    )
    has_price_variation = F.min("x") < F.max("x")
    return observations.groupBy("category").agg(
        F.count("*").alias("views"),
        F.when(has_price_variation, F.regr_slope("y", "x")).alias("slope"),
        F.when(has_price_variation, F.regr_intercept("y", "x")).alias("intercept"),
    )
