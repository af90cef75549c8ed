"""Predict at add-to-cart time whether an item will be purchased in the same session."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import is_type, ratio
from cartwheel.functions.times import timestamp_literal
from cartwheel.models.classifier import fit_and_score
from cartwheel.operators.clickstream import (
    EVENT_ORDER,
    SESSION_KEYS,
    filter_not_null,
    filter_session_events,
)
from cartwheel.operators.ordered import with_running_aggregates, asof_join_forward
from cartwheel.operators.skew import lookup
from cartwheel.schemas import CART, PURCHASE, VIEW
from cartwheel.session import checkpoint_as_table

_PAIR = (*SESSION_KEYS, "product_id")
# Smooth low-volume conversion rates towards this prior rate, weighted by a pseudo-count of carts.
_TYPICAL_RATE, _PRIOR_CARTS = 0.5, 4


def _add_prior_event_counts(
    carts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    prefix: str,
    *event_types: str,
) -> DataFrame:
    """Add to each cart event the per-type counts of strictly earlier events with the same keys."""
    history = events.filter(is_type(*event_types)).select(
        *keys, *EVENT_ORDER, "event_type"
    )
    timeline = carts.unionByName(history, allowMissingColumns=True)
    carts_first_order = ["event_time", F.col("event_type").isNotNull(), "evento_id"]
    indicators = {
        f"{prefix}_{name}s": is_type(name).cast("long") for name in event_types
    }
    with_counts = with_running_aggregates(timeline, keys, carts_first_order, indicators)
    return checkpoint_as_table(
        with_counts.filter(F.col("event_type").isNull()).drop("event_type")
    )


def _log_conversion_rate(prefix: str) -> Column:
    smoothed_purchases = F.col(f"{prefix}_purchases") + _TYPICAL_RATE * _PRIOR_CARTS
    return F.log(smoothed_purchases / (F.col(f"{prefix}_carts") + _PRIOR_CARTS))


def _feature_columns() -> dict[str, Column]:
    price = F.when(F.col("price") > 0, F.col("price"))
    markup = F.log(ratio(price, F.when(F.col("list_price") > 0, F.col("list_price"))))
    count_columns = (
        "user_carts",
        "product_carts",
        "session_views",
        "session_carts",
        "session_purchases",
    )
    return {
        "log_price": F.coalesce(F.log(price), F.lit(0.0)),
        "lacks_price": price.isNull().cast("double"),
        "markup": F.least(
            F.greatest(F.coalesce(markup, F.lit(0.0)), F.lit(-1.0)), F.lit(1.0)
        ),
        "user_rate": _log_conversion_rate("user"),
        "product_rate": _log_conversion_rate("product"),
        **{
            f"log_{name}": F.log1p(name)
            for name in (*count_columns, "pair_views", "pair_carts")
        },
    }


def predict_cart_conversion(
    facts: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``converted`` label and predicted ``score`` for cart events from ``cutoff`` on.

    Features use the price and the user, product and session activity strictly before the cart
    event. To avoid leakage, training labels count only purchases before the cutoff.
    """
    events = filter_not_null(filter_session_events(facts), "product_id", "event_time")
    carts = events.filter(is_type(CART)).select(*_PAIR, *EVENT_ORDER, "price")
    purchases = events.filter(is_type(PURCHASE))
    carts = asof_join_forward(
        carts, purchases, _PAIR, "event_time", ["evento_id"], "purchase"
    )
    carts = checkpoint_as_table(
        carts.withColumn("purchase", F.col("purchase.event_time"))
    )
    carts = _add_prior_event_counts(carts, events, _PAIR, "pair", VIEW, CART)
    carts = _add_prior_event_counts(
        carts, events, SESSION_KEYS, "session", VIEW, CART, PURCHASE
    )
    carts = _add_prior_event_counts(carts, events, ["user_id"], "user", CART, PURCHASE)
    carts = _add_prior_event_counts(
        carts, events, ["product_id"], "product", CART, PURCHASE
    )

    list_prices = products.select("product_id", F.col("price").alias("list_price"))
    features = _feature_columns()
    carts = lookup(carts, list_prices, ["product_id"]).withColumns(features)
    is_before_cutoff = F.col("event_time") < timestamp_literal(cutoff)
    purchased_before_cutoff = F.coalesce(
        F.col("purchase") < timestamp_literal(cutoff), F.lit(False)
    )
    train_df = carts.filter(is_before_cutoff).withColumn(
        "bought", purchased_before_cutoff
    )
    scored = fit_and_score(
        train_df, "bought", features, carts.filter(~is_before_cutoff)
    )
    return scored.select(
        "evento_id", F.col("purchase").isNotNull().alias("converted"), "score"
    )
