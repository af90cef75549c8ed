"""Session reports: summaries, conversion funnel, cart abandonment, attribution and paths."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.measures import count_type, is_type, ratio, revenue, total
from cartwheel.functions.times import timestamp_literal, seconds_between, span
from cartwheel.operators.clickstream import (
    EVENT_ORDER,
    SESSION_KEYS,
    filter_not_null,
    filter_session_events,
    join_category_to_totals,
)
from cartwheel.operators.ordered import (
    SLICE_COLUMN,
    with_running_aggregates,
    asof_join_forward,
)
from cartwheel.schemas import CART, PURCHASE, VIEW
from cartwheel.session import checkpoint, checkpoint_as_table

_USER_PRODUCT_KEYS = ("user_id", "product_id")
_PATH_SEPARATOR = ">"


def session_summary(facts: DataFrame) -> DataFrame:
    """Return each session's start and end times, entry and exit products, counts and revenue.

    Only aggregations are used, so even a very large session is processed across many tasks.
    """
    is_step = F.col("event_time").isNotNull() & F.col("product_id").isNotNull()
    step = F.when(is_step, F.struct(*EVENT_ORDER, "product_id"))
    per_product = (
        filter_session_events(facts)
        .groupBy(*SESSION_KEYS, "product_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            count_type(CART).alias("carts"),
            count_type(PURCHASE).alias("purchases"),
            revenue().alias("revenue"),
            F.min(step).alias("first_step"),
            F.max(step).alias("last_step"),
        )
    )
    return per_product.groupBy(*SESSION_KEYS).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("events", "carts", "purchases")),
        F.count("product_id").alias("products"),
        total("revenue").alias("revenue"),
        F.min("first_step")["product_id"].alias("entry_product"),
        F.max("last_step")["product_id"].alias("exit_product"),
    )


def _event_time_if_type(event_type: str) -> Column:
    return F.when(is_type(event_type), F.col("event_time"))


def conversion_funnel(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Count the session-product pairs viewed, then carted, then purchased, per main category.

    A pair converts if and only if the last cart event before one of its purchases is no earlier
    than its first view. Only carts and purchases therefore need sorting; views are just aggregated.
    """
    pair_keys = [*SESSION_KEYS, "product_id"]
    events = filter_not_null(filter_session_events(facts), "product_id", "event_time")
    events = events.select(*pair_keys, *EVENT_ORDER, "event_type")
    carts_first_order = ["event_time", is_type(PURCHASE), "evento_id"]
    carts_and_purchases = with_running_aggregates(
        events.filter(is_type(CART, PURCHASE)),
        pair_keys,
        carts_first_order,
        lasts={"cart": _event_time_if_type(CART)},
    )
    first_view = F.min(_event_time_if_type(VIEW))
    stages = (
        carts_and_purchases.unionByName(
            events.filter(is_type(VIEW)), allowMissingColumns=True
        )
        .groupBy(*pair_keys)
        .agg(
            first_view.isNotNull().alias("viewed"),
            (F.max(_event_time_if_type(CART)) >= first_view).alias("carted"),
            (F.max(F.when(is_type(PURCHASE), F.col("cart"))) >= first_view).alias(
                "purchased"
            ),
        )
    )
    stage_names = ("viewed", "carted", "purchased")
    per_product = stages.filter("viewed").groupBy("product_id")
    per_product = per_product.agg(
        *(F.count_if(name).alias(name) for name in stage_names)
    )
    return (
        join_category_to_totals(per_product, products)
        .groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in stage_names))
        .withColumn("conversion", ratio("purchased", "viewed"))
    )


def abandoned_carts(
    facts: DataFrame, as_of: datetime, timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return cart events whose user did not purchase the product within ``timeout``.

    Carts whose timeout has not expired at ``as_of`` are excluded. ``bought_later_at`` is the time
    of the next purchase, if any.
    """
    events = filter_not_null(facts, *_USER_PRODUCT_KEYS, "event_time")
    carts = events.filter(
        is_type(CART) & (F.col("event_time") < timestamp_literal(as_of - timeout))
    )
    carts = carts.select(*_USER_PRODUCT_KEYS, *EVENT_ORDER, "price")
    purchases = events.filter(is_type(PURCHASE))
    joined = asof_join_forward(
        carts, purchases, _USER_PRODUCT_KEYS, "event_time", ["evento_id"], "purchase"
    )
    purchase_time = F.col("purchase.event_time")
    is_abandoned = purchase_time.isNull() | (
        purchase_time > F.col("event_time") + span(timeout)
    )
    return joined.filter(is_abandoned).select(
        "evento_id",
        *_USER_PRODUCT_KEYS,
        F.col("event_time").alias("carted_at"),
        "price",
        purchase_time.alias("bought_later_at"),
    )


def purchase_last_view(
    facts: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """For each purchase, count the buyer's views of the product in ``lookback`` and find the last.

    Each purchase adds start and end markers for its lookback window to the timeline of views. The
    view count is the difference between the running counts at the markers, avoiding a range join.
    """
    events = filter_not_null(facts, *_USER_PRODUCT_KEYS, "event_time").filter(
        is_type(VIEW, PURCHASE)
    )
    events = checkpoint_as_table(
        events.select(*_USER_PRODUCT_KEYS, *EVENT_ORDER, "event_type", "price")
    )
    event_time = F.col("event_time")
    stage = F.col("stage")
    start_stage, view_stage, end_stage = 0, 1, 2
    stages = F.when(is_type(VIEW), F.array(F.lit(view_stage))).otherwise(
        F.lit([start_stage, end_stage])
    )
    exploded = events.select(
        *_USER_PRODUCT_KEYS, *EVENT_ORDER, "price", F.explode(stages).alias("stage")
    )
    sort_time = F.when(stage == start_stage, event_time - span(lookback)).otherwise(
        event_time
    )
    timeline = exploded.withColumn("moment", sort_time)
    boundaries = with_running_aggregates(
        timeline,
        _USER_PRODUCT_KEYS,
        ["moment", "stage", "evento_id"],
        sums={"views": (stage == view_stage).cast("long")},
        lasts={"view": F.when(stage == view_stage, F.struct(*EVENT_ORDER, "price"))},
    ).filter(stage != view_stage)

    in_lookback = (stage == end_stage) & (
        F.col("view.event_time") >= event_time - span(lookback)
    )
    last_view = {
        "view_id": F.col("view.evento_id"),
        "seconds_to_buy": seconds_between(F.col("view.event_time"), event_time),
        "price_change": F.col("price") - F.col("view.price"),
    }
    return boundaries.groupBy("evento_id").agg(
        (F.max("views") - F.min("views")).alias("views"),
        *(
            F.max(F.when(in_lookback, value)).alias(name)
            for name, value in last_view.items()
        ),
    )


def _concat_path(column: str, *order: str) -> Column:
    segments = F.sort_array(F.collect_list(F.struct(*order, column)))
    return F.array_join(segments[column], _PATH_SEPARATOR).alias("path")


def _build_path_segments(facts: DataFrame) -> DataFrame:
    """Build each session's ``path``, split into segments if oversized, with its total ``length``."""
    events = filter_not_null(filter_session_events(facts), "event_time", "event_type")
    events = events.select(*SESSION_KEYS, *EVENT_ORDER, "event_type")
    with_previous_type = with_running_aggregates(
        events,
        SESSION_KEYS,
        EVENT_ORDER,
        lasts={"before": F.col("event_type")},
        keep_slice=True,
    )
    length = F.sum(F.length("path") + len(_PATH_SEPARATOR)).over(
        Window.partitionBy(*SESSION_KEYS)
    )
    return (
        with_previous_type.filter(~F.col("event_type").eqNullSafe(F.col("before")))
        .groupBy(*SESSION_KEYS, SLICE_COLUMN)
        .agg(_concat_path("event_type", *EVENT_ORDER))
        .withColumn("length", length)
    )


def common_session_paths(
    facts: DataFrame, top_n: int = 100, long_path: int = 10_000
) -> DataFrame:
    """Return the ``top_n`` most common paths with their session counts and share of all sessions.

    A path is a session's event types in order, with consecutive duplicates collapsed. A crawler's
    path may be too large for one task. Since identical paths have equal lengths, a path over
    ``long_path`` characters is assembled only if enough sessions share its length for it to rank
    in the ``top_n``.
    """
    segments = checkpoint_as_table(_build_path_segments(facts))
    order = (F.desc("sessions"), "path")
    is_long = F.col("length") > long_path

    def count_sessions_by_path(path_segments: DataFrame) -> DataFrame:
        paths = path_segments.groupBy(*SESSION_KEYS).agg(
            _concat_path("path", SLICE_COLUMN)
        )
        return paths.groupBy("path").agg(F.count("*").alias("sessions"))

    short_paths = checkpoint(count_sessions_by_path(segments.filter(~is_long)))
    top_short_paths = short_paths.orderBy(*order).limit(top_n)
    lengths = segments.filter(is_long).select(*SESSION_KEYS, "length").distinct()
    lengths = checkpoint(lengths.groupBy("length").agg(F.count("*").alias("sessions")))
    total_sessions = (
        short_paths.unionByName(lengths, True).agg(F.sum("sessions")).first()[0]
    )

    top_counts = [row.sessions for row in top_short_paths.select("sessions").collect()]
    min_sessions = min(top_counts) if len(top_counts) == top_n else 0
    candidates = segments.join(
        lengths.filter(F.col("sessions") >= min_sessions), "length", "left_semi"
    )
    top_paths = (
        top_short_paths.union(count_sessions_by_path(candidates))
        .orderBy(*order)
        .limit(top_n)
    )
    return top_paths.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "path",
        "sessions",
        ratio("sessions", F.lit(total_sessions)).alias("share"),
    )
