"""Approximate distinct visitor counts using mergeable theta sketches.

Each sketch keeps the 16,384 smallest hashes of a set (at most 128 KB). It is exact up to that
cardinality, has about 0.8% relative error beyond it, and is unaffected by input order or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.times import day, week_start
from cartwheel.operators.clickstream import filter_not_null, with_category
from cartwheel.operators.shaping import coalesce_to_shuffle_partitions
from cartwheel.operators.skew import tiled_join
from cartwheel.session import checkpoint_as_table

_LG_NOMINAL_ENTRIES = 14
_SKETCHES_PER_TILE = 50


def build_daily_sketches(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Build an exact ``events`` count and a ``visitors`` sketch per event date and category."""
    visits = filter_not_null(facts, "user_id").select(
        "evento_id", "product_id", "user_id", "event_time"
    )
    return (
        coalesce_to_shuffle_partitions(with_category(visits, products))
        .groupBy(day("event_time").alias("event_date"), "category")
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_agg("user_id", _LG_NOMINAL_ENTRIES).alias("visitors"),
        )
    )


def estimate_category_reach(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_daily_sketches`` output to events and estimated visitors by day, week and month."""
    period_starts = {
        "day": F.col("event_date"),
        "week": week_start("event_date"),
        "month": F.trunc("event_date", "month"),
    }
    periods = filter_not_null(sketches, "event_date").withColumns(period_starts)
    id_columns = ["category", "events", "visitors"]
    periods = periods.unpivot(id_columns, list(period_starts), "grain", "period_start")
    return periods.groupBy("grain", "period_start", "category").agg(
        F.sum("events").alias("events"),
        F.theta_sketch_estimate(
            F.theta_union_agg("visitors", _LG_NOMINAL_ENTRIES)
        ).alias("users"),
    )


def estimate_category_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of main categories."""
    merged_sketch = F.theta_union_agg("visitors", _LG_NOMINAL_ENTRIES).alias("visitors")
    category_sketches = checkpoint_as_table(
        sketches.groupBy("category").agg(merged_sketch)
    )
    category_sketches = category_sketches.withColumn("shop", F.lit(0))
    left, right = (
        category_sketches.toDF(f"category_{side}", side, "shop") for side in "ab"
    )
    pairs = tiled_join(left, right, ["shop"], _SKETCHES_PER_TILE).filter(
        "category_a < category_b"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _LG_NOMINAL_ENTRIES))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    estimates = pairs.withColumns(
        {"either_users": union_size, "both_users": intersection_size}
    )
    capped_intersection = F.least("both_users", "either_users").alias("both_users")
    return estimates.select(
        "category_a", "category_b", "either_users", capped_intersection
    )
