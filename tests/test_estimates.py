"""Tests comparing the approximate reports with exact counts."""

from bisect import bisect_left, bisect_right
from datetime import date
from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F

from cartwheel.catalog import QUERIES
from cartwheel.quality.feeds import find_heavy_hitters
from cartwheel.reports import reach, users
from cartwheel.schemas import TIME
from tests.support import (
    NOON,
    collect_column,
    query_duckdb,
    create_products_df_from_categories,
    collect_records,
    collect_tuples,
)


@pytest.fixture(params=["odd", "shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_is_exact_for_small_audiences(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """
        SELECT grain, date_trunc(grain, event_time)::DATE, category,
            count(*), count(DISTINCT user_id)
        FROM categorized_facts, (VALUES ('day'), ('week'), ('month')) grains(grain)
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
        """,
    )
    reach_df = QUERIES["approx_category_reach"](spark, data_dir)
    assert sorted(collect_tuples(reach_df)) == sorted(expected)


def test_overlap_is_exact_for_small_audiences(spark, data_dir):
    reference_rows = query_duckdb(
        data_dir,
        """
        SELECT category, list(user_id) FROM categorized_facts
        WHERE user_id IS NOT NULL GROUP BY ALL
        """,
    )
    audiences = {category: set(user_ids) for category, user_ids in reference_rows}
    expected = {
        (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a in audiences
        for b in audiences
        if a < b
    }
    assert (
        set(collect_tuples(QUERIES["approx_category_overlap"](spark, data_dir)))
        == expected
    )


def test_large_audience_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    """User IDs in [0, 200,000) visit category a; IDs in [150,000, 300,000) visit category b."""
    visits = spark.range(350_000).select(
        F.col("id").alias("evento_id"),
        F.when(F.col("id") < 200_000, 1).otherwise(2).alias("product_id"),
        F.when(F.col("id") < 200_000, F.col("id"))
        .otherwise(F.col("id") - 50_000)
        .alias("user_id"),
        F.lit(str(NOON)).cast(TIME).alias("event_time"),
    )
    products = create_products_df_from_categories(spark, {1: "a", 2: "b"})

    def estimate_monthly_reach(facts) -> list[int]:
        reach_df = reach.estimate_category_reach(
            reach.build_daily_sketches(facts, products)
        )
        return collect_column(
            reach_df.filter(F.col("period_start") == date(2025, 3, 1)),
            "users",
            "category",
        )

    assert estimate_monthly_reach(visits) == pytest.approx([200_000, 150_000], rel=0.03)
    assert estimate_monthly_reach(
        visits.union(visits).repartition(3)
    ) == estimate_monthly_reach(visits)
    (overlap,) = collect_records(
        reach.estimate_category_overlap(reach.build_daily_sketches(visits, products))
    )
    assert (overlap["either_users"], overlap["both_users"]) == pytest.approx(
        (300_000, 50_000), abs=9_000
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    reference_rows = query_duckdb(
        data_dir,
        """
        SELECT category, event_type, list(price ORDER BY price) FROM categorized_facts
        WHERE price IS NOT NULL AND event_type IN ('view', 'cart', 'purchase') GROUP BY ALL
        """,
    )
    groups = {
        (category, event_type): prices
        for category, event_type, prices in reference_rows
    }
    for row in collect_records(QUERIES["approx_price_quantiles"](spark, data_dir)):
        prices = groups.pop((row["category"], row["event_type"]))
        assert row["prices"] == len(prices)
        for column, quantile in {
            "p25": 0.25,
            "p50": 0.5,
            "p75": 0.75,
            "p99": 0.99,
        }.items():
            min_rank = bisect_left(prices, row[column]) + 1
            max_rank = bisect_right(prices, row[column])
            tolerance = 0.001 * len(prices) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )
    assert groups == {}


def test_detects_all_heavy_hitters(spark, data_dir):
    reference_rows = query_duckdb(
        data_dir,
        """
        SELECT name, id, count(*)
        FROM valid_rows UNPIVOT (id FOR name IN (user_id, product_id)) GROUP BY ALL
        """,
    )
    exact_counts = {(column, key): count for column, key, count in reference_rows}
    row_count = sum(exact_counts.values()) // 2
    heavy_hitters = QUERIES["approx_heavy_hitters"](spark, data_dir)
    estimates = {
        (column, key): metrics for column, key, *metrics in heavy_hitters.collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * row_count
    } <= set(estimates)
    for key, (estimated_count, total_rows) in estimates.items():
        assert total_rows == row_count and exact_counts[key] >= 0.0025 * row_count
        assert abs(estimated_count - exact_counts[key]) <= ceil(0.0005 * row_count)


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 200 == 0, -1).when(row_id % 500 == 1, -2).otherwise(row_id)
    )
    events = spark.range(400_000).select(
        user_id.alias("user_id"), row_id.alias("product_id")
    )
    (heavy_hitter,) = collect_records(find_heavy_hitters(events))
    assert (heavy_hitter["key_value"], heavy_hitter["events"]) == (
        -1,
        pytest.approx(2_000, abs=200),
    )


def test_sampling_keeps_all_events_for_ten_percent_of_users(spark):
    user_id = F.when(F.col("id") > 2, F.floor(F.col("id") / 3) * 10)
    facts = spark.range(60_000).select(user_id.alias("user_id"))
    events_per_user = collect_column(
        users.sample_users(facts).groupBy("user_id").count(), "count"
    )
    assert set(events_per_user) == {3}
    assert abs(len(events_per_user) - 2_000) <= 1.2 * sqrt(20_000)
