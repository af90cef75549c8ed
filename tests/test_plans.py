"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from cartwheel.catalog import QUERIES
from tests.support import get_query_plan

LAZY_QUERIES = [
    "abandoned_carts",
    "approx_heavy_hitters",
    "approx_price_quantiles",
    "brand_spellings",
    "category_revenue_rollup",
    "check_foreign_keys",
    "check_primary_keys",
    "cohort_retention",
    "cross_route_duplicates",
    "daily_kpis",
    "decode_messages",
    "enrich_batch_events",
    "export_overlap",
    "message_key_drift",
    "product_attribute_conflicts",
    "product_performance",
    "profile_csv_columns",
    "purchase_last_view",
    "rolling_active_users",
    "route_disagreements",
    "stale_price_bands",
    "top_products_per_category",
]


def plan(spark, query_name: str, data_dir: str) -> str:
    return get_query_plan(QUERIES[query_name](spark, data_dir))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udf_nested_loop_or_unchecked_broadcast(
    cluster_like, shop, name
):
    plan_text = plan(cluster_like, name, shop)
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)
    if "Scan ExistingRDD" not in plan_text:
        assert "Broadcast" not in plan_text


@pytest.mark.parametrize(
    "name", ["decode_messages", "cross_route_duplicates", "message_key_drift"]
)
def test_payload_is_parsed_once(spark, shop, name):
    """Identify the general parser by its options, since no other ``from_json`` call sets any."""
    assert plan(spark, name, shop).count("allowSingleQuotes") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, shop):
    plan_text = plan(spark, "top_products_per_category", shop)
    assert "EqualTo(event_type,purchase)" in plan_text
    assert "user_session" not in plan_text and "category_code" not in plan_text


def test_top_five_limit_is_applied_before_shuffle(spark, shop):
    assert re.search(
        r"row_number\(\), 5, Partial", plan(spark, "top_products_per_category", shop)
    )
