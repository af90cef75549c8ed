"""Tests for model accuracy on holdout data and agreement with brute-force implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartwheel.catalog import QUERIES
from cartwheel.functions.times import timestamp_literal
from cartwheel.graphs import communities
from cartwheel.graphs.communities import louvain, product_communities
from cartwheel.models import carts, recommendations, traffic, users
from cartwheel.models.queries import CUTOFF
from cartwheel.operators.shaping import get_broadcast_threshold
from cartwheel.sources import dataset
from tests.support import (
    NOON,
    collect_column,
    query_duckdb,
    create_facts_df,
    create_products_df,
    collect_records,
    collect_tuples,
)

CRAWLER_SQL = "SELECT mode(user_id) FROM fact_eventos"


def result(spark, query_name: str, data_dir: str) -> pd.DataFrame:
    return QUERIES[query_name](spark, data_dir).toArrow().to_pandas()


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def collect_scores_by(key: str, df) -> dict:
    return {row[key]: row["score"] for row in collect_records(df)}


def test_cart_model_meets_holdout_auc_threshold(spark, large_shop):
    predictions = result(spark, "cart_conversion_model", large_shop)
    assert compute_auc(predictions.converted, predictions.score) >= 0.65


def test_cart_scores_do_not_leak_concurrent_or_future_events(spark, odd):
    facts_df = dataset.facts(spark, odd)
    products_df = dataset.products(spark, odd)
    predictions_df = carts.predict_cart_conversion(facts_df, products_df, CUTOFF)
    labels_sql = """
        SELECT evento_id, EXISTS (
            FROM session_steps p
            WHERE p.event_type = 'purchase' AND p.event_time >= c.event_time
                AND p.user_id = c.user_id AND p.user_session = c.user_session
                AND p.product_id = c.product_id
        ) FROM session_steps c WHERE event_type = 'cart' AND event_time >= DATE '2025-03-17'
    """
    assert dict(predictions_df.drop("score").collect()) == dict(
        query_duckdb(odd, labels_sql)
    )

    event_time = F.col("event_time")
    as_of = timestamp_literal(datetime(2025, 3, 29, 2))
    snapshot_df = facts_df.where(
        (event_time < as_of) | ((event_time == as_of) & (F.col("event_type") == "cart"))
    )
    snapshot_scores = collect_scores_by(
        "evento_id", carts.predict_cart_conversion(snapshot_df, products_df, CUTOFF)
    )
    full_scores = collect_scores_by("evento_id", predictions_df)
    assert snapshot_scores and snapshot_scores == pytest.approx(
        {cart: full_scores[cart] for cart in snapshot_scores}, abs=1e-6
    )
    assert all(0 <= score <= 1 for score in full_scores.values())


def test_return_model_meets_auc_threshold_without_leakage(spark, shop):
    predictions = result(spark, "user_return_model", shop)
    assert compute_auc(predictions.returned, predictions.score) >= 0.7
    history_df = dataset.facts(spark, shop).where(
        F.col("event_time") < timestamp_literal(CUTOFF)
    )
    expected = dict(zip(predictions.user_id, predictions.score))
    history_scores = collect_scores_by(
        "user_id", users.predict_user_return(history_df, CUTOFF)
    )
    assert history_scores == pytest.approx(expected, abs=1e-6)


def test_return_label_window_spans_two_weeks_from_cutoff(spark):
    start = datetime.combine(CUTOFF, datetime.min.time())
    end = start + timedelta(days=14)
    return_times = {1: start, 2: end - timedelta(seconds=1), 3: end, 4: None}
    facts = [
        {"user_id": user, "event_time": t}
        for user in return_times
        for t in (NOON, return_times[user])
    ]
    new_user_fact = {"user_id": 5, "event_time": start}
    predictions_df = users.predict_user_return(
        create_facts_df(spark, *facts, new_user_fact), CUTOFF
    )
    assert collect_column(predictions_df, "returned", order="user_id") == [
        True,
        True,
        False,
        False,
    ]


def test_segments_have_low_within_cluster_variance(spark, shop):
    segments = result(spark, "user_segments", shop)
    feature_cols = ["views", "carts", "purchases", "sessions"]
    features = np.log1p(segments[feature_cols])
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(segments.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.3 * (features**2).to_numpy().sum()
    assert set(segments.segment) == set(range(5))
    assert segments.groupby(feature_cols).segment.nunique().max() == 1


def test_users_with_identical_features_share_a_segment(spark):
    facts_df = create_facts_df(
        spark, *({"user_id": user, "user_session": ""} for user in (1, 2, None))
    )
    assert collect_tuples(users.user_segments(facts_df), "user_id") == [
        (1, 1, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]


def get_products_by_user(data_dir: str, condition: str) -> dict[int, set]:
    sql = f"""
        SELECT user_id, list(product_id) FROM fact_eventos
        WHERE product_id + user_id IS NOT NULL AND {condition} GROUP BY ALL
    """
    return {user: set(products) for user, products in query_duckdb(data_dir, sql)}


def test_recommendations_outperform_popularity_baseline(spark, large_shop):
    history = get_products_by_user(large_shop, f"event_time < DATE '{CUTOFF}'")
    holdout = get_products_by_user(large_shop, f"event_time >= DATE '{CUTOFF}'")
    popularity = Counter(
        product for products in history.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    recommended = (
        result(spark, "recommend_products", large_shop)
        .groupby("user_id")
        .product_id.agg(set)
    )

    def get_top_unseen_products(user: int) -> set:
        return set(
            islice(
                (
                    product
                    for product in ranked_products
                    if product not in history[user]
                ),
                10,
            )
        )

    eval_users = [user for user in history if user in holdout]
    hits = sum(bool(recommended[user] & holdout[user]) for user in eval_users)
    baseline_hits = sum(
        bool(get_top_unseen_products(user) & holdout[user]) for user in eval_users
    )
    assert hits >= 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(cluster_like, odd, monkeypatch):
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 4)
    history = get_products_by_user(odd, f"event_time < DATE '{CUTOFF}'")
    leaf_category_sql = "SELECT product_id, coalesce(category_id::TEXT, category_code) FROM dim_productos"
    category_by_product = defaultdict(
        lambda: None, query_duckdb(odd, leaf_category_sql)
    )
    popularity = Counter(
        product for products in history.values() for product in products
    )
    category_totals = Counter(
        category_by_product[product] for product in popularity.elements()
    )

    recommended = defaultdict(list)
    for row in collect_records(
        QUERIES["recommend_products"](cluster_like, odd), "position"
    ):
        recommended[row["user_id"]].append(row["product_id"])
    for user, seen_products in history.items():
        user_category_counts = Counter(
            category_by_product[product] for product in seen_products
        )
        affinity = {
            category: user_category_counts[category] / total
            for category, total in category_totals.items()
        }
        scores = {
            product: count
            * (affinity[category_by_product[product]] + 20 / popularity.total())
            for product, count in popularity.items()
            if product not in seen_products
        }
        assert len(set(recommended[user])) == len(recommended[user])
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [scores[product] for product in recommended[user]] == pytest.approx(
            top_scores
        )


def test_forecast_outperforms_trailing_mean_baseline(spark, large_shop):
    forecast = result(spark, "forecast_category_traffic", large_shop)
    recent_views_filter = (
        f"event_type = 'view' AND event_time::DATE - DATE '{CUTOFF}' BETWEEN -28 AND -1"
    )
    baseline_sql = f"SELECT category, count(*) / 28 FROM categorized_facts WHERE {recent_views_filter} GROUP BY ALL"
    baseline = forecast.category.map(
        dict(query_duckdb(large_shop, baseline_sql))
    ).fillna(0)
    error = (forecast.actual - forecast.forecast).abs().sum()
    assert error <= 0.9 * (forecast.actual - baseline).abs().sum()


def test_older_views_affect_forecast(spark):
    def forecast_total_views(first_week_daily_views: int) -> float:
        days = [datetime(2025, 1, 6) + timedelta(n) for n in range(14)]
        views = [
            {"event_time": day}
            for day in days[:7] * first_week_daily_views + days[7:] * 50
        ]
        forecast_df = traffic.forecast_views(
            create_facts_df(spark, *views), create_products_df(spark), CUTOFF
        )
        return sum(collect_column(forecast_df, "forecast"))

    assert forecast_total_views(50) == pytest.approx(14 * 50)
    assert forecast_total_views(49) > forecast_total_views(50)


def test_forecast_preserves_weekly_seasonality(spark):
    days = [datetime(2025, 2, 24) + timedelta(n) for n in range(22)]
    views = [{"event_time": day} for day in days for _ in range(day.weekday() + 1)]
    forecast_df = traffic.forecast_views(
        create_facts_df(spark, *views), create_products_df(spark), CUTOFF
    )
    assert collect_column(forecast_df, "forecast", order="event_date") == pytest.approx(
        [*range(1, 8)] * 2
    )
    assert collect_column(forecast_df, "actual", order="event_date") == [1] + [0] * 13


def test_crawler_sessions_score_as_anomalies(spark, shop):
    predictions = result(spark, "session_anomaly_scores", shop)
    (crawler_id,) = query_duckdb(shop, CRAWLER_SQL)[0]
    assert compute_auc(predictions.user_id == crawler_id, predictions.score) >= 0.9


def test_community_modularity_meets_category_baseline(spark, shop):
    edges_sql = (
        "SELECT previous_product AS a, product_id AS b FROM session_steps WHERE a <> b"
    )
    edges = query_duckdb(shop, edges_sql)
    degrees = Counter(product for edge in edges for product in edge)

    def compute_modularity(membership: dict) -> float:
        volumes = Counter(membership[product] for product in degrees.elements())
        internal_edge_share = sum(
            membership[a] == membership[b] for a, b in edges
        ) / len(edges)
        return internal_edge_share - sum(
            (volume / degrees.total()) ** 2 for volume in volumes.values()
        )

    assignments = result(spark, "product_communities", shop)
    assert dict(zip(assignments.product_id, assignments.link_weight)) == degrees
    categories = dict(
        query_duckdb(shop, "SELECT product_id, category FROM categorized_facts")
    )
    assert compute_modularity(
        dict(zip(assignments.product_id, assignments.community_id))
    ) >= compute_modularity(categories)


def test_louvain_reaches_near_optimal_modularity_on_path_graph(spark):
    num_edges = 100
    edges = [(n, n + 1, 1) for n in range(num_edges)]
    edges_df = spark.createDataFrame(edges, "node long, other long, weight long")
    members = collect_records(
        louvain(edges_df.union(edges_df.select("other", "node", "weight"))), "node"
    )
    volumes = Counter()
    for member in members:
        volumes[member["community"]] += member["degree"]
    internal_edges = sum(
        a["community"] == b["community"] for a, b in zip(members, members[1:])
    )
    modularity = internal_edges / num_edges - sum(
        (volume / (2 * num_edges)) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.95 * (1 - 2 / num_edges**0.5)


def test_louvain_broadcasts_only_small_node_tables(spark, monkeypatch):
    thresholds = set()
    original_threshold = get_broadcast_threshold(spark)
    original_lookup = communities.lookup

    def lookup_spy(df, *args, **kwargs):
        thresholds.add(get_broadcast_threshold(df.sparkSession))
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(communities, "lookup", lookup_spy)
    edges_df = spark.createDataFrame(
        [(1, 2, 1), (2, 1, 1)], "node long, other long, weight long"
    )
    assert len(set(collect_column(louvain(edges_df), "community"))) == 1
    assert (
        max(thresholds) <= 2**20 < original_threshold == get_broadcast_threshold(spark)
    )


def test_disconnected_cliques_are_separate_communities(spark):
    sessions = {"a": [1, 2, 3, 1, 3, 2, 1], "b": [7, 8, 9, 7, 9, 8, 7], "c": [20, 21]}
    sessions |= {"d": [30, 30], "": [1, 7]}
    facts = [
        {"user_session": session_id, "product_id": p}
        for session_id in sessions
        for p in sessions[session_id]
    ]
    communities_df = product_communities(create_facts_df(spark, *facts))
    assert collect_column(communities_df, "community_id", order="product_id") == [
        1,
        1,
        1,
        7,
        7,
        7,
        20,
        20,
    ]
