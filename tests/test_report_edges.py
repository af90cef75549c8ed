"""Edge-case tests for the exact reports, using synthetic facts and hand-computed results."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from cartwheel.graphs import walks
from cartwheel.reports import affinity, prices, sales, sessions, users
from tests.support import (
    NOON,
    collect_column,
    create_facts_df,
    create_products_df,
    create_products_df_from_categories,
    collect_tuples,
)

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
MONDAY = NOON.date()


def make_fact(event_type: str, after: timedelta = timedelta(), **others) -> dict:
    return {"event_type": event_type, "event_time": NOON + after, **others}


def bought(
    product: int, price: int | None, after: timedelta = timedelta(), **others
) -> dict:
    decimal_price = None if price is None else Decimal(price)
    return make_fact(
        "purchase", after, product_id=product, price=decimal_price, **others
    )


def collect_row_set(df, *column_names: str) -> set[tuple]:
    return set(collect_tuples(df.select(*column_names)))


def test_cart_is_not_abandoned_if_purchased_within_one_day_inclusive(spark):
    purchase_delays = {1: timedelta(), 2: DAY, 3: DAY + SECOND, 4: -SECOND}
    facts = [make_fact("cart", product_id=product) for product in purchase_delays]
    facts += [bought(product, 1, delay) for product, delay in purchase_delays.items()]
    facts += [
        make_fact("cart", DAY - SECOND, product_id=5),
        make_fact("cart", DAY, product_id=6),
    ]
    abandoned_df = sessions.abandoned_carts(
        create_facts_df(spark, *facts), NOON + 2 * DAY
    )
    assert collect_row_set(abandoned_df, "product_id", "bought_later_at") == {
        (3, NOON + DAY + SECOND),
        (4, None),
        (5, None),
    }


def test_view_attribution_window_is_seven_days_inclusive(spark):
    facts = [
        make_fact("view", offset) for offset in (-7 * DAY - SECOND, -7 * DAY, SECOND)
    ]
    facts += [
        bought(1, 12),
        bought(2, 12),
        *[make_fact("view", product_id=2)] * 2,
        bought(3, 12),
    ]
    assert collect_tuples(
        sessions.purchase_last_view(create_facts_df(spark, *facts)), "evento_id"
    ) == [
        (4, 1, 2, 604_800, 2),
        (5, 2, 7, 0, 2),
        (8, 0, None, None, None),
    ]


def test_burst_window_excludes_sixty_second_boundary(spark):
    facts = [make_fact("view", user_id=user) for user in (1, 2) for _ in range(19)]
    facts += [
        bought(1, 1, 59 * SECOND, user_id=1),
        make_fact("view", 60 * SECOND, user_id=2),
    ]
    assert collect_tuples(users.burst_users(create_facts_df(spark, *facts))) == [
        (1, 20, NOON, 20, 1)
    ]


def test_revenue_classes_change_at_exactly_eighty_and_ninety_five_percent(spark):
    revenues = {5: 40, 4: 40, 3: 15, 2: 5, 1: 0}
    facts_df = create_facts_df(spark, *map(bought, revenues, revenues.values()))
    assert collect_tuples(sales.product_revenue_classes(facts_df), "position") == [
        (4, 40, 1, 0.4, "A"),
        (5, 40, 2, 0.8, "A"),
        (3, 15, 3, 0.95, "B"),
        (2, 5, 4, 1.0, "C"),
    ]


def test_funnel_breaks_timestamp_ties_by_stage(spark):
    facts = [bought(1, 1), make_fact("cart"), make_fact("view")]
    facts += [
        make_fact("cart", -SECOND, product_id=2),
        make_fact("view", product_id=2),
        bought(2, 1, SECOND),
    ]
    facts += [
        make_fact("view", product_id=3),
        bought(3, 1),
        make_fact("cart", SECOND, product_id=3),
    ]
    facts += [make_fact("cart", product_id=4)]
    funnel_df = sessions.conversion_funnel(
        create_facts_df(spark, *facts), create_products_df_from_categories(spark, {})
    )
    assert collect_tuples(funnel_df) == [
        ("sin_categoria", 3, 2, 1, pytest.approx(1 / 3))
    ]


def test_session_summary_breaks_timestamp_ties_by_event_id(spark):
    facts = [
        make_fact("view", -SECOND, product_id=None),
        make_fact("cart", product_id=9),
        bought(8, None),
    ]
    facts += [{"event_time": None, "product_id": 1}, make_fact("view", user_session="")]
    assert collect_tuples(sessions.session_summary(create_facts_df(spark, *facts))) == [
        (7, "s", NOON - SECOND, NOON, 4, 1, 1, 3, 0, 9, 8)
    ]


def test_active_user_windows_span_exactly_seven_and_twenty_eight_days(spark):
    facts = [make_fact("view", days * DAY, user_id=days) for days in (0, 6, 7, 27, 28)]
    active_counts = collect_tuples(
        users.rolling_active_users(create_facts_df(spark, *facts)), "event_date"
    )
    assert [row[1:] for row in active_counts] == [
        (1, 1, 1),
        (1, 2, 2),
        (1, 2, 3),
        (1, 1, 4),
        (1, 2, 4),
    ]


def test_cohort_week_starts_at_midnight_on_monday(spark):
    midnight_offset = -DAY / 2
    facts = [
        make_fact("view", midnight_offset - SECOND, user_id=user) for user in (1, 2)
    ]
    facts += [make_fact("view", midnight_offset, user_id=user) for user in (1, 3)]
    assert set(
        collect_tuples(users.cohort_retention(create_facts_df(spark, *facts)))
    ) == {
        (MONDAY - 7 * DAY, 0, 2, 2, 1.0),
        (MONDAY - 7 * DAY, 1, 1, 2, 0.5),
        (MONDAY, 0, 1, 1, 1.0),
    }


def test_tied_buyers_get_equal_rfm_scores(spark):
    facts = [
        bought(1, 5, user_id=1),
        bought(1, 5, user_id=2),
        bought(1, 9, DAY * 3 / 2, user_id=2),
    ]
    facts += [bought(1, 3, user_id=3), bought(1, 3, DAY, user_id=3)]
    scores_df = users.rfm_scores(create_facts_df(spark, *facts), date(2025, 3, 12))
    assert collect_tuples(scores_df, "user_id") == [
        (1, 2, 1, 5, 1, 1, 1),
        (2, 2, 1, 5, 1, 1, 1),
        (3, 1, 2, 6, 4, 4, 4),
    ]


def test_session_spanning_midnight_counts_on_both_days(spark):
    facts = [make_fact("view", DAY / 2 - SECOND), bought(1, -3, DAY / 2)]
    facts += [make_fact("cart", DAY, user_id=None)]
    assert collect_tuples(
        sales.daily_kpis(create_facts_df(spark, *facts)), "event_date"
    ) == [
        (MONDAY, 1, 1, 0, 0, 1, 0, 1, 1, 0),
        (MONDAY + DAY, 2, 0, 1, 1, 1, 1, 0, 1, -3),
    ]


def test_rollup_distinguishes_null_groups_from_subtotals(spark):
    products_df = create_products_df(
        spark,
        {"product_id": 1, "categoria_principal": "a", "subcategoria": "b"},
        {"product_id": 2, "categoria_principal": "a"},
    )
    rollup_df = sales.category_revenue_rollup(
        create_facts_df(spark, bought(1, 1), bought(2, 2)), products_df
    )
    assert set(collect_tuples(rollup_df)) == {
        (0, None, None, None, 2, 1, 3),
        (1, "a", None, None, 2, 1, 3),
        *((depth, "a", "b", None, 1, 1, 1) for depth in (2, 3)),
        *((depth, "a", None, None, 1, 1, 2) for depth in (2, 3)),
    }


def test_product_performance_includes_products_without_facts_or_views(spark):
    purchases = bought(1, 4), bought(2, None), bought(9, 1)
    facts_df = create_facts_df(spark, make_fact("view"), make_fact("view"), *purchases)
    performance_df = sales.product_performance(
        facts_df, create_products_df_from_categories(spark, dict.fromkeys((1, 2, 3)))
    )
    assert [row[3:] for row in collect_tuples(performance_df, "product_id")] == [
        (2, 1, 0, 1, 4, NOON, 0.5),
        (0, 0, 0, 1, 0, NOON, None),
        (0, 0, 0, 0, 0, None, None),
    ]


def test_top_products_breaks_ties_by_lowest_product_id(spark):
    facts_df = create_facts_df(
        spark, *(bought(product, 1) for product in range(6, 0, -1)), bought(6, 1)
    )
    top_df = sales.top_products_per_category(
        facts_df, create_products_df_from_categories(spark, {})
    )
    assert collect_column(top_df, "product_id", order="position") == [6, 1, 2, 3, 4]


def test_brand_revenue_change_uses_previous_calendar_week(spark):
    facts_df = create_facts_df(
        spark, bought(1, 5), bought(1, 7, 7 * DAY), bought(1, 0, 21 * DAY)
    )
    shares = collect_tuples(
        sales.brand_share_weekly(
            facts_df, create_products_df_from_categories(spark, {})
        ),
        "week_start",
    )
    assert [row[3:] for row in shares] == [(5, 1.0, 5), (7, 1.0, 2), (0, None, 0)]


def test_price_reverted_at_same_timestamp_creates_new_version(spark):
    facts_df = create_facts_df(
        spark, bought(1, 5, -DAY), bought(1, 5), bought(1, 6), bought(1, 5)
    )
    assert collect_tuples(prices.price_history(facts_df), "version") == [
        (1, 1, 5, NOON - DAY, NOON, 2),
        (1, 2, 6, NOON, NOON, 1),
        (1, 3, 5, NOON, None, 1),
    ]


def test_lift_counts_single_item_baskets_and_deduplicates_items(spark):
    baskets = {"a": [1, 2, 2], "b": [1], "c": [3], "": [1, 3]}
    facts = [
        bought(p, 1, user_session=session_id)
        for session_id in baskets
        for p in baskets[session_id]
    ]
    assert collect_tuples(
        affinity.find_co_purchased_pairs(create_facts_df(spark, *facts))
    ) == [(1, 2, 1, 2, 1, 1.5)]


def test_jaccard_similarity_threshold_is_inclusive(spark):
    audiences = {1: range(6), 2: range(3, 10), 3: range(7, 14), 4: range(4)}
    facts = [
        make_fact("view", product_id=p, user_id=user)
        for p in audiences
        for user in audiences[p]
    ]
    assert collect_tuples(
        affinity.find_similar_products(create_facts_df(spark, *facts))
    ) == [(1, 2, 3, 0.3)]


def test_low_overlap_candidates_are_pruned_before_verification(spark, monkeypatch):
    rng = random.Random(3)
    join_inputs = []
    original_join = affinity.tiled_join
    audiences = [set(rng.sample(range(900), rng.randrange(30, 90))) for _ in range(40)]
    for user_ids in audiences[:25]:
        shared_users = rng.sample(sorted(user_ids), len(user_ids) // 2)
        audiences.append(
            {*shared_users, *rng.sample(range(900), rng.randrange(len(user_ids)))}
        )
    facts = [
        make_fact("view", product_id=p, user_id=u)
        for p, audience in enumerate(audiences)
        for u in audience
    ]

    def tiled_join_spy(left_df, *args):
        join_inputs.append(left_df)
        return original_join(left_df, *args)

    monkeypatch.setattr(affinity, "tiled_join", tiled_join_spy)
    expected = [
        (a, b, len(users_a & users_b))
        for (a, users_a), (b, users_b) in combinations(enumerate(audiences), 2)
        if 10 * len(users_a & users_b) >= 3 * len(users_a | users_b)
    ]
    similar_df = affinity.find_similar_products(create_facts_df(spark, *facts))
    assert sorted(row[:3] for row in collect_tuples(similar_df)) == expected
    assert 10 < len(expected) <= join_inputs[-1].count() < 100


def test_frequent_itemset_requires_at_least_two_baskets(spark):
    codes = {1: "b", 2: "a", 3: "c", 4: "sin_categoria"}
    products_df = create_products_df(
        spark, *({"product_id": p, "category_code": codes[p]} for p in codes)
    )
    baskets = {"v": [1, 2, 3], "w": [2, 1, 4], "x": [3], "y": [3], "z": [4]}
    facts = [
        make_fact("cart", product_id=p, user_session=s)
        for s in baskets
        for p in baskets[s]
    ]
    itemsets_df = affinity.find_frequent_itemsets(
        create_facts_df(spark, *facts), products_df
    )
    assert collect_tuples(itemsets_df) == [(["a", "b"], 2, 0.5)]


def test_pagerank_redistributes_dangling_node_score(spark):
    facts_df = create_facts_df(
        spark, make_fact("view"), make_fact("view"), make_fact("view", product_id=2)
    )
    scores = collect_column(
        walks.pagerank(facts_df, iterations=1), "score", order="product_id"
    )
    assert scores == pytest.approx([0.075 + 0.85 * 0.25, 0.075 + 0.85 * 0.75])


def test_walk_ends_at_first_purchase(spark):
    facts = [
        make_fact("view"),
        make_fact("view", product_id=2),
        bought(3, 1),
        make_fact("view", product_id=4),
    ]
    facts += [make_fact("view", product_id=2, user_session="leaves")]
    reach_df = walks.purchase_reach(create_facts_df(spark, *facts), iterations=2)
    assert collect_tuples(reach_df, "product_id") == [(1, 1, 0.5), (2, 2, 0.5)]
