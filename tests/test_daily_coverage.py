"""Tests for the daily coverage report, which resolves star schema tables by name."""

from decimal import Decimal

from cartwheel.reports.by_name import daily_coverage
from cartwheel.schemas import FACTS, PRODUCTS, USER_SCHEMA, USERS
from tests.support import (
    NOON,
    create_facts_df,
    create_df,
    create_products_df,
    count_shuffled_rows,
)


def _build_report(spark, facts, product_ids, user_ids):
    session = spark.newSession()
    create_facts_df(session, *facts).createTempView(FACTS)
    create_products_df(
        session, *({"product_id": key} for key in product_ids)
    ).createTempView(PRODUCTS)
    create_df(
        session, [{"user_id": key} for key in user_ids], USER_SCHEMA
    ).createTempView(USERS)
    return daily_coverage(session)


def _make_fact(product_id, user_id, event_type="view", price=None, time=NOON) -> dict:
    price = None if price is None else Decimal(price)
    return dict(
        product_id=product_id,
        user_id=user_id,
        event_type=event_type,
        price=price,
        event_time=time,
    )


def test_product_user_pairs_are_not_shuffled(spark):
    keys = range(100)
    facts = [
        _make_fact(product_id, user_id, "purchase", "0.01")
        for product_id in keys
        for user_id in keys
    ]
    report = _build_report(spark, facts, keys, keys)
    assert report.collect() == [
        (NOON.date(), 10_000, 10_000, 100, 100, Decimal("100.00"))
    ]
    assert count_shuffled_rows(report) < len(facts) // 2


def test_join_excludes_unmatched_facts_and_fans_out_on_duplicate_keys(spark):
    facts = [
        *[_make_fact(1, 1, "purchase", "9999999999.99")] * 2,
        _make_fact(1, 2, "purchase"),
        _make_fact(2, 1, "purchase", "0.25"),
        _make_fact(1, 1, "view", "5"),
        *(
            _make_fact(*keys, "purchase", "7")
            for keys in [(None, 1), (1, None), (3, 1), (1, 3)]
        ),
        _make_fact(1, 1, time=None),
    ]
    assert set(_build_report(spark, facts, [1, 2, 2], [1, 2]).collect()) == {
        (NOON.date(), 9, 6, 2, 2, Decimal("20000000000.48")),
        (None, 1, 1, 1, 1, Decimal("0.00")),
    }
