"""Tests for streaming prices with a product table too large to broadcast. Messages are synthetic."""

from decimal import Decimal

from cartwheel.session import settings
from cartwheel.sources.topic import FolderTopic
from cartwheel.streaming.prices import LatestPrices
from tests.support import (
    collect_column,
    create_messages_df,
    make_payload,
    create_products_df,
)


def test_micro_batch_updates_state_once(spark, tmp_path):
    products = create_products_df(
        spark, *({"product_id": n, "price": Decimal(1)} for n in range(900))
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.append(
        create_messages_df(spark, [make_payload(product_id=n) for n in (3, 5, 1_000)])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64"}):
        prices = LatestPrices(spark, str(tmp_path / "live"), lambda: products)
        query = prices.start(topic.read_stream(), availableNow=True)
        query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 3
    )
    upserted_df = prices.read().filter("action <> 'kept'")
    assert collect_column(upserted_df, "action", order="product_id") == [
        "updated",
        "updated",
        "inserted",
    ]
