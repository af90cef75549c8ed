"""Stream restarts, crash recovery and event publishing. Invalid payloads are synthetic."""

from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartwheel.catalog import LIVE_TABLES, QUERIES
from cartwheel.crosscheck import load_statement
from cartwheel.plans import messages, publish
from cartwheel.schemas import (
    EVENT_FIELDS,
    FACTS,
    MESSAGE_SCHEMA,
    PRODUCTS,
)
from cartwheel.sources import dataset
from cartwheel.sources.star import ParquetStar
from cartwheel.sources.tables import VersionedTable
from cartwheel.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from cartwheel.streaming.delivery import FirstDeliveries
from cartwheel.streaming.replay import wait_until_caught_up, split_by_offset, replay
from cartwheel.streaming.sales import CategorySales
from cartwheel.streaming.shoppers import UserVisits
from tests.support import (
    NOON,
    RawJson,
    assert_same_rows,
    collect_column,
    connect_duckdb,
    create_df,
    make_message_rows,
    create_messages_df,
    make_payload,
    get_query_plan,
    collect_records,
    collect_tuples,
)

SQL_NAME_BY_STREAM = {
    "hourly_sales": "stream_hourly_sales",
    "trending_products": "stream_trending_products",
    "category_sales": "stream_category_sales",
    "latest_prices": "upsert_latest_prices",
    "price_drops": "stream_price_drops",
    "user_profiles": "stream_user_profiles",
    "user_visits": "stream_user_visits",
    "cart_conversions": "stream_cart_conversions",
    "topic_health": "stream_topic_health",
    "first_deliveries": "stream_drop_redeliveries",
}


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@contextmanager
def crash_after(monkeypatch, owner: type, method: str):
    """Inject a failure after the first call to `method` and assert that the streaming query fails."""
    original = getattr(owner, method)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, call_then_raise)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_recovers_from_crash_between_writes(
    spark, shop, topic, tmp_path, monkeypatch, name
):
    table_cls = LIVE_TABLES[name]

    def run_stream():
        extra_args = (
            [lambda: dataset.products(spark, shop)] if table_cls.needs_products else []
        )
        table = table_cls(spark, str(tmp_path / "live"), *extra_args)
        table.start(
            topic.read_stream(), partitions=2, availableNow=True
        ).awaitTermination()
        return table

    monkeypatch.setattr(VersionedTable, "FAN_IN", 3)
    first_df, second_df, third_df = split_by_offset(dataset.messages(spark, shop), 3)
    topic.append(first_df)
    run_stream()
    topic.append(second_df)
    with crash_after(monkeypatch, VersionedTable, "_publish"):
        run_stream()
    topic.append(third_df)
    result_df = run_stream().read()

    expected = (
        connect_duckdb(shop)
        .sql(load_statement(f"streaming/{SQL_NAME_BY_STREAM[name]}"))
        .to_arrow_table()
    )
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_late_message_merges_two_visits_across_midnight(spark, tmp_path):
    start = datetime(2025, 3, 9, 23, 40)
    timestamps = [start, start + timedelta(minutes=60), start + timedelta(minutes=30)]
    visits = UserVisits(spark, str(tmp_path))
    replay(
        create_messages_df(
            spark, [make_payload(event_time=str(ts)) for ts in timestamps]
        ),
        visits.start,
    )
    assert collect_tuples(visits.read()) == [(7, start, timestamps[1], 3, 0, 0)]


def test_deduplicates_within_one_hour_across_malformed_batches(spark, tmp_path):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    rows = make_message_rows([make_payload(), b"{oops", make_payload(), make_payload()])
    for row, delay in zip(rows, [0 * hour, 0 * hour, hour, 2 * hour + microsecond]):
        row["appended_at"] += delay
    deduplicated = FirstDeliveries(spark, str(tmp_path))
    replay(create_df(spark, rows, MESSAGE_SCHEMA), deduplicated.start, batches=4)
    assert collect_column(deduplicated.read(), "msg_offset") == [0, 3]


def test_category_sales_joins_products_loaded_after_stream_start(
    spark, topic, tmp_path
):
    star = ParquetStar(spark, str(tmp_path / "star"))
    sales = CategorySales(spark, str(tmp_path / "live"), lambda: star.read(PRODUCTS))
    query = sales.start(topic.read_stream(), partitions=1)
    try:
        purchase_df = create_messages_df(spark, [make_payload(event_type="purchase")])
        messages.load_messages(purchase_df, star, "a")
        topic.append(purchase_df)
        wait_until_caught_up(query)
    finally:
        query.stop()
    assert collect_column(sales.read(), "category") == ["garden"]


def test_same_offset_in_different_partitions_is_not_deduplicated(spark, tmp_path):
    base_rows = make_message_rows([make_payload()] * 2)
    rows = [
        {**row, "msg_partition": partition} for partition in (0, 1) for row in base_rows
    ]
    star = ParquetStar(spark, str(tmp_path))
    report = messages.load_messages(
        create_df(spark, rows, MESSAGE_SCHEMA), star, "a", by_arrival=True
    )
    assert report.facts_added == 4
    assert collect_column(star.read(FACTS), "evento_id") == [1, 2, 3, 4]


def test_multi_partition_load_requires_arrival_order_and_is_independent_of_batching(
    spark, tmp_path
):
    (first,) = make_message_rows([make_payload(brand="first")], first_offset=900)
    (later,) = make_message_rows([make_payload(brand="later")])
    later |= {"msg_partition": 1, "appended_at": NOON + timedelta(seconds=1)}
    for name, batches in {"one": [[later, first]], "two": [[first], [later]]}.items():
        star = ParquetStar(spark, str(tmp_path / name))
        for batch_id, rows in enumerate(batches):
            batch_df = create_df(spark, rows, MESSAGE_SCHEMA)
            messages.load_messages(batch_df, star, str(batch_id), by_arrival=True)
        assert collect_column(star.read(PRODUCTS), "brand") == ["first"]
    with pytest.raises(Exception, match="several partitions"):
        messages.load_messages(
            create_df(spark, [first, later], MESSAGE_SCHEMA), star, "by offset"
        )


def test_loads_ordered_messages_without_shuffle(spark, tmp_path, monkeypatch):
    """The input is partitioned into consecutive offset ranges, like a Kafka batch."""
    payload_template = F.lit(
        make_payload(user_id=RawJson("%d"), price=RawJson("%d")).decode()
    )
    batch_df = spark.range(0, 40, numPartitions=4).select(
        F.lit(0).alias("msg_partition"),
        F.col("id").alias("msg_offset"),
        F.printf(payload_template, F.col("id") % 20, F.floor(F.col("id") / 20))
        .cast("binary")
        .alias("payload"),
    )
    star = ParquetStar(spark, str(tmp_path))
    plans = []
    append_facts = star.append_facts

    def capture_plan(facts_df, *args):
        plans.append(get_query_plan(facts_df, "simple"))
        append_facts(facts_df, *args)

    monkeypatch.setattr(star, "append_facts", capture_plan)
    messages.load_messages(batch_df, star, "a", KafkaTopic.in_order)
    stored_facts = collect_records(star.read(FACTS), "evento_id")
    assert [(fact["user_id"], fact["price"]) for fact in stored_facts] == [
        (partition, offset) for partition in range(2) for offset in range(20)
    ]
    assert "partitioning" not in plans[0]


def test_published_facts_round_trip(cluster_like, odd):
    expected = connect_duckdb(odd).sql("""
        SELECT strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time, event_type, product_id,
            category_id, category_code, brand, f.price, user_id, user_session
        FROM fact_eventos f LEFT JOIN dim_productos USING (product_id)
        """)
    published_df = QUERIES["publish_events"](cluster_like, odd)
    assert_same_rows(published_df.drop("payload"), expected.to_arrow_table())
    payload_keys_df = published_df.select(F.json_object_keys("payload")).distinct()
    assert collect_tuples(payload_keys_df) == [(list(EVENT_FIELDS),)]


def test_events_round_trip_through_topic(spark, topic):
    payloads = [
        make_payload(user_id=n, price=n / 4, brand=[None, "", 'a "b"', "ñ"][n % 4])
        for n in range(500)
    ]
    events_df = messages.valid_messages(create_messages_df(spark, payloads)).select(
        *EVENT_FIELDS
    )
    for _ in range(2):
        publish.publish_events(events_df, topic)
    decoded = collect_records(messages.valid_messages(topic.read()), "msg_offset")
    expected = collect_records(events_df, "user_id")
    assert [
        {name: event[name] for name in EVENT_FIELDS} for event in decoded
    ] == expected * 2
    assert len({event["msg_offset"] for event in decoded}) == 1_000


def test_publishes_event_stream(spark, topic, tmp_path):
    def start_query(stream_df):
        checkpoint_dir = str(tmp_path / "position")
        return publish.publish_stream(
            messages.valid_messages(stream_df), topic, checkpoint_dir
        )

    payloads = [make_payload(user_id=1), b"{oops", make_payload(user_id=2)]
    replay(create_messages_df(spark, payloads), start_query, batches=2)
    assert collect_column(
        messages.valid_messages(topic.read()), "user_id", order="msg_offset"
    ) == [1, 2]


def test_converts_kafka_records_to_messages_with_utc_timestamps(cluster_like):
    kafka_df = cluster_like.sql(
        "SELECT 3 AS partition, 9L AS offset, X'7B' AS value,"
        " TIMESTAMP '2025-03-09 02:30:00.123Z' AS timestamp"
    )
    appended_at = datetime(2025, 3, 9, 2, 30, 0, 123_000)
    assert collect_tuples(from_kafka_records(kafka_df)) == [(3, 9, appended_at, b"{")]


def test_kafka_source_defaults_to_earliest_offsets(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "events", {"minPartitions": "64"})
    options = topic.source_options()
    assert (options["subscribe"], options["startingOffsets"]) == ("events", "earliest")
    assert options["minPartitions"] == "64"
    assert topic.sink_options()["topic"] == "events"
