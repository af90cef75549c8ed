"""Loading a topic of several partitions in one order. The messages are made up."""

import json
import random
from datetime import timedelta
from itertools import accumulate

import pytest

from cartwheel.schemas import FACTS, MESSAGE_SCHEMA, PRODUCTS, REJECTED_MESSAGES
from cartwheel.sources.star import ParquetStar
from cartwheel.sources.topic import FolderTopic, KafkaTopic
from cartwheel.streaming import merge
from cartwheel.streaming.merge import OrderedLoad
from tests.support import NOON, collect_column, create_df, make_payload, stopping_after


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def star(spark, tmp_path) -> ParquetStar:
    return ParquetStar(spark, str(tmp_path / "star"))


@pytest.fixture
def restart(topic, star, tmp_path):
    return lambda partitions, limit: OrderedLoad(
        topic, partitions, star, limit, f"{tmp_path}/at"
    )


def make_message(
    partition: int, offset: int, second: int, is_valid: bool = True
) -> dict:
    """Build a message whose price encodes its partition and offset."""
    payload = make_payload(price=1_000 * partition + offset, product_id=offset % 4)
    position = {"msg_partition": partition, "msg_offset": offset}
    appended_at = NOON + timedelta(seconds=second)
    return {
        **position,
        "appended_at": appended_at,
        "payload": payload if is_valid else b"{",
    }


def test_order_is_stable_across_lag_restarts_and_batches(
    cluster_like, topic, star, restart, monkeypatch
):
    monkeypatch.setattr(merge, "_STRETCH_BITS", 3)
    monkeypatch.setattr(merge, "_MOST_PLANNED_TASKS", 1)
    rng, logs, valid = random.Random(0), [], []
    for partition in range(3):
        offsets = sorted(rng.sample(range(90), 30))
        specs = [(o, o // 9 + rng.randrange(3), rng.random() < 0.9) for o in offsets]
        logs.append([make_message(partition, *spec) for spec in specs])
        arrival_times = accumulate((second for _, second, _ in specs), max)
        valid += [
            (ts, partition, offset)
            for ts, (offset, _, is_valid) in zip(arrival_times, specs)
            if is_valid
        ]
    expected = [1_000 * partition + offset for _, partition, offset in sorted(valid)]

    topic.append(
        create_df(cluster_like, logs[0] + logs[1][:20] + logs[2][:12], MESSAGE_SCHEMA)
    )
    with stopping_after(monkeypatch, ParquetStar, "append_facts"):
        restart(range(3), 35).work_off()
    topic.append(create_df(cluster_like, logs[1][20:] + logs[2][12:], MESSAGE_SCHEMA))
    restart(range(3), 40).work_off(ended=True)

    assert collect_column(star.read(FACTS), "price", order="evento_id") == expected
    first_prices = [
        next(price for price in expected if price % 4 == key) for key in range(4)
    ]
    assert (
        collect_column(star.read(PRODUCTS), "price", order="product_id") == first_prices
    )
    assert star.quarantine[REJECTED_MESSAGES].read().count() == 90 - len(expected)
    batch_sizes = collect_column(restart(range(3), 40).batches(), "messages")
    assert sum(batch_sizes) == 90 and max(batch_sizes) == 40
    assert restart(range(3), 40).work_off(ended=True) == []


def test_message_is_deferred_only_while_an_earlier_one_can_arrive(
    spark, topic, star, restart
):
    def append_and_load(*messages: dict) -> list:
        topic.append(create_df(spark, messages, MESSAGE_SCHEMA))
        restart([0, 1], 10).work_off()
        return collect_column(star.read(FACTS), "price", order="evento_id")

    assert append_and_load(make_message(1, 0, 5), make_message(1, 1, 9)) == []
    assert append_and_load(make_message(0, 0, 5), make_message(0, 1, 2)) == [0, 1]
    assert append_and_load(
        make_message(0, 2, 5), make_message(0, 3, 6, is_valid=False)
    ) == [0, 1, 2, 1_000]


def test_backlog_with_large_offset_gaps_loads_in_full_batches(
    spark, topic, star, restart
):
    messages = [
        {**make_message(0, n, -n), "msg_offset": n // 2 * 2**33 + n} for n in range(5)
    ]
    topic.append(create_df(spark, messages, MESSAGE_SCHEMA))
    assert [report.facts_added for report in restart([0], 3).work_off()] == [3, 2]
    assert collect_column(star.read(FACTS), "price", order="evento_id") == list(
        range(5)
    )


def test_unassigned_partition_raises_error(spark, topic, restart):
    topic.append(
        create_df(spark, [make_message(0, 0, 0), make_message(4, 0, 0)], MESSAGE_SCHEMA)
    )
    with pytest.raises(ValueError, match="also has the partitions"):
        restart([0], 10).work_off()


def test_kafka_options_match_requested_offsets(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "shop")
    backlog_options = topic.backlog_options({0: 7, 1: None})
    assert json.loads(backlog_options["startingOffsets"]) == {"shop": {"0": 7, "1": -2}}
    batch_options = topic.range_options({1: range(3, 8)})
    option_names = ("assign", "startingOffsets", "endingOffsets")
    actual = [json.loads(batch_options[name])["shop"] for name in option_names]
    assert actual == [[1], {"1": 3}, {"1": 8}] and "subscribe" not in batch_options
