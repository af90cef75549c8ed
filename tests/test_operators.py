"""Tests that skew-safe operators match brute-force results and distribute hot keys across tasks."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from cartwheel.graphs.components import connected_components
from cartwheel.operators.days import Days
from cartwheel.operators.keys import anti_join_existing, find_primary_key_violations
from cartwheel.operators.numbering import number_rows
from cartwheel.operators.ordered import (
    SLICE_COLUMN,
    with_running_aggregates,
    compute_lower_medians,
)
from cartwheel.operators.shaping import MIN_ROWS_PER_TASK_CONF, rebalance
from cartwheel.operators.skew import find_hot_keys, lookup, tiled_join
from cartwheel.schemas import BIGINT, TIME, columns
from cartwheel.session import settings
from tests.support import collect_column, create_df, get_query_plan, collect_records

SCHEMA = columns(id=BIGINT, key=BIGINT, value=BIGINT)


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    """Return rows skewed to key 0 and the null key (a third each), with long runs of null values."""
    rng = random.Random(5)
    rows = [
        {
            "id": n,
            "key": rng.choice([0, None, rng.randint(1, 60)]),
            "value": None if 200 < n < 700 else rng.choice([None, rng.randint(-9, 9)]),
        }
        for n in range(1_200)
    ]
    rng.shuffle(rows)
    return rows


def compute_largest_task_share(df, condition) -> float:
    tagged_df = df.withColumn("task", F.spark_partition_id())
    rows_per_task = Counter(collect_column(tagged_df.filter(condition), "task"))
    return max(rows_per_task.values()) / sum(rows_per_task.values())


def test_only_frequent_keys_are_hot(cluster_like, skewed):
    assert len(find_hot_keys(create_df(cluster_like, skewed, SCHEMA), ["key"])) == 2


def test_small_table_has_no_hot_keys(spark, skewed):
    assert find_hot_keys(create_df(spark, skewed, SCHEMA), ["key"]) == {}


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan(cluster_like, skewed, keys):
    value = F.col("value")
    df = create_df(cluster_like, skewed, SCHEMA)
    result_df = with_running_aggregates(
        df, keys, [F.desc("id")], {"sum": value}, {"last": value}, keep_slice=True
    )
    records = collect_records(result_df, "id")

    running_sums, last_values = defaultdict(int), {}
    for row in reversed(records):
        group = tuple(row[key] for key in keys)
        assert (row["sum"], row["last"]) == (
            running_sums[group],
            last_values.get(group),
        )
        if row["value"] is not None:
            running_sums[group] += row["value"]
            last_values[group] = row["value"]
    assert len(records) == len(skewed)
    assert len({row[SLICE_COLUMN] for row in records if row["key"] == 0}) > 1


def test_running_aggregates_distribute_hot_keys(spark, skewed):
    with settings(spark, {MIN_ROWS_PER_TASK_CONF: "10"}):
        result_df = with_running_aggregates(
            create_df(spark, skewed, SCHEMA), ["key"], ["id"], {"sum": F.col("value")}
        )
        assert compute_largest_task_share(result_df, "key = 0") < 0.3


def test_small_batch_anti_join_does_not_shuffle_large_table(spark):
    existing_df = spark.range(0, 3_000_000, 2)
    incoming_df = spark.range(9)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        small_result_df = anti_join_existing(incoming_df, existing_df, "id")
        assert re.search(
            "BroadcastHashJoin .*LeftSemi", get_query_plan(small_result_df, "simple")
        )
        assert collect_column(small_result_df, "id") == [1, 3, 5, 7]
        large_result_df = anti_join_existing(spark.range(1_000), existing_df, "id")
        assert "Broadcast" not in get_query_plan(large_result_df, "simple")
        assert large_result_df.count() == 500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cluster_like, skewed, how):
    df = create_df(cluster_like, skewed, SCHEMA)
    lookup_df = cluster_like.range(0, 40, 2).selectExpr("id AS key", "-id AS found")
    expected_df = df.join(lookup_df, "key", how)
    assert collect_records(
        lookup(df, lookup_df, ["key"], how), "id"
    ) == collect_records(expected_df, "id")


def test_lookup_distributes_hot_key(cluster_like, skewed):
    df = create_df(cluster_like, skewed, SCHEMA)
    lookup_df = cluster_like.range(9).toDF("key")
    assert compute_largest_task_share(df.join(lookup_df, "key"), "key = 0") == 1
    assert compute_largest_task_share(lookup(df, lookup_df, ["key"]), "key = 0") < 0.8


def test_lookup_distributes_rows_with_maps_variants_and_dotted_names(
    cluster_like, skewed
):
    df = create_df(cluster_like, skewed, SCHEMA).selectExpr(
        "key", "struct(map('id', id) AS tags) AS nested", "CAST(id AS variant) AS `a.b`"
    )
    result_df = lookup(df, cluster_like.range(9).toDF("key"), ["key"])
    assert result_df.columns == df.columns and result_df.count() == len(skewed)
    assert compute_largest_task_share(result_df, "key = 0") < 0.8


def test_tiled_join_matches_plain_join_and_distributes_hot_key(cluster_like, skewed):
    df = create_df(cluster_like, skewed[:300], SCHEMA)
    left_df, right_df = (
        df.select("key", F.col("id").alias(side)) for side in ("a", "b")
    )
    right_df = right_df.filter("b < 900")
    tiled_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert sorted(tiled_df.collect()) == sorted(left_df.join(right_df, "key").collect())
    assert compute_largest_task_share(tiled_df, "key = 0") < 0.5


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    cluster_like, skewed, partitions
):
    df = rebalance(create_df(cluster_like, skewed, SCHEMA), partitions)
    numbered_df = number_rows(df, [F.desc("id")], "number", after=2**40)
    assert collect_column(numbered_df, "number", order="id") == [
        2**40 + 1_200 - n for n in range(1_200)
    ]


def test_lower_medians(cluster_like, skewed):
    rows = [row for row in skewed if None not in row.values()]
    values_by_key = defaultdict(list)
    for row in rows:
        values_by_key[row["key"]].append(row["value"])
    medians_df = compute_lower_medians(
        create_df(cluster_like, rows, SCHEMA), "key", "value"
    )
    expected = {
        (key, median_low(values), len(values)) for key, values in values_by_key.items()
    }
    assert set(map(tuple, medians_df.collect())) == expected


def test_primary_key_violations(spark):
    df = create_df(spark, [{"key": key} for key in (1, 2, 2, None)], SCHEMA)
    assert set(map(tuple, find_primary_key_violations(df, "key").collect())) == {
        (2, 2),
        (None, 1),
    }


def test_long_randomized_path_is_one_connected_component(spark):
    nodes = list(range(100, 160))
    random.Random(1).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), (5, 5), (-2, 7), (7, -2)]
    edges_df = create_df(spark, [{"id": a, "key": b} for a, b in edges], SCHEMA).drop(
        "value"
    )
    expected = {**{node: 100 for node in range(101, 160)}, 7: -2}
    assert dict(connected_components(edges_df).collect()) == expected


def test_sparse_dates_are_covered_by_bounded_number_of_ranges(spark):
    timestamps = [datetime(2025, 1, 1, 23) + timedelta(days=n * n) for n in range(40)]
    df = create_df(
        spark, [{"time": ts} for ts in [*timestamps, None]], columns(time=TIME)
    )
    days = Days.of(df, "time")
    assert len(days.ranges) <= 16
    assert df.filter(days.meet("time")).count() == 40
    assert (
        df.select(F.to_date("time").alias("day")).filter(days.hold("day")).count() == 41
    )
    gap_date_df = spark.range(1).select(
        F.lit(timestamps[-1].date() - timedelta(3)).alias("day")
    )
    earlier_date_df = spark.range(1).select(F.lit(date(1999, 1, 1)))
    assert gap_date_df.union(earlier_date_df).filter(days.hold("day")).isEmpty()
