"""Parquet sinks: idempotent writes, compaction and writer locking."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwheel.operators.keys import prefilter_by_keys
from cartwheel.schemas import BIGINT, columns
from cartwheel.session import CHECKPOINT_DIR_CONF, settings, get_shared_dir
from cartwheel.sources.dimension import Dimension
from cartwheel.sources.files import Location
from cartwheel.sources.locks import LEASE_SECONDS_CONF, WriterLock
from cartwheel.sources.rewrite import KEY_INDEX, Rewriter, finish_rewrite
from cartwheel.sources.tables import (
    MAX_READ_SECONDS_CONF,
    LoadTable,
    UpsertTable,
    VersionedTable,
)
from tests.support import (
    collect_column,
    create_df,
    count_scanned_rows,
    stopping_after,
    collect_tuples,
)

SCHEMA = columns(key=BIGINT, value=BIGINT)


@pytest.fixture
def location(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "table"))


def create_key_value_df(spark, values: dict):
    return create_df(
        spark, [{"key": key, "value": value} for key, value in values.items()], SCHEMA
    )


def test_append_is_idempotent_and_readable_as_plain_parquet(spark, location):
    table = LoadTable(location, SCHEMA)
    for load_id, key in [("a/b=*", 1), ("a/b=*", 2), ("c", 3)]:
        table.append(create_key_value_df(spark, {key: 0}), load_id)
    assert collect_column(table.read(), "key") == [1, 3]
    assert collect_column(spark.read.parquet(location.path), "load_id") == [
        "a/b=*",
        "c",
    ]


def test_failed_write_is_not_committed(spark, location):
    table = LoadTable(location, SCHEMA)
    value = F.when(F.col("id") == 7, F.raise_error("made-up failure")).otherwise(0)
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            spark.range(8).select(F.col("id").alias("key"), value.alias("value")), "a"
        )
    assert not table.has("a")
    assert table.read().isEmpty()


def test_upserts_and_deletes_persist_across_compactions_and_restarts(
    spark, location, monkeypatch
):
    monkeypatch.setattr(VersionedTable, "FAN_IN", 2)
    table, expected = UpsertTable(location, SCHEMA, ["key"], sorted_by="key"), {}
    for version in range(1, 10):
        if version == 4:
            table = UpsertTable(location, SCHEMA, ["key"])
        upserts, deleted_key = {version % 4: version, None: -version}, (version + 2) % 4
        with settings(spark, {MAX_READ_SECONDS_CONF: "0"}):
            for _ in range(2):
                table.upsert(
                    create_key_value_df(spark, upserts),
                    version,
                    create_key_value_df(spark, {deleted_key: None}),
                )
        expected = {
            key: value
            for key, value in {**expected, **upserts}.items()
            if key != deleted_key
        }
        assert dict(table.read().collect()) == expected

    assert len(table.read().inputFiles()) < 9
    assert {"1-1", "1-2", "3-3"} <= set(
        location.names()
    ), "an earlier run's folders must stay"
    assert "5-5" not in location.names()


def test_snapshot_remains_readable_after_multiple_compactions(
    spark, location, monkeypatch
):
    monkeypatch.setattr(VersionedTable, "FAN_IN", 2)
    table = VersionedTable(location, SCHEMA)
    table.append(create_key_value_df(spark, {0: 0}), 1)
    snapshot_df = table.read()
    for key in range(1, 8):
        table.append(create_key_value_df(spark, {key: key}), key + 1)
    assert dict(snapshot_df.collect()) == {0: 0}
    assert dict(table.read().collect()) == {key: key for key in range(8)}


def test_insert_absent_does_not_update_existing_rows(spark, location):
    table = Dimension(location, SCHEMA)
    assert table.insert_absent(create_key_value_df(spark, {1: None, 2: 2}), "a") == 2
    snapshot_df = table.read()
    assert table.insert_absent(create_key_value_df(spark, {1: 9, 3: 3}), "b") == 1
    dir_names = location.names()
    assert table.insert_absent(create_key_value_df(spark, {1: 9, 3: 9}), "c") == 0
    assert location.names() == dir_names
    assert dict(table.read().collect()) == {1: None, 2: 2, 3: 3}
    assert dict(snapshot_df.collect()) == {1: None, 2: 2}


def test_key_index_limits_files_read_and_is_invalidated_by_delete(
    spark, location, monkeypatch
):
    monkeypatch.setattr(Dimension, "LOOSE_PARTS", 2)
    monkeypatch.setattr(VersionedTable, "FAN_IN", 2)
    table = Dimension(location, SCHEMA)
    for num_keys in range(1, 10):
        assert (
            table.insert_absent(
                create_key_value_df(spark, dict.fromkeys(range(num_keys)))
            )
            == 1
        )
    assert (
        len({os.path.dirname(file) for file in table._keys_up_to(9).inputFiles()}) == 2
    )

    with Rewriter(table) as rewriter:
        rewriter.delete(F.col("key"), spark.range(2))
    assert KEY_INDEX not in location.names()
    assert table.insert_absent(create_key_value_df(spark, dict.fromkeys(range(9)))) == 2
    assert collect_column(table.read(), "key") == list(range(9))


def test_updates_and_compaction_preserve_load_id(spark, location):
    table = Dimension(location, SCHEMA)
    for key in range(3):
        table.insert_absent(create_key_value_df(spark, {key: key}), f"load {key}")
    with Rewriter(table) as rewriter:
        assert (
            rewriter.update(F.col("key"), create_key_value_df(spark, {1: None, 7: 7}))
            == 1
        )
    assert (table.compact(), table.compact()) == (3, 1)
    stored_df = spark.read.parquet(location.path).drop("part")
    assert collect_tuples(stored_df, "key") == [
        (0, 0, "load 0"),
        (1, None, "load 1"),
        (2, 2, "load 2"),
    ]


@pytest.mark.parametrize("renames", range(2, 8))
def test_interrupted_rewrite_is_atomic(spark, location, monkeypatch, renames):
    table = LoadTable(location, SCHEMA)
    for load_id, values in {"día 1/%": {1: 1, 2: 2}, "b": {3: 3}, "c": {4: 4}}.items():
        table.append(create_key_value_df(spark, values), load_id)
    original_file_times = table.folder("c").file_times()
    with stopping_after(monkeypatch, Location, "move_to", renames), Rewriter(
        table
    ) as rewriter:
        rewriter.delete(F.col("key"), spark.range(2, 4))
    finish_rewrite(table)
    assert collect_column(table.read(), "key") == (
        [1, 2, 3, 4] if renames == 2 else [1, 4]
    )
    assert table.has("b") and table.folder("c").file_times() == original_file_times


def test_large_insert_writes_files_with_disjoint_key_ranges(cluster_like, location):
    table = Dimension(location, columns(key=BIGINT))
    table.insert_absent(cluster_like.range(400).toDF("key").repartition(4, "key"))
    files = [
        pq.read_table(urlparse(uri).path) for uri in sorted(table.read().inputFiles())
    ]
    assert len(files) > 3
    assert [key for file in files for key in file["key"].to_pylist()] == [*range(400)]


def test_sparse_key_lookup_scans_small_fraction_of_large_dimension(spark, location):
    table = Dimension(location, columns(key=BIGINT))
    num_keys = 10_000_000
    table.insert_absent(
        spark.range(num_keys, numPartitions=1).select((F.col("id") * 7).alias("key"))
    )
    batch_df = spark.range(1_000).select(
        F.pmod(F.xxhash64("id"), F.lit(7 * num_keys)).alias("key")
    )
    filtered_df = prefilter_by_keys(table.read(), batch_df, "key")
    assert sorted(filtered_df.collect()) == sorted(
        batch_df.filter("key % 7 = 0").collect()
    )
    assert count_scanned_rows(filtered_df) < 0.06 * num_keys


def test_writer_lock_enforces_mutual_exclusion(location):
    active_writers, writer_counts = [], []

    def write(_):
        with WriterLock(location):
            active_writers.append(1)
            time.sleep(0.02)
            writer_counts.append(len(active_writers))
            active_writers.pop()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(12)))
    assert writer_counts == [1] * 12


def test_crashed_writer_lease_expires(location, tmp_path):
    lock_file = tmp_path / "table" / "_locks" / "crashed"
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (time.time() - 3_600,) * 2)
    with WriterLock(location) as lock:
        lock.confirm()
    assert lock_file.exists()


def test_slow_writer_retains_lock(spark, location):
    order = []

    def acquire_lock():
        with WriterLock(location):
            order.append("second")

    with settings(spark, {LEASE_SECONDS_CONF: "2"}), ThreadPoolExecutor(1) as pool:
        with WriterLock(location) as lock:
            future = pool.submit(acquire_lock)
            time.sleep(3)
            lock.confirm()
            order.append("first")
        future.result()
    assert order == ["first", "second"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_last_name_handles_glob_characters_in_directory_path(spark, tmp_path):
    directory = Location(spark, str(tmp_path / "a [1] {x}*"))
    assert directory.last_name("n*") is None
    for name in ("n3", "n9", "n1", "z", "n5"):
        (directory / name).write_bytes()
    assert (directory.last_name("n*"), directory.last_name("m*")) == ("n9", None)
