"""Tests for CSV loads into both star schema backends. The malformed input is synthetic."""

import gzip
import os
import shutil
import uuid
from datetime import date, datetime

import pytest
from cartwheel.plans import batch
from cartwheel.plans.batch import load_csv, reload_minute_times
from cartwheel.plans.messages import load_messages
from cartwheel.schemas import (
    EVENT_FIELDS,
    FACTS,
    REJECTED_ROWS,
)
from cartwheel.session import settings
from cartwheel.sources import blocks, dataset
from cartwheel.sources.csv import InvalidHeaderError, scan_csv
from cartwheel.sources.star import ParquetStar
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_column,
    connect_duckdb,
    make_export_row,
    create_facts_df,
    get_query_plan,
    collect_records,
    stopping_after,
    collect_tuples,
    write_csv,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "9k",
    "spark.sql.files.openCostInBytes": "1",
}


def stop(*_):
    raise SimulatedCrash


def test_load_is_deterministic_after_cache_loss(spark, odd, tmp_path, monkeypatch):
    """Losing an executor drops its cached blocks, forcing Spark to recompute them."""
    rows = (
        connect_duckdb(odd)
        .sql("FROM csv_events ORDER BY row_seq")
        .to_arrow_table()
        .to_pylist()
    )
    path = write_csv(tmp_path / "in.csv", rows)
    baseline_star, cache_loss_star = (
        ParquetStar(spark, str(tmp_path / name)) for name in ("calm", "shaken")
    )
    append_facts = cache_loss_star.append_facts

    def evict_cache_and_append(*args):
        block_manager_master = spark._jsc.sc().env().blockManager().master()
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        append_facts(*args)

    monkeypatch.setattr(cache_loss_star, "append_facts", evict_cache_and_append)
    with settings(spark, SMALL_SPLITS_CONF):
        for star in (baseline_star, cache_loss_star):
            load_csv(path, star)
            load_messages(dataset.messages(spark, odd), star, "topic")
    assert_same_rows(cache_loss_star.read(FACTS), baseline_star.read(FACTS).toArrow())


def test_ids_continue_after_imported_facts(spark, tmp_path):
    star = ParquetStar(spark, str(tmp_path / "star"))
    star.import_table(FACTS, create_facts_df(spark, {"evento_id": 2**40}))
    load_csv(write_csv(tmp_path / "in.csv", [make_export_row()]), star)
    star.register_views()
    assert collect_column(spark.sql(f"SELECT * FROM {FACTS}"), "evento_id") == [
        2**40,
        2**40 + 1,
    ]


def test_reused_file_name_with_new_content_is_loaded(spark, tmp_path):
    star = ParquetStar(spark, str(tmp_path / "star"))
    for count in (1, 2):
        path = write_csv(tmp_path / "in.csv", [make_export_row()] * count)
        assert load_csv(path, star).facts_added == count


def test_digest_depends_on_every_byte_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "DIGEST_BLOCK_BYTES", 8)
    # The invalid UTF-8 bytes are synthetic.
    bodies = [
        b"a\nb\nb\na\n",
        b"b\na\na\nb\n",
        b"a\r\nb\n",
        b"a\nb\r\n",
        b"\xfe",
        b"\xff",
    ]
    contents = [b"x\n" * 9 + body for body in bodies]
    contents += [bodies[0] + bodies[1], bodies[1] + bodies[0]]
    for index, content in enumerate(contents * 2):
        (tmp_path / f"{index:02d}").write_bytes(content)
    digests = collect_column(
        blocks.compute_file_digests(spark, [str(tmp_path)]), "digest", order="file_name"
    )
    assert digests[:8] == digests[8:] and len(set(digests)) == 8
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3"}):
        assert (
            collect_column(
                blocks.compute_file_digests(spark, [str(tmp_path / "00")]), "digest"
            )
            == digests[:1]
        )
    # Existing star schemas identify loaded files by digest, so the algorithm must not change.
    assert digests[0] == "26-77771F60781AD7EF-3C3CC24BBEABDD9F"


def test_trust_stamps_skips_reading_loaded_files(spark, tmp_path, monkeypatch):
    star = ParquetStar(spark, str(tmp_path / "star"))
    folder = tmp_path / "in"
    os.utime(write_csv(folder / "a.csv", [make_export_row()]), (1_000, 1_000))
    load_csv(str(folder), star)
    # Corrupt the file but keep its name, size and mtime, so rereading it would fail the load.
    (folder / "a.csv").write_bytes(b"?" * os.path.getsize(folder / "a.csv"))
    os.utime(folder / "a.csv", (1_000, 1_000))
    write_csv(folder / "b {1}.csv", [make_export_row()] * 2)
    with stopping_after(monkeypatch, ParquetStar, "append_facts"):
        load_csv(str(folder), star, trust_stamps=True)
    assert load_csv(str(folder), star, trust_stamps=True).facts_added == 2
    assert load_csv(str(folder), star, trust_stamps=True).already_loaded


def test_load_fails_on_concurrent_file_modification(spark, tmp_path, monkeypatch):
    star = ParquetStar(spark, str(tmp_path / "star"))
    check_rows = batch.check_rows

    def modify_file_and_check_rows(*args):
        os.utime(
            write_csv(tmp_path / "in.csv", [make_export_row(price="2")]), (1_000, 1_000)
        )
        return check_rows(*args)

    monkeypatch.setattr(batch, "check_rows", modify_file_and_check_rows)
    with pytest.raises(OSError, match="changed while being read"):
        load_csv(write_csv(tmp_path / "in.csv", [make_export_row(price="1")]), star)
    assert load_csv(str(tmp_path / "in.csv"), star).facts_added == 1
    assert collect_column(star.read(FACTS), "price") == [2]


def test_large_folder_is_split_into_loads_in_file_name_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch, "LOAD_BYTES_PER_CORE", 1)
    for price in (2, 1):
        write_csv(tmp_path / "in" / f"{price}.csv", [make_export_row(price=str(price))])
    star = ParquetStar(spark, str(tmp_path / "star"))
    assert len(load_csv(str(tmp_path / "in"), star).load_id.split()) == 2
    assert collect_column(star.read(FACTS), "price", order="evento_id") == [1, 2]


def test_load_ids_do_not_collide_with_internal_names(spark, tmp_path):
    star = ParquetStar(spark, str(tmp_path / "star"))
    star.create()
    star.import_table(FACTS, create_facts_df(spark, {}))
    path = write_csv(tmp_path / "in.csv", [make_export_row()])
    for load_id in ("schema", "@schema", "import"):
        assert load_csv(path, star, load_id).facts_added == 1
    with pytest.raises(ValueError, match="has facts already"):
        star.import_table(FACTS, create_facts_df(spark, {}))
    assert star.read(FACTS).count() == 4


def test_row_split_by_embedded_newline_is_quarantined(spark, tmp_path):
    rows = [
        make_export_row(user_session="ab\ncd"),
        make_export_row(brand='a,"b"', user_session='"'),
    ]
    star = ParquetStar(spark, str(tmp_path / "star"))
    load_csv(write_csv(tmp_path / "in.csv", rows), star)
    assert collect_column(star.read(FACTS), "user_session") == ['"']
    assert collect_column(star.quarantine[REJECTED_ROWS].read(), "reason") == [
        "no_type",
        "open_quote",
    ]


def test_scan_reads_headers_of_large_files(spark, tmp_path):
    row = make_export_row(user_session="s" * 2_000)
    write_csv(tmp_path / "large.csv", [row] * 1_000, EVENT_FIELDS[::-1])
    write_csv(tmp_path / "small.csv", [row])
    gzip_bytes = gzip.compress((tmp_path / "large.csv").read_bytes(), compresslevel=0)
    (tmp_path / "large 100%.csv.gz").write_bytes(gzip_bytes)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        counts_df = (
            scan_csv(spark, str(tmp_path)).all_rows().groupBy(*EVENT_FIELDS).count()
        )
        assert collect_tuples(counts_df) == [(*row.values(), 2_001)]


def test_invalid_header_fails_load_before_any_write(spark, tmp_path):
    write_csv(tmp_path / "in" / "good.csv", [make_export_row()])
    write_csv(tmp_path / "in" / "bad.csv", [make_export_row()], EVENT_FIELDS[:-1])
    with pytest.raises(
        InvalidHeaderError, match="bad.csv: the header lacks user_session"
    ):
        load_csv(str(tmp_path / "in"), ParquetStar(spark, str(tmp_path / "star")))
    assert not (tmp_path / "star").exists()


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    row = make_export_row(brand=' a, "b" \\')
    write_csv(tmp_path / "plain [1] 100%.csv", [row])
    reordered_header = ["x", *(field.upper() for field in reversed(EVENT_FIELDS)), "x"]
    write_csv(tmp_path / "sub" / "turned.csv", [row], reordered_header)
    write_csv(tmp_path / "twice.csv", [row], [*EVENT_FIELDS, "Price"])
    (tmp_path / "nothing.csv").touch()
    header = ",".join(EVENT_FIELDS)
    lines = ["\ufeff" + header, "", '#short,""', header, "1,2,3,4,5,6,7,8,9,unused"]
    (tmp_path / "ragged.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))

    scan = scan_csv(spark, str(tmp_path))
    assert sorted(path.rpartition("/")[2] for path in scan.unusable) == [
        "nothing.csv",
        "twice.csv",
    ]
    ragged_rows = [("#short", *[None] * 8), EVENT_FIELDS, tuple("123456789")]
    actual = collect_tuples(scan.rows.select(*EVENT_FIELDS))
    assert sorted(actual) == sorted([tuple(row.values())] * 2 + ragged_rows)


def test_multi_line_option_preserves_quoted_newlines(spark, tmp_path):
    row = make_export_row(user_session="a\nb", event_time="2025-04-01T10:15Z")
    path = write_csv(tmp_path / "in.csv", [row])
    star = ParquetStar(spark, str(tmp_path / "star"))
    load_csv(path, star, multi_line=True, repair_minutes=True)
    (fact,) = collect_records(star.read(FACTS))
    assert (fact["user_session"], fact["event_time"]) == (
        "a\nb",
        datetime(2025, 4, 1, 10, 15),
    )


def test_load_caches_input_and_does_not_shuffle_facts(spark, tmp_path, monkeypatch):
    star = ParquetStar(spark, str(tmp_path / "star"))
    plans = []

    def capture_plan(facts, *_):
        plans.append(get_query_plan(facts, "simple"))

    monkeypatch.setattr(star, "append_facts", capture_plan)
    load_csv(write_csv(tmp_path / "in.csv", [make_export_row()]), star)
    assert "InMemoryTableScan" in plans[0]
    assert (
        "Exchange hashpartitioning" not in plans[0] and "Exchange range" not in plans[0]
    )
