"""Tests for large CSV loads, which hash and parse files in one pass. Malformed input is synthetic."""

import gzip
import os
import shutil

import pytest

from cartwheel.plans import batch
from cartwheel.plans.batch import load_csv
from cartwheel.schemas import EVENT_FIELDS, FACTS, REJECTED_ROWS
from cartwheel.sources import blocks
from cartwheel.sources.star import ParquetStar
from tests.support import (
    collect_column,
    make_export_row,
    collect_star_rows,
    stopping_after,
    collect_tuples,
    write_csv,
)


@pytest.fixture
def star(spark, tmp_path) -> ParquetStar:
    return ParquetStar(spark, str(tmp_path / "star"))


def get_bytes_read(spark) -> int:
    counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(counter.getBytesRead() for counter in counters)


def test_one_pass_load_matches_two_pass_load(spark, star, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    header = ",".join(EVENT_FIELDS).encode()
    rows = [
        make_export_row(price=str(n), brand='a, "b"', product_id=str(n % 7))
        for n in range(150)
    ]
    write_csv(input_dir / "turned [1] 100%.csv", rows, EVENT_FIELDS[::-1])
    line = ",".join(make_export_row().values()).encode()
    lines = [
        b"",
        b" \t",
        b" " + line + b" ",
        line + b"\r" + line,
        line + b"\xff",
        b'"open',
        header,
    ]
    (input_dir / "dirty.csv").write_bytes(
        b"\n".join([b"\xef\xbb\xbf" + header, *lines])
    )
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(b"\r\n".join([header, *lines]))
    )
    (input_dir / "returns.csv").write_bytes(b"\r".join([header, *lines]))
    (input_dir / "no rows.csv").write_bytes(header)
    monkeypatch.setattr(blocks, "DIGEST_BLOCK_BYTES", 500)
    two_pass_star = ParquetStar(spark, str(tmp_path / "plain"))
    expected = load_csv(str(input_dir), two_pass_star)

    monkeypatch.setattr(batch, "ONE_PASS_BYTES", 1)
    assert load_csv(str(input_dir), star) == expected
    assert (expected.facts_added, expected.rows_rejected) == (162, 6)
    assert collect_star_rows(star) == collect_star_rows(two_pass_star)
    for get_table in (
        lambda store: store.files,
        lambda store: store.quarantine[REJECTED_ROWS],
    ):
        actual_rows, expected_rows = (
            sorted(collect_tuples(get_table(store).read()), key=str)
            for store in (star, two_pass_star)
        )
        assert actual_rows == expected_rows


def test_new_and_already_loaded_files_are_read_once(spark, star, tmp_path, monkeypatch):
    monkeypatch.setattr(batch, "ONE_PASS_BYTES", 1)
    path = write_csv(
        tmp_path / "in.csv", [make_export_row(user_session="s" * 2_000)] * 3_000
    )
    for expected_count in (3_000, 0):
        bytes_before = get_bytes_read(spark)
        assert load_csv(path, star).facts_added == expected_count
        assert 1 <= (get_bytes_read(spark) - bytes_before) / os.path.getsize(path) < 1.1


def test_same_size_files_are_deduplicated_by_content(star, tmp_path, monkeypatch):
    monkeypatch.setattr(batch, "ONE_PASS_BYTES", 1)
    input_dir = tmp_path / "in"
    shutil.copy(
        write_csv(input_dir / "a.csv", [make_export_row(price="1")]),
        input_dir / "copy.csv",
    )
    write_csv(input_dir / "b.csv", [make_export_row(price="20")])
    with stopping_after(monkeypatch, ParquetStar, "append_facts"):
        load_csv(str(input_dir), star)

    os.rename(input_dir / "b.csv", input_dir / "renamed.csv")
    write_csv(input_dir / "b.csv", [make_export_row(price="30")])
    load_csv(str(input_dir), star)
    assert collect_column(star.read(FACTS), "price", order="evento_id") == [1, 20, 30]
