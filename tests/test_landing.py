"""Tests for the landing folder watcher. The malformed files are synthetic."""

import threading
import time
from pathlib import Path

import pytest

from cartwheel.schemas import EVENT_FIELDS, FACTS
from cartwheel.sources.csv import InvalidHeaderError
from cartwheel.sources.files import Location, make_archive_policy
from cartwheel.sources.star import ParquetStar
from cartwheel.streaming.landing import LandingFolder
from tests.support import collect_column, make_export_row, write_csv

FILE_NAME = "shop.csv"


@pytest.fixture
def star(spark, tmp_path) -> ParquetStar:
    return ParquetStar(spark, str(tmp_path / "star"))


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "landing"


def poll(
    folder: Path, star, pattern: str = FILE_NAME, settle_seconds: float = 0, **options
):
    archive_policy = make_archive_policy(f"{folder}-archive")
    return LandingFolder(
        str(folder), pattern, star, archive_policy, settle_seconds, **options
    ).poll()


def test_reused_file_name_is_loaded_and_failures_do_not_block_later_loads(folder, star):
    ignored_paths = [
        folder / name for name in ("Shop.csv", "shop.csv.tmp", "archive/shop.csv")
    ]
    for ignored_path in ignored_paths:
        write_csv(ignored_path, [make_export_row(user_id="99")])

    write_csv(
        folder / FILE_NAME, [make_export_row(user_id="1"), make_export_row(user_id="x")]
    )
    (loaded,) = poll(folder, star)
    write_csv(folder / FILE_NAME, [make_export_row(user_id="2")], EVENT_FIELDS[1:])
    (failed,) = poll(folder, star)
    write_csv(folder / FILE_NAME, [make_export_row(user_id="3")], EVENT_FIELDS[::-1])
    poll(folder, star)

    assert (loaded.report.facts_added, loaded.report.rows_rejected) == (1, 1)
    assert isinstance(failed.error, InvalidHeaderError)
    assert collect_column(star.read(FACTS), "user_id") == [1, 3]
    assert not (folder / FILE_NAME).exists()
    assert all(
        path.exists() for path in [*ignored_paths, Path(loaded.path), Path(failed.path)]
    )
    assert {path for path in folder.rglob("*") if path.is_file()} == {
        *ignored_paths,
        Path(failed.path),
    }
    assert poll(folder, star) == []


def test_watcher_supports_multi_line_option(folder, star):
    write_csv(folder / FILE_NAME, [make_export_row(user_session="ab\ncd")])
    poll(folder, star, multi_line=True)
    assert collect_column(star.read(FACTS), "user_session") == ["ab\ncd"]


def test_corrupt_file_does_not_affect_other_files(folder, star):
    write_csv(folder / "b.csv", [make_export_row()])
    (folder / "a.csv.gz").write_bytes(b"not gzip")
    results = poll(folder, star, "*.csv*")
    assert sorted(result.error is None for result in results) == [False, True]


def test_restart_does_not_reload_file(folder, star, monkeypatch):
    write_csv(folder / FILE_NAME, [make_export_row()])
    move_to = Location.move_to

    def interrupt_before_archiving(self, target):
        if "landing-archive" in target.path:
            raise KeyboardInterrupt
        move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_before_archiving)
        poll(folder, star)
    (result,) = poll(folder, star)
    assert result.report.already_loaded
    assert star.read(FACTS).count() == 1


def test_poll_skips_recently_modified_file(folder, star):
    write_csv(folder / FILE_NAME, [make_export_row()])
    assert poll(folder, star, settle_seconds=600) == []
    assert (folder / FILE_NAME).exists()


def test_watcher_loads_file_added_after_start(folder, star):
    stop_event = threading.Event()
    archive = folder.with_name("archive")
    landing = LandingFolder(
        str(folder),
        FILE_NAME,
        star,
        make_archive_policy(str(archive)),
        settle_seconds=0.3,
    )
    watcher = threading.Thread(target=landing.watch, args=(stop_event, 0.1))
    watcher.start()
    try:
        write_csv(folder / FILE_NAME, [make_export_row()])
        deadline = time.monotonic() + 120
        while not archive.exists() and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        stop_event.set()
        watcher.join()
    assert star.read(FACTS).count() == 1
