"""Tests for CSV files with quoted line breaks split at arbitrary offsets, using synthetic edge cases."""

import csv
import random

import pytest

from cartwheel.plans.batch import import_csv, load_csv
from cartwheel.schemas import EVENT_FIELDS, FACTS
from cartwheel.session import settings
from cartwheel.sources import quoted
from cartwheel.sources.csv import scan_csv
from cartwheel.sources.quoted import StrayQuoteError
from cartwheel.sources.star import ParquetStar
from tests.support import (
    collect_column,
    make_export_row,
    get_query_plan,
    count_shuffled_rows,
    collect_tuples,
    write_csv,
)

HEADER = ",".join(EVENT_FIELDS)
FRAGMENTS = [
    "a",
    "é",
    "😀",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n",
    "\r\n",
    "\\",
    "#",
    "\0",
    f"\n{HEADER}\n",
]


@pytest.mark.parametrize(
    "split_bytes, line_end", [(61, "\n"), (700, "\r\n"), (2**26, "\n")]
)
def test_import_preserves_record_content_and_order(
    cluster_like, tmp_path, split_bytes, line_end
):
    rng = random.Random(split_bytes)
    column_names = ["extra", *reversed(EVENT_FIELDS)]
    rows = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(3))) for _ in column_names]
        for _ in range(25)
    ]
    rows += [
        rows[0],
        [""] * 10,
        ["plain,line\n" * 40] + ["x"] * 9,
        ["\n" * 130] * 2 + ["x"] * 8,
    ]
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [column_names, *rows[:9], [], *rows[9:]]
        )
    df = import_csv(
        cluster_like, str(tmp_path / "in.csv"), str(tmp_path / "out"), split_bytes
    )
    assert collect_tuples(df, "record_no") == [
        (record_no, *(value or None for value in reversed(row[1:])))
        for record_no, row in enumerate(rows, start=1)
    ]


def test_single_file_is_split_across_tasks(spark, tmp_path):
    sessions = [f"line\n{n}" for n in range(200)]
    path = write_csv(
        tmp_path / "in.csv",
        [make_export_row(user_session=session) for session in sessions],
    )
    df = scan_csv(spark, path, multi_line=True, split_bytes=2_000).rows
    assert max(df.rdd.glom().map(len).collect()) < 30
    star = ParquetStar(spark, str(tmp_path / "star"))
    load_csv(path, star, multi_line=True, split_bytes=2_000)
    assert (
        collect_column(star.read(FACTS), "user_session", order="evento_id") == sessions
    )


@pytest.mark.parametrize(
    "lines, error, message",
    [
        (['a,"b', "c"], StrayQuoteError, "not closed"),
        (['a,"b', *["c" * 50] * 9, 'd"'], StrayQuoteError, "not closed"),
        (['5" disk,a', '3" disk,b'], Exception, "stray quote"),
    ],
)
def test_stray_quote_raises_instead_of_merging_records(
    spark, tmp_path, monkeypatch, lines, error, message
):
    monkeypatch.setattr(quoted, "LONGEST_VALUE_BYTES", 100)
    (tmp_path / "in.csv").write_text("\n".join([HEADER, *lines]))
    with pytest.raises(error, match=message):
        import_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), 100)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_line_records_are_not_shuffled(spark, tmp_path, line_end):
    rows = [[str(n), 'a "b", c', "", *"defghi"] for n in range(40)]
    path = str(tmp_path / "in.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [EVENT_FIELDS, *rows, [], rows[0]]
        )
    assert "Exchange" not in get_query_plan(
        scan_csv(spark, path, True, 200).rows, "simple"
    )
    assert collect_tuples(
        import_csv(spark, path, str(tmp_path / "out"), 200), "record_no"
    ) == [
        (record_no, *(value or None for value in row))
        for record_no, row in enumerate([*rows, rows[0]], start=1)
    ]


def test_only_records_crossing_block_boundaries_are_shuffled(cluster_like, tmp_path):
    sessions = [f"one\ntwo\n{n}" for n in range(600)]
    path = write_csv(
        tmp_path / "in.csv",
        [make_export_row(user_session=session) for session in sessions],
    )
    df = scan_csv(cluster_like, path, multi_line=True, split_bytes=10_000).rows
    sorted_rows = sorted(df.collect(), key=lambda row: row.split_start)
    assert [row.user_session for row in sorted_rows] == sessions
    assert (
        0
        < count_shuffled_rows(df)
        <= 3 * ((tmp_path / "in.csv").stat().st_size // 10_000)
    )


@pytest.mark.parametrize("batch_lines", [1, 4])
def test_multi_file_import_preserves_records_spanning_arrow_batches(
    spark, tmp_path, batch_lines
):
    sessions = [f"{n}" + "\n." * (n % 12) for n in range(60)]
    (tmp_path / "in").mkdir()
    for file_name, file_sessions in {
        "a.csv": sessions[:25],
        "b.csv": sessions[25:],
    }.items():
        write_csv(
            tmp_path / "in" / file_name,
            [make_export_row(user_session=session) for session in file_sessions],
        )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)}
    ):
        df = import_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), 900)
    assert collect_column(df, "user_session", order="record_no") == sessions


def test_unsplittable_files_use_one_task_per_file(spark, tmp_path):
    sessions = [
        f"line\n{n}" for n in range(2 * spark.sparkContext.defaultParallelism + 1)
    ]
    for index, session in enumerate(sessions):
        write_csv(
            tmp_path / f"{index:04d}.csv", [make_export_row(user_session=session)]
        )
    df = scan_csv(spark, str(tmp_path), multi_line=True).rows
    assert max(df.rdd.glom().map(len).collect()) == 1
    assert collect_column(df, "user_session", order="file_name") == sessions
