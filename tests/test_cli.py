"""End-to-end CLI tests, from file and message ingestion to reporting."""

import uuid

from cartwheel.catalog import QUERIES
from cartwheel.cli import main
from cartwheel.sources.topic import FolderTopic
from tests.support import (
    collect_column,
    make_export_row,
    create_messages_df,
    make_payload,
    write_csv,
)


def test_end_to_end_workflow(spark, tmp_path, capsys):
    star, topic, replay_topic, landing = (
        tmp_path / name for name in "star topic again landing".split()
    )
    csv_path = write_csv(
        tmp_path / "export.csv",
        [make_export_row(brand=None), make_export_row(brand="Late")],
    )
    write_csv(
        tmp_path / "landing" / "shop.csv", [make_export_row(event_type="purchase")]
    )
    payloads = [
        make_payload(event_time=f"2025-03-11 09:00:{n:02d}", user_id=n)
        for n in range(20)
    ]
    FolderTopic(spark, str(topic)).append(create_messages_df(spark, payloads))

    for command in (
        f"create --star {star}",
        f"preview {csv_path}",
        f"load {csv_path} --star {star} --load-id monday",
        f"recover monday --star {star}",
        f"history {star}",
        f"watch {landing} shop.csv --star {star} --archive {tmp_path}/old --once --settle 0",
        f"consume --star {star} --topic {topic} --checkpoint {tmp_path}/position --once",
        f"repair {star} --harmonize --orphans --fill-from {csv_path} --compact",
        f"load {csv_path} --star {star} --load-id again --multi-line --split-bytes 99",
        f"undo --star {star} again",
        f"consume --star {star} --topic {topic} --checkpoint {tmp_path}/p --by-arrival --once",
        f"mend {star} --topic {topic}",
        f"erase --star {star} --since 2025-01-01 --archive {tmp_path}/old",
        f"expose {star} a_day",
        f"convert {csv_path} {tmp_path}/records",
        f"export {star} {tmp_path}/wide --wide",
        f"publish --star {star} --topic {replay_topic}",
        f"live hourly_sales {tmp_path}/live --topic {replay_topic} --once --output {tmp_path}/hours",
        f"run daily_kpis {star} --output {tmp_path}/kpis",
        f"run user_rfm_scores {star} --date 2025-03-11",
    ):
        assert main(command.split()) == 0, command

    assert "1 products filled" in capsys.readouterr().out
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/kpis"), "events", order="event_date"
    ) == [3, 20]
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/hours"), "events", order="hour_start"
    ) == [3, 20]


def test_mend_repair_and_erase_commands_work_over_jdbc(spark, tmp_path, capsys):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    topic = tmp_path / "topic"
    star_args = f"{url} --quarantine {tmp_path}/refused"
    payloads = [make_payload(user_id=1, brand=""), make_payload(user_id=2)]
    FolderTopic(spark, str(topic)).append(create_messages_df(spark, payloads))
    spark.range(2, 4).toDF("user_id").write.parquet(f"{tmp_path}/requests")
    assert main(f"mend {star_args} --topic {topic}".split()) == 1

    for command in (
        f"create --star {star_args}",
        f"mend {star_args} --topic {topic}",
        f"repair {star_args} --harmonize --orphans",
        f"erase --star {star_args} --users {tmp_path}/requests --archive {tmp_path}/old",
        f"history {star_args} --output {tmp_path}/loads",
    ):
        assert main(command.split()) == 0, command

    output = capsys.readouterr().out
    assert (
        "1 products harmonized" in output
        and "users_removed=1, facts_cleared=1" in output
    )
    assert collect_column(spark.read.parquet(f"{tmp_path}/loads"), "facts") == [2]


def test_erase_fails_on_missing_star_directory(spark, tmp_path, capsys):
    assert (
        main(
            f"erase --star {tmp_path}/a --since 2025-01-01 --archive {tmp_path}/b".split()
        )
        == 1
    )
    assert "holds no star" in capsys.readouterr().err


def test_failed_load_reports_error(spark, tmp_path, capsys):
    csv_path = write_csv(tmp_path / "export.csv", [], ["event_time"])
    assert main(["load", csv_path, "--star", str(tmp_path / "star")]) == 1
    assert "the header lacks event_type" in capsys.readouterr().err


def test_list_shows_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(QUERIES) <= set(descriptions)
