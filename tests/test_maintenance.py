"""Tests for the persisted output and idempotency of table repairs and rewrites."""

from datetime import timedelta
from math import ceil

import pytest

from cartwheel.catalog import QUERIES
from cartwheel.maintenance import dimensions, facts
from cartwheel.maintenance.summary import DailySummary
from cartwheel.plans.batch import valid_rows
from cartwheel.quality.keys import find_foreign_key_violations
from cartwheel.schemas import FACTS, PRODUCTS, STAR_SCHEMAS, USERS
from cartwheel.sources import dataset
from cartwheel.sources.files import Location
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    connect_duckdb,
    create_facts_df,
    collect_records,
)


@pytest.fixture
def star(spark, odd):
    return dataset.create_scratch_star(spark, odd, *STAR_SCHEMAS)


def test_harmonize_products_is_idempotent(star):
    harmonized_df = dimensions.harmonize_products(star).drop("changed")
    assert collect_records(star.read(PRODUCTS), "product_id") == collect_records(
        harmonized_df, "product_id"
    )
    assert dimensions.harmonize_products(star).filter("changed").isEmpty()


def test_backfill_leaves_other_rows_unchanged(spark, odd, star):
    events = valid_rows(dataset.read_export_rows(spark, odd))
    before = collect_records(star.read(PRODUCTS), "product_id")
    backfilled_ids = collect_column(
        dimensions.backfill_product_attributes(star, events, "row_seq"), "product_id"
    )
    after = collect_records(star.read(PRODUCTS), "product_id")
    changed_ids = [
        new["product_id"] for old, new in zip(before, after, strict=True) if old != new
    ]
    assert changed_ids == backfilled_ids != []
    assert dimensions.backfill_product_attributes(star, events, "row_seq").isEmpty()


def test_placeholders_restore_referential_integrity(star):
    assert not dimensions.repair_orphans(star).isEmpty()
    repaired_dimensions = {name: star.read(name) for name in (PRODUCTS, USERS)}
    assert find_foreign_key_violations(star.read(FACTS), repaired_dimensions).isEmpty()
    assert dimensions.repair_orphans(star).isEmpty()


def test_deduplicate_facts_is_idempotent(spark, odd):
    deduplicated_df = facts.deduplicate_facts(dataset.facts(spark, odd))
    assert set(collect_column(facts.deduplicate_facts(deduplicated_df), "copies")) == {
        1
    }


@pytest.mark.parametrize("file_rows", [40, 200])
def test_compaction_limits_file_size_and_count_and_preserves_facts(
    spark, odd, tmp_path, file_rows
):
    source_df = dataset.facts(spark, odd)
    export = facts.compact(source_df, str(tmp_path), file_rows)
    assert collect_records(
        export.read().drop("event_date"), "evento_id"
    ) == collect_records(source_df, "evento_id")
    for partition_stats in collect_records(facts.get_daily_partition_stats(export)):
        assert partition_stats["largest_file"] <= file_rows
        assert partition_stats["files"] <= 2 * ceil(
            partition_stats["facts"] / file_rows
        )


def test_compaction_report_matches_source_aggregates(spark, shop):
    expected = connect_duckdb(shop).sql("""
        SELECT event_time::DATE AS event_date, count(*) AS facts, min(evento_id) AS first_id,
            max(evento_id) AS last_id, coalesce(sum(price), 0) AS price_sum, 1 AS files,
            count(*) AS largest_file
        FROM fact_eventos GROUP BY ALL
        """)
    assert_same_rows(
        QUERIES["compact_fact_table"](spark, shop), expected.to_arrow_table()
    )


def test_rerun_overwrites_export(spark, odd, tmp_path):
    products = dataset.products(spark, odd)
    facts.export_wide_events(
        create_facts_df(spark, {}, {"event_time": None}), products, str(tmp_path)
    )
    export = facts.export_wide_events(
        create_facts_df(spark, {"evento_id": 9}), products, str(tmp_path)
    )
    assert collect_column(export.read(), "evento_id") == [9]
    assert Location(spark, export.current_path()).names() == [
        "_SUCCESS",
        "event_date=2025-03-10",
    ]


def test_incremental_refresh_writes_only_affected_dates(spark, tmp_path):
    summary = DailySummary(Location(spark, str(tmp_path)), ["event_type"])
    earlier_time = NOON - timedelta(9)
    late_facts = create_facts_df(
        spark, {"event_time": earlier_time}, {"event_time": earlier_time, "user_id": 8}
    )
    summary.add(create_facts_df(spark, {}, {"event_time": earlier_time}), 1)
    for _ in range(2):
        summary.add(late_facts, 2)
    daily_totals = collect_records(summary.read(), "event_date")
    assert [(row["events"], row["users"]) for row in daily_totals] == [(3, 2), (1, 1)]
    second_write_df = spark.read.parquet(str(tmp_path / "totals" / "2-2"))
    assert collect_column(second_write_df, "event_date") == [earlier_time.date()]
