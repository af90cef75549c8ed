"""Maintenance entry points. Each takes a SparkSession and a data directory, and works on copies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.maintenance import dimensions, facts
from cartwheel.maintenance.summary import DailySummary
from cartwheel.plans.batch import valid_rows
from cartwheel.schemas import FACTS, PRODUCTS, STAR_SCHEMAS, USERS
from cartwheel.session import new_scratch_path
from cartwheel.sources import dataset
from cartwheel.sources.files import Location, make_archive_policy


def harmonize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the product dimension's missing-value markers across both ingestion paths."""
    return dimensions.harmonize_products(
        dataset.create_scratch_star(spark, data_dir, PRODUCTS)
    )


def fill_product_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing brands and categories from the exports and return the updated products."""
    events = valid_rows(dataset.read_export_rows(spark, data_dir))
    star = dataset.create_scratch_star(spark, data_dir, PRODUCTS)
    return dimensions.backfill_product_attributes(star, events, "row_seq")


def repair_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder products and users that restore referential integrity."""
    return dimensions.repair_orphans(
        dataset.create_scratch_star(spark, data_dir, *STAR_SCHEMAS)
    )


def remove_repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate facts caused by redelivery, overlapping exports and dual ingestion paths."""
    return facts.write_deduplicated_facts(
        dataset.facts(spark, data_dir), new_scratch_path(spark, "facts")
    )


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table and return statistics for each daily partition."""
    export = facts.compact(
        dataset.facts(spark, data_dir), new_scratch_path(spark, "compacted")
    )
    return facts.get_daily_partition_stats(export)


def export_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one wide table partitioned by day, and read it back."""
    star_tables = dataset.facts(spark, data_dir), dataset.products(spark, data_dir)
    return facts.export_wide_events(
        *star_tables, new_scratch_path(spark, "wide")
    ).read()


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts by day and event type, then merge in each export incrementally."""
    summary = DailySummary(
        Location(spark, new_scratch_path(spark, "summary")), ["event_type"]
    )
    summary.add(dataset.facts(spark, data_dir), version=1)
    exports = dataset.read_export_rows(spark, data_dir)
    events = valid_rows(exports)
    for version, file_name in enumerate(dataset.list_export_names(exports), start=2):
        summary.add(events.filter(F.col("file_name") == file_name), version)
    return summary.read()
