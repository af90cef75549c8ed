"""Entry points for data quality checks. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import batch, messages
from cartwheel.plans.loader import build_product_rows
from cartwheel.quality import feeds, keys, products
from cartwheel.schemas import PRODUCTS, STAR_SCHEMAS, USERS
from cartwheel.sources import dataset


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.valid_rows(dataset.read_export_rows(spark, data_dir))


def _read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.valid_messages(dataset.messages(spark, data_dir))


def _read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: dataset.read_star_table(spark, data_dir, name)
        for name in (PRODUCTS, USERS)
    }


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys that appending the exports as-is would duplicate."""
    return keys.find_key_collisions(
        _rows(spark, data_dir), _read_dimensions(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts that reference a missing product or user."""
    return keys.find_foreign_key_violations(
        dataset.facts(spark, data_dir), _read_dimensions(spark, data_dir)
    )


def audit_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the star schema rows that violate each key, length and derived-column constraint."""
    return keys.audit(
        {name: dataset.read_star_table(spark, data_dir, name) for name in STAR_SCHEMAS}
    )


def profile_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values per export and field."""
    return feeds.profile_columns(dataset.read_export_rows(spark, data_dir))


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's JSON keys and value types per day to detect schema drift."""
    return feeds.profile_schema_drift(dataset.messages(spark, data_dir))


def cross_route_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that appear in both an export and the topic."""
    return feeds.find_cross_route_duplicates(
        _rows(spark, data_dir), _read_valid_messages(spark, data_dir)
    )


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's new events, in-file duplicates and rows resent from earlier exports."""
    return feeds.export_overlap(_rows(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users and products account for at least 0.5% of valid export rows."""
    return feeds.find_heavy_hitters(_rows(spark, data_dir))


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting brands or categories in the exports."""
    return products.find_attribute_conflicts(_rows(spark, data_dir))


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling for export brands that differ only in surrounding spaces or accents."""
    return products.brand_spellings(_rows(spark, data_dir))


def route_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose category, brand or price band depends on which route loads them first."""
    stream_events = _read_valid_messages(spark, data_dir).withColumn(
        "position", F.struct(*messages.OFFSET_ORDER)
    )
    return products.route_disagreements(
        build_product_rows(_rows(spark, data_dir), batch.ROUTE, "row_seq"),
        build_product_rows(stream_events, messages.ROUTE, "position"),
    )


def stale_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose latest price is outside their stored band, with misclassified sales."""
    tables = dataset.facts(spark, data_dir), dataset.products(spark, data_dir)
    return products.stale_price_bands(*tables)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts whose price is an outlier relative to their product's median."""
    return products.find_price_outliers(dataset.facts(spark, data_dir))
