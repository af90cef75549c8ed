"""Write deduplicated, compacted and denormalised copies of the fact table. The source is read-only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.functions.measures import total
from cartwheel.functions.times import day
from cartwheel.operators.skew import lookup
from cartwheel.schemas import CATEGORY_LEVELS, DATE, EVENT_DEDUP_KEYS, FACT_SCHEMA
from cartwheel.sources.daily import DATE_COLUMN, DailyExport
from cartwheel.sources.files import Location

_PRODUCT_ATTRIBUTES = (*CATEGORY_LEVELS, "brand_clean", "rango_precio")


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the earliest loaded fact per event, with the event's original row count in ``copies``."""
    non_key_struct = F.struct(
        *(name for name in FACT_SCHEMA.names if name not in EVENT_DEDUP_KEYS)
    )
    events = facts.groupBy(*EVENT_DEDUP_KEYS).agg(
        F.min_by(non_key_struct, "evento_id").alias("first"),
        F.count("*").alias("copies"),
    )
    return events.select("*", "first.*").select(*FACT_SCHEMA.names, "copies")


def write_deduplicated_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write the result of ``deduplicate_facts`` to a new directory and read it back."""
    deduplicated = deduplicate_facts(facts)
    deduplicated.write.parquet(path)
    return facts.sparkSession.read.schema(deduplicated.schema).parquet(path)


def compact(
    facts: DataFrame, path: str, max_rows_per_file: int = 100_000
) -> DailyExport:
    """Compact a fact table's small files into a few files of bounded size per daily partition."""
    schema = StructType(list(FACT_SCHEMA)).add(DATE_COLUMN, DATE)
    export = DailyExport(Location(facts.sparkSession, path), schema)
    dated_facts = facts.withColumn(DATE_COLUMN, day("event_time"))
    export.replace(dated_facts, dated_facts, "evento_id", max_rows_per_file)
    return export


def get_daily_partition_stats(export: DailyExport) -> DataFrame:
    """Compute each day's row count, id range, price total and file stats from the written files."""
    files = export.read_with_files().groupBy(DATE_COLUMN, "file_path")
    files = files.agg(
        F.count("*").alias("facts"),
        F.min("evento_id").alias("first_id"),
        F.max("evento_id").alias("last_id"),
        F.sum("price").alias("price_sum"),
    )
    return files.groupBy(DATE_COLUMN).agg(
        F.sum("facts").alias("facts"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        total("price_sum").alias("price_sum"),
        F.count("*").alias("files"),
        F.max("facts").alias("largest_file"),
    )


def build_wide_events(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the event date and product attributes to each fact. Unmatched facts get null attributes."""
    list_price = F.col("price").alias("list_price")
    attributes = products.select("product_id", *_PRODUCT_ATTRIBUTES, list_price)
    return lookup(facts, attributes, ["product_id"]).select(
        "evento_id",
        day("event_time").alias(DATE_COLUMN),
        "event_time",
        "tipo_interaccion",
        "user_id",
        "user_session",
        "product_id",
        "price",
        "origen_flujo",
        *_PRODUCT_ATTRIBUTES,
        "list_price",
    )


def export_wide_events(
    facts: DataFrame, products: DataFrame, path: str, max_rows_per_file: int = 2_000_000
) -> DailyExport:
    """Export wide events, partitioned by day, for reporting tools. A rerun overwrites the export."""
    wide_events = build_wide_events(facts, products)
    export = DailyExport(Location(facts.sparkSession, path), wide_events.schema)
    export.replace(
        wide_events,
        facts.select(day("event_time").alias(DATE_COLUMN)),
        "evento_id",
        max_rows_per_file,
    )
    return export
