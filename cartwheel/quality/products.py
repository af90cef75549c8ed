"""Checks for inconsistencies across a product's events that its single dimension row hides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.labels import price_band
from cartwheel.functions.measures import count_type, revenue, total
from cartwheel.operators.clickstream import EVENT_ORDER, filter_not_null
from cartwheel.operators.ordered import compute_lower_medians
from cartwheel.operators.skew import lookup
from cartwheel.schemas import PURCHASE
from cartwheel.session import checkpoint_as_table

# The columns of the product dimension that reports group by.
_REPORT_ATTRIBUTES = ("categoria_principal", "brand_clean", "rango_precio")


def find_attribute_conflicts(events: DataFrame) -> DataFrame:
    """Find products whose events have multiple brands (case-insensitive) or category codes."""
    attributes = events.select(
        "product_id", F.lower("brand").alias("brand"), "category_code"
    )
    value_counts = (
        attributes.unpivot(
            "product_id", ["brand", "category_code"], "attribute", "value"
        )
        .filter(F.col("value") != "")
        .groupBy("product_id", "attribute", "value")
        .count()
    )
    summary = value_counts.groupBy("product_id", "attribute").agg(
        F.count("*").alias("value_count"),
        F.sum("count").alias("row_count"),
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
        F.max("count").alias("top_rows"),
    )
    return summary.filter(F.col("value_count") > 1)


def brand_spellings(events: DataFrame) -> DataFrame:
    """Find ``brand_clean`` values that differ only in surrounding spaces or accents.

    Each variant is returned with its row count and its group's most common one as ``suggested``.
    """
    by_brand = filter_not_null(events, "brand").groupBy(
        F.lower("brand").alias("brand_clean")
    )
    brand_window = Window.partitionBy(F.collate(F.trim("brand_clean"), "UNICODE_CI_AI"))
    top_variant = F.min_by("brand_clean", F.struct(-F.col("row_count"), "brand_clean"))
    return (
        by_brand.agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "suggested": top_variant.over(brand_window),
                "spellings": F.count("*").over(brand_window),
            }
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def route_disagreements(batch_rows: DataFrame, stream_rows: DataFrame) -> DataFrame:
    """Compare the product dimension rows each route would write and list the columns that differ.

    These mismatches make reports depend on which route inserts the product first.
    """
    joined = batch_rows.alias("batch").join(stream_rows.alias("stream"), "product_id")
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"batch.{name}").alias("batch_value"),
            F.col(f"stream.{name}").alias("stream_value"),
        )
        for name in _REPORT_ATTRIBUTES
    ]
    value_pairs = joined.select("product_id", F.inline(F.array(*comparisons)))
    return value_pairs.filter(~F.col("batch_value").eqNullSafe(F.col("stream_value")))


def stale_price_bands(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Find products whose latest price is outside their stored band, which is never updated.

    ``misfiled_purchases`` and ``misfiled_revenue`` cover purchases priced outside the stored band
    that reports still attribute to it. Facts without a timestamp or a positive price are ignored.
    """
    priced_facts = filter_not_null(facts, "product_id", "event_time").filter(
        F.col("price") > 0
    )
    band_totals = priced_facts.groupBy(
        "product_id", price_band(F.col("price")).alias("band")
    ).agg(
        F.max(F.struct(*EVENT_ORDER, "price")).alias("latest"),
        count_type(PURCHASE).alias("purchases"),
        revenue().alias("revenue"),
    )
    stored_bands = products.select(
        "product_id", F.col("rango_precio").alias("stored_band")
    )
    is_band_mismatch = ~F.col("band").eqNullSafe(F.col("stored_band"))
    return (
        band_totals.join(stored_bands, "product_id")
        .groupBy("product_id", "stored_band")
        .agg(
            F.max_by("band", "latest").alias("latest_band"),
            F.max("latest")["price"].alias("latest_price"),
            F.max("latest")["event_time"].alias("priced_at"),
            F.sum(F.when(is_band_mismatch, F.col("purchases")).otherwise(0)).alias(
                "misfiled_purchases"
            ),
            total(F.when(is_band_mismatch, F.col("revenue"))).alias("misfiled_revenue"),
        )
        .filter(~F.col("latest_band").eqNullSafe(F.col("stored_band")))
    )


def find_price_outliers(
    facts: DataFrame, factor: int = 5, min_price_count: int = 5
) -> DataFrame:
    """Find facts priced more than ``factor`` times above or below their product's median.

    The median is exact and uses only positive prices. Products with fewer than ``min_price_count``
    positive prices are skipped.
    """
    priced_facts = filter_not_null(facts, "product_id", "price").select(
        "evento_id", "product_id", "price"
    )
    priced_facts = checkpoint_as_table(priced_facts)
    price = F.col("price")
    median = F.col("median_price")
    medians = (
        compute_lower_medians(priced_facts.filter(price > 0), "product_id", "price")
        .filter(F.col("value_count") >= min_price_count)
        .select("product_id", F.col("median").alias("median_price"))
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    flagged = lookup(priced_facts, medians, ["product_id"], "inner").withColumn(
        "direction", direction
    )
    return filter_not_null(flagged, "direction").select(
        "evento_id", "product_id", price, median, "direction"
    )
