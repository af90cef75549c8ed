"""Idempotent repairs for the dimension tables, which regular loads only append to."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import labels
from cartwheel.operators.keys import anti_join_existing
from cartwheel.schemas import (
    CATEGORY_LEVELS,
    FACTS,
    NO_BRAND,
    NO_CATEGORY,
    PRIMARY_KEYS,
    PRODUCT_SCHEMA,
    PRODUCTS,
    STAR_SCHEMAS,
    USERS,
)
from cartwheel.session import checkpoint
from cartwheel.sources.database import DatabaseStar
from cartwheel.sources.rewrite import Rewriter
from cartwheel.sources.star import ParquetStar, Star
from cartwheel.sources.tables import create_empty_df

_UNKNOWN_PLACEHOLDERS = {"brand": NO_BRAND, "category_code": NO_CATEGORY}


def _brand_columns(brand: Column) -> dict[str, Column]:
    return {"brand": brand, "brand_clean": labels.clean_brand(brand)}


def _category_columns(code: Column) -> dict[str, Column]:
    return {"category_code": code, **labels.category_levels(code)}


def harmonized(products: DataFrame) -> DataFrame:
    """Replace unknown values with null, as the streaming load does, and add a ``changed`` flag."""
    normalized = products.withColumn(
        "_stored", F.struct(*PRODUCT_SCHEMA.names)
    ).withColumns(
        {
            **_brand_columns(labels.unknown_as_null(F.col("brand"), NO_BRAND)),
            **_category_columns(
                labels.unknown_as_null(F.col("category_code"), NO_CATEGORY)
            ),
            "rango_precio": F.when(F.col("price").isNotNull(), F.col("rango_precio")),
        }
    )
    is_changed = ~F.struct(*PRODUCT_SCHEMA.names).eqNullSafe(F.col("_stored"))
    return normalized.select(*PRODUCT_SCHEMA.names, is_changed.alias("changed"))


def with_gaps_filled(products: DataFrame, events: DataFrame, order: str) -> DataFrame:
    """Backfill each product's unknown brand or category from the latest event that has a value.

    ``brand_filled`` and ``category_filled`` flag the backfilled rows. Known values never change.
    """
    known_values = {
        name: labels.unknown_as_null(F.col(name), placeholder)
        for name, placeholder in _UNKNOWN_PLACEHOLDERS.items()
    }
    latest_values = events.groupBy("product_id").agg(
        *(
            F.max_by(value, F.when(value.isNotNull(), F.col(order))).alias(
                f"new_{name}"
            )
            for name, value in known_values.items()
        )
    )
    can_fill = {
        name: known_values[name].isNull() & F.col(f"new_{name}").isNotNull()
        for name in known_values
    }
    candidates = products.join(latest_values, "product_id", "left").withColumns(
        {
            "brand_filled": can_fill["brand"],
            "category_filled": can_fill["category_code"],
        }
    )
    values_by_flag = {
        "brand_filled": _brand_columns(F.col("new_brand")),
        "category_filled": _category_columns(F.col("new_category_code")),
    }
    updates = {
        name: F.when(F.col(flag), value).otherwise(F.col(name))
        for flag, values in values_by_flag.items()
        for name, value in values.items()
    }
    return candidates.withColumns(updates).select(
        *PRODUCT_SCHEMA.names, *values_by_flag
    )


def _update_products(
    star: ParquetStar | DatabaseStar,
    transform: Callable[[DataFrame], DataFrame],
    update_condition: str,
) -> DataFrame:
    """Transform and return all products, writing back only those matching ``update_condition``."""
    if isinstance(star, DatabaseStar):
        products = checkpoint(transform(star.read(PRODUCTS)))
        star.update_products(products.filter(update_condition))
        return products
    table = star.dimensions[PRODUCTS]
    with Rewriter(table) as rewriter:
        products = checkpoint(transform(table.read()))
        rewriter.update(
            F.col(table.key),
            products.filter(update_condition).select(*PRODUCT_SCHEMA.names),
        )
    return products


def harmonize_products(star: ParquetStar | DatabaseStar) -> DataFrame:
    """Normalize unknown values in the stored products and return all rows with ``changed``."""
    return _update_products(star, harmonized, "changed")


def backfill_product_attributes(
    star: ParquetStar | DatabaseStar, events: DataFrame, order: str
) -> DataFrame:
    """Backfill missing product attributes from newer events and return the updated products."""
    backfill = partial(with_gaps_filled, events=events, order=order)
    update_condition = "brand_filled OR category_filled"
    updated = _update_products(star, backfill, update_condition).filter(
        update_condition
    )
    attribute_columns = ("brand", "brand_clean", "category_code", *CATEGORY_LEVELS)
    return updated.select(
        "product_id", *attribute_columns, "brand_filled", "category_filled"
    )


def repair_orphans(star: Star) -> DataFrame:
    """Insert a key-only dimension row for each product and user found only in the fact table.

    Returns the inserted keys, each with the count and the lowest id of the facts referencing it.
    """
    facts, reports = star.read(FACTS), []
    for dimension in (PRODUCTS, USERS):
        key = PRIMARY_KEYS[dimension]
        fact_keys = facts.filter(F.col(key).isNotNull()).groupBy(key)
        fact_keys = fact_keys.agg(
            F.count("*").alias("facts"), F.min("evento_id").alias("first_id")
        )
        missing_keys = checkpoint(
            anti_join_existing(fact_keys, star.read(dimension), key)
        )
        empty_df = create_empty_df(star.spark, STAR_SCHEMAS[dimension])
        star.insert_absent(
            dimension, empty_df.unionByName(missing_keys.select(key), True)
        )
        report_columns = F.lit(dimension).alias("table_name"), F.col(key).alias(
            "key_value"
        )
        reports.append(missing_keys.select(*report_columns, "facts", "first_id"))
    return reduce(DataFrame.union, reports)
