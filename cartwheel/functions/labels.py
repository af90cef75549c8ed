"""Star schema attributes derived from event fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.parsing import empty_as_null
from cartwheel.schemas import (
    CATEGORY_LEVELS,
    INTERACTION_LABELS,
    NO_BRAND,
    PRICE_BANDS,
    PURCHASE,
    TOP_PRICE_BAND,
)


def fill_unknown(text: Column, placeholder: str) -> Column:
    """Replace null or empty strings with a placeholder such as ``sin_marca``."""
    return F.coalesce(empty_as_null(text), F.lit(placeholder))


def unknown_as_null(text: Column, placeholder: str) -> Column:
    """Replace empty strings and the placeholder with null, reversing ``fill_unknown``."""
    return F.when(~text.isin("", placeholder), text)


def clean_brand(brand: Column) -> Column:
    """Lowercase the brand without trimming it. Null or empty brands become ``sin_marca``."""
    return F.lower(fill_unknown(brand, NO_BRAND))


def category_levels(code: Column) -> dict[str, Column]:
    """Return the first three levels of a dotted code by column name. Missing levels are null."""
    parts = F.split(empty_as_null(code), r"\.")
    return {level: F.get(parts, depth) for depth, level in enumerate(CATEGORY_LEVELS)}


def price_band(price: Column, null_label: str | None = None) -> Column:
    """Return the band of an unrounded price, or ``null_label`` if the price is null."""
    band = F.when(price.isNull(), F.lit(null_label).cast("string"))
    for name, upper_bound in PRICE_BANDS:
        band = band.when(price < upper_bound, name)
    return band.otherwise(TOP_PRICE_BAND)


def interaction_label(event_type: Column, default: str | None = None) -> Column:
    """Map an event type to its warehouse label, falling back to ``default`` or the type itself."""
    labels = [
        F.when(event_type == name, label) for name, label in INTERACTION_LABELS.items()
    ]
    return F.coalesce(*labels, event_type if default is None else F.lit(default))


def purchase_flag(event_type: Column) -> Column:
    return event_type.eqNullSafe(PURCHASE).cast("int")
