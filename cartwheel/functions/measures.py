"""Shared predicates and aggregates over shopping events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.schemas import PURCHASE, TOTAL


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def count_type(event_type: str) -> Column:
    return F.count_if(is_type(event_type))


def total(amount: Column | str) -> Column:
    """Sum monetary amounts, ignoring nulls. Return 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def revenue() -> Column:
    """Sum the prices recorded on purchase events."""
    return total(F.when(is_type(PURCHASE), F.col("price")))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    dividend, divisor = (
        F.col(x) if isinstance(x, str) else x for x in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
