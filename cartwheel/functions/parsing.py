"""Parse timestamps, ids and prices from strings. Malformed input returns null and never raises."""

from math import nextafter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartwheel.schemas import PRICE, PRICE_BANDS, TIME, WIDE_ID

# Accepted formats. A time zone is only allowed after the seconds, and year zero is invalid.
_ZONE = r"(?:Z|[+-]\d\d:\d\d| UTC)"
_TIME = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?{_ZONE}?)?)?\z"
_ZONE_AFTER_MINUTES = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(Z|[+-]\d\d:\d\d)\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER = r"\A[+-]?\d++\z"
_INTEGER_AND_FRACTION = r"\A[+-]?\d++(?:\.\d*+)?\z"
_NOT_FINITE = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"

# Numbers that round to 0 but make a decimal cast fail (0e99) or run slowly (1e-99999999).
_ZERO_OR_UNDERFLOW = r"\A[+-]?(?:[0.]++[eE].*|[\d.]++[eE]-0*+\d{6,})\z"

# The time zone suffix on exported timestamps.
_ZONE_SUFFIX = "[UTC]"


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def strip_zone_suffix(text: Column) -> Column:
    """Remove every ``[UTC]`` and trim the result."""
    return F.trim(F.replace(text, F.lit(_ZONE_SUFFIX), F.lit("")))


def lacks_seconds(text: Column) -> Column:
    """Whether a zone follows the minutes directly, as in ``2025-04-01T10:15Z``."""
    return text.rlike(_ZONE_AFTER_MINUTES)


def add_zero_seconds(text: Column) -> Column:
    """Turn ``2025-04-01T10:15Z`` into ``2025-04-01T10:15:00Z``; leave other text alone."""
    return F.regexp_replace(text, _ZONE_AFTER_MINUTES, "$1:00$2")


def parse_local_time(text: Column) -> Column:
    """Parse a timestamp as local time, ignoring its time zone."""
    return F.when(text.rlike(_TIME), text.try_cast(TIME))


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp and convert it to UTC. Assume UTC if it has no time zone."""
    offset = F.right(text, F.lit(len("+hh:mm")))
    has_offset = offset.like("+__:__") | offset.like("-__:__")
    offset_interval = F.when(has_offset, offset).try_cast("interval hour to minute")
    return parse_local_time(text) - F.coalesce(offset_interval, F.make_dt_interval())


def is_decimal(text: Column) -> Column:
    return text.rlike(_DECIMAL)


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER)


def is_not_finite(text: Column) -> Column:
    return text.rlike(_NOT_FINITE)


def decimal_text(text: Column) -> Column:
    """Return the trimmed string if it is a decimal number, otherwise null."""
    return F.when(is_decimal(F.trim(text)), F.trim(text))


def parse_truncated_id(text: Column) -> Column:
    """Parse a 64-bit id, truncating any fractional part: ``12.7`` becomes 12."""
    trimmed = F.trim(text)
    integer_part = F.substring_index(trimmed, ".", 1)
    return F.when(trimmed.rlike(_INTEGER_AND_FRACTION), integer_part.try_cast("long"))


def parse_rounded_id(number: Column) -> Column:
    """Round a decimal number to a 64-bit id: ``12.7`` becomes 13."""
    return F.coalesce(number.try_cast("long"), parse_wide_id(number).try_cast("long"))


def parse_wide_id(number: Column) -> Column:
    """Round a decimal number to an integer, preserving up to 38 digits of precision."""
    return _round_decimal(number, WIDE_ID)


def parse_price(number: Column) -> Column:
    """Round a decimal number to the price type, returning null on overflow."""
    return _round_decimal(number, PRICE)


def parse_unrounded_price(number: Column) -> Column:
    """Parse a decimal number as a double in the same price band as its exact value.

    For example, ``49.99999999999999999`` would round to 50, so the next lower double is used.
    """
    nearest = number.try_cast("double")
    digits = F.regexp_replace(number, r"\A[+0.]++|\.|[eE].*", "")
    boundary_cases = [
        F.when(
            (nearest == limit) & (digits < str(limit).rstrip("0")), nextafter(limit, 0)
        )
        for _, limit in PRICE_BANDS
    ]
    return F.coalesce(*boundary_cases, nearest)


def _round_decimal(number: Column, target_type: DecimalType) -> Column:
    """Round half away from zero using the exact decimal value, not the nearest double."""
    return (
        F.when(number.rlike(_ZERO_OR_UNDERFLOW), "0")
        .otherwise(number)
        .try_cast(target_type)
    )
