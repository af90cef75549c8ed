"""Date and time arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.schemas import TIME


def timestamp_literal(value: date | datetime) -> Column:
    """Create a timezone-naive timestamp literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast(TIME)


def span(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return F.make_dt_interval(F.lit(duration.days), secs=F.lit(duration.seconds))


def day(timestamp: Column | str) -> Column:
    return F.to_date(timestamp)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing the timestamp."""
    return F.date_sub(day(timestamp), F.weekday(day(timestamp)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("long")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.call_function(
        "div", timestamp - timestamp_literal(date.min), span(duration)
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def from_epoch_micros(epoch_micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timezone-naive UTC timestamp."""
    return (
        timestamp_literal(date(1970, 1, 1))
        + F.make_dt_interval(secs=F.lit("0.000001")) * epoch_micros
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds. The inverse of ``from_epoch_micros``."""
    return (
        (timestamp - timestamp_literal(date(1970, 1, 1))).cast("decimal(20,6)")
        * 1_000_000
    ).cast("long")
