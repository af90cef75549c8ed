"""Data profiling for the two raw feeds, to detect bad data and source changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import json_values as json
from cartwheel.functions import parsing
from cartwheel.functions.times import day
from cartwheel.operators.shaping import (
    prevent_recomputation,
    coalesce_to_shuffle_partitions,
)
from cartwheel.plans.batch import parse_event_time
from cartwheel.schemas import EVENT_FIELDS, EVENT_DEDUP_KEYS


def profile_columns(raw_rows: DataFrame) -> DataFrame:
    """Count missing, unparseable and distinct values per ``file_name`` and field.

    Values are aggregated before parsing, so each distinct string is parsed only once.
    """
    field = F.col("field_name")
    value = F.col("value")
    copies = F.col("copies")
    value_counts = (
        raw_rows.unpivot("file_name", list(EVENT_FIELDS), "field_name", "value")
        .groupBy("file_name", field, parsing.empty_as_null(value).alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    is_unparseable = value.isNotNull() & (
        F.when(field == "event_time", parse_event_time(value).isNull())
        .when(
            field.isin("product_id", "user_id"),
            parsing.parse_truncated_id(value).isNull(),
        )
        .when(
            field == "category_id",
            parsing.parse_wide_id(parsing.decimal_text(value)).isNull(),
        )
        .when(field == "price", parsing.decimal_text(value).isNull())
    )
    return value_counts.groupBy("file_name", field).agg(
        F.sum(copies).alias("row_count"),
        F.sum(F.when(value.isNull(), copies).otherwise(0)).alias("missing"),
        F.sum(F.when(is_unparseable, copies).otherwise(0)).alias("unreadable"),
        F.count(value).alias("distinct_values"),
        F.coalesce(F.max(F.length(value)), F.lit(0)).alias("max_length"),
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Profile the top-level keys and value types of JSON object payloads per arrival date."""
    parsed = messages.withColumn("entries", json.parse_entries(F.col("payload")))
    parsed = prevent_recomputation(parsed, "entries")
    entries = parsed.select(
        "appended_at", "msg_offset", F.inline(_last_per_key(F.col("entries")))
    )
    return (
        entries.groupBy(
            day("appended_at").alias("arrival_date"),
            json.string(F.col("key")).alias("key_name"),
            json.type_name(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
        .withColumn("expected", F.col("key_name").isin(*EVENT_FIELDS))
    )


def _last_per_key(entries: Column) -> Column:
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def find_cross_route_duplicates(
    batch_events: DataFrame, stream_events: DataFrame
) -> DataFrame:
    """Return events delivered by both batch and stream, with their row count in each route.

    The star schema would double-count these events. Exports cannot distinguish an empty session
    token from a null one, so empty tokens in the stream are normalized to null for the comparison.
    """
    normalized_session = parsing.empty_as_null(F.col("user_session"))
    all_events = batch_events.select(
        *EVENT_DEDUP_KEYS, F.lit(True).alias("is_batch")
    ).union(
        stream_events.withColumn("user_session", normalized_session).select(
            *EVENT_DEDUP_KEYS, F.lit(False)
        )
    )
    route_counts = all_events.groupBy(*EVENT_DEDUP_KEYS).agg(
        F.count_if("is_batch").alias("batch_copies"),
        F.count_if(~F.col("is_batch")).alias("stream_copies"),
    )
    return route_counts.filter("batch_copies > 0 AND stream_copies > 0")


def export_overlap(events: DataFrame) -> DataFrame:
    """Count new and duplicate rows per export, to detect files that resend earlier data.

    A file's ``valid_rows`` is the sum of its ``new_events``, in-file duplicates of those events
    (``repeated_rows``) and rows also found in a file whose name sorts earlier (``resent_rows``).
    """
    copies = F.col("copies")
    is_new = F.col("file_name") == F.min("file_name").over(
        Window.partitionBy(*EVENT_DEDUP_KEYS)
    )
    return (
        events.groupBy(*EVENT_DEDUP_KEYS, "file_name")
        .agg(F.count("*").alias("copies"))
        .withColumn("is_new", is_new)
        .groupBy("file_name")
        .agg(
            F.sum(copies).alias("valid_rows"),
            F.count_if("is_new").alias("new_events"),
            F.sum(F.when(F.col("is_new"), 0).otherwise(copies)).alias("resent_rows"),
            F.sum(F.when(F.col("is_new"), copies - 1).otherwise(0)).alias(
                "repeated_rows"
            ),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users and products that account for at least ``min_share`` of events, in one pass.

    Each task keeps one fixed-size frequent-items sketch per ID column, with a count error below
    10% of the threshold. IDs down to 75% of the threshold are returned to avoid false negatives.
    """
    key_columns = ("user_id", "product_id")
    top_k = int(2 / min_share)
    max_items_tracked = 25 * top_k
    sketches = coalesce_to_shuffle_partitions(events).agg(
        *(
            F.expr(f"approx_top_k({key}, {top_k}, {max_items_tracked})").alias(key)
            for key in key_columns
        ),
        F.count("*").alias("total_rows"),
    )
    top_items = sketches.unpivot(
        "total_rows", list(key_columns), "key_name", "top"
    ).select("key_name", F.inline("top").alias("key_value", "events"), "total_rows")
    return top_items.filter(F.col("events") >= 0.75 * min_share * F.col("total_rows"))
