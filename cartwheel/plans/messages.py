"""Streaming ingestion route for a topic's JSON messages. Supports both streams and topic dumps.

Data types are strictly validated, so a quoted price is rejected, but event time and type may be
null. Unknown values are stored as received.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import json_values as json
from cartwheel.functions import labels, parsing
from cartwheel.functions.times import format_timestamp
from cartwheel.operators.ordered import SLICE_COLUMN, range_partition_and_sort
from cartwheel.operators.shaping import prevent_recomputation
from cartwheel.plans.loader import LoadReport, Route, filter_accepted, load_events
from cartwheel.schemas import (
    EVENT_FIELDS,
    MAX_TYPE_LENGTH,
    OPTIONAL_MESSAGE_KEYS,
    REJECTED_MESSAGES,
)
from cartwheel.sources.star import Star

ORIGIN = "streaming"

# A message's position in the topic. Offsets reflect arrival order only within a partition.
OFFSET_ORDER = ("msg_offset", "msg_partition")
ARRIVAL_ORDER = ("appended_at", "msg_partition", "msg_offset")
_ID_FIELDS = ("product_id", "category_id", "user_id")
_TEXT_FIELDS = ("event_type", "category_code", "brand", "user_session")


def _id_text(value: Column) -> Column:
    """Extract an ID as text from any JSON number or a string of digits."""
    digits = F.when(parsing.is_integer(json.string(value)), json.string(value))
    return F.coalesce(json.number(value), digits)


@cache
def _build_decoding_steps() -> tuple[dict[str, Column], ...]:
    """Build the projections for tagged JSON values, strings, typed fields and rejection reason.

    Memoized because every micro-batch needs them, and building them takes longer than processing
    a small batch.
    """
    raw_fields = {
        name: F.get("_sent", index) for index, name in enumerate(EVENT_FIELDS)
    }
    string_cols = {
        "event_time": F.trim(json.string(raw_fields["event_time"])),
        "price": json.number(raw_fields["price"]),
        **{name: _id_text(raw_fields[name]) for name in _ID_FIELDS},
        **{name: json.string(raw_fields[name]) for name in _TEXT_FIELDS},
    }
    typed_cols = {
        "event_time": parsing.parse_local_time(F.col("event_time")),
        "product_id": parsing.parse_rounded_id(F.col("product_id")),
        "category_id": parsing.parse_wide_id(F.col("category_id")),
        "price": parsing.parse_price(F.col("price")),
        "unrounded_price": parsing.parse_unrounded_price(F.col("price")),
        "user_id": parsing.parse_rounded_id(F.col("user_id")),
    }

    def has_parse_error(*names: str) -> Column:
        return reduce(
            or_,
            (F.col(name).isNull() & ~json.is_null(raw_fields[name]) for name in names),
        )

    required_fields = [
        name for name in EVENT_FIELDS if name not in OPTIONAL_MESSAGE_KEYS
    ]
    type_too_long = F.length("event_type") > MAX_TYPE_LENGTH
    reason = (
        F.when(F.col("_sent").isNull(), "malformed")
        .when(
            reduce(or_, (raw_fields[name].isNull() for name in required_fields)),
            "missing_key",
        )
        .when(F.col("product_id").isNull() | F.col("user_id").isNull(), "bad_id")
        .when(has_parse_error("event_time"), "bad_time")
        .when(has_parse_error("price"), "bad_price")
        .when(
            has_parse_error("category_id", *_TEXT_FIELDS) | type_too_long, "bad_field"
        )
    )
    parsed_cols = {"_sent": json.parse_fields(F.col("payload"), EVENT_FIELDS)}
    return parsed_cols, string_cols, typed_cols, {"reason": reason}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode each ``payload`` into nine typed fields and validate it. Other columns pass through.

    Adds ``unrounded_price`` and the rejection ``reason`` (null for valid messages).
    """
    decoded = reduce(
        lambda df, step: df.withColumns(step), _build_decoding_steps(), messages
    )
    return prevent_recomputation(
        decoded.drop("_sent"), *EVENT_FIELDS, "unrounded_price", "reason"
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that pass validation."""
    return filter_accepted(validate_messages(messages))


def require_single_partition(messages: DataFrame) -> DataFrame:
    """Add a runtime assertion that all messages come from topic partition 0.

    Offsets are not comparable across partitions, so the result of a job that orders by offset
    would otherwise depend on its batch boundaries.
    """
    error_message = (
        "this job follows the offsets of one log, but the topic has several partitions"
    )
    return messages.filter(
        F.assert_true(F.col("msg_partition") == 0, error_message).isNull()
    )


def rejected_messages(checked: DataFrame) -> DataFrame:
    """Return rejected messages with their rejection reason and raw payload."""
    return checked.filter(F.col("reason").isNotNull()).select(
        *OFFSET_ORDER, "reason", "payload"
    )


def describe_product(events: DataFrame) -> DataFrame:
    """Add derived product columns to valid messages. Null prices get no price band."""
    return events.withColumns(
        {
            **labels.category_levels(F.col("category_code")),
            "brand_clean": labels.clean_brand(F.col("brand")),
            "rango_precio": labels.price_band(F.col("unrounded_price")),
        }
    )


def label_event(events: DataFrame) -> DataFrame:
    """Add derived fact columns to valid messages. Unknown event types are used as labels as is."""
    return events.withColumns(
        {
            "tipo_interaccion": labels.interaction_label(F.col("event_type")),
            "es_compra": labels.purchase_flag(F.col("event_type")),
            "origen_flujo": F.lit(ORIGIN),
        }
    )


def enrich(events: DataFrame) -> DataFrame:
    """Add all derived product and fact columns to valid messages."""
    return label_event(describe_product(events))


def encode(events: DataFrame) -> DataFrame:
    """Serialize typed events to a JSON ``payload`` with all nine keys, including explicit nulls."""
    formatted = events.withColumn("event_time", format_timestamp(F.col("event_time")))
    json_text = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return formatted.select(json_text.cast("binary").alias("payload"))


ROUTE = Route(describe_product, label_event, rejected_messages, REJECTED_MESSAGES)


def load_messages(
    messages: DataFrame,
    star: Star,
    load_id: str,
    is_sorted: bool = False,
    by_arrival: bool = False,
) -> LoadReport:
    """Load a micro-batch or topic dump into a star schema in offset order.

    Multi-partition topics fail unless ``by_arrival`` is set, which sorts by broker timestamp.
    When loading by offset, set ``is_sorted`` if messages are already ordered within and across
    Spark partitions, so they are read once with no shuffle. Otherwise they are sorted before
    decoding, into at least as many slices as there are input splits, so bytes per task do not grow
    with batch size. The slice count is a multiple of the core count to avoid idle cores in the
    final wave of tasks.
    """
    if is_sorted and not by_arrival:
        sliced = require_single_partition(messages).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    else:
        num_cores = messages.sparkSession.sparkContext.defaultParallelism
        num_slices = num_cores * max(
            1, -(-messages.rdd.getNumPartitions() // num_cores)
        )
        source, order = (
            (messages, ARRIVAL_ORDER)
            if by_arrival
            else (require_single_partition(messages), OFFSET_ORDER)
        )
        sliced = range_partition_and_sort(source, order, num_slices)
    return load_slices(sliced, star, load_id)


def load_slices(sliced: DataFrame, star: Star, load_id: str) -> LoadReport:
    """Load range-partitioned, sorted messages whose slice IDs are in ``SLICE_COLUMN``."""
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    checked = validate_messages(sliced).withColumn("payload", rejected_payload)
    return load_events(star, load_id, ROUTE, checked, [SLICE_COLUMN])
