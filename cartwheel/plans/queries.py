"""Predefined queries over archived input. Each takes a Spark session and a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.numbering import number_rows
from cartwheel.operators.skew import lookup
from cartwheel.plans import batch, loader, messages, publish
from cartwheel.schemas import (
    BIGINT,
    EVENT_FIELDS,
    EVENT_DEDUP_KEYS,
    FACTS,
    PRICE,
    PRIMARY_KEYS,
    PRODUCT_SCHEMA,
    PRODUCTS,
    TEXT,
    USERS,
    WIDE_ID,
    columns,
)
from cartwheel.session import checkpoint_as_table, new_scratch_path
from cartwheel.sources import dataset
from cartwheel.sources.star import get_max_fact_id
from cartwheel.sources.topic import FolderTopic

_WIDE_EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "tipo_interaccion",
    "es_compra",
    *PRODUCT_SCHEMA.names,
    "user_id",
    "user_session",
    "origen_flujo",
)
_PUBLISHED_SCHEMA = columns(
    event_time=TEXT,
    event_type=TEXT,
    product_id=BIGINT,
    category_id=WIDE_ID,
    category_code=TEXT,
    brand=TEXT,
    price=PRICE,
    user_id=BIGINT,
    user_session=TEXT,
)


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.valid_rows(dataset.read_export_rows(spark, data_dir))


def _read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.valid_messages(dataset.messages(spark, data_dir))


def enrich_batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid export rows as typed, denormalized events with all derived columns."""
    return batch.enrich(_read_valid_rows(spark, data_dir)).select(
        "row_seq", *_WIDE_EVENT_COLUMNS
    )


def enrich_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages as typed, denormalized events using the streaming route's rules."""
    return messages.enrich(_read_valid_messages(spark, data_dir)).select(
        "msg_offset", *_WIDE_EVENT_COLUMNS
    )


def preview_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten valid export rows for inspection before loading."""
    return batch.preview(_read_valid_rows(spark, data_dir), "row_seq")


def batch_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export rows that fail validation and return their rejection reasons."""
    checked = batch.check_rows(dataset.read_export_rows(spark, data_dir))
    quarantine = checkpoint_as_table(batch.rejected_rows(checked))
    return quarantine.select("row_seq", "file_name", "reason")


def recover_minute_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover export rows that are rejected only because their timestamp omits seconds."""
    recovered = batch.recover_minute_time_rows(
        dataset.read_export_rows(spark, data_dir)
    )
    return recovered.select("row_seq", *EVENT_DEDUP_KEYS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed columns, preserving the full precision of wide IDs."""
    return _read_valid_messages(spark, data_dir).select("msg_offset", *EVENT_FIELDS)


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to valid export rows in arrival order, after the highest stored ID."""
    row_sequence = checkpoint_as_table(
        _read_valid_rows(spark, data_dir).select("row_seq")
    )
    max_id = get_max_fact_id(dataset.facts(spark, data_dir))
    return number_rows(row_sequence, ["row_seq"], "evento_id", after=max_id)


def merge_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the user dimension with new users from both feeds inserted."""
    user_ids = _read_valid_rows(spark, data_dir).select("user_id")
    user_ids = user_ids.union(_read_valid_messages(spark, data_dir).select("user_id"))
    return _merge_into_dimension(
        spark, data_dir, USERS, loader.build_user_rows(user_ids)
    )


def merge_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the product dimension with new products from the topic inserted."""
    events = _read_valid_messages(spark, data_dir).withColumn(
        "position", F.struct(*messages.OFFSET_ORDER)
    )
    products = loader.build_product_rows(events, messages.ROUTE, "position")
    return _merge_into_dimension(spark, data_dir, PRODUCTS, products)


def _merge_into_dimension(
    spark: SparkSession, data_dir: str, dimension: str, rows: DataFrame
) -> DataFrame:
    star = dataset.create_scratch_star(spark, data_dir, dimension)
    key = PRIMARY_KEYS[dimension]
    existing_keys = star.read(dimension).select(key, F.lit(False).alias("is_new"))
    star.insert_absent(dimension, rows)
    return lookup(star.read(dimension), existing_keys, [key]).fillna({"is_new": True})


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored facts to a folder topic and return each payload with its decoded fields."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    facts = dataset.facts(spark, data_dir)
    products = dataset.products(spark, data_dir)
    publish.publish_events(publish.facts_to_events(facts, products), topic)
    published = topic.read().select(F.col("payload").cast("string"))
    decoded = published.withColumn("event", F.from_json("payload", _PUBLISHED_SCHEMA))
    return decoded.select("payload", "event.*")
