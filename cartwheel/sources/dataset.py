"""Readers for a directory of named tables, the input to the built-in queries.

Each table is a ``<name>.parquet`` file or directory. The three star schema tables may instead come
from a ``ParquetStar`` in the same directory, so reports run on both live tables and dumps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.shaping import rebalance
from cartwheel.schemas import (
    BIGINT,
    EVENT_FIELDS,
    FACTS,
    MESSAGE_SCHEMA,
    PRODUCTS,
    STAR_SCHEMAS,
    TEXT,
    USERS,
    columns,
)
from cartwheel.session import new_scratch_path
from cartwheel.sources.files import Location
from cartwheel.sources.star import ParquetStar

_EXPORT_ROW_SCHEMA = columns(
    row_seq=BIGINT, file_name=TEXT, **dict.fromkeys(EVENT_FIELDS, TEXT)
)


def read_star_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    dump_location = Location(spark, data_dir) / f"{name}.parquet"
    if dump_location.exists():
        return spark.read.schema(STAR_SCHEMAS[name]).parquet(dump_location.path)
    table = ParquetStar(spark, data_dir).tables[name]
    if not table.exists():
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return table.read()


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star_table(spark, data_dir, FACTS)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star_table(spark, data_dir, PRODUCTS)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star_table(spark, data_dir, USERS)


def read_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``csv_events``: archived CSV export rows as strings, with file name and arrival order."""
    return rebalance(
        spark.read.schema(_EXPORT_ROW_SCHEMA).parquet(f"{data_dir}/csv_events.parquet")
    )


def list_export_names(df: DataFrame) -> list[str]:
    """Return the distinct export file names in load order."""
    return sorted(row.file_name for row in df.select("file_name").distinct().collect())


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``topic_messages`` topic dump, defaulting a missing ``msg_partition`` to 0."""
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{data_dir}/topic_messages.parquet"
    )
    return rebalance(
        messages_df.withColumn("msg_partition", F.coalesce("msg_partition", F.lit(0)))
    )


def create_scratch_star(
    spark: SparkSession, data_dir: str, *table_names: str
) -> ParquetStar:
    """Create a star schema in the shared scratch directory, seeded with copies of the given tables.

    Queries that modify a star schema run against a scratch copy, leaving their input unchanged.
    """
    star = ParquetStar(spark, new_scratch_path(spark, "star"))
    for name in sorted(table_names, key=list(STAR_SCHEMAS).index):
        star.import_table(name, read_star_table(spark, data_dir, name))
    return star
