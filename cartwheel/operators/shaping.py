"""Helpers for controlling expression evaluation and partition counts in query plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import cached

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
MIN_ROWS_PER_TASK_CONF = "spark.cartwheel.fewestTaskRows"
_DEFAULT_MIN_ROWS_PER_TASK = 20_000


def prevent_recomputation(rows: DataFrame, *col_names: str) -> DataFrame:
    """Add an optimization barrier so the given expensive columns are evaluated only once.

    Catalyst inlines a projection into each filter it pushes down, so a downstream filter would
    reparse a payload for every field it tests. Filters on a generator's output are not pushed down.
    """
    passthrough_cols = [name for name in rows.columns if name not in col_names]
    return rows.select(*passthrough_cols, F.inline_outer(F.array(F.struct(*col_names))))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be too high for derived data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes (negative if disabled)."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def get_min_rows_per_task(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task or output file."""
    return int(spark.conf.get(MIN_ROWS_PER_TASK_CONF, str(_DEFAULT_MIN_ROWS_PER_TASK)))


def choose_partition_count(rows: DataFrame) -> int:
    """Choose a partition count from the row count, capped at the session's shuffle partitions.

    Triggers a count. Use this where Spark does not adapt the partition count itself.
    """
    spark = rows.sparkSession
    return min(
        get_shuffle_partitions(spark), rows.count() // get_min_rows_per_task(spark) + 1
    )


@contextmanager
def cached_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch so downstream plans know its size and use only the tasks it needs."""
    with cached(rows):
        yield rows.coalesce(choose_partition_count(rows))


def coalesce_to_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to at most the session's shuffle partition count, without a shuffle.

    Each task sends its full sketch for a group to a single merge task. Coalescing prevents that
    task from receiving one sketch per input split of a very large table.
    """
    return rows.coalesce(get_shuffle_partitions(rows.sparkSession))


def rebalance(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition rows evenly into the given number of partitions.

    Without ``partitions``, only batch input too small for one split per core is repartitioned.
    """
    if partitions:
        return rows.repartition(partitions)
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    is_small = estimate_size_bytes(rows) < num_cores * min_split_bytes
    return rows.repartition(num_cores) if is_small else rows
