"""Hot key detection and skew-aware joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.shaping import (
    get_min_rows_per_task,
    fits_broadcast,
    get_shuffle_partitions,
    choose_partition_count,
)
from cartwheel.session import cached, checkpoint_as_table

_SAMPLES_PER_HOT_KEY = 100
_SALT_COLUMN = "_salt"


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to the number of tasks to distribute it across.

    A key is hot if it would fill half a shuffle partition and meets the minimum rows per task,
    so there are at most twice as many hot keys as partitions. Counts are estimated from a sample.
    They only affect partitioning, never results.
    """
    spark = rows.sparkSession
    min_rows = get_min_rows_per_task(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    counts = (
        rows.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("key"))
        .head(max_hot_keys + 1)
    )
    if not counts:
        return {}
    grand_total, *top_keys = counts
    rows_per_bucket = grand_total["count"] / max_hot_keys
    threshold = max(rows_per_bucket, min_rows * fraction)
    return {
        key: int(count / rows_per_bucket) + 1
        for key, count in top_keys
        if count >= threshold
    }


def is_hot(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    return F.xxhash64(*keys).isin(list(hot_keys))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise, each hot key
    is salted across several tasks, and only the table rows for hot keys are replicated.
    ``how`` is inner, left, left_semi or left_anti. If ``rows`` is expensive to compute, pass its
    source as ``like`` to sample that for hot keys instead.
    """
    hot_keys = (
        {}
        if fits_broadcast(table)
        else find_hot_keys(rows if like is None else like, keys)
    )
    if not hot_keys:
        return rows.join(table, list(keys), how)

    salted = _add_salt(rows, keys, hot_keys)
    replicated = _replicate_per_salt(table, keys, hot_keys)
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that runs an inner ``lookup`` of ``rows`` against a given table.

    The rows are salted, shuffled and cached once, so each call only shuffles its lookup table.
    """
    hot_keys = find_hot_keys(rows, [key])
    join_keys = [key, _SALT_COLUMN]
    salted = _add_salt(rows, [key], hot_keys).repartition(
        choose_partition_count(rows), *join_keys
    )
    with cached(salted.sortWithinPartitions(*join_keys)) as cached_df:
        yield lambda table: cached_df.join(
            _replicate_per_salt(table, [key], hot_keys), join_keys
        ).drop(_SALT_COLUMN)


def _salt_bucket_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    if not hot_keys:
        return F.lit(1)
    entries = ", ".join(
        f"{key}L, {num_buckets}" for key, num_buckets in hot_keys.items()
    )
    return F.when(
        is_hot(keys, hot_keys), F.expr(f"map({entries})")[F.xxhash64(*keys)]
    ).otherwise(1)


def _add_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Add a deterministic, content-based salt so task retries partition rows identically.

    Duplicate rows get the same salt, so callers should pre-aggregate them or include a unique ID.
    """
    return rows.withColumn(
        _SALT_COLUMN,
        F.pmod(_content_hash(rows), _salt_bucket_count(keys, hot_keys)).cast("int"),
    )


def _content_hash(rows: DataFrame) -> Column:
    """Hash all columns. Maps and variants are cast to strings because Spark cannot hash them."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = F.col(f"`{name.replace('`', '``')}`")
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return F.xxhash64(*(to_hashable(name, dtype) for name, dtype in rows.dtypes))


def _replicate_per_salt(
    table: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    return table.withColumn(
        _SALT_COLUMN,
        F.explode(F.sequence(F.lit(0), _salt_bucket_count(keys, hot_keys) - 1)),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1_000
) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, for jobs that generate pairs.

    A key with many rows on both sides is split into tiles of about ``tile_rows`` by ``tile_rows``,
    so no single task produces all the pairs of a large group. Each side is read twice.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left"))
    tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
    grids = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / tile_rows).alias("_height"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_width"),
    )
    multi_tile_grids = checkpoint_as_table(
        grids.filter(F.col("_height") * F.col("_width") > 1)
    )
    tile_counts = {
        "_row": F.coalesce("_height", F.lit(1)),
        "_column": F.coalesce("_width", F.lit(1)),
    }

    def assign_tiles(rows: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            lookup(rows, multi_tile_grids, keys)
            .withColumn(hash_axis, F.pmod(_content_hash(rows), tile_counts[hash_axis]))
            .withColumn(
                replica_axis,
                F.explode(
                    F.sequence(F.lit(0).cast("long"), tile_counts[replica_axis] - 1)
                ),
            )
            .drop("_height", "_width")
            .repartition(get_shuffle_partitions(rows.sparkSession), *keys, *tile_counts)
        )

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), [*keys, *tile_counts]
    )
    return joined.drop(*tile_counts)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left-sided equi-join using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
