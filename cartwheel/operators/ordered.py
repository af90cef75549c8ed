"""Order-dependent operations that avoid sorting an entire group or table in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartwheel.operators.shaping import get_shuffle_partitions
from cartwheel.operators.skew import find_hot_keys, is_hot, join_null_safe, lookup
from cartwheel.session import checkpoint

SLICE_COLUMN = "_slice"
_ROW_COLUMN = "_row"

Order = Sequence[Column | str]


def range_partition_and_sort(
    df: DataFrame, order: Order, num_slices: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, recording each partition (slice) ID in ``SLICE_COLUMN``.

    Spark resamples the range boundaries for each query, so materialize the result before reusing it.
    """
    partitioned = df.repartitionByRange(*([num_slices] if num_slices else []), *order)
    return partitioned.sortWithinPartitions(*order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    keep_slice: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Each entry in ``sums`` becomes the sum of the preceding values (0 if none), and each entry in
    ``lasts`` becomes the last non-null preceding value. ``order`` should be unique within a group.

    Non-skewed groups use a regular window. Hot groups, or the whole table when there are no keys,
    are range-partitioned into slices that are aggregated in parallel and then combined with the
    totals of the preceding slices. ``keep_slice`` retains the slice ID in ``SLICE_COLUMN``.
    """
    sums, lasts = sums or {}, lasts or {}
    df = df.withColumns({**sums, **lasts})
    hot_keys = find_hot_keys(df, keys) if keys else {}

    parts = []
    if keys:
        non_skewed = df.filter(~is_hot(keys, hot_keys)) if hot_keys else df
        aggregated = _aggregate_preceding(
            non_skewed, Window.partitionBy(*keys).orderBy(*order), sums, lasts
        )
        parts.append(aggregated.withColumn(SLICE_COLUMN, F.lit(0)))
    if hot_keys or not keys:
        skewed = df.filter(is_hot(keys, hot_keys)) if hot_keys else df
        parts.append(
            _aggregate_preceding_by_slice(
                skewed, keys, order, sums, lasts, sum(hot_keys.values()) or None
            )
        )
    result = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return result if keep_slice else result.drop(SLICE_COLUMN)


def _aggregate_preceding(
    df: DataFrame, window: WindowSpec, sums: Mapping, lasts: Mapping
) -> DataFrame:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            **{
                name: F.coalesce(F.sum(name).over(preceding), F.lit(0)) for name in sums
            },
            **{name: F.last(name, ignorenulls=True).over(preceding) for name in lasts},
        }
    )


def _aggregate_preceding_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping,
    lasts: Mapping,
    num_slices: int | None,
) -> DataFrame:
    sliced = range_partition_and_sort(df, [*keys, *order], num_slices)
    sliced = checkpoint(sliced.withColumn(_ROW_COLUMN, F.monotonically_increasing_id()))
    slice_keys = [*keys, SLICE_COLUMN]

    def last_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.col(_ROW_COLUMN))
        ).alias(name)

    # One row per (group, slice), bounded by the number of hot keys plus the number of slices.
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sums),
        *map(last_non_null, lasts),
    ]
    slice_window = Window.partitionBy(*keys or [F.lit(0)]).orderBy(SLICE_COLUMN)
    carry_names = {name: f"_carried_{name}" for name in [*sums, *lasts]}
    slice_prefixes = _aggregate_preceding(
        sliced.groupBy(*slice_keys).agg(*agg_exprs), slice_window, sums, lasts
    )

    # Hash partitioning would assign several slices to one task and leave other tasks empty.
    partitioned = sliced.repartitionById(
        num_slices or get_shuffle_partitions(df.sparkSession), SLICE_COLUMN
    )
    partials = _aggregate_preceding(
        partitioned, Window.partitionBy(*slice_keys).orderBy(_ROW_COLUMN), sums, lasts
    )
    return (
        join_null_safe(
            partials,
            F.broadcast(slice_prefixes.withColumnsRenamed(carry_names)),
            slice_keys,
        )
        .withColumns({name: F.col(name) + F.col(carry_names[name]) for name in sums})
        .withColumns({name: F.coalesce(name, carry_names[name]) for name in lasts})
        .drop(_ROW_COLUMN, *carry_names.values())
    )


def compute_lower_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the exact ``median`` (the lower of two middle values) and ``value_count`` per key."""
    counts = checkpoint(df.groupBy(key, value_col).agg(F.count("*").alias("copies")))
    group_sizes = counts.groupBy(key).agg(F.sum("copies").alias("value_count"))
    ranked = with_running_aggregates(
        counts, [key], [value_col], sums={"below": F.col("copies")}
    )
    count_below = F.col("below")
    group_size = F.col("value_count")
    is_median = (2 * count_below < group_size) & (
        2 * (count_below + F.col("copies")) >= group_size
    )
    medians = lookup(ranked, group_sizes, [key], "inner", like=counts).filter(is_median)
    return medians.select(key, F.col(value_col).alias("median"), "value_count")


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """As-of join each left row to the earliest right row with the same keys at or after its time.

    Both sides must have the ``keys``, ``time_col`` and ``tiebreakers`` columns. Among matches with
    equal times, the one with the lowest ``tiebreakers`` is selected. Its time and tiebreakers are
    returned in the struct column ``output_col``.
    """
    candidates = right.select(
        *keys,
        time_col,
        *tiebreakers,
        F.struct(time_col, *tiebreakers).alias(output_col),
    )
    is_left = F.col(output_col).isNull()
    timeline = left.unionByName(candidates, allowMissingColumns=True).withColumn(
        "_is_row", is_left
    )
    reverse_order = [F.desc(time_col), "_is_row", *map(F.desc, tiebreakers)]
    backfilled = with_running_aggregates(
        timeline, keys, reverse_order, lasts={output_col: F.col(output_col)}
    )
    return backfilled.filter("_is_row").drop("_is_row")
