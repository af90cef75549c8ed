"""Key-based operators for deduplication, scan pruning and primary and foreign key checks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.shaping import get_broadcast_threshold, fits_broadcast
from cartwheel.operators.skew import lookup
from cartwheel.session import checkpoint

_ID_BYTES = 8
_MAX_ID_RANGES = 64
_GRID_BITS = 4
# IN lists longer than this threshold are pushed down to Parquet only as min/max bounds.
_PUSHED_VALUES = "spark.sql.parquet.pushdown.inFilterThreshold"
_IDS_PER_LIST = 256


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(F.min_by(non_key_struct, order).alias("_first"))
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per key and add their 1-based ``position``.

    Spark applies the window group limit both before and after the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: str, is_sorted: bool = True
) -> DataFrame:
    """Filter a large table to the ids in a small batch before joining them.

    Spark cannot broadcast the left side of an outer or anti-join, so it would shuffle the whole
    table for every batch. If the batch's ids fit the broadcast threshold, they filter the scan;
    otherwise the table is returned unchanged. Up to 16,384 ids are pushed down as IN lists, so a
    table sorted by id reads one page per id, however scattered they are. Larger sets are pushed
    down as a few covering ranges. The batch is counted, so cache or checkpoint it.

    Set ``is_sorted`` to False for a table not sorted by id. This disables pushdown, which would
    skip no pages and make Parquet decode each row group's dictionary again for every missing id.
    """
    spark = table.sparkSession
    if fits_broadcast(table) or batch.count() * _ID_BYTES > get_broadcast_threshold(
        spark
    ):
        return table
    if not is_sorted:
        return _semi_join_keys(table, batch, key)
    if spark.conf.get(_PUSHED_VALUES, None) is None:
        spark.conf.set(_PUSHED_VALUES, _IDS_PER_LIST)
    ids = np.unique(batch.select(key).dropna().toArrow()[key].to_numpy())
    use_in_lists = 0 < len(ids) <= _MAX_ID_RANGES * _IDS_PER_LIST
    predicate = (
        _build_in_predicate(key, ids)
        if use_in_lists
        else _build_range_predicate(key, ids, ids)
    )
    return _semi_join_keys(table.filter(predicate), batch, key)


def _semi_join_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join on the batch's ids, checkpointed because Spark misses its cache in a self-join.

    The caller's join would otherwise rerun a stateful streaming step with many partitions per task.
    """
    return table.join(F.broadcast(checkpoint(batch.select(key))), key, "left_semi")


def filter_by_ranges(
    df: DataFrame, key: str, ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Keep rows whose id falls in one of any number of sorted, disjoint, inclusive ranges."""
    if not ranges:
        return df.filter("false")
    lower_bounds, upper_bounds = np.array(ranges, np.int64).T
    ranges_df = df.sparkSession.createDataFrame(
        pa.table({"_low": lower_bounds, "_high": upper_bounds})
    )
    return join_ranges(
        df.filter(_build_range_predicate(key, lower_bounds, upper_bounds)),
        key,
        ranges_df,
        "_low",
        "_high",
    )


def join_ranges(
    df: DataFrame, key: str, ranges: DataFrame, lower_column: str, upper_column: str
) -> DataFrame:
    """Inner-join rows by id to disjoint, inclusive ranges, adding the range's other columns.

    Binning avoids a nested loop join. Each range uses the smallest of 16 bin sizes that is at least
    as wide as the range. It spans at most two bins and shares each with few other ranges, so an
    equi-join on the bin finds the matches efficiently.
    """
    width_bits = F.length(F.bin(F.try_subtract(upper_column, lower_column)))
    shift = F.least(F.ceil(width_bits / _GRID_BITS) * _GRID_BITS, F.lit(63)).cast("int")
    binned_ranges = ranges.withColumn("_shift", shift)
    shifts = [row[0] for row in binned_ranges.select("_shift").distinct().collect()]
    endpoint_bins = F.array(
        *(
            F.expr(f"shiftright({bound}, _shift)")
            for bound in (lower_column, upper_column)
        )
    )
    return (
        df.withColumn("_shift", F.explode(F.lit(shifts).cast("array<int>")))
        .withColumn("_cell", F.expr(f"shiftright({key}, _shift)"))
        .join(
            binned_ranges.withColumn(
                "_cell", F.explode(F.array_distinct(endpoint_bins))
            ),
            ["_shift", "_cell"],
        )
        .filter(F.col(key).between(F.col(lower_column), F.col(upper_column)))
        .select(*df.columns, *ranges.drop(lower_column, upper_column).columns)
    )


def _build_in_predicate(key: str, ids: np.ndarray) -> str:
    """Build a SQL predicate of chunked IN lists that matches exactly the given sorted ids."""
    chunks = np.array_split(ids, -(-len(ids) // _IDS_PER_LIST))
    return " OR ".join(
        f"{key} >= {chunk[0]}L AND {key} <= {chunk[-1]}L AND {key} IN ({'L, '.join(map(str, chunk))}L)"
        for chunk in chunks
    )


def _build_range_predicate(
    key: str, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> str:
    """Build a few BETWEEN clauses that cover all the sorted ranges and exclude the widest gaps."""
    if not len(lower_bounds):
        return "false"
    split_indices = np.sort(
        np.argsort(lower_bounds[1:].astype(float) - upper_bounds[:-1])[
            1 - _MAX_ID_RANGES :
        ]
    )
    ranges = zip(
        lower_bounds[np.append(0, split_indices + 1)],
        upper_bounds[np.append(split_indices, -1)],
    )
    return " OR ".join(f"{key} BETWEEN {first}L AND {last}L" for first, last in ranges)


def anti_join_existing(
    df: DataFrame, table: DataFrame, key: str, is_sorted: bool = True
) -> DataFrame:
    """Return rows whose id is not in ``table``, reading only the table's key column.

    Expects one row per id. ``is_sorted`` is passed to ``prefilter_by_keys``.
    """
    existing_keys = table.select(key)
    if not fits_broadcast(existing_keys):
        df = checkpoint(df)
    existing_keys = prefilter_by_keys(existing_keys, df, key, is_sorted)
    return df.join(existing_keys, key, "left_anti").select(*df.columns)


def orphans(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return rows whose foreign key has no match in ``table``. Null keys are not violations."""
    return lookup(
        df.filter(F.col(key).isNotNull()), table.select(key), [key], "left_anti"
    )


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate key with its ``row_count``."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))
