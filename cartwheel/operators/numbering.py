"""Consecutive row numbers, computed in parallel."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ordered import SLICE_COLUMN, Order, range_partition_and_sort
from cartwheel.session import checkpoint

# Large enough for one offset per input split on a few hundred terabytes of data.
_MAX_BROADCAST_BYTES = 256 * 2**20


def number_rows_by_run(
    df: DataFrame, run_columns: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Number rows from 1 without a shuffle, and return them with the row count.

    A run is a contiguous block of rows in one partition, such as a file split. Runs are ordered by
    ``run_columns``, which must be non-null. ``df`` is evaluated twice and must keep the same
    partitioning and row order, so cache or checkpoint it. One offset per run is collected and
    broadcast; if the offsets are too large to broadcast, the rows are shuffled by run instead.
    """
    df = df.withColumn(output_column, F.monotonically_increasing_id())
    run_stats = df.groupBy(*run_columns).agg(
        F.min(output_column).alias("_first"), F.count("*").alias("_rows")
    )
    runs = run_stats.toArrow().sort_by(
        [(column, "ascending") for column in run_columns]
    )
    run_starts = list(accumulate(runs["_rows"].to_pylist(), initial=1))
    offsets = [
        start - first_id
        for start, first_id in zip(run_starts, runs["_first"].to_pylist())
    ]
    offsets_table = runs.select(list(run_columns)).append_column(
        "_shift", pa.array(offsets, pa.int64())
    )
    offsets_df = df.sparkSession.createDataFrame(offsets_table)
    if offsets_table.nbytes <= _MAX_BROADCAST_BYTES:
        offsets_df = F.broadcast(offsets_df)
    numbered = df.join(offsets_df, list(run_columns)).withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    )
    return numbered.select(*df.columns), run_starts[-1] - 1


def number_rows(
    df: DataFrame, order: Order, output_column: str, after: int = 0
) -> DataFrame:
    """Number rows consecutively from ``after + 1`` by ``order``, which must have no ties."""
    numbered, _ = number_rows_by_run(
        checkpoint(range_partition_and_sort(df, order)), [SLICE_COLUMN], output_column
    )
    return numbered.withColumn(output_column, F.col(output_column) + after).drop(
        SLICE_COLUMN
    )
