"""Replay a topic dump through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.shaping import estimate_size_bytes
from cartwheel.session import new_scratch_path
from cartwheel.sources.topic import FolderTopic

_BATCH_BYTES_PER_CORE = 64 * 2**20


def split_by_offset(dump_df: DataFrame, num_segments: int) -> list[DataFrame]:
    """Split a dump into at most ``num_segments`` contiguous offset ranges of similar size."""
    offset = F.col("msg_offset")
    quantiles = [i / num_segments for i in range(1, num_segments)]
    split_points = (
        dump_df.agg(F.percentile_approx(offset, quantiles, 30 * num_segments)).first()[
            0
        ]
        if quantiles
        else None
    )
    bounds = [None, *sorted(set(split_points or [])), None]
    segments = []
    for lower_bound, upper_bound in zip(bounds, bounds[1:]):
        segment = (
            dump_df if lower_bound is None else dump_df.filter(offset > lower_bound)
        )
        segments.append(
            segment if upper_bound is None else segment.filter(offset <= upper_bound)
        )
    return segments


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data currently in its source.

    Waits twice because the first call can return after a trigger that listed the source just
    before the latest data arrived.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def replay(
    dump_df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Start a streaming query, replay the dump in offset order, and then stop the query.

    ``batches`` is increased if each batch would otherwise be too large for the available cores.
    """
    spark = dump_df.sparkSession
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if dump_df.inputFiles():
        batches = max(batches, estimate_size_bytes(dump_df) // max_batch_bytes + 1)
    topic = FolderTopic(spark, new_scratch_path(spark, "replay"))
    first_segment, *remaining_segments = split_by_offset(dump_df, batches)
    topic.append(first_segment)
    query = start_query(topic.read_stream())
    try:
        wait_until_caught_up(query)
        for segment in remaining_segments:
            topic.append(segment)
            wait_until_caught_up(query)
    finally:
        query.stop()
