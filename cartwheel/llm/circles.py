"""Resolve most pairs in a large near-duplicate cluster with one comparison per member.

Members are compared with a pivot, and those close to it form the cluster's core. Jaccard distance
satisfies the triangle inequality, so two sets within half the distance threshold of any pivot match
each other. If only connected components are needed, it is enough that each set matches a pivot that
is itself a member. The choice of pivot affects performance only, not correctness.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrays import search_sorted
from cartwheel.llm.batches import Columns, map_batches
from cartwheel.llm.corpus import stored
from cartwheel.llm.segments import map_buckets
from cartwheel.operators.keys import top_n_per_key
from cartwheel.operators.skew import lookup

# Maximum number of members sampled per cluster to select its pivot.
_MAX_VOTERS = 15


def find_cluster_cores(
    sets_df: DataFrame, threshold_pct: int, all_linked: bool
) -> DataFrame:
    """Return ``row``, ``crowd`` (the cluster id) and ``copies`` for each set in a cluster's core.

    ``n_shingles`` is a set's size, and ``shingles`` holds the sorted shingles it shares with any
    other set. A core is connected by edges with Jaccard similarity of at least ``threshold_pct``
    percent. If ``all_linked`` is true, every pair of core members meets the threshold.
    """
    doubled_pivot_pct = threshold_pct + (100 if all_linked else threshold_pct)

    def select_pivot(sample: pa.Table) -> Iterator[Columns]:
        sample_sets = _sets(sample["shingles"])
        shingles, counts = np.unique(np.concatenate(sample_sets), return_counts=True)
        pivot = shingles[2 * counts > len(sample_sets)]
        pivot_size = len(pivot)
        sizes = sample["n_shingles"].to_numpy()
        if not all_linked:
            overlaps = np.array(
                [_intersection_size(pivot, other) for other in sample_sets]
            )
            closest = np.argmax(overlaps / (pivot_size + sizes - overlaps))
            pivot, pivot_size = sample_sets[closest], sizes[closest]
        cluster_id = sample["target"].to_numpy()[:1]
        yield {
            "crowd": cluster_id,
            "pivot": pa.array([pivot.tobytes()]),
            "size": np.array([pivot_size]),
        }

    def filter_core_members(_: int, batch: pa.RecordBatch) -> Iterator[Columns]:
        overlaps = np.array(
            list(
                map(_intersection_size, _sets(batch["pivot"]), _sets(batch["shingles"]))
            )
        )
        unions = batch["size"].to_numpy() + batch["n_shingles"].to_numpy() - overlaps
        core_members = batch.filter(200 * overlaps >= doubled_pivot_pct * unions)
        yield {name: core_members[name] for name in ("row", "crowd", "copies")}

    sample_df = top_n_per_key(sets_df, ["crowd"], [F.xxhash64("row")], _MAX_VOTERS)
    sample_df = sample_df.withColumnRenamed("crowd", "target")
    pivots_df = stored(
        map_buckets(sample_df, select_pivot, "crowd long, pivot binary, size long")
    )
    joined_df = lookup(sets_df, pivots_df, ["crowd"], "inner")
    return stored(
        map_batches(
            joined_df,
            "shingles",
            filter_core_members,
            "row long, crowd long, copies long",
        )
    )


def _sets(blobs: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(blob, np.uint64) for blob in blobs.to_pylist()]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(search_sorted(left, right)[1])
