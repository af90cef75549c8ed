"""Range-partition documents into shards of nearly equal byte size using sampled splitters.

Records are sorted by text hash and then by id, which randomizes the corpus order and keeps
duplicates adjacent. A size-weighted sample provides splitters for many small key ranges. Exact
range sizes are then computed, oversized ranges are resampled and split, and consecutive ranges
are assigned to shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.arrays import lengths_to_offsets
from cartwheel.llm.corpus import MAX_ID, ordering_id, stored, unwrap_source, wrap_source
from cartwheel.operators.shaping import get_shuffle_partitions

_KEY = np.dtype("S16")
_MIN_LONG = -(2**63)
_SAMPLES_PER_RANGE = 8
_SKEW_FACTOR = 2
_RANGES_PER_SHARD = 128
_RANGES_PER_TASK = 4
# Limits the data collected to the driver and broadcast, which is tens of bytes per range.
_MAX_SHARDS = 2**13


def assign_shards(
    documents: DataFrame, n_shards: int, keep_text: bool = True
) -> DataFrame:
    """Add each record's ``size``, zero-based ``shard`` and contiguous ``slot`` within the shard.

    The size is the text's UTF-8 byte length plus one, so null and empty texts have size 1. A shard
    deviates from its target size by at most one range: about 2% of the target, or one long text.
    Identical texts stay together unless they overflow a range, in which case they are split by id.
    Rows with the same text and id get consecutive slots. Small inputs may leave some shards empty.
    The result depends on the rows and the session's shuffle partition count, not on the input
    partitioning. More than 8,192 shards are rejected, since each needs 128 ranges for this balance.
    """
    if not 0 < n_shards <= _MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {_MAX_SHARDS}")
    text = F.coalesce(F.col("source.text"), F.lit(""))
    source = F.col("source") if keep_text else F.col("source").dropFields("text")
    records = stored(
        wrap_source(documents).select(
            source.alias("source"),
            F.xxhash64(text).alias("hash"),
            ordering_id(F.col("source.doc_id")).alias("id"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
        )
    )
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    n_ranges = max(n_shards * _RANGES_PER_SHARD, n_partitions * _RANGES_PER_TASK)
    splitters, sizes, counts = _compute_splitters(records.drop("source"), n_ranges)

    midpoints = lengths_to_offsets(sizes)[:-1] + sizes / 2
    shards = np.minimum(
        midpoints * n_shards / max(sizes.sum(), 1), n_shards - 1
    ).astype(np.int32)
    row_offsets = lengths_to_offsets(counts)[:-1]
    first_slot = row_offsets - row_offsets[np.searchsorted(shards, shards)]
    layout = pa.table(
        {"range": np.arange(len(sizes)), "shard": shards, "first_slot": first_slot}
    )

    range_window = Window.partitionBy("range").orderBy("hash", "id")
    sharded = (
        records.withColumn("range", _range_of(splitters))
        .withColumn("place", F.row_number().over(range_window) - 1)
        .join(F.broadcast(documents.sparkSession.createDataFrame(layout)), "range")
    )
    slot = F.col("first_slot") + F.col("place")
    return unwrap_source(
        sharded, {"size": F.col("size"), "shard": F.col("shard"), "slot": slot}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` directory per shard, with file name order matching slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_splitters(
    records: DataFrame, n_ranges: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted splitters and the byte size and row count of each resulting range."""
    total_size = records.agg(F.sum("size")).first()[0] or 0
    target_size = max(total_size / n_ranges, 1)
    splitters = np.empty(0, _KEY)
    pending = records
    iteration = 0
    while True:
        refined = np.union1d(
            splitters, _sample_splitters(pending, target_size, iteration)
        )
        bucketed = records.withColumn("range", _range_of(refined))
        sizes, counts, oversized = _compute_range_stats(
            bucketed, len(refined) + 1, _SKEW_FACTOR * target_size
        )
        if not oversized.any() or len(refined) == len(splitters):
            return refined, sizes, counts
        skewed = records.sparkSession.createDataFrame(
            pa.table({"range": np.flatnonzero(oversized)})
        )
        splitters = refined
        pending = bucketed.join(F.broadcast(skewed), "range")
        iteration = iteration + 1


def _sample_splitters(
    records: DataFrame, target_size: float, iteration: int
) -> np.ndarray:
    """Select splitters roughly ``target_size`` bytes apart from a size-weighted sample."""
    stride = target_size / _SAMPLES_PER_RANGE
    uniform = F.pmod(F.xxhash64("hash", "id", F.lit(iteration)), F.lit(2**40)) / 2**40
    sampled_records = records.filter(uniform * stride < F.col("size"))
    weight = F.sum(F.greatest(F.col("size").cast("double"), F.lit(stride)))
    sample = sampled_records.groupBy("hash", "id").agg(weight.alias("weight")).toArrow()
    sample = sample.sort_by([("hash", "ascending"), ("id", "ascending")])
    hashes, ids, weights = (
        sample[name].to_numpy() for name in ("hash", "id", "weight")
    )

    # If a single record fills a range, end the range there by also splitting at the next key.
    is_large = weights >= target_size
    is_max_id = ids == MAX_ID
    end_keys = _keys(hashes + is_max_id, ids + 1)[is_large]

    cumulative_weights = np.cumsum(weights)
    is_splitter = (
        cumulative_weights // target_size
        > (cumulative_weights - weights) // target_size
    )
    hashes = hashes[is_splitter]
    ids = ids[is_splitter]
    is_new_hash = np.ones(len(hashes), bool)
    is_new_hash[1:] = hashes[1:] != hashes[:-1]
    return np.union1d(
        _keys(hashes, np.where(is_new_hash & (iteration == 0), _MIN_LONG, ids)),
        end_keys,
    )


def _compute_range_stats(
    bucketed: DataFrame, n_ranges: int, max_size: float
) -> tuple[np.ndarray, ...]:
    """Return each range's byte size, row count and whether it is both oversized and splittable."""
    key = F.struct("hash", "id")
    range_stats = bucketed.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        ((F.sum("size") > max_size) & (F.min(key) != F.max(key))).alias("overfull"),
    )
    table = range_stats.toArrow()
    columns = (
        np.zeros(n_ranges, np.int64),
        np.zeros(n_ranges, np.int64),
        np.zeros(n_ranges, bool),
    )
    for column, name in zip(columns, ("size", "rows", "overfull")):
        column[table["range"].to_numpy()] = table[name].to_numpy()
    return columns


def _keys(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Encode signed (hash, id) pairs as order-preserving byte strings."""
    unsigned = np.stack([hashes, ids], axis=1).astype(np.int64) ^ _MIN_LONG
    return unsigned.astype(">i8").view(_KEY).ravel()


def _range_of(splitters: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def find_range(hashes: pa.Array, ids: pa.Array) -> pa.Array:
        keys = _keys(hashes.to_numpy(), ids.to_numpy())
        return pa.array(np.searchsorted(splitters, keys, "right"))

    return find_range("hash", "id")
