"""Compare all positions in a corpus without shuffling one row per position.

The corpus is materialized once in segments of a few megabytes. Each segment pre-aggregates its
fingerprint counts and shuffles them to hash buckets in compressed blocks. The buckets sum the
counts and return only duplicate fingerprints. A fingerprint therefore costs a few bytes, and even
a hot key that covers a third of the corpus reaches its bucket only once per segment.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.llm.arrays import flatten_texts, mix64, run_offsets
from cartwheel.llm.batches import (
    ORDINAL_BITS,
    Columns,
    map_batches,
    record_batch,
    nullable_schema,
)
from cartwheel.llm.corpus import stored
from cartwheel.llm.relay import SHUFFLE_BLOCK_SCHEMA, ShuffleRoute
from cartwheel.operators.shaping import get_shuffle_partitions

# Parquet settings for rows that are large and already compressed.
_BLOB_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_BUCKET_RECORDS = 2**20
# Fingerprint bits beyond what the record count needs, for a collision rate of about 1 in 1,000.
_SPARE_BITS = 10


class Segments:
    """Documents materialized in the shared directory as numbered Arrow batches with all columns."""

    def __init__(self, documents: DataFrame):
        self.schema = documents.schema
        serialized = map_batches(
            documents,
            "text",
            _serialize_batch,
            "segment long, n_bytes long, batch binary",
        )
        self._rows = stored(serialized, _BLOB_WRITE_OPTIONS)
        self.count, n_bytes = self._rows.agg(F.count("*"), F.sum("n_bytes")).first()
        self.n_bytes = n_bytes or 0

    def buckets(self, n_records: float) -> int:
        """Return a bucket count for about ``n_records`` so that each bucket fits in task memory."""
        return max(
            get_shuffle_partitions(self._rows.sparkSession),
            int(n_records // _BUCKET_RECORDS) + 1,
        )

    def map(
        self, func: Callable[[int, pa.RecordBatch], Iterator[Columns]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each segment's id and document batch."""
        arrow_schema = to_arrow_schema(nullable_schema(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment, blob in zip(batch["segment"].to_pylist(), batch["batch"]):
                    for columns in func(segment, _deserialize_batch(blob)):
                        yield record_batch(columns, arrow_schema)

        return self._rows.mapInArrow(process_partition, nullable_schema(schema))

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], Iterator[Columns]],
        schema: str | StructType,
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the ``messages`` whose ``target`` is the segment."""
        arrow_schema = to_arrow_schema(nullable_schema(schema))

        def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
            results = func(
                left["segment"][0].as_py(), _deserialize_batch(left["batch"][0]), right
            )
            return _table(results, arrow_schema)

        groups = self._rows.groupBy("segment").cogroup(messages.groupBy("target"))
        return groups.applyInArrow(process_cogroup, nullable_schema(schema))


def row_numbers(segment: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return globally unique row numbers for a segment's documents, independent of their ids."""
    return (segment << ORDINAL_BITS) + np.arange(batch.num_rows)


def segment_of(row_col: str) -> Column:
    return F.shiftright(row_col, ORDINAL_BITS)


def ordinals_of(row_ids: np.ndarray) -> np.ndarray:
    """Extract each document's index within its segment from its global row number."""
    return row_ids & (2**ORDINAL_BITS - 1)


def map_buckets(
    messages: DataFrame, func: Callable[[pa.Table], Iterator[Columns]], schema: str
) -> DataFrame:
    """Group ``messages`` by ``target`` and apply ``func`` to each group."""
    arrow_schema = to_arrow_schema(nullable_schema(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return _table(func(group), arrow_schema)

    return messages.groupBy("target").applyInArrow(
        process_group, nullable_schema(schema)
    )


def truncate_hashes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the most significant ``bits`` bits of each 64-bit hash."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def bucket_of(fingerprints: np.ndarray, bits: int, n_buckets: int) -> np.ndarray:
    return fingerprints // (2**bits // n_buckets + 1)


@dataclass(frozen=True)
class Census:
    """Counts fingerprints across the corpus and reports the duplicates back to each segment.

    Each record holds a fingerprint and a local count, and is returned with the global count. If
    ``owned`` is set, a third field is aggregated to its minimum per fingerprint.
    """

    bits: int
    outward: ShuffleRoute
    back: ShuffleRoute

    @classmethod
    def sized(
        cls,
        segments: Segments,
        n_records: float,
        owned: bool = False,
        max_bits: int = 63,
    ) -> "Census":
        bits = int(n_records).bit_length() + _SPARE_BITS
        n_buckets = segments.buckets(n_records)
        shape = (segments.count, n_buckets)
        n_fields = 2 + owned
        return cls(
            min(bits, max_bits),
            ShuffleRoute(*shape, n_fields),
            ShuffleRoute(*reversed(shape), n_fields),
        )

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        return truncate_hashes(mix64(hashes), self.bits)

    def post(self, records: np.ndarray, segment: int) -> Columns:
        buckets = bucket_of(records[0], self.bits, self.outward.targets)
        return self.outward.post(records, buckets, segment)

    def shared(self, blocks: DataFrame) -> DataFrame:
        """Aggregate the segments' counts and route duplicate fingerprints back to them."""
        return self.back.carry(
            map_buckets(self.outward.carry(blocks), self._add_up, SHUFFLE_BLOCK_SCHEMA)
        )

    def answers(self, blocks: pa.Table) -> np.ndarray:
        """Decode the blocks returned to one segment into records sorted by fingerprint."""
        records, _ = self.back.opened(blocks)
        return records[:, np.argsort(records[0], kind="stable")]

    def _add_up(self, blocks: pa.Table) -> Iterator[Columns]:
        records, senders = self.outward.opened(blocks)
        order = np.argsort(records[0])
        bounds = run_offsets(records[0][order])
        for values, ufunc in zip(records[1:], (np.add, np.minimum)):
            values[order] = np.repeat(
                ufunc.reduceat(values[order], bounds[:-1]), np.diff(bounds)
            )
        is_shared = records[1] > 1
        yield self.back.post(
            records[:, is_shared], senders[is_shared], blocks["target"][0].as_py()
        )


def _serialize_batch(segment: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    yield {
        "segment": np.array([segment]),
        "n_bytes": flatten_texts(batch["text"])[1][-1:],
        "batch": pa.array([sink.getvalue().to_pybytes()]),
    }


def _deserialize_batch(blob: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(blob.as_buffer(), options=options).read_next_batch()


def _table(results: Iterator[Columns], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [record_batch(columns, schema) for columns in results], schema
    )
