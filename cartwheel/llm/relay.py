"""Multi-stage shuffle that routes records to any number of targets without tiny blocks.

If every sender wrote one block per target, the block count would grow quadratically with corpus
size and each block would shrink to a single record. Each sender therefore writes at most
``fan_out`` blocks. With more targets than that, intermediate stages merge the blocks of
``fan_out`` senders at a time and repartition them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartwheel.llm import arrays
from cartwheel.llm.batches import Columns, record_batch, nullable_schema

SHUFFLE_BLOCK_SCHEMA = "target long, sender long, records long, payload binary"
FAN_OUT = 2**10


@dataclass(frozen=True)
class ShuffleRoute:
    """Shuffle plan for an approximate sender count, a target count and a record field count."""

    senders: int
    targets: int
    fields: int
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    @property
    def relays(self) -> int:
        """Number of intermediate shuffle stages between a sender and its target."""
        return next(n for n in range(64) if self.fan_out ** (n + 1) >= self.targets)

    def post(self, records: np.ndarray, targets: np.ndarray, sender: int) -> Columns:
        """Encode one sender's blocks. Multi-stage routes tag records with target and sender."""
        if not self.relays:
            return _encode_blocks(records, targets, sender)
        tagged_records = np.vstack([records, targets, np.full(len(targets), sender)])
        return _encode_blocks(tagged_records, self._stops(targets, 1), sender)

    def carry(self, blocks: DataFrame) -> DataFrame:
        """Run the intermediate stages, after which each block has its final ``target``."""
        for stage in range(1, self.relays + 1):
            blocks = self._relayed(blocks, stage)
        return blocks

    def opened(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode received blocks into their records and each record's original sender."""
        if not self.relays:
            return _decode_blocks(blocks, self.fields)
        tagged_records, _ = _decode_blocks(blocks, self.fields + 2)
        return tagged_records[:-2], tagged_records[-1]

    def in_portions(
        self, blocks: pa.Table, records: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Decode received blocks in chunks, so that the remaining blocks stay compressed."""
        for chunk in arrays.slice_by_weight(blocks["records"].to_numpy(), records):
            yield self.opened(blocks[chunk])

    def _stops(self, targets: np.ndarray, stage: int) -> np.ndarray:
        if stage > self.relays:
            return targets
        target_hashes = arrays.mix64(targets.astype(np.uint64))
        return (target_hashes % np.uint64(self.fan_out**stage)).astype(np.int64)

    def _relayed(self, blocks: DataFrame, stage: int) -> DataFrame:
        schema = to_arrow_schema(nullable_schema(SHUFFLE_BLOCK_SCHEMA))

        def repartition_blocks(group: pa.Table) -> pa.Table:
            tagged_records, _ = _decode_blocks(group.sort_by("sender"), self.fields + 2)
            next_targets = self._stops(tagged_records[-2], stage + 1)
            next_blocks = _encode_blocks(
                tagged_records, next_targets, group["lane"][0].as_py()
            )
            return pa.Table.from_batches([record_batch(next_blocks, schema)])

        n_lanes = self.senders // self.fan_out**stage + 1
        sender = F.xxhash64("sender") if stage == 1 else F.col("sender")
        groups = blocks.withColumn("lane", F.pmod(sender, F.lit(n_lanes))).groupBy(
            "target", "lane"
        )
        return groups.applyInArrow(
            repartition_blocks, nullable_schema(SHUFFLE_BLOCK_SCHEMA)
        )


def _encode_blocks(
    records: np.ndarray, targets: np.ndarray, sender: int = 0
) -> Columns:
    """Encode one block per target from ``records``, an integer matrix with one row per field.

    The first field is delta-encoded and all fields are split into byte planes, which compress to
    little more than the bits that vary.
    """
    order = np.argsort(targets, kind="stable")
    records = records.astype(np.int64, copy=False)[:, order]
    targets = targets[order]
    bounds = arrays.run_offsets(targets)
    codec = pa.Codec("zstd", 1)
    payloads = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        block = records[:, start:end].copy(order="C")
        block[0, 1:] = np.diff(block[0])
        planes = block.view(np.uint8).reshape(len(block), -1, 8).transpose(0, 2, 1)
        payloads.append(codec.compress(planes.tobytes(), asbytes=True))
    return {
        "target": targets[bounds[:-1]],
        "sender": np.full(len(payloads), sender),
        "records": np.diff(bounds),
        "payload": pa.array(payloads, pa.binary()),
    }


def _decode_blocks(blocks: pa.Table, fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode blocks into their records and each record's sender."""
    counts = blocks["records"].to_numpy()
    codec = pa.Codec("zstd")
    records = np.empty((fields, counts.sum()), np.int64)
    start = 0
    byte_view = records.view(np.uint8).reshape(fields, counts.sum(), 8)
    for count, payload in zip(counts.tolist(), blocks["payload"]):
        planes = np.frombuffer(
            codec.decompress(payload.as_buffer(), fields * count * 8), np.uint8
        )
        byte_view[:, start : start + count] = planes.reshape(
            fields, 8, count
        ).transpose(0, 2, 1)
        np.cumsum(
            records[0, start : start + count], out=records[0, start : start + count]
        )
        start += count
    return records, np.repeat(blocks["sender"].to_numpy(), counts)
