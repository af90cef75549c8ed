"""Topics of unkeyed messages, backed by Kafka or by a Parquet directory.

Both return ``MESSAGE_SCHEMA``, so downstream jobs can use them interchangeably.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.times import from_epoch_micros
from cartwheel.schemas import MESSAGE_SCHEMA
from cartwheel.sources.files import Location
from cartwheel.sources.locks import WriterLock
from cartwheel.sources.tables import LoadTable

# Kafka's sentinel value for the earliest offset of a partition.
_EARLIEST_OFFSET = -2


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, with the broker timestamp in UTC."""
    return records_df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_epoch_micros(F.unix_micros("timestamp")).alias("appended_at"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    messages_per_batch: int = 50_000_000

    # Spark reads each topic partition as contiguous ranges in ascending offset order.
    in_order = True

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def backlog_options(
        self, start_offsets: Mapping[int, int | None]
    ) -> dict[str, str]:
        offsets = {
            p: _EARLIEST_OFFSET if start is None else start
            for p, start in start_offsets.items()
        }
        return {
            **self.source_options(),
            "startingOffsets": json.dumps({self.name: offsets}),
        }

    def range_options(self, offset_ranges: Mapping[int, range]) -> dict[str, str]:
        options = self.backlog_options(
            {p: offsets.start for p, offsets in offset_ranges.items()}
        )
        del options["subscribe"]
        return {
            **options,
            "assign": json.dumps({self.name: list(offset_ranges)}),
            "endingOffsets": json.dumps(
                {self.name: {p: r.stop for p, r in offset_ranges.items()}}
            ),
        }

    def read(self) -> DataFrame:
        return self._read(self.source_options())

    def read_from(self, start_offsets: Mapping[int, int | None]) -> DataFrame:
        """Read from the given offsets (None means earliest). Every partition must be listed."""
        return self._read(self.backlog_options(start_offsets))

    def read_ranges(self, offset_ranges: Mapping[int, range]) -> DataFrame:
        """Read the given offset range from each listed partition."""
        return self._read(self.range_options(offset_ranges))

    def _read(self, options: Mapping[str, str]) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def read_stream(self) -> DataFrame:
        """Stream from the earliest offset, splitting any backlog into bounded micro-batches."""
        reader = self.spark.readStream.format("kafka")
        reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return from_kafka_records(reader.options(**self.source_options()).load())

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each ``payload`` with at-least-once delivery."""
        records_df = payloads_df.select(F.col("payload").alias("value"))
        records_df.write.format("kafka").options(**self.sink_options()).save()


class FolderTopic:
    """A topic backed by Parquet files. Each segment is committed atomically."""

    # Spark orders input files by size, not by offset.
    in_order = False

    def __init__(self, spark: SparkSession, path: str):
        self._segments = LoadTable(Location(spark, path), MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self._segments.read()

    def read_from(self, start_offsets: Mapping[int, int | None]) -> DataFrame:
        """Read each partition from its start offset, if any, skipping earlier row groups."""
        known_offsets = {
            partition: start
            for partition, start in start_offsets.items()
            if start is not None
        }
        predicates = (
            f"(msg_partition <> {p} OR msg_offset >= {start})"
            for p, start in known_offsets.items()
        )
        return self.read().filter(" AND ".join(predicates) or "true")

    def read_ranges(self, offset_ranges: Mapping[int, range]) -> DataFrame:
        """Read the given offset range from each listed partition."""
        predicates = (
            f"msg_partition = {p} AND msg_offset >= {offsets[0]} AND msg_offset <= {offsets[-1]}"
            for p, offsets in offset_ranges.items()
        )
        return self.read().filter(" OR ".join(predicates))

    def read_stream(self) -> DataFrame:
        self._segments.create()
        location = self._segments.location
        reader = location.spark.readStream.schema(MESSAGE_SCHEMA)
        return reader.option("recursiveFileLookup", True).parquet(location.path)

    def append(self, messages_df: DataFrame) -> None:
        """Append messages with preassigned offsets, which must exceed their partition's latest."""
        self._segments.append(messages_df, uuid.uuid4().hex)

    def publish(self, payloads_df: DataFrame) -> None:
        """Append each ``payload`` to partition 0 with a new offset."""
        with WriterLock(self._segments.location / "_offsets"):
            next_offset = (
                self.read()
                .agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0)))
                .first()[0]
            )
            self.append(
                payloads_df.select(
                    F.lit(0).alias("msg_partition"),
                    (F.monotonically_increasing_id() + next_offset).alias("msg_offset"),
                    from_epoch_micros(F.unix_micros(F.current_timestamp())).alias(
                        "appended_at"
                    ),
                    "payload",
                )
            )


Topic = KafkaTopic | FolderTopic
