"""Base classes for tables that are updated incrementally from a message stream."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartwheel.operators.shaping import SHUFFLE_PARTITIONS_CONF
from cartwheel.session import settings
from cartwheel.sources.files import Location
from cartwheel.sources.tables import UpsertTable

# Reads the current product dimension, which loads may append to while a stream is running.
ProductReader = Callable[[], DataFrame]

# Version 1 is reserved for a table's initial rows.
_VERSION_OF_FIRST_BATCH = 2


class LiveTable(ABC):
    """A streaming result table, stored in one directory with its checkpoint and state.

    Each micro-batch writes one version of every table, committing the result before the state it
    was computed from. A replayed batch skips versions that already exist, so no message is counted
    twice. There are no watermarks, so late data is never dropped.
    """

    # Whether the constructor takes a ``ProductReader`` after ``folder``.
    needs_products = False

    def __init__(self, spark: SparkSession, folder: str):
        self.location = Location(spark, folder)

    @abstractmethod
    def plan(self, messages: DataFrame) -> DataFrame:
        """Build the streaming transformation for the job."""

    @abstractmethod
    def update(self, batch_df: DataFrame, version: int) -> None:
        """Write the changes from one micro-batch of ``plan`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result."""

    def start(
        self, messages: DataFrame, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``.

        ``partitions`` overrides the session's shuffle partition count for this job. Spark keeps
        one state store per partition, so the count is fixed after the first run.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.update(batch_df, batch_id + _VERSION_OF_FIRST_BATCH)

        writer = (
            self.plan(messages)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = writer.option(
            "checkpointLocation", (self.location / "_checkpoint").path
        )
        conf_overrides = (
            {SHUFFLE_PARTITIONS_CONF: str(partitions)} if partitions else {}
        )
        with settings(messages.sparkSession, conf_overrides):
            return (writer.trigger(**trigger) if trigger else writer).start()


class LiveAggregate(LiveTable):
    """A streaming aggregation whose changed rows are upserted.

    Spark performs partial aggregation before the shuffle, so hot keys do not cause skew, and keeps
    one row of state per key.
    """

    schema: StructType
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            self.location / "result", self.schema, self.keys, self.keys[0]
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        if version > self.table.version():
            self.store(batch_df, version)
        else:
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    def store(self, updates_df: DataFrame, version: int) -> None:
        self.table.upsert(updates_df, version)

    def read(self) -> DataFrame:
        return self.table.read()
