"""Dimension tables stored as plain Parquet, where any reader sees one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.operators.keys import anti_join_existing
from cartwheel.operators.shaping import get_min_rows_per_task
from cartwheel.schemas import TEXT
from cartwheel.sources.files import Location, OwnedPath
from cartwheel.sources.rewrite import KEY_INDEX, Rewriter
from cartwheel.sources.tables import (
    SMALL_PAGE_OPTIONS,
    LoadTable,
    VersionedTable,
    create_empty_df,
)


class Dimension(LoadTable):
    """A dimension with a numbered ``part=...`` partition per write and a ``load_id`` on each row.

    Files are sorted by key and use small pages, so Parquet's page index can locate a batch's ids
    without a full scan. Compacting the many partitions a stream creates would remove files that
    readers are still using. Instead, only their keys are compacted into a hidden index table, so a
    load reads just the index and the latest partitions.
    """

    PART = "part"
    FILE_OPTIONS = SMALL_PAGE_OPTIONS
    LOOSE_PARTS = 16

    def __init__(self, location: Location, schema: StructType):
        """Use the first column of ``schema`` as the key."""
        super().__init__(location, StructType(list(schema)).add("load_id", TEXT))
        self.key = schema.names[0]
        self._key_schema = schema[:1]

    def read(self) -> DataFrame:
        return super().read().drop("load_id")

    def stored_schema(self) -> StructType:
        return StructType(
            [field for field in super().stored_schema() if field.name != "load_id"]
        )

    def insert_absent(self, df: DataFrame, load_id: str | None = None) -> int:
        """Insert rows with new keys, one per key, and return the count. Safe for concurrent writers."""
        self.create()
        with Rewriter(self) as lock:
            last_part = self._last_part()
            new_df = anti_join_existing(df, self._keys_up_to(last_part), self.key)
            staged, count = self._stage_in_order(
                new_df.withColumn("load_id", F.lit(load_id))
            )
            if count:
                lock.confirm()
                staged.publish(self.folder(_format_part_name(last_part + 1)))
            else:
                staged.remove()
        return count

    def compact(self) -> int:
        """Compact all partitions into one sorted by key and return the original partition count.

        Loads may run concurrently, but queries that are reading the dimension must be rerun.
        """
        with Rewriter(self) as rewriter:
            partitions = [
                row.part
                for row in self.read_with_loads().select("part").distinct().collect()
            ]
            if len(partitions) > 1:
                part_name = _format_part_name(self._last_part() + 1)
                compacted_df = self.read_with_loads().withColumn(
                    "part", F.lit(part_name)
                )
                rewriter.replace(
                    [part_name],
                    compacted_df.repartitionByRange(self.key),
                    dropped=partitions,
                )
        return len(partitions)

    def _stage_in_order(self, df: DataFrame) -> tuple[OwnedPath, int]:
        """Stage the rows sorted by key and return the staged path and row count.

        Large batches are range-partitioned; otherwise a key lookup would read a page of every file.
        """
        spark = self.location.spark
        staged = self.stage(df.sortWithinPartitions(self.key))
        staged_df = spark.read.schema(self.schema).parquet(staged.location.path)
        count = staged_df.count()
        if count <= get_min_rows_per_task(spark) or len(staged_df.inputFiles()) == 1:
            return staged, count
        try:
            return self.stage(staged_df.orderBy(self.key)), count
        finally:
            staged.remove()

    def _last_part(self) -> int:
        return int(
            (self.location.last_name("part=[0-9]*") or "0").removeprefix("part=")
        )

    def _keys_up_to(self, last_part: int) -> DataFrame:
        """Return all keys through ``last_part``, updating the key index if it is behind.

        Index version ``v`` covers the first ``v * LOOSE_PARTS`` partitions.
        """
        index = VersionedTable(self.location / KEY_INDEX, self._key_schema, self.key)
        last_indexed = index.version() * self.LOOSE_PARTS
        last_to_index = last_part - last_part % self.LOOSE_PARTS
        if last_indexed < last_to_index:
            index.append(
                self._keys_of(last_indexed, last_to_index).orderBy(self.key),
                last_to_index // self.LOOSE_PARTS,
            )
        unindexed_df = self._keys_of(last_to_index, last_part)
        return index.read().union(unindexed_df) if last_to_index else unindexed_df

    def _keys_of(self, after_part: int, last_part: int) -> DataFrame:
        spark = self.location.spark
        schema = self._key_schema
        part_dirs = (
            self.folder(_format_part_name(part))
            for part in range(after_part + 1, last_part + 1)
        )
        paths = [part_dir.path for part_dir in part_dirs if part_dir.exists()]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )


def _format_part_name(part: int) -> str:
    return f"{part:010d}"
