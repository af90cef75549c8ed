"""Parquet sinks with idempotent, atomic writes.

Spark writes each change to a hidden staging directory, and a single rename commits it. Readers
never see a partial write, even if a process fails midway.
"""

import io
import re
import time
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from cartwheel.operators.keys import first_per_key
from cartwheel.schemas import BIGINT, TEXT
from cartwheel.sources.files import Location, OwnedPath
from cartwheel.sources.locks import WriterLock

MAX_READ_SECONDS_CONF = "spark.cartwheel.longestReadSeconds"
_DEFAULT_MAX_READ_SECONDS = 3_600
STAGING_DIR = "_staging"
# Small pages keep point lookups cheap: in files sorted by key, a lookup reads one page per ID.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    ]
    return spark.range(0, numPartitions=1).selectExpr(*null_exprs)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per load."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    cast_exprs = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    ]
    return df.selectExpr(*cast_exprs)


def _stage(df: DataFrame, table_dir: Location, options: dict[str, str]) -> OwnedPath:
    staged = OwnedPath(table_dir / STAGING_DIR)
    try:
        df.write.options(**options).parquet(staged.location.path)
    except Exception:
        staged.remove()
        raise
    return staged


def _stage_schema(schema: StructType, table_dir: Location) -> OwnedPath:
    """Stage a schema-only Parquet file, using PyArrow to avoid running a Spark job."""
    buffer = io.BytesIO()
    pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    staged = OwnedPath(table_dir / STAGING_DIR)
    (staged.location / "schema.parquet").write_bytes(buffer.getvalue())
    return staged


class LoadTable:
    """An append-only table partitioned by ``load_id`` and readable by any Parquet reader."""

    PART = "load_id"
    FILE_OPTIONS: dict[str, str] = {}

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema

    def folder(self, load_id: str) -> Location:
        return self.location / f"{self.PART}={quote(load_id, safe='')}"

    def exists(self) -> bool:
        return self.location.last_name(f"{self.PART}=*") is not None

    def create(self) -> None:
        """Create the table if it does not exist, storing the schema in an empty partition.

        The partition name contains an unescaped "@", so it cannot collide with a load ID.
        """
        if not self.exists():
            partition_dir = self.location / f"{self.PART}=@schema"
            self.publish(_stage_schema(self.schema, self.location), partition_dir)

    def has(self, load_id: str) -> bool:
        return self.folder(load_id).exists()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append a load, skipping it if ``load_id`` already exists."""
        if not self.has(load_id):
            self.publish(self.stage(df), self.folder(load_id))

    def stage(self, df: DataFrame) -> OwnedPath:
        return _stage(
            conform_to_schema(df, self.schema), self.location, self.FILE_OPTIONS
        )

    def publish(self, staged: OwnedPath, partition_dir: Location) -> None:
        with WriterLock(self.location):
            if partition_dir.exists():
                staged.remove()
            else:
                staged.publish(partition_dir)

    def read(self) -> DataFrame:
        return self.read_with_loads().select(*self.schema.names)

    def read_with_loads(self) -> DataFrame:
        """Read the table with its ``load_id`` column, which supports partition pruning."""
        spark = self.location.spark
        schema = StructType(list(self.schema)).add(self.PART, TEXT)
        if not self.location.exists():
            return create_empty_df(spark, schema)
        # Spark decodes each escaped byte of a partition value as a separate character.
        # Reinterpret those bytes as UTF-8.
        load_id = F.encode(self.PART, "ISO-8859-1").cast("string")
        return (
            spark.read.schema(schema)
            .parquet(self.location.path)
            .withColumn(self.PART, load_id)
        )

    def stored_schema(self) -> StructType:
        """Infer the schema from the table's Parquet files."""
        reader = self.location.spark.read.option("recursiveFileLookup", True)
        return reader.parquet(self.location.path).schema


class VersionedTable:
    """A table that supports reads during appends, such as a stream's output or state.

    Versions start at 1. The directory ``17-32`` holds the rows of versions 17 to 32 and supersedes
    the directories within that range. Every 16th write is compacted with the previous 15, every
    256th with the previous 255, and so on, so that a stream does not accumulate small files.
    """

    FAN_IN = 16

    def __init__(
        self, location: Location, schema: StructType, sorted_by: str | None = None
    ):
        """Files are sorted by ``sorted_by`` so that filters on that column skip most pages."""
        self.location = location
        self.schema = schema
        self._stored_schema = schema
        self._sorted_by = sorted_by
        self._written: list[OwnedPath] = []
        self._superseded: list[tuple[float, OwnedPath]] = []

    def _live_folders(self) -> dict[str, range]:
        """Map the path of each active (not superseded) directory to its version range."""
        matches = filter(
            None, (re.fullmatch(r"(\d+)-(\d+)", name) for name in self.location.names())
        )
        active_dirs = {}
        min_covered_version = float("inf")
        for match in sorted(matches, key=lambda m: -int(m[2])):
            first_version = int(match[1])
            last_version = int(match[2])
            if last_version < min_covered_version:
                active_dirs[(self.location / match[0]).path] = range(
                    first_version, last_version + 1
                )
                min_covered_version = first_version
        return active_dirs

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        if not paths:
            return create_empty_df(spark, self._stored_schema)
        return spark.read.schema(self._stored_schema).parquet(*paths)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(
            (versions[-1] for versions in self._live_folders().values()), default=0
        )

    def read(self) -> DataFrame:
        return self._read_paths(list(self._live_folders()))

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows as ``version`` unless it is already committed. Assumes a single writer."""
        if version > self.version():
            df = df.sortWithinPartitions(self._sorted_by) if self._sorted_by else df
            self._publish(*self._with_recent(self._stage(df), version))

    def _stage(self, df: DataFrame) -> OwnedPath:
        return _stage(
            conform_to_schema(df, self._stored_schema),
            self.location,
            SMALL_PAGE_OPTIONS,
        )

    def _merge(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        return df

    def _with_recent(self, staged: OwnedPath, version: int) -> tuple[OwnedPath, str]:
        """Compact recent versions if due, and return the staged directory and its target name."""
        span = 1
        while version % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        active_dirs = self._live_folders() if span > 1 else {}
        recent_dirs = {
            path: versions
            for path, versions in active_dirs.items()
            if versions.start > version - span
        }
        if not recent_dirs:
            return staged, f"{version}-{version}"

        compacted_df = self._merge(
            self._read_paths([*recent_dirs, staged.location.path]),
            recent_dirs == active_dirs,
        )
        compacted_df = (
            compacted_df.orderBy(self._sorted_by)
            if self._sorted_by
            else compacted_df.hint("rebalance")
        )
        try:
            return (
                self._stage(compacted_df),
                f"{min(versions.start for versions in recent_dirs.values())}-{version}",
            )
        finally:
            staged.remove()

    def _publish(self, staged: OwnedPath, dir_name: str) -> None:
        staged.publish(self.location / dir_name)
        self._written.append(staged)
        first_version, last_version = dir_name.split("-")
        if first_version != last_version:
            self._retire_superseded()

    def _retire_superseded(self) -> None:
        """Delete this run's superseded directories after a grace period for in-flight reads."""
        grace_seconds = float(
            self.location.spark.conf.get(
                MAX_READ_SECONDS_CONF, str(_DEFAULT_MAX_READ_SECONDS)
            )
        )
        active_dirs = self._live_folders()
        now = time.monotonic()
        while self._superseded and now - self._superseded[0][0] >= grace_seconds:
            _, expired_dir = self._superseded.pop(0)
            expired_dir.remove()
        self._superseded += [
            (now, owned)
            for owned in self._written
            if owned.location.path not in active_dirs
        ]
        self._written = [
            owned for owned in self._written if owned.location.path in active_dirs
        ]


class UpsertTable(VersionedTable):
    """A merge-on-read table with one current row per key.

    Write cost scales with the number of changed rows rather than the table size.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ):
        super().__init__(location, schema, sorted_by)
        self.keys = list(keys)
        self._stored_schema = StructType(list(schema)).add("_version", BIGINT)
        self._stored_schema.add("_deleted", BooleanType())

    def upsert(
        self, df: DataFrame, version: int, deletes_df: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes_df`` as the given version.

        The two inputs must not share any keys.
        """
        changes_df = df.withColumn("_deleted", F.lit(False))
        if deletes_df is not None:
            tombstones_df = deletes_df.select(*self.keys).withColumn(
                "_deleted", F.lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(changes_df.withColumn("_version", F.lit(version)), version)

    def read(self) -> DataFrame:
        """Read the current rows. Filters and semi-joins on the keys are pushed down to the scan."""
        paths = list(self._live_folders())
        df = self._read_paths(paths)
        if len(paths) > 1:
            df = first_per_key(df, self.keys, -F.col("_version"))
        return df.where(~F.col("_deleted")).select(*self.schema.names)

    def _merge(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        latest_df = first_per_key(df, self.keys, -F.col("_version"))
        return latest_df.where(~F.col("_deleted")) if is_full_compaction else latest_df
