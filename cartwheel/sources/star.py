"""The interface for star schema load targets and its Parquet implementation."""

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import (
    FACT_SCHEMA,
    FACTS,
    LOADED_FILE_SCHEMA,
    LOADED_FILES,
    PRODUCT_SCHEMA,
    PRODUCTS,
    QUARANTINE_SCHEMAS,
    USER_SCHEMA,
    USERS,
)
from cartwheel.sources.dimension import Dimension
from cartwheel.sources.files import Location, OwnedPath
from cartwheel.sources.locks import WriterLock
from cartwheel.sources.rewrite import Rewriter, finish_rewrite
from cartwheel.sources.tables import LoadTable


class Star(Protocol):
    """A star schema target for loads and repairs. All writes are idempotent."""

    spark: SparkSession
    quarantine: dict[str, LoadTable]
    files: LoadTable
    """The source files that each load attempted to ingest."""
    one_write_at_a_time: bool
    """Whether a load must finish writing products before it starts writing users."""

    def create(self) -> None:
        """Create any of the three tables that are missing, leaving existing ones unchanged."""

    def read(self, table: str) -> DataFrame:
        """Read one of the three star schema tables."""

    def loaded_facts(self) -> DataFrame:
        """Return the loaded facts with their ``load_id``."""

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has completed."""

    def insert_absent(
        self, dimension: str, df: DataFrame, load_id: str | None = None
    ) -> int:
        """Insert rows with new keys into the dimension, one per key, and return the count."""

    def append_facts(self, facts_df: DataFrame, count: int, load_id: str) -> None:
        """Commit a load by appending facts numbered 1 to ``count``, offset past all earlier ids."""

    def delete_facts(self, ids_df: DataFrame) -> int:
        """Delete facts matching the distinct ``evento_id`` values in ``ids_df`` and return the count."""


def get_quarantine_tables(base_dir: Location) -> dict[str, LoadTable]:
    return {
        name: LoadTable(base_dir / name, schema)
        for name, schema in QUARANTINE_SCHEMAS.items()
    }


def get_loaded_files_table(base_dir: Location) -> LoadTable:
    return LoadTable(base_dir / LOADED_FILES, LOADED_FILE_SCHEMA)


class ParquetStar:
    """A star schema stored in a directory, supporting concurrent loads from multiple applications.

    Loads lock only to insert dimension rows and reserve ids; cleaning and fact writes run
    concurrently. As with a database sequence, a failed load leaves a gap in the ids.
    """

    one_write_at_a_time = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.facts = LoadTable(self.location / FACTS, FACT_SCHEMA)
        self.dimensions = {
            PRODUCTS: Dimension(self.location / PRODUCTS, PRODUCT_SCHEMA),
            USERS: Dimension(self.location / USERS, USER_SCHEMA),
        }
        self.tables = {**self.dimensions, FACTS: self.facts}
        self.quarantine = get_quarantine_tables(self.location)
        self.files = get_loaded_files_table(self.location)
        self._sequence = self.location / "_last_id"
        self._own_mark: OwnedPath | None = None

    def create(self) -> None:
        """Complete any interrupted repair and create missing tables. Every writer calls this first."""
        for table in (*self.tables.values(), *self.quarantine.values(), self.files):
            finish_rewrite(table)
        for table in self.tables.values():
            table.create()

    def read(self, table: str) -> DataFrame:
        return self.tables[table].read()

    def loaded_facts(self) -> DataFrame:
        return self.facts.read_with_loads()

    def has_load(self, load_id: str) -> bool:
        return self.facts.has(load_id)

    def insert_absent(
        self, dimension: str, df: DataFrame, load_id: str | None = None
    ) -> int:
        return self.dimensions[dimension].insert_absent(df, load_id)

    def append_facts(self, facts_df: DataFrame, count: int, load_id: str) -> None:
        with WriterLock(self._sequence) as lock:
            last_id = self._last_id()
            lock.confirm()
            self._mark_last_id(last_id + count)
        self.facts.append(
            facts_df.withColumn("evento_id", F.col("evento_id") + last_id), load_id
        )

    def delete_facts(self, ids_df: DataFrame) -> int:
        with Rewriter(self.facts) as rewriter:
            return rewriter.delete(F.col("evento_id"), ids_df)

    def import_table(self, table: str, df: DataFrame) -> None:
        """Import a table from another star schema, preserving keys and ids. Call before any load.

        Raises ``ValueError`` if facts already exist, as their ids could collide with imported ones.
        """
        if self.facts.exists() and not self.facts.read().isEmpty():
            raise ValueError(
                f"{self.location.path} has facts already; import into a new star"
            )
        if table != FACTS:
            self.insert_absent(table, df)
            return
        with WriterLock(self._sequence):
            self._mark_last_id(max(self._last_id(), get_max_fact_id(df)))
        self.facts.append(df, f"import-{uuid.uuid4().hex}")

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temp view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _last_id(self) -> int:
        """Return the highest allocated id, stored as a marker file name to avoid scanning the facts."""
        marker_ids = [int(name) for name in self._sequence.names() if name.isdigit()]
        return max(marker_ids) if marker_ids else get_max_fact_id(self.facts.read())

    def _mark_last_id(self, last_id: int) -> None:
        if (self._sequence / str(last_id)).exists():
            return
        marker = OwnedPath(self._sequence, "_")
        marker.location.write_bytes()
        marker.publish(self._sequence / str(last_id))
        if self._own_mark:
            self._own_mark.remove()
        self._own_mark = marker


def get_max_fact_id(facts_df: DataFrame) -> int:
    """Return the maximum ``evento_id``, floored at 0 so that new fact ids are always positive."""
    return facts_df.agg(F.greatest(F.max("evento_id"), F.lit(0))).first()[0]
