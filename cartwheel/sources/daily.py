"""Full-table exports partitioned by date."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.operators.shaping import get_shuffle_partitions
from cartwheel.operators.skew import join_null_safe
from cartwheel.sources.files import Location, OwnedPath
from cartwheel.sources.locks import WriterLock
from cartwheel.sources.tables import conform_to_schema

DATE_COLUMN = "event_date"


class DailyExport:
    """A full-snapshot table partitioned by ``event_date``; null dates get their own partition.

    Each write is published as ``version=N``. New readers see the latest version, while running
    queries finish on the one they started with. The directory's owner must clean up old versions.
    """

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema

    def _version(self) -> int:
        versions = (name.partition("version=")[2] for name in self.location.names())
        return max(
            (int(version) for version in versions if version.isdigit()), default=0
        )

    def current_path(self) -> str:
        """Return the path of the latest version, for use by reporting tools."""
        return (self.location / f"version={self._version()}").path

    def replace(
        self, df: DataFrame, dates_df: DataFrame, key: str, max_rows_per_file: int
    ) -> None:
        """Write a new version with at most ``max_rows_per_file`` rows in each file.

        A date gets at most twice the minimum number of files. ``dates_df`` holds the ``event_date``
        of every row, read from the cheapest available source. Each date is hashed on the unique
        ``key`` into one bucket per output file, so a skewed date is written by many tasks. The
        bucket counts are broadcast, as they have only one row per calendar day.
        """
        file_counts_df = dates_df.groupBy(DATE_COLUMN).agg(
            _files_needed(F.count("*"), max_rows_per_file).alias("_parts")
        )
        bucket = F.pmod(F.xxhash64(key), "_parts")
        partitioned_df = (
            join_null_safe(df, F.broadcast(file_counts_df), [DATE_COLUMN], "left")
            .repartition(get_shuffle_partitions(df.sparkSession), DATE_COLUMN, bucket)
            .sortWithinPartitions(DATE_COLUMN, key)
        )
        staged = OwnedPath(self.location / "_staging")
        writer = conform_to_schema(partitioned_df, self.schema).write.option(
            "maxRecordsPerFile", max_rows_per_file
        )
        writer.partitionBy(DATE_COLUMN).parquet(staged.location.path)
        with WriterLock(self.location):
            staged.publish(self.location / f"version={self._version() + 1}")

    def read(self) -> DataFrame:
        return self.read_with_files().drop("file_path")

    def read_with_files(self) -> DataFrame:
        df = self.location.spark.read.schema(self.schema).parquet(self.current_path())
        return df.select(*self.schema.names, "_metadata.file_path")


def _files_needed(row_count: Column, max_rows_per_file: int) -> Column:
    """Return a date's file count, with six standard deviations of headroom to avoid tiny overflow files."""
    headroom = 6 * isqrt(max_rows_per_file)
    target_rows = (
        max_rows_per_file - headroom
        if 2 * headroom <= max_rows_per_file
        else max_rows_per_file
    )
    return F.when(row_count <= max_rows_per_file, 1).otherwise(
        F.ceil(row_count / target_rows)
    )
