"""Read text files in fixed-size blocks whose boundaries depend only on the file."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import create_empty_df

# A row's input split: its source file and the byte offset at which the split starts.
SPLIT_KEYS = ("file_name", "split_start")
# Digests depend on this block size. Changing it would make every large file look new.
DIGEST_BLOCK_BYTES = 64 * 2**20
WHOLE_FILE_SPLIT_BYTES = 2**42
HASH_COLUMNS = ("high", "low")

_ROWS_PER_TASK = 2**33


def scan_with_fixed_splits(
    spark: SparkSession, split_bytes: int, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run a scan with one task for every ``split_bytes`` of each file.

    By default Spark sizes splits by core count and total input size, so two jobs could split a file
    differently. The scan uses an isolated session; downstream operations use the caller's settings.
    """
    scan_session = spark.newSession()
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    rows = scan(scan_session)
    return create_empty_df(spark, rows.schema).limit(0).union(rows)


def read_lines_by_block(
    spark: SparkSession, paths: Sequence[str], block_bytes: int
) -> DataFrame:
    """Read each line's ``value``, ``SPLIT_KEYS``, ``line`` number, ``task`` and file metadata.

    Each task reads exactly one block, and lines are numbered within their block. Only a line feed
    terminates a line.
    """

    def scan(session: SparkSession) -> DataFrame:
        return session.read.text(
            list(paths), lineSep="\n", recursiveFileLookup=True
        ).select(
            "value",
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("line"),
            F.spark_partition_id().alias("task"),
            F.col("_metadata.file_size").alias("size"),
            F.unix_millis("_metadata.file_modification_time").alias("changed"),
        )

    return scan_with_fixed_splits(spark, block_bytes, scan)


def read_hashed_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines by block, adding ``HASH_COLUMNS`` and an ``is_first`` flag for a file's first line.

    Each line is hashed with its position, so the digest is order-sensitive even though the blocks
    of a large file are read in parallel and combined in any order.
    """
    is_first = (F.col("split_start") == 0) & (F.col("line") == 0)
    hashes = {
        h: F.xxhash64(F.lit(h), "split_start", "line", "value") for h in HASH_COLUMNS
    }
    lines = read_lines_by_block(spark, paths, DIGEST_BLOCK_BYTES)
    return lines.withColumns({**hashes, "is_first": is_first})


def aggregate_digest() -> Column:
    """Aggregate a file's ``HASH_COLUMNS`` into a ``digest`` of its ``size`` and a 128-bit hash.

    The digest distinguishes files but is not cryptographically secure.
    """
    return F.concat_ws("-", "size", *(F.hex(F.bit_xor(h)) for h in HASH_COLUMNS)).alias(
        "digest"
    )


def size_from_digest(digest: Column) -> Column:
    return F.substring_index(digest, "-", 1).cast("long")


def compute_file_digests(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's metadata, ``header`` line and ``digest``."""
    lines = read_hashed_lines(spark, paths)
    file_keys = ["file_name", "size", "changed"]
    header = F.when(F.col("is_first"), F.col("value"))
    # Group by the header first, since aggregating a string would make Spark sort all lines.
    files = lines.groupBy(*file_keys, header.alias("header"))
    files = files.agg(*(F.bit_xor(h).alias(h) for h in HASH_COLUMNS))
    return files.groupBy(*file_keys).agg(
        F.max("header").alias("header"), aggregate_digest()
    )
