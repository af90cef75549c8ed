"""Helpers for reading a corpus, preserving source columns and materializing intermediate tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.shaping import rebalance
from cartwheel.session import new_scratch_path, settings
from cartwheel.sources.blocks import WHOLE_FILE_SPLIT_BYTES, scan_with_fixed_splits

WORD = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns from ``<name>.parquet``, rebalancing small tables across cores."""
    return rebalance(spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns))


def stored(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage so it survives executor loss."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _written(rows, options or {})
    )


def materialize_by_task(rows: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Like ``stored``, but each write task's output is read back in order by a single task."""
    path = _written(rows, {**options, "maxRecordsPerFile": "0"})
    spark, schema = rows.sparkSession, rows.schema
    return scan_with_fixed_splits(
        spark,
        WHOLE_FILE_SPLIT_BYTES,
        lambda session: session.read.schema(schema).parquet(path),
    )


def _written(rows: DataFrame, options: Mapping[str, str]) -> str:
    path = new_scratch_path(rows.sparkSession, "corpus")
    write_options = {
        "compression": "zstd",
        "parquet.block.size": str(16 * 2**20),
        **options,
    }
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**write_options).parquet(path)
    return path


def wrap_source(rows: DataFrame) -> DataFrame:
    """Nest all columns in a ``source`` struct to avoid name collisions with temporary columns."""
    return rows.select(F.struct("*").alias("source"))


def unwrap_source(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``source`` struct and add ``results``, replacing columns of the same name."""
    columns = {
        name.lower(): F.col("source")[name].alias(name)
        for name in rows.schema["source"].dataType.names
    }
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def ordering_id(doc_id: Column) -> Column:
    """Return a sort key that orders documents by ID, with nulls last."""
    return F.coalesce(doc_id.cast("long"), F.lit(MAX_ID))


def extract_words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation inside lambdas."""
    return F.transform(F.array(value), body)[0]


def indexes(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count <= 0``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
