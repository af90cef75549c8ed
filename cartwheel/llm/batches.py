"""Helpers for applying vectorised functions to Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cartwheel.llm.arrays import slice_by_weight
from cartwheel.llm.corpus import MAX_ID

Columns = Mapping[str, np.ndarray | pa.Array]

BATCH_BYTES = 4 * 2**20
ORDINAL_BITS = 16

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCHES_PER_TASK_BITS = 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(BATCH_BYTES))


def nullable_schema(schema: str | StructType) -> StructType:
    """Return the schema with every column marked nullable."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([StructField(field.name, field.dataType) for field in fields])


def extend_schema(schema: StructType, result_ddl: str) -> StructType:
    """Return the schema with result columns added, replacing any columns of the same name."""
    fields = {
        field.name.lower(): field
        for field in [*schema, *StructType.fromDDL(result_ddl)]
    }
    return nullable_schema(StructType(list(fields.values())))


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch that matches ``schema``, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = []
    for field in schema:
        values = columns.get(field.name)
        if values is None:
            values = pa.nulls(n_rows, field.type)
        elif not isinstance(values, pa.Array):
            values = pa.array(values)
        arrays.append(values.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def ordering_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return ``doc_id`` values as sort keys, with nulls sorting last."""
    return pc.fill_null(batch["doc_id"].cast(pa.int64()), MAX_ID).to_numpy()


def map_batches(
    df: DataFrame,
    column: str,
    batch_fn: Callable[[int, pa.RecordBatch], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``batch_fn`` to batches that hold about ``BATCH_BYTES`` of a text or array column.

    The function also receives a batch id that is unique within the job. Rows are never split, and
    each batch has fewer than ``2 ** ORDINAL_BITS`` rows.
    """
    limit_arrow_batches(df.sparkSession)
    names = df.columns
    output_schema = nullable_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << _BATCHES_PER_TASK_BITS
        for batch in batches:
            batch = batch.rename_columns(names)
            for part in slice_by_weight(_row_weights(batch[column]), BATCH_BYTES):
                for columns in batch_fn(
                    batch_id, batch.slice(part.start, part.stop - part.start)
                ):
                    yield record_batch(columns, arrow_schema)
                batch_id += 1

    # Use placeholder column names because Spark parses a dot in a name as nested field access.
    return df.toDF(*(f"column{i}" for i in range(len(names)))).mapInArrow(
        map_partition, output_schema
    )


def with_columns(
    df: DataFrame, column: str, compute: Callable[[pa.Array], Columns], result_ddl: str
) -> DataFrame:
    """Add the result columns that ``compute`` derives from a text or array column."""

    def add_columns(_: int, batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {**batch_to_columns(batch), **compute(batch[column])}

    return map_batches(df, column, add_columns, extend_schema(df.schema, result_ddl))


def _row_weights(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values).cast(pa.int64()), 4)
    else:
        sizes = pc.binary_length(values)
    return np.maximum(
        pc.fill_null(sizes, 0).to_numpy(), 2 * BATCH_BYTES >> ORDINAL_BITS
    )
