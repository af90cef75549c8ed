"""Parallel reader for CSV files with multiline quoted values, using one task per block.

A task that starts mid-file cannot tell whether it is inside a quoted value, which is why Spark
reads such a file in a single task. Under RFC 4180, however, every quote toggles that state. A first
pass computes each block's quote parity, and a running sum over the blocks gives each one's initial
state. Each task then assembles its block's lines into records in a streaming pass. Only records
that cross a block boundary are shuffled, so no task sorts or buffers a whole block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_as_table
from cartwheel.sources.blocks import SPLIT_KEYS, read_lines_by_block

# A quote still open this many bytes past the end of its block is treated as a stray quote.
LONGEST_VALUE_BYTES = 256 * 2**20

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


class StrayQuoteError(ValueError):
    """Raised when a quote does not enclose a value, making record boundaries ambiguous."""


def read_multiline_records(
    spark: SparkSession, paths: Sequence[str], block_bytes: int
) -> DataFrame:
    """Return each non-header record's ``values`` and the ``SPLIT_KEYS`` of the split it starts in.

    The records of a split are contiguous and in file order. A record that crosses a block boundary
    gets its own split, right after that block's. Records end with LF or CRLF, and blank lines are
    skipped. Quoted content is preserved, except that doubled quotes are unescaped. A stray quote
    fails the job instead of merging records.
    """
    value = F.col("value")
    quote_count = F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"')))
    lines_df = read_lines_by_block(spark, paths, block_bytes).withColumn(
        "flips", quote_count % 2
    )
    blocks_df = checkpoint_as_table(_compute_block_quote_states(lines_df))
    has_multiline_values, num_cross_block_tasks = _validate_blocks(
        blocks_df, block_bytes
    )
    if has_multiline_values:
        records_df = _assemble_records(lines_df, blocks_df, num_cross_block_tasks)
    else:
        records_df = lines_df.withColumn("start", F.col("split_start"))
    text = F.regexp_replace(value, r"\r\z", "").alias("text")
    records_df = records_df.filter("split_start > 0 OR line > 0").select(
        "file_name", "start", text
    )
    return records_df.filter("text <> ''").select(
        "file_name",
        F.col("start").alias("split_start"),
        _parse_fields(F.col("text")).alias("values"),
    )


def _assemble_records(
    lines_df: DataFrame, blocks_df: DataFrame, num_cross_block_tasks: int
) -> DataFrame:
    """Assemble lines into complete CSV records.

    Returns each record's ``value``, the ``SPLIT_KEYS`` and ``line`` where it begins, and the
    ``start`` of its output split. Block metadata is broadcast to preserve the partitioning and
    order of the lines.
    """
    line, block_id = F.col("line"), F.col("own.task")
    is_continuation = F.col("starts_inside") & F.coalesce(
        line <= F.col("first_flip"), F.lit(True)
    )
    crosses_block_end = F.col("ends_inside") & (line >= F.col("last_flip"))
    start_block_id = F.when(is_continuation, F.col("opened_in.task")).when(
        crosses_block_end, block_id
    )
    tagged_df = (
        lines_df.drop("task")
        .join(F.broadcast(blocks_df), list(SPLIT_KEYS))
        .withColumn("home", start_block_id)
    )
    block_lookup_df = F.broadcast(
        blocks_df.select(block_id.alias("block"), *SPLIT_KEYS, "last_flip")
    )

    in_block_df = tagged_df.filter("home IS NULL")
    in_block_df = in_block_df.select(
        block_id.alias("block"), line, F.col("value").cast("binary"), "flips"
    )
    records_df = (
        _concat_record_lines(in_block_df)
        .join(block_lookup_df, "block")
        .withColumn("start", F.col("split_start"))
    )
    columns = (*SPLIT_KEYS, "start", "line", F.col("value").cast("string"))
    if not num_cross_block_tasks:
        return records_df.select(*columns)

    cross_block_df = tagged_df.filter("home IS NOT NULL").withColumnRenamed(
        "home", "block"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split_start", line, "value")))[
        "value"
    ]
    cross_block_df = cross_block_df.repartition(num_cross_block_tasks, "block").groupBy(
        "block"
    )
    cross_block_df = cross_block_df.agg(
        F.array_join(sorted_lines, "\n").alias("value")
    ).sortWithinPartitions("block")
    cross_block_df = cross_block_df.join(block_lookup_df, "block").withColumns(
        {"start": F.col("split_start") + 1, "line": F.col("last_flip")}
    )
    return records_df.select(*columns).union(cross_block_df.select(*columns))


def _concat_record_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate the consecutive lines of each complete record, one Arrow batch at a time."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches, toggle_count = [], 0
        for batch in batches:
            toggles = batch["flips"].to_numpy()
            record_ends = (
                np.flatnonzero((toggle_count + np.cumsum(toggles)) % 2 == 0) + 1
            )
            toggle_count += int(toggles.sum())
            if len(record_ends):
                offsets = np.append(
                    0, record_ends + sum(map(len, pending_batches))
                ).astype(np.int32)
                lines_table = pa.Table.from_batches(
                    [*pending_batches, batch[: record_ends[-1]]]
                )
                values = lines_table["value"].combine_chunks()
                record_lines = pa.ListArray.from_arrays(offsets, values)
                records = pc.binary_join(record_lines, pa.scalar(b"\n", values.type))
                record_starts = lines_table.select(["block", "line"]).take(offsets[:-1])
                yield from record_starts.append_column("value", records).to_batches()
                pending_batches = []
                batch = batch[record_ends[-1] :]
            pending_batches.append(batch)

    return lines_df.mapInArrow(concat_lines, lines_df.drop("flips").schema)


def _compute_block_quote_states(lines_df: DataFrame) -> DataFrame:
    """Return one row per block: whether it starts or ends inside quotes, and where they opened.

    A record continued from an earlier block ends at the first line that toggles the quote state.
    A record that continues into the next block starts at the last such line.
    """
    toggle_line = F.when(F.col("flips") == 1, F.col("line"))
    blocks_df = lines_df.groupBy(*SPLIT_KEYS).agg(
        F.struct(
            F.max("task").alias("task"), F.col("split_start").alias("start")
        ).alias("own"),
        F.sum("flips").alias("all_flips"),
        F.min(toggle_line).alias("first_flip"),
        F.max(toggle_line).alias("last_flip"),
        F.count("*").alias("lines"),
        F.max(F.octet_length("value") + 1).alias("longest_line"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_toggles = F.sum("all_flips").over(file_window)
    toggle_block = F.when(F.col("all_flips") > 0, F.col("own"))
    return blocks_df.withColumns(
        {
            "starts_inside": (cumulative_toggles - F.col("all_flips")) % 2 == 1,
            "ends_inside": cumulative_toggles % 2 == 1,
            "opened_in": F.last(toggle_block, ignorenulls=True).over(preceding_window),
            "never_closed": (cumulative_toggles % 2 == 1)
            & F.lead("split_start").over(file_window).isNull(),
        }
    )


def _validate_blocks(blocks_df: DataFrame, block_bytes: int) -> tuple[bool, int]:
    """Return whether any value is multiline, and the number of tasks for cross-block records.

    Each task gets at most about one block of data. Raises ``StrayQuoteError`` on an unclosed quote,
    which would send the rest of the file to a single task.
    """
    open_quote_bytes = F.col("split_start") - F.col("opened_in.start") - block_bytes
    is_malformed = F.col("never_closed") | F.col("starts_inside") & (
        open_quote_bytes > LONGEST_VALUE_BYTES
    )
    cross_block_line_count = F.expr(
        "if(starts_inside, coalesce(first_flip + 1, lines), 0)"
        " + if(ends_inside, coalesce(lines - last_flip, 0), 0)"
    )
    malformed_file, toggle_count, cross_block_bytes = blocks_df.agg(
        F.min(F.when(is_malformed, F.col("file_name"))),
        F.sum("all_flips"),
        F.sum(
            F.least(cross_block_line_count * F.col("longest_line"), F.lit(block_bytes))
        ),
    ).first()
    if malformed_file:
        raise StrayQuoteError(f"{malformed_file} has a quote that is not closed")
    return bool(toggle_count), -(-(cross_block_bytes or 0) // block_bytes)


def _parse_fields(record: Column) -> Column:
    def unquote(value: Column) -> Column:
        unescaped = F.replace(
            F.substring(value, 2, F.length(value) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(value.startswith('"'), unescaped).otherwise(value)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    error_message = F.concat(
        "file_name", F.lit(" has a stray quote after byte "), "start"
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(
            record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            F.transform(raw_fields, unquote),
        )
        .otherwise(F.raise_error(error_message))
    )
