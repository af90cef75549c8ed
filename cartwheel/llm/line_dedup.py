"""Line-level deduplication by winnowing, using native Spark expressions.

The minimum of each window of ``min_lines`` consecutive line hashes is a fingerprint, so two equal
runs of that length are guaranteed to share one (Schleimer, Wilkerson and Aiken, 2003). Positions
that share a fingerprint are extended in both directions to full runs, and each run is joined to its
first occurrence. Overlapping matches combine to cover the longest repeats; later occurrences are
never joined to each other.

That window can miss shorter runs, so the lines are also winnowed with a window size of one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.corpus import (
    WORD,
    indexes,
    let,
    ordering_id,
    stored,
    unwrap_source,
    wrap_source,
)
from cartwheel.operators.skew import lookup

_DOCUMENT_KEY = ["id", "text_hash"]


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_words: int = 5, min_copies: int = 10
) -> DataFrame:
    """Remove runs of lines that duplicate an earlier run, ignoring likely coincidental matches.

    A match is significant if it has at least ``min_lines`` lines or ``min_words`` words, if it is a
    single line that occurs at least ``min_copies`` times in total, or if it covers all the lines of
    both texts.

    An earlier run starts in a document with a smaller id, or at an earlier line of the same text;
    runs are matched on the original input. Lines are split on ``\\n``, trimmed and compared by a
    64-bit hash. Blank lines are preserved, and neither count towards nor interrupt a run. Returns
    the documents with their updated ``text``, ``n_lines`` and ``n_removed`` (both excluding blank
    lines), and ``removed_lines``, the 0-based numbers of the removed lines.

    A null text stays null. Rows with the same id and text are treated as one document and all get
    the same result.
    """
    if min(min_lines, min_words, min_copies) < 1:
        raise ValueError("min_lines, min_words and min_copies must be at least 1")
    text = F.col("source.text")
    keyed_df = wrap_source(documents).withColumns(
        {"id": ordering_id(F.col("source.doc_id")), "text_hash": F.xxhash64(text)}
    )
    hashed_df = stored(
        keyed_df.select(*_DOCUMENT_KEY, _lines(text).alias("lines")).distinct()
    )

    def find_candidate_runs(window_size: int, runs_expr: Column) -> DataFrame:
        fingerprints = _winnow(F.col("lines"), window_size, min_lines - 1)
        positions_df = hashed_df.select(*_DOCUMENT_KEY, F.inline(fingerprints))
        counts_df = positions_df.groupBy("fingerprint").agg(
            F.count("*").alias("copies")
        )
        matches_df = lookup(
            positions_df,
            stored(counts_df.filter("copies > 1")),
            ["fingerprint"],
            "inner",
        )
        return matches_df.select(*_DOCUMENT_KEY, F.inline(runs_expr))

    runs_df = find_candidate_runs(min_lines, _candidate_runs(min_lines))
    if min_lines > 1:
        runs_df = runs_df.union(
            find_candidate_runs(
                1, _short_candidate_runs(min_lines, min_words, min_copies)
            )
        )
    runs_df = stored(runs_df)
    removed_df = _find_duplicate_runs(runs_df).select(
        *_DOCUMENT_KEY, F.explode("numbers").alias("number")
    )
    sorted_line_numbers = F.sort_array(F.collect_set("number"))
    removed_df = removed_df.groupBy(*_DOCUMENT_KEY).agg(
        sorted_line_numbers.alias("numbers")
    )

    removed_lines = F.coalesce("numbers", F.array().cast("array<int>"))
    lines = F.split(text, "\n")
    return unwrap_source(
        keyed_df.join(removed_df, _DOCUMENT_KEY, "left"),
        {
            "text": F.when(F.col("numbers").isNull(), text).otherwise(
                _drop_lines(lines, removed_lines)
            ),
            "n_lines": F.coalesce(
                F.array_size(F.filter(lines, _has_word)), F.lit(0)
            ).cast("long"),
            "n_removed": F.size(removed_lines).cast("long"),
            "removed_lines": removed_lines,
        },
    )


def _has_word(line: Column) -> Column:
    return line.rlike(WORD.removesuffix("+"))


def _lines(text: Column) -> Column:
    """Return the ``hash``, line ``number`` and word count (``words``) of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = F.regexp_count(line, F.lit(WORD)).alias("words")
        fields = F.struct(
            F.xxhash64(line).alias("hash"), line_number.alias("number"), word_count
        )
        return F.when(line != "", fields)

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    return F.filter(F.transform(trimmed, to_line_struct), lambda line: line.isNotNull())


def _winnow(lines: Column, window_size: int, context_size: int) -> Column:
    """Return each window's minimum hash as a ``fingerprint``, with ``context_size`` lines each side."""

    def find_min_position(start: Column) -> Column:
        window = [
            F.struct(lines[start + i]["hash"].alias("hash"), (start + i).alias("at"))
            for i in range(window_size)
        ]
        return F.array_min(F.array(*window))["at"]

    def to_fingerprint_struct(position: Column) -> Column:
        context = F.array(
            *(
                F.get(lines, position + i)
                for i in range(-context_size, context_size + 1)
            )
        )
        return F.struct(
            lines[position]["hash"].alias("fingerprint"), context.alias("around")
        )

    positions = F.array_distinct(
        F.transform(indexes(F.size(lines) - (window_size - 1)), find_min_position)
    )
    return F.transform(positions, to_fingerprint_struct)


def _candidate_runs(min_lines: int) -> Column:
    """Return every run of ``min_lines`` lines that contains the fingerprint's line."""
    runs = F.array(
        *(F.slice("around", offset + 1, min_lines) for offset in range(min_lines))
    )
    return F.transform(F.filter(runs, _is_complete), lambda run: _hash_run(run))


def _short_candidate_runs(min_lines: int, min_words: int, min_copies: int) -> Column:
    """Return the significant runs shorter than ``min_lines`` that start at a fingerprint."""
    context = F.col("around")

    def hash_if_significant(run_length: int) -> Column:
        run = F.slice(context, min_lines, run_length)
        word_count = sum(run[i]["words"] for i in range(run_length))
        is_frequent = F.lit(run_length == 1) & (F.col("copies") >= min_copies)
        return F.when(
            _is_complete(run) & ((word_count >= min_words) | is_frequent),
            _hash_run(run),
        )

    # Salt the hash of a whole text so it does not match the same lines inside a longer text.
    is_whole_text = (
        context[min_lines - 2].isNull() & context[2 * min_lines - 2].isNull()
    )
    whole_text = F.when(
        is_whole_text, _hash_run(F.array_compact(context), F.lit("whole"))
    )
    return F.array_compact(
        F.array(*map(hash_if_significant, range(1, min_lines)), whole_text)
    )


def _is_complete(run: Column) -> Column:
    return F.forall(run, lambda line: line.isNotNull())


def _hash_run(run: Column, *salts: Column) -> Column:
    return F.struct(
        F.xxhash64(run["hash"], *salts).alias("run"), run["number"].alias("numbers")
    )


def _find_duplicate_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs that first occur in an earlier document or earlier in the same document."""
    start = F.col("numbers")[0]
    first_ids_df = runs_df.groupBy("run").agg(F.min("id").alias("first_id"))
    cross_doc_df = lookup(runs_df, stored(first_ids_df), ["run"], "inner").filter(
        "id > first_id"
    )
    join_keys = [*_DOCUMENT_KEY, "run"]
    start_range_df = runs_df.groupBy(*join_keys).agg(
        F.min(start).alias("first"), F.max(start).alias("last")
    )
    within_doc_df = runs_df.join(
        start_range_df.filter("first < last"), join_keys
    ).filter(start > F.col("first"))
    return cross_doc_df.select(*runs_df.columns).union(
        within_doc_df.select(*runs_df.columns)
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(indexes(F.size(lines)), line_numbers)
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(lines, join_remaining)
