"""Remove repeated byte strings using merged Burrows-Wheeler transforms (BWT).

Sorting the suffixes of the whole corpus would shuffle every byte on each refinement pass. However,
suffixes that share a long prefix also share any key derived only from that prefix, so the sort can
be split into independent partitions.

1. Split the texts into overlapping pieces, each keyed by the minimizer shared by all its windows.
2. Split the pieces of skewed minimizers, which would overload a task, again by a finer key.
3. Deduplicate identical pieces, keeping an occurrence count, and shuffle them into buckets by key.
4. In each bucket, build a BWT per shard and merge them. Adjacent suffixes with a common prefix of a
   full window form an equivalence class, and a class with two or more occurrences is a repeat.
5. Join the repeated intervals of each piece back to all of its original locations.

Hashes are used only to filter and route windows. The merge finds every repeat on the actual bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import arrays, bwt
from cartwheel.llm.batches import (
    ORDINAL_BITS,
    Columns,
    batch_to_columns,
    extend_schema,
    ordering_ids,
)
from cartwheel.llm.corpus import stored
from cartwheel.llm.relay import SHUFFLE_BLOCK_SCHEMA
from cartwheel.llm.screening import Screen
from cartwheel.llm.segments import Census, Segments, map_buckets
from cartwheel.operators.skew import lookup

# A piece to search for repeated windows of ``length`` bytes, and its offsets in segment ``sender``.
_PIECE_SCHEMA = (
    "sender long, length int, key long, is_crowded boolean, text binary, "
    "starts array<long>, first_id long"
)
_REPEATS_SCHEMA = (
    "digest binary, repeats array<struct<start: long, end: long, first_id: long>>"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"kept_bytes binary, n_bytes long, n_removed long, n_spans long, removed_spans {_SPANS_TYPE}"
_PASSAGES_SCHEMA = "copied_spans array<struct<start: long, end: long, words: long>>"
# A merge of this size fits in the CPU cache, and its last key rarely pushes the ranks past 16 bits,
# the limit for the fastest sort.
_MERGE_BYTES = 3 * 2**14
# Number of corpus bytes counted as one record when sizing buckets.
_BYTES_PER_RECORD = 4


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 400,
    report_length: int | None = None,
    crowded: int = 512,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones in the same text and those in duplicate
    rows. Matches are evaluated on the original input, never span documents, and ignore ids. Adds
    ``kept_bytes``, which may end mid-character and is empty for null text, along with ``n_bytes``,
    ``n_removed``, ``n_spans`` and the maximal ``removed_spans`` (byte offsets).

    Set ``report_length`` to also report duplicates that are too short to remove. ``copied_spans``
    then lists the maximal spans covered by substrings of that many bytes that also occur in a
    document with a smaller id, each with its word count in ``words``.

    ``crowded`` is the skew threshold. Pieces of a minimizer that occurs more often are partitioned
    by a finer key. This changes where they are merged but does not affect the result.
    """
    lengths = sorted({length, length if report_length is None else report_length})
    if lengths[0] < 1:
        raise ValueError("lengths must be at least 1")
    segments = Segments(documents)
    screen = Screen.sized(segments, length, max(lengths[0] // 4, 1), symbol_bytes=1)
    anchors = screen.shared_anchors(
        segments, lambda batch: arrays.flatten_texts(batch["text"])[0]
    )
    pieces = stored(
        segments.deliver(
            anchors,
            partial(_extract_candidate_pieces, screen, lengths, crowded),
            _PIECE_SCHEMA,
        )
    )
    regular_pieces = pieces.filter("NOT is_crowded")
    split_pieces = _split_skewed_pieces(pieces.filter("is_crowded"))

    n_buckets = segments.buckets(segments.n_bytes / _BYTES_PER_RECORD)
    target = F.pmod(F.xxhash64("key"), F.lit(n_buckets)).cast("int")
    shuffle_columns = {"target": target, "copies": F.size("starts")}
    # Only skewed pieces can have enough duplicates to need aggregating before the shuffle.
    routed = _merge_duplicate_pieces(split_pieces.withColumns(shuffle_columns))
    routed = routed.union(
        regular_pieces.withColumns(shuffle_columns).select(*routed.columns)
    )
    distinct_pieces = _merge_duplicate_pieces(
        routed.repartitionById(n_buckets, "target")
    )
    digest = F.concat(F.unhex(F.sha2("text", 224)), F.unhex(F.hex("length"))).alias(
        "digest"
    )
    repeats = stored(
        map_buckets(distinct_pieces.select("*", digest), _find_repeats, _REPEATS_SCHEMA)
    )

    locations = stored(
        regular_pieces.union(split_pieces).select(digest, "sender", "length", "starts")
    )
    segment_repeats = lookup(locations, repeats, ["digest"], "inner").select(
        F.col("sender").alias("target"), "length", "starts", F.inline("repeats")
    )
    result_schema = (
        _RESULT_SCHEMA
        if report_length is None
        else f"{_RESULT_SCHEMA}, {_PASSAGES_SCHEMA}"
    )
    remove_repeats = partial(_remove_repeats, length, report_length)
    return segments.deliver(
        segment_repeats, remove_repeats, extend_schema(segments.schema, result_schema)
    )


def _merge_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    aggregations = F.sum("copies").alias("copies"), F.min("first_id").alias("first_id")
    return pieces.groupBy("target", "length", "key", "text").agg(*aggregations)


def _extract_candidate_pieces(
    screen: Screen,
    lengths: Sequence[int],
    crowded: int,
    segment: int,
    batch: pa.RecordBatch,
    mail: pa.Table,
) -> Iterator[Columns]:
    """Yield the distinct pieces of a segment, covering every window that passes the prefilter."""
    data, bounds = arrays.flatten_texts(batch["text"])
    for length in lengths:
        candidates = replace(screen, length=length).candidates(data, bounds, mail)
        text_indices = arrays.segment_indices(bounds, candidates.starts)
        first_windows, pieces = _windows_to_pieces(
            data, candidates.starts, length, candidates.minimizers, text_indices
        )
        encoded = pieces.dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        first_windows = first_windows[order]
        group_offsets = arrays.run_offsets(encoded.indices.to_numpy()[order])
        first_occurrences = first_windows[group_offsets[:-1]]
        yield {
            "sender": np.full(len(first_occurrences), segment),
            "length": np.full(len(first_occurrences), length),
            "key": candidates.minimizers[first_occurrences],
            "is_crowded": candidates.crowds[first_occurrences] > crowded,
            "text": encoded.dictionary,
            "starts": arrays.list_array(
                candidates.starts[first_windows], group_offsets
            ),
            "first_id": np.minimum.reduceat(
                ordering_ids(batch)[text_indices[first_windows]], group_offsets[:-1]
            ),
        }


def _windows_to_pieces(
    data: np.ndarray, starts: np.ndarray, length: int, *keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the first window index and the bytes of each run of adjacent, equal-keyed windows."""
    run_offsets = arrays.run_offsets(starts - np.arange(len(starts)), *keys)
    # Periodic text keeps the same key indefinitely, so split runs every ``length`` windows.
    piece_counts = -(-np.diff(run_offsets) // length)
    first_windows = np.repeat(run_offsets[:-1], piece_counts) + length * arrays.ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    ends = (
        starts[first_windows] + np.diff(first_windows, append=len(starts)) + length - 1
    )
    raw_bytes = data.tobytes()
    pieces = [
        raw_bytes[start:end]
        for start, end in zip(starts[first_windows].tolist(), ends.tolist())
    ]
    return first_windows, pa.array(pieces, pa.large_binary())


def _split_skewed_pieces(pieces: DataFrame) -> DataFrame:
    """Rekey each window by the first piece containing it, bounding the distinct windows per key.

    A common passage has different context in every document, which creates many distinct pieces at
    its boundaries. Counting window hashes filters out the windows that overlap unique context.
    """
    segments = Segments(pieces)
    hash_counter = Census.sized(segments, segments.n_bytes, owned=True)

    def fingerprint_windows(
        batch: pa.RecordBatch, length: int
    ) -> tuple[np.ndarray, ...]:
        """Return the piece index, start offset and fingerprint of each window for ``length``."""
        data, bounds = arrays.flatten_texts(batch["text"])
        counts = (np.diff(bounds) - length + 1) * (batch["length"].to_numpy() == length)
        starts = arrays.ranges(bounds[:-1], counts)
        hashes = arrays.reduce_windows(data, length, arrays.chained)[
            starts
        ] + np.uint64(length)
        return (
            np.repeat(np.arange(len(counts)), counts),
            starts,
            hash_counter.fingerprints(hashes),
        )

    def emit_window_counts(segment: int, batch: pa.RecordBatch) -> Iterator[Columns]:
        for length in pc.unique(batch["length"]).to_pylist():
            rows, _, keys = fingerprint_windows(batch, length)
            keys, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            counts = np.bincount(
                inverse, batch["starts"].value_lengths().to_numpy()[rows]
            )
            piece_ids = (segment << ORDINAL_BITS) + rows[first_indices]
            yield hash_counter.post(
                np.stack([keys, counts.astype(np.int64), piece_ids]), segment
            )

    def split_batch(_: int, batch: pa.RecordBatch, mail: pa.Table) -> Iterator[Columns]:
        (data, bounds), (shared_keys, _, piece_ids) = arrays.flatten_texts(
            batch["text"]
        ), hash_counter.answers(mail)
        for length in pc.unique(batch["length"]).to_pylist():
            rows, starts, keys = fingerprint_windows(batch, length)
            key_indices, is_repeated = arrays.search_sorted(shared_keys, keys)
            rows = rows[is_repeated]
            starts = starts[is_repeated]
            keys = piece_ids[key_indices[is_repeated]]
            first_windows, texts = _windows_to_pieces(data, starts, length, keys, rows)
            parent_pieces = batch.drop_columns("text").take(rows[first_windows])
            occurrence_counts = parent_pieces["starts"].value_lengths().to_numpy()
            shifts = np.repeat(
                starts[first_windows] - bounds[rows[first_windows]], occurrence_counts
            )
            shifted_starts = parent_pieces["starts"].flatten().to_numpy() + shifts
            start_lists = arrays.list_array(
                shifted_starts, arrays.lengths_to_offsets(occurrence_counts)
            )
            yield {
                **batch_to_columns(parent_pieces),
                "key": keys[first_windows],
                "text": texts,
                "starts": start_lists,
            }

    return stored(
        segments.deliver(
            hash_counter.shared(segments.map(emit_window_counts, SHUFFLE_BLOCK_SCHEMA)),
            split_batch,
            _PIECE_SCHEMA,
        )
    )


def _find_repeats(bucket: pa.Table) -> Iterator[Columns]:
    """Merge a bucket's pieces, a few keys at a time, and yield any repeats found in each piece."""
    for length in pc.unique(bucket["length"]).to_pylist():
        pieces = (
            bucket.filter(pc.field("length") == length).sort_by("key").combine_chunks()
        )
        (pieces,) = pieces.to_batches()
        group_offsets = arrays.run_offsets(pieces["key"].to_numpy())
        group_bytes = np.diff(arrays.flatten_texts(pieces["text"])[1][group_offsets])
        for chunk in arrays.slice_by_weight(group_bytes, _MERGE_BYTES):
            yield _find_repeated_runs(
                pieces[group_offsets[chunk.start] : group_offsets[chunk.stop]], length
            )


def _find_repeated_runs(pieces: pa.RecordBatch, length: int) -> Columns:
    """Return, for each piece, the runs of repeated windows that share the same ``first_id``."""
    data, bounds = arrays.flatten_texts(pieces["text"])
    starts, class_offsets = bwt.equal_windows(data, bounds, length)
    piece_indices = arrays.segment_indices(bounds, starts)
    class_sizes = np.diff(class_offsets)
    occurrence_counts = np.add.reduceat(
        pieces["copies"].to_numpy()[piece_indices], class_offsets[:-1]
    )
    first_ids = np.minimum.reduceat(
        pieces["first_id"].to_numpy()[piece_indices], class_offsets[:-1]
    )

    repeated = np.flatnonzero(np.repeat(occurrence_counts > 1, class_sizes))
    repeated = repeated[np.argsort(starts[repeated])]
    starts = starts[repeated]
    first_ids = np.repeat(first_ids, class_sizes)[repeated]
    run_offsets = arrays.run_offsets(
        starts - np.arange(len(starts)), first_ids, piece_indices[repeated]
    )
    piece_indices = piece_indices[repeated[run_offsets[:-1]]]
    run_starts = starts[run_offsets[:-1]] - bounds[piece_indices]
    list_offsets = arrays.run_offsets(piece_indices)
    fields = [
        run_starts,
        run_starts + np.diff(run_offsets) + length - 1,
        first_ids[run_offsets[:-1]],
    ]
    repeats = pa.StructArray.from_arrays(fields, ["start", "end", "first_id"])
    digests = pieces["digest"].take(piece_indices[list_offsets[:-1]])
    return {"digest": digests, "repeats": arrays.list_array(repeats, list_offsets)}


def _remove_repeats(
    length: int,
    report_length: int | None,
    _: int,
    batch: pa.RecordBatch,
    mail: pa.Table,
) -> Iterator[Columns]:
    data, bounds = arrays.flatten_texts(batch["text"])
    start_lists = mail["starts"].combine_chunks()
    piece_starts = start_lists.flatten().to_numpy()
    rows = start_lists.value_parent_indices().to_numpy()
    repeat_starts, repeat_ends = (
        piece_starts + mail[name].to_numpy()[rows] for name in ("start", "end")
    )
    lengths, first_ids = (
        mail[name].to_numpy()[rows] for name in ("length", "first_id")
    )

    def merge_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return arrays.true_runs(
            arrays.interval_mask(len(data), repeat_starts[mask], repeat_ends[mask]),
            bounds,
        )

    starts, ends = merge_intervals(lengths == length)
    results = {
        "kept_bytes": arrays.remove_intervals(data, bounds, starts, ends),
        "n_bytes": np.diff(bounds),
        "n_removed": arrays.length_by_text(starts, ends, bounds),
        "n_spans": np.diff(np.searchsorted(starts, bounds)),
        "removed_spans": arrays.spans_by_text(starts, ends, bounds),
    }
    if report_length is not None:
        has_earlier_source = (
            first_ids
            < ordering_ids(batch)[arrays.segment_indices(bounds, repeat_starts)]
        )
        starts, ends = merge_intervals((lengths == report_length) & has_earlier_source)
        word_counts = [
            len(data[start:end].tobytes().split()) for start, end in zip(starts, ends)
        ]
        word_counts = np.array(word_counts, np.int64)
        results["copied_spans"] = arrays.spans_by_text(
            starts, ends, bounds, words=word_counts
        )
    yield {**batch_to_columns(batch), **results}
