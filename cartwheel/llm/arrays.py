"""Vectorised helpers for processing the texts in a single Arrow batch."""

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_VALUES = 2**15


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""
    starts: np.ndarray
    """Each word's byte offset in the concatenated texts."""

    def hashes(self) -> np.ndarray:
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist())
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_texts``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts on the given ASCII separators; ``lower`` also lowercases A to Z."""
    data, offsets = flatten_texts(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1

    word_bytes = raw.translate(bytes(range(256)).lower() if lower else None, separators)
    encoded = binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    return Words(encoded.dictionary, codes, np.searchsorted(starts, offsets), starts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    n_rows = len(columns[0])
    is_boundary = np.zeros(n_rows + 1, bool)
    is_boundary[[0, n_rows]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open intervals. Adjacent intervals are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices that weigh at most ``limit`` plus their last item."""
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, end)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning each target's index and whether it was found."""
    if not len(sorted_values):
        return np.zeros(targets.shape, np.int64), np.zeros(targets.shape, bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * _MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    hashes = left * _MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    hashes *= _MULTIPLIER
    return hashes


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values to 64 bits by doubling overlapping halves.

    Pass ``chained`` to get window hashes, or ``np.minimum`` to get window minima.
    """
    reduced = np.empty(max(len(values) - width + 1, 0), np.uint64)
    for start in range(0, len(reduced), _CACHED_VALUES):
        block = values[start : start + _CACHED_VALUES + width - 1].astype(np.uint64)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            block = combine(block[:-step], block[step:])
            current_width += step
        reduced[start : start + _CACHED_VALUES] = block
    return reduced


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    edges = np.stack(merge_intervals(starts, ends), axis=1).ravel()
    lengths = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at ``offsets``."""
    boundaries = np.union1d(run_offsets(mask), offsets)
    is_true_run = mask[boundaries[:-1]]
    return boundaries[:-1][is_true_run], boundaries[1:][is_true_run]


def spans_by_text(
    starts: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray,
    **extra_fields: np.ndarray
) -> pa.Array:
    """Group sorted intervals into one list per text, with positions relative to that text."""
    text_starts = offsets[segment_indices(offsets, starts)]
    fields = {"start": starts - text_starts, "end": ends - text_starts, **extra_fields}
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(spans, np.searchsorted(starts, offsets))


def length_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the total interval length for each text. Intervals must be sorted."""
    return np.diff(lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)])


def remove_intervals(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte intervals from the texts."""
    lengths = np.diff(offsets) - length_by_text(starts, ends, offsets)
    return binary_array(
        data[~interval_mask(len(data), starts, ends)], lengths_to_offsets(lengths)
    )


def replace_intervals(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    replacements: Sequence[bytes],
) -> pa.Array:
    """Replace sorted, disjoint byte intervals in the texts with ``replacements``."""
    unchanged = (
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )
    shifts = lengths_to_offsets(
        np.fromiter(map(len, replacements), np.int64) - (ends - starts)
    )
    joined = b"".join(chain.from_iterable(zip(unchanged, [*replacements, b""])))
    return binary_array(joined, offsets + shifts[np.searchsorted(starts, offsets)])
