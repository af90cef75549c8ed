"""Build Burrows-Wheeler transforms of string collections and merge them by interleave refinement.

A merge needs one pass per symbol of common prefix to resolve. To reduce the number of passes, each
symbol is a block of bytes: a text segment is read as one string of blocks per phase (start offset),
so every byte still starts a suffix, but 400 bytes are only eight 50-byte symbols.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cartwheel.llm.arrays import slice_by_weight, ranges, run_offsets

_NONE = -1
_WIDEST_BLOCK = 50


class Transform(NamedTuple):
    """The sorted suffixes of one shard. Empty suffixes come first, one per string."""

    preceding: np.ndarray
    """The BWT: the symbol before each suffix, or -1 at the start of a string."""
    positions: np.ndarray
    """The suffix array: the start position of each suffix."""
    strings: int


def equal_windows(
    data: np.ndarray, offsets: np.ndarray, length: int, shard_bytes: int = 2**14
) -> tuple[np.ndarray, np.ndarray]:
    """Return all window starts in suffix order, and the offsets of runs of equal windows.

    Each segment must be at least ``length`` bytes long.
    """
    block_size = max(
        width for width in range(1, _WIDEST_BLOCK + 1) if length % width == 0
    )
    symbols = block_ranks(data, block_size)
    shards = [
        transform(symbols, offsets[part.start : part.stop + 1], block_size, length)
        for part in slice_by_weight(np.diff(offsets), shard_bytes)
    ]
    depth = length // block_size
    positions, lcp = merge(shards, depth)
    is_window = np.zeros(len(data) + 1, bool)
    is_window[ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    # Exclude empty suffixes: one at the end of a segment shares the next segment's start position.
    is_valid = is_window[positions] & (
        np.arange(len(positions)) >= sum(s.strings for s in shards)
    )
    return positions[is_valid], run_offsets(_counted(lcp < depth)[is_valid])


def block_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Rank the ``width`` bytes at each position lexicographically, including the end position."""
    padded = np.concatenate([data, np.zeros(width + 8, np.uint8)])
    prefix_len = min(width, (64 - len(padded).bit_length()) // 8)
    packed = np.ndarray(len(data) + width + 1, ">u8", padded, strides=1).astype(
        np.uint64
    )
    ranks = _dense_ranks(packed >> np.uint64(64 - 8 * prefix_len))
    while prefix_len < width:
        max_shift = min(prefix_len * _ranks_per_key(len(ranks)), width) - prefix_len
        columns = [
            ranks[i : len(ranks) - max_shift + i]
            for i in [*range(0, max_shift, prefix_len), max_shift]
        ]
        ranks, prefix_len = (
            _joint_ranks(columns, len(ranks).bit_length()),
            prefix_len + max_shift,
        )
    return ranks[: len(data) + 1]


def transform(
    symbols: np.ndarray, offsets: np.ndarray, block_size: int, length: int
) -> Transform:
    """Build a shard's BWT by ranking increasingly long prefixes, for phases that start a window."""
    sizes = np.diff(offsets)
    phase_counts = np.minimum(sizes - length + 1, block_size)
    phase = ranges(np.zeros_like(phase_counts), phase_counts)
    suffix_counts = (np.repeat(sizes, phase_counts) - phase) // block_size + 1
    block_index = ranges(np.zeros_like(suffix_counts), suffix_counts)
    positions = (
        np.repeat(np.repeat(offsets[:-1], phase_counts) + phase, suffix_counts)
        + block_index * block_size
    )

    n_strings = len(suffix_counts)
    is_empty = block_index == np.repeat(suffix_counts - 1, suffix_counts)
    ranks = _dense_ranks(
        np.where(is_empty, _counted(is_empty) - 1, symbols[positions] + n_strings)
    )
    successors = np.arange(len(ranks)) + ~is_empty
    while ranks.max() + 1 < len(ranks):
        columns, lookahead = [ranks], successors
        for _ in range(1, _ranks_per_key(len(ranks))):
            columns.append(ranks.take(lookahead))
            lookahead = successors.take(lookahead)
        ranks = _joint_ranks(columns, len(ranks).bit_length())
        successors = lookahead

    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    preceding = np.where(block_index > 0, symbols[positions - block_size], _NONE)
    return Transform(preceding[order], positions[order], n_strings)


def merge(shards: Sequence[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all shards' suffixes by their first ``depth`` symbols, using only the BWTs.

    Returns the suffix positions and the longest common prefix (LCP) array, capped at ``depth``.
    The interleave records each row's source shard. A stable sort by the preceding symbols makes
    it correct for one more symbol (Holt and McMillan, 2014), and the pass that first separates
    two adjacent rows gives their LCP (Egidi and Manzini, 2017).
    """
    preceding = np.concatenate([shard.preceding for shard in shards])
    shard_ids = np.arange(len(shards), dtype=np.min_scalar_type(len(shards)))
    interleave = np.repeat(shard_ids, [len(shard.preceding) for shard in shards])
    empty_suffix_shards = np.repeat(shard_ids, [shard.strings for shard in shards])
    rows = np.arange(len(preceding))
    n_strings = len(empty_suffix_shards)
    lcp = np.zeros(len(rows), np.min_scalar_type(depth))
    groups = np.zeros(len(rows), np.int32)
    row_bits = len(rows).bit_length()
    shifted = preceding - _NONE
    key_type = (
        np.uint32 if row_bits + int(shifted.max()).bit_length() <= 32 else np.uint64
    )
    shifted = shifted.astype(key_type) << row_bits
    rows = rows.astype(key_type)

    for _ in range(depth):
        keys = _interleave_shards(shifted, interleave) | rows
        keys.sort()
        # Rows with no preceding symbol sort first; drop them to make room for the empty suffixes.
        keys = keys[n_strings:]
        symbols = keys >> row_bits
        source_rows = (keys & (2**row_bits - 1)).astype(np.intp)
        interleave = np.concatenate([empty_suffix_shards, interleave.take(source_rows)])
        prev_groups = groups.take(source_rows)
        is_boundary = np.ones(len(rows), bool)
        is_boundary[n_strings + 1 :] = (symbols[1:] != symbols[:-1]) | (
            prev_groups[1:] != prev_groups[:-1]
        )
        lcp += ~is_boundary
        groups = _counted(is_boundary)
    return (
        _interleave_shards(
            np.concatenate([shard.positions for shard in shards]), interleave
        ),
        lcp,
    )


def _interleave_shards(values: np.ndarray, interleave: np.ndarray) -> np.ndarray:
    """Reorder concatenated shard rows by ``interleave``, preserving the order within each shard."""
    interleaved = np.empty_like(values)
    interleaved[np.argsort(interleave, kind="stable")] = values
    return interleaved


def _counted(mask: np.ndarray) -> np.ndarray:
    """Return the cumulative count of true values."""
    return np.cumsum(mask, dtype=np.int32)


def _ranks_per_key(count: int) -> int:
    """Return how many ranks of ``count`` items fit in a sort key with an index, but at least 2."""
    return max(64 // count.bit_length() - 1, 2)


def _joint_ranks(columns: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Dense-rank rows by a composite key of rank columns, each ``bits`` bits wide."""
    keys = columns[0].astype(np.uint64)
    for column in columns[1:]:
        keys <<= bits
        keys |= column.view(np.uint64)
    return _dense_ranks(keys)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Dense-rank keys. If key and index fit in 64 bits, pack them for a much faster plain sort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 64:
        return np.unique(keys, return_inverse=True)[1]
    packed = keys.view(np.uint64) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    sorted_keys = packed >> index_bits
    ranks = np.zeros(len(keys), np.int64)
    packed &= 2**index_bits - 1
    ranks[packed[1:].view(np.int64)] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return ranks
