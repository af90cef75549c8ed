"""Lossless prefilter for long duplicate substrings that prunes most windows using sparse anchors.

The anchor of a span of symbols is its minimum n-gram hash, so it depends only on that span and
rarely changes between adjacent positions. A window can be duplicated only if the anchors of all
spans inside it are. Hash collisions can cause false positives but never false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm import arrays
from cartwheel.llm.batches import Columns
from cartwheel.llm.relay import SHUFFLE_BLOCK_SCHEMA
from cartwheel.llm.segments import Census, Segments, truncate_hashes


@dataclass(frozen=True)
class Candidates:
    """A segment's candidate duplicate windows, ordered by position."""

    starts: np.ndarray
    minimizers: np.ndarray
    """Minimum anchor of each window. Identical windows share it, as do most adjacent windows."""
    crowds: np.ndarray
    """Corpus-wide frequency of each window's minimizer."""
    grams: np.ndarray


@dataclass(frozen=True)
class Screen:
    """Prefilter for windows of ``length`` symbols; ``gram`` must be at most ``length / 3``."""

    length: int
    gram: int
    census: Census

    @classmethod
    def sized(
        cls, segments: Segments, length: int, ngram_size: int, symbol_bytes: int
    ) -> "Screen":
        estimated_anchors = 2 * segments.n_bytes / symbol_bytes / (ngram_size + 1)
        return cls(length, ngram_size, Census.sized(segments, estimated_anchors))

    def shared_anchors(
        self,
        segments: Segments,
        extract_symbols: Callable[[pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Return shuffle blocks with each segment's anchors that occur more than once."""

        def emit_anchor_counts(
            segment: int, batch: pa.RecordBatch
        ) -> Iterator[Columns]:
            _, _, run_bounds, anchors = self._anchors(extract_symbols(batch))
            distinct, inverse = np.unique(anchors, return_inverse=True)
            # One n-gram anchors at most ``gram`` spans, so a longer run means that it repeats.
            counts = np.bincount(
                inverse, -(-np.diff(run_bounds) // self.gram), len(distinct)
            )
            yield self.census.post(
                np.stack([distinct, counts.astype(np.int64)]), segment
            )

        return self.census.shared(
            segments.map(emit_anchor_counts, SHUFFLE_BLOCK_SCHEMA)
        )

    def candidates(
        self, symbols: np.ndarray, bounds: np.ndarray, blocks: pa.Table
    ) -> Candidates:
        """Return the windows that lie within one text and whose anchors are all duplicated."""
        ngrams, minima, run_bounds, anchors = self._anchors(symbols)
        shared, totals = self.census.answers(blocks)
        is_shared = arrays.search_sorted(shared, anchors)[1]
        first, last = (
            run_bounds[i] for i in arrays.true_runs(is_shared, np.zeros(1, np.int64))
        )

        spans_per_window = self.length - 2 * self.gram + 2
        starts = arrays.ranges(
            first, np.maximum(last - first - spans_per_window + 1, 0)
        )
        starts = starts[
            starts + self.length <= bounds[arrays.segment_indices(bounds, starts) + 1]
        ]
        window_minima = arrays.reduce_windows(minima, spans_per_window, np.minimum)[
            starts
        ]
        minimizers = self.census.fingerprints(window_minima)
        return Candidates(
            starts, minimizers, totals[np.searchsorted(shared, minimizers)], ngrams
        )

    def hashes(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a 63-bit hash of each full window from the n-gram hashes that cover it."""
        hashes = ngrams[starts + self.length - self.gram]
        for offset in range(0, self.length - self.gram, self.gram):
            hashes = arrays.chained(hashes, ngrams[starts + offset])
        return truncate_hashes(arrays.mix64(hashes), 63)

    def _anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        ngrams = arrays.reduce_windows(symbols, self.gram, arrays.chained)
        minima = arrays.reduce_windows(ngrams, self.gram, np.minimum)
        run_bounds = arrays.run_offsets(minima)
        return (
            ngrams,
            minima,
            run_bounds,
            self.census.fingerprints(minima[run_bounds[:-1]]),
        )
