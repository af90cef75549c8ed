"""One-bit quantisation of rotated vectors, with guaranteed bounds on their inner products.

A vector's direction u is rotated and stored as sign bits, which represent the unit vector c (Gao
and Long, 2024). Given the alignment a = <u, c>, u = a c + r, where the residual r is orthogonal to
c and has norm sqrt(1 - a^2). So <u, v> = a <c, v> + <r, v>, and by Cauchy-Schwarz the second term
has magnitude at most sqrt(1 - a^2) sqrt(|v|^2 - <c, v>^2). A query v is quantised to a few bit
planes, which reduces <c, v> to popcounts; its quantisation error widens the interval.

The residual retains about 0.6 of the norm, so the interval is too wide to distinguish weakly
related vectors. The residual is therefore quantised again under another rotation, and each level
narrows the interval by the same factor. A search reads a level only for rows not yet pruned.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_QUERY_PLANES = 7
# Safety margin well above floating-point error, even after taking a square root.
_SAFETY = 1e-6


class Rotation(NamedTuple):
    """A transform that preserves inner products and pads to whole 64-bit words.

    It flips some signs, mixes the components ``within`` each word, and then ``across`` the words.
    For 4,096 dimensions this takes 100 KB, compared with 134 MB for a dense matrix.
    """

    flips: np.ndarray
    across: np.ndarray
    within: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.flips)

    @property
    def width(self) -> int:
        return len(self.across) * _WORD_BITS

    def forth(self, vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(vectors), self.width))
        padded[:, : self.dimensions] = vectors * self.flips
        return _mix_components(padded, self.across, self.within)

    def back(self, rotated: np.ndarray) -> np.ndarray:
        return (
            _mix_components(rotated, self.across.T, self.within.T)[:, : self.dimensions]
            * self.flips
        )


def random_rotations(dimensions: int, seed: int, n_levels: int) -> list[Rotation]:
    """Generate one random rotation per quantisation level."""
    rng = np.random.default_rng(seed)
    n_words = max(-(-dimensions // _WORD_BITS), 1)

    def random_orthogonal(size: int) -> np.ndarray:
        return np.linalg.qr(rng.standard_normal((size, size)))[0]

    return [
        Rotation(
            rng.choice([-1.0, 1.0], dimensions),
            random_orthogonal(n_words),
            random_orthogonal(_WORD_BITS),
        )
        for _ in range(n_levels)
    ]


class Probe(NamedTuple):
    """A query rotated for one level and quantised to bit planes."""

    level: int
    planes: np.ndarray
    weights: np.ndarray
    """Per plane, the inner product contribution of each bit set in both the plane and a code."""
    offset: float
    square: float
    """The squared norm of the quantised query."""
    error: float


def build_probes(
    queries: np.ndarray, rotations: Sequence[Rotation]
) -> Iterator[tuple[Probe, ...]]:
    """Build a tuple of probes for each query, with one probe per level."""
    return zip(
        *(
            _build_level_probes(queries, *level_rotation)
            for level_rotation in enumerate(rotations)
        )
    )


class Intervals(NamedTuple):
    """Estimated inner products between a query and candidate ``rows``, with error bounds."""

    rows: np.ndarray
    estimates: np.ndarray
    slack: np.ndarray
    rounding: np.ndarray
    """The part of ``slack`` due to query quantisation, which further levels cannot reduce."""

    @classmethod
    def unbounded(cls, rows: np.ndarray) -> "Intervals":
        return cls(
            rows, np.zeros(len(rows)), np.full(len(rows), np.inf), np.zeros(len(rows))
        )

    def reaching(self, low: int, high: int) -> "Intervals":
        """Return the intervals that overlap ``[low, high]``."""
        overlaps = (self.estimates + self.slack >= low) & (
            self.estimates - self.slack <= high
        )
        indices = np.flatnonzero(overlaps)
        return (
            self
            if len(indices) == len(overlaps)
            else Intervals(*(v.take(indices) for v in self))
        )


class Codes(NamedTuple):
    """Codes stored alongside an index's vectors. The first axis is level, the last is vector."""

    signs: np.ndarray
    """Packed sign bits. The middle axis indexes a code's 64-bit words."""
    alignments: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, rotations: Sequence[Rotation]) -> "Codes":
        residuals, levels = vectors.astype(float), []
        for rotation in rotations:
            rotated = rotation.forth(residuals)
            norms = np.linalg.norm(rotated, axis=1)
            quantised = np.where(rotated > 0, 1, -1) / np.sqrt(rotation.width)
            projections = (rotated * quantised).sum(axis=1)
            alignments = np.minimum(projections / np.where(norms > 0, norms, 1), 1)
            levels.append((_pack_bits(rotated > 0).T, alignments, norms))
            residuals = residuals - rotation.back(projections[:, None] * quantised)
        return cls(*map(np.stack, zip(*levels)))

    def narrowed(self, intervals: Intervals, probe: Probe) -> Intervals:
        """Refine the intervals from the previous levels using the probe's level."""
        signs, alignments, norms = (
            field[probe.level].take(intervals.rows, -1) for field in self
        )
        popcounts = np.bitwise_count(probe.planes[:, :, None] & signs).sum(
            axis=1, dtype=float
        )
        projections = probe.weights @ popcounts - probe.offset
        residual_bound = norms * np.sqrt(
            (1 - alignments**2) * np.maximum(probe.square - projections**2, 0)
        )
        rounding = intervals.rounding + norms * probe.error
        estimates = intervals.estimates + norms * alignments * projections
        return Intervals(intervals.rows, estimates, rounding + residual_bound, rounding)


def _build_level_probes(
    queries: np.ndarray, level: int, rotation: Rotation
) -> Iterator[Probe]:
    """Quantise each query relative to its minimum, which is encoded by a final all-ones plane."""
    rotated = rotation.forth(queries)
    n_bins = 2**_QUERY_PLANES
    minima = rotated.min(axis=1, keepdims=True)
    scale = (rotated.max(axis=1, keepdims=True) - minima) / (n_bins - 1)
    bins = np.rint((rotated - minima) / np.where(scale > 0, scale, 1)).astype(np.uint8)
    quantised = minima + scale * bins
    sqrt_width = np.sqrt(rotation.width)
    planes = [
        _pack_bits((bins | n_bins) >> bit & 1) for bit in range(_QUERY_PLANES + 1)
    ]
    weights = (
        np.hstack([scale * 2 ** np.arange(_QUERY_PLANES), minima]) * 2 / sqrt_width
    )
    errors = np.linalg.norm(rotated - quantised, axis=1) + _SAFETY * np.linalg.norm(
        rotated, axis=1
    )
    sums = quantised.sum(axis=1) / sqrt_width, np.square(quantised).sum(axis=1)
    return (
        Probe(level, *fields)
        for fields in zip(np.stack(planes, 1), weights, *sums, errors)
    )


def _mix_components(
    vectors: np.ndarray, across: np.ndarray, within: np.ndarray
) -> np.ndarray:
    blocks = (vectors.reshape(-1, _WORD_BITS) @ within).reshape(
        len(vectors), len(across), _WORD_BITS
    )
    return (across @ blocks).reshape(vectors.shape)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
