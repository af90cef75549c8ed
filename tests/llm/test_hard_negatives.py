"""Compare hard negative mining with brute-force pairwise scoring on synthetic vectors."""

import math
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.llm.bit_codes import Codes, Intervals, build_probes, random_rotations
from cartwheel.llm.hard_negatives import Block, CodeIndex
from tests.llm.corpora import create_df, sort_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label string"


def compute_expected_triplets(
    rows: list, anchor_stride: int, n_positives: int = 5, n_negatives: int = 10
) -> list[tuple]:
    valid_rows = [
        (vec_id, label, vector)
        for vec_id, vector, label, *_ in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    quantized = {
        key: (label, [math.floor(256 * x) for x in v])
        for key, label, v in sorted(valid_rows)
    }
    triplets = []
    for anchor, (label, vector) in quantized.items():
        if anchor % anchor_stride:
            continue
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(vector, other_vector)),
                key,
                other_label == label,
            )
            for key, (other_label, other_vector) in quantized.items()
            if key != anchor
        )
        positives = [(key, -cost) for cost, key, same_label in ranked if same_label]
        negatives = [(key, -cost) for cost, key, same_label in ranked if not same_label]
        for positive, pos_score in positives[:n_positives]:
            hard_negatives = [
                (key, score)
                for key, score in negatives
                if 30 * pos_score <= 100 * score <= 90 * pos_score
            ]
            for rank, (key, score) in enumerate(hard_negatives[:n_negatives], start=1):
                triplets.append((anchor, positive, rank, key, pos_score, score))
    return triplets


def make_edge_case_embeddings() -> list[tuple]:
    """Return clustered vectors, about a third of them identical, plus every kind of invalid row."""
    rng = random.Random(0)
    centroids = [[rng.gauss(0, 0.3) for _ in range(70)] for _ in range(4)]
    rows = []
    for vec_id in range(-30, 270):
        vector = [x + rng.gauss(0, 0.25) for x in rng.choice(centroids)]
        rows.append(
            (
                vec_id,
                centroids[0] if rng.random() < 0.33 else vector,
                rng.choice("aaabc"),
            )
        )
    invalid_vectors = [
        [None] * 70,
        [math.nan] * 70,
        [math.inf] * 70,
        [0.5, -math.inf],
        None,
    ]
    rows += [(1000 + 5 * i, vector, "a") for i, vector in enumerate(invalid_vectors)]
    rows += [(2000, [0.0] * 70, "a"), (2005, [], "b"), (2010, centroids[1][:40], "c")]
    rows += [
        (2015, centroids[2], "alone"),
        (2020, centroids[2], None),
        (None, centroids[2], "a"),
    ]
    rows += [(2025, [-x for x in centroids[3]], "pair"), (2026, centroids[3], "pair")]
    return [*rows, rows[0], (rows[5][0], centroids[3], "c")]


@pytest.mark.parametrize(
    "block_rows, seed, levels", [(None, 0, 5), (25, 1, 5), (None, 2, 1)]
)
def test_triplets_match_brute_force(cluster_like, block_rows, seed, levels):
    rows = [(*row, "score", "norm") for row in make_edge_case_embeddings()]
    embeddings_df = create_df(
        cluster_like, rows, f"{EMBEDDING_SCHEMA}, score string, norms string"
    )
    index = CodeIndex(embeddings_df, seed=seed, block_rows=block_rows, levels=levels)
    actual = index.hard_negatives(F.col("vec_id") % 5 == 0).collect()
    assert len(actual) > 2_000
    assert sort_rows(actual) == sort_rows(compute_expected_triplets(rows, 5))


def test_score_band_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 30, 5: 29}
    rows = [
        (key, [float(score)], "a" if key == 1 else "b") for key, score in scores.items()
    ]
    index = CodeIndex(
        create_df(spark, [(0, [1.0], "a"), *rows], EMBEDDING_SCHEMA), scale=1
    )
    actual = index.hard_negatives(F.col("vec_id") == 0).collect()
    assert sort_rows(actual) == [(0, 1, 1, 3, 100, 90), (0, 1, 2, 4, 100, 30)]


@pytest.mark.parametrize("rows", [[], [(0, None, "a")], [(0, [], "a"), (1, [], "a")]])
def test_returns_no_rows_without_negatives(spark, rows):
    assert (
        CodeIndex(create_df(spark, rows, EMBEDDING_SCHEMA))
        .hard_negatives(F.lit(True))
        .collect()
        == []
    )


def test_raises_when_scores_would_overflow(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        CodeIndex(create_df(spark, [(0, [1e30], "a")], EMBEDDING_SCHEMA))


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-(2**28), 2**28)] * 3), min_size=1),
    st.integers(0, 3),
)
def test_intervals_always_contain_exact_score(rows, seed):
    vectors = np.array(rows)
    rotations = random_rotations(3, seed, 8)
    for intervals in compute_intervals_by_level(vectors, rotations):
        assert np.all(
            np.abs(vectors @ vectors[0] - intervals.estimates) <= intervals.slack
        )


def compute_intervals_by_level(
    vectors: np.ndarray, rotations: np.ndarray
) -> list[Intervals]:
    """Return per-level bounds on each vector's inner product with the first vector."""
    intervals = [Intervals.unbounded(np.arange(len(vectors)))]
    codes = Codes.of(vectors, rotations)
    for probe in next(build_probes(vectors[:1], rotations)):
        intervals.append(codes.narrowed(intervals[-1], probe))
    return intervals[1:]


@pytest.mark.parametrize("dimensions", [64, 130, 4_096])
def test_intervals_narrow_at_each_level_and_contain_exact_score(dimensions):
    vectors = np.random.default_rng(0).integers(-99, 99, (500, dimensions))
    vectors[1:4] = 0 * vectors[0], -vectors[0], 1_000 * vectors[0]
    widths = []
    for intervals in compute_intervals_by_level(
        vectors, random_rotations(dimensions, 0, 5)
    ):
        assert np.all(
            np.abs(vectors @ vectors[0] - intervals.estimates) <= intervals.slack
        )
        widths.append(np.median(intervals.slack))
    assert widths == sorted(widths, reverse=True) and widths[-1] < widths[0] / 4


def test_high_dimensional_rotations_are_compact_and_preserve_inner_products():
    vectors = np.random.default_rng(0).normal(size=(9, 4_000))
    rotations = random_rotations(4_000, 0, 5)
    assert len(pickle.dumps(rotations)) < 2**19
    for rotation in rotations:
        rotated = rotation.forth(vectors)
        assert np.allclose(rotated @ rotated.T, vectors @ vectors.T)
        assert np.allclose(rotation.back(rotated), vectors)


def compute_scored_fraction(vectors: np.ndarray, levels: int) -> float:
    """Return the fraction of rows that need exact scoring to find the first vector's top five."""
    row_ids = np.arange(len(vectors))
    rotations = random_rotations(vectors.shape[1], 0, levels)
    block = Block(
        row_ids, pa.array(row_ids), vectors, Codes.of(vectors, rotations), rotations
    )
    probes = next(build_probes(vectors[:1], rotations))
    band = np.array([[-(2**62)], [2**62]])
    candidates = block.survivors(vectors[0], probes, row_ids, *band, 5)
    assert set(np.argsort(-vectors @ vectors[0])[:5]) <= set(candidates)
    return len(candidates) / len(row_ids)


def test_single_level_prunes_most_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 100, (40, 128))
    vectors = (centroids.repeat(50, axis=0) + rng.normal(0, 20, (2_000, 128))).astype(
        np.int64
    )
    assert compute_scored_fraction(vectors, levels=1) < 1 / 5


def test_additional_levels_prune_most_unclustered_vectors():
    vectors = np.random.default_rng(0).normal(0, 32, (20_000, 64)).astype(np.int64)
    assert compute_scored_fraction(vectors, levels=1) > 0.9
    assert compute_scored_fraction(vectors, levels=5) < 0.05
