"""Test the four deduplication methods against their reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import arrays, bwt, jaccard_join
from cartwheel.llm.divide_skip import InvertedLists
from cartwheel.llm.jaccard_join import JaccardJoin
from cartwheel.llm.line_dedup import remove_repeated_lines
from cartwheel.llm.substring_dedup import (
    _compact,
    matching_word_mask,
    remove_repeated_passages,
)
from cartwheel.llm.suffix_dedup import _find_repeated_runs, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    create_df,
    sort_rows,
    make_edge_case_corpus,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import get_query_plan

ROWS = make_edge_case_corpus()


def make_repetitive_texts(seed: int, separators: str = " ") -> list[tuple[int, str]]:
    """Generate texts from a two-word vocabulary to produce many different short repeats."""
    rng = random.Random(seed)
    return [
        (
            rng.randrange(50),
            "".join(rng.choice("ab") + rng.choice(separators) for _ in range(size)),
        )
        for size in rng.choices(range(45), k=60)
    ]


@pytest.mark.parametrize(
    "rows, join",
    [
        (ROWS, JaccardJoin(tile_sets=8)),
        (make_repetitive_texts(1), JaccardJoin(50, 4, tile_sets=5)),
    ],
    ids=["odd", "dense"],
)
def test_jaccard_join_matches_brute_force(spark, rows, join):
    expected = brute_force.components(rows, join.percent, join.shingle_words)
    assert sort_rows(join.components(create_df(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_keeps_one_row_per_component(spark, small_segments):
    result = (
        JaccardJoin()
        .first_of_each_group(create_df_with_conflicting_columns(spark, ROWS))
        .collect()
    )
    assert_columns_preserved(result)
    texts = [(row.doc_id, row.text) for row in result]
    assert all(n_links == 0 for *_, n_links in brute_force.components(texts))
    expected_ids = {component for _, _, component, _ in brute_force.components(ROWS)}
    assert {row.doc_id for row in result} == expected_ids


def test_distinct_components_from_same_base_text_are_not_merged(spark):
    rng = random.Random(7)
    base = generate_text(rng, 90)
    rows = [(i, apply_random_edits(rng, base, rng.randint(1, 5))) for i in range(120)]
    result = (
        JaccardJoin(tile_sets=8).first_of_each_group(create_df(spark, rows)).collect()
    )
    expected_ids = {component for _, _, component, _ in brute_force.components(rows)}
    assert len(expected_ids) > 5 and sorted(row.doc_id for row in result) == sorted(
        expected_ids
    )


def test_counts_links_in_large_cluster_without_materializing_pairs(spark, monkeypatch):
    rng = random.Random(8)
    tile_row_counts = []
    original_tiles = JaccardJoin._tiles

    def spy_on_tiles(*args):
        tiles = original_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_on_tiles)
    base = generate_text(rng, 200)
    rows = [(i, apply_random_edits(rng, base, 2)) for i in range(20_000)]
    result = (
        JaccardJoin()
        .components(create_df(spark, rows))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert result.collect() == [(0, 19_999, 20_000)]
    assert sum(tile_row_counts) < 2 * len(rows)


def test_shuffles_shingles_only_for_large_clusters(spark, monkeypatch):
    rng = random.Random(9)
    plans = []
    original_stored = jaccard_join.stored

    def spy_on_stored(df):
        if {"shingles", "copies"} <= set(df.columns):
            plans.append(get_query_plan(df, "simple"))
        return original_stored(df)

    monkeypatch.setattr(jaccard_join, "stored", spy_on_stored)
    cluster_text = generate_text(rng, 200)
    pair_text = generate_text(rng, 200)
    rows = [
        (i, apply_random_edits(rng, cluster_text if i < 30 else pair_text, 1))
        for i in range(32)
    ]
    result = (
        JaccardJoin(tile_sets=8).first_of_each_group(create_df(spark, rows)).collect()
    )
    assert sorted(row.doc_id for row in result) == [0, 30]
    # Semi joins filter both sides of the join to the large clusters first.
    assert plans[0].count("LeftSemi") == 2


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (3, "p q r s t u v"),
        (4, "p q r s t u"),
    ]
    result = JaccardJoin().components(create_df(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in result} == {1: 1, 2: 1, 3: 3, 4: 4}


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=2, max_size=12),
    st.integers(1, 6),
)
def test_divide_skip_returns_sets_meeting_min_overlap(sets, min_overlap):
    query, *indexed = (np.array(sorted(tokens), np.uint64) for tokens in sets)
    required = min_overlap + np.arange(len(indexed)) % 2
    result = InvertedLists(indexed).search(query, required, np.ones(len(indexed), bool))
    expected = [
        i for i, tokens in enumerate(sets[1:]) if len(tokens & sets[0]) >= required[i]
    ]
    assert sorted(result) == expected


@pytest.mark.parametrize(
    "rows, window, crowded",
    [(ROWS, 50, 30), (make_repetitive_texts(2), 9, 4096)],
    ids=["odd", "dense"],
)
def test_removes_later_occurrences_of_repeated_passages(
    spark, relayed, rows, window, crowded
):
    result = remove_repeated_passages(
        create_df_with_conflicting_columns(spark, rows), window, crowded
    ).collect()
    assert_columns_preserved(result, "n_words")
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_removed, brute_force.words(row.text))
        for row in result
    ) == sort_rows(brute_force.remove_duplicate_passages(rows, window))
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed_spans)
        for row in result
    )
    assert {(row.doc_id, row.text) for row in result if not row.n_removed} <= set(rows)


def test_compacts_repeated_cycle_into_one_path():
    positions = np.arange(100)
    walks = [
        np.stack([positions % 2, 0 * positions + row, 0 * positions + row, positions])
        for row in (1, 2)
    ]
    repeated, fragments = _compact(np.concatenate(walks, axis=1))
    assert repeated.tolist() == [False] * 100 + [True] * 100
    assert list(zip(*fragments.values())) == [(2, 1, 0, 0, 2), (2, 2, -2, 2, 100)]


def test_word_mask_covers_only_windows_matching_source():
    assert (
        matching_word_mask(b"a b c x e f", b"a  b\nc d e f", 3).tolist()
        == [True] * 3 + [False] * 3
    )


@pytest.mark.parametrize(
    "rows, length, crowded",
    [(ROWS, 400, 512), (ROWS, 400, 25), (make_repetitive_texts(3), 22, 90)],
    ids=["odd", "crowded", "dense"],
)
def test_removes_all_occurrences_of_repeated_bytes(
    spark, small_segments, rows, length, crowded
):
    documents = create_df_with_conflicting_columns(spark, rows)
    result = remove_repeated_bytes(documents, length, length // 2, crowded).collect()
    assert_columns_preserved(result)
    assert sort_rows(
        (row.doc_id, row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept_bytes))
        for row in result
    ) == sort_rows(brute_force.remove_duplicate_substrings(rows, length))
    expected_spans = zip(rows, brute_force.copied_spans(rows, length // 2))
    assert {row[:2]: list(map(tuple, row.copied_spans)) for row in result} == dict(
        expected_spans
    )


def test_repeat_detection_uses_bwt_merge_even_with_many_copies(monkeypatch):
    chunk = {"text": b"abcd", "digest": b"", "copies": 1_000, "first_id": 7}
    chunks = pa.RecordBatch.from_pylist([chunk])
    assert _find_repeated_runs(chunks, 3)["repeats"].to_pylist() == [
        [{"start": 0, "end": 4, "first_id": 7}]
    ]
    monkeypatch.setattr(bwt, "merge", lambda *_: np.empty((2, 0), np.int64))
    assert _find_repeated_runs(chunks, 3)["repeats"].to_pylist() == []


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=1, max_size=12), min_size=1, max_size=6))
def test_bwt_merge_sorts_all_suffixes(texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = arrays.lengths_to_offsets(np.array([len(text) for text in texts]))
    symbols = bwt.block_ranks(data, 1)
    shards = [
        bwt.transform(symbols, offsets[i : i + 2], 1, 1) for i in range(len(texts))
    ]
    positions, lcp = (values[len(texts) :] for values in bwt.merge(shards, depth=13))

    ends = offsets[arrays.segment_indices(offsets, positions) + 1]
    suffixes = [data[start:end].tobytes() for start, end in zip(positions, ends)]
    assert suffixes == sorted(
        text[i:].encode() for text in texts for i in range(len(text))
    )
    for previous, suffix, prefix_length in zip(suffixes, suffixes[1:], lcp[1:]):
        assert prefix_length == max(
            n for n in range(len(previous) + 1) if suffix.startswith(previous[:n])
        )


@pytest.mark.parametrize("size, most_sorts", [(3 * 2**14, 3), (2**17, 5)])
def test_ranks_blocks_with_bounded_number_of_sorts(monkeypatch, size, most_sorts):
    rng = random.Random(size)
    sort_calls = []
    original_dense_ranks = bwt._dense_ranks
    text = b"".join(rng.choices([b"a" * 23, b"ab", b"\0", b"\xff" * 9], k=size))[:size]
    monkeypatch.setattr(
        bwt,
        "_dense_ranks",
        lambda keys: sort_calls.append(keys) or original_dense_ranks(keys),
    )
    ranks = bwt.block_ranks(np.frombuffer(text, np.uint8), 50)
    blocks = [text[start : start + 50].ljust(50, b"\0") for start in range(size + 1)]
    expected_ranks = {block: rank for rank, block in enumerate(sorted(set(blocks)))}
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        expected_ranks[b] for b in blocks
    ]
    assert len(sort_calls) <= most_sorts


@pytest.mark.parametrize("length", [1, 7, 53, 60, 120])
def test_groups_equal_windows_for_any_block_width(length):
    rng = random.Random(length)
    base = bytes(rng.choices(b"abc", k=400))
    substrings = [
        base[rng.randrange(200) :][: length + rng.randrange(70)] for _ in range(9)
    ]
    chunks = [substring + b"xy"[i % 2 :] for i, substring in enumerate(substrings)]
    offsets = arrays.lengths_to_offsets(np.array([len(chunk) for chunk in chunks]))
    windows = {
        start + i: chunk[i : i + length]
        for start, chunk in zip(offsets, chunks)
        for i in range(len(chunk) - length + 1)
    }
    data = np.frombuffer(b"".join(chunks), np.uint8)
    starts, group_offsets = bwt.equal_windows(data, offsets, length, shard_bytes=150)
    assert [sorted(group) for group in np.split(starts, group_offsets[1:-1])] == [
        [start for start in windows if windows[start] == window]
        for window in sorted(set(windows.values()))
    ]


@pytest.mark.parametrize(
    "rows, limits",
    [
        (ROWS, (3,)),
        (make_repetitive_texts(4, "\n\n\n "), (5, 10**6, 10**6)),
        (make_repetitive_texts(4, "\n\n  ") * 2, (4, 6, 40)),
    ],
    ids=["odd", "dense", "dense_short_runs"],
)
def test_removes_later_occurrences_of_repeated_line_runs(cluster_like, rows, limits):
    result = remove_repeated_lines(
        create_df_with_conflicting_columns(cluster_like, rows), *limits
    ).collect()
    assert_columns_preserved(result)
    assert sort_rows(
        (row.doc_id, row.text, row.removed_lines) for row in result
    ) == sort_rows(brute_force.remove_duplicate_line_runs(rows, *limits))
    assert all(row.n_removed == len(row.removed_lines) <= row.n_lines for row in result)


def test_removes_short_repeated_line_runs_unless_possibly_coincidental(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 60, line_words=60)
    one_line = generate_text(rng, 400, line_words=400)

    def add_context(lines: str) -> str:
        return f"{generate_text(rng, 10)}\n{lines}\n{generate_text(rng, 10)}"

    # Each case pairs a synthetic text with the indices of the lines expected to be removed.
    cases = [
        *[(add_context(passage), []), (add_context(passage), [1])],
        *[(one_line, []), (one_line, [0])],
        *[
            (add_context("read this now\n\nor never"), removed)
            for removed in ([], [1, 3])
        ],
        *[
            (add_context("All rights reserved."), removed)
            for removed in [[]] + [[1]] * 9
        ],
        *[(add_context("Thank you."), []) for _ in range(2)],
        *[("Thank you.", []), ("Thank you.", [0])],
        (add_context("say it all once more\nno\nsay it all once more"), [3]),
    ]
    documents = create_df(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    result = sorted(remove_repeated_lines(documents).collect())
    assert [row.removed_lines for row in result] == [removed for _, removed in cases]
    assert passage not in result[1].text and result[3].text == ""
