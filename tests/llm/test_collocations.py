"""Test collocation extraction against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.collocations import collocations, frequent_phrases, top_collocations
from cartwheel.llm.misra_gries import Summary
from cartwheel.llm.relay import ShuffleRoute
from tests.llm.brute_force import ascii_lower, sliding_windows
from tests.llm.corpora import create_df, sort_rows, make_edge_case_corpus

SCHEMA = "lang string, text string, phrase string, `count` string"


def count_ngrams(rows: list, max_n: int = 4) -> Counter:
    counts = Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", clause)
            counts.update((lang, ()) for _ in words)
            counts.update(
                (lang, ngram)
                for n in range(max_n)
                for ngram in sliding_windows(words, n + 1)
            )
    return counts


def rank_collocations(counts: Counter, min_count: int, top_n: int) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, sub_ngram)
        for (lang, ngram), count in candidates.items()
        for n in range(2, len(ngram))
        for sub_ngram in sliding_windows(ngram, n)
        if 100 * count >= 80 * counts[lang, sub_ngram]
    }
    scored: dict[str, list] = {}
    for lang, ngram in candidates.keys() - subsumed:
        count, splits = counts[lang, ngram], []
        for k in range(1, len(ngram)):
            part_counts = counts[lang, ngram[:k]], counts[lang, ngram[k:]]
            splits.append((2_000_000 * count // sum(part_counts), k, *part_counts))
        score, _, *part_counts = min(splits)
        scored.setdefault(lang, []).append(
            (-score, -count, " ".join(ngram).encode(), *part_counts)
        )
    return [
        (lang, phrase.decode(), -count, *part_counts, counts[lang, ()], -score, rank)
        for lang, rows in scored.items()
        for rank, (score, count, phrase, *part_counts) in enumerate(
            sorted(rows)[:top_n], start=1
        )
    ]


def make_edge_case_texts() -> list[tuple]:
    rng = random.Random(0)
    alphabet = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "😀",
        "�",
        "c\0",
        *"     \t",
        *".,;:!?\n\v\f\r"[::3],
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(900))) for _ in range(40)
    ]
    texts = [
        *(text for _, text in make_edge_case_corpus()),
        *random_texts,
        "New York. " * 9,
        "new",
        "york",
    ]
    rows = [
        (rng.choice(["en", "en", "de", "und", "", None]), text, "x", "y")
        for text in texts
    ]
    return [*rows, ("rare", "one word", "x", "y"), ("mute", "...", "x", "y")]


@pytest.mark.parametrize("min_count, layout", [(3, "small_segments"), (9, "relayed")])
def test_phrases_and_ranks_match_brute_force(spark, request, min_count, layout):
    request.getfixturevalue(layout)
    rows = make_edge_case_texts()
    counts = count_ngrams(rows)
    phrases = frequent_phrases(create_df(spark, rows, SCHEMA), min_count)
    assert sort_rows(phrases.collect()) == sort_rows(
        (lang, " ".join(ngram), len(ngram), count)
        for (lang, ngram), count in counts.items()
        if count >= min_count or not ngram
    )
    top_ranked = top_collocations(collocations(phrases), 150).collect()
    assert sort_rows(top_ranked) == sort_rows(rank_collocations(counts, min_count, 150))


@pytest.mark.parametrize(
    "rows", [[], [(None, text, "", "") for text in (None, "", "?")]]
)
def test_returns_no_phrases_for_input_without_words(spark, rows):
    assert frequent_phrases(create_df(spark, rows, SCHEMA)).collect() == []


def test_scores_are_exact_beyond_64_bits(cluster_like):
    large_count = 2**62
    counts = [
        ("", 0, large_count + 9),
        ("a", 1, large_count + 1),
        ("b", 1, large_count + 3),
        ("a b", 2, large_count + 1),
    ]
    rows = [("en", *row) for row in counts]
    phrases = create_df(
        cluster_like, rows, "lang string, phrase string, n_words int, `count` long"
    )
    assert collocations(phrases).first().score == 999_999


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 40), max_size=60), max_size=6), st.integers(1, 12)
)
def test_merged_summaries_keep_every_frequent_key(streams, threshold):
    exact_counts = Counter(key for stream in streams for key in stream)
    merged = empty = Summary.keeping(threshold, exact_counts.total())
    for stream in streams:
        partial = empty.merged(
            np.array(stream, np.int64), np.ones(len(stream), np.int64)
        )
        merged = merged.merged(partial.keys, partial.counters, partial.error)
    counters = dict(zip(merged.keys, merged.counters))
    assert len(counters) <= merged.capacity and merged.error < threshold
    assert all(
        n - merged.error <= counters.get(key, 0) <= n for key, n in exact_counts.items()
    )
    assert {key for key in exact_counts if exact_counts[key] >= threshold} <= set(
        merged.reaching(threshold)
    )


def test_shuffle_rows_per_sender_are_bounded_by_fan_out():
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(0, 2**40, 200_000))
    for n_targets in (5_000, 20_000_000):
        route = ShuffleRoute(senders=n_targets, targets=n_targets, fields=1)
        packed = pa.table(route.post(keys[None], keys % n_targets, sender=7))
        records, senders = route.opened(packed)
        assert packed.num_rows <= route.fan_out
        assert sorted(records[0]) == keys.tolist() and set(senders) == {7}
