"""Tests for tokenization and sharding."""

import base64
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from cartwheel.llm import batches, byte_bpe, queries
from cartwheel.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    sort_rows,
    make_edge_case_corpus,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.llm.tables import sha256, write_tables

ROWS = make_edge_case_corpus()
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.load_ranks()


@pytest.fixture(scope="module")
def independent() -> tiktoken.Encoding:
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / byte_bpe.DEFAULT_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts() -> list[tuple[int, str]]:
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x00\x1c\x85\xa0 　aéß1٣'.😀漢",
        "  ",
        "'ll",
        "'S",
        "<|endoftext|>",
        "the",
    ]
    return [
        (i, "".join(rng.choices(fragments, k=rng.randrange(30)))) for i in range(1_500)
    ]


def test_token_ids_match_tiktoken_and_round_trip(
    spark, tokenizer, independent, monkeypatch
):
    batches.limit_arrow_batches(spark)
    monkeypatch.setattr(batches, "BATCH_BYTES", 2**11)
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 2**13)
    rows = ROWS + make_edge_case_texts()
    tokens_df = byte_bpe.encode(
        create_df_with_conflicting_columns(spark, rows), tokenizer
    )
    actual = byte_bpe.decode(tokens_df, tokenizer).collect()
    assert_columns_preserved(actual, "ids")
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    for row in actual:
        text = row.text or ""
        assert row.ids == independent.encode_ordinary(text)
        assert (bytes(row.decoded), row.decoded_text) == (text.encode(), text)
        assert list(zip(row.starts, row.ends)) == tokenizer.encode(text).offsets


def test_token_digests_match_tiktoken(spark, independent, tmp_path):
    def compute_digests(text: str) -> tuple:
        ids = independent.encode_ordinary(text)
        return len(ids), sha256(",".join(map(str, ids))), sha256(text)

    rows = ROWS + make_edge_case_texts()
    actual = queries.token_round_trip(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_digests(text or "")) for doc_id, text in rows
    )


def test_truncated_utf8_decodes_to_replacement_character(spark, tokenizer):
    ids = tokenizer.encode("a🦀").ids
    rows = [(ids[:-1],), ([None, -1, 10**6, ids[0]],), (None,), ([],)]
    actual = byte_bpe.decode(
        create_df(spark, rows, "ids array<int>"), tokenizer
    ).collect()
    assert [row.decoded_text for row in actual] == ["a�", "a", "", ""]
    assert "a🦀".encode().startswith(actual[0].decoded) and len(actual[0].decoded) > 1


def group_slots_by_shard(rows) -> dict[int, list[int]]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return {shard: sorted(slots) for shard, slots in slots_by_shard.items()}


def test_assigns_one_slot_to_each_edge_case_row(spark):
    actual = assign_shards(
        create_df_with_conflicting_columns(spark, ROWS), 16
    ).collect()
    assert_columns_preserved(actual, "size")
    assert sort_rows((row.doc_id, row.text, row.size) for row in actual) == sort_rows(
        (*row, len((row[1] or "").encode()) + 1) for row in ROWS
    )
    slots_by_shard = group_slots_by_shard(actual)
    assert set(slots_by_shard) <= set(range(16))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shards_are_balanced_despite_duplicate_text_skew(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(4_000)] + [
        generate_text(rng, 20)
    ] * 2_000
    docs_df = create_df(spark, list(enumerate(texts)))
    sharded_df = assign_shards(docs_df, 5)
    actual = sharded_df.collect()

    shard_sizes = Counter()
    for row in actual:
        shard_sizes[row.shard] += row.size
    assert len(shard_sizes) == 5 and max(shard_sizes.values()) < 1.04 * min(
        shard_sizes.values()
    )
    assert sort_rows(assign_shards(docs_df.repartition(7), 5).collect()) == sort_rows(
        actual
    )

    # The shards should approximate a global sort split at exact quantiles of cumulative bytes.
    sorted_rows = sharded_df.orderBy(F.xxhash64("text"), "doc_id").collect()
    assert sorted_rows == sorted(actual, key=lambda row: (row.shard, row.slot))
    for row, cumulative_bytes in zip(
        sorted_rows, accumulate(row.size for row in sorted_rows)
    ):
        assert (
            row.shard - 0.02
            < 5 * cumulative_bytes / shard_sizes.total()
            < row.shard + 1.02
        )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    written_slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert written_slots == group_slots_by_shard(actual)[2]
