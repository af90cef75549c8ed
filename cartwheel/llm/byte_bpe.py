"""Byte-level BPE encoding and decoding of Arrow batches using the tokenizers library.

The library represents each byte as one printable character. Batches are split at word boundaries
that the pre-tokenizer pattern never crosses, so a task only needs to tokenize each distinct word
once. Token ids and offsets are then gathered for all texts together.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from cartwheel.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_texts,
    list_array,
    ranges,
)
from cartwheel.llm.batches import (
    Columns,
    batch_to_columns,
    extend_schema,
    map_batches,
    with_columns,
)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_WORDS_PER_CALL = 4096
_REMEMBERED_BYTES = 2**24


def byte_characters() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallbacks = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(fallbacks)) for byte in range(256)]


def load_ranks(path: str | None = None) -> Tokenizer:
    """Build a tokenizer from a file of base64 tokens and ranks, by default in ``TOKENIZER_DIR``.

    Executors do not need access to the file. Any two tokens that concatenate to a third form a
    merge rule with that token's rank.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS
    characters = byte_characters()
    ranks = {
        "".join(characters[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer


def encode(
    documents: DataFrame, tokenizer: Tokenizer, offsets: bool = True
) -> DataFrame:
    """Add each text's token ``ids``, without special tokens. Null and empty texts have no tokens.

    With ``offsets``, ``starts`` and ``ends`` give each token's character span. If a character is
    split across tokens, each of their spans includes it. Invalid UTF-8 is read as U+FFFD. Does not
    trigger a shuffle.
    """
    encoder = _Encoder(documents.sparkSession, tokenizer)
    result_ddl = "ids array<int>" + (
        ", starts array<int>, ends array<int>" if offsets else ""
    )
    return with_columns(
        documents, "text", lambda texts: encoder.tokens(texts, offsets), result_ddl
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, adding ``decoded`` (bytes) and ``decoded_text`` (string).

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are
    restored. An incomplete character becomes U+FFFD in the text but is preserved in the bytes.
    Null ids, null lists and out-of-vocabulary ids decode to empty bytes.
    """
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(_token_bytes(tokenizer))

    def decode_batch(id_lists: pa.Array) -> Columns:
        decoded = _decode_tokens(id_lists, token_bytes_bc.value)
        return {"decoded": decoded, "decoded_text": _valid_text(decoded)}

    return with_columns(df, "ids", decode_batch, "decoded binary, decoded_text string")


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, replacing ``text`` with ``ids`` and ``decoded`` bytes."""
    encoder = _Encoder(documents.sparkSession, tokenizer)

    def round_trip_batch(_: int, batch: pa.RecordBatch) -> Iterator[Columns]:
        ids = encoder.tokens(batch["text"], offsets=False)["ids"]
        yield {
            **batch_to_columns(batch),
            "ids": ids,
            "decoded": _decode_tokens(ids, encoder.spellings.value),
        }

    schema = extend_schema(
        documents.drop("text").schema, "ids array<int>, decoded binary"
    )
    return map_batches(documents, "text", round_trip_batch, schema)


class _Encoder:
    """A BPE encoder with a bounded cache of tokenized words. Each task gets its own copy."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        self.tokenizer = spark.sparkContext.broadcast(tokenizer)
        self.spellings = spark.sparkContext.broadcast(_token_bytes(tokenizer))
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), np.empty(0, np.int32)
        self._first_token = np.zeros(1, np.int64)

    def tokens(self, texts: pa.Array, offsets: bool) -> Columns:
        token_lengths = pc.binary_length(self.spellings.value).to_numpy()
        data, text_offsets = flatten_texts(_valid_text(texts))
        word_offsets = _word_ends(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary, token_lengths)[
            words.indices.to_numpy()
        ]
        counts = np.diff(self._first_token)[cache_indices]
        columns = {"ids": self._ids[ranges(self._first_token[cache_indices], counts)]}

        list_offsets = lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if offsets:
            spans = _offsets(
                data, text_offsets, token_lengths[columns["ids"]], list_offsets
            )
            columns["starts"], columns["ends"] = spans
        return {
            name: list_array(values, list_offsets) for name, values in columns.items()
        }

    def _learn(self, distinct_words: pa.Array, token_lengths: np.ndarray) -> np.ndarray:
        """Tokenize and cache any new words, and return each word's index in the cache."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.fill_null(pc.index_in(distinct_words, self._words), -1).to_numpy().copy()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            chunk = (
                new_words[start : start + _WORDS_PER_CALL]
                .cast(pa.large_string())
                .to_pylist()
            )
            (encoding,) = self.tokenizer.value.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)

        # A word's tokens concatenate to exactly that word, so byte offsets map tokens to words.
        ends = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), flatten_texts(new_words)[1][1:]
        )
        self._first_token = np.append(self._first_token, len(self._ids) + ends)
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), np.append(
            self._ids, ids
        )
        return cache_indices


def _decode_tokens(id_lists: pa.Array, spellings: pa.Array) -> pa.Array:
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < len(spellings))
    data, byte_offsets = flatten_texts(
        spellings.take(pa.array(ids, mask=~in_vocabulary))
    )
    lengths = pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
    return binary_array(data, byte_offsets[lengths_to_offsets(lengths)])


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes for each token id by inverting the byte-to-character mapping."""
    char_to_byte = {character: byte for byte, character in enumerate(byte_characters())}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = bytes(char_to_byte[character] for character in token)
    return pa.array(token_bytes, pa.large_binary())


def _valid_text(values: pa.Array) -> pa.Array:
    raw = values.cast(pa.large_binary())
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [(value or b"").decode(errors="replace") for value in raw.to_pylist()]
        )


def _word_ends(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, and spaces or newlines that follow a known non-whitespace character."""
    whitespace = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[whitespace - 1]
    lead_byte = data[whitespace - 2]
    is_printable = (prev_byte > 0x20) & (prev_byte < 0x7F)
    is_two_byte_letter = (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace[is_printable | is_two_byte_letter]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    token_lengths: np.ndarray,
    list_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte ranges to character offsets relative to each text."""
    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
    byte_offsets = lengths_to_offsets(token_lengths)
    text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(list_offsets))
    starts = char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts
    return starts.astype(np.int32), (
        char_offsets[byte_offsets[1:]] - text_starts
    ).astype(np.int32)
