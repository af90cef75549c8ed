"""Collocation extraction using two-pass frequent n-gram counting.

Most n-grams in a corpus are rare, so this avoids grouping all of them by text. The first pass
hash-partitions n-gram fingerprints and merges the per-segment counts into one Misra-Gries summary
per partition. Each summary has more counters than the partition's total count divided by the
threshold, so no frequent n-gram is missed. The second pass builds text keys for the candidates only
and counts them exactly. Hash collisions inflate counts, so they can only add candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import arrays
from cartwheel.llm.batches import Columns
from cartwheel.llm.corpus import stored
from cartwheel.llm.misra_gries import Summary
from cartwheel.llm.relay import SHUFFLE_BLOCK_SCHEMA, ShuffleRoute
from cartwheel.llm.segments import Segments, bucket_of, map_buckets, truncate_hashes
from cartwheel.operators.keys import first_per_key, top_n_per_key
from cartwheel.operators.shaping import get_shuffle_partitions
from cartwheel.operators.skew import lookup

UNKNOWN_LANGUAGE = "und"
# BREAKS are phrase boundaries; BLANKS delimit words within a phrase.
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"

_PHRASE_KEY = ["lang", "phrase"]
_WORD_BYTES = 5
# Partition size in regular buckets. It can be larger because all but its summary stays compressed.
_PARTITION_BUCKETS = 4
_CHUNK_RECORDS = 2**18
# Fingerprints can be short because only collisions with the few frequent n-grams add work.
_SPARE_BITS = 2
# Sentinel key for the total occurrence count that a segment sends to a partition.
_MASS = -1
_RANKING_FAN_IN = 16


def frequent_phrases(
    documents: DataFrame, min_count: int = 30, longest: int = 4
) -> DataFrame:
    """Return phrases of up to ``longest`` words with at least ``min_count`` occurrences.

    The result has one row per ``lang`` and ``phrase``, with its length ``n_words`` and ``count``.
    A phrase is a sequence of consecutive words with no punctuation or line break between them.
    ASCII letters are lowercased. All occurrences in the full text are counted, including overlaps
    and duplicate rows. Each language with any words also gets an empty phrase that holds its total
    word count. Null languages become ``und``, null texts are treated as empty, and other columns
    are ignored. Empty input returns no rows.
    """
    if min_count < 1 or longest < 1:
        raise ValueError("min_count and longest must be at least 1")
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    segments = Segments(documents.select(language.alias("lang"), "text"))
    estimated_ngrams = longest * segments.n_bytes // _WORD_BYTES
    num_partitions = segments.buckets(estimated_ngrams / _PARTITION_BUCKETS)
    passes = _PhraseCountPasses(
        min_count,
        longest,
        bits=estimated_ngrams.bit_length() + _SPARE_BITS,
        outward=ShuffleRoute(segments.count, num_partitions, 2),
        back=ShuffleRoute(num_partitions, segments.count, 1),
    )
    hash_counts = passes.outward.carry(segments.map(passes.post, SHUFFLE_BLOCK_SCHEMA))
    # Materialize the candidates to free the first pass's shuffle files before the second pass.
    candidates = stored(
        passes.back.carry(
            map_buckets(hash_counts, passes.summarize, SHUFFLE_BLOCK_SCHEMA)
        )
    )
    partial_counts = segments.deliver(
        candidates, passes.count, "key binary, count long"
    )
    totals = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    phrase, lang = (F.split(F.col("key").cast("string"), "\t", 2)[i] for i in (0, 1))
    n_words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    frequent = totals.filter((F.col("count") >= min_count) | (phrase == ""))
    return stored(
        frequent.select(lang, phrase, n_words, "count").toDF(
            *_PHRASE_KEY, "n_words", "count"
        )
    )


def collocations(phrases: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score multi-word ``frequent_phrases`` by their minimum Dice coefficient over all splits.

    ``a`` is the phrase count, ``n`` is the language's total word count, and ``l`` and ``r`` are the
    counts of the left and right parts of a split. ``score`` is 2a / (l + r) in millionths, rounded
    down, at the first split that minimizes it. A phrase is dropped if any single longer phrase
    containing it has at least ``nested_percent`` percent of its count.
    """
    n_words = F.col("n_words")
    words = F.split("phrase", " ")
    candidates = phrases.filter(n_words >= 2).withColumnRenamed("count", "a")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    # Checking one-word extensions is enough, since no longer phrase can exceed their maximum count.
    subphrase = F.explode(
        F.array(slice_phrase(1, n_words - 1), slice_phrase(2, n_words - 1))
    ).alias("phrase")
    extensions = candidates.filter(n_words > 2).select("lang", subphrase, "a")
    extensions = extensions.groupBy(*_PHRASE_KEY).agg(F.max("a").alias("longer"))
    is_nested = 100 * _as_decimal("longer") >= nested_percent * _as_decimal("a")
    non_nested = candidates.join(extensions, _PHRASE_KEY, "left").filter(
        ~F.coalesce(is_nested, F.lit(False))
    )

    k = F.col("k")
    splits = non_nested.withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1)))
    splits = stored(
        splits.withColumns(
            {"l_part": slice_phrase(1, k), "r_part": slice_phrase(k + 1, n_words - k)}
        )
    )
    with_counts = splits
    for side in "lr":
        counts = phrases.select(*_PHRASE_KEY, "count").toDF(
            "lang", f"{side}_part", side
        )
        with_counts = lookup(
            with_counts, counts, ["lang", f"{side}_part"], "inner", like=splits
        )
    score = F.call_function(
        "div", 2_000_000 * _as_decimal("a"), _as_decimal("l") + _as_decimal("r")
    )
    scored = with_counts.select(*_PHRASE_KEY, "a", "l", "r", score.alias("score"), "k")
    min_scores = stored(first_per_key(scored, _PHRASE_KEY, F.struct("score", "k")))
    totals = stored(
        phrases.filter(n_words == 0).select("lang", F.col("count").alias("n"))
    )
    return lookup(min_scores, totals, ["lang"], "inner").select(
        *_PHRASE_KEY, "a", "l", "r", "n", "score"
    )


def top_collocations(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the top ``collocations`` per language, with a ``rank`` by score, count and phrase.

    Uses a salted, multi-stage top-N to handle skew, since one language may hold most phrases.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    num_salts = get_shuffle_partitions(scored.sparkSession)
    while num_salts > 1:
        salted = scored.withColumn(
            "lane", F.pmod(F.xxhash64("phrase"), F.lit(num_salts))
        )
        scored = top_n_per_key(salted, ["lang", "lane"], order, top_n).drop(
            "lane", "position"
        )
        num_salts //= _RANKING_FAN_IN
    ranked = top_n_per_key(scored, ["lang"], order, top_n)
    return ranked.withColumn("rank", F.col("position").cast("long")).drop("position")


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(20,0)")


class _Text(NamedTuple):
    """A tokenized segment, with each word's language and the ID of its break-delimited span."""

    words: arrays.Words
    language_names: pa.Array
    languages: np.ndarray
    pieces: np.ndarray
    hashes: np.ndarray
    """Hash of each word, seeded by its language."""

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Text":
        data, offsets = arrays.flatten_texts(batch["text"])
        words = arrays.split_words(batch["text"], BREAKS + BLANKS, lower=True)
        is_break = data.tobytes().translate(
            bytes(byte in BREAKS for byte in range(256))
        )
        breaks = np.append(np.flatnonzero(np.frombuffer(is_break, bool)), offsets)
        span_ids = np.cumsum(np.bincount(np.searchsorted(words.starts, breaks)))[:-1]

        encoded = batch["lang"].dictionary_encode()
        names = encoded.dictionary.cast(pa.binary()).to_pylist()
        seeds = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64)
        languages = np.repeat(
            encoded.indices.to_numpy().astype(np.int64), np.diff(words.bounds)
        )
        hashes = arrays.chained(seeds[languages], words.hashes())
        return cls(words, encoded.dictionary, languages, span_ids, hashes)

    def keys(self, starts: np.ndarray, length: int) -> pa.Array:
        """Encode each n-gram's text and language as one tab-separated key to keep rows small."""
        codes = self.words.codes[(starts[:, None] + np.arange(length)).ravel()]
        offsets = np.arange(len(starts) + 1) * length
        words = arrays.list_array(
            self.words.vocabulary.take(codes).cast(pa.binary()), offsets
        )
        names = self.language_names.take(self.languages[starts]).cast(pa.binary())
        return pc.binary_join_element_wise(pc.binary_join(words, b" "), names, b"\t")


@dataclass(frozen=True)
class _PhraseCountPasses:
    min_count: int
    longest: int
    bits: int
    outward: ShuffleRoute
    back: ShuffleRoute

    def post(self, segment: int, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Emit a segment's count per fingerprint and its total count per hash partition."""
        keys, counts = np.unique(self._all_grams(_Text.of(batch)), return_counts=True)
        partition_ids = bucket_of(keys, self.bits, self.outward.targets)
        starts = arrays.run_offsets(partition_ids)[:-1]
        totals = np.stack(
            [np.full(len(starts), _MASS), np.add.reduceat(counts, starts)]
        )
        records = np.hstack([totals, np.stack([keys, counts])])
        yield self.outward.post(
            records, np.append(partition_ids[starts], partition_ids), segment
        )

    def summarize(self, blocks: pa.Table) -> Iterator[Columns]:
        """Merge a partition's counts and send candidate fingerprints back to their segments."""

        def iter_chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            return self.outward.in_portions(blocks, _CHUNK_RECORDS)

        total_count = sum(
            int(counts[keys == _MASS].sum()) for (keys, counts), _ in iter_chunks()
        )
        summary = Summary.keeping(self.min_count, total_count)
        for (keys, counts), _ in iter_chunks():
            summary = summary.merged(keys[keys != _MASS], counts[keys != _MASS])

        candidates = summary.reaching(self.min_count)
        matches = []
        for (keys, _), segment_ids in iter_chunks():
            is_candidate = arrays.search_sorted(candidates, keys)[1]
            matches.append(np.stack([keys[is_candidate], segment_ids[is_candidate]]))
        keys, segment_ids = np.hstack(matches)
        yield self.back.post(keys[None], segment_ids, blocks["target"][0].as_py())

    def count(
        self, _: int, batch: pa.RecordBatch, blocks: pa.Table
    ) -> Iterator[Columns]:
        """Count a segment's candidate n-grams exactly, building each from two shorter ones."""
        text = _Text.of(batch)
        candidates = np.sort(self.back.opened(blocks)[0][0])
        _, first_indices, counts = np.unique(
            text.languages, return_index=True, return_counts=True
        )
        yield {"key": text.keys(first_indices, 0), "count": counts}

        starts = np.arange(len(text.hashes))
        ngram_ids = text.languages
        hashes = text.hashes
        for length in range(1, self.longest + 1):
            last_words = text.words.codes[starts + length - 1]
            encoded = pa.array(
                ngram_ids * len(text.hashes) + last_words
            ).dictionary_encode()
            ngram_ids = encoded.indices.to_numpy().astype(np.int64)
            unique_indices = np.empty(len(encoded.dictionary), np.int64)
            unique_indices[ngram_ids] = np.arange(len(ngram_ids))
            is_candidate = arrays.search_sorted(
                candidates, truncate_hashes(hashes[unique_indices], self.bits)
            )[1]
            keys = text.keys(starts[unique_indices[is_candidate]], length)
            yield {"key": keys, "count": np.bincount(ngram_ids)[is_candidate]}

            is_active = is_candidate[ngram_ids]
            to_extend = np.flatnonzero(
                is_active[:-1] & is_active[1:] & (np.diff(starts) == 1)
            )
            to_extend = to_extend[
                text.pieces[starts[to_extend]]
                == text.pieces[starts[to_extend] + length]
            ]
            starts = starts[to_extend]
            ngram_ids = ngram_ids[to_extend]
            hashes = arrays.chained(hashes[to_extend], text.hashes[starts + length])

    def _all_grams(self, text: _Text) -> np.ndarray:
        hashes, all_hashes = text.hashes, [text.hashes]
        for offset in range(1, self.longest):
            hashes = arrays.chained(hashes[:-1], text.hashes[offset:])
            all_hashes.append(hashes[text.pieces[:-offset] == text.pieces[offset:]])
        return truncate_hashes(np.concatenate(all_hashes), self.bits)
