"""Benchmark decontamination using a positional inverted index of the training corpus.

The index stores one posting list of positions per term and segment, where a segment is a few
megabytes of text. Partitioning by segment avoids skew from common words. A search reads only the
posting lists of its query terms, shifts them by each term's offset in the phrase, and intersects
them per segment, rarest term first. All posting lists for a segment are in one file, so the
intersection runs in the task that reads them and postings are never shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartwheel.llm import arrays
from cartwheel.llm.batches import Columns, extend_schema, map_batches, record_batch
from cartwheel.llm.corpus import stored, materialize_by_task, unwrap_source, wrap_source
from cartwheel.llm.segments import row_numbers

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_INDEX_SCHEMA = (
    "segment long, term binary, positions array<int>, "
    "row long, doc_id long, text_hash long, start long, n_words long"
)
_MATCH_SCHEMA = "row long, doc_id long, start long, end long"
_DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
_POSITION_BITS = 32
_WINDOWS_AT_ONCE = 2**16
_CANDIDATES_AT_ONCE = 2**19
_PAD = -1


class _Phrases(NamedTuple):
    """A block of items as a flat array of term IDs, with each window's start, length and item."""

    terms: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(
        cls,
        terms: pa.Array,
        codes: np.ndarray,
        offsets: np.ndarray,
        item_ids: pa.Array,
        window: int,
    ) -> "_Phrases":
        counts = np.diff(offsets)
        n_windows = np.maximum(counts - window + 1, counts > 0)
        starts = arrays.ranges(offsets[:-1], n_windows)
        items = np.arange(len(counts)).repeat(n_windows)
        return cls(
            terms, codes, starts, np.minimum(counts, window)[items], items, item_ids
        )

    def made_of(self, is_present: np.ndarray) -> np.ndarray:
        """Return the indices of windows whose terms are all present."""
        missing_cumsum = arrays.lengths_to_offsets(~is_present[self.codes])
        return np.flatnonzero(
            missing_cumsum[self.starts] == missing_cumsum[self.starts + self.lengths]
        )

    def words(self, windows: np.ndarray) -> np.ndarray:
        """Return the term IDs of the given windows as a padded matrix."""
        offsets = np.arange(self.lengths[windows].max())
        in_window = offsets < self.lengths[windows, None]
        return np.where(
            in_window,
            self.codes[(self.starts[windows, None] + offsets) * in_window],
            _PAD,
        )


class PhraseIndex:
    """A positional inverted index, materialized in shared storage for reuse across searches.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    Null texts have no words. Each row is indexed as a separate document, identified by ``row``.
    """

    def __init__(self, documents: DataFrame):
        texts = documents.select(
            "doc_id", "text", F.xxhash64("text").alias("text_hash")
        )
        self._index = materialize_by_task(
            map_batches(texts, "text", _build_postings, _INDEX_SCHEMA), _DELTA_ENCODING
        )
        self.postings = self._index.where("term IS NOT NULL").select(
            "segment", "term", "positions"
        )
        self.documents = stored(
            self._index.where("row IS NOT NULL").drop("term", "positions")
        )

    def search(
        self,
        items: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = 24 * 2**20,
    ) -> DataFrame:
        """Find sliding windows of ``items`` (``item_id``, ``text``) in the indexed documents.

        Each window has ``window`` consecutive words; a shorter, non-empty item is a single window.
        A window matches if its words appear in order with at most ``slop`` extra words in between.
        Returns ``row``, ``doc_id``, ``item_id`` and the word range ``[start, end)``, merging
        overlapping matches of the same item. Items are collected and broadcast one block of about
        ``block_bytes`` at a time, and the index is scanned once per block.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be at least 1 and slop at least 0")
        items = items.select("item_id", "text").distinct()
        num_blocks = (
            items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // block_bytes + 1
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        matches = [
            self._search_block(items.where(block_id == block), window, slop)
            for block in range(num_blocks)
        ]
        return reduce(DataFrame.union, matches)

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        block = items.toArrow()
        words = arrays.split_words(
            block["text"].combine_chunks(), SEPARATORS, lower=True
        )
        item_ids = block["item_id"].combine_chunks()
        encoded_items = words.vocabulary, words.codes, words.bounds, item_ids
        broadcast_items = spark.sparkContext.broadcast(encoded_items)
        schema = extend_schema(items.select("item_id").schema, _MATCH_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            phrases = _Phrases.of(*broadcast_items.value, window)
            for segment in _group_by_segment(batches):
                postings = segment.filter(pc.field("term").is_valid())
                documents = segment.filter(pc.field("row").is_valid())
                yield record_batch(
                    _match_phrases(phrases, postings, documents, slop), arrow_schema
                )

        terms = spark.createDataFrame(
            pa.table({"wanted": words.vocabulary.cast(pa.binary())})
        )
        joined = self._index.join(
            F.broadcast(terms), F.col("term") == F.col("wanted"), "left"
        )
        filtered = joined.where("wanted IS NOT NULL OR row IS NOT NULL").drop(
            "wanted", "text_hash"
        )
        matches = stored(filtered.mapInArrow(search_partition, schema))
        broadcast_items.destroy()
        return matches

    def contamination(
        self,
        benchmark: DataFrame,
        window: int = 13,
        slop: int = 0,
        min_percent: int = 5,
    ) -> DataFrame:
        """Return each document's ``n_words``, matched word count ``n_hit`` and ``item_ids``.

        A document is ``contaminated`` if it has matches covering at least ``min_percent`` percent
        of its words. Benchmark rows with the same ID are treated as one item. Items with a null ID
        count toward ``n_hit`` but are omitted from ``item_ids``.
        """
        hits = (
            self.search(benchmark, window, slop)
            .groupBy("row")
            .agg(
                F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
        zero = F.lit(0).cast("long")
        coverage = F.aggregate(
            "spans",
            F.struct(zero.alias("words"), zero.alias("reach")),
            lambda acc, span: F.struct(
                (
                    acc["words"]
                    + F.greatest(
                        span["end"] - F.greatest(span["start"], acc["reach"]), zero
                    )
                ).alias("words"),
                F.greatest(span["end"], acc["reach"]).alias("reach"),
            ),
        )
        n_hit = F.col("n_hit")
        return (
            self.documents.join(
                hits.withColumn("n_hit", coverage["words"]), "row", "left"
            )
            .withColumn("n_hit", F.coalesce(n_hit, zero))
            .select(
                "doc_id",
                "text_hash",
                "n_words",
                "n_hit",
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents flagged by ``PhraseIndex.contamination``, preserving all columns."""
    report = PhraseIndex(documents).contamination(benchmark)
    contaminated = stored(
        report.where("contaminated").select("doc_id", "text_hash").distinct()
    )
    join_condition = (F.xxhash64("source.text") == F.col("text_hash")) & F.col(
        "source.doc_id"
    ).eqNullSafe(F.col("doc_id"))
    return unwrap_source(
        wrap_source(documents).join(contaminated, join_condition, "left_anti"), {}
    )


def _build_postings(segment: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield a segment's posting lists, followed by its document metadata and start offsets."""
    words = arrays.split_words(batch["text"], SEPARATORS, lower=True)
    entries = np.sort(
        words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
    )
    offsets = arrays.lengths_to_offsets(
        np.bincount(words.codes, minlength=len(words.vocabulary))
    )
    yield {
        "segment": np.full(len(words.vocabulary), segment),
        "term": words.vocabulary,
        "positions": arrays.list_array(entries.astype(np.int32), offsets),
    }
    yield {
        "segment": np.full(batch.num_rows, segment),
        "row": row_numbers(segment, batch),
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "start": words.bounds[:-1],
        "n_words": np.diff(words.bounds),
    }


def _group_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(arrays.run_offsets(batch["segment"].to_numpy()))
    )
    for _, segment_batches in groupby(runs, lambda run: run["segment"][0].as_py()):
        yield pa.Table.from_batches(segment_batches)


class _Postings:
    """A segment's posting lists, stored as one sorted array of packed (term ID, position) keys."""

    def __init__(self, postings: pa.Table, terms: pa.Array):
        term_ids = (
            pc.index_in(postings["term"].cast(terms.type), terms)
            .to_numpy()
            .astype(np.int64)
        )
        positions = postings["positions"].combine_chunks()
        lengths = pc.list_value_length(positions).to_numpy()
        entries = (
            np.repeat(term_ids << _POSITION_BITS, lengths)
            | positions.flatten().to_numpy()
        )
        self._entries = np.append(np.sort(entries), np.iinfo(np.int64).max)
        self._bounds = np.searchsorted(
            self._entries, np.arange(len(terms) + 1) << _POSITION_BITS
        )
        self.frequencies = np.diff(self._bounds)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        entries = self._entries[
            arrays.ranges(self._bounds[terms], self.frequencies[terms])
        ]
        return entries & (2**_POSITION_BITS - 1)

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence, or a very large value if none."""
        search_keys = (terms.astype(np.int64) << _POSITION_BITS) + positions
        next_entries = self._entries[np.searchsorted(self._entries, search_keys)]
        return np.minimum(next_entries - np.maximum(search_keys, 0), 2**_POSITION_BITS)


def _match_phrases(
    phrases: _Phrases, postings: pa.Table, documents: pa.Table, slop: int
) -> Columns:
    index = _Postings(postings, phrases.terms)
    doc_offsets = arrays.lengths_to_offsets(documents["n_words"].to_numpy())
    matches = [np.empty((2, 0), np.int64)]
    for windows, words, frequencies in _candidate_windows(phrases, index, slop):
        phrase_ids, starts, ends = _intersect(index, words, frequencies, slop)
        in_doc = ends <= doc_offsets[arrays.segment_indices(doc_offsets, starts) + 1]
        # Shift each item into a disjoint range so that only matches of the same item are merged.
        item_offsets = phrases.items[windows[phrase_ids[in_doc]]] << _POSITION_BITS
        merged = arrays.merge_intervals(
            item_offsets + starts[in_doc], item_offsets + ends[in_doc]
        )
        matches.append(np.stack(merged))
    starts, ends = arrays.merge_intervals(*np.concatenate(matches, axis=1))

    item_indices, positions = np.divmod(starts, 2**_POSITION_BITS)
    doc_indices = arrays.segment_indices(doc_offsets, positions)
    return {
        "row": documents["row"].to_numpy()[doc_indices],
        "doc_id": documents["doc_id"].combine_chunks().take(doc_indices),
        "item_id": phrases.item_ids.take(item_indices),
        "start": positions - doc_offsets[doc_indices],
        "end": positions - doc_offsets[doc_indices] + ends - starts,
    }


def _candidate_windows(
    phrases: _Phrases, index: _Postings, slop: int
) -> Iterator[tuple]:
    """Yield chunks of windows whose terms all occur in a segment, with term IDs and frequencies."""
    candidates = phrases.made_of(index.frequencies > 0)
    padded_frequencies = np.append(index.frequencies, np.iinfo(np.int64).max)
    for start in range(0, len(candidates), _WINDOWS_AT_ONCE):
        windows = candidates[start : start + _WINDOWS_AT_ONCE]
        words = phrases.words(windows)
        frequencies = padded_frequencies[words]
        for chunk in arrays.slice_by_weight(
            frequencies.min(axis=1) * (slop + 1), _CANDIDATES_AT_ONCE
        ):
            yield windows[chunk], words[chunk], frequencies[chunk]


def _intersect(
    index: _Postings, words: np.ndarray, frequencies: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect posting lists, rarest term first, and return each match's phrase, start and end."""
    offsets = np.argsort(frequencies, axis=1, kind="stable")
    terms = np.take_along_axis(words, offsets, axis=1)
    phrase_ids = np.repeat(np.arange(len(words)), index.frequencies[terms[:, 0]])
    starts = (index.positions(terms[:, 0]) - offsets[phrase_ids, 0])[
        :, None
    ] - np.arange(slop + 1)
    phrase_ids = np.repeat(phrase_ids, slop + 1)[starts.ravel() >= 0]
    starts = starts[starts >= 0]
    for rank in range(1, words.shape[1]):
        term = terms[phrase_ids, rank]
        within_slop = (term == _PAD) | (
            index.distance(term, starts + offsets[phrase_ids, rank]) <= slop
        )
        phrase_ids = phrase_ids[within_slop]
        starts = starts[within_slop]

    lengths = (words != _PAD).sum(axis=1)[phrase_ids]
    if not slop:
        return phrase_ids, starts, starts + lengths
    # Each term is within slop of its expected position. Check the order with a greedy forward scan.
    ends = starts + 1
    for term in words.T[1:]:
        ends += np.where(
            term[phrase_ids] == _PAD, 0, index.distance(term[phrase_ids], ends) + 1
        )
    is_match = (index.distance(words[phrase_ids, 0], starts) == 0) & (
        ends - starts <= lengths + slop
    )
    return phrase_ids[is_match], starts[is_match], ends[is_match]
