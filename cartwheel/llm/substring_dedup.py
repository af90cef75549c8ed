"""Remove repeated passages by compacting a word-level De Bruijn graph.

Each k-word window is an edge from the node of its first k - 1 words to the node of its last k - 1
words, so a document is a walk. An edge is a duplicate if it also occurs in an earlier document, its
source. Duplicate and source form a non-branching path for as long as they leave each node by the
same edge. As in BCALM 2 (Chikhi, Limasset and Medvedev, 2016), edges are bucketed by minimizer and
compacted into fragments, which are then joined on their end nodes to form complete paths. Finally,
the source text of each path is fetched, and only words verified to match it are removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm import arrays
from cartwheel.llm.batches import Columns, batch_to_columns, extend_schema, ordering_ids
from cartwheel.llm.corpus import stored
from cartwheel.llm.relay import SHUFFLE_BLOCK_SCHEMA, ShuffleRoute
from cartwheel.llm.screening import Screen
from cartwheel.llm.segments import (
    Segments,
    map_buckets,
    ordinals_of,
    row_numbers,
    segment_of,
)
from cartwheel.operators.skew import lookup

# Edges [``start``, ``end``) of a row, which also occur in ``source``, offset by ``shift`` words.
_FRAGMENT_SCHEMA = "row long, source long, shift long, start long, end long"
_DIAGONAL_KEY = ["row", "source", "shift"]
_EXCERPT_SCHEMA = "source long, first long, last long, excerpt binary"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_WORD_BYTES = 6


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, crowded: int = 4096
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared exactly. Matches are evaluated on the original
    input. Returns the documents with the updated ``text``, ``n_words``, ``n_removed`` and
    ``removed_spans`` (word indices). Removing a word also removes its trailing whitespace. Null
    text stays null. Repeats within one document, or between rows with the same id, are kept.

    ``crowded`` is the skew threshold. A minimizer that occurs more often would overload its bucket,
    so its edges are spread over all buckets and compacted by the later joins instead. This does
    not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    segments = Segments(documents)
    screen = Screen.sized(segments, window, max(window // 4, 1), _WORD_BYTES)
    anchors = screen.shared_anchors(segments, _word_hashes)

    route = ShuffleRoute(
        segments.count, segments.buckets(segments.n_bytes / _WORD_BYTES), fields=4
    )
    route_edges = partial(_route_edges, screen, crowded, route)
    routed = stored(
        segments.deliver(
            anchors, route_edges, f"{SHUFFLE_BLOCK_SCHEMA}, {_FRAGMENT_SCHEMA}"
        )
    )
    edges = route.carry(routed.filter("target IS NOT NULL"))
    bucket_fragments = map_buckets(
        edges, partial(_compact_bucket, route), _FRAGMENT_SCHEMA
    )
    local_fragments = routed.filter("target IS NULL").select(*bucket_fragments.columns)
    paths = stored(_merge_fragments(stored(bucket_fragments.union(local_fragments))))

    join_keys = ["source", "first", "last"]
    last_word = F.col("end") + window - 2
    paths = paths.withColumns(
        {"first": F.col("start") + F.col("shift"), "last": last_word + F.col("shift")}
    )
    requests = paths.select(segment_of("source").alias("target"), *join_keys).distinct()
    excerpts = stored(
        segments.deliver(requests, _extract_source_excerpts, _EXCERPT_SCHEMA)
    )
    candidate_matches = lookup(paths, excerpts, join_keys, "inner").select(
        segment_of("row").alias("target"), "row", "start", "end", "excerpt"
    )
    remove_verified = partial(_remove_verified, window)
    return segments.deliver(
        candidate_matches,
        remove_verified,
        extend_schema(segments.schema, _RESULT_SCHEMA),
    )


def _word_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return arrays.split_words(batch["text"]).hashes()


def _route_edges(
    screen: Screen,
    crowded: int,
    route: ShuffleRoute,
    segment: int,
    batch: pa.RecordBatch,
    mail: pa.Table,
) -> Iterator[Columns]:
    """Compact edges whose source is in this segment and route the rest to their shuffle buckets."""
    words = arrays.split_words(batch["text"])
    candidates = screen.candidates(words.hashes(), words.bounds, mail)
    ordinals = arrays.segment_indices(words.bounds, candidates.starts)
    hashes = screen.hashes(candidates.grams, candidates.starts)
    rows = row_numbers(segment, batch)[ordinals]
    positions = candidates.starts - words.bounds[ordinals]
    edges = np.stack([hashes, ordering_ids(batch)[ordinals], rows, positions])

    is_duplicate, fragments = _compact(edges)
    yield fragments
    targets = (
        np.where(candidates.crowds > crowded, hashes, candidates.minimizers)
        % route.targets
    )
    yield route.post(edges[:, ~is_duplicate], targets[~is_duplicate], segment)


def _compact_bucket(route: ShuffleRoute, mail: pa.Table) -> Iterator[Columns]:
    yield _compact(route.opened(mail)[0])[1]


def _compact(edges: np.ndarray) -> tuple[np.ndarray, Columns]:
    """Return a mask of the duplicate edges and the fragments they compact into.

    Periodic text forms a cycle in the graph. Only the first repetition points to the earlier
    document. Each later one points to the previous repetition, so any number of repetitions
    compacts into one path.
    """
    hashes, ids, rows, positions = edges
    order = np.lexsort((positions, rows, ids, hashes))
    group_offsets = arrays.run_offsets(hashes[order])
    earliest = np.repeat(order[group_offsets[:-1]], np.diff(group_offsets))
    previous = np.roll(order, 1)
    repeats_in_row = (order != earliest) & (rows[order] == rows[previous])
    source_indices = np.empty_like(order)
    is_duplicate = np.empty(len(order), bool)
    source_indices[order] = np.where(repeats_in_row, previous, earliest)
    is_duplicate[order] = ids[order] > ids[earliest]

    duplicates = np.flatnonzero(is_duplicate)
    duplicates = duplicates[np.lexsort((positions[duplicates], rows[duplicates]))]
    row = rows[duplicates]
    source = rows[source_indices[duplicates]]
    start = positions[duplicates]
    shift = positions[source_indices[duplicates]] - start
    fragment_offsets = arrays.run_offsets(
        row, source, shift, start - np.arange(len(duplicates))
    )
    first_edges = fragment_offsets[:-1]
    fragments = {"row": row, "source": source, "shift": shift, "start": start}
    fragments = {name: values[first_edges] for name, values in fragments.items()}
    return is_duplicate, {
        **fragments,
        "end": start[first_edges] + np.diff(fragment_offsets),
    }


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge adjacent fragments into maximal paths.

    A path starts at a node with no incoming fragment and ends at one with no outgoing fragment.
    Paths on the same diagonal do not overlap, so the nth start pairs with the nth end and the
    number of joins is independent of path length.
    """
    join_keys = [*_DIAGONAL_KEY, "node"]
    outgoing = fragments.selectExpr(*_DIAGONAL_KEY, "start AS node", "true AS leaves")
    incoming = fragments.selectExpr(*_DIAGONAL_KEY, "`end` AS node", "true AS enters")
    endpoints = outgoing.join(incoming, join_keys, "full").filter(
        "leaves IS NULL OR enters IS NULL"
    )
    window_spec = Window.partitionBy(*_DIAGONAL_KEY).orderBy("node")
    paths = endpoints.withColumn("end", F.lead("node").over(window_spec)).filter(
        "leaves"
    )
    return paths.select(*_DIAGONAL_KEY, F.col("node").alias("start"), "end")


class _Passages:
    """The texts of a segment, indexed by document and word position."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, self.bounds = arrays.flatten_texts(batch["text"])
        self.words = arrays.split_words(batch["text"])
        word_lengths = pc.binary_length(self.words.vocabulary).to_numpy()
        self._ends = self.words.starts + word_lengths[self.words.codes]

    def position(
        self, rows: pa.ChunkedArray, word_indices: pa.ChunkedArray
    ) -> np.ndarray:
        return self.words.bounds[ordinals_of(rows.to_numpy())] + word_indices.to_numpy()

    def quote(self, first_word: int, last_word: int) -> bytes:
        return self.data[
            self.words.starts[first_word] : self._ends[last_word]
        ].tobytes()


def _extract_source_excerpts(
    _: int, batch: pa.RecordBatch, requests: pa.Table
) -> Iterator[Columns]:
    if requests.num_rows:
        passages = _Passages(batch)
        first_words = passages.position(requests["source"], requests["first"])
        last_words = passages.position(requests["source"], requests["last"])
        excerpts = pa.array(map(passages.quote, first_words, last_words), pa.binary())
        key_columns = {
            name: requests[name].to_numpy() for name in ("source", "first", "last")
        }
        yield {**key_columns, "excerpt": excerpts}


def _remove_verified(
    window: int, _: int, batch: pa.RecordBatch, claims: pa.Table
) -> Iterator[Columns]:
    passages = _Passages(batch)
    words = passages.words
    removal_mask = np.zeros(len(words.codes), bool)
    first_words = passages.position(claims["row"], claims["start"])
    ends = passages.position(claims["row"], claims["end"]) + window - 1
    for first_word, end, excerpt in zip(first_words, ends, claims["excerpt"]):
        candidate = passages.quote(first_word, end - 1)
        removal_mask[first_word:end] |= matching_word_mask(
            candidate, excerpt.as_py(), window
        )

    starts, ends = arrays.true_runs(removal_mask, words.bounds)
    text_ends = passages.bounds[arrays.segment_indices(words.bounds, starts) + 1]
    next_word_starts = np.append(words.starts, len(passages.data))[ends]
    deduplicated = arrays.remove_intervals(
        passages.data,
        passages.bounds,
        words.starts[starts],
        np.minimum(next_word_starts, text_ends),
    )
    yield {
        **batch_to_columns(batch),
        "text": pc.if_else(
            batch["text"].is_valid(), deduplicated.view(pa.large_string()), None
        ),
        "n_words": np.diff(words.bounds),
        "n_removed": arrays.length_by_text(starts, ends, words.bounds),
        "removed_spans": arrays.spans_by_text(starts, ends, words.bounds),
    }


def matching_word_mask(
    candidate: bytes, source: bytes, window: int
) -> np.ndarray | bool:
    """Return a mask of the runs of at least ``window`` words that match ``source`` by position."""
    if candidate == source:
        return True
    is_equal = np.array(
        [left == right for left, right in zip(candidate.split(), source.split())]
    )
    starts, ends = arrays.true_runs(is_equal, np.zeros(1, np.int64))
    has_full_window = ends - starts >= window
    return arrays.interval_mask(
        len(is_equal), starts[has_full_window], ends[has_full_window]
    )
