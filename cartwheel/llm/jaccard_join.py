"""An exact Jaccard self-join on word shingles, using T-occurrence search.

1. Compute the length of each shingle's posting list and its first document, called the leader.
2. A document that needs an overlap of T shingles must share a posting list other than its T - 1
   longest with every match. Most documents are the only entry on all of those lists and are pruned.
   The rest use the leaders of these short lists as blocking keys. There are few such leaders,
   because near-duplicates appear on the same lists.
3. Deduplicate identical shingle sets so that each is searched once. In a cluster of near-duplicates
   (``crowd``), the sets close to a pivot form a core (``circle``), whose pairs are guaranteed to
   match and skip the search.
4. Partition each leader's sets into tiles of bounded size and run DivideSkip on each tile. A pair
   is compared only under the first leader that it shares.
5. Each tile returns a link count per set and a spanning forest instead of the pairs. The forests
   are merged into connected components.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.graphs.components import connected_components
from cartwheel.llm import arrays
from cartwheel.llm.batches import ORDINAL_BITS, Columns, batch_to_columns
from cartwheel.llm.circles import find_cluster_cores
from cartwheel.llm.corpus import ordering_id, stored
from cartwheel.llm.divide_skip import InvertedLists
from cartwheel.llm.relay import SHUFFLE_BLOCK_SCHEMA
from cartwheel.llm.segments import (
    Census,
    Segments,
    map_buckets,
    ordinals_of,
    row_numbers,
    segment_of,
    truncate_hashes,
)
from cartwheel.operators.skew import lookup

_PROFILE_SCHEMA = (
    "row long, doc_id long, n_shingles long, signature binary, "
    "leaders array<long>, crowd long, shingles binary"
)
_FOREST_SCHEMA = "row long, root long, n_links long"
_WORD_BYTES = 6
_TILE_SHINGLES_PER_SET = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Text is split on ASCII whitespace, and A to Z are lowercased. A shingle set holds the 64-bit
    hashes of a text's n-grams of ``shingle_words`` words, or one hash of all its words if it has
    fewer. Null texts and texts without words have an empty set and match nothing. Each row is a
    separate document regardless of its id, so duplicate rows match each other. ``tile_sets`` limits
    how much of a large near-duplicate cluster one task processes and does not affect results.
    """

    percent: int = 75
    shingle_words: int = 5
    tile_sets: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        ``component_id`` is the smallest id in the connected component, and is null only if all of
        the component's ids are null.
        """
        joined_df = self._join(
            Segments(documents.select("doc_id", "text")), count_links=True
        )
        return joined_df.select("doc_id", "n_shingles", "component_id", "n_links")

    def first_of_each_group(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row with the smallest id in each component."""
        segments = Segments(documents)
        duplicates_df = self._join(segments, count_links=False).filter(
            "row != first_row"
        )
        deletes_df = duplicates_df.select(segment_of("row").alias("target"), "row")
        return segments.deliver(deletes_df, _drop_rows, segments.schema)

    def _join(self, segments: Segments, count_links: bool) -> DataFrame:
        profiles_df = self._profiles(segments)
        candidates_df = profiles_df.filter("signature IS NOT NULL")
        sort_key = F.struct(ordering_id(F.col("doc_id")).alias("id"), "row", "doc_id")
        sets_df = stored(
            candidates_df.groupBy("signature", "n_shingles", "leaders", "crowd")
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
            .withColumn("row", F.col("first.row"))
        )
        core_links_df = self._certain_links(sets_df, candidates_df, count_links)
        with_core_df = sets_df.join(
            core_links_df.select("row", F.col("root").alias("circle")), "row", "left"
        )
        tile_links_df = map_buckets(
            self._tiles(segments, with_core_df, candidates_df),
            self._search,
            _FOREST_SCHEMA,
        )
        forests_df = stored(tile_links_df.union(core_links_df))
        roots_df = connected_components(forests_df.select("row", "root")).toDF(
            "row", "root"
        )
        link_counts_df = forests_df.groupBy("row").agg(
            F.sum("n_links").alias("n_links")
        )
        assignments_df = stored(
            sets_df.join(
                link_counts_df.join(roots_df, "row", "left"), "row", "left"
            ).select(
                "signature",
                "first",
                F.coalesce("root", "row").alias("root"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
            )
        )
        canonical_df = stored(
            assignments_df.groupBy("root").agg(F.min("first").alias("first"))
        )
        components_df = stored(
            lookup(assignments_df.drop("first"), canonical_df, ["root"], "inner")
        )

        doc_cols = ["row", "doc_id", "n_shingles"]
        linked_df = lookup(
            candidates_df.select(*doc_cols, "signature"),
            components_df,
            ["signature"],
            "inner",
        )
        linked_df = linked_df.select(
            *doc_cols,
            F.col("first.doc_id").alias("component_id"),
            F.col("first.row").alias("first_row"),
            "n_links",
        )
        singletons_df = profiles_df.filter("signature IS NULL").select(
            *doc_cols, "doc_id", "row", F.lit(0)
        )
        return linked_df.union(singletons_df)

    def _profiles(self, segments: Segments) -> DataFrame:
        """Compute each document's set size, and each candidate's leaders, cluster and shared shingles.

        The cluster id (``crowd``) is the most frequent leader among the document's posting lists.
        """
        counter = Census.sized(
            segments, segments.n_bytes / _WORD_BYTES, True, 63 - ORDINAL_BITS
        )
        bits = counter.bits

        # Truncated hashes can collide and inflate a list's length, which only costs an extra search.
        def emit_posting_stats(
            segment: int, batch: pa.RecordBatch
        ) -> Iterator[Columns]:
            hashes, offsets = self._shingles(batch["text"])
            ordinals = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            postings = _distinct(
                truncate_hashes(hashes, bits) << ORDINAL_BITS | ordinals
            )
            list_offsets = arrays.run_offsets(postings >> ORDINAL_BITS)
            heads = postings[list_offsets[:-1]]
            leaders = row_numbers(segment, batch)[ordinals_of(heads)]
            yield counter.post(
                np.stack([heads >> ORDINAL_BITS, np.diff(list_offsets), leaders]),
                segment,
            )

        def build_profiles(
            segment: int, batch: pa.RecordBatch, mail: pa.Table
        ) -> Iterator[Columns]:
            hashes, offsets = self._shingles(batch["text"])
            posting_stats = counter.answers(mail)
            shingle_sets = [
                _distinct(hashes[start:end])
                for start, end in zip(offsets[:-1], offsets[1:])
            ]
            profiles = (
                self._profile(shingles, posting_stats, bits)
                for shingles in shingle_sets
            )
            signatures, leaders, cluster_ids, shared_shingles = zip(*profiles)
            yield {
                "row": row_numbers(segment, batch),
                "doc_id": batch["doc_id"],
                "n_shingles": np.array([len(shingles) for shingles in shingle_sets]),
                "signature": pa.array(signatures, pa.binary()),
                "leaders": pa.array(leaders, pa.list_(pa.int64())),
                "crowd": pa.array(cluster_ids, pa.int64()),
                "shingles": pa.array(shared_shingles, pa.binary()),
            }

        posting_stats_df = counter.shared(
            segments.map(emit_posting_stats, SHUFFLE_BLOCK_SCHEMA)
        )
        return stored(
            segments.deliver(posting_stats_df, build_profiles, _PROFILE_SCHEMA)
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all texts as a flat array, and the offsets of each text."""
        words = arrays.split_words(texts, lower=True)
        hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        window_hashes = arrays.reduce_windows(
            hashes, self.shingle_words, arrays.chained
        )
        window_hashes = np.pad(window_hashes, (0, len(hashes) - len(window_hashes)))
        for i in np.flatnonzero((word_counts > 0) & (word_counts < self.shingle_words)):
            start, end = words.bounds[i : i + 2]
            window_hashes[start] = xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = arrays.ranges(words.bounds[:-1], shingle_counts)
        return arrays.mix64(window_hashes[starts]), arrays.lengths_to_offsets(
            shingle_counts
        )

    def _profile(
        self, shingles: np.ndarray, posting_stats: np.ndarray, bits: int
    ) -> tuple:
        fingerprints, lengths, leaders = posting_stats
        indices, is_shared = arrays.search_sorted(
            fingerprints, truncate_hashes(shingles, bits)
        )
        indices = indices[is_shared]
        min_overlap = -(-self.percent * len(shingles) // 100)
        if not 0 < min_overlap <= len(indices):
            return None, None, None, None
        shortest_lists = np.lexsort((leaders[indices], lengths[indices]))[
            : len(indices) - min_overlap + 1
        ]
        signature = xxhash.xxh3_128_digest(shingles.tobytes())
        unique_leaders, leader_counts = np.unique(leaders[indices], return_counts=True)
        cluster_id = unique_leaders[leader_counts.argmax()]
        shared_shingles = shingles[is_shared].tobytes()
        return (
            signature,
            _distinct(leaders[indices[shortest_lists]]),
            cluster_id,
            shared_shingles,
        )

    def _certain_links(
        self, sets_df: DataFrame, candidates_df: DataFrame, count_links: bool
    ) -> DataFrame:
        """Build a forest linking the core of each cluster larger than a tile to a synthetic root."""
        large_clusters_df = (
            sets_df.groupBy("crowd").count().filter(F.col("count") > self.tile_sets)
        )
        large_clusters_df = stored(large_clusters_df.select("crowd"))
        members_df = sets_df.select("row", "crowd", "copies", "n_shingles")
        if large_clusters_df.isEmpty():
            members_df = members_df.limit(0)
        else:
            clustered_df = lookup(members_df, large_clusters_df, ["crowd"], "left_semi")
            # The shingles column is large, so filter out other clusters before the join's shuffle.
            shingles_df = candidates_df.select("row", "crowd", "shingles")
            shingles_df = lookup(
                shingles_df, large_clusters_df, ["crowd"], "left_semi"
            ).drop("crowd")
            clustered_df = stored(clustered_df.join(shingles_df, "row"))
            members_df = find_cluster_cores(
                clustered_df, self.percent, all_linked=count_links
            )
        core_sizes_df = members_df.groupBy("crowd").agg(F.sum("copies").alias("size"))
        with_size_df = lookup(members_df, core_sizes_df, ["crowd"], "inner")
        return with_size_df.selectExpr(
            "row", "-1 - crowd AS root", "size - copies AS n_links"
        )

    def _tiles(
        self, segments: Segments, sets_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Replicate each set to every tile it belongs to; small tiles share a ``target`` bucket.

        A leader's sets are hash-partitioned, and a tile pairs a partition with itself or another.
        The leader's largest core goes to the ``inner`` partitions, which are paired only with the
        ``outer`` ones.
        """
        members_df = sets_df.select(
            "row",
            "n_shingles",
            "copies",
            "circle",
            "leaders",
            F.explode("leaders").alias("leader"),
        )
        weight = F.sum(
            F.greatest(F.col("n_shingles") / _TILE_SHINGLES_PER_SET, F.lit(1))
        )
        core_stats_df = members_df.groupBy("leader", "circle").agg(
            F.struct(
                weight.alias("weight"), F.count("*").alias("sets"), "circle"
            ).alias("share"),
            F.sum("n_shingles").alias("shingles"),
        )
        leader_stats_df = core_stats_df.groupBy("leader").agg(
            F.max(F.when(F.col("circle").isNotNull(), F.col("share"))).alias("main"),
            *(F.sum(f"share.{name}").alias(name) for name in ("weight", "sets")),
            F.sum("shingles").alias("shingles"),
        )

        def count_partitions(weight: Column, n_sets: Column) -> Column:
            return F.least(F.ceil(weight / self.tile_sets), n_sets)

        weight, n_sets = (
            F.coalesce(f"main.{name}", F.lit(0)) for name in ("weight", "sets")
        )
        groups_df = leader_stats_df.filter(
            (F.col("sets") > 1) & (F.col("sets") > n_sets)
        ).select(
            "leader",
            "shingles",
            F.col("main.circle").alias("main"),
            count_partitions(weight, n_sets).alias("inner"),
            count_partitions(F.col("weight") - weight, F.col("sets") - n_sets).alias(
                "outer"
            ),
        )
        groups_df = stored(groups_df)
        n_inner = F.col("inner")
        n_outer = F.col("outer")
        tiles_per_set = F.least(n_inner + n_outer, 2 * n_outer)
        n_shuffled_shingles = groups_df.agg(
            F.sum(tiles_per_set * F.col("shingles"))
        ).first()[0]

        is_inner = F.col("circle") == F.col("main")
        row_hash = F.xxhash64("row")
        partition = F.when(is_inner, n_outer + F.pmod(row_hash, n_inner))
        partition = partition.otherwise(F.pmod(row_hash, n_outer))
        n_paired = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
        other_partition = F.explode(F.sequence(F.lit(0).cast("long"), n_paired - 1))
        low = F.least("part", "other")
        high = F.greatest("part", "other")
        target = F.pmod(
            F.xxhash64("leader", low, high),
            F.lit(2 * segments.buckets(n_shuffled_shingles or 0)),
        )
        return (
            lookup(members_df, groups_df.drop("shingles"), ["leader"], "inner")
            .join(candidates_df.select("row", "shingles"), "row")
            .select("*", partition.alias("part"), other_partition.alias("other"))
            .withColumns({"low": low, "high": high, "target": target})
        )

    def _search(self, bucket: pa.Table) -> Iterator[Columns]:
        tile_key = ["leader", "low", "high"]
        bucket = bucket.sort_by(
            [(name, "ascending") for name in [*tile_key, "part", "row"]]
        )
        leader, low, high, partition, rows, sizes, doc_counts = (
            bucket[name].to_numpy()
            for name in [*tile_key, "part", "row", "n_shingles", "copies"]
        )
        shingles = [
            np.frombuffer(blob, np.uint64) for blob in bucket["shingles"].to_pylist()
        ]
        leaders = bucket["leaders"].to_pylist()
        core_ids = bucket["circle"].fill_null(bucket["row"]).to_numpy()
        roots = np.arange(len(rows))
        n_links = np.zeros(len(rows), np.int64)

        tile_offsets = arrays.run_offsets(leader, low, high).tolist()
        for start, end in zip(tile_offsets[:-1], tile_offsets[1:]):
            index_start = start + int(
                np.searchsorted(partition[start:end], high[start])
            )
            queries = range(
                start, end - 1 if low[start] == high[start] else index_start
            )
            if index_start == end or not queries:
                continue
            inverted_index = InvertedLists(shingles[index_start:end])
            sets_by_leader = _followers(leaders[index_start:end], leader[start])
            for query in queries:
                is_candidate = (np.arange(index_start, end) > query) & (
                    core_ids[index_start:end] != core_ids[query]
                )
                for earlier_leader in sets_by_leader.keys() & leaders[query]:
                    is_candidate[sets_by_leader[earlier_leader]] = False
                combined_sizes = sizes[query] + sizes[index_start:end]
                min_overlap = -(-self.percent * combined_sizes // (100 + self.percent))
                is_candidate &= min_overlap <= sizes[index_start:end]
                matches = index_start + inverted_index.search(
                    shingles[query], min_overlap, is_candidate
                )
                n_links[query] += doc_counts[matches].sum()
                n_links[matches] += doc_counts[query]
                _union_components(roots[start:end], np.append(matches, query) - start)
        is_linked = n_links > 0
        yield {
            "row": rows[is_linked],
            "root": rows[roots[is_linked]],
            "n_links": n_links[is_linked],
        }


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[arrays.run_offsets(sorted_values)[:-1]]


def _followers(leaders: list[list[int]], current_leader: int) -> dict[int, np.ndarray]:
    """Map each leader before ``current_leader`` to the indices of the sets also assigned to it."""
    sets_by_leader = defaultdict(list)
    for i, set_leaders in enumerate(leaders):
        for leader in set_leaders:
            if leader < current_leader:
                sets_by_leader[leader].append(i)
    return {leader: np.array(indices) for leader, indices in sets_by_leader.items()}


def _union_components(roots: np.ndarray, members: np.ndarray) -> None:
    member_roots = roots[members]
    if member_roots.min() < member_roots.max():
        roots[np.isin(roots, member_roots)] = member_roots.min()


def _drop_rows(_: int, batch: pa.RecordBatch, mail: pa.Table) -> Iterator[Columns]:
    keep_mask = np.ones(batch.num_rows, bool)
    keep_mask[ordinals_of(mail["row"].to_numpy())] = False
    yield batch_to_columns(batch.filter(keep_mask))
