"""Hard negative mining: (anchor, positive, negative) triplets for contrastive training.

Each vector is stored with its 1-bit quantization codes. The search cogroups query blocks with index
blocks, so no rows are broadcast and task memory is bounded regardless of label skew or duplicates.
Within a task, the codes give score bounds for each row, which are tightened level by level. Rows
whose bounds rule them out of the top k are pruned, and the remaining candidates are rescored with
integer arithmetic, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import arrays
from cartwheel.llm.batches import Columns, nullable_schema, with_columns
from cartwheel.llm.bit_codes import (
    Codes,
    Intervals,
    Probe,
    Rotation,
    build_probes,
    random_rotations,
)
from cartwheel.llm.corpus import stored
from cartwheel.operators.keys import top_n_per_key

_MAX_SCORE = 2**62
_BLOCK_VALUES = 2**21
_CODES_SCHEMA = "embedding array<int>, signs array<long>, alignments array<double>, norms array<double>"
_MATCH_SCHEMA = "anchor_id long, band long, vec_id long, score long"
# Per requested result, score this many top-estimated rows first to raise the pruning threshold.
_SEEDS = 8


class CodeIndex:
    """A quantized vector index over rows with an integer ``vec_id``, ``embedding`` and ``label``.

    Each component x is quantized to floor(``scale`` * x), and a score is the inner product of two
    quantized vectors. Rows with a null id, label or vector, or with a null or non-finite component,
    are dropped. Short vectors are zero-padded. Rows are deduplicated by id, keeping the greatest by
    label and vector. Other columns are ignored, and empty input gives empty results. Raises if a
    score could overflow 62 bits. ``seed``, ``block_rows`` and the number of ``levels`` of 1-bit
    codes affect only performance, not results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        scale: int = 256,
        seed: int = 0,
        block_rows: int | None = None,
        levels: int = 5,
    ):
        if levels < 1:
            raise ValueError("an index needs at least one level of codes")
        valid_df = _filter_valid_embeddings(embeddings)
        dimensions = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 0
        sc = embeddings.sparkSession.sparkContext
        self._rotations = rotations = sc.broadcast(
            random_rotations(dimensions, seed, levels)
        )

        def encode(list_array: pa.Array) -> Columns:
            vectors = np.floor(scale * _lists_to_matrix(list_array, dimensions, float))
            if np.any(np.square(vectors).sum(axis=1) >= _MAX_SCORE):
                raise ValueError(
                    "a vector is too long for exact scores; use a smaller scale"
                )
            codes = Codes.of(vectors, rotations.value)
            return {
                "embedding": _matrix_to_lists(vectors.astype(np.int32)),
                "signs": _matrix_to_lists(np.vstack(codes.signs).T.view(np.int64)),
                "alignments": _matrix_to_lists(codes.alignments.T),
                "norms": _matrix_to_lists(codes.norms.T),
            }

        deduped_df = valid_df.groupBy("vec_id").agg(
            F.max(F.struct("label", "embedding")).alias("row")
        )
        encoded_df = with_columns(
            deduped_df.select("vec_id", "row.*"), "embedding", encode, _CODES_SCHEMA
        )
        self.rows = stored(encoded_df)
        self._block_rows = block_rows or _BLOCK_VALUES // rotations.value[0].width + 1
        self._blocks = max(
            self.rows.count() // self._block_rows + 1, sc.defaultParallelism
        )

    def hard_negatives(
        self,
        is_anchor: Column,
        positives: int = 5,
        negatives: int = 10,
        percent: tuple[int, int] = (30, 90),
    ) -> DataFrame:
        """Return the top ``negatives`` for each anchor and each of its top ``positives``.

        ``is_anchor`` is a predicate on ``vec_id`` and ``label``. A positive is another row with the
        anchor's label. A negative has a different label and a score in the inclusive ``percent``
        range of the positive's score: lower-scoring rows are too easy to be useful for training,
        and higher-scoring ones are likely mislabelled. Rows are ranked by descending score, then
        ascending id. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
        ``positive_score`` and ``negative_score``.
        """
        anchors_df = self.rows.filter(is_anchor).select("vec_id", "label", "embedding")
        anchors_df = anchors_df.withColumnRenamed("vec_id", "anchor_id")
        n_query_blocks = anchors_df.count() // self._block_rows + 1
        full_range = F.array(_band(F.lit(0), F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE)))
        pairs_df = self._search(
            anchors_df.withColumn("bands", full_range), n_query_blocks, positives, True
        )
        pairs_df = pairs_df.select("anchor_id", "vec_id", "score")
        pairs_df = stored(pairs_df.toDF("anchor_id", "band", "positive_score"))

        positive_score = F.col("positive_score").cast("decimal(20,0)")
        low, high = (positive_score * pct / 100 for pct in percent)
        band = _band(F.col("band"), F.ceil(low), F.floor(high))
        bands_df = pairs_df.groupBy("anchor_id").agg(
            F.collect_list(band).alias("bands")
        )
        negatives_df = self._search(
            anchors_df.join(bands_df, "anchor_id"), n_query_blocks, negatives, False
        )
        return negatives_df.join(pairs_df, ["anchor_id", "band"]).select(
            "anchor_id",
            F.col("band").alias("positive_id"),
            F.col("position").alias("rank"),
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )

    def _search(
        self, queries_df: DataFrame, n_query_blocks: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows in each of the score ``bands`` of each query."""
        rotations = self._rotations

        def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            matches = [np.empty((4, 0), np.int64)]
            if query_table.num_rows and index_table.num_rows:
                matches += Block.of(index_table, rotations.value).answers(
                    query_table, k, same_label
                )
            return pa.table(list(np.hstack(matches)), column_names)

        column_names = nullable_schema(_MATCH_SCHEMA).names
        block_counts = {"query_block": n_query_blocks, "index_block": self._blocks}

        def group_by_tile(
            df: DataFrame, key: str, block_col: str, other_block_col: str
        ):
            bucketed_df = df.withColumn(
                block_col,
                F.pmod(F.xxhash64(key), F.lit(block_counts[block_col])).cast("int"),
            )
            other_blocks = F.explode(
                F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
            )
            replicated_df = bucketed_df.withColumn(other_block_col, other_blocks)
            return replicated_df.repartition(self._blocks, *block_counts).groupBy(
                *block_counts
            )

        tiles = group_by_tile(queries_df, "anchor_id", *block_counts).cogroup(
            group_by_tile(
                self.rows.toDF(*self.rows.columns), "vec_id", *reversed(block_counts)
            )
        )
        matches_df = tiles.applyInArrow(search_tile, nullable_schema(_MATCH_SCHEMA))
        return top_n_per_key(
            matches_df, ["anchor_id", "band"], [F.desc("score"), "vec_id"], k
        )


@dataclass(frozen=True)
class Block:
    """A block of index rows held in memory by a single task."""

    ids: np.ndarray
    labels: pa.DictionaryArray
    vectors: np.ndarray
    codes: Codes
    rotations: Sequence[Rotation]

    @classmethod
    def of(cls, table: pa.Table, rotations: Sequence[Rotation]) -> "Block":
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        signs, alignments, norms = (
            np.ascontiguousarray(
                columns[name].flatten().to_numpy().reshape(table.num_rows, -1).T
            )
            for name in Codes._fields
        )
        signs = signs.view(np.uint64).reshape(len(rotations), -1, table.num_rows)
        return cls(
            columns["vec_id"].to_numpy(),
            columns["label"].dictionary_encode(),
            _lists_to_matrix(columns["embedding"], rotations[0].dimensions, np.int64),
            Codes(signs, alignments, norms),
            rotations,
        )

    def answers(
        self, queries: pa.Table, k: int, same_label: bool
    ) -> Iterator[np.ndarray]:
        """Yield the block's top ``k`` matches per query and band as (anchor, band, id, score)."""
        label_to_index = {
            label: i for i, label in enumerate(self.labels.dictionary.to_pylist())
        }
        label_indices = self.labels.indices.to_numpy()
        vectors = _lists_to_matrix(
            queries["embedding"].combine_chunks(), self.vectors.shape[1], np.int64
        )
        query_columns = (
            queries[name].to_pylist() for name in ("anchor_id", "label", "bands")
        )
        probes = build_probes(vectors, self.rotations)
        for vector, levels, anchor_id, label, bands in zip(
            vectors, probes, *query_columns
        ):
            band_ids, lows, highs = np.array(
                [list(band.values()) for band in bands], np.int64
            ).T
            is_eligible = (
                (label_indices == label_to_index.get(label, -1)) == same_label
            ) & (self.ids != anchor_id)
            candidates = self.survivors(
                vector, levels, np.flatnonzero(is_eligible), lows, highs, k
            )
            ids, scores, starts, ends = self._ranked(vector, candidates, lows, highs)
            lengths = np.clip(ends - starts, 0, k)
            top_indices = arrays.ranges(starts, lengths)
            anchor_ids = np.full(len(top_indices), anchor_id)
            yield np.stack(
                [
                    anchor_ids,
                    band_ids.repeat(lengths),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )

    def survivors(
        self,
        query: np.ndarray,
        levels: Sequence[Probe],
        rows: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Prune ``rows`` to the candidates whose score bounds could reach a band's top ``k``."""
        lows, highs = lows[lows <= highs], highs[lows <= highs]
        if not len(lows):
            return rows[:0]
        intervals = self.codes.narrowed(Intervals.unbounded(rows), levels[0])
        score_range = self._bar(query, intervals, lows, highs, k), highs.max()
        for probe in levels[1:]:
            intervals = self.codes.narrowed(intervals.reaching(*score_range), probe)
        return intervals.reaching(*score_range).rows

    def _bar(
        self,
        query: np.ndarray,
        intervals: Intervals,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
    ) -> int:
        """Return a pruning threshold: no band's top ``k`` includes a row that scores below it.

        It is computed by scoring a few seed rows estimated to be near the bands' upper bounds.
        """
        seed_indices = np.flatnonzero(intervals.estimates <= highs.min())
        if len(seed_indices) > (n_seeds := _SEEDS * k):
            seed_indices = seed_indices[
                np.argpartition(-intervals.estimates[seed_indices], n_seeds)[:n_seeds]
            ]
        _, scores, starts, ends = self._ranked(
            query, intervals.rows[seed_indices], lows, highs
        )
        is_full = ends - starts >= max(k, 1)
        thresholds = lows.copy()
        thresholds[is_full] = scores[starts[is_full] + k - 1]
        return thresholds.min()

    def _ranked(
        self, query: np.ndarray, rows: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ids and exact scores by descending score, and each band's start and end offset."""
        scores = self.vectors.take(rows, axis=0) @ query
        in_range = (scores >= lows.min()) & (scores <= highs.max())
        ids = self.ids[rows[in_range]]
        negated_scores = -scores[in_range]
        order = np.lexsort((ids, negated_scores))
        ids = ids[order]
        negated_scores = negated_scores[order]
        return (
            ids,
            -negated_scores,
            np.searchsorted(negated_scores, -highs),
            np.searchsorted(negated_scores, -lows, "right"),
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    has_invalid_component = F.exists(
        "embedding", lambda x: x.isNull() | (F.abs(x) >= float("inf"))
    )
    return df.filter(has_id_and_label & ~has_invalid_component)


def _band(band_id: Column, low: Column, high: Column) -> Column:
    fields = {"name": band_id, "low": low, "high": high}
    return F.struct(
        *(value.cast("long").alias(field) for field, value in fields.items())
    )


def _lists_to_matrix(list_array: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one zero-padded row per list."""
    matrix = np.zeros((len(list_array), width), dtype)
    has_value = np.arange(width) < list_array.value_lengths().to_numpy()[:, None]
    matrix[has_value] = list_array.flatten().to_numpy()
    return matrix


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return arrays.list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
