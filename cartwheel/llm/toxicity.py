"""Toxicity scoring on deobfuscated text.

The classifier is a logistic regression whose features (``cues``) are words and word prefixes that
are significantly more common in toxic documents. Weights are non-negative, so no amount of benign
text can lower the score of toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import arrays
from cartwheel.llm.batches import Columns, map_batches, with_columns
from cartwheel.llm.corpus import stored
from cartwheel.llm.decontamination import SEPARATORS
from cartwheel.llm.deobfuscation import Restorer, fit_language_model

_PREFIX_BYTES = range(3, 13)
# Feature selection thresholds: the likelihood-ratio statistic (about p = 0.0001) and the odds ratio
# relative to the whole sample.
_MIN_EVIDENCE = 15
_MIN_ODDS_RATIO = 5
_L1, _L2 = 0.3, 0.03
# Training stops when every weight's gradient is below this fraction of one example's contribution.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    letter_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, restored: bool = True) -> DataFrame:
        """Add a ``score`` from 0 to 1 and, if ``restored``, the deobfuscated ``restored_text``.

        The score depends only on the text, so duplicate rows get the same score. The full text is
        processed in linear time. Null and empty texts get the model's minimum score.
        """
        deobfuscator_bc = documents.sparkSession.sparkContext.broadcast(
            Restorer(self.letter_costs)
        )
        selected_features = self.cues
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> Columns:
            texts = deobfuscator_bc.value.restore_all(texts)
            rows, columns, values = _feature_matrix(texts, selected_features)
            logits = bias + np.bincount(rows, values * weights[columns], len(texts))
            return {
                "score": _logistic(logits),
                **({"restored_text": texts} if restored else {}),
            }

        result_schema = "score double" + (", restored_text string" if restored else "")
        return with_columns(documents, "text", score_batch, result_schema)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> ToxicityModel:
    """Fit a character language model on all documents and a toxicity classifier on ``labels``.

    ``labels`` has the columns ``doc_id`` and ``toxic``; rows with a null are ignored. At most
    ``max_labels`` ids are sampled by hash, which bounds the data collected to the driver. The
    classifier uses every feature that passes selection on this sample.

    An id or text with multiple labels counts as one example, which is toxic if any label is. An id
    with multiple texts uses the last in sort order. Unless both classes are present, every text
    gets the same score.
    """
    letter_costs = fit_language_model(documents)
    deobfuscator_bc = documents.sparkSession.sparkContext.broadcast(
        Restorer(letter_costs)
    )
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))

    def deobfuscate(raw_texts: pa.Array) -> Columns:
        return {"text": deobfuscator_bc.value.restore_all(raw_texts)}

    examples = stored(with_columns(texts, "text", deobfuscate, "text string"))
    selected_features = _select_features(examples)

    def featurize(batch_texts: pa.Array) -> Columns:
        rows, columns, values = _feature_matrix(batch_texts, selected_features)
        row_offsets = np.searchsorted(rows, np.arange(len(batch_texts) + 1))
        return {
            "cues": arrays.list_array(columns, row_offsets),
            "values": arrays.list_array(values, row_offsets),
        }

    featurized = with_columns(
        examples, "text", featurize, "cues array<long>, values array<double>"
    )
    weights, bias = _fit_weights(
        featurized.drop("text").toArrow(), len(selected_features)
    )
    return ToxicityModel(letter_costs, selected_features, weights, bias)


def _word_features(words: arrays.Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids and hashes for each distinct word and its prefixes, sorted by word id."""
    data, bounds = arrays.flatten_texts(words.vocabulary)
    word_ids = np.arange(len(words.vocabulary))
    feature_word_ids = [word_ids]
    features = [words._replace(codes=word_ids).hashes()]
    prefix_hashes = np.zeros(len(word_ids), np.uint64)
    for length in range(1, _PREFIX_BYTES.stop):
        is_long_enough = bounds[word_ids] + length <= bounds[word_ids + 1]
        word_ids = word_ids[is_long_enough]
        next_bytes = data[bounds[word_ids] + length - 1].astype(np.uint64)
        prefix_hashes = arrays.chained(prefix_hashes[is_long_enough], next_bytes)
        if length in _PREFIX_BYTES:
            feature_word_ids.append(word_ids)
            features.append(prefix_hashes)
    order = np.argsort(np.concatenate(feature_word_ids), kind="stable")
    return np.concatenate(feature_word_ids)[order], np.concatenate(features)[
        order
    ].view(np.int64)


def _count_occurrences(
    words: arrays.Words, word_ids: np.ndarray, columns: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each feature per text, given the feature columns of each distinct word."""
    feature_offsets = np.searchsorted(word_ids, np.arange(len(words.vocabulary) + 1))
    features_per_word = np.diff(feature_offsets)[words.codes]
    text_indices = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    flat_indices = (
        np.repeat(text_indices, features_per_word) * n_features
        + columns[arrays.ranges(feature_offsets[words.codes], features_per_word)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return *np.divmod(flat_indices, max(n_features, 1)), counts


def _feature_matrix(
    texts: pa.Array, selected_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix of sublinear term frequencies as (rows, columns, values)."""
    words = arrays.split_words(texts, SEPARATORS, lower=True)
    word_ids, features = _word_features(words)
    columns, is_selected = arrays.search_sorted(selected_features, features)
    rows, columns, counts = _count_occurrences(
        words, word_ids[is_selected], columns[is_selected], len(selected_features)
    )
    return rows, columns, 1 + np.log(counts)


def _count_features(_: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    words = arrays.split_words(batch["text"], SEPARATORS, lower=True)
    word_ids, features = _word_features(words)
    distinct_features, columns = np.unique(features, return_inverse=True)
    rows, columns, _ = _count_occurrences(
        words, word_ids, columns, len(distinct_features)
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    yield {
        "feature": distinct_features,
        "toxic": np.bincount(columns[is_toxic], minlength=len(distinct_features)),
        "clean": np.bincount(columns[~is_toxic], minlength=len(distinct_features)),
    }


def _select_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted feature hashes that pass the G-test and odds-ratio thresholds."""
    n_toxic, n_texts = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if not 0 < n_toxic < n_texts:
        return np.empty(0, np.int64)
    base_rate = n_toxic / n_texts
    counts = map_batches(
        examples, "text", _count_features, "feature long, toxic long, clean long"
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def deviance(count: Column, total: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (total * expected_rate))
        ).otherwise(0)

    n_without_feature = n_texts - toxic - clean
    g_statistic = (
        deviance(toxic, toxic + clean, base_rate)
        + deviance(clean, toxic + clean, 1 - base_rate)
        + deviance(n_toxic - toxic, n_without_feature, base_rate)
        + deviance(n_texts - n_toxic - clean, n_without_feature, 1 - base_rate)
    )
    meets_odds_ratio = toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * clean * base_rate
    selected_features = counts.filter(
        meets_odds_ratio & (g_statistic >= _MIN_EVIDENCE)
    ).select("feature")
    return np.sort(selected_features.toArrow()["feature"].to_numpy())


def _fit_weights(examples: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression by accelerated gradient descent.

    The loss is strictly convex. Momentum restarts whenever it points in an ascent direction.
    """
    labels = examples["toxic"].to_numpy().astype(float)
    feature_lists = examples["cues"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    columns = feature_lists.flatten().to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()

    # Model the bias as an extra constant column. Two pseudo-examples without features, one per
    # class, keep it finite.
    labels = np.append(labels, [0, 1])
    rows = np.append(rows, np.arange(len(labels)))
    columns = np.append(columns, np.full(len(labels), n_features))
    values = np.append(values, np.ones(len(labels)))
    is_feature = np.arange(n_features + 1) < n_features
    curvature = np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + _L2

    weights = lookahead = np.zeros(n_features + 1)
    step = 0
    while True:
        errors = _logistic(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = np.bincount(columns, values * errors[rows]) + is_feature * (
            _L1 + _L2 * lookahead
        )
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_feature, 0, -np.inf)
        )
        gradient = (lookahead - new_weights) * curvature
        if np.abs(gradient).max() < _CONVERGENCE_TOLERANCE:
            return new_weights[:-1], float(new_weights[-1])
        step = 0 if gradient @ (new_weights - weights) > 0 else step + 1
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
