"""NBSVM text classifier: a linear SVM on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. The binary features are scaled by their
log-count ratio between the two classes, and a linear model with hinge loss is trained by dual
coordinate descent (Hsieh et al., 2008). Features include word n-grams and word-shape n-grams; the
latter detect all-caps text, symbol runs and repeated words even for out-of-vocabulary words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    unflatten_lists,
    flatten_lists,
    hash_ngrams,
    parent_indices,
    find_run_starts,
    iter_text_chunks,
)
from reelmart.llm.corpus import uniform
from reelmart.llm.staging import prepare_lookup_table, settle
from reelmart.llm.words import Words

_FEATURE_BITS = 20
_FEATURES = 1 << _FEATURE_BITS
_WORD_GRAMS = (1, 2)
_SHAPE_GRAMS = (1, 2, 3)
_CHUNK_BYTES = 1 << 19
_MAX_EPOCHS = 100
_TOLERANCE = 0.05
# Sigmoid scale: a margin of 1, where the hinge loss reaches zero, maps to a score of 0.95.
_STEEPNESS = 3.0


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join ``docs`` to ``labels`` on ``doc_id`` and return ``(text, label)``.

    Labels other than 0 and 1 are ignored. Documents with conflicting labels are dropped.
    """
    label = F.col(label_col).cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )
    return (
        docs.select("doc_id", "text")
        .join(prepare_lookup_table(valid_labels), "doc_id")
        .select("text", "label")
    )


@dataclass(frozen=True)
class Classifier:
    """A trained NBSVM model: a log-count ratio and weight per hashed n-gram, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        cost: float = 1.0,
        max_examples: int = 50_000,
        max_features: int = 20_000_000,
    ) -> "Classifier":
        """Train on ``(text, label)`` rows with labels 0 and 1. Null text is treated as empty.

        Log-count ratios are computed from all examples. The solver runs in a single task on a
        uniform sample, capped at ``max_examples`` distinct examples and roughly ``max_features``
        n-grams in total. If only one class is present, the model always predicts it. With no
        examples, every score is 0.5.
        """
        texts = examples.select(
            F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int")
        )
        features_df = settle(
            texts.mapInArrow(_featurize, "label int, features array<int>")
        )
        ratios, n_features = _log_count_ratios(features_df)
        sample = (
            features_df.withColumn("draw", uniform("features", "label"))
            .where(F.col("draw") * n_features < max_features)
            .dropDuplicates(["draw"])
            .orderBy("draw")
            .limit(max_examples)
            .coalesce(1)
        )
        broadcast_ratios = examples.sparkSession.sparkContext.broadcast(ratios)

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows, signs = [], []
            for batch in batches:
                features, counts = flatten_lists(batch["features"])
                rows += np.split(features, np.cumsum(counts))[:-1]
                signs += (2 * batch["label"].to_numpy() - 1).tolist()
            yield pa.record_batch(
                {
                    "weights": [
                        dual_coordinate_descent(
                            rows, signs, broadcast_ratios.value, cost
                        )
                    ]
                }
            )

        fitted_weights, _ = flatten_lists(
            sample.mapInArrow(train_partition, "weights array<double>").toArrow()[
                "weights"
            ]
        )
        weights = fitted_weights if len(fitted_weights) else np.zeros(_FEATURES + 1)
        return cls(ratios, weights[:-1].astype(np.float32), float(weights[-1]))

    def classify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        The score depends only on the text, which is never truncated, so identical texts get the
        same score. All rows and columns are preserved, except that existing ``score`` and
        ``predicted`` columns are overwritten. Null or empty text is scored like the training
        examples with no words, or by the bias alone if there were none.
        """
        scored = docs.withColumn(
            "score", self._score(docs, F.coalesce(text_col, F.lit("")))
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _score(self, docs: DataFrame, text: Column) -> Column:
        bias = self.bias
        terms = np.column_stack([self.ratios * self.weights, self.ratios**2])
        broadcast_terms = docs.sparkSession.sparkContext.broadcast(terms)

        def compute_margins(texts: pa.Array) -> np.ndarray:
            features, counts = extract_ngram_features(texts)
            text_idx = parent_indices(counts)
            values = broadcast_terms.value.take(features, axis=0)
            dot_products, sq_norms = (
                np.bincount(text_idx, col, len(texts)) for col in values.T
            )
            return dot_products / np.sqrt(np.maximum(sq_norms, 1)) + bias

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            margins = np.concatenate(
                [compute_margins(chunk["text"]) for chunk in chunks]
            )
            return pa.array(0.5 + 0.5 * np.tanh(0.5 * _STEEPNESS * margins))

        return score(text)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct features, and the count per text."""
    words = Words(texts)
    text_idx = parent_indices(words.counts)
    hashes = words.hashes()
    # Assign feature 0 to texts with no words so the model can learn their class too.
    key_arrays = [np.flatnonzero(words.counts == 0) << _FEATURE_BITS]
    families = (hashes, _WORD_GRAMS), (_shapes(words, text_idx, hashes), _SHAPE_GRAMS)
    for family, (tokens, ngram_sizes) in enumerate(families):
        for ngram_size in ngram_sizes:
            # The lowest bit encodes the feature family, so the many rare words can't collide
            # with the few informative shapes.
            hashed = hash_ngrams(tokens, ngram_size) >> np.uint64(65 - _FEATURE_BITS)
            features = hashed.view(np.int64) << 1 | family
            first = text_idx[: len(features)]
            last = text_idx[ngram_size - 1 :]
            key_arrays.append((first << _FEATURE_BITS | features)[first == last])
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[find_run_starts(keys)]
    counts = np.bincount(keys >> _FEATURE_BITS, minlength=len(texts))
    return (keys & (_FEATURES - 1)).astype(np.int32), counts


def dual_coordinate_descent(
    rows: list[np.ndarray], signs: list[int], ratios: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise ``0.5 * ||w||^2 + cost * hinge_loss`` and return ``w``, with the bias last.

    Each row lists feature indices. The feature values are their ``ratios``, scaled to an L2 norm of
    at most 1. Each step solves exactly for one row's dual variable, clipped to ``[0, cost]``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = [0.0] * len(rows)
    sq_norms = [float(np.square(ratios[row]).sum()) for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row, sign, old_alpha = rows[i].astype(np.intp), signs[i], alphas[i]
            values = ratios[row] / np.sqrt(max(sq_norms[i], 1.0))
            gradient = sign * (weights[row] @ values + bias) - 1
            new_alpha = min(
                max(old_alpha - gradient / (min(sq_norms[i], 1.0) + 1), 0.0), cost
            )
            if new_alpha != old_alpha:
                alphas[i], max_violation = new_alpha, max(max_violation, abs(gradient))
                weights[row] += (new_alpha - old_alpha) * sign * values
                bias += (new_alpha - old_alpha) * sign
        if max_violation < _TOLERANCE:
            break
    return np.append(weights, bias)


def _shapes(words: Words, text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's first and last byte classes and whether it repeats the previous word."""
    classes = np.arange(256)
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(chars.encode())] = ord(chars[0])
    classes[128:] = ord("a")
    shapes = (
        classes[words.data[words.starts]] << 9
        | classes[words.data[words.ends - 1]] << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    return shapes


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        features = unflatten_lists(*extract_ngram_features(chunk["text"]))
        yield pa.record_batch({"label": chunk["label"], "features": features})


def _log_count_ratios(features_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the log-count ratios, normalised by class size, and the total feature occurrences."""
    table = settle(
        features_df.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(*(F.count_if(F.col("label") == label) for label in (0, 1)))
    ).toArrow()
    feature_ids, *counts_by_label = (column.to_numpy() for column in table.columns)
    counts = np.zeros((2, _FEATURES))
    counts[:, feature_ids] = counts_by_label
    sizes = features_df.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    smoothed_sizes = np.array(sizes)[:, None] + 1
    # Apply the same smoothing term to both classes so unseen features get a log ratio of 0.
    negative, positive = counts / smoothed_sizes + 1 / smoothed_sizes.min()
    return np.log(positive / negative).astype(np.float32), int(counts.sum())
