"""Toxicity scores from a linear classifier on character n-grams with naive Bayes scaling.

Each n-gram's rate in a text is multiplied by its log-count ratio between toxic and non-toxic
training texts before a logistic regression is fitted. Regularization then shrinks the model towards
the naive Bayes estimates, which suits rare but informative words. See Wang and Manning, "Baselines
and Bigrams" (2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from advancebook.llm.classifiers import sample_labelled_documents, prior_logit, sigmoid
from advancebook.sources.scratch import materialize

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 5
BUCKET_BITS = 20
# Rates are per this many characters. The same value is added to every text length as smoothing, so
# that a single word in a very short text does not get an inflated rate.
RATE_CHARACTERS = 1000
# Additive smoothing for each n-gram, split between the labels in proportion to their total counts.
PSEUDO_COUNT = 4.0
# Critical value of the G statistic at p = 0.001.
MIN_CHI_SQUARED = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with a bias and one weight per hash bucket, pre-scaled by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def probability(self, text: bytes) -> float:
        """Return the probability that the text as a whole is toxic."""
        code_points = _to_code_points(text)
        total = sum(
            self.weights[buckets].sum(dtype=np.float64)
            for buckets in _hash_ngrams(code_points)
        )
        return float(
            sigmoid(self.bias + total * _length_normalization_factor(code_points))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = 30_000,
    max_features: int = 20_000,
    penalty: float = 3e-4,
) -> ToxicityModel:
    """Fit the toxicity classifier. Use ``classifiers.with_score`` to apply it.

    If either class has no examples, or no n-gram discriminates between the classes, the model
    predicts the smoothed fraction of toxic examples for every text.

    Args:
        documents: ``doc_id`` and ``text``.
        labels: ``doc_id`` and the 0/1 column ``label``; see ``sample_labelled_documents``.
        max_training_rows: Maximum number of labelled documents to sample.
        max_features: Maximum number of n-gram buckets to select, ranked by G statistic.
        penalty: L2 regularization strength.
    """
    examples = sample_labelled_documents(documents, labels, label, max_training_rows)
    bucket_counts, label_counts = _count_texts_per_bucket(examples)
    buckets, ratios = log_count_ratios(bucket_counts, max_features)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not len(buckets):
        return ToxicityModel(weights, prior_logit(label_counts[1], label_counts.sum()))
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        materialize(_build_scaled_features(examples, buckets, ratios))
    )
    weights[buckets] = model.coefficients.toArray() * ratios
    return ToxicityModel(weights, model.intercept)


def log_count_ratios(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted significant buckets and their log-count ratios from label-by-bucket counts."""
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.empty(0, np.int64), np.empty(0)
    label_shares = totals / totals.sum()
    expected = counts.sum(axis=0) * label_shares
    observed_to_expected = np.divide(
        counts, expected, out=np.ones_like(expected), where=counts > 0
    )
    g_statistic = 2 * (counts * np.log(observed_to_expected)).sum(axis=0)
    significant = np.flatnonzero(g_statistic >= MIN_CHI_SQUARED)
    buckets = np.sort(
        significant[np.argsort(-g_statistic[significant], kind="stable")[:max_features]]
    )
    log_non_toxic, log_toxic = np.log(counts[:, buckets] / label_shares + PSEUDO_COUNT)
    return buckets, log_toxic - log_non_toxic


def _to_code_points(text: bytes) -> np.ndarray:
    padded = f" {text.decode(errors='replace').lower()} "
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32)


def _hash_ngrams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams, one array per n-gram length."""
    hashes = code_points
    for length in range(2, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] * np.uint32(0x01000193)) ^ code_points[length - 1 :]
        if length >= SHORTEST_NGRAM:
            yield (hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _length_normalization_factor(code_points: np.ndarray) -> float:
    return RATE_CHARACTERS / (len(code_points) + RATE_CHARACTERS)


def _count_texts_per_bucket(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return, per label, the document frequency of each bucket and the total number of texts."""
    shape = (2, (1 << BUCKET_BITS) + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int32)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                # NumPy increments a repeated index only once, so a text counts once per bucket.
                counts[label][
                    np.concatenate(list(_hash_ngrams(_to_code_points(text.as_py()))))
                ] += 1
                counts[label, -1] += 1
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "texts": counts.ravel()[flat_indices]}
        )

    partial_counts = examples.mapInArrow(count_partition, "cell long, texts int")
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    return counts[:, :-1], counts[:, -1]


def _build_scaled_features(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return ``label`` and a sparse ``features`` vector of bucket rates times log-count ratios."""
    bucket_to_feature = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    lookup_broadcast = examples.sparkSession.sparkContext.broadcast(bucket_to_feature)

    def to_sparse_vector(text: bytes) -> tuple:
        code_points = _to_code_points(text)
        feature_ids = lookup_broadcast.value[
            np.concatenate(list(_hash_ngrams(code_points)))
        ]
        indices, counts = np.unique(feature_ids[feature_ids >= 0], return_counts=True)
        # Spark's sparse vector layout: type (0 for sparse), size, indices and values.
        return (
            0,
            len(ratios),
            indices,
            counts * _length_normalization_factor(code_points) * ratios[indices],
        )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [to_sparse_vector(text.as_py()) for text in batch["text"]]
            features = pa.array(vectors, to_arrow_type(VectorUDT()))
            yield pa.record_batch({"label": batch["label"], "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)
