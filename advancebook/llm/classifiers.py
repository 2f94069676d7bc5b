"""Shared utilities for text classifiers: training set sampling, holdout split and scoring."""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)

from advancebook.llm.batches import as_bytes, broadcast_with_code


class TextModel(Protocol):
    """A fitted classifier whose size does not depend on the corpus."""

    def probability(self, text: bytes) -> float:
        """Return the probability that the UTF-8 text has label 1."""


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the evaluation fold. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``label`` (0 or 1) and ``text`` (bytes) for at most ``max_rows`` labelled documents.

    Ids are sampled by hash, so the sample is deterministic, and its bounded size makes it safe to
    broadcast. Null ids and labels are dropped, and conflicting labels resolve to 1. If a sampled id
    has multiple document rows, all of them are returned.
    """
    sampled_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(col(label_col).cast("int")) > 0).cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", as_bytes("text"))
    return texts.join(broadcast(sampled_labels), "doc_id").select("label", "text")


def with_score(documents: DataFrame, model: TextModel) -> DataFrame:
    """Add a ``score`` column with values from 0 to 1. Null text is scored as empty."""
    broadcast_model = broadcast_with_code(documents.sparkSession, model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        probability = broadcast_model.value.probability
        for texts in batches:
            yield pa.array([probability(text.as_py()) for text in texts], pa.float64())

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on the score.
    return documents.withColumn("score", score.asNondeterministic()(as_bytes("text")))


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(num_positives: int, num_rows: int) -> float:
    """Return the log odds of label 1 with add-one smoothing, which is 0 if there are no rows."""
    return float(np.log((num_positives + 1) / (num_rows - num_positives + 1)))
