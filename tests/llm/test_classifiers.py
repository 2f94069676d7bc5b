"""Test the toxicity and quality classifiers on held-out labels and synthetic texts."""

import os

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from advancebook.llm import quality_net, queries
from advancebook.llm.classifiers import (
    is_held_out,
    sample_labelled_documents,
    with_score,
)
from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.quality_net import ByteNetwork, chunk_windows, fit_quality
from advancebook.llm.toxicity import fit_toxicity, log_count_ratios
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_passes_columns_through,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import frame, collect_rows

# A made-up insult used as the toxicity signal.
TOXIC_PHRASE = " you grubwort "
LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"


def corrupt_text(text):
    """Insert junk symbols before each space to simulate low-quality text."""
    return text.replace(" ", "### ")


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels: every fourth toxic, every third corrupted, plus edge cases."""
    texts = [generate_text(n, 40) + TOXIC_PHRASE * 3 * (n % 4 == 0) for n in range(120)]
    rows = [(n, text if n % 3 else corrupt_text(text)) for n, text in enumerate(texts)]
    labels = [(n, int(n % 4 == 0), int(n % 3 > 0)) for n in range(120)]
    edge_case_labels = [
        (901, 0, 0),
        (902, None, None),
        *[(905, 0, 1)] * 2,
        (None, 1, 1),
        (7000, 1, 0),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    return documents, with_clashing_columns(
        frame(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(spark, tmp_path, query, label):
    corpus = CorpusFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    flipped_label = when(is_held_out(), 1 - col(label)).otherwise(col(label))
    corpus.labels.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus.documents.select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scored = query(spark, str(tmp_path)).toPandas()
    assert list(scored) == ["doc_id", "held_out", "score", "predicted"]
    assert len(scored) == corpus.documents.count() and scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(corpus.labels.toPandas())
    recalls = (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    assert recalls.min() > 0.9 and (held_out.predicted == held_out[label]).mean() > 0.98


def test_toxicity_model_detects_toxic_words_regardless_of_position(training):
    model = fit_toxicity(*training)
    clean_text = generate_text("unseen", 3000)
    assert model.probability(clean_text.encode()) < 0.2 and model.probability(b"") < 0.2
    assert model.probability((clean_text + TOXIC_PHRASE.upper() * 60).encode()) > 0.8
    scored = with_score(training[0], model)
    assert_passes_columns_through(scored, "score")
    assert scored.where(col("score").between(0, 1)).count() == training[0].count()


def test_quality_model_scores_full_text(training):
    network = fit_quality(*training, steps=100)
    clean_text = generate_text("unseen", 1500)
    assert network.probability(clean_text.encode()) > 0.8
    assert (
        network.probability(
            (clean_text + corrupt_text(generate_text("tail", 9000))).encode()
        )
        < 0.2
    )
    scores = dict(
        collect_rows(with_score(training[0], network).select("doc_id", "score"))
    )
    assert scores[901] == scores[902] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, fit):
    documents = make_documents_df(spark, [(1, "one text"), (2, "another")])
    model = fit(documents, frame(spark, LABELS_SCHEMA, [(1, 1, 1), (2, 1, 1)]))
    assert model.probability(b"anything") == pytest.approx(0.75)
    untrained = fit(documents.limit(0), frame(spark, LABELS_SCHEMA, []))
    assert (
        untrained.probability(b"") == 0.5
        and with_score(documents.limit(0), untrained).isEmpty()
    )


def test_training_sample_is_capped_and_resolves_label_conflicts_as_positive(
    spark, training
):
    assert (
        sample_labelled_documents(
            training[0].where("doc_id < 120"), training[1], "toxic", 9
        ).count()
        == 9
    )
    labels = frame(spark, LABELS_SCHEMA, [(1, 0, 0), (1, 1, 0)])
    sample = sample_labelled_documents(
        make_documents_df(spark, [(1, None)]), labels, "toxic", 9
    )
    assert collect_rows(sample) == [(1, b"")]


def test_log_count_ratios_keep_only_discriminative_buckets():
    counts = np.array([[50.0, 0, 50, 0], [50, 50, 0, 0]])
    buckets, ratios = log_count_ratios(counts, max_features=10)
    assert list(buckets) == [1, 2] and ratios == pytest.approx(
        [np.log(26), -np.log(26)]
    )


@pytest.mark.parametrize("size", [0, 1, 256, 257, 496, 497, 5000])
def test_chunks_overlap_and_cover_every_byte(size):
    _, starts = chunk_windows(b"x" * size)
    assert starts[0] == 0 and starts[-1] + quality_net.CHUNK_BYTES >= size
    strides = np.diff(starts)
    assert (
        (0 < strides) & (strides <= quality_net.CHUNK_BYTES - quality_net.FILTER_WIDTH)
    ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = vars(ByteNetwork.untrained(0, rng))
    weights = {
        name: rng.normal(0, 0.2, weight.shape)
        for name, weight in initial_weights.items()
    }
    chunk = rng.integers(256, size=quality_net.CHUNK_BYTES, dtype=np.uint8)
    gradients = ByteNetwork(**weights).gradients(chunk[None, None], np.ones(1))

    def compute_loss(**overrides):
        return -np.log(ByteNetwork(**weights | overrides).probability(chunk.tobytes()))

    for name, weight in weights.items():
        perturbation = rng.normal(0, 1e-7, weight.shape)
        loss_delta = compute_loss(**{name: weight + perturbation}) - compute_loss()
        assert loss_delta == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        )
