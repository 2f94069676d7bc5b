"""Queries that run the corpus operators with standard settings on a session and data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from advancebook.llm.chat import rotate_perspectives
from advancebook.llm.classifiers import TextModel, is_held_out, with_score
from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.decontamination import detect_contamination
from advancebook.llm.extraction import extract_main_text
from advancebook.llm.jaccard import JaccardJoin
from advancebook.llm.packing import pack_pieces, estimate_max_pieces
from advancebook.llm.pseudonyms import pseudonymize
from advancebook.llm.quality_net import fit_quality
from advancebook.llm.quality_rules import assess_quality
from advancebook.llm.secret_scan import GENERIC_RULES, find_secrets
from advancebook.llm.tokenizing import tokenize_and_split
from advancebook.llm.toxicity import fit_toxicity

PSEUDONYM_SECRET_CONFIG_KEY = "spark.advancebook.pseudonym.secret"

_log = logging.getLogger(__name__)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    corpus = CorpusFolder(spark, data_dir)
    model = fit_toxicity(corpus.documents, corpus.labels.filter(~is_held_out()))
    return _predict(corpus.documents, model, threshold=0.5)


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as chat text with a loss mask, once per participant."""
    return rotate_perspectives(CorpusFolder(spark, data_dir).conversations)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements by type.

    The secret is read from the session config ``spark.advancebook.pseudonym.secret``. If unset, a
    public default is used. It is suitable only for testing, as anyone can reverse its pseudonyms.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set; anyone can undo these pseudonyms",
            PSEUDONYM_SECRET_CONFIG_KEY,
        )
    pseudonymized_df = pseudonymize(
        CorpusFolder(spark, data_dir).documents, secret or "for trials only"
    )
    return pseudonymized_df.select("doc_id", "text", "pseudonyms.*")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents by five-word shingles at 75% Jaccard similarity."""
    return JaccardJoin.of(CorpusFolder(spark, data_dir).documents).components()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum."""
    documents = CorpusFolder(spark, data_dir).documents
    pieces = tokenize_and_split(documents).withColumn("ids_crc32", crc32("token_ids"))
    return pack_pieces(
        pieces.drop("token_ids"), expected=estimate_max_pieces(documents)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site boilerplate."""
    return extract_main_text(CorpusFolder(spark, data_dir).pages).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_repeated_blocks",
        "n_marked_blocks",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    corpus = CorpusFolder(spark, data_dir)
    network = fit_quality(corpus.documents, corpus.labels.filter(~is_held_out()))
    return _predict(corpus.documents, network, threshold=0.3)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic-rule matches.

    Each span covers the rule's full match, so an assignment span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(
        CorpusFolder(spark, data_dir).documents, whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different values."""
    corpus = CorpusFolder(spark, data_dir)
    return detect_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id", "leaks.*"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and boilerplate counts, and whether it passes."""
    return assess_quality(CorpusFolder(spark, data_dir).documents).select(
        "doc_id", "assessment.*"
    )


def _predict(documents: DataFrame, model: TextModel, threshold: float) -> DataFrame:
    return with_score(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
