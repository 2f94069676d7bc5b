"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from advancebook.llm import corpus
from advancebook.llm.corpus import CorpusFolder, materialize_lookup_table
from advancebook.llm.tokenizing import tokenize_and_split
from advancebook.sources.scratch import materialize
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_unordered_rows, frame, get_physical_plan, settings

CLEAN_DOCS = [(n, generate_text(n, 70)) for n in range(10)]
# The password is a dummy test value.
BAD_DOCS = [
    (20, "spam " * 80),
    (21, generate_text(0, 70) + " again"),
    (22, f"{generate_text(22, 60)} {generate_text('item', 20)}"),
    (23, f"{generate_text(23, 60)} password=made-up-1"),
]


def write_corpus(spark, path, rows):
    documents = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_clashing_columns(documents).write.parquet(f"{path}/documents.parquet")
    benchmark = frame(
        spark, "item_id bigint, text string", [(1, generate_text("item", 20))]
    )
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_applies_each_stage_and_retains_clean_documents(spark, tmp_path):
    rows_with_footer = [
        (doc_id, f"{text}\nSent from my phone") for doc_id, text in CLEAN_DOCS
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows_with_footer + BAD_DOCS + EDGE_CASE_ROWS
    )
    documents = CorpusFolder(spark, corpus_dir).documents
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input = documents
        documents = materialize(stage(spark, documents, corpus_dir))
        assert documents.dtypes == stage_input.dtypes
        assert documents.filter(col("n_chars") != length("text")).isEmpty()
        dropped_rows = collect_unordered_rows(
            stage_input.drop("text", "n_chars")
        ) - collect_unordered_rows(documents.drop("text", "n_chars"))
        dropped_ids_by_stage.append({row[0] for row in dropped_rows})
    assert dropped_ids_by_stage == [
        {20, 901, 902, 903, 904, None},
        {21, 905},
        {22},
        set(),
    ]

    retained_rows = [
        *CLEAN_DOCS,
        (23, f"{generate_text(23, 60)} password=[SECRET]"),
        (905, generate_text("twice", 60)),
        (None, generate_text("nameless", 60)),
        (906, LONG_TEXT),
    ]
    expected = tokenize_and_split(make_documents_df(spark, retained_rows))
    assert collect_unordered_rows(
        corpus_pipeline.pack(spark, documents, corpus_dir).select(expected.columns)
    ) == collect_unordered_rows(expected)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed.isEmpty() and "sequence_id" in packed.columns


@pytest.mark.parametrize(("rows", "is_broadcast"), [(100, True), (101, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, rows, is_broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined = spark.range(1000).join(
            materialize_lookup_table(spark.range(rows)), "id"
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(joined)
        ) == is_broadcast and joined.count() == rows
