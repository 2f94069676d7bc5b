"""Test the quality rules against brute-force counts and on hosts with synthetic boilerplate."""

import random

from pyspark.sql.functions import col, lit

from advancebook.llm.quality_rules import (
    QualityThresholds,
    assess_quality,
    filter_by_quality,
)
from advancebook.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    assert_native_plan,
    assert_passes_columns_through,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows


def test_text_stats_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "A", "#", "é|", " ", " ", " ", "\n", "\r\n", "\t", " "]
    random_rows = [(n, "".join(rng.choices(fragments, k=3 * n))) for n in range(100)]
    rows = [
        *random_rows,
        *EDGE_CASE_ROWS,
        (1000, "again " * 50_000),
        (1001, f"{generate_text(0, 25)} " + "x " * 25),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "was", col("text")
    )
    assessed = assess_quality(documents)
    results = assessed.select("was", "assessment").collect()
    assert len(results) == len(rows)
    for text, assessment in results:
        assert assessment[:6] == brute_force.compute_text_stats(text)
        assert not (assessment.kept and assessment.base_failed)
    assert_passes_columns_through(assessed, "assessment")
    assert assessed.filter("doc_id = 901").first().text is None
    assert assess_quality(documents.limit(0)).isEmpty()


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, as_if_large
):
    notice = generate_text("notice", 45)
    notice_variants = [f"{notice} 2021", f"  {notice.upper()}\t 1999\r"]
    rows = [
        (n, f"{notice_variants[n % 2]}\n{generate_text(n, 40)}\n\nend {n}x", None)
        for n in range(5)
    ]
    mostly_boilerplate_row = (
        5,
        f"{notice} 7\n{generate_text(5, 19)}\n{notice} 7",
        None,
    )
    other_host_rows = [
        (10 + n, f"{notice} 1\n{generate_text(n, 9)}", "b") for n in range(5)
    ]
    duplicates = [(20 + n, generate_text("copy", 50), None) for n in range(30)]
    documents = make_documents_df(
        spark,
        [
            *rows,
            mostly_boilerplate_row,
            *other_host_rows,
            *duplicates,
            (60, "short", "b"),
        ],
    )
    filtered = filter_by_quality(documents.withColumn("n_chars", lit(0).cast("long")))
    cleaned_rows = [(n, f"{generate_text(n, 40)}\n\nend {n}x", None) for n in range(5)]
    expected = [
        (*row, len(row[1])) for row in cleaned_rows + other_host_rows + duplicates
    ]
    assert sorted(collect_rows(filtered)) == expected


def test_removes_line_only_above_host_percentage_threshold(spark):
    rows = [
        (n, generate_text(n, 50) + "\ncommon" * (n < 11) + "\nrare" * (n < 10))
        for n in range(100)
    ]
    thresholds = QualityThresholds(max_line_percent=10)
    result = filter_by_quality(
        make_documents_df(spark, rows), limits=thresholds
    ).filter("doc_id = 0")
    assert result.first().text == f"{generate_text(0, 50)}\nrare"


def test_removes_boilerplate_but_keeps_near_duplicates_on_large_host(spark, tmp_path):
    notice = generate_text("notice", 55)
    shared_article = "\n".join(generate_text(f"story {n}", 15) for n in range(8))
    texts = [generate_text(n, 50) for n in range(3000)] + [
        f"{shared_article}\n{generate_text(n, 3)}" for n in range(25)
    ]
    ids_with_notice = {*range(11), *range(3000, 3025)}
    rows = [
        (n, text + f"\n{notice}" * (n in ids_with_notice))
        for n, text in enumerate(texts)
    ]
    documents = make_documents_df(spark, [*rows, (-1, notice)])
    filtered = filter_by_quality(documents).select("doc_id", "text")
    assert sorted(collect_rows(filtered)) == list(enumerate(texts))
    documents.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_corpus_sql(spark, quality_verdicts, str(tmp_path))


def test_sample_corpus_quality_results_match_reference_sql(spark, sample_dir):
    assert_native_plan(quality_verdicts(spark, sample_dir))
    assert_matches_corpus_sql(spark, quality_verdicts, sample_dir)
