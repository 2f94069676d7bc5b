"""Test benchmark contamination detection with synthetic documents and benchmark questions."""

import re

import pytest

from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.decontamination import (
    drop_contaminated_documents,
    detect_contamination,
)
from advancebook.llm.queries import benchmark_leaks
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_native_plan,
    assert_passes_columns_through,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_unordered_rows, frame, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"
TEMPLATE = "{0} walks {2} {4} and {1} runs {3} {4}, then {0} adds {5} more. Does {1} still lead?"
QUESTION = TEMPLATE.format("Tom", "Mia", 3, 5, "miles", 3)
SHORT_ITEM = "which gas do green plants take from the air"
NUMBERS = " ".join(map(str, range(20)))
BENCHMARK = [
    (1, QUESTION),
    (9, QUESTION),
    (2, SHORT_ITEM),
    (3, generate_text("passage", 50)),
    (4, NUMBERS),
    (5, "too short"),
    (6, None),
    (None, generate_text("no id", 20)),
    *((size, generate_text(f"item {size}", size)) for size in (10, 15, 16, 20)),
]


def excerpt(num_words):
    return " ".join(generate_text("passage", 50).split()[10 : 10 + num_words])


def replace_words(size, *positions):
    words = generate_text(f"item {size}", size).split()
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(words)
    )


# Case name -> (text, expected leaked item IDs, whether the items were reparameterised).
CASES = {
    "literal": (QUESTION, [1], False),
    "shouted": (QUESTION.upper().replace(" ", "!!\n"), [1], False),
    "other values": (
        TEMPLATE.format("Zoë", "Raj", "1,200", "seven", "km", "1,200"),
        [1],
        True,
    ),
    "one number split in two": (
        TEMPLATE.format("Tom", "Mia", 3, 5, "miles", 4),
        None,
        False,
    ),
    "two names merged": (TEMPLATE.format("Al", "Al", 3, 5, "miles", 3), None, False),
    "a name for a number": (
        TEMPLATE.format("Tom", "Mia", 3, "Bob", "miles", 3),
        None,
        False,
    ),
    "two items": (f"{SHORT_ITEM}? {QUESTION}", [1, 2], False),
    "long excerpt": (excerpt(13), [3], False),
    "short excerpt": (excerpt(12), None, False),
    "one word changed": (
        generate_text("passage", 50).replace(excerpt(1), "changed"),
        [3],
        False,
    ),
    "the same numbers": (NUMBERS, [4], False),
    "other numbers": (" ".join(map(str, range(50, 90))), None, False),
    "item without id": (generate_text("no id", 20), [], False),
    "at the very end": (f"{LONG_TEXT} too short {QUESTION}", [1, 5], False),
    "shorter than a window": ("Too, Short", [5], False),
    "part of a very short item": ("too long", None, False),
    "middle of 10 changed": (replace_words(10, 4), [10], False),
    "middle of 15 changed": (replace_words(15, 7), [15], False),
    "middle of 16 changed": (replace_words(16, 8), [16], False),
    "middle of 20 changed": (replace_words(20, 7), [20], False),
    "half of 16 changed": (replace_words(16, *range(8)), None, False),
}


@pytest.fixture(scope="module")
def leaks(spark):
    rows = [
        (n, f"{generate_text(n, 30)}. {text} ")
        for n, (text, *_) in enumerate(CASES.values())
    ]
    result = detect_contamination(
        make_documents_df(spark, rows), frame(spark, ITEMS_SCHEMA, BENCHMARK)
    )
    return {list(CASES)[row.doc_id]: row.leaks for row in result.collect()}


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_contamination(leaks, case):
    _, expected_ids, is_reparameterised = CASES[case]
    actual = leaks[case]
    assert (
        actual.contaminated == (expected_ids is not None) == (actual.matched_tokens > 0)
    )
    assert (actual.item_ids, actual.reparameterised) == (
        expected_ids or [],
        is_reparameterised,
    )


def test_drops_only_contaminated_rows_with_edge_case_input(spark, as_if_large):
    contaminated_rows = [(905, QUESTION), (None, QUESTION), (None, QUESTION)]
    documents = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    benchmark = with_clashing_columns(frame(spark, ITEMS_SCHEMA, BENCHMARK))
    decontaminated = drop_contaminated_documents(documents, benchmark)
    assert collect_unordered_rows(
        decontaminated.select("doc_id", "text", "source")
    ) == collect_unordered_rows(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_passes_columns_through(decontaminated)
    assert (
        drop_contaminated_documents(documents, benchmark.limit(0)).count()
        == documents.count()
    )


def test_sample_corpus_contamination_matches_substring_search(spark, sample_dir):
    def collect_normalized_texts(df):
        return {
            row[0]: " ".join(re.findall(r"\w+", row[1].lower()))
            for row in collect_rows(df)
        }

    corpus = CorpusFolder(spark, sample_dir)
    items = collect_normalized_texts(corpus.benchmark)
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in collect_normalized_texts(corpus.documents).items()
    }
    result = benchmark_leaks(spark, sample_dir)
    assert_native_plan(result)
    assert (
        any(expected.values())
        and dict(collect_rows(result.select("doc_id", "item_ids"))) == expected
    )
