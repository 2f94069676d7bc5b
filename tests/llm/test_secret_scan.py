"""Compare the indexed secret scan with a brute-force scan. All credentials are fake."""

import hashlib
from dataclasses import astuple

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.queries import secret_spans
from advancebook.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from advancebook.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_native_plan,
    assert_passes_columns_through,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import collect_rows

# Fake credentials and near misses.
TEXTS = [
    "😀 PassWord = 'abc123' then API_KEY:x/y+z_1 and apikey=short",
    f'token = "{"ab12" * 8}" token: token: abcdefgh',
    f"xAKIA{'A1' * 8} AKIA{'B' * 15} akia{'C' * 16} {'f' * 23} {'0' * 24}g",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} sk_live_{'y' * 16} AIza{'z' * 35}",
    f"Bearer eyJ{'h' * 8}.eyJ{'p' * 8}.{'s' * 8} at db://me:made-up@host.example",
    "-----BEGIN TEST PRIVATE KEY-----\nmade\nup\n-----END TEST PRIVATE KEY-----",
    "a secretary passes a word token",
    LONG_TEXT + " secret=made-up-too" * 5000,
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS, (0, "passwd=same-id-other-text")]
PATTERNS = [
    "ab(c|de)+f?gh",
    "(?i)x[ab][cd][ef][gh]y",
    "(abc)*de|fgh",
    "a{2,3}[^b]cde",
    r"\bab(?=c)c.",
]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def test_builds_trigram_queries_for_generic_rules():
    assign_query, access_query, hex_query = (
        build_trigram_query(rule.pattern) for rule in RULES[:3]
    )
    assert access_query == TrigramQuery(True, ("aki", "kia")) and hex_query == MATCH_ALL
    assert matches_query("my API_KEY", assign_query) and not matches_query(
        "a pass, a key and a sect", assign_query
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", [r"\p{L}abc", "[a[b]]cde", "[a-c&&b]def", "abc|d", "(abc)?"]
)
def test_ambiguous_syntax_and_optional_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize("pattern", [*PATTERNS, *(rule.pattern for rule in RULES[:6])])
@settings(deadline=None, database=None, derandomize=True, max_examples=30)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii")))
    assert matches_query(text, build_trigram_query(pattern))


@pytest.mark.parametrize("full_index", [False, True])
def test_spans_match_brute_force_scan(spark, request, full_index):
    documents_df = with_clashing_columns(make_documents_df(spark, ROWS))
    if full_index:
        request.getfixturevalue("as_if_large")
    secrets_df = find_secrets(
        documents_df, postings=build_trigram_index(documents_df) if full_index else None
    )
    rows = secrets_df.select("text", "secrets").collect()
    assert len(rows) == len(ROWS)
    for text, spans in rows:
        assert list(map(tuple, spans)) == brute_force.secrets(text, map(astuple, RULES))
    assert {span.kind for row in rows for span in row.secrets} == {
        rule.kind for rule in RULES
    }


def test_only_rules_without_trigrams_run_on_documents_pruned_by_index(spark):
    documents_df = make_documents_df(spark, [(1, "abc 77")])
    rules = [SecretRule("indexed", "abc"), SecretRule("scanned", r"\d+")]
    secrets_df = find_secrets(
        documents_df, rules, build_trigram_index(documents_df.limit(0))
    )
    assert (
        secrets_df.first().secrets
        == find_secrets(documents_df, rules[1:]).first().secrets
    )
    assert [span.kind for span in secrets_df.first().secrets] == ["scanned"]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    redacted_df = redact_secrets(with_clashing_columns(make_documents_df(spark, ROWS)))
    assert_passes_columns_through(redacted_df)
    texts = [text for (text,) in collect_rows(redacted_df.select("text"))]
    assert "😀 PassWord = '[SECRET]' then API_KEY:[SECRET] and apikey=short" in texts
    assert 'token = "[SECRET]" token: token: abcdefgh' in texts
    assert LONG_TEXT + " secret=[SECRET]" * 5000 in texts
    assert len(texts) == len(ROWS) and {row[1] for row in EDGE_CASE_ROWS} <= set(texts)
    assert not any(map(brute_force.generic_secrets, texts))


def test_digest_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake credentials; the last value is too short to match.
    text = f"😀 Token = '{'ab12' * 6}' secret=short"
    make_documents_df(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    serialized_spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert collect_rows(secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, serialized_spans)
    ]


def test_counts_and_digest_handle_unicode_homoglyphs(spark, tmp_path):
    # Fake credentials. The first keyword has a Kelvin sign in place of its k.
    text = f"to\N{KELVIN SIGN}en=abcdefg İ apikey:AKIA{'7' * 24}"
    make_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    serialized_spans = "assign:16:51,access:23:51,hex:27:51"
    assert sorted(collect_rows(secret_spans(spark, str(tmp_path)))) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_secret_spans_match_brute_force_scan_on_sample_data(spark, sample_dir):
    def summarize_secrets(text):
        spans = brute_force.generic_secrets(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = secret_spans(spark, sample_dir)
    assert_native_plan(result_df)
    documents = collect_rows(
        CorpusFolder(spark, sample_dir).documents.select("doc_id", "text")
    )
    assert sorted(collect_rows(result_df)) == [
        (doc_id, *summarize_secrets(text)) for doc_id, text in sorted(documents)
    ]
