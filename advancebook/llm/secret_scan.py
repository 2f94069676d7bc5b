"""Secret scanning with a trigram inverted index.

Each rule's regex is converted to a Boolean trigram query. Intersecting the trigram postings yields
candidate documents, and the regex runs only on those. A rule with no required trigrams runs on
every document. Uses only built-in Spark functions.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from advancebook.functions.columns import evaluate_once
from advancebook.llm.corpus import (
    row_key,
    unique_column_name,
    with_rare_lookup,
    with_text,
)
from advancebook.llm.expressions import (
    let,
    coalesce_empty,
    array_cumulative_max,
    array_cumulative_sum,
)
from advancebook.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        pattern: Regex, matched left to right without overlaps.
        group: Capture group containing the secret. It must end where the match ends.
        min_length: Minimum secret length. Matches with a shorter secret are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(
    documents: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one row per lowercase ``trigram`` and document ``key``.

    The full index can be persisted and reused with any rules. For a single scan, it is much cheaper
    to index only the ``vocabulary`` of trigrams that the rules need.
    """

    def extract_vocabulary_trigrams(text: Column) -> Column:
        return F.filter(
            lit(sorted(vocabulary)).cast("array<string>"), lambda t: text.contains(t)
        )

    def extract_all_trigrams(text: Column) -> Column:
        return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))

    trigrams = let(
        lower("text"),
        extract_all_trigrams if vocabulary is None else extract_vocabulary_trigrams,
    )
    keyed_df = documents.select(row_key("text").alias("key"), "text")
    return keyed_df.select(explode(trigrams).alias("trigram"), "key")


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
    output: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``output`` with the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``.

    Offsets are in code points. Spans are sorted by start, then by rule order, and spans from
    different rules may overlap. Null or empty text yields no spans. Every row is scanned, including
    those with a null or duplicate ID. Other columns pass through, but an existing column with the
    output name is overwritten.

    Args:
        postings: Optional precomputed index of these documents from ``build_trigram_index``.
        whole_matches: Whether spans cover the full match, including a prefix such as ``token = ``,
            rather than just the secret. The minimum length always applies to the secret.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    vocabulary = set().union(*(query.trigrams() for query in queries))
    if postings is None:
        postings = build_trigram_index(documents, vocabulary)
    predicates = [_matches_query(col("trigrams"), query) for query in queries]
    index_predicates = [
        predicate for predicate, query in zip(predicates, queries) if query != MATCH_ALL
    ]
    candidates = (
        postings.filter(col("trigram").isin(sorted(vocabulary)))
        .groupBy("key")
        .agg(collect_set("trigram").alias("trigrams"))
        .filter(reduce(operator.or_, index_predicates, lit(False)))
        .select("key", array(*predicates).alias("may_match"))
    )

    def apply_rule(rule_index: int) -> Column:
        spans = _find_rule_spans(
            coalesce_empty("text"), rules[rule_index], rule_index, whole_matches
        )
        if queries[rule_index] == MATCH_ALL:
            return spans
        return when(col(output)["may_match"][rule_index], spans).otherwise(array())

    def resolve_kind(span: Column) -> Column:
        kind = lit([rule.kind for rule in rules])[span["rule"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    all_spans = transform(
        sort_array(concat(*map(apply_rule, range(len(rules))))), resolve_kind
    )
    joined_df = with_rare_lookup(documents, output, row_key("text"), candidates)
    return joined_df.withColumn(output, evaluate_once(all_spans))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret reported by ``find_secrets`` with ``placeholder``.

    Overlapping or adjacent secrets share one placeholder. Text without secrets, including null
    text, is left unchanged.
    """
    spans_col = unique_column_name(documents, "secrets")
    spans = col(spans_col)

    def redact(characters: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(running_max_ends, i - 1), lit(0))
            segment = concat(slice_text(start, span["start"]), lit(placeholder))
            return when((i == 0) | (span["start"] > start), segment)

        suffix = slice_text(array_max(running_max_ends), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    redact_args = array(split("text", "")), array(array_cumulative_max(spans["end"]))
    text = when(size(spans) > 0, zip_with(*redact_args, redact)[0]).otherwise(
        col("text")
    )
    return with_text(find_secrets(documents, rules, output=spans_col), text).drop(
        spans_col
    )


def _matches_query(trigrams: Column, query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return array_contains(trigrams, query)
    terms = [_matches_query(trigrams, term) for term in query.terms]
    return reduce(
        operator.and_ if query.needs_all else operator.or_, terms, lit(query.needs_all)
    )


def _find_rule_spans(
    text: Column, rule: SecretRule, rule_index: int, whole_matches: bool
) -> Column:
    """Return one rule's spans, deriving end offsets from cumulative match and gap lengths."""
    pattern = lit(rule.pattern)

    def build_span(matched_text: Column, end: Column) -> Column:
        start = end - length(matched_text)
        return struct(
            start.alias("start"), lit(rule_index).alias("rule"), end.alias("end")
        )

    def select_span(match_span: Column, secret: Column) -> Column:
        span = match_span if whole_matches else build_span(secret, match_span["end"])
        return when(length(secret) >= rule.min_length, span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = array_cumulative_sum(
            zip_with(gaps, matches, lambda a, b: length(a) + length(b))
        )
        secrets = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        spans = zip_with(zip_with(matches, ends, build_span), secrets, select_span)
        valid_spans = F.filter(spans, lambda span: span.isNotNull())
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)
