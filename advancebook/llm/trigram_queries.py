"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The analysis walks the
syntax tree from Python's ``re`` module. It is conservative: a query can produce false positives
but never false negatives. Trigrams are lowercase.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from importlib import import_module

# Maximum number of exact strings to track for one segment of a pattern.
MAX_ALTERNATIVES = 8

_regex_parser = getattr(re, "_parser", None) or import_module("sre_parse")


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query over trigrams and subqueries: AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    terms: tuple["str | TrigramQuery", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


# The query for a pattern with no required trigrams.
MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match for ``pattern``.

    Returns ``MATCH_ALL`` for syntax that Python does not support or that Java parses differently.
    """
    has_nested_classes = re.search(r"\[[^\]]*(\[|&&)", re.sub(r"\\.", "", pattern))
    if has_nested_classes or r"\v" in pattern or r"\0" in pattern:
        return MATCH_ALL
    try:
        return _query_for_sequence(_regex_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all_of(terms: Iterable["str | TrigramQuery"]) -> TrigramQuery:
    return _combine_terms(True, [term for term in terms if term != MATCH_ALL])


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = list(terms)
    return MATCH_ALL if MATCH_ALL in terms else _combine_terms(False, terms)


def _combine_terms(needs_all: bool, terms: list) -> TrigramQuery:
    unique_terms = tuple(dict.fromkeys(terms))
    if len(unique_terms) == 1 and isinstance(unique_terms[0], TrigramQuery):
        return unique_terms[0]
    return TrigramQuery(needs_all, unique_terms)


def _query_for_strings(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _query_for_sequence(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build the query for a sequence of syntax nodes."""
    clauses, segment_strings = [], {""}
    for node in nodes:
        node_strings = _exact_strings_for_sequence([node])
        if (
            node_strings
            and len(segment_strings) * len(node_strings) <= MAX_ALTERNATIVES
        ):
            segment_strings = {
                prefix + suffix for prefix in segment_strings for suffix in node_strings
            }
            continue
        clauses.append(_query_for_strings(segment_strings))
        segment_strings = node_strings or {""}
        if not node_strings:
            clauses.append(_query_for_node(*node))
    return _all_of([*clauses, _query_for_strings(segment_strings)])


def _query_for_node(opcode, argument) -> TrigramQuery:
    if opcode.name == "SUBPATTERN":
        return _query_for_sequence(argument[-1])
    if opcode.name == "BRANCH":
        return _any_of(map(_query_for_sequence, argument[-1]))
    if opcode.name.endswith("_REPEAT") and argument[0] > 0:
        return _query_for_sequence(list(argument[-1]) * min(argument[0], 3))
    return MATCH_ALL


def _exact_strings_for_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all strings that a node sequence can match, or None if too many or unknown."""
    strings = {""}
    for node in nodes:
        suffixes = _exact_strings_for_node(*node)
        if not suffixes or len(strings) * len(suffixes) > MAX_ALTERNATIVES:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in suffixes}
    return strings


def _exact_strings_for_node(opcode, argument) -> set[str] | None:
    if opcode.name == "LITERAL":
        # Lowercasing a non-ASCII letter can depend on the surrounding characters.
        return {chr(argument).lower()} if argument < 128 else None
    if opcode.name in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if opcode.name == "SUBPATTERN":
        return _exact_strings_for_sequence(argument[-1])
    if opcode.name == "IN":
        alternatives = [[member] for member in argument]
    elif opcode.name == "BRANCH":
        alternatives = argument[-1]
    elif opcode.name.endswith("_REPEAT") and argument[1] <= MAX_ALTERNATIVES:
        alternatives = [
            list(argument[-1]) * count for count in range(argument[0], argument[1] + 1)
        ]
    else:
        return None
    string_sets = [
        _exact_strings_for_sequence(alternative) for alternative in alternatives
    ]
    return set().union(*string_sets) if all(string_sets) else None
