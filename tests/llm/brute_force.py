"""Pure-Python reference implementations of the operators, written to be easy to verify."""

import re
from collections import Counter
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""


def shingle_set(text, shingle_size=5):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + bool(words))
    }


def find_similar_pairs(shingles, threshold_pct=75):
    def are_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    return {
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if are_similar(shingles[a], shingles[b])
    }


def components(texts_by_id, shingle_size=5, threshold_pct=75):
    """Return (id, shingle count, smallest id in its connected component) for each document."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts_by_id.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in find_similar_pairs(shingles, threshold_pct):
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    ]


def compute_text_stats(text):
    """Return the quality metrics of a text, followed by whether it fails the base rules.

    The metrics count words, word characters, symbols, duplicate lines and words in repeated
    trigrams.
    """
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 50 or 100 * num_repeated > 50 * len(words),
    )


def generic_secrets(text):
    """Return (kind, start, end) for each secret assignment, access key and long hex string."""
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return secrets(text, rules, whole_matches=True)


def secrets(text, rules, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
