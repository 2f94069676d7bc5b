"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from advancebook.llm import shingles
from advancebook.llm.jaccard import JaccardJoin, drop_near_duplicates
from advancebook.llm.queries import near_copy_components
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    assert_passes_columns_through,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_unordered_rows, collect_rows


def make_near_duplicate_texts():
    """Return texts by ID: borderline duplicates, a transitive chain, a shared passage, short texts."""
    rng = random.Random(4)
    texts = []
    for seed in range(6):
        base_words = generate_text(seed, rng.randint(30, 120)).split()
        for _ in range(25):
            words = list(base_words)
            for _ in range(rng.randint(0, 4)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 3)] = rng.choice(
                    [[], ["x"], ["y", "z"]]
                )
            texts.append(" ".join(words))
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(f'own {n}', n)}"
        for n in range(40)
    ]
    # Sets of 3 and 4 shingles are exactly at the similarity threshold.
    texts += ["a b c d e f g", "a b c d e f g h", "A  b\nc", "a b c", "a b", "É", "é"]
    texts += ["", None, " "]
    rng.shuffle(texts)
    return {(index - 50) * 10**15: text for index, text in enumerate(texts)}


@pytest.mark.parametrize(("width", "percent", "fragments"), [(5, 75, 8), (2, 90, 1)])
def test_edges_and_connected_components_match_brute_force(
    spark, monkeypatch, as_if_large, width, percent, fragments
):
    monkeypatch.setattr(shingles, "SAMPLING_INTERVAL", 2)
    texts = make_near_duplicate_texts()
    join = JaccardJoin.of(
        make_documents_df(spark, texts.items()), width, percent, fragments
    )
    assert sorted(collect_rows(join.components())) == brute_force.components(
        texts, width, percent
    )

    shingle_sets = {
        doc_id: brute_force.shingle_set(text, width) for doc_id, text in texts.items()
    }
    canonical_ids = {
        doc_id: canonical_id for doc_id, _, canonical_id in collect_rows(join.members)
    }
    assert all(
        shingle_sets[doc_id] == shingle_sets[canonical_id]
        for doc_id, canonical_id in canonical_ids.items()
    )
    expected_pairs = brute_force.find_similar_pairs(
        {n: shingle_sets[n] for n in canonical_ids.values()}, percent
    )
    similarities = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected_pairs
    ]
    assert sorted(collect_rows(join.links())) == sorted(similarities)

    degrees = Counter(
        doc_id
        for pair in brute_force.find_similar_pairs(shingle_sets, percent)
        for doc_id in pair
    )
    assert sorted(collect_rows(join.link_counts())) == [
        (doc_id, degrees[doc_id]) for doc_id in texts
    ]


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_linked = JaccardJoin._linked

    def record_comparisons(join, pairs):
        comparison_counts.append(pairs.count())
        return original_linked(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_linked", record_comparisons)
    base_words = generate_text("base", 150).split()
    rows = [
        (n, " ".join([*base_words[: n % 150], f"w{n}", *base_words[n % 150 + 1 :]]))
        for n in range(1500)
    ]
    components = JaccardJoin.of(make_documents_df(spark, rows)).components()
    assert collect_unordered_rows(components.select("component_id")) == {(0,): 1500}
    assert sum(comparison_counts) < 20 * len(rows)


def test_keeps_one_row_per_cluster_with_edge_case_input(spark):
    near_duplicates = [
        (907, LONG_TEXT + " and more"),
        (908, generate_text("twice", 60).upper()),
    ]
    duplicate_id_rows = [
        (909, generate_text("one", 30)),
        (909, generate_text("other", 30)),
    ]
    documents = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + near_duplicates + duplicate_id_rows)
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_passes_columns_through(deduplicated)
    expected = {
        (None,): 2,
        **{(doc_id,): 1 for doc_id in (901, 902, 903, 904, 905, 906, 909)},
    }
    assert collect_unordered_rows(deduplicated.select("doc_id")) == expected


def test_sample_corpus_components_match_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(spark, near_copy_components, sample_dir)
