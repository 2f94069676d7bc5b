"""Test that joins optimised to avoid shuffling document text match standard joins."""

import pytest
from pyspark.sql.functions import col, length, lit, struct, to_json

from advancebook.llm.corpus import (
    join_with_prefilter,
    row_key,
    with_lookup,
    with_rare_lookup,
    anti_join_keys,
)
from advancebook.operators import sieve
from advancebook.operators.sieve import KeySieve
from advancebook.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_unordered_rows, frame


@pytest.fixture(params=["broadcast", "sieve", "overfull sieve"])
def documents(request, spark, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("as_if_large")
    if request.param == "overfull sieve":
        monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    df = make_documents_df(
        spark, [*((n, f"text {n}") for n in range(400)), *EDGE_CASE_ROWS]
    )
    return df.withColumns(
        {name: lit(name) for name in ("found", "passes", "mistake", "key")}
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(200_000)
    is_member = col("id") % 10 == 0
    members = materialize(ids.filter(is_member).select(col("id").cast("int")))
    candidates = KeySieve.of(members, "id").mark(ids, "id", "passes").filter("passes")
    counts_by_membership = dict(candidates.groupBy(is_member).count().collect())
    assert (
        counts_by_membership[True] == 20_000 and counts_by_membership.get(False, 0) < 20
    )


def test_rare_lookup_matches_standard_lookup(documents):
    subset = documents.filter("doc_id % 3 = 2 or doc_id is null")
    lookup_table = subset.select(
        row_key("text").alias("key"), length("text").alias("size")
    ).distinct()
    actual, expected = (
        lookup(documents, "found", row_key("text"), lookup_table)
        for lookup in (with_rare_lookup, with_lookup)
    )
    assert collect_unordered_rows(
        actual.select(to_json(struct("*")))
    ) == collect_unordered_rows(expected.select(to_json(struct("*"))))


@pytest.mark.parametrize("ids", [[*range(0, 400, 3), 905, 905, None], []])
def test_inner_and_anti_joins_match_standard_joins(spark, documents, ids):
    join_keys = frame(spark, "doc_id bigint", [(doc_id,) for doc_id in ids])
    assert collect_unordered_rows(
        join_with_prefilter(documents, join_keys, ["doc_id"])
    ) == collect_unordered_rows(documents.join(join_keys, "doc_id"))
    unmatched = documents.join(join_keys, "doc_id", "left_anti")
    assert collect_unordered_rows(
        anti_join_keys(documents, "doc_id", join_keys)
    ) == collect_unordered_rows(unmatched)
