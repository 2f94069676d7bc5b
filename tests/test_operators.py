"""Test the shared operators against brute-force implementations and under data skew."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import asc, col, desc, explode, expr, lit, spark_partition_id

from advancebook.operators.components import (
    connected_components,
    build_edges_by_shared_keys,
)
from advancebook.operators.grouping import sum_by_normalized_text
from advancebook.operators.joins import (
    hot_values,
    prefilter_by_ids,
    repeat_rows,
    deterministic_salt,
    spread_join,
    anti_join_aggregated,
)
from advancebook.operators.ranking import (
    with_global_row_number,
    top_n_per_group,
    with_rank,
)
from advancebook.operators.sampling import sample_per_group
from advancebook.operators.typos import find_one_edit_pairs
from tests.support import collect_unordered_rows, frame, get_physical_plan, collect_rows


def skewed_df(spark):
    """Return 30,000 rows, of which a third share one hot key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN NULL ELSE id % 1000 END")
    return spark.range(30_000, numPartitions=40).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join(spark, as_if_large, how):
    lookup_rows = [(key, "a") for key in range(0, 900, 2)] + [(4, "b"), (None, "c")]
    df = skewed_df(spark)
    lookup_df = frame(spark, "key int, label string", lookup_rows)
    assert collect_unordered_rows(
        spread_join(df, lookup_df, "key", how)
    ) == collect_unordered_rows(df.join(lookup_df, "key", how))


def test_spread_join_distributes_hot_keys_across_partitions(
    spark, as_if_large, fixed_partitions
):
    totals_df = spark.range(1000).groupBy(col("id").alias("key")).count()
    joined_df = spread_join(skewed_df(spark), totals_df, "key", "left")
    partition_sizes = Counter(
        row[0] for row in collect_rows(joined_df.select(spark_partition_id(), "count"))
    )
    assert max(partition_sizes.values()) < 0.25 * 30_000


def test_deterministic_salt_is_independent_of_row_order_within_partitions(spark):
    df = skewed_df(spark)
    ascending_rows, descending_rows = (
        collect_unordered_rows(
            df.sortWithinPartitions(order).withColumn("salt", deterministic_salt(df))
        )
        for order in (asc("key"), desc("key"))
    )
    assert ascending_rows == descending_rows


def test_spread_join_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError):
        spread_join(spark.range(1), spark.range(1), "id", "full")


def test_anti_join_is_not_pushed_below_aggregation(spark):
    unmatched_df = anti_join_aggregated(
        skewed_df(spark).groupBy("key").count(), spark.range(1, 1000).toDF("key")
    )
    plan = get_physical_plan(unmatched_df)
    assert plan.index("Join") < plan.index("HashAggregate")
    assert set(collect_rows(unmatched_df)) == {(0, 10), (None, 10_000)}


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = {"one": 1, "portion": 100_000, "many": 2_000_001}
    repeated_df = repeat_rows(
        frame(spark, "name string, times bigint", counts.items()), "times"
    )
    assert (
        dict(collect_rows(repeated_df.groupBy(repeated_df.columns).count())) == counts
    )
    partition_sizes_df = repeated_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in collect_rows(partition_sizes_df)) < 1_000_000


def test_hot_values_get_salt_buckets_proportional_to_row_count(spark):
    value = expr("CASE WHEN id < 80000 THEN -1 WHEN id < 90000 THEN -2 ELSE id END")
    assert hot_values(spark.range(200_000), value, partitions=64) == {-1: 128, -2: 16}


def test_prefilter_by_ids_broadcasts_only_small_id_sets(spark):
    df = spark.range(5_000_000)
    assert prefilter_by_ids(df, df.filter("id % 1000000 = 0")).count() == 5
    assert prefilter_by_ids(df, df.filter("id % 2 = 0")) is df


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("group", col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert set(collect_rows(top_df)) == {(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)}


def test_global_row_number_is_consecutive_across_partitions(spark, fixed_partitions):
    rng = random.Random(1)
    rows = [(rng.choice([5, rng.randrange(50)]), row_id) for row_id in range(3000)]
    numbered_df = with_global_row_number(
        frame(spark, "score int, id int", rows), [desc("score"), "id"]
    )
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert set(collect_rows(numbered_df)) == {
        (*row, n + 1, 3000) for n, row in enumerate(expected)
    }


def test_ties_share_a_rank(spark):
    df = frame(spark, "g int, v int", [(1, 9), (1, 5), (1, 5), (1, 2), (2, 2)])
    ranked = sorted(collect_rows(with_rank(df, "g", "v")))
    assert ranked == [(1, 2, 4), (1, 5, 2), (1, 5, 2), (1, 9, 1), (2, 2, 1)]


def test_sum_by_normalized_text_labels_groups_with_min_spelling(spark):
    rows = [("León", 1), ("leon", 2), ("leon", 4), ("LEON ", 8), ("", 16), (None, 32)]
    sums_df = sum_by_normalized_text(
        frame(spark, "city string, n int", rows), ["city"], {"n": "n"}
    )
    expected = {
        ("LEON", "León", 7),
        ("LEON ", "LEON ", 8),
        ("", "", 16),
        (None, None, 32),
    }
    assert set(collect_rows(sums_df)) == expected


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {
        node: component_id
        for node, component_id in labels.items()
        if node != component_id
    }


def test_connected_components_handles_long_chains_and_large_stars(
    spark, fixed_partitions
):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(300), 300)
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:]))
    edges += [(node, node + 1) for node in range(1000, 1100)]
    edges += [(2999, leaf) for leaf in range(2000, 2999)]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)
    ]
    edges += [(9000, 9000), *edges[:20]]
    actual = collect_rows(connected_components(frame(spark, "a int, b int", edges)))
    assert sorted(actual) == sorted(reference_connected_components(edges).items())


def test_shared_key_edge_count_does_not_exceed_node_count(spark):
    nodes_df = spark.range(5000).withColumn("shared", lit("same"))
    edges = collect_rows(build_edges_by_shared_keys(nodes_df, "id", ["shared"]))
    assert len(edges) <= 5000 and reference_connected_components(
        edges
    ) == dict.fromkeys(range(1, 5000), 0)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_find_one_edit_pairs_returns_each_pair_once(spark, fixed_partitions):
    texts = [
        "".join(letters) for size in range(5) for letters in product("aé𝄞", repeat=size)
    ]
    texts += ["x" * 700 + suffix for suffix in ("", "x", "y", "yz", "zy")]
    step_by_city = {"A": 1, "B": 3, None: 4}
    rows = [
        (city, text) for city, step in step_by_city.items() for text in texts[::step]
    ]
    pairs_df = find_one_edit_pairs(
        frame(spark, "city string, name string", rows), "name", ["city"]
    )
    expected = Counter(
        (city, *sorted((name, other_name)))
        for (city, name), (other_city, other_name) in combinations(rows, 2)
        if city == other_city and is_one_edit_apart(name, other_name)
    )
    assert (
        collect_unordered_rows(
            pairs_df.select("a.city", "a.name", col("b.name").alias("other"))
        )
        == expected
    )


def test_sampling_treats_duplicates_as_separate_rows(spark):
    value = explode(lit(["many"] * 14 + ["few"] * 5 + ["one"])).alias("value")
    sample = collect_rows(
        sample_per_group(spark.range(3000).select("id", value), ["id"], 5, seed=0)
    )
    assert Counter(draw for *_, draw in sample) == dict.fromkeys(range(1, 6), 3000)
    proportions = {
        name: count / len(sample)
        for name, count in Counter(row[1] for row in sample).items()
    }
    assert proportions == pytest.approx(
        {"many": 0.7, "few": 0.25, "one": 0.05}, abs=0.012
    )
    assert max(Counter(row[:2] for row in sample if row[1] == "one").values()) == 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).withColumn("group", col("id") % 4)
    sample = collect_unordered_rows(sample_per_group(df, ["group"], 3, seed=1))
    assert sample == collect_unordered_rows(
        sample_per_group(df.repartition(7), ["group"], 3, seed=1)
    )
    assert sample != collect_unordered_rows(sample_per_group(df, ["group"], 3, seed=2))
