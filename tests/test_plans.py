"""Test the physical plans of the more expensive reports when no table can be broadcast."""

import re

import pytest

from advancebook.operators import joins
from advancebook.operators.joins import prefilter_by_ids
from advancebook.plans.queries import publish_disbursement_detail
from advancebook.reports.queries import company_moves, status_matrix
from tests.support import get_physical_plan, settings


@pytest.fixture
def samples(monkeypatch):
    """Record the DataFrames that are sampled for hot keys during a test."""
    sampled_dfs = []
    original_hot_values = joins.hot_values

    def hot_values_spy(df, *args):
        sampled_dfs.append(df)
        return original_hot_values(df, *args)

    monkeypatch.setattr(joins, "hot_values", hot_values_spy)
    return sampled_dfs


@pytest.mark.parametrize("report", [status_matrix, company_moves])
def test_report_plan_avoids_expand_and_per_person_sort_aggregate(
    spark, sample_dir, as_if_large, samples, report
):
    plan = get_physical_plan(report(spark, sample_dir))
    sort_agg_inputs = re.findall(r"\) SortAggregate\nInput \[\d+\]: (.*)", plan)
    assert not [
        cols for cols in sort_agg_inputs if "person_id" in cols or "client_id" in cols
    ]
    assert "Expand" not in plan and len(samples) == 1


def test_small_detail_table_writes_one_file_per_partition(
    spark, sample_dir, as_if_large, fixed_partitions, samples
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        detail_df = publish_disbursement_detail(spark, sample_dir)
    assert (
        len(detail_df.inputFiles())
        == detail_df.select("opened_month").distinct().count()
    )
    assert len(samples) == 1


def test_broadcast_size_estimate_accounts_for_string_id_length(spark):
    df = spark.range(10_000).selectExpr("repeat(string(id), 100) AS code")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert prefilter_by_ids(df, df.limit(20)) is df
        assert prefilter_by_ids(df, df.limit(2)).count() == 2
