"""Test that bucketed and clustered layouts preserve rows and optimize joins and lookups."""

from os.path import relpath

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from advancebook.operators.search import equals, filter_matching_all, starts_with
from advancebook.plans.layouts import (
    PersonBucketedTables,
    client_pair_totals,
    cluster_by_text,
)
from advancebook.reports.status import status_summary
from advancebook.sources.catalog import get_working_database
from advancebook.sources.folder import DataFolder
from advancebook.sources.stored import create_working_table
from tests.awkward import HOT_PERSON
from tests.support import collect_unordered_rows, get_physical_plan, collect_rows


def collect_values_by_file(df, columns):
    """Read the given columns from each of a DataFrame's input files, in stored order."""
    paths = (file.removeprefix("file://") for file in df.inputFiles())
    return [collect_rows(pq.ParquetFile(path).read(columns)) for path in paths]


def build_layout(spark, data_dir, path, input_partitions=1):
    data = DataFolder(spark, data_dir)
    layout = PersonBucketedTables(spark, get_working_database(spark))
    input_dfs = (
        df.repartition(input_partitions) for df in (data.disbursements, data.clients)
    )
    layout.write(*input_dfs, relpath(path))
    assert len(list(path.iterdir())) == 2
    with pytest.raises(FileExistsError):
        layout.write(data.disbursements, data.clients, str(path))
    assert collect_unordered_rows(layout.disbursements) == collect_unordered_rows(
        data.disbursements
    )
    assert collect_unordered_rows(layout.clients) == collect_unordered_rows(
        data.clients
    )
    return data, layout


def test_bucketed_tables_join_without_a_shuffle(
    spark, sample_dir, tmp_path, as_if_large
):
    data, layout = build_layout(spark, sample_dir, tmp_path)
    assert "Exchange" not in get_physical_plan(layout.join())
    assert "Exchange" not in get_physical_plan(layout.per_person(client_pair_totals))
    assert len(layout.disbursements.inputFiles()) == 8
    summary_df = status_summary(layout.clients, layout.disbursements)
    assert "hashpartitioning(person_id" not in get_physical_plan(summary_df)
    assert collect_rows(summary_df) == collect_rows(
        status_summary(data.clients, data.disbursements)
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_skewed_key_is_split_across_write_and_read_tasks(
    spark, awkward_dir, tmp_path, request, size, fixed_partitions
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    data, layout = build_layout(spark, awkward_dir, tmp_path, input_partitions=16)
    file_row_counts = [
        len(rows)
        for rows in collect_values_by_file(layout.disbursements, ["person_id"])
    ]
    assert max(file_row_counts) < 0.25 * sum(file_row_counts)
    totals_df = layout.per_person(client_pair_totals)
    assert "(pooled#" in get_physical_plan(totals_df) and "Union" in get_physical_plan(
        totals_df
    )
    assert collect_unordered_rows(totals_df) == collect_unordered_rows(
        client_pair_totals(data.clients, data.disbursements)
    )
    hot_key_total = totals_df.filter(col("client_id") == HOT_PERSON).first().pairs
    counts_by_key_and_partition = collect_unordered_rows(
        layout.join().select("person_id", spark_partition_id())
    )
    hot_key_counts = [
        count
        for (person_id, _), count in counts_by_key_and_partition.items()
        if person_id == HOT_PERSON
    ]
    assert (
        sum(hot_key_counts) == hot_key_total
        and max(hot_key_counts) < 0.6 * hot_key_total
    )


@pytest.mark.parametrize("columns", [["paternal"], ["first_name", "paternal"]])
def test_clustered_files_hold_consecutive_key_ranges(spark, awkward_dir, columns):
    clients_df = DataFolder(spark, awkward_dir).clients
    clustered_df = cluster_by_text(
        create_working_table(spark, "clustered"), clients_df, columns
    )
    keys_by_file = collect_values_by_file(
        clustered_df, [f"{column}_key" for column in columns]
    )
    keys = [
        key
        for file_keys in sorted(
            keys_by_file, key=lambda file_keys: (file_keys[0], file_keys[-1])
        )
        for key in file_keys
    ]
    assert keys == sorted(keys)
    assert max(map(len, keys_by_file)) < 0.25 * len(keys)


def test_clustered_table_lookups_use_predicate_pushdown(spark, sample_dir):
    clients_df = DataFolder(spark, sample_dir).clients
    clustered_df = cluster_by_text(
        create_working_table(spark, "by_name"), clients_df, ["first_name", "paternal"]
    )
    criteria = equals("first_name", "maría"), starts_with("paternal", "Ló")
    matched_df = filter_matching_all(clustered_df, *criteria).select(clients_df.columns)
    assert (
        "EqualTo(first_name_key,MARIA), StringStartsWith(paternal_key,LO)"
        in get_physical_plan(matched_df)
    )
    assert collect_unordered_rows(matched_df) and collect_unordered_rows(
        matched_df
    ) == collect_unordered_rows(filter_matching_all(clients_df, *criteria))
