"""Test that stored tables, scratch space and the catalog are crash-safe and preserve unrelated files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from advancebook.operators.enrichment import (
    enrich_disbursements,
    with_clean_tax_id,
    with_status,
)
from advancebook.sources import catalog, stored
from advancebook.sources.filesystem import ManagedFolder
from advancebook.sources.folder import DataFolder
from advancebook.sources.scratch import materialize, get_checkpoint_dir
from advancebook.sources.stored import StoredTable, create_working_copy
from tests.support import collect_unordered_rows, frame, collect_rows


def pairs(spark, *rows):
    return frame(spark, "id bigint, text string", rows)


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(100, numPartitions=4))
    fails_on_last_row = assert_true(col("id") < 99, "stopped midway").isNull()
    with pytest.raises(Exception, match="stopped midway"):
        table.update(lambda df: df.filter(fails_on_last_row))
    assert table.read().count() == 100
    assert table.update(lambda df: df.filter("id < 10")).count() == 10
    assert [folder[-1] for folder in table.superseded_folders()] == ["1", "2"]


def test_read_ignores_files_without_manifest(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(pairs(spark, (1, "a")))
    pairs(spark, (2, "lost")).write.parquet(str(tmp_path / "table_version=2"))
    table.append(pairs(spark, (3, "c")))
    assert sorted(collect_rows(table.read())) == [(1, "a"), (3, "c")]


def test_duplicate_write_id_skips_append_and_returns_original_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), initial=pairs(spark, (1, "a")))
    table.append(pairs(spark, (2, "b")), write_id=0)
    assert collect_rows(table.append(pairs(spark, (2, "again")), write_id=0)) == [
        (2, "b")
    ]
    assert sorted(collect_rows(StoredTable(spark, str(tmp_path)).read())) == [
        (1, "a"),
        (2, "b"),
    ]


def test_keyed_table_upserts_rows_and_compacts_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPSERT_PIECES", 3)
    table = StoredTable(spark, str(tmp_path), key=["id"])
    for step in range(5):
        table.append(pairs(spark, (0, f"step {step}"), (step + 1, "once")))
        assert len(table.folders()) <= 3
    assert sorted(collect_rows(table.read())) == [
        (0, "step 4"),
        *((n, "once") for n in range(1, 6)),
    ]


def test_append_fills_missing_columns_and_rejects_schema_mismatch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs(spark, (1, "a")))
    assert collect_rows(table.append(spark.range(1))) == [(0, None)]
    with pytest.raises(ValueError, match="no columns"):
        table.append(spark.range(1).withColumn("text", lit(5)))


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), columns="day date").read().dtypes == [
        ("day", "date")
    ]
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_partitioning_preserves_column_order_and_types(spark, tmp_path):
    rows = [(date(1, 1, 1), 1), (None, 2), (date(2021, 5, 1), 3)]
    source_df = frame(spark, "month date, id int", rows)
    written_df = StoredTable(spark, str(tmp_path), partition_by="month").replace(
        source_df
    )
    assert written_df.dtypes == source_df.dtypes and collect_unordered_rows(
        written_df
    ) == collect_unordered_rows(source_df)


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPSERT_PIECES", 3)
    table = StoredTable(spark, str(tmp_path), partition_by="day")
    rows = [(date(2022, 1, 1), -1), *((None, row_id) for row_id in range(5))]
    for write_id, row in enumerate(rows):
        assert collect_rows(
            table.append(frame(spark, "day date, id int", [row]), write_id)
        ) == [row]
        assert len(table.folders()) <= 4 and table.folders()[0].endswith(
            "=1/day=2022-01-01"
        )
    assert (
        set(collect_rows(table.read())) == set(rows)
        and table.read_partitions([None]).count() == 5
    )


def test_backfills_are_idempotent(spark, tiny_dir):
    data = DataFolder(spark, tiny_dir)
    for source_df, backfill in (
        (data.disbursements, enrich_disbursements),
        (data.companies, with_clean_tax_id),
        (data.clients, lambda clients_df: with_status(clients_df, data.disbursements)),
    ):
        table = create_working_copy(source_df, "backfill")
        first_df = table.update(backfill)
        second_df = table.update(backfill)
        assert first_df.columns == second_df.columns and collect_unordered_rows(
            first_df
        ) == collect_unordered_rows(second_df)
        assert collect_unordered_rows(
            second_df.select(source_df.columns)
        ) == collect_unordered_rows(source_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_session_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_managed_folder_cleanup_preserves_existing_directory(spark, tmp_path):
    (tmp_path / "work").mkdir()
    with ManagedFolder(spark, str(tmp_path / "work")):
        assert len(list(tmp_path.iterdir())) == 2
    assert [entry.name for entry in tmp_path.iterdir()] == ["work"]


def test_column_default_applies_to_existing_rows_and_new_inserts(spark):
    table_name = f"{catalog.get_working_database(spark)}.issuers"
    original_files = catalog.recreate_table(
        pairs(spark, (1, "a"), (None, None)), table_name
    ).inputFiles()
    for _ in range(2):
        catalog.add_text_column(spark, table_name, "kind", "it's \\ other")
    assert spark.table(table_name).inputFiles() == original_files
    spark.sql(f"INSERT INTO {table_name} (id) VALUES (2)")
    spark.sql(f"INSERT INTO {table_name} VALUES (3, 'c', 'bank')")
    kind_by_id = dict(collect_rows(spark.table(table_name).select("id", "kind")))
    assert kind_by_id == {**dict.fromkeys([1, None, 2], "it's \\ other"), 3: "bank"}


def test_reset_database_drops_tables_but_preserves_external_files(spark, tmp_path):
    database = catalog.get_working_database(spark, "reset")
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs(spark, (1, "a")))
    catalog.register_table(table, f"{database}.kept")
    catalog.recreate_table(pairs(spark, (2, "b")), f"{database}.managed")
    managed_location = catalog.get_table_location(spark, f"{database}.managed")
    assert collect_rows(spark.table(f"{database}.kept")) == [(1, "a")]
    catalog.reset_database(spark, database)
    assert spark.catalog.listTables(database) == []
    assert not Path(managed_location.removeprefix("file:")).exists()
    assert collect_rows(table.read()) == [(1, "a")]
    assert spark.catalog.currentDatabase() == "default"


def test_unowned_managed_tables_are_never_dropped(spark, tmp_path):
    spark.sql(f"CREATE DATABASE someone_elses LOCATION '{tmp_path}'")
    pairs(spark, (1, "a")).write.saveAsTable("someone_elses.precious")
    with pytest.raises(PermissionError):
        catalog.reset_database(spark, "someone_elses")
    with pytest.raises(PermissionError):
        catalog.drop_table(spark, "someone_elses.precious")
    with pytest.raises(PermissionError):
        catalog.recreate_table(pairs(spark, (2, "b")), "someone_elses.precious")
    assert spark.table("someone_elses.precious").count() == 1


def test_table_in_default_database_can_be_reloaded(spark, monkeypatch):
    def load_table(text):
        assert collect_rows(
            catalog.recreate_table(pairs(spark, (1, text)), "reloaded")
        ) == [(1, text)]
        return Path(catalog.get_table_location(spark, "reloaded").removeprefix("file:"))

    first_path = load_table("first")
    second_path = load_table("second")
    assert not first_path.exists()
    monkeypatch.setattr(catalog, "_table_folders", {})
    assert load_table("as if by a later run") != second_path and second_path.exists()
