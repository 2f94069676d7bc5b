"""Test that compaction merges small files, preserves rows, and is crash-safe and idempotent."""

from datetime import date
from pathlib import Path

import pytest

from advancebook.plans import compaction
from advancebook.plans.compaction import compact_disbursements
from advancebook.schemas import DISBURSEMENTS
from advancebook.sources import filesystem
from tests.support import (
    SimulatedStop,
    advance,
    collect_unordered_rows,
    frame,
    crash_before_commit,
    create_disbursement_table,
    collect_rows,
)


@pytest.fixture
def table(spark):
    """Create a table with one file for January and four each for February and the null month."""
    opened_dates = ["1/1/2021", "1/2/2021", "undated"]
    rows = [
        advance("G", person_id, opened_dates[person_id % 3]) for person_id in range(900)
    ]
    stored_table = create_disbursement_table(frame(spark, DISBURSEMENTS, rows))
    batch_df = stored_table.read().filter("opened_text != '1/1/2021'")
    for _ in range(3):
        stored_table.append(batch_df)
    return stored_table


def list_parquet_files(table):
    return set(Path(table.path.removeprefix("file:")).rglob("part-*.parquet"))


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(table):
    original_rows = collect_unordered_rows(table.read())
    january_folder = table.folders()[0]
    with crash_before_commit(table.path), pytest.raises(SimulatedStop):
        compact_disbursements(table)
    assert collect_unordered_rows(table.read()) == original_rows
    assert set(collect_rows(compact_disbursements(table))) == {
        (date(2021, 1, 1), 1, 1),
        (date(2021, 2, 1), 4, 1),
        (None, 4, 1),
    }
    assert (
        collect_unordered_rows(table.read()) == original_rows
        and january_folder in table.folders()
    )
    compacted_files = list_parquet_files(table)
    compact_disbursements(table)
    assert len(compacted_files) == 3 and list_parquet_files(table) == compacted_files


def test_large_partition_compacts_to_multiple_files(table):
    original_rows = collect_unordered_rows(table.read())
    file_bytes = table.read_files().first().length
    report_df = compact_disbursements(table, target_bytes=int(2.8 * file_bytes))
    assert (None, 4, 2) in collect_rows(report_df) and collect_unordered_rows(
        table.read()
    ) == original_rows


def test_compaction_does_not_commit_files_with_missing_rows(table, monkeypatch):
    monkeypatch.setattr(compaction, "_dealt", lambda df, _: df.filter("person_id != 1"))
    original_folders = table.folders()
    with pytest.raises(RuntimeError, match="differ"):
        compact_disbursements(table)
    assert table.folders() == original_folders


def test_superseded_files_from_another_run_are_listed_but_not_deleted(
    table, monkeypatch
):
    monkeypatch.setattr(filesystem, "_made_here", set())
    original_files = list_parquet_files(table)
    compact_disbursements(table)
    assert (
        original_files < list_parquet_files(table)
        and len(table.superseded_folders()) == 8
    )
