"""End-to-end test of a full rebuild from text files: crash, resume, update, query and rerun."""

from collections import defaultdict
from os.path import relpath
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from advancebook import cli
from advancebook.plans.inquiry import inquire
from advancebook.plans.queries import (
    load_warning_report,
    portfolio_inquiry,
    portfolio_rebuild,
)
from advancebook.plans.rebuild import rebuild_portfolio
from advancebook.plans.update import update_portfolio
from advancebook.reports import queries
from advancebook.reports.presets import USUAL_REQUESTS
from advancebook.reports.status import status_summary
from advancebook.schemas import CLIENTS, TABLES
from advancebook.sources.stored import StoredTable
from tests.support import (
    SimulatedStop,
    assert_matches_sql,
    collect_unordered_rows,
    get_physical_plan,
    run_sql,
    crash_before_commit,
    collect_rows,
)


def write_text_files(data_dir, target_dir):
    """Reconstruct the source text files from the raw line tables in a data directory."""
    for spec in TABLES:
        content_by_file = defaultdict(bytes)
        lines = run_sql(
            f"SELECT file_name, line FROM {spec.lines_name} ORDER BY line_no", data_dir
        )
        for file_name, line in collect_rows(lines):
            content_by_file[file_name] += (
                line if isinstance(line, bytes) else line.encode()
            ) + b"\n"
        (target_dir / spec.lines_name).mkdir(parents=True)
        for file_name, content in content_by_file.items():
            (target_dir / spec.lines_name / file_name).write_bytes(content)
    return str(target_dir)


def test_rebuild_resumes_after_crash_and_is_reproducible(
    spark, tiny_dir, tmp_path, capsys
):
    source_dir = relpath(write_text_files(tiny_dir, tmp_path / "the input"))
    output_dir = relpath(tmp_path / "the output")

    def get_table(name):
        return StoredTable(spark, f"{output_dir}/{name}")

    def snapshot_database():
        tables = (spark.table(f"book.{spec.name}") for spec in TABLES)
        return [
            collect_unordered_rows(df.drop("problems", "lending", "table_version"))
            for df in tables
        ]

    with crash_before_commit("tables/client_records"), pytest.raises(SimulatedStop):
        rebuild_portfolio(spark, source_dir, output_dir, "book", run_id="first")
    assert not spark.catalog.databaseExists("book")
    folders_before_crash = get_table("tables/disbursements").folders()

    totals_df = rebuild_portfolio(spark, source_dir, output_dir, "book", run_id="first")
    assert get_table("tables/disbursements").folders() == folders_before_crash
    assert_matches_sql(totals_df, portfolio_rebuild, tiny_dir)
    assert_matches_sql(
        get_table("reports/warning_report").read(), load_warning_report, tiny_dir
    )
    clients_df = spark.table("book.client_records").select(CLIENTS.columns)
    summary_df = status_summary(clients_df, spark.table("book.disbursements"))
    assert collect_unordered_rows(
        get_table("reports/status_summary").read()
    ) == collect_unordered_rows(summary_df)
    first_snapshot = snapshot_database()

    assert_update_matches_sql_and_is_idempotent(spark, tiny_dir, output_dir)
    assert_inquiries_use_stored_tables(spark, tiny_dir, output_dir, tmp_path)

    spark.range(1).write.saveAsTable("book.leftover", path=str(tmp_path / "leftover"))
    spark.range(1).write.saveAsTable("book.saved_by_a_user")
    cli.main(
        ["rebuild", source_dir, output_dir, "--database", "book", "--run-id", "second"]
    )
    assert "with_tax_id" in capsys.readouterr().out
    assert not spark.catalog.tableExists("book.leftover")
    assert (
        "the%20output/database" in spark.table("book.saved_by_a_user").inputFiles()[0]
    )
    assert snapshot_database() == first_snapshot
    exports = [
        file.read_text() for file in tmp_path.glob("*/exports/*/surname_uptake.csv")
    ]
    assert len(exports) == 2 and exports[0] == exports[1]
    assert_update_matches_sql_and_is_idempotent(spark, tiny_dir, output_dir)


def assert_update_matches_sql_and_is_idempotent(spark, data_dir, output_dir):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(output_dir).rglob("part-*.parquet")
        )

    cli.main(["update", data_dir, output_dir, "--database", "book"])
    ingested_count = collect_rows(
        spark.sql("SELECT count(feed_id) FROM book.disbursements")
    )
    assert ingested_count == collect_rows(
        run_sql("SELECT count(DISTINCT feed_id) FROM disbursement_feed", data_dir)
    )
    count_before_rerun = count_rows_on_disk()
    update_portfolio(spark, data_dir, output_dir, "book")
    assert count_rows_on_disk() == count_before_rerun


def assert_inquiries_use_stored_tables(spark, data_dir, output_dir, tmp_path):
    results = inquire(
        spark, output_dir, USUAL_REQUESTS, ["status_summary", "status_matrix"]
    )
    assert_matches_sql(results["lookups"], portfolio_inquiry, data_dir)
    assert "EqualTo(first_name_key,JUAN)" in get_physical_plan(results["lookups"])
    saved_search_df = queries.search_clients_exact(spark, output_dir)
    assert "EqualTo(paternal_key,LOPEZ)" in get_physical_plan(saved_search_df)
    for result_df in (results["lookups"], results["status_summary"], saved_search_df):
        assert not [
            file for file in result_df.inputFiles() if "tables/disbursements" in file
        ]
    for report in (queries.status_summary, queries.status_matrix):
        assert collect_rows(results[report.__name__]) == collect_rows(
            report(spark, output_dir)
        )

    cli_args = [
        "--equals",
        "paternal=lópez",
        "--report",
        "highest_loss_surnames",
        "-k",
        "3",
    ]
    cli.main(["inquire", output_dir, *cli_args, "--output", str(tmp_path / "answers")])
    expected_df = spark.table("book.clients_by_surname").filter(
        "paternal_key = 'LOPEZ'"
    )
    actual_df = spark.read.parquet(str(tmp_path / "answers" / "lookups"))
    assert actual_df.count() and collect_unordered_rows(
        actual_df.select("client_id")
    ) == collect_unordered_rows(expected_df.select("client_id"))
    assert (
        spark.read.parquet(str(tmp_path / "answers" / "highest_loss_surnames")).count()
        == 3
    )
