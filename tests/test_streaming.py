"""Test that streaming matches batch results regardless of micro-batch boundaries or crashes between writes."""

import os
import time

import pytest

from advancebook.schemas import DISBURSEMENT_FEED, DISBURSEMENTS, WRITEOFF_NOTICES
from advancebook.sources.folder import DataFolder
from advancebook.streaming import queries
from advancebook.streaming.alerts import BlockedPersonAlerts, EarlyWriteoffs
from advancebook.streaming.loading import DisbursementLoader
from advancebook.streaming.statuses import ClientStatuses
from advancebook.streaming.totals import DailyCompanyTotals, MonthlyTopCompanies
from tests.awkward import awkward_portfolio
from tests.support import (
    advance,
    assert_matches_sql,
    append_table_file,
    utc_timestamp,
    crash_before_commit,
    collect_rows,
)


@pytest.fixture
def static(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def inbox(spark, tmp_path):
    return DataFolder(spark, str(tmp_path / "inbox"))


@pytest.fixture
def job_dir(tmp_path):
    return str(tmp_path / "job")


def run_with_restarts(run_job, inbox, input_names, output_tables):
    """Write the edge-case inputs in batches, restart the job for each, and return the final result.

    For each batch after the first, simulate a crash just before the job commits to one of
    ``output_tables``, then rerun the job.
    """
    crash_points = [None, *output_tables]
    for batch_index, crash_table in enumerate(crash_points):
        for name in input_names:
            append_table_file(
                inbox.path,
                name,
                awkward_portfolio()[name][batch_index :: len(crash_points)],
            )
        if crash_table:
            with crash_before_commit(f"job/{crash_table}"), pytest.raises(
                Exception, match="Simulated"
            ):
                run_job()
        result_df = run_job()
    return result_df


def test_loader_matches_batch_after_restarts(spark, static, inbox, job_dir):
    def run_job():
        return DisbursementLoader(spark, job_dir).catch_up(
            inbox.stream_lines(DISBURSEMENTS)
        )

    result_df = run_with_restarts(
        run_job, inbox, [DISBURSEMENTS.lines_name], ["disbursements"]
    )
    assert_matches_sql(result_df, queries.stream_load_disbursements, static.path)


def test_loader_ingests_text_files_regardless_of_file_age(
    spark, inbox, job_dir, tmp_path
):
    landing_dir = tmp_path / "inbox" / DISBURSEMENTS.lines_name
    landing_dir.mkdir(parents=True)
    job = DisbursementLoader(spark, job_dir)
    assert job.catch_up(inbox.stream_lines(DISBURSEMENTS)).isEmpty()
    files = {
        "a.csv": "h\r\nG1;1;15/5/2021;10;;0\r\nG1;1;15/5/2021;10;;0\r\n",
        "b.csv": "h\n\nG1;x",
    }
    for days_old, (name, content) in zip((0, 30), files.items()):
        (landing_dir / name).write_text(content)
        os.utime(landing_dir / name, (time.time() - days_old * 86_400,) * 2)
        result_df = job.catch_up(inbox.stream_lines(DISBURSEMENTS))
    assert sorted(collect_rows(result_df)) == [
        ("a.csv", 2, 0, 0, 20, 150),
        ("b.csv", 1, 1, 1, 0, 50),
    ]


def test_daily_totals_match_batch_after_restarts(spark, static, inbox, job_dir):
    def run_job():
        return DailyCompanyTotals(spark, job_dir).catch_up(
            inbox.stream(DISBURSEMENT_FEED)
        )

    result_df = run_with_restarts(
        run_job, inbox, [DISBURSEMENT_FEED.name], ["records", "totals"]
    )
    assert_matches_sql(result_df, queries.stream_daily_company_totals, static.path)


def test_monthly_ranking_matches_batch_after_restarts(spark, static, inbox, job_dir):
    def run_job():
        job = MonthlyTopCompanies(spark, job_dir, static.companies)
        return job.catch_up(inbox.stream(DISBURSEMENT_FEED))

    result_df = run_with_restarts(
        run_job, inbox, [DISBURSEMENT_FEED.name], ["totals", "ranking"]
    )
    assert_matches_sql(result_df, queries.stream_monthly_top_companies, static.path)


def test_late_records_update_ranking_for_earlier_month(spark, static, inbox, job_dir):
    job = MonthlyTopCompanies(spark, job_dir, static.companies, n=1)
    top_companies = []
    for codes_by_record_id in ({1: "A", 2: "A", 3: "B"}, {1: "A", 4: "b", 5: "B"}):
        records = [
            (record_id, utc_timestamp("2022-04-01"), *advance(code))
            for record_id, code in codes_by_record_id.items()
        ]
        append_table_file(inbox.path, DISBURSEMENT_FEED.name, records)
        ranking_df = job.catch_up(inbox.stream(DISBURSEMENT_FEED))
        top_companies += collect_rows(ranking_df.select("group_key", "commission"))
    assert top_companies == [("A", 100), ("B", 150)]


def test_client_statuses_match_batch_after_restarts(spark, static, inbox, job_dir):
    def run_job():
        return ClientStatuses(spark, job_dir, static.clients).catch_up(
            inbox.stream(DISBURSEMENTS)
        )

    result_df = run_with_restarts(
        run_job, inbox, [DISBURSEMENTS.name], ["statuses", "statuses"]
    )
    assert_matches_sql(result_df, queries.stream_client_status, static.path)


def test_blocked_person_alerts_match_batch_after_restarts(
    spark, static, inbox, job_dir
):
    def run_job():
        job = BlockedPersonAlerts(spark, job_dir, static.disbursements)
        return job.catch_up(inbox.stream(DISBURSEMENT_FEED))

    result_df = run_with_restarts(run_job, inbox, [DISBURSEMENT_FEED.name], ["alerts"])
    assert_matches_sql(result_df, queries.stream_blocked_person_alerts, static.path)


def test_early_writeoffs_match_batch_after_restarts(spark, static, inbox, job_dir):
    def run_job():
        job = EarlyWriteoffs(spark, job_dir)
        return job.catch_up(
            job.source(*map(inbox.stream, (DISBURSEMENT_FEED, WRITEOFF_NOTICES)))
        )

    input_names = [DISBURSEMENT_FEED.name, WRITEOFF_NOTICES.name]
    result_df = run_with_restarts(run_job, inbox, input_names, ["notices", "matches"])
    assert_matches_sql(result_df, queries.stream_early_writeoffs, static.path)
    boundary_cases_df = result_df.filter("notice_id < 0").select(
        "notice_id", "days_between"
    )
    assert sorted(collect_rows(boundary_cases_df)) == [(-3, 60), (-1, 0)]


def test_running_job_processes_new_files(spark, inbox, job_dir):
    job = DailyCompanyTotals(spark, job_dir)
    booked_at = utc_timestamp("2022-04-01")
    append_table_file(inbox.path, DISBURSEMENT_FEED.name, [(1, booked_at, *advance())])
    query = job.start(inbox.stream(DISBURSEMENT_FEED), every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_table_file(
            inbox.path,
            DISBURSEMENT_FEED.name,
            [(n, booked_at, *advance()) for n in (1, 2)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result()) == [(booked_at.date(), "G1", 2, 200, 2)]
