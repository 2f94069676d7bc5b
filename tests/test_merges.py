"""Feed merges produce the same tables regardless of batching, replays or interruptions."""

from datetime import date

import pytest

from advancebook import cli
from advancebook.operators.enrichment import with_status
from advancebook.operators.ledger import get_new_records
from advancebook.operators.rollups import client_ids
from advancebook.plans import merges, queries
from advancebook.plans.history import RegisterHistory
from advancebook.plans.update import update_portfolio
from advancebook.schemas import (
    CLIENT_FEED,
    CLIENTS,
    DISBURSEMENT_FEED,
    DISBURSEMENTS,
    WRITEOFF_NOTICES,
)
from advancebook.sources.folder import DataFolder
from advancebook.sources.stored import create_working_copy, create_working_table
from tests.awkward import awkward_portfolio
from tests.support import (
    SimulatedStop,
    advance,
    assert_matches_sql,
    collect_unordered_rows,
    client,
    frame,
    utc_timestamp,
    get_physical_plan,
    crash_before_commit,
    create_disbursement_table,
    collect_rows,
    write_data_dir,
)


def make_batches_with_replay(spark, feed):
    """Split the edge-case feed into two batches, followed by a replay of the first."""
    records = awkward_portfolio()[feed.name]
    return [
        frame(spark, feed, batch)
        for batch in (records[::2], records[1::2], records[::2])
    ]


def test_append_is_idempotent_and_preserves_existing_files(spark, awkward_dir):
    table = create_disbursement_table(DataFolder(spark, awkward_dir).disbursements)
    initial_df = table.read()
    first_batch, second_batch, replayed_batch = make_batches_with_replay(
        spark, DISBURSEMENT_FEED
    )
    merges.append_disbursements(table, first_batch)
    for failing_table in (table, merges.get_feed_ledger(table)):
        with crash_before_commit(failing_table.path), pytest.raises(SimulatedStop):
            merges.append_disbursements(table, second_batch)
    merges.append_disbursements(table, second_batch)
    assert merges.append_disbursements(table, replayed_batch).isEmpty()
    result = merges.compute_monthly_control_totals(table.read())
    assert_matches_sql(result, queries.append_new_disbursements, awkward_dir)
    assert set(initial_df.inputFiles()) <= set(table.read().inputFiles())


def test_late_arriving_notice_does_not_overwrite_newer_notice(spark, awkward_dir):
    table = create_disbursement_table(DataFolder(spark, awkward_dir).disbursements)
    unmatched = create_working_table(spark, "unmatched")
    batches = make_batches_with_replay(spark, WRITEOFF_NOTICES)
    with crash_before_commit("unmatched"), pytest.raises(SimulatedStop):
        merges.merge_writeoff_notices(table, batches[0], unmatched)
    for notices_df in batches[1:]:
        merged_df = merges.merge_writeoff_notices(table, notices_df, unmatched)
    result = merged_df.select(*DISBURSEMENTS.columns, "notice_id")
    assert_matches_sql(result, queries.merge_writeoff_notices, awkward_dir)


def test_unmatched_notice_is_applied_once_its_disbursement_arrives(spark):
    table = create_disbursement_table(frame(spark, DISBURSEMENTS, [advance()]))
    unmatched = create_working_table(spark, "unmatched")
    early = (
        1,
        utc_timestamp("2022-04-02"),
        *advance("g2", written_off="2/4/2022", lost=40),
    )
    superseded = (
        2,
        utc_timestamp("2022-04-02"),
        *advance(written_off="2/4/2022", lost=10),
    )
    withdrawal = (3, utc_timestamp("2022-04-02"), *advance(written_off=None))
    notices_df = frame(spark, WRITEOFF_NOTICES, [early, early, superseded, withdrawal])
    merges.merge_writeoff_notices(table, notices_df, unmatched)
    assert collect_rows(unmatched.read()) == [early]

    late_disbursement = (1, utc_timestamp("2022-04-03"), *advance("G2"))
    merges.append_disbursements(
        table, frame(spark, DISBURSEMENT_FEED, [late_disbursement])
    )
    merged_df = merges.merge_writeoff_notices(table, notices_df.limit(0), unmatched)
    assert unmatched.read().isEmpty()
    assert set(
        collect_rows(merged_df.select("notice_id", "writeoff_amount", "writeoff_date"))
    ) == {
        (3, None, date(2000, 1, 1)),
        (1, 40, date(2022, 4, 2)),
    }


def test_notice_merge_rewrites_only_affected_partition_and_is_idempotent(spark):
    rows = [advance(opened=day) for day in ("1/1/2021", "1/2/2021", "undated")]
    table = create_disbursement_table(frame(spark, DISBURSEMENTS, rows))
    unmatched = create_working_table(spark, "left")
    january, february, undated = table.folders()
    notices_df = frame(
        spark,
        WRITEOFF_NOTICES,
        [(1, utc_timestamp("2022-04-02"), *rows[2][:5], rows[2][3])],
    )
    merged_df = merges.merge_writeoff_notices(table, notices_df, unmatched)
    assert collect_unordered_rows(merged_df.select("writeoff_amount")) == {
        (None,): 2,
        (100,): 1,
    }
    assert table.folders()[:2] == [
        january,
        february,
    ] and table.superseded_folders() == [undated]
    merges.merge_writeoff_notices(table, notices_df, unmatched)
    assert (table.version(), unmatched.version()) == (2, 1)


def test_notice_merge_prefilters_large_table_before_join(
    spark, as_if_large, monkeypatch
):
    join_input_counts = []
    original_spread_join = merges.spread_join

    def spread_join_spy(df, *args):
        join_input_counts.append(df.count())
        return original_spread_join(df, *args)

    monkeypatch.setattr(merges, "spread_join", spread_join_spy)
    rows = [advance(person=person_id) for person_id in range(1000)]
    rows += [
        advance(),
        advance("G2"),
        advance(opened="undated"),
        advance(opened="1/1/2021"),
    ]
    table = create_disbursement_table(frame(spark, DISBURSEMENTS, rows))
    unmatched = create_working_table(spark, "left")
    january = table.folders()[0]
    writeoffs = [
        advance("g1", lost=40),
        advance(opened="undated", lost=7),
        advance("G3", lost=1),
    ]
    notices = [
        (notice_id, utc_timestamp("2022-04-02"), *row)
        for notice_id, row in enumerate(writeoffs)
    ]
    notices_df = frame(spark, WRITEOFF_NOTICES, notices)
    merged_df = merges.merge_writeoff_notices(table, notices_df, unmatched)
    assert collect_unordered_rows(merged_df.select("writeoff_amount")) == {
        (None,): 1001,
        (40,): 2,
        (7,): 1,
    }
    assert collect_rows(unmatched.read()) == notices[2:] and january in table.folders()
    assert max(join_input_counts) == 4


def test_append_prunes_ledger_partitions_to_batch_dates(spark):
    table = create_disbursement_table(frame(spark, DISBURSEMENTS, [advance()]))
    records = [(day, utc_timestamp(f"2022-04-0{day}"), *advance()) for day in (1, 2, 3)]
    merges.append_disbursements(table, frame(spark, DISBURSEMENT_FEED, records))
    batch_df = frame(spark, DISBURSEMENT_FEED, [records[1], (9, *records[1][1:])])
    new_records_df = get_new_records(
        merges.get_feed_ledger(table), batch_df, DISBURSEMENT_FEED
    )
    assert collect_rows(new_records_df.select("feed_id")) == [(9,)]
    assert "PartitionFilters: [isnotnull(recorded_day" in get_physical_plan(
        new_records_df
    )
    assert [
        "recorded_day=2022-04-02" in file for file in new_records_df.inputFiles()
    ] == [True]


def test_client_history_is_consistent_across_batches_and_crashes(
    spark, awkward_dir, tmp_path
):
    history = RegisterHistory(spark, str(tmp_path))
    history.start(DataFolder(spark, awkward_dir).clients)
    first_batch, second_batch, replayed_batch = make_batches_with_replay(
        spark, CLIENT_FEED
    )
    history.merge(first_batch)
    with crash_before_commit("versions"), pytest.raises(SimulatedStop):
        history.merge(second_batch)
    assert_matches_sql(
        history.merge(replayed_batch), queries.client_register_history, awkward_dir
    )
    assert history.rejected.read().filter("client_id IS NULL").count() > 0


def test_late_arriving_record_turns_noop_update_into_new_version(spark, tmp_path):
    april = utc_timestamp("2022-04-01")
    may = utc_timestamp("2022-05-01")
    history = RegisterHistory(spark, str(tmp_path))
    history.start(frame(spark, CLIENTS, [client(1), client(1), client(None)]))

    def merge_and_collect(*record):
        versions_df = history.merge(frame(spark, CLIENT_FEED, [record]))
        return set(
            collect_rows(
                versions_df.select("city", "change_id", "valid_from", "valid_to")
            )
        )

    assert merge_and_collect(1, may, *client(1)) == {("LEON", None, None, None)}
    assert merge_and_collect(2, april, *client(1, city="León")) == {
        ("LEON", None, None, april),
        ("León", 2, april, may),
        ("LEON", 1, may, None),
    }


def test_incremental_upserts_match_single_upsert(spark, awkward_dir):
    table = create_working_copy(DataFolder(spark, awkward_dir).clients, "clients")
    rejected = create_working_table(spark, "rejected")
    for batch_df in make_batches_with_replay(spark, CLIENT_FEED):
        clients_df = merges.upsert_clients(table, batch_df, rejected)
    expected_df = queries.upsert_clients(spark, awkward_dir)
    assert collect_unordered_rows(
        clients_df.select(CLIENTS.columns)
    ) == collect_unordered_rows(expected_df.select(CLIENTS.columns))
    null_id_rows = {
        row for row in awkward_portfolio()[CLIENT_FEED.name] if row[2] is None
    }
    assert null_id_rows and collect_unordered_rows(rejected.read()) == dict.fromkeys(
        null_id_rows, 1
    )


def test_upsert_replaces_all_rows_with_matching_id(spark):
    table = create_working_copy(
        frame(spark, CLIENTS, [client(1), client(1), client(None)]), "clients"
    )
    changes = [client(1, city="OLD"), client(1, maternal=None), client(2)]
    feed = [
        (change_id, utc_timestamp("2022-04-02"), *row)
        for change_id, row in enumerate(changes)
    ]
    rejected = create_working_table(spark, "rejected")
    clients_df = merges.upsert_clients(table, frame(spark, CLIENT_FEED, feed), rejected)
    assert collect_unordered_rows(clients_df.select(*CLIENTS.columns, "action")) == {
        (*client(1, maternal=None), "updated"): 1,
        (*client(2), "inserted"): 1,
        (*client(None), "kept"): 1,
    }


def test_incremental_status_refresh_matches_full_recomputation(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    feed_df = data.read(DISBURSEMENT_FEED)
    statuses = create_working_table(spark, "statuses", key=["client_id"])
    merges.store_statuses(statuses, data.clients, data.disbursements)
    for batch_df in (feed_df.filter("feed_id % 2 = 0"), feed_df):
        assert not merges.refresh_statuses(statuses, batch_df).isEmpty()
    assert merges.refresh_statuses(statuses, feed_df).isEmpty()
    combined_df = data.disbursements.union(feed_df.select(DISBURSEMENTS.columns))
    assert collect_unordered_rows(statuses.read()) == collect_unordered_rows(
        with_status(client_ids(data.clients), combined_df)
    )


def test_incremental_updates_match_single_update(spark, awkward_dir, tmp_path, capsys):
    tables = awkward_portfolio()
    store_dir = str(tmp_path / "store")
    feed_names = [
        feed.name for feed in (DISBURSEMENT_FEED, WRITEOFF_NOTICES, CLIENT_FEED)
    ]
    first_batch, second_batch = (
        {name: tables[name][start::2] for name in feed_names} for start in (0, 1)
    )
    cli.main(
        ["update", write_data_dir(tmp_path / "early", tables | first_batch), store_dir]
    )
    assert "BLOQUEADO" in capsys.readouterr().out
    summary_df = update_portfolio(
        spark, write_data_dir(tmp_path / "late", second_batch), store_dir
    )
    assert_matches_sql(summary_df, queries.portfolio_update, awkward_dir, ordered=True)
