"""Test the reports against a small portfolio with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from advancebook.functions.credit import FeeSchedule
from advancebook.identity.register import screen_incoming_clients
from advancebook.operators.enrichment import enrich_disbursements, with_status
from advancebook.operators.grouping import get_distinct_normalized_texts
from advancebook.operators.search import (
    contains,
    equals,
    filter_matching_all,
    filter_matching_words,
    starts_with,
)
from advancebook.quality.bookings import match_reversals
from advancebook.quality.notices import unmatched_notices
from advancebook.quality.profile import control_counts
from advancebook.reports import borrowers, companies, losses, status, surnames
from advancebook.reports.closes import restatements
from advancebook.schemas import (
    CLIENT_FEED,
    CLIENT_TEXTS,
    CLIENTS,
    COMPANIES,
    DISBURSEMENT_FEED,
    DISBURSEMENTS,
    WRITEOFF_NOTICES,
)
from advancebook.sources.folder import DataFolder
from tests.support import (
    advance,
    collect_unordered_rows,
    client,
    frame,
    utc_timestamp,
    collect_rows,
)

ONE_THIRD_AS_PERCENT = Decimal("33.333333")


@pytest.fixture(scope="module")
def paid(spark):
    rows = [
        advance("G1", 1, "14/05/2021", 1000, "20/08/2021", 250),
        advance("G1", 1, "15/05/2021", 500, "", 0),
        advance("G2", 2, "3/5/2021", 300, "01/09/2021", None),
        advance("G3", 3, "20/05/2022", 300, "31/02/2021", 100),
        advance("G9", 99, "01/06/2021", 200, None, None),
        advance("G1", 5, "02/06/2021", 0, "", 10),
        advance("G4", 2, "16/05/2021", 400, "", 0),
    ]
    return frame(spark, DISBURSEMENTS, rows)


@pytest.fixture(scope="module")
def clients(spark):
    # Synthetic client records.
    rows = [
        (1, "JUAN", None, "Martínez", "López", "LEON"),
        (2, "Juana", "", "MARTINEZ", "RUIZ", "León"),
        (3, "ANA", None, "RUIZ", "González", "NUEVO LEON"),
        (3, "ANA", None, "RUIZ", "González", "NUEVO LEON"),
        (4, "Maribel", None, "Pérez", "Martínez", "PUEBLA"),
        (5, "LUIS", None, "Belmarán", None, "CELAYA"),
        (None, "EVA", None, "RUIZ", "GONZALEZ", "PUEBLA"),
    ]
    return frame(spark, CLIENTS, rows)


@pytest.fixture(scope="module")
def firms(spark):
    # Synthetic companies and tax IDs.
    rows = [
        ("G1", "Activo", "Acme", '"ACM 010101 AB1"'),
        ("G2", "Inactivo", "Peñón", " PEN020202CD2"),
        ("G3", "Activo", "Acme", None),
        ("G4", "Activo", "Sur", ""),
    ]
    return frame(spark, COMPANIES, rows)


def test_enrichment_adds_writeoff_date_and_commission(paid):
    sentinel_date = date(2000, 1, 1)
    assert collect_rows(
        enrich_disbursements(paid).select("writeoff_date", "commission")
    ) == [
        (date(2021, 8, 20), 50),
        (sentinel_date, 75),
        (date(2021, 9, 1), 50),
        *[(sentinel_date, 75)] * 4,
    ]


def test_client_is_blocked_only_by_writeoff_amount(clients, paid):
    assert collect_unordered_rows(
        with_status(clients, paid).select("client_id", "status")
    ) == {
        (1, "BLOQUEADO"): 1,
        (2, "ACTIVO"): 1,
        (3, "BLOQUEADO"): 2,
        (4, "INACTIVO"): 1,
        (5, "BLOQUEADO"): 1,
        (None, "INACTIVO"): 1,
    }


def test_null_loss_percentage_ranks_lowest(clients, paid):
    lowest_df = losses.lowest_loss_disbursements(paid, k=2).select(
        "person_id", "loss_pct"
    )
    assert collect_rows(lowest_df) == [(5, None), (1, 25)]
    assert collect_rows(losses.highest_loss_disbursements(paid, clients, k=4)) == [
        *[("RUIZ", 100, 300, ONE_THIRD_AS_PERCENT)] * 2,
        ("Martínez", 250, 1000, 25),
        ("Belmarán", 10, 0, None),
    ]


def test_duplicate_clients_inflate_sums_but_not_distinct_counts(clients, paid, firms):
    assert collect_rows(losses.highest_loss_surnames(paid, clients)) == [
        ("RUIZ", 600, 200, ONE_THIRD_AS_PERCENT)
    ]
    assert collect_rows(status.status_summary(clients, paid)) == [
        ("BLOQUEADO", 3, 4, 2100, 4, 460),
        ("ACTIVO", 1, 2, 700, 0, 0),
        ("INACTIVO", 1, 0, 0, 0, 0),
    ]
    assert collect_rows(status.status_matrix(clients, paid, firms)) == [
        ("Activo", 1, "ACTIVO", 1, 1, 1, 400),
        ("Activo", 1, "BLOQUEADO", 2, 3, 5, 2100),
        ("Inactivo", 2, "ACTIVO", 1, 1, 1, 300),
    ]


def test_company_rankings_merge_years_and_names(paid, firms):
    assert collect_rows(companies.top_companies_by_disbursements(paid, firms)) == [
        ("G1", "Acme", 3)
    ]
    assert collect_rows(companies.monthly_top_companies(paid, firms)) == [
        (5, "May", "Acme", 200, 1),
        (5, "May", "Sur", 75, 2),
        (6, "June", None, 75, 1),
        (6, "June", "Acme", 75, 2),
    ]


def test_reports_use_stored_commissions(paid, firms):
    enriched_df = enrich_disbursements(
        paid, FeeSchedule(date(2022, 1, 1), Decimal(1), Decimal(10))
    )
    top_df = companies.monthly_top_companies(enriched_df, firms, n=1)
    assert collect_rows(top_df) == [(5, "May", "Acme", 12, 1), (6, "June", None, 1, 1)]
    scorecard_df = companies.company_scorecard(enriched_df, firms).filter(
        "group_key = 'G1'"
    )
    assert collect_rows(scorecard_df.select("commission", "net_result")) == [(3, -257)]
    assert (
        sum(row[2] for row in collect_rows(companies.company_month_trend(enriched_df)))
        == 16
    )


@pytest.mark.parametrize("surname", ["Martínez", "martinez"])
def test_surname_funnel_counts_writeoff_date_without_amount(clients, paid, surname):
    assert collect_rows(surnames.surname_funnel(clients, paid, surname)) == [(3, 2, 2)]


def test_surname_cohorts(clients, paid):
    surname_filters = {"paternal": "Belmaran", "maternal": "Torvedo"}
    assert collect_rows(
        surnames.either_surname_borrower_count(clients, paid, **surname_filters)
    ) == [(1,)]
    detail_df = surnames.either_surname_borrower_detail(
        clients, paid, **surname_filters
    )
    assert collect_rows(detail_df) == [(5, None, "Belmarán")]
    pair_uptake_df = surnames.surname_pair_uptake(clients, paid, "Ruiz", "GONZALEZ")
    assert collect_rows(pair_uptake_df) == [("RUIZ", "GONZALEZ", 3, 2)]
    assert surnames.surname_pair_uptake(clients, paid, "Ruiz", "Ruiz").isEmpty()
    assert sorted(collect_rows(surnames.surname_uptake(clients, paid))) == [
        ("Belmarán", 1, 1),
        ("MARTINEZ", 2, 2),
        ("Pérez", 1, 0),
        ("RUIZ", 3, 2),
    ]
    assert sorted(collect_rows(surnames.top_maternal_per_paternal(clients, paid))) == [
        ("Belmarán", None, 0, 1),
        ("Martínez", "López", 1500, 1),
        ("Pérez", "Martínez", 0, 1),
        ("RUIZ", "GONZALEZ", 600, 1),
    ]


def test_control_counts_and_credit_flags(clients, paid, firms):
    assert collect_rows(control_counts(paid, clients, firms)) == [(7, 5, 7, 6, 4)]
    expected_flags = [(1, 1, 2), (2, 0, 2), (3, 1, 1), (5, 1, 1), (99, 0, 1)]
    assert sorted(collect_rows(status.person_credit_flags(paid))) == expected_flags


def test_search_ignores_case_and_accents_and_treats_wildcards_as_literals(clients):
    assert filter_matching_all(clients, equals("city", "león")).count() == 2
    assert filter_matching_all(clients, starts_with("first_name", "juan")).count() == 2
    assert (
        filter_matching_all(
            clients, contains("city", "LEON"), equals("paternal", "ruiz")
        ).count()
        == 2
    )
    assert filter_matching_all(clients, contains("city", "L%N")).count() == 0
    matched_df = filter_matching_words(
        clients, CLIENT_TEXTS, "león, juan juan", at_least=2
    )
    assert collect_rows(matched_df.select("client_id", "matched")) == [(1, 2)]
    cities = [
        city for (city,) in collect_rows(get_distinct_normalized_texts(clients, "city"))
    ]
    assert cities == ["CELAYA", "LEON", "NUEVO LEON", "PUEBLA"]


def test_client_blocked_on_first_day_has_no_active_period(spark):
    clients_df = frame(spark, CLIENTS, [client(1)])
    disbursements_df = frame(
        spark,
        DISBURSEMENTS,
        [advance(opened="2/3/2021", written_off="2/3/2021", lost=1)],
    )
    blocked_date = date(2021, 3, 2)
    expected_history = {
        (1, "INACTIVO", None, blocked_date),
        (1, "BLOQUEADO", blocked_date, None),
    }
    assert (
        set(collect_rows(status.client_status_history(clients_df, disbursements_df)))
        == expected_history
    )
    expected_transitions = [(date(2021, 3, 1), "INACTIVO", "BLOQUEADO", 1)]
    assert (
        collect_rows(status.monthly_status_transitions(clients_df, disbursements_df))
        == expected_transitions
    )


def test_same_day_company_moves_are_ordered_by_code(spark):
    events = [
        ("B", 1),
        ("a", 2),
        ("B", 2),
        ("C", 2),
        ("D", 2),
        ("", 3),
        ("d", 4),
        ("A", 5),
    ]
    disbursements_df = frame(
        spark,
        DISBURSEMENTS,
        [advance(code, 1, f"{day}/1/2021") for code, day in events],
    )
    moves = {
        from_code + to_code
        for from_code, to_code, *_ in collect_rows(
            companies.company_moves(disbursements_df)
        )
    }
    assert moves == {"BA", "AB", "BC", "CD", "DA"}


def test_reversal_matches_latest_advance_as_of_reversal_date(spark):
    bookings = [(1, 100), (3, 100), (3, -100), (5, -100), (6, -100), (7, 100), (2, -70)]
    rows = [advance(opened=f"{day}/1/2021", amount=amount) for day, amount in bookings]
    reversals_df = match_reversals(frame(spark, DISBURSEMENTS, rows)).orderBy(
        "reversed_date"
    )
    assert collect_rows(
        reversals_df.select("amount", "days_after", "over_reversed")
    ) == [
        (70, None, True),
        (100, 0, False),
        (100, 2, False),
        (100, 3, True),
    ]


def test_reversal_matching_includes_undated_disbursements_and_reversals(spark):
    bookings = [("", 100), ("2/1/2021", -100), ("1/1/2021", 70), ("?", -70), ("", -30)]
    rows = [advance(opened=day, amount=amount) for day, amount in bookings]
    reversals_df = match_reversals(frame(spark, DISBURSEMENTS, rows)).orderBy("amount")
    assert collect_rows(
        reversals_df.select("amount", "reversed_date", "paid_date", "over_reversed")
    ) == [
        (30, None, None, True),
        (70, None, date(2021, 1, 1), False),
        (100, date(2021, 1, 2), None, False),
    ]


def test_reversal_count_equals_negative_amount_row_count(spark, awkward_dir):
    disbursements_df = DataFolder(spark, awkward_dir).disbursements
    (reversal_count,) = (
        match_reversals(disbursements_df).groupBy().sum("reversals").first()
    )
    assert reversal_count == disbursements_df.filter("amount < 0").count()


def test_vintage_curves_accumulate_dated_losses_by_age(paid):
    may_vintage_df = losses.vintage_loss_curves(paid, 4).filter(
        "vintage = DATE '2021-05-01'"
    )
    assert collect_rows(
        may_vintage_df.select("age_months", "amount", "writeoff_amount")
    ) == [(age, 2200, 250 if age >= 3 else 0) for age in range(5)]


def test_city_rollup_deduplicates_client_ids(paid, clients):
    metrics_by_group = {
        row[:3]: row[3:7]
        for row in collect_rows(losses.city_loss_rollup(paid, clients))
    }
    assert metrics_by_group["city", "LEON", None] == (2, 4, 2200, 250)
    assert metrics_by_group["city_status", "NUEVO LEON", "BLOQUEADO"] == (
        1,
        1,
        300,
        100,
    )
    assert metrics_by_group["status", None, "INACTIVO"] == (1, 0, 0, 0)
    assert metrics_by_group["total", None, None] == (5, 6, 2500, 360)


def test_fee_change_impact_splits_company_advances_at_effective_date(paid):
    assert sorted(collect_rows(companies.fee_change_impact(paid))) == [
        ("G1", 1, 2, 1, 1, 100),
        ("G2", 1, 0, 1, 0, -50),
        ("G4", 0, 1, 0, 0, 75),
        ("G9", 0, 1, 0, 0, 75),
    ]


def test_concentration_bands_rank_borrowers_by_descending_amount(paid):
    assert sorted(collect_rows(borrowers.borrower_concentration(paid, bands=2))) == [
        (1, 2, 2200, 250, Decimal("81.481481")),
        (2, 3, 500, 110, 100),
    ]


def test_retention_and_sequences_track_monthly_borrower_activity(spark):
    events = [
        (1, "1/1/2021"),
        (1, "1/2/2021"),
        (1, "5/3/2021"),
        (2, "9/1/2021"),
        (3, "2/2/2021"),
    ]
    disbursements_df = frame(
        spark,
        DISBURSEMENTS,
        [advance(person=person_id, opened=day) for person_id, day in events],
    )
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    assert sorted(collect_rows(borrowers.borrower_retention(disbursements_df))) == [
        (january, 0, 2, 2, 200),
        (january, 1, 2, 1, 100),
        (january, 2, 2, 1, 100),
        (february, 0, 1, 1, 100),
    ]
    assert sorted(
        collect_rows(
            borrowers.borrowing_sequences(disbursements_df).filter("person_id = 1")
        )
    ) == [
        (1, january, february, 2, 200, 0),
        (1, date(2021, 3, 5), date(2021, 3, 5), 1, 100, 0),
    ]


def test_unmatched_notices_are_classified_by_reason(spark):
    def make_feed_df(spec, *rows):
        return frame(
            spark,
            spec,
            [(n, utc_timestamp("2022-04-01"), *row) for n, row in enumerate(rows)],
        )

    notice_rows = [
        advance("g1"),
        advance(person=2),
        advance(amount=99),
        advance(person=3),
    ]
    unmatched_df = unmatched_notices(
        make_feed_df(WRITEOFF_NOTICES, *notice_rows),
        frame(spark, DISBURSEMENTS, [advance()]),
        make_feed_df(DISBURSEMENT_FEED, advance(person=2)),
    )
    reasons = dict(collect_rows(unmatched_df.select("notice_id", "reason")))
    assert reasons == {1: "in_feed", 2: "other_amount", 3: "no_such_advance"}


def test_screening_counts_other_client_ids_with_same_name(spark, clients, paid):
    client_fields = ("ana", "", "Ruiz", "GONZALEZ", "Nuevo León")
    rows = enumerate([(3, *client_fields), (70, *client_fields), client(71)])
    feed_df = frame(
        spark, CLIENT_FEED, [(n, utc_timestamp("2022-04-01"), *row) for n, row in rows]
    )
    screened_df = screen_incoming_clients(feed_df, clients, paid)
    assert sorted(collect_rows(screened_df)) == [
        (0, 3, 0, 0),
        (1, 70, 1, 1),
        (2, 71, 0, 0),
    ]


def test_restatements_include_only_records_booked_by_end_of_close_date(spark):
    april, may, june = close_dates = [
        date(2022, 4, 30),
        date(2022, 5, 31),
        date(2022, 6, 30),
    ]
    late_record = (
        1,
        utc_timestamp("2022-05-01"),
        *advance(opened="undated", amount=30),
    )
    notices = [
        (1, utc_timestamp("2022-04-30T23:59:59"), *advance(lost=40)),
        (2, utc_timestamp("2022-06-01"), *advance(lost=None)),
    ]
    result_df = restatements(
        frame(spark, DISBURSEMENTS, [advance(lost=5)]),
        frame(spark, DISBURSEMENT_FEED, [late_record, late_record]),
        frame(spark, WRITEOFF_NOTICES, notices),
        close_dates,
    )
    march = date(2021, 3, 1)
    assert set(collect_rows(result_df)) == {
        (april, march, 1, 100, 40, None, None),
        (may, march, 1, 100, 40, 0, 0),
        (may, None, 1, 30, 0, 30, 0),
        (june, march, 1, 100, 0, 0, -40),
        (june, None, 1, 30, 0, 0, 0),
    }


def test_rolling_window_spans_30_days(spark):
    days = ["1/1/2021", "30/1/2021", "31/1/2021", "31/01/2021"]
    disbursements_df = frame(
        spark, DISBURSEMENTS, [advance(opened=day) for day in days]
    )
    assert sorted(collect_rows(borrowers.rolling_borrowing(disbursements_df))) == [
        (1, date(2021, 1, 1), 1, 100, None),
        (1, date(2021, 1, 30), 2, 200, 29),
        (1, date(2021, 1, 31), 3, 300, 1),
    ]
