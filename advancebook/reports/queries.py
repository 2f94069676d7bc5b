"""Entry points that run reports and saved searches on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from advancebook.operators.grouping import get_distinct_normalized_texts
from advancebook.operators.search import filter_matching_words
from advancebook.reports import (
    borrowers,
    companies,
    estimates,
    losses,
    presets,
    status,
    surnames,
)
from advancebook.reports.closes import restatements
from advancebook.reports.lookups import search_clients
from advancebook.schemas import CLIENT_TEXTS, DISBURSEMENT_FEED, WRITEOFF_NOTICES
from advancebook.sources.folder import DataFolder
from advancebook.sources.stored import create_working_table


def lowest_loss_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the written-off disbursement with the lowest loss percentage."""
    return losses.lowest_loss_disbursements(DataFolder(spark, data_dir).disbursements)


def highest_loss_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disbursement with the highest loss percentage among registered clients."""
    data = DataFolder(spark, data_dir)
    return losses.highest_loss_disbursements(data.disbursements, data.clients)


def highest_loss_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paternal surname with the highest loss percentage."""
    data = DataFolder(spark, data_dir)
    return losses.highest_loss_surnames(data.disbursements, data.clients)


def city_loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clients, lending and losses by city and status, with subtotals."""
    data = DataFolder(spark, data_dir)
    return losses.city_loss_rollup(data.disbursements, data.clients)


def vintage_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative losses for each monthly vintage over its first year."""
    return losses.vintage_loss_curves(DataFolder(spark, data_dir).disbursements)


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening-month totals as of each close, with restatements from late-arriving data."""
    data = DataFolder(spark, data_dir)
    feeds = data.read(DISBURSEMENT_FEED), data.read(WRITEOFF_NOTICES)
    return restatements(data.disbursements, *feeds, presets.CLOSES)


def top_company_by_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company with the most disbursements."""
    data = DataFolder(spark, data_dir)
    return companies.top_companies_by_disbursements(data.disbursements, data.companies)


def monthly_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two company names by commission for each month of the year."""
    data = DataFolder(spark, data_dir)
    return companies.monthly_top_companies(data.disbursements, data.companies)


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's commissions with its write-offs."""
    data = DataFolder(spark, data_dir)
    return companies.company_scorecard(data.disbursements, data.companies)


def fee_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare company demand and commission in the 90 days before and after the fee increase."""
    return companies.fee_change_impact(DataFolder(spark, data_dir).disbursements)


def company_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly commission per company with prior-month, year-to-date and rank columns."""
    return companies.company_month_trend(DataFolder(spark, data_dir).disbursements)


def company_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrower transitions between companies."""
    return companies.company_moves(DataFolder(spark, data_dir).disbursements)


def person_credit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a write-off flag and disbursement count for each person."""
    return status.person_credit_flags(DataFolder(spark, data_dir).disbursements)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clients, disbursements and write-offs by client status."""
    data = DataFolder(spark, data_dir)
    return status.status_summary(data.clients, data.disbursements)


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lending by company status and client status."""
    data = DataFolder(spark, data_dir)
    return status.status_matrix(data.clients, data.disbursements, data.companies)


def disbursements_after_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disbursements to borrowers with a prior write-off."""
    return status.disbursements_after_block(DataFolder(spark, data_dir).disbursements)


def client_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's status history with validity intervals."""
    data = DataFolder(spark, data_dir)
    return status.client_status_history(data.clients, data.disbursements)


def monthly_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients who kept or changed their status in each month."""
    data = DataFolder(spark, data_dir)
    return status.monthly_status_transitions(data.clients, data.disbursements)


def surname_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients, borrowers and defaulters with the preset surname."""
    data = DataFolder(spark, data_dir)
    return surnames.surname_funnel(
        data.clients, data.disbursements, presets.FUNNEL_SURNAME
    )


def surname_funnel_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients, borrowers and defaulters for every surname."""
    data = DataFolder(spark, data_dir)
    return surnames.surname_funnels(data.clients, data.disbursements)


def either_surname_borrower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers matching the preset paternal or maternal surname."""
    data = DataFolder(spark, data_dir)
    return surnames.either_surname_borrower_count(
        data.clients, data.disbursements, **presets.EITHER_SURNAME
    )


def either_surname_borrower_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per disbursement for clients with the preset paternal or maternal surname."""
    data = DataFolder(spark, data_dir)
    return surnames.either_surname_borrower_detail(
        data.clients, data.disbursements, **presets.EITHER_SURNAME
    )


def surname_pair_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients and borrowers matching both preset surnames."""
    data = DataFolder(spark, data_dir)
    return surnames.surname_pair_uptake(
        data.clients, data.disbursements, **presets.BOTH_SURNAMES
    )


def top_maternal_per_paternal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top maternal surname by disbursed amount for each paternal surname."""
    data = DataFolder(spark, data_dir)
    return surnames.top_maternal_per_paternal(data.clients, data.disbursements)


def search_clients_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up clients and their status by exact match on surname, first name or city."""
    return search_clients(DataFolder(spark, data_dir), presets.EXACT_SEARCHES)


def search_clients_two_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up clients and their status by matching on two fields."""
    return search_clients(DataFolder(spark, data_dir), presets.TWO_FIELD_SEARCHES)


def search_clients_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up clients and their status by city prefix."""
    matches = search_clients(
        DataFolder(spark, data_dir), {"city": [presets.CITY_PREFIX]}
    )
    return matches.drop("search")


def search_clients_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up clients and their status by substring match on first name or city."""
    return search_clients(DataFolder(spark, data_dir), presets.CONTAINS_SEARCHES)


def search_clients_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients matching at least two of three search terms across their names and city."""
    clients = DataFolder(spark, data_dir).clients
    return filter_matching_words(
        clients, CLIENT_TEXTS, presets.SEARCH_WORDS, at_least=2
    )


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct client cities in sorted order."""
    return get_distinct_normalized_texts(DataFolder(spark, data_dir).clients, "city")


def borrower_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lending and losses by borrower percentile, largest borrowers first."""
    return borrowers.borrower_concentration(DataFolder(spark, data_dir).disbursements)


def borrower_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by month for each monthly cohort of first-time borrowers."""
    return borrowers.borrower_retention(DataFolder(spark, data_dir).disbursements)


def rolling_borrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's disbursement count and amount over a rolling 30-day window."""
    return borrowers.rolling_borrowing(DataFolder(spark, data_dir).disbursements)


def borrowing_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each borrower's disbursements with a maximum gap of 31 days."""
    return borrowers.borrowing_sequences(DataFolder(spark, data_dir).disbursements)


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers by company and quarter from stored, mergeable sketches."""
    sketches = estimates.borrower_sketches(DataFolder(spark, data_dir).disbursements)
    return estimates.distinct_borrowers(
        create_working_table(spark, "borrower_sketches").append(sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of disbursed amounts per month."""
    return estimates.amount_quantiles(DataFolder(spark, data_dir).disbursements)


def approx_frequent_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paternal surnames found in at least 1% of client rows."""
    return estimates.frequent_surnames(DataFolder(spark, data_dir).clients)
