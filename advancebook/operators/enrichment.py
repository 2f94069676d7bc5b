"""Derived columns for the portfolio tables. Source columns are never modified."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from advancebook.functions.columns import evaluate_once
from advancebook.functions.credit import (
    DEFAULT_ISSUER_TYPE,
    NO_WRITEOFF_DATE,
    STANDARD_FEES,
    FeeSchedule,
    clean_tax_id,
    client_status,
    parse_writeoff_date,
)
from advancebook.functions.dates import month_start, parse_date
from advancebook.functions.money import coalesce_zero
from advancebook.operators.rollups import (
    credit_counts,
    join_borrower_aggregates,
    standing_totals,
)


def ensure_columns(rows: DataFrame, **column_types: str) -> DataFrame:
    """Add any columns missing from ``rows`` as nulls of the given types."""
    missing = [name for name in column_types if name not in rows.columns]
    return rows.select(
        "*", *(lit(None).cast(column_types[name]).alias(name) for name in missing)
    )


def with_dates(
    disbursements: DataFrame, no_writeoff: date = NO_WRITEOFF_DATE
) -> DataFrame:
    """Set ``opened_date`` (null if invalid) and ``writeoff_date`` (``no_writeoff`` if invalid)."""
    return disbursements.withColumns(
        {
            "opened_date": parse_date("opened_text"),
            "writeoff_date": parse_writeoff_date("writeoff_text", no_writeoff),
        }
    )


def with_commission(
    disbursements: DataFrame, fees: FeeSchedule = STANDARD_FEES
) -> DataFrame:
    """Set ``commission`` based on the opening date, regardless of the amount."""
    return ensure_opened_date(disbursements).withColumn(
        "commission", fees.fee("opened_date")
    )


def enrich_disbursements(
    disbursements: DataFrame, fees: FeeSchedule = STANDARD_FEES
) -> DataFrame:
    """Set ``opened_date``, ``writeoff_date`` and ``commission``."""
    return with_commission(with_dates(disbursements), fees)


def ensure_opened_date(disbursements: DataFrame) -> DataFrame:
    """Add ``opened_date`` if the column is missing."""
    if "opened_date" in disbursements.columns:
        return disbursements
    return disbursements.withColumn("opened_date", parse_date("opened_text"))


def with_opened_month(disbursements: DataFrame) -> DataFrame:
    """Set ``opened_month`` to the first day of the opening month, or null for an invalid date."""
    has_opened_date = "opened_date" in disbursements.columns
    opened_date = col("opened_date") if has_opened_date else parse_date("opened_text")
    return disbursements.withColumn("opened_month", month_start(opened_date))


def ensure_commission(disbursements: DataFrame) -> DataFrame:
    """Add ``opened_date`` and the standard ``commission`` if the columns are missing."""
    if "commission" in disbursements.columns:
        return ensure_opened_date(disbursements)
    return with_commission(disbursements)


def filter_valid_opened_date(disbursements: DataFrame) -> DataFrame:
    """Keep disbursements with a valid ``opened_date``, adding the column if it is missing."""
    if "opened_date" not in disbursements.columns:
        parsed_date = evaluate_once(parse_date("opened_text"))
        disbursements = disbursements.withColumn("opened_date", parsed_date)
    return disbursements.filter(col("opened_date").isNotNull())


def with_status(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Set each client row's ``status``: blocked after a write-off, else active after any advance."""
    base_clients = clients.drop("status")
    return join_borrower_aggregates(
        base_clients, disbursements, *credit_counts()
    ).select(
        *base_clients.columns,
        client_status("disbursements", "writeoffs").alias("status")
    )


def with_status_and_totals(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Set each client row's ``status`` and a ``lending`` struct of its ``standing_totals``."""
    base_clients = clients.drop("status", "lending")
    joined = join_borrower_aggregates(base_clients, disbursements, *standing_totals())
    totals = (
        coalesce_zero(name).alias(name)
        for name in joined.drop(*base_clients.columns).columns
    )
    status = client_status("disbursements", "writeoffs").alias("status")
    return joined.select(
        *base_clients.columns, status, struct(*totals).alias("lending")
    )


def with_clean_tax_id(companies: DataFrame) -> DataFrame:
    """Set ``tax_id_clean``."""
    return companies.withColumn("tax_id_clean", clean_tax_id("tax_id"))


def with_issuer_type(
    issuers: DataFrame, entity_type: str = DEFAULT_ISSUER_TYPE
) -> DataFrame:
    """Set ``entity_type`` on every issuer."""
    return issuers.withColumn("entity_type", lit(entity_type))
