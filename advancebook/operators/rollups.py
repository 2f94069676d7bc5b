"""Per-key aggregates that most jobs join instead of raw rows.

Spark prunes any aggregates that the caller does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from advancebook.functions.credit import group_key, has_writeoff
from advancebook.functions.money import sum_amounts
from advancebook.operators.joins import prefilter_by_ids, spread_join


def lending_totals() -> list[Column]:
    """Return aggregate expressions for ``disbursements``, ``amount`` and ``writeoff_amount``."""
    return [
        count("*").alias("disbursements"),
        sum_amounts("amount").alias("amount"),
        sum_amounts("writeoff_amount").alias("writeoff_amount"),
    ]


def credit_counts() -> list[Column]:
    """Return the ``disbursements`` and ``writeoffs`` aggregates that determine client status."""
    return [
        count("*").alias("disbursements"),
        count_if(has_writeoff()).alias("writeoffs"),
    ]


def standing_totals() -> list[Column]:
    """Return ``lending_totals`` plus counts of ``payouts`` (positive amounts) and ``writeoffs``."""
    return [
        *lending_totals(),
        count_if(col("amount") > 0).alias("payouts"),
        count_if(has_writeoff()).alias("writeoffs"),
    ]


def aggregate_by_borrower(disbursements: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by person, aliasing the key to ``client_id`` for joins to the clients table."""
    return disbursements.groupBy(col("person_id").alias("client_id")).agg(*aggregates)


def join_borrower_aggregates(
    clients: DataFrame, disbursements: DataFrame, *aggregates: Column, how: str = "left"
) -> DataFrame:
    """Join per-borrower disbursement aggregates to client rows without fan-out."""
    prefiltered = prefilter_disbursements(clients, disbursements)
    return spread_join(
        clients, aggregate_by_borrower(prefiltered, *aggregates), "client_id", how
    )


def prefilter_disbursements(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Filter disbursements to these clients at scan time if they are few; otherwise keep all."""
    return prefilter_by_ids(
        disbursements, clients.select(col("client_id").alias("person_id"))
    )


def client_ids(clients: DataFrame) -> DataFrame:
    """Return the distinct, non-null values of ``client_id``."""
    return clients.select("client_id").filter(col("client_id").isNotNull()).distinct()


def count_rows_per_client(clients: DataFrame) -> DataFrame:
    """Count the rows per ``client_id``, including null, as ``copies``."""
    return clients.groupBy("client_id").agg(count("*").alias("copies"))


def get_blocked_clients(disbursements: DataFrame) -> DataFrame:
    """Return the ``client_id`` of each person with a write-off, with ``blocked`` set to true."""
    blocked_ids = disbursements.filter(has_writeoff()).select(
        col("person_id").alias("client_id")
    )
    return blocked_ids.distinct().withColumn("blocked", lit(True))


def get_company_names(companies: DataFrame) -> DataFrame:
    """Return the lexicographically smallest ``company_name`` for each ``group_key``."""
    companies_with_code = companies.filter(col("group_code").isNotNull())
    return companies_with_code.groupBy(group_key()).agg(
        F.min("company_name").alias("company_name")
    )
