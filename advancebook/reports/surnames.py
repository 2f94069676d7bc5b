"""Surname cohort reports: client, borrower and defaulter counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
)

from advancebook.functions.credit import has_writeoff, writeoff_date_or_null
from advancebook.functions.money import coalesce_zero, sum_amounts
from advancebook.functions.text import fold
from advancebook.operators.grouping import sum_by_normalized_text
from advancebook.operators.joins import repeat_rows, spread_join
from advancebook.operators.ranking import top_n_per_group
from advancebook.operators.rollups import (
    count_rows_per_client,
    client_ids,
    prefilter_disbursements,
    join_borrower_aggregates,
    aggregate_by_borrower,
)
from advancebook.operators.search import (
    equals,
    filter_matching_all,
    filter_matching_any,
)
from advancebook.schemas import MONEY_TOTAL


def surname_funnel(
    clients: DataFrame, disbursements: DataFrame, surname: str
) -> DataFrame:
    """Count client rows, distinct borrowers and defaulters with ``surname`` in either position.

    Unlike credit status, the funnel also treats a write-off date without an amount as a default.
    """
    cohort = filter_matching_any(
        clients, equals("paternal", surname), equals("maternal", surname)
    )
    return (
        count_rows_per_client(cohort)
        .join(
            _count_defaults_per_borrower(
                prefilter_disbursements(cohort, disbursements)
            ),
            "client_id",
            "left",
        )
        .agg(*_funnel_aggregates())
    )


def surname_funnels(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Compute the ``surname_funnel`` metrics for every normalized surname."""
    surnames = array_distinct(array(fold("paternal"), fold("maternal")))
    client_surnames = (
        clients.select("client_id", explode(surnames).alias("surname"))
        .filter(col("surname") != "")
        .groupBy("surname", "client_id")
        .agg(count("*").alias("copies"))
    )
    return (
        spread_join(
            client_surnames,
            _count_defaults_per_borrower(disbursements),
            "client_id",
            "left",
            keys_like=clients,
        )
        .groupBy("surname")
        .agg(*_funnel_aggregates())
    )


def either_surname_borrower_count(
    clients: DataFrame, disbursements: DataFrame, paternal: str, maternal: str
) -> DataFrame:
    """Count distinct borrowers matching the given paternal or maternal surname."""
    cohort = filter_matching_any(
        clients, equals("paternal", paternal), equals("maternal", maternal)
    )
    borrower_ids = (
        prefilter_disbursements(cohort, disbursements).select("person_id").distinct()
    )
    cohort_borrowers = borrower_ids.toDF("client_id").join(
        client_ids(cohort), "client_id"
    )
    return cohort_borrowers.agg(count("*").alias("borrowers"))


def either_surname_borrower_detail(
    clients: DataFrame, disbursements: DataFrame, paternal: str, maternal: str
) -> DataFrame:
    """Return client rows matching the paternal or maternal surname, once per disbursement."""
    cohort = filter_matching_any(
        clients, equals("paternal", paternal), equals("maternal", maternal)
    )
    client_surnames = cohort.select("client_id", "maternal", "paternal")
    disbursement_counts = join_borrower_aggregates(
        client_surnames, disbursements, count("*").alias("advances"), how="inner"
    )
    return repeat_rows(disbursement_counts, "advances")


def surname_pair_uptake(
    clients: DataFrame, disbursements: DataFrame, paternal: str, maternal: str
) -> DataFrame:
    """Count client rows matching both surnames, and the subset with a nonzero disbursed total."""
    cohort = filter_matching_all(
        clients, equals("paternal", paternal), equals("maternal", maternal)
    )
    client_surnames = cohort.select("client_id", "paternal", "maternal")
    return (
        join_borrower_aggregates(
            client_surnames, disbursements, sum_amounts("amount").alias("amount")
        )
        .agg(
            F.min("paternal").alias("paternal"),
            F.min("maternal").alias("maternal"),
            count("*").alias("clients"),
            count_if(col("amount") != 0).alias("borrowers"),
        )
        .filter(col("clients") > 0)
    )


def surname_uptake(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Count client rows per paternal surname, and the subset with at least one disbursement."""
    flagged_clients = join_borrower_aggregates(
        clients.select("client_id", "paternal"), disbursements, lit(1).alias("borrowed")
    )
    count_exprs = {"clients": lit(1), "borrowers": coalesce_zero("borrowed")}
    return sum_by_normalized_text(flagged_clients, ["paternal"], count_exprs).select(
        "paternal", *count_exprs
    )


def top_maternal_per_paternal(
    clients: DataFrame, disbursements: DataFrame, n: int = 1
) -> DataFrame:
    """Return the top ``n`` maternal surnames by disbursed amount for each paternal surname."""
    surname_cols = ["paternal", "maternal"]
    client_totals = join_borrower_aggregates(
        clients.select("client_id", *surname_cols),
        disbursements,
        sum_amounts("amount").alias("amount"),
    )
    pair_totals = sum_by_normalized_text(
        client_totals, surname_cols, {"amount": coalesce_zero("amount")}
    )
    return top_n_per_group(
        pair_totals, ["paternal_key"], [desc("amount"), "maternal_key"], n
    ).select(*surname_cols, col("amount").cast(MONEY_TOTAL), "rank")


def _count_defaults_per_borrower(disbursements: DataFrame) -> DataFrame:
    is_defaulted = has_writeoff() | writeoff_date_or_null().isNotNull()
    return aggregate_by_borrower(
        disbursements, count_if(is_defaulted).alias("defaults")
    )


def _funnel_aggregates() -> list[Column]:
    """Build aggregates that expect one row per client ID, with null ``defaults`` for non-borrowers."""
    return [
        coalesce_zero(F.sum("copies")).alias("clients"),
        count("defaults").alias("borrowers"),
        count_if(col("defaults") > 0).alias("written_off"),
    ]
