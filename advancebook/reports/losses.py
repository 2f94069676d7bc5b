"""Loss reports by disbursement, surname, city and vintage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, posexplode, when
from pyspark.sql.types import StringType

from advancebook.functions.credit import (
    client_status,
    has_writeoff,
    loss_date,
    loss_percentage,
)
from advancebook.functions.dates import month_start, calendar_months_between
from advancebook.functions.money import coalesce_zero, total
from advancebook.functions.text import fold
from advancebook.operators.enrichment import filter_valid_opened_date, with_dates
from advancebook.operators.grouping import cube_level, sum_by_normalized_text
from advancebook.operators.joins import spread_join
from advancebook.operators.ranking import top_n_per_group
from advancebook.operators.rollups import (
    join_borrower_aggregates,
    lending_totals,
    aggregate_by_borrower,
)
from advancebook.schemas import DISBURSEMENTS, MONEY_TOTAL


def lowest_loss_disbursements(disbursements: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` written-off disbursements with the lowest loss percentage.

    A zero amount gives a null percentage, which sorts first. Ties are broken by the source
    columns in ascending order, comparing normalized strings before raw values.
    """
    normalized_cols = [
        fold(field.name) if isinstance(field.type, StringType) else field.name
        for field in DISBURSEMENTS.fields
    ]
    lowest_losses = (
        disbursements.filter(has_writeoff())
        .select(*DISBURSEMENTS.columns, loss_percentage().alias("loss_pct"))
        .orderBy("loss_pct", *normalized_cols, *DISBURSEMENTS.columns)
        .limit(k)
    )
    return with_dates(lowest_losses).select(
        *DISBURSEMENTS.columns, "opened_date", "writeoff_date", "loss_pct"
    )


def highest_loss_disbursements(
    disbursements: DataFrame, clients: DataFrame, k: int = 1
) -> DataFrame:
    """Return the top ``k`` (disbursement, client row) pairs by loss percentage.

    Duplicate client IDs fan out the join, but at most ``k`` rows per client are needed.
    """
    client_surnames = clients.select(
        col("client_id").alias("person_id"),
        fold("paternal").alias("folded"),
        "paternal",
    )
    candidate_surnames = top_n_per_group(
        client_surnames, ["person_id"], ["folded", "paternal"], k
    )
    writeoffs = disbursements.filter(has_writeoff()).select(
        "person_id", "writeoff_amount", "amount"
    )
    return (
        spread_join(writeoffs, candidate_surnames, "person_id")
        .withColumn("loss_pct", loss_percentage())
        .orderBy(desc("loss_pct"), "folded", "writeoff_amount", "amount", "paternal")
        .limit(k)
        .select("paternal", "writeoff_amount", "amount", "loss_pct")
    )


def highest_loss_surnames(
    disbursements: DataFrame, clients: DataFrame, k: int = 1
) -> DataFrame:
    """Return the top ``k`` paternal surnames by write-offs as a share of the total disbursed."""
    amount_cols = ["amount", "writeoff_amount"]
    borrowers = join_borrower_aggregates(
        clients.select("client_id", "paternal"),
        disbursements,
        *lending_totals(),
        how="inner"
    )
    return (
        sum_by_normalized_text(
            borrowers, ["paternal"], {column: column for column in amount_cols}
        )
        .withColumns({column: col(column).cast(MONEY_TOTAL) for column in amount_cols})
        .withColumn("loss_pct", loss_percentage())
        .orderBy(desc("loss_pct"), "paternal_key")
        .limit(k)
        .select("paternal", *amount_cols, "loss_pct")
    )


def city_loss_rollup(disbursements: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate clients, lending and losses by city and status, with subtotals and a grand total.

    Each client ID is counted once, under its alphabetically first normalized city, so totals
    reconcile across levels.
    """
    client_cities = (
        clients.filter(col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.min(fold("city")).alias("city_key"))
    )
    borrower_totals = aggregate_by_borrower(
        disbursements, *lending_totals(), count_if(has_writeoff()).alias("writeoffs")
    )
    return (
        client_cities.join(borrower_totals, "client_id", "left")
        .withColumn("status", client_status("disbursements", "writeoffs"))
        .cube("city_key", "status")
        .agg(
            cube_level("city", "status"),
            count("*").alias("clients"),
            coalesce_zero(F.sum("disbursements")).alias("disbursements"),
            total("amount").alias("amount"),
            total("writeoff_amount").alias("writeoff_amount"),
        )
        .select(
            "level",
            "city_key",
            "status",
            "clients",
            "disbursements",
            "amount",
            "writeoff_amount",
            loss_percentage().alias("loss_pct"),
        )
    )


def vintage_loss_curves(
    disbursements: DataFrame, max_age_months: int = 12
) -> DataFrame:
    """Return cumulative write-offs by opening month and age in calendar months.

    Undated losses are excluded. Losses dated before the opening date are counted from age 0.
    """
    loss_age = calendar_months_between("opened_date", "loss_date")
    totals_by_age = (
        filter_valid_opened_date(disbursements)
        .withColumn("loss_date", loss_date())
        .groupBy(
            month_start("opened_date").alias("vintage"), loss_age.alias("loss_age")
        )
        .agg(*lending_totals())
    )
    cumulative_losses = [
        total(when(col("loss_age") <= age, col("writeoff_amount")))
        for age in range(max_age_months + 1)
    ]
    return (
        totals_by_age.groupBy("vintage")
        .agg(total("amount").alias("amount"), array(*cumulative_losses).alias("curve"))
        .select("*", posexplode("curve").alias("age_months", "writeoff_amount"))
        .select(
            "vintage",
            "age_months",
            "amount",
            "writeoff_amount",
            loss_percentage().alias("loss_pct"),
        )
    )
