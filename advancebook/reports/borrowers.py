"""Borrower reports: concentration, cohort retention, rolling totals and borrowing sequences.

The data is heavily skewed toward a few shared person ids. Rows are therefore pre-aggregated to one
per person and day or month before windowing, so the date range bounds each person's partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    expr,
    lag,
    unix_date,
)

from advancebook.functions.dates import month_start, calendar_months_between
from advancebook.functions.money import percentage, sum_amounts, total
from advancebook.operators.enrichment import filter_valid_opened_date
from advancebook.operators.ranking import with_global_row_number
from advancebook.operators.rollups import lending_totals
from advancebook.schemas import MONEY_TOTAL


def borrower_concentration(disbursements: DataFrame, bands: int = 100) -> DataFrame:
    """Sum lending and losses by exact quantile band of borrowers, largest borrowers first."""
    amount_aggs = [total(name).alias(name) for name in ("amount", "writeoff_amount")]
    person_totals = (
        disbursements.groupBy("person_id").agg(*lending_totals()).drop("disbursements")
    )
    band = expr(f"({bands} * position - 1) div row_count + 1").cast("int")
    running_window = Window.orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_pct = percentage(
        F.sum("amount").over(running_window), F.sum("amount").over(full_window)
    )
    return (
        with_global_row_number(person_totals, [desc("amount"), "person_id"])
        .groupBy(band.alias("band"))
        .agg(count("*").alias("persons"), *amount_aggs)
        .withColumn("cumulative_pct", cumulative_pct)
    )


def borrower_retention(disbursements: DataFrame) -> DataFrame:
    """Return active borrowers and amounts per cohort and month since the first disbursement."""
    first_month = F.min("month").over(Window.partitionBy("person_id"))
    cohort_size = F.max("borrowers").over(Window.partitionBy("cohort"))
    return (
        filter_valid_opened_date(disbursements)
        .groupBy("person_id", month_start("opened_date").alias("month"))
        .agg(sum_amounts("amount").alias("amount"))
        .withColumn("cohort", first_month)
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("months_since")
        )
        .agg(count("*").alias("borrowers"), total("amount").alias("amount"))
        .select(
            "cohort",
            "months_since",
            cohort_size.alias("cohort_size"),
            "borrowers",
            "amount",
        )
    )


def rolling_borrowing(disbursements: DataFrame, days: int = 30) -> DataFrame:
    """Compute rolling totals over the last ``days`` days for each person and borrowing date.

    Each row also includes the number of days since the person's previous borrowing date.
    """
    person_window = Window.partitionBy("person_id").orderBy("day")
    rolling_window = person_window.rangeBetween(1 - days, Window.currentRow)
    return (
        filter_valid_opened_date(disbursements)
        .groupBy("person_id", unix_date("opened_date").alias("day"))
        .agg(*lending_totals())
        .select(
            "person_id",
            date_from_unix_date("day").alias("opened_date"),
            F.sum("disbursements").over(rolling_window).alias(f"disbursements_{days}d"),
            F.sum("amount")
            .over(rolling_window)
            .cast(MONEY_TOTAL)
            .alias(f"amount_{days}d"),
            (col("day") - lag("day").over(person_window)).alias("days_since_previous"),
        )
    )


def borrowing_sequences(disbursements: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """Sessionize each person's advances into sequences, splitting on gaps over ``max_gap_days``.

    Long sequences indicate reliance on advances.
    """
    person_window = Window.partitionBy("person_id").orderBy("opened_date")
    gap_days = datediff("opened_date", lag("opened_date").over(person_window))
    return (
        filter_valid_opened_date(disbursements)
        .groupBy("person_id", "opened_date")
        .agg(*lending_totals())
        .withColumn("after_pause", gap_days > max_gap_days)
        .withColumn("sequence", count_if("after_pause").over(person_window))
        .groupBy("person_id", "sequence")
        .agg(
            F.min("opened_date").alias("first_date"),
            F.max("opened_date").alias("last_date"),
            F.sum("disbursements").alias("disbursements"),
            total("amount").alias("amount"),
            total("writeoff_amount").alias("writeoff_amount"),
        )
        .drop("sequence")
    )
