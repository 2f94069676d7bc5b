"""Disbursement audit checks: duplicates, reversals, inconsistent write-offs and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from advancebook.functions.credit import (
    STANDARD_FEES,
    FeeSchedule,
    group_key,
    has_writeoff,
    writeoff_flag,
    writeoff_date_or_null,
)
from advancebook.operators.enrichment import (
    ensure_opened_date,
    filter_valid_opened_date,
)
from advancebook.operators.grouping import label_rows
from advancebook.operators.joins import prefilter_by_ids, spread_join
from advancebook.operators.sampling import sample_per_group
from advancebook.operators.sizing import materialize_if_large
from advancebook.schemas import DISBURSEMENTS, MONEY_TOTAL


def find_duplicate_disbursements(
    disbursements: DataFrame, fees: FeeSchedule = STANDARD_FEES
) -> DataFrame:
    """Find duplicates by company, person, date and amount, with excess amount and commission."""
    excess_copies = col("copies") - 1
    return (
        filter_valid_opened_date(disbursements)
        .groupBy(group_key(), "person_id", "opened_date", "amount")
        .agg(count("*").alias("copies"))
        .filter(excess_copies > 0)
        .withColumn("excess_amount", (col("amount") * excess_copies).cast(MONEY_TOTAL))
        .withColumn(
            "excess_commission",
            (fees.fee("opened_date") * excess_copies).cast(MONEY_TOTAL),
        )
    )


def match_reversals(disbursements: DataFrame) -> DataFrame:
    """Match each day's reversals of an amount to its latest payout on or before that day.

    A reversal is a negative amount that cancels an advance with the same company, person and
    absolute amount. ``over_reversed`` flags rows where cumulative reversals outnumber payouts.
    To avoid false positives, payouts without a valid date sort first, and reversals without one
    sort last and have a null ``reversed_date``.
    """
    join_keys = ["group_key", "person_id", "size"]
    amount = col("amount")
    opened_date = col("opened_date")
    keyed = disbursements.withColumns({"group_key": group_key(), "size": F.abs(amount)})
    reversal_keys = materialize_if_large(
        keyed.filter(amount < 0).select(join_keys).distinct()
    )
    candidates = prefilter_by_ids(keyed, reversal_keys.select("person_id"))
    running_window = Window.partitionBy(join_keys).orderBy(
        "is_last", opened_date.asc_nulls_first()
    )
    paid_date = F.max(when(col("payouts") > 0, opened_date)).over(running_window)
    net_payouts = F.sum(col("payouts") - col("reversals")).over(running_window)
    return (
        ensure_opened_date(
            spread_join(candidates, reversal_keys, join_keys, "left_semi")
        )
        .groupBy(
            *join_keys,
            opened_date,
            (opened_date.isNull() & (amount < 0)).alias("is_last")
        )
        .agg(
            count_if(amount > 0).alias("payouts"),
            count_if(amount < 0).alias("reversals"),
        )
        .select(
            "group_key",
            "person_id",
            col("size").alias("amount"),
            opened_date.alias("reversed_date"),
            "reversals",
            paid_date.alias("paid_date"),
            datediff(opened_date, paid_date).alias("days_after"),
            (net_payouts < 0).alias("over_reversed"),
        )
        .filter(col("reversals") > 0)
    )


def find_writeoff_inconsistencies(disbursements: DataFrame) -> DataFrame:
    """Validate write-off dates and amounts, returning one row per disbursement and ``problem``."""
    written_off_on = col("written_off_on")
    problems = {
        "amount_without_date": has_writeoff() & written_off_on.isNull(),
        "date_without_amount": written_off_on.isNotNull() & ~writeoff_flag(),
        "before_opening": written_off_on < col("opened_date"),
        "exceeds_amount": has_writeoff() & (col("writeoff_amount") > col("amount")),
    }
    with_writeoff = disbursements.filter(has_writeoff() | (col("writeoff_text") != ""))
    with_dates = ensure_opened_date(with_writeoff).withColumn(
        "written_off_on", writeoff_date_or_null()
    )
    return label_rows(with_dates, "problem", problems).select(
        *DISBURSEMENTS.columns, "problem"
    )


def draw_audit_sample(
    disbursements: DataFrame, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of ``size`` disbursements per company and write-off status.

    The sample is deterministic for the same rows and seed, regardless of order or partitioning.
    """
    strata_cols = ["group_key", "written_off"]
    detail_cols = ["person_id", "opened_text", "amount"]
    population = disbursements.select(
        group_key(), writeoff_flag().alias("written_off"), *detail_cols
    )
    stratum_sizes = population.groupBy(strata_cols).agg(
        count("*").alias("stratum_rows")
    )
    return (
        sample_per_group(population, strata_cols, size, seed)
        .join(stratum_sizes, strata_cols)
        .select(*strata_cols, "draw", "stratum_rows", *detail_cols)
    )
