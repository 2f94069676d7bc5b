"""Reports on the companies that pay out advances: volume, commission and borrower transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    month,
    when,
    year,
)

from advancebook.functions.columns import evaluate_once
from advancebook.functions.credit import (
    STANDARD_FEES,
    FeeSchedule,
    group_key,
    loss_percentage,
)
from advancebook.functions.dates import month_name, month_start
from advancebook.functions.money import coalesce_zero, sum_amounts, total
from advancebook.functions.text import fold
from advancebook.operators.enrichment import ensure_commission, filter_valid_opened_date
from advancebook.operators.grouping import union_all
from advancebook.operators.joins import spread_join, anti_join_aggregated
from advancebook.operators.ranking import (
    top_n_per_group,
    with_adjacent_value,
    with_rank,
)
from advancebook.operators.rollups import get_company_names, lending_totals
from advancebook.schemas import MONEY_TOTAL
from advancebook.sources.scratch import materialize


def top_companies_by_disbursements(
    disbursements: DataFrame, companies: DataFrame, k: int = 1
) -> DataFrame:
    """Return the top ``k`` registered (code, name) pairs by disbursement count."""
    disbursement_counts = disbursements.groupBy(group_key()).count()
    return (
        _join_company_register(companies, disbursement_counts)
        .withColumn("disbursements", col("count") * col("copies"))
        .orderBy(desc("disbursements"), "group_key", "name_key")
        .limit(k)
        .select("group_code", "company_name", "disbursements")
    )


def monthly_top_companies(
    disbursements: DataFrame, companies: DataFrame, n: int = 2
) -> DataFrame:
    """Return the top ``n`` company names by commission for each month of the year.

    Commission is summed across years and companies with the same name. Unregistered codes are
    ranked together under a null name; rows without a valid opening date fall under a null month.
    """
    commissions = (
        ensure_commission(disbursements)
        .groupBy("group_code", month("opened_date").alias("month_number"))
        .agg(sum_amounts("commission").alias("commission"))
        .withColumn("group_key", evaluate_once(fold("group_code")))
        .drop("group_code")
    )
    registered = _join_company_register(companies, commissions).withColumn(
        "commission", col("commission") * col("copies")
    )
    unregistered = anti_join_aggregated(
        commissions, companies.select(group_key()).distinct()
    )
    totals_by_name = (
        union_all([registered, unregistered])
        .groupBy("month_number", "name_key")
        .agg(
            F.min("company_name").alias("company_name"),
            total("commission").alias("commission"),
        )
    )
    return (
        top_n_per_group(
            totals_by_name, ["month_number"], [desc("commission"), "name_key"], n
        )
        .withColumn("month_name", month_name("month_number"))
        .select("month_number", "month_name", "company_name", "commission", "rank")
        .orderBy("month_number", "rank")
    )


def company_scorecard(disbursements: DataFrame, companies: DataFrame) -> DataFrame:
    """Compare commissions with write-offs for every company code in either input."""
    metric_cols = [
        "disbursements",
        "borrowers",
        "amount",
        "commission",
        "writeoff_amount",
    ]
    company_totals = (
        ensure_commission(disbursements)
        .groupBy(group_key())
        .agg(
            *lending_totals(),
            count_distinct("person_id").alias("borrowers"),
            sum_amounts("commission").alias("commission"),
        )
    )
    net_result = (col("commission") - col("writeoff_amount")).cast(MONEY_TOTAL)
    return (
        company_totals.join(get_company_names(companies), "group_key", "full")
        .select(
            "group_key",
            "company_name",
            *(coalesce_zero(name).alias(name) for name in metric_cols),
        )
        .withColumns({"net_result": net_result, "loss_pct": loss_percentage()})
    )


def fee_change_impact(
    disbursements: DataFrame, fees: FeeSchedule = STANDARD_FEES, days: int = 90
) -> DataFrame:
    """Compare demand and commission per company in the ``days`` before and after the fee change."""
    opened_date = col("opened_date")
    start_date = fees.changed_on - timedelta(days)
    end_date = fees.changed_on + timedelta(days - 1)
    count_before = col("before")
    count_after = col("after")
    commission_change = F.sum(count_after) * lit(fees.after) - F.sum(
        count_before
    ) * lit(fees.before)
    return (
        filter_valid_opened_date(disbursements)
        .filter(opened_date.between(start_date, end_date))
        .groupBy(group_key(), "person_id")
        .agg(
            count_if(opened_date < fees.changed_on).alias("before"),
            count_if(opened_date >= fees.changed_on).alias("after"),
        )
        .groupBy("group_key")
        .agg(
            F.sum(count_before).alias("disbursements_before"),
            F.sum(count_after).alias("disbursements_after"),
            count_if(count_before > 0).alias("borrowers_before"),
            count_if((count_before > 0) & (count_after > 0)).alias("borrowers_kept"),
            commission_change.cast(MONEY_TOTAL).alias("commission_change"),
        )
    )


def monthly_commissions(disbursements: DataFrame) -> DataFrame:
    """Sum ``commission`` by ``group_key`` and ``opened_month``, excluding invalid opening dates."""
    return (
        ensure_commission(filter_valid_opened_date(disbursements))
        .groupBy(group_key(), month_start("opened_date").alias("opened_month"))
        .agg(sum_amounts("commission").alias("commission"))
    )


def company_month_trend(disbursements: DataFrame) -> DataFrame:
    """Return monthly commission per company with prior-month, year-to-date and rank columns."""
    company_window = Window.partitionBy("group_key").orderBy("opened_month")
    ytd_window = Window.partitionBy("group_key", year("opened_month")).orderBy(
        "opened_month"
    )
    is_consecutive = lag("opened_month").over(company_window) == add_months(
        "opened_month", -1
    )
    prev_commission = coalesce_zero(
        when(is_consecutive, lag("commission").over(company_window))
    )
    monthly_totals = materialize(monthly_commissions(disbursements))
    return with_rank(monthly_totals, "opened_month", "commission").select(
        "group_key",
        "opened_month",
        "commission",
        prev_commission.alias("previous_commission"),
        F.sum("commission").over(ytd_window).cast(MONEY_TOTAL).alias("year_to_date"),
        "rank",
    )


def company_moves(disbursements: DataFrame) -> DataFrame:
    """Count transitions and distinct borrowers for each (source, destination) company pair.

    Only rows for the few borrowers with multiple company codes are sorted, by date and code.
    """
    rows_with_code = disbursements.filter(col("group_code") != "").select(
        "person_id", "opened_text", fold("group_code").alias("to_key")
    )
    code_counts = (
        rows_with_code.select("person_id", "to_key")
        .distinct()
        .groupBy("person_id")
        .count()
    )
    borrowing_events = (
        filter_valid_opened_date(
            spread_join(
                rows_with_code, code_counts.filter(col("count") > 1), "person_id"
            )
        )
        .select("person_id", "opened_date", "to_key")
        .distinct()
    )
    window_kwargs = {"group": "person_id", "period": "opened_date", "order": "to_key"}
    return (
        with_adjacent_value(
            borrowing_events, "from_key", col("to_key"), -1, **window_kwargs
        )
        .filter(col("from_key") != col("to_key"))
        .groupBy("from_key", "to_key")
        .agg(count("*").alias("moves"), count_distinct("person_id").alias("persons"))
    )


def _join_company_register(companies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join metrics on ``group_key`` to the companies, deduplicated by normalized code and name."""
    deduplicated = companies.groupBy(
        group_key(), fold("company_name").alias("name_key")
    ).agg(
        F.min("group_code").alias("group_code"),
        F.min("company_name").alias("company_name"),
        count("*").alias("copies"),
    )
    return spread_join(
        deduplicated, metrics, "group_key", keys_like=companies.select(group_key())
    )
