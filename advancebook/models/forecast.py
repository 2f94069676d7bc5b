"""Forecast each company's monthly disbursement count.

Most companies are too small to estimate their own seasonality, so the forecast is top-down. The
portfolio forecast is the same month a year earlier, scaled by the last quarter's year-over-year
growth. It is allocated to companies by their exponentially weighted recent share, with the decay
factor chosen by backtesting on the history.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, count_if, inline, lit, struct

from advancebook.functions.credit import group_key
from advancebook.functions.dates import month_start, calendar_months_between
from advancebook.operators.enrichment import filter_valid_opened_date
from advancebook.sources.scratch import materialize

MONTHS_PER_YEAR = 12
MONTHS_PER_QUARTER = 3
# Offsets are relative to the first forecast month, so historical months are negative.
HISTORY_MONTH_OFFSETS = range(-MONTHS_PER_YEAR - MONTHS_PER_QUARTER, 0)
# Candidate decay factors: a month's weight relative to the following month.
DECAY_CANDIDATES = (0.2, 0.35, 0.5, 0.65, 0.8, 1.0)
# If portfolio volume changed by more than this factor in a year, seasonality is not comparable.
MAX_GROWTH = 2.0


def forecast_company_volumes(
    disbursements: DataFrame, start: date, months: int = 3
) -> DataFrame:
    """Return ``forecast`` and ``actual`` per company and month, for up to a year from ``start``.

    Includes companies with a disbursement in the preceding year. Only ``actual`` depends on rows
    opened in or after the month of ``start``.
    """
    if not 1 <= months <= MONTHS_PER_YEAR:
        raise ValueError(f"months must be from 1 to {MONTHS_PER_YEAR}")
    counts_df = _pivot_monthly_counts(disbursements, start, months)
    totals_row = counts_df.agg(
        *(F.sum(_month_count_column(month)) for month in HISTORY_MONTH_OFFSETS)
    ).first()
    monthly_totals = {
        month: volume or 0 for month, volume in zip(HISTORY_MONTH_OFFSETS, totals_row)
    }
    share = _recent_share(
        monthly_totals, _select_best_decay(counts_df, monthly_totals), before=0
    )
    forecasts = [
        struct(
            add_months(month_start(lit(start)), month).alias("forecast_month"),
            _month_count_column(month).alias("actual"),
            (col("share") * _forecast_portfolio_volume(monthly_totals, month)).alias(
                "forecast"
            ),
        )
        for month in range(months)
    ]
    return (
        counts_df.filter(
            sum(_month_count_column(month) for month in range(-MONTHS_PER_YEAR, 0)) > 0
        )
        .withColumn("share", share)
        .select("group_key", inline(array(*forecasts)))
    )


def _pivot_monthly_counts(
    disbursements: DataFrame, start: date, months: int
) -> DataFrame:
    """Return one row per company, with a count column for each historical and forecast month."""
    month = col("month")
    return materialize(
        filter_valid_opened_date(disbursements)
        .withColumn("month", calendar_months_between(lit(start), "opened_date"))
        .filter(month.between(HISTORY_MONTH_OFFSETS.start, months - 1))
        .groupBy(group_key())
        .agg(
            *(
                count_if(month == m).alias(f"month_{m}")
                for m in range(HISTORY_MONTH_OFFSETS.start, months)
            )
        )
    )


def _month_count_column(month: int) -> Column:
    return col(f"month_{month}")


def _recent_share(
    monthly_totals: Mapping[int, int], decay: float, before: int
) -> Column:
    """Return a company's decay-weighted portfolio share over the year preceding month ``before``."""
    weights = {
        month: decay ** (before - 1 - month)
        for month in range(before - MONTHS_PER_YEAR, before)
    }
    weighted_total = sum(
        monthly_totals[month] * weight for month, weight in weights.items()
    )
    return sum(
        _month_count_column(month) * weight for month, weight in weights.items()
    ) / (weighted_total or 1.0)


def _select_best_decay(
    counts_df: DataFrame, monthly_totals: Mapping[int, int]
) -> float:
    """Select the decay that allocates last quarter's volume with the lowest absolute error."""
    shares = {
        f"share_{n}": _recent_share(monthly_totals, decay, -MONTHS_PER_QUARTER)
        for n, decay in enumerate(DECAY_CANDIDATES)
    }
    errors = [
        F.sum(
            sum(
                F.abs(_month_count_column(m) - col(share) * monthly_totals[m])
                for m in range(-MONTHS_PER_QUARTER, 0)
            )
        )
        for share in shares
    ]
    total_errors = counts_df.withColumns(shares).agg(*errors).first()
    return min(zip((round(error or 0, 3) for error in total_errors), DECAY_CANDIDATES))[
        1
    ]


def _forecast_portfolio_volume(monthly_totals: Mapping[int, int], month: int) -> float:
    last_quarter = sum(monthly_totals[m] for m in range(-MONTHS_PER_QUARTER, 0))
    prior_year_quarter = sum(
        monthly_totals[m - MONTHS_PER_YEAR] for m in range(-MONTHS_PER_QUARTER, 0)
    )
    if (
        prior_year_quarter
        and 1 / MAX_GROWTH <= last_quarter / prior_year_quarter <= MAX_GROWTH
    ):
        return (
            monthly_totals[month - MONTHS_PER_YEAR] * last_quarter / prior_year_quarter
        )
    return last_quarter / MONTHS_PER_QUARTER
