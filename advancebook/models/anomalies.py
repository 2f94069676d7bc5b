"""Score how far each disbursement deviates from its person's and company's baselines.

The score has five components, each measured roughly in standard deviations:

* ``person_amount``, ``company_amount``: the log amount relative to their other advances; negative
  if it is below the baseline. Reversals are scored by absolute amount.
* ``burst``: more advances within a few days than the person's usual rate explains.
* ``isolation``: a much longer gap to the person's nearest advance than their usual rate explains.
* ``calendar``: a day on which the portfolio, or a weekday on which the company, rarely disburses.

Amount baselines are leave-one-out, so an extreme outlier cannot mask itself. Estimates from short
histories are shrunk towards the parent level: person towards company, company towards portfolio.
"""

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    nullif,
    pmod,
    sqrt,
    struct,
    unix_date,
    when,
)

from advancebook.functions.credit import group_key
from advancebook.functions.money import coalesce_zero
from advancebook.functions.statistics import log_amount, smoothed_mean
from advancebook.operators.enrichment import ensure_opened_date
from advancebook.operators.joins import find_hot_keys, spread_join
from advancebook.sources.scratch import materialize

ANOMALY_COMPONENTS = (
    "person_amount",
    "company_amount",
    "burst",
    "isolation",
    "calendar",
)

# Number of advances at which the observed history carries as much weight as its prior.
MEAN_PRIOR_WEIGHT = 1
VARIANCE_PRIOR_WEIGHT = 5
RATE_PRIOR_WEIGHT = 2
WEEKDAY_PRIOR_WEIGHT = 20
# Added to amounts before the log transform, so that a tiny amount cannot outscore a huge one.
SMALL_AMOUNT_THRESHOLD = 100
# Floor on a baseline's variance of log amounts: a standard deviation of about 10%.
MIN_VARIANCE = 0.01
# Days between advances: the prior used without any history, and the cap on a single gap.
TYPICAL_GAP_DAYS = 30
MAX_GAP_DAYS = 365
# A burst is counted over this many days on either side.
BURST_RADIUS_DAYS = 3

# Placeholder day for undated rows, which have no timing scores but need a non-null join key.
_MISSING_DAY_SENTINEL = -(10**9)
_MOMENT_COLUMNS = ("advances", "sizes", "squares")


def score_disbursements(disbursements: DataFrame) -> DataFrame:
    """Return each disbursement with its component scores, combined ``score`` and main ``reason``.

    Undated rows are scored on amount only.
    """
    output_columns = ["group_code", "person_id", "opened_date", "amount"]
    day = coalesce(unix_date("opened_date"), lit(_MISSING_DAY_SENTINEL))
    log_size = log_amount(F.abs("amount") + SMALL_AMOUNT_THRESHOLD)
    features_df = materialize(
        ensure_opened_date(disbursements).select(
            *output_columns,
            group_key(),
            day.alias("day"),
            _weekday(day),
            log_size.alias("size"),
        )
    )
    daily_moments = materialize(_aggregate_moments(features_df, "day"))
    portfolio = _compute_portfolio_stats(daily_moments)
    enriched_df = features_df.join(
        _build_portfolio_calendar(daily_moments, portfolio), "day", "left"
    )
    stats_by_join_key = {
        ("group_key", "weekday"): _compute_company_stats(features_df),
        ("person_id", "day"): _compute_person_stats(features_df),
    }
    hot_keys = find_hot_keys(features_df, *stats_by_join_key)
    for join_key, stats_df in stats_by_join_key.items():
        enriched_df = spread_join(enriched_df, stats_df, join_key, "left", hot=hot_keys)

    company_mean, company_variance = _leave_one_out_stats(
        "company", lit(portfolio.mean), lit(portfolio.variance)
    )
    person_mean, person_variance = _leave_one_out_stats(
        "person", company_mean, company_variance
    )
    z_scores = {
        "person_amount": (col("size") - person_mean) / sqrt(person_variance),
        "company_amount": (col("size") - company_mean) / sqrt(company_variance),
        "calendar": _calendar_anomaly_score(portfolio),
    }
    magnitudes = [
        struct(F.abs(name).alias("strength"), lit(name).alias("name"))
        for name in ANOMALY_COMPONENTS
    ]
    return enriched_df.withColumns(z_scores).select(
        *output_columns,
        *ANOMALY_COMPONENTS,
        sqrt(sum(col(name) ** 2 for name in ANOMALY_COMPONENTS)).alias("score"),
        greatest(*magnitudes)["name"].alias("reason"),
    )


def _weekday(day: Column) -> Column:
    return pmod(day, lit(7)).alias("weekday")


def _aggregate_moments(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, sum and sum of squares of the log amounts per key.

    Window functions run only on these aggregates, so the number of calendar days bounds the size
    of each person or company partition.
    """
    moments = [F.count("*"), F.sum("size"), F.sum(col("size") * col("size"))]
    return df.groupBy(*keys).agg(*moments).toDF(*keys, *_MOMENT_COLUMNS)


def _compute_portfolio_stats(daily_moments: DataFrame) -> Row:
    """Compute overall ``advances``, ``mean``, ``variance`` and typical daily share (``usual_day``)."""
    advances = greatest(F.sum("advances"), lit(1))
    mean = coalesce_zero(F.sum("sizes")) / advances
    return daily_moments.agg(
        advances.alias("advances"),
        mean.alias("mean"),
        (coalesce_zero(F.sum("squares")) / advances - mean**2).alias("variance"),
        (coalesce_zero(F.sum(col("advances") ** 2)) / advances**2).alias("usual_day"),
    ).first()


def _build_portfolio_calendar(daily_moments: DataFrame, portfolio: Row) -> DataFrame:
    """Return each calendar day's ``day_share`` and ``weekday_share`` of all advances."""
    share = col("advances") / portfolio.advances
    weekday_window = Window.partitionBy(_weekday(col("day")))
    return daily_moments.select(
        "day",
        share.alias("day_share"),
        F.sum(share).over(weekday_window).alias("weekday_share"),
    )


def _compute_company_stats(df: DataFrame) -> DataFrame:
    """Return the ``company`` moments and ``on_weekday`` advance count per company and weekday."""
    return _aggregate_moments(df, "group_key", "weekday").select(
        "group_key",
        "weekday",
        _moments_over(Window.partitionBy("group_key")).alias("company"),
        col("advances").alias("on_weekday"),
    )


def _calendar_anomaly_score(portfolio: Row) -> Column:
    """Score how rare the day is in the portfolio, adjusted for the company's weekday distribution."""
    prior_share = col("weekday_share")
    company_share = smoothed_mean(
        col("on_weekday") - 1,
        col("company.advances") - 1,
        prior_share,
        WEEKDAY_PRIOR_WEIGHT,
    )
    return _timing_z_score(
        log(portfolio.usual_day / (col("day_share") * company_share / prior_share))
    )


def _compute_person_stats(df: DataFrame) -> DataFrame:
    """Return the ``person`` moments and ``burst`` and ``isolation`` scores per person and day.

    Both scores model the person's advances as a Poisson process with a person-specific rate.
    """
    person_window = Window.partitionBy("person_id")
    ordered_window = person_window.orderBy("day")
    day = col("day")
    prev_gap = day - lag(day).over(ordered_window)
    next_gap = lead(day).over(ordered_window) - day
    burst_window = ordered_window.rangeBetween(-BURST_RADIUS_DAYS, BURST_RADIUS_DAYS)
    daily_df = (
        _aggregate_moments(df, "person_id", "day")
        .withColumn("day", nullif(day, lit(_MISSING_DAY_SENTINEL)))
        .withColumns(
            {
                "pause": least(coalesce_zero(prev_gap), lit(MAX_GAP_DAYS)),
                "nearest": least(
                    coalesce_zero(least(prev_gap, next_gap)), lit(MAX_GAP_DAYS)
                ),
                "nearby": F.sum("advances").over(burst_window) - 1,
            }
        )
    )
    num_gaps = F.sum("advances").over(person_window) - 1
    mean_gap = smoothed_mean(
        F.sum("pause").over(person_window),
        num_gaps,
        TYPICAL_GAP_DAYS,
        RATE_PRIOR_WEIGHT,
    )
    observed = col("nearby")
    expected = (2 * BURST_RADIUS_DAYS + 1) / mean_gap
    burst_llr = when(
        observed > expected, observed * log(observed / expected) - observed + expected
    )
    return daily_df.select(
        "person_id",
        coalesce(day, lit(_MISSING_DAY_SENTINEL)).alias("day"),
        _moments_over(person_window).alias("person"),
        _timing_z_score(burst_llr).alias("burst"),
        _timing_z_score(col("nearest") / greatest(mean_gap, lit(1)) - 1).alias(
            "isolation"
        ),
    )


def _moments_over(window: WindowSpec) -> Column:
    return struct(*(F.sum(name).over(window).alias(name) for name in _MOMENT_COLUMNS))


def _timing_z_score(log_likelihood_ratio: Column) -> Column:
    """Convert a log-likelihood ratio to the equivalent z-score, or 0 for undated rows."""
    z_score = sqrt(2 * greatest(log_likelihood_ratio, lit(0.0)))
    return when(col("day") != _MISSING_DAY_SENTINEL, z_score).otherwise(0.0)


def _leave_one_out_stats(
    level: str, prior_mean: Column, prior_variance: Column
) -> tuple[Column, Column]:
    """Return a level's leave-one-out mean and variance of log amounts, shrunk towards the priors."""
    moments, log_size = col(level), col("size")
    count = moments.advances - 1
    total = moments.sizes - log_size
    squared_deviations = (
        moments.squares - log_size * log_size - total * total / greatest(count, lit(1))
    )
    degrees_of_freedom = greatest(count - 1, lit(0))
    variance = smoothed_mean(
        squared_deviations, degrees_of_freedom, prior_variance, VARIANCE_PRIOR_WEIGHT
    )
    mean = smoothed_mean(total, count, prior_mean, MEAN_PRIOR_WEIGHT)
    return mean, greatest(variance, lit(MIN_VARIANCE))
