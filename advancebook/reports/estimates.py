"""Distinct counts, quantiles and frequent values for dashboards that accept approximate results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from advancebook.functions.credit import group_key
from advancebook.functions.dates import month_start
from advancebook.functions.text import fold
from advancebook.operators.enrichment import (
    ensure_opened_date,
    filter_valid_opened_date,
)
from advancebook.operators.grouping import cube_level

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% and use at most 8 KiB.
SKETCH_BITS = 14
# Limits each quantile's rank error to 1/10,000 of its group's row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def borrower_sketches(disbursements: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of borrower IDs per company and opening quarter.

    Sketches for new disbursements can be appended incrementally, even if their inputs overlap.
    """
    return (
        filter_valid_opened_date(disbursements)
        .groupBy(group_key(), trunc("opened_date", "quarter").alias("quarter_start"))
        .agg(hll_sketch_agg("person_id", SKETCH_BITS).alias("sketch"))
    )


def distinct_borrowers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct borrowers by company and quarter, with subtotals and a grand total."""
    borrower_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.cube("group_key", "quarter_start")
        .agg(cube_level("company", "quarter"), borrower_estimate.alias("borrowers"))
        .select("level", "group_key", "quarter_start", "borrowers")
    )


def amount_quantiles(disbursements: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of positive amounts per opening month."""
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        ensure_opened_date(disbursements.filter(col("amount") > 0))
        .groupBy(month_start("opened_date").alias("opened_month"))
        .agg(count("*").alias("disbursements"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def frequent_surnames(clients: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return normalized paternal surnames found in at least ``min_percent`` of client rows.

    Counts are exact: surname cardinality is low enough that partial aggregation shuffles no more
    data than a sketch would, and it avoids a single-task merge.
    """
    total_count = clients.agg(count("*")).scalar()
    return (
        clients.groupBy(fold("paternal").alias("surname"))
        .agg(count("*").alias("clients"))
        .filter(col("clients") * 100 >= total_count * min_percent)
    )
