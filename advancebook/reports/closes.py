"""Point-in-time portfolio totals as of each accounting close."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from advancebook.functions.credit import group_key
from advancebook.functions.dates import month_start, parse_date, utc_day
from advancebook.functions.money import sum_amounts
from advancebook.operators.grouping import union_all
from advancebook.operators.joins import spread_join
from advancebook.schemas import ADVANCE_KEY, DISBURSEMENTS, MONEY_TOTAL


def restatements(
    disbursements: DataFrame,
    feed: DataFrame,
    notices: DataFrame,
    close_dates: Sequence[date],
) -> DataFrame:
    """Return as-of totals per close date and opening month, with changes since the previous close.

    Each close includes feed records and notices recorded by the end of its UTC day. All closes are
    computed in a single pass by joining each advance to its latest notice as of every close date.
    """
    close_dates = sorted(set(close_dates))

    def is_known_as_of(close_date: date) -> Column:
        return coalesce(utc_day("recorded_at") <= close_date, lit(True))

    notice = struct("recorded_at", "notice_id", "writeoff_amount")
    latest_per_close = array(
        *(F.max(when(is_known_as_of(close_date), notice)) for close_date in close_dates)
    )
    keyed_notices = notices.withColumn("group_key", group_key())
    latest_notices = keyed_notices.groupBy(*ADVANCE_KEY).agg(
        latest_per_close.alias("notices")
    )

    def aggregate_as_of(close_index: int, close_date: date) -> Column:
        latest_notice = col("notices")[close_index]
        writeoff_amount = when(
            latest_notice.isNull(), col("writeoff_amount")
        ).otherwise(latest_notice.writeoff_amount)
        return struct(
            lit(close_date).alias("close_date"),
            count_if(is_known_as_of(close_date)).alias("disbursements"),
            sum_amounts(when(is_known_as_of(close_date), col("amount"))).alias(
                "amount"
            ),
            sum_amounts(when(is_known_as_of(close_date), writeoff_amount)).alias(
                "writeoff_amount"
            ),
        )

    def compute_change(column: str) -> Column:
        previous = lag(column).over(
            Window.partitionBy("opened_month").orderBy("close_date")
        )
        return (col(column) - previous).cast(MONEY_TOTAL)

    stored = disbursements.select(*DISBURSEMENTS.columns, group_key())
    incoming = feed.withColumn("group_key", group_key())
    advances = union_all([stored, incoming.distinct()])
    return (
        spread_join(
            advances,
            latest_notices,
            ADVANCE_KEY,
            "left",
            keys_like=union_all([stored, incoming]),
        )
        .groupBy(month_start(parse_date("opened_text")).alias("opened_month"))
        .agg(
            array(*(aggregate_as_of(*close) for close in enumerate(close_dates))).alias(
                "totals"
            )
        )
        .select("opened_month", inline("totals"))
        .select(
            *(
                "close_date",
                "opened_month",
                "disbursements",
                "amount",
                "writeoff_amount",
            ),
            compute_change("amount").alias("amount_change"),
            compute_change("writeoff_amount").alias("writeoff_change"),
        )
        .filter(col("disbursements") > 0)
    )
