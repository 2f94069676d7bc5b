"""Loss provisions: the remaining expected loss on each company's open advances."""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, floor, get, least, lit, when

from advancebook.functions.credit import group_key, loss_date, writeoff_flag
from advancebook.functions.dates import month_start
from advancebook.functions.money import coalesce_zero, sum_amounts
from advancebook.models.risk import RiskModel
from advancebook.models.severity import SeverityModel
from advancebook.operators.enrichment import filter_valid_opened_date
from advancebook.operators.rollups import lending_totals
from advancebook.operators.sizing import materialize_if_large
from advancebook.schemas import MONEY

# An advance's age at the time of loss is capped at this value.
MAX_LOSS_AGE_WEEKS = 156


@dataclass(frozen=True)
class LossTiming:
    """Loss timing curve: the share of losses that occur at or after each age, in whole weeks."""

    still_to_come: tuple[float, ...]

    @classmethod
    def train(cls, disbursements: DataFrame) -> "LossTiming":
        """Fit on the dated losses of mature advances. Without any, provisions are never released."""
        age = least(_weeks_since_opening(loss_date()), lit(MAX_LOSS_AGE_WEEKS))
        losses = filter_valid_opened_date(disbursements).filter(
            loss_date() >= col("opened_date")
        )
        counts_by_age = dict(losses.groupBy(age).count().collect()) or {
            MAX_LOSS_AGE_WEEKS: 1
        }
        tail_counts = list(
            accumulate(
                counts_by_age.get(weeks, 0)
                for weeks in range(max(counts_by_age), -1, -1)
            )
        )
        return cls(tuple(count / tail_counts[-1] for count in reversed(tail_counts)))

    def share_to_come(self, as_of: date) -> Column:
        """Return the remaining loss share for an advance with ``opened_date`` on or before ``as_of``."""
        return coalesce_zero(
            get(lit(list(self.still_to_come)), _weeks_since_opening(lit(as_of)))
        )


def compute_loss_provisions(
    disbursements: DataFrame,
    risk_model: RiskModel,
    severity_model: SeverityModel,
    loss_timing: LossTiming,
    as_of: date,
) -> DataFrame:
    """Compute ``expected_loss`` and ``provision`` on positive amounts per company and opening month.

    An advance's lifetime expected loss is its amount times its write-off risk times its predicted
    loss share. Its provision is the portion still expected at its current age, or zero once it is
    written off. Advances and write-offs dated after ``as_of`` are treated as not yet known.
    """
    is_known_writeoff = writeoff_flag() & coalesce(loss_date() <= as_of, lit(True))
    advances = filter_valid_opened_date(disbursements.filter(col("amount") > 0))
    advances = advances.filter(col("opened_date") <= as_of).select(
        *("group_code", "person_id", "opened_date", "amount"),
        when(is_known_writeoff, col("writeoff_amount")).alias("writeoff_amount"),
    )
    expected_loss = col("amount") * col("risk") * col("predicted_share")
    remaining_loss = when(
        ~writeoff_flag(), expected_loss * loss_timing.share_to_come(as_of)
    )
    return (
        risk_model.score(materialize_if_large(severity_model.predict(advances)))
        .groupBy(group_key(), month_start("opened_date").alias("opened_month"))
        .agg(
            *lending_totals(),
            sum_amounts(expected_loss.cast(MONEY)).alias("expected_loss"),
            sum_amounts(remaining_loss.cast(MONEY)).alias("provision"),
        )
    )


def _weeks_since_opening(end_date: Column) -> Column:
    return floor(datediff(end_date, "opened_date") / 7).cast("int")
