"""Loss severity model: the share of an advance that is lost when it is written off.

Small advances tend to be lost in full and large ones in part, and recovery rates vary by company.
The model is a linear regression on the log amount plus a per-company effect.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
)

from advancebook.functions.credit import group_key, has_writeoff
from advancebook.functions.money import coalesce_zero
from advancebook.functions.statistics import log_amount, smoothed_mean
from advancebook.operators.enrichment import filter_valid_opened_date
from advancebook.operators.joins import spread_join

# Number of losses at which a company's mean residual is shrunk halfway towards zero.
COMPANY_WEIGHT = 5


def compute_loss_shares(disbursements: DataFrame) -> DataFrame:
    """Compute ``loss_share``, capped at 1, for losses with a valid date and a positive amount."""
    share = col("writeoff_amount").cast("double") / col("amount").cast("double")
    return filter_valid_opened_date(
        disbursements.filter(has_writeoff() & (col("amount") > 0))
    ).select(
        "group_code",
        "person_id",
        "opened_date",
        "amount",
        least(share, lit(1.0)).alias("loss_share"),
    )


@dataclass(frozen=True)
class SeverityModel:
    """Fitted regression coefficients and an ``effect`` per ``group_key``."""

    intercept: float
    slope: float
    company_effects: DataFrame

    @classmethod
    def train(cls, losses: DataFrame) -> "SeverityModel":
        """Train on the output of ``compute_loss_shares``. If it is empty, assume a total loss."""
        log_amount_col = log_amount("amount")
        coefficients = losses.agg(
            coalesce(
                regr_intercept("loss_share", log_amount_col),
                avg("loss_share"),
                lit(1.0),
            ),
            coalesce_zero(regr_slope("loss_share", log_amount_col)),
        )
        intercept, slope = coefficients.first()
        residual = col("loss_share") - _linear_prediction(intercept, slope)
        effect = smoothed_mean(F.sum(residual), count("*"), 0.0, COMPANY_WEIGHT)
        return cls(
            intercept, slope, losses.groupBy(group_key()).agg(effect.alias("effect"))
        )

    def predict(self, disbursements: DataFrame) -> DataFrame:
        """Add ``predicted_share``, from 0 to 1, to rows with a ``group_code`` and ``amount``."""
        share = _linear_prediction(self.intercept, self.slope) + coalesce_zero("effect")
        clipped_share = greatest(least(share, lit(1.0)), lit(0.0))
        keyed = disbursements.withColumn("group_key", group_key())
        return spread_join(keyed, self.company_effects, "group_key", "left").select(
            *disbursements.columns, clipped_share.alias("predicted_share")
        )


def _linear_prediction(intercept: float, slope: float) -> Column:
    return log_amount("amount") * slope + intercept
