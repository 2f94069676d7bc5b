"""Statistical column expressions shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log1p, rint

from advancebook.functions.columns import ColumnOrName
from advancebook.functions.money import coalesce_zero


def log_amount(amount: ColumnOrName) -> Column:
    """Log-transform the absolute amount, giving an approximately normal distribution.

    Results are rounded to multiples of 1/1024 so that their sums do not depend on row order.
    """
    return rint(log1p(F.abs(amount).cast("double")) * 1024) / 1024


def smoothed_mean(
    value_sum: ColumnOrName, count: ColumnOrName, prior: Column | float, weight: float
) -> Column:
    """Return a group mean shrunk towards ``prior`` using ``weight`` pseudo-observations.

    Large groups stay close to their own mean. Unseen groups (null sum and count) get the prior.
    """
    return (coalesce_zero(value_sum) + lit(prior) * weight) / (
        coalesce_zero(count) + weight
    )
