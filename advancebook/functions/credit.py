"""The lender's business rules: fees, write-offs, client status and tax ids."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, translate, when

from advancebook.functions.columns import ColumnOrName, as_column
from advancebook.functions.dates import parse_date
from advancebook.functions.money import percentage
from advancebook.functions.text import fold
from advancebook.schemas import MONEY

# Client status values used by the business.
INACTIVE = "INACTIVO"
ACTIVE = "ACTIVO"
BLOCKED = "BLOQUEADO"

# Sentinel date for "no write-off", and the default type for unclassified issuers.
NO_WRITEOFF_DATE = date(2000, 1, 1)
DEFAULT_ISSUER_TYPE = "Otro"


@dataclass(frozen=True)
class FeeSchedule:
    """A flat fee per disbursement, with one rate change effective from ``changed_on``."""

    changed_on: date
    before: Decimal
    after: Decimal

    def fee(self, opened_date: ColumnOrName) -> Column:
        """Return the fee in effect on ``opened_date``, or the earlier fee if the date is null."""
        uses_new_fee = as_column(opened_date) >= lit(self.changed_on)
        return (
            when(uses_new_fee, lit(self.after)).otherwise(lit(self.before)).cast(MONEY)
        )


# The lender's standard fees and the effective date of the increase.
STANDARD_FEES = FeeSchedule(
    changed_on=date(2021, 5, 15), before=Decimal(50), after=Decimal(75)
)


def group_key() -> Column:
    """Return the folded company code, the join key between disbursements and companies."""
    return fold("group_code").alias("group_key")


def has_writeoff() -> Column:
    """Check for a positive write-off amount. A null amount yields null, which filters drop."""
    return col("writeoff_amount") > 0


def writeoff_flag() -> Column:
    """Return ``has_writeoff`` as a non-null boolean, treating null as false."""
    return coalesce(has_writeoff(), lit(False))


def loss_percentage() -> Column:
    """Return ``writeoff_amount`` as a percentage of ``amount``."""
    return percentage("writeoff_amount", "amount")


def parse_writeoff_date(
    text: ColumnOrName, default_date: date = NO_WRITEOFF_DATE
) -> Column:
    """Parse a write-off date for storage, using ``default_date`` if it is missing or invalid."""
    return coalesce(parse_date(text), lit(default_date))


def writeoff_date_or_null() -> Column:
    """Return the write-off date, or null if it is missing, invalid or the sentinel date."""
    return nullif(parse_date("writeoff_text"), lit(NO_WRITEOFF_DATE))


def loss_date() -> Column:
    """Return the write-off date for rows with a positive write-off amount, otherwise null.

    A person is blocked from their earliest loss date onwards.
    """
    return when(has_writeoff(), writeoff_date_or_null())


def client_status(
    disbursement_count: ColumnOrName, writeoff_count: ColumnOrName
) -> Column:
    """Derive a client's status from disbursement and write-off counts, treating null as 0."""
    return (
        when(as_column(writeoff_count) > 0, BLOCKED)
        .when(as_column(disbursement_count) > 0, ACTIVE)
        .otherwise(INACTIVE)
    )


def clean_tax_id(tax_id: ColumnOrName) -> Column:
    """Remove all double quotes and spaces from a tax id."""
    return translate(tax_id, '" ', "")
