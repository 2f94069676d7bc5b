"""Registry of a portfolio's standard loss, ranking, cohort and status reports."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from advancebook.quality.profile import control_counts
from advancebook.reports import companies, losses, status, surnames
from advancebook.reports.presets import BOTH_SURNAMES, EITHER_SURNAME, FUNNEL_SURNAME
from advancebook.sources.portfolio import Portfolio


@dataclass(frozen=True)
class ReportValues:
    """Optional report parameter overrides; unset values fall back to each report's default.

    Attributes:
        surname: Surname for the funnel report, matched as either paternal or maternal.
        paternal: Paternal surname, used with ``maternal`` to define the two-surname cohorts.
        k: Row limit for the overall rankings.
        n: Row limit for the rankings within each month or surname.
    """

    surname: str | None = None
    paternal: str | None = None
    maternal: str | None = None
    k: int | None = None
    n: int | None = None

    def given(self, *names: str) -> dict[str, str | int]:
        """Return the requested fields as a dict, omitting any that are ``None``."""
        return {
            name: getattr(self, name)
            for name in names
            if getattr(self, name) is not None
        }


def standard_reports(
    portfolio: Portfolio, overrides: ReportValues = ReportValues()
) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to a callable that builds its query plan on demand."""
    base_inputs = {"disbursements": portfolio.disbursements}
    client_inputs = base_inputs | {"clients": portfolio.clients}
    company_inputs = base_inputs | {"companies": portfolio.companies}
    k_arg = overrides.given("k")
    n_arg = overrides.given("n")
    pair_args = overrides.given("paternal", "maternal")
    surname_arg = {"surname": FUNNEL_SURNAME} | overrides.given("surname")
    report_kwargs = {
        control_counts: client_inputs | company_inputs,
        losses.lowest_loss_disbursements: base_inputs | k_arg,
        losses.highest_loss_disbursements: client_inputs | k_arg,
        losses.highest_loss_surnames: client_inputs | k_arg,
        companies.top_companies_by_disbursements: company_inputs | k_arg,
        companies.monthly_top_companies: company_inputs | n_arg,
        surnames.top_maternal_per_paternal: client_inputs | n_arg,
        surnames.surname_funnel: client_inputs | surname_arg,
        surnames.either_surname_borrower_count: client_inputs
        | EITHER_SURNAME
        | pair_args,
        surnames.surname_pair_uptake: client_inputs | BOTH_SURNAMES | pair_args,
        status.status_summary: client_inputs,
        status.status_matrix: client_inputs | company_inputs,
    }
    return {
        report.__name__: partial(report, **kwargs)
        for report, kwargs in report_kwargs.items()
    }
