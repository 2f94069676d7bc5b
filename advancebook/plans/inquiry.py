"""Query a stored portfolio with client lookups and parameterized reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from advancebook.operators.search import Criterion
from advancebook.reports.lookups import look_up_clients
from advancebook.reports.standard import ReportValues, standard_reports
from advancebook.sources.portfolio import Portfolio

LOOKUPS = "lookups"


def inquire(
    spark: SparkSession,
    portfolio_dir: str,
    requests: Mapping[str, Sequence[Criterion]] | None = None,
    reports: Sequence[str] = (),
    values: ReportValues = ReportValues(),
) -> dict[str, DataFrame]:
    """Return results keyed by name: each of the ``reports``, and ``lookups`` for any ``requests``.

    Reads only the tables that a rebuild or update wrote to ``portfolio_dir`` and modifies none.
    """
    portfolio = Portfolio(spark, portfolio_dir)
    if not portfolio.exists():
        raise FileNotFoundError(f"no portfolio in {portfolio_dir}; rebuild it first")
    results = {LOOKUPS: look_up_clients(portfolio, requests)} if requests else {}
    if reports:
        available = standard_reports(portfolio, values)
        if unknown := set(reports) - set(available):
            raise ValueError(
                f"unknown reports {sorted(unknown)}; there are {sorted(available)}"
            )
        results |= {name: available[name]() for name in reports}
    return results
