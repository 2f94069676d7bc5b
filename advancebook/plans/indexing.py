"""Keep the portfolio's client statuses, totals and lookup indexes in sync with its tables."""

from functools import partial

from pyspark.sql import DataFrame

from advancebook.operators.enrichment import with_status_and_totals
from advancebook.plans.layouts import cluster_by_text
from advancebook.schemas import CLIENTS, DISBURSEMENTS
from advancebook.session import run_concurrently
from advancebook.sources.portfolio import CLIENT_INDEXES, Portfolio


def store_register(portfolio: Portfolio, clients: DataFrame, run_id: str) -> DataFrame:
    """Store the clients with statuses and totals computed from the stored disbursements."""
    register = portfolio.table(CLIENTS.name)
    write_id = f"{_get_source_version(portfolio)}{run_id}"
    if register.last_write_id() == write_id:
        return register.read()
    return register.replace(
        with_status_and_totals(clients, portfolio.disbursements), write_id
    )


def is_register_current(portfolio: Portfolio) -> bool:
    """Return whether the stored statuses and totals reflect the current disbursements."""
    return str(portfolio.table(CLIENTS.name).last_write_id()).startswith(
        _get_source_version(portfolio)
    )


def refresh_indexes(portfolio: Portfolio) -> None:
    """Rebuild the lookup indexes that are older than the client register."""
    version = portfolio.table(CLIENTS.name).version()
    clients = portfolio.clients.select(*CLIENTS.columns, "status", "lending")
    index_jobs = [
        partial(
            cluster_by_text, portfolio.table(name), clients, columns, write_id=version
        )
        for name, columns in CLIENT_INDEXES.items()
    ]
    run_concurrently(portfolio.spark, index_jobs)


def _get_source_version(portfolio: Portfolio) -> str:
    return f"{portfolio.table(DISBURSEMENTS.name).version()}/"
