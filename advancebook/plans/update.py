"""Incremental update that applies all three feeds to the stored portfolio in dependency order."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from advancebook.operators.enrichment import with_clean_tax_id, with_issuer_type
from advancebook.plans import merges
from advancebook.plans.indexing import (
    refresh_indexes,
    is_register_current,
    store_register,
)
from advancebook.reports.status import status_summary
from advancebook.schemas import (
    CLIENT_FEED,
    COMPANIES,
    DISBURSEMENT_FEED,
    DISBURSEMENTS,
    ISSUERS,
    WRITEOFF_NOTICES,
)
from advancebook.sources.folder import DataFolder
from advancebook.sources.portfolio import Portfolio

logger = logging.getLogger(__name__)


def update_portfolio(
    spark: SparkSession, data_dir: str, portfolio_dir: str, database: str = "portfolio"
) -> DataFrame:
    """Apply the feeds in ``data_dir`` to the portfolio and return the status summary.

    ``portfolio_dir`` holds the output of a rebuild; if empty, it is initialized from the typed
    tables in ``data_dir``. The update is idempotent and safe to rerun after an interruption: feeds
    may replay earlier records, and a run with no new records writes no rows.

    New disbursements are appended before the notices that may reference them. Statuses are then
    fully recomputed, because a notice can also retract a write-off. Records that cannot be applied
    are quarantined in ``unmatched_notices`` and ``rejected_clients``.
    """
    data = DataFolder(spark, data_dir)
    portfolio = Portfolio(spark, portfolio_dir)
    disbursements_table = portfolio.table(DISBURSEMENTS.name)
    if not disbursements_table.exists():
        merges.store_history(disbursements_table, data.disbursements)
    for spec, enrich in ((COMPANIES, with_clean_tax_id), (ISSUERS, with_issuer_type)):
        if not portfolio.table(spec.name).exists():
            portfolio.table(spec.name).replace(enrich(data.read(spec)))

    logger.info("appending new disbursements")
    merges.append_disbursements(disbursements_table, data.read(DISBURSEMENT_FEED))
    logger.info("merging write-off notices")
    merges.merge_writeoff_notices(
        disbursements_table,
        data.read(WRITEOFF_NOTICES),
        portfolio.table("unmatched_notices"),
    )
    logger.info("upserting clients and their statuses")
    clients = portfolio.clients if portfolio.exists() else data.clients
    changes = merges.get_client_changes(
        clients, data.read(CLIENT_FEED), portfolio.table("rejected_clients")
    )
    if not is_register_current(portfolio) or not changes.isEmpty():
        updated_clients = merges.apply_client_changes(clients, changes).drop("action")
        store_register(portfolio, updated_clients, uuid.uuid4().hex)
    refresh_indexes(portfolio)
    portfolio.enter_in_catalog(database)
    return status_summary(portfolio.clients, portfolio.disbursements)
