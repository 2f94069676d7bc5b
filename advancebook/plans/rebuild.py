"""Full rebuild of the database, reports and export from the four delimited sources.

The output directory holds the ``Portfolio``, stored tables under ``reports/<name>``, and
``exports/<run id>/surname_uptake.csv``. Every write is atomic and tagged with the run id.
Rerunning with the same id skips completed steps; a new id rebuilds everything.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, regexp_replace, when

from advancebook.functions.money import sum_amounts
from advancebook.operators.enrichment import with_clean_tax_id, with_issuer_type
from advancebook.operators.grouping import union_all
from advancebook.plans.indexing import refresh_indexes, store_register
from advancebook.plans.loading import warning_report
from advancebook.plans.merges import store_history
from advancebook.plans.publishing import export_surname_uptake
from advancebook.reports.standard import standard_reports
from advancebook.schemas import (
    CLIENTS,
    COMPANIES,
    DISBURSEMENTS,
    ISSUERS,
    TABLES,
    TableSpec,
)
from advancebook.session import run_concurrently
from advancebook.sources.delimited import parse_lines
from advancebook.sources.filesystem import Location
from advancebook.sources.folder import DataFolder
from advancebook.sources.portfolio import Portfolio
from advancebook.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def rebuild_portfolio(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    database: str = "portfolio",
    run_id: str | None = None,
) -> DataFrame:
    """Run the load, enrichment, report and export steps and return the tables' control totals.

    The database is reset only after the new tables are written, so readers see the previous build
    until then. Feed records that were applied to the previous build are treated as unprocessed
    after the rebuild.
    """
    portfolio = Portfolio(spark, output_dir)
    run_id = run_id or uuid.uuid4().hex
    logger.info("rebuilding %s as run %s", output_dir, run_id)
    load_portfolio(DataFolder(spark, input_dir), portfolio, run_id)
    tables = {spec: portfolio.table(spec.name).read() for spec in TABLES}
    reports = {
        "warning_report": partial(warning_report, tables),
        **standard_reports(portfolio),
    }
    run = _RebuildRun(portfolio, run_id)
    steps = [
        partial(run.store_report, name, build_fn) for name, build_fn in reports.items()
    ]
    run_concurrently(spark, [partial(run.open_database, database), run.export, *steps])
    return compute_control_totals(tables)


def load_portfolio(inputs: DataFolder, portfolio: Portfolio, run_id: str) -> None:
    """Write the four enriched tables. Clients load after disbursements to derive their status."""

    def parse_source(spec: TableSpec) -> DataFrame:
        return parse_lines(inputs.lines(spec), spec)

    def load_table(
        spec: TableSpec, write_fn: Callable[[StoredTable, DataFrame], object]
    ) -> None:
        table = portfolio.table(spec.name)
        if table.last_write_id() != run_id:
            logger.info("loading %s", spec.name)
            write_fn(table, parse_source(spec))

    def load_disbursements_and_clients() -> None:
        load_table(DISBURSEMENTS, lambda table, df: store_history(table, df, run_id))
        store_register(portfolio, parse_source(CLIENTS), run_id)

    def load_dimension(
        spec: TableSpec, enrich: Callable[[DataFrame], DataFrame]
    ) -> None:
        load_table(spec, lambda table, df: table.replace(enrich(df), run_id))

    steps = [
        load_disbursements_and_clients,
        partial(load_dimension, COMPANIES, with_clean_tax_id),
        partial(load_dimension, ISSUERS, with_issuer_type),
    ]
    run_concurrently(inputs.spark, steps)


def compute_control_totals(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    """Count each table's rows by its derived column, and sum the amounts for disbursements."""
    has_tax_id = col("tax_id_clean") != ""
    commission_label = regexp_replace(col("commission").cast("string"), r"\.00$", "")
    amount_aggs = [
        sum_amounts(name).alias(name) for name in ("amount", "writeoff_amount")
    ]

    def aggregate_by_segment(
        spec: TableSpec, segment: Column, *aggs: Column
    ) -> DataFrame:
        keys = [lit(spec.name).alias("table_name"), segment.alias("segment")]
        return tables[spec].groupBy(*keys).agg(count("*").alias("row_count"), *aggs)

    return union_all(
        [
            aggregate_by_segment(DISBURSEMENTS, commission_label, *amount_aggs),
            aggregate_by_segment(CLIENTS, col("status")),
            aggregate_by_segment(
                COMPANIES, when(has_tax_id, "with_tax_id").otherwise("without_tax_id")
            ),
            aggregate_by_segment(ISSUERS, col("entity_type")),
        ]
    )


@dataclass(frozen=True)
class _RebuildRun:
    """Idempotent post-load steps of a rebuild, which skip output the run has already written."""

    portfolio: Portfolio
    run_id: str

    def open_database(self, database: str) -> None:
        """Refresh the client indexes, reset the database and register the tables in the catalog."""
        refresh_indexes(self.portfolio)
        self.portfolio.enter_in_catalog(database, reset=True)

    def store_report(self, name: str, build_fn: Callable[[], DataFrame]) -> None:
        """Write the result of ``build_fn`` to ``reports/<name>`` unless this run already has."""
        table = StoredTable(
            self.portfolio.spark, f"{self.portfolio.path}/reports/{name}"
        )
        if table.last_write_id() != self.run_id:
            logger.info("writing %s", name)
            table.replace(build_fn(), self.run_id)

    def export(self) -> None:
        """Export the surname uptake CSV unless it already exists for this run."""
        path = f"{self.portfolio.path}/exports/{self.run_id}/surname_uptake.csv"
        if not Location(self.portfolio.spark, path).exists():
            export_surname_uptake(
                self.portfolio.clients, self.portfolio.disbursements, path
            )
