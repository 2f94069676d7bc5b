"""Query entry points that run the write jobs against a data directory.

Each query writes to a new scratch location and returns the stored result, leaving the inputs
unchanged. To persist a result, call the underlying job with your own table or path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc

from advancebook.functions.credit import DEFAULT_ISSUER_TYPE
from advancebook.operators import enrichment
from advancebook.plans import (
    inquiry,
    layouts,
    loading,
    merges,
    publishing,
    rebuild,
    update,
)
from advancebook.plans.history import RegisterHistory
from advancebook.reports.presets import USUAL_REQUESTS
from advancebook.schemas import (
    CLIENT_FEED,
    CLIENTS,
    COMPANIES,
    DISBURSEMENT_FEED,
    DISBURSEMENTS,
    ISSUERS,
    TABLES,
    WRITEOFF_NOTICES,
    TableSpec,
)
from advancebook.sources.catalog import (
    add_text_column,
    recreate_table,
    get_working_database,
)
from advancebook.sources.delimited import parse_lines
from advancebook.sources.folder import DataFolder
from advancebook.sources.portfolio import Portfolio, disbursement_table
from advancebook.sources.scratch import new_scratch_path
from advancebook.sources.stored import create_working_copy, create_working_table


def portfolio_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the database, reports and export from delimited files and return control totals."""
    output_dir = new_scratch_path(spark, "portfolio")
    database = get_working_database(spark, "rebuild")
    return rebuild.rebuild_portfolio(spark, data_dir, output_dir, database)


def portfolio_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three feeds to the stored tables and return the resulting status summary."""
    portfolio_dir = new_scratch_path(spark, "portfolio")
    database = get_working_database(spark, "update")
    return update.update_portfolio(spark, data_dir, portfolio_dir, database)


def portfolio_inquiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and update a portfolio, then look up clients in its indexed tables."""
    portfolio_dir = new_scratch_path(spark, "portfolio")
    rebuild.load_portfolio(
        DataFolder(spark, data_dir), Portfolio(spark, portfolio_dir), run_id="load"
    )
    update.update_portfolio(
        spark, data_dir, portfolio_dir, get_working_database(spark, "inquiry")
    )
    return inquiry.inquire(spark, portfolio_dir, USUAL_REQUESTS)[inquiry.LOOKUPS]


def load_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the disbursement files, repairing and flagging invalid values."""
    return _load(DataFolder(spark, data_dir), DISBURSEMENTS)


def load_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client files, repairing and flagging invalid values."""
    return _load(DataFolder(spark, data_dir), CLIENTS)


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company files, repairing and flagging invalid values."""
    return _load(DataFolder(spark, data_dir), COMPANIES)


def load_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the issuer table in the catalog, and load the issuer files into it."""
    lines = DataFolder(spark, data_dir).lines(ISSUERS)
    return loading.load_catalog_table(
        lines, ISSUERS, f"{get_working_database(spark)}.{ISSUERS.name}"
    )


def load_warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load warnings for all four delimited sources by file, column and type."""
    data = DataFolder(spark, data_dir)
    return loading.warning_report(
        {spec: parse_lines(data.lines(spec), spec) for spec in TABLES}
    )


def clean_disbursement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add parsed opening and write-off dates to the stored disbursements."""
    table = create_working_copy(
        DataFolder(spark, data_dir).disbursements, DISBURSEMENTS.name
    )
    return table.update(enrichment.with_dates)


def assign_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the commission of every stored disbursement."""
    table = create_working_copy(
        DataFolder(spark, data_dir).disbursements, DISBURSEMENTS.name
    )
    return table.update(enrichment.with_commission)


def clean_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a tax id stripped of quotes and spaces to the stored companies."""
    table = create_working_copy(DataFolder(spark, data_dir).companies, COMPANIES.name)
    return table.update(enrichment.with_clean_tax_id)


def update_client_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored client's status from their disbursements."""
    data = DataFolder(spark, data_dir)
    table = create_working_copy(data.clients, CLIENTS.name)
    return table.update(
        lambda clients: enrichment.with_status(clients, data.disbursements)
    )


def add_issuer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a type column to the stored issuers, with a default for existing and future rows."""
    table_name = f"{get_working_database(spark)}.typed_{ISSUERS.name}"
    recreate_table(DataFolder(spark, data_dir).read(ISSUERS), table_name)
    add_text_column(spark, table_name, "entity_type", DEFAULT_ISSUER_TYPE)
    return spark.table(table_name)


def append_new_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the enriched table exactly once and return totals per opening month.

    The first batch contains the records before the feed's last month. The second replays the full
    feed, and only the remaining records are appended.
    """
    data = DataFolder(spark, data_dir)
    feed = data.read(DISBURSEMENT_FEED)
    last_month = feed.agg(date_trunc("month", F.max("recorded_at"))).scalar()
    table = disbursement_table(spark, new_scratch_path(spark, DISBURSEMENTS.name))
    merges.store_history(table, data.disbursements)
    for batch in (feed.filter(col("recorded_at") < last_month), feed):
        merges.append_disbursements(table, batch)
    return merges.compute_monthly_control_totals(table.read())


def merge_writeoff_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving write-offs and their corrections into the stored disbursements."""
    data = DataFolder(spark, data_dir)
    table = disbursement_table(spark, new_scratch_path(spark, DISBURSEMENTS.name))
    merges.store_history(table, data.disbursements)
    merged = merges.merge_writeoff_notices(
        table,
        data.read(WRITEOFF_NOTICES),
        unmatched=create_working_table(spark, "unmatched_notices"),
    )
    return merged.select(*DISBURSEMENTS.columns, "notice_id")


def upsert_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed clients into the stored client table."""
    data = DataFolder(spark, data_dir)
    upserted = merges.upsert_clients(
        create_working_copy(data.clients, CLIENTS.name),
        data.read(CLIENT_FEED),
        rejected=create_working_table(spark, "rejected_clients"),
    )
    return upserted.select(*CLIENTS.columns, "action")


def client_register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each client's name and city, with validity intervals."""
    data = DataFolder(spark, data_dir)
    history = RegisterHistory(spark, new_scratch_path(spark, "register_history"))
    history.start(data.clients)
    return history.merge(data.read(CLIENT_FEED))


def refresh_client_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored statuses from the feed and return the clients that changed."""
    data = DataFolder(spark, data_dir)
    statuses = create_working_table(spark, "client_statuses", key=["client_id"])
    merges.store_statuses(statuses, data.clients, data.disbursements)
    return merges.refresh_statuses(statuses, data.read(DISBURSEMENT_FEED))


def publish_disbursement_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the disbursements with company, city and status, partitioned by opening month."""
    data = DataFolder(spark, data_dir)
    return publishing.publish_disbursement_detail(
        data.disbursements,
        data.clients,
        data.companies,
        new_scratch_path(spark, "detail"),
    )


def export_surname_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export client and borrower counts per paternal surname as a single CSV file."""
    data = DataFolder(spark, data_dir)
    path = f"{new_scratch_path(spark, 'export')}/surname_uptake.csv"
    return publishing.export_surname_uptake(data.clients, data.disbursements, path)


def export_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all disbursements as delimited text."""
    disbursements = DataFolder(spark, data_dir).disbursements
    return publishing.export_disbursements(
        disbursements, new_scratch_path(spark, "export")
    )


def layout_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write disbursements and clients bucketed by person, and join them without a shuffle."""
    data = DataFolder(spark, data_dir)
    layout = layouts.PersonBucketedTables(spark, get_working_database(spark))
    layout.write(data.disbursements, data.clients, new_scratch_path(spark, "by_person"))
    return layout.per_person(layouts.client_pair_totals)


def layout_by_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clients clustered by paternal surname."""
    clients = DataFolder(spark, data_dir).clients
    return layouts.cluster_by_text(
        create_working_table(spark, "by_surname"), clients, ["paternal"]
    )


def layout_by_name_and_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clients clustered by first name and then paternal surname."""
    clients = DataFolder(spark, data_dir).clients
    table = create_working_table(spark, "by_name")
    return layouts.cluster_by_text(table, clients, ["first_name", "paternal"])


def _load(data: DataFolder, spec: TableSpec) -> DataFrame:
    return loading.load_table(
        data.lines(spec), spec, create_working_table(data.spark, spec.name)
    )
