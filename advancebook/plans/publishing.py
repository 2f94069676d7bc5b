"""Publish tables and files for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from advancebook.functions.credit import ACTIVE, BLOCKED, group_key
from advancebook.functions.dates import month_start
from advancebook.operators.enrichment import ensure_commission
from advancebook.operators.joins import find_hot_keys, spread_join
from advancebook.operators.rollups import get_blocked_clients, get_company_names
from advancebook.reports.surnames import surname_uptake
from advancebook.schemas import DISBURSEMENTS
from advancebook.sources.exports import export_file, export_folder
from advancebook.sources.stored import StoredTable

# Column headers expected by the consumer of the surname file.
SURNAME_UPTAKE_HEADERS = ("Apellido_Paterno", "Cantidad_personas", "Pers c/disp")


def export_surname_uptake(
    clients: DataFrame, disbursements: DataFrame, path: str
) -> DataFrame:
    """Export client and borrower counts per paternal surname as one CSV with all fields quoted."""
    uptake = surname_uptake(clients, disbursements)
    uptake_strings = uptake.select(
        *(col(name).cast("string") for name in uptake.columns)
    )
    return export_file(uptake_strings, path, SURNAME_UPTAKE_HEADERS)


def export_disbursements(disbursements: DataFrame, path: str) -> DataFrame:
    """Export the source columns of every disbursement as a folder of delimited files."""
    return export_folder(disbursements.select(DISBURSEMENTS.columns), path)


def build_disbursement_detail(
    disbursements: DataFrame, clients: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return exactly one row per disbursement, with company name and client city and status.

    Duplicate lookup keys resolve to the minimum name or city. Unmatched keys yield nulls.
    """
    facts = ensure_commission(disbursements).select(
        "group_code",
        "person_id",
        month_start("opened_date").alias("opened_month"),
        "amount",
        "writeoff_amount",
        "commission",
    )
    status = when(col("blocked"), BLOCKED).otherwise(ACTIVE)
    client_lookup = (
        clients.groupBy("client_id")
        .agg(F.min("city").alias("city"))
        .join(get_blocked_clients(disbursements), "client_id", "left")
        .select(col("client_id").alias("person_id"), "city", status.alias("status"))
    )
    keyed_facts = facts.withColumn("group_key", group_key())
    hot_keys = find_hot_keys(keyed_facts, "group_key", "person_id")
    with_company = spread_join(
        keyed_facts, get_company_names(companies), "group_key", "left", hot=hot_keys
    )
    detail = spread_join(with_company, client_lookup, "person_id", "left", hot=hot_keys)
    return detail.select(*facts.columns, "company_name", "city", "status")


def publish_disbursement_detail(
    disbursements: DataFrame, clients: DataFrame, companies: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with disbursement detail, partitioned by opening month."""
    table = StoredTable(disbursements.sparkSession, path, partition_by="opened_month")
    return table.replace(build_disbursement_detail(disbursements, clients, companies))
