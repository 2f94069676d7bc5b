"""The persistent portfolio database shared by the rebuild, update and query jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from advancebook.schemas import CLIENTS, COMPANIES, DISBURSEMENTS, TABLES
from advancebook.sources.catalog import ensure_database, register_table, reset_database
from advancebook.sources.stored import StoredTable

# Secondary indexes: copies of the clients table, each sorted by these normalized columns.
CLIENT_INDEXES = {
    "clients_by_name": ("first_name", "paternal"),
    "clients_by_surname": ("paternal",),
}


def disbursement_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a disbursements table partitioned by ``opened_month`` and sorted by ``person_id``."""
    return StoredTable(spark, path, partition_by="opened_month", sort_by=["person_id"])


@dataclass(frozen=True)
class Portfolio:
    """The stored tables under one directory, which any later run can open without a catalog.

    Client rows are denormalized with their ``status`` and disbursement totals (``lending``), so
    lookups never scan the disbursements table.
    """

    spark: SparkSession
    path: str

    @property
    def disbursements(self) -> DataFrame:
        """The disbursements (cash advances) table, including dates and commission."""
        return self.table(DISBURSEMENTS.name).read()

    @property
    def clients(self) -> DataFrame:
        """The clients table, including status and disbursement totals."""
        return self.table(CLIENTS.name).read()

    @property
    def companies(self) -> DataFrame:
        """The companies table."""
        return self.table(COMPANIES.name).read()

    def exists(self) -> bool:
        """Return whether a rebuild or update has written the clients table to this path."""
        return self.table(CLIENTS.name).exists()

    def table(self, name: str) -> StoredTable:
        """Return the named table, configured with its partitioning and sort order."""
        path = f"{self.path}/tables/{name}"
        if name == DISBURSEMENTS.name:
            return disbursement_table(self.spark, path)
        return StoredTable(
            self.spark, path, sort_by=["client_id"] if name == CLIENTS.name else []
        )

    def enter_in_catalog(self, database: str, reset: bool = False) -> None:
        """Register the current tables in ``database``, clearing it first if ``reset`` is set."""
        prepare_database = reset_database if reset else ensure_database
        prepare_database(self.spark, database, f"{self.path}/database")
        for name in (*(spec.name for spec in TABLES), *CLIENT_INDEXES):
            register_table(self.table(name), f"{database}.{name}")
