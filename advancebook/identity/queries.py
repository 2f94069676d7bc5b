"""Entry points that run the identity jobs on a data folder with default settings."""

from pyspark.sql import DataFrame, SparkSession

from advancebook.identity import linkage, networks, register
from advancebook.schemas import CLIENT_FEED, CLIENTS
from advancebook.sources.folder import DataFolder


def one_row_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the client register, keeping the most complete row per id."""
    return register.one_row_per_client(DataFolder(spark, data_dir).clients)


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names in the same city that are one edit apart."""
    return register.similar_client_names(DataFolder(spark, data_dir).clients)


def screen_incoming_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen incoming records by name and city to detect blocked clients using a new id."""
    data = DataFolder(spark, data_dir)
    return register.screen_incoming_clients(
        data.read(CLIENT_FEED), data.clients, data.disbursements
    )


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client ids by name and city, propagating the blocked flag within each cluster."""
    data = DataFolder(spark, data_dir)
    return networks.client_identity_clusters(data.clients, data.disbursements)


def client_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records in the register and the client feed that may refer to the same person."""
    data = DataFolder(spark, data_dir)
    incoming = data.read(CLIENT_FEED).distinct().select(CLIENTS.columns)
    return linkage.link_client_records(data.clients.union(incoming))


def company_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by shared borrowers and compute the exposure to each group."""
    return networks.company_networks(DataFolder(spark, data_dir).disbursements)
