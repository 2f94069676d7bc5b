"""Connected-component clustering of client ids by name and of companies by shared borrower."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from advancebook.functions.credit import group_key
from advancebook.functions.money import sum_amounts, total
from advancebook.functions.text import normalize
from advancebook.operators.components import (
    connected_components,
    build_edges_by_shared_keys,
    with_component,
)
from advancebook.operators.rollups import get_blocked_clients, client_ids
from advancebook.schemas import CLIENT_TEXTS


def client_identity_clusters(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Cluster client ids that may be the same person and flag clusters with a blocked id.

    Two ids are linked when their rows match on all name fields and the city. Links are transitive,
    and each cluster is identified by its smallest client id.
    """
    normalized = clients.filter(col("client_id").isNotNull()).select(
        "client_id", *(normalize(field).alias(field) for field in CLIENT_TEXTS)
    )
    clusters = connected_components(
        build_edges_by_shared_keys(normalized, "client_id", list(CLIENT_TEXTS))
    )
    ids = client_ids(clients).join(
        get_blocked_clients(disbursements), "client_id", "left"
    )
    agg_exprs = [
        count("*").alias("cluster_size"),
        (count("blocked") > 0).alias("any_blocked"),
    ]
    return with_component(ids, "client_id", clusters, *agg_exprs).select(
        "client_id", col("component").alias("cluster_id"), "cluster_size", "any_blocked"
    )


def company_networks(disbursements: DataFrame) -> DataFrame:
    """Group companies into networks by shared borrowers and sum each network's disbursements.

    Each network is identified by its smallest group code. Disbursements without a code are ignored.
    """
    advances = disbursements.filter(col("group_code") != "").select(
        group_key(), "person_id", "amount"
    )
    networks = connected_components(
        build_edges_by_shared_keys(advances, "group_key", ["person_id"])
    )
    company_totals = advances.groupBy("group_key").agg(
        sum_amounts("amount").alias("amount")
    )
    agg_exprs = [
        count("*").alias("network_size"),
        total("amount").alias("network_amount"),
    ]
    return with_component(company_totals, "group_key", networks, *agg_exprs).select(
        "group_key",
        col("component").alias("network_key"),
        "network_size",
        "network_amount",
    )
