"""Deduplication, fuzzy name matching and name screening for the client register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct

from advancebook.functions.money import coalesce_zero
from advancebook.functions.text import fold, normalize
from advancebook.operators.joins import find_hot_keys, spread_join
from advancebook.operators.rollups import get_blocked_clients
from advancebook.operators.sizing import materialize_if_large
from advancebook.operators.typos import find_one_edit_pairs
from advancebook.schemas import CLIENT_TEXTS

# An incoming record matches an existing client when all of these fields are equal.
SCREENED_FIELDS = ["first_name", "paternal", "maternal", "city"]


def one_row_per_client(clients: DataFrame) -> DataFrame:
    """Keep each id's most complete row (smallest on ties) and count its rows as ``copies``."""
    missing_count = sum(
        (coalesce(field, lit("")) == "").cast("int") for field in CLIENT_TEXTS
    )
    best_row = F.min(struct(missing_count.alias("gaps"), *CLIENT_TEXTS))
    return (
        clients.filter(col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(best_row.alias("best"), count("*").alias("copies"))
        .select("client_id", "best.*", "copies")
        .drop("gaps")
    )


def similar_client_names(clients: DataFrame) -> DataFrame:
    """Return all pairs of names in the same city that are one edit apart, with their row counts.

    A name is the normalized first name and both surnames, joined by ``|``.
    """
    full_name = concat_ws("|", *map(normalize, ("first_name", "paternal", "maternal")))
    name_counts = clients.groupBy(
        normalize("city").alias("city_key"), full_name.alias("name")
    ).count()
    return find_one_edit_pairs(name_counts, "name", within=["city_key"]).select(
        "a.city_key",
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        col("a.count").alias("rows_a"),
        col("b.count").alias("rows_b"),
    )


def screen_incoming_clients(
    incoming: DataFrame, clients: DataFrame, disbursements: DataFrame
) -> DataFrame:
    """Count the other client ids, total and blocked, with each incoming record's name and city.

    To avoid a pairwise join, each record is joined to counts pre-aggregated by name and city, and
    the contribution of its own id is subtracted.
    """
    registered = clients.filter(col("client_id").isNotNull()).select(
        "client_id", *_normalized_screening_columns()
    )
    flagged = spread_join(
        registered.distinct(),
        get_blocked_clients(disbursements),
        "client_id",
        "left",
        registered,
    )
    existing_clients = materialize_if_large(flagged)
    counts = existing_clients.groupBy(SCREENED_FIELDS).agg(
        count("*").alias("ids"), count("blocked").alias("blocked_ids")
    )
    self_matches = existing_clients.select(
        "client_id",
        *SCREENED_FIELDS,
        lit(1).alias("own_id"),
        col("blocked").cast("int").alias("own_block"),
    )
    incoming_records = incoming.select(
        "change_id", "client_id", *_normalized_screening_columns()
    )
    self_match_key = ["client_id", *SCREENED_FIELDS]
    hot_keys = find_hot_keys(incoming_records, SCREENED_FIELDS, self_match_key)
    joined = spread_join(
        incoming_records.distinct(), counts, SCREENED_FIELDS, "left", hot=hot_keys
    )
    joined = spread_join(joined, self_matches, self_match_key, "left", hot=hot_keys)
    return joined.select(
        "change_id",
        "client_id",
        (coalesce_zero("ids") - coalesce_zero("own_id")).alias("namesakes"),
        (coalesce_zero("blocked_ids") - coalesce_zero("own_block")).alias(
            "blocked_namesakes"
        ),
    )


def _normalized_screening_columns() -> list[Column]:
    return [coalesce(fold(field), lit("")).alias(field) for field in SCREENED_FIELDS]
