"""Slowly changing dimension (SCD Type 2) history of each client's name and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from advancebook.operators.enrichment import ensure_columns
from advancebook.operators.joins import spread_join
from advancebook.operators.ledger import LEDGER_DAY_COLUMN, get_new_records
from advancebook.operators.ranking import first_per_group, with_adjacent_value
from advancebook.plans.merges import reject_missing_client_ids
from advancebook.schemas import CLIENT_FEED, CLIENT_TEXTS, CLIENTS
from advancebook.sources.scratch import materialize
from advancebook.sources.stored import StoredTable

COLUMNS = (*CLIENTS.columns, "change_id", "valid_from", "valid_to")


class RegisterHistory:
    """The stored ``versions`` of the client register and the feed ``records`` they derive from.

    All records are retained, because a no-op can become a real change when an earlier record
    arrives late. Records without a client id are quarantined in ``rejected``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = StoredTable(spark, f"{folder}/versions")
        self.records = StoredTable(
            spark, f"{folder}/records", partition_by=LEDGER_DAY_COLUMN
        )
        self.rejected = StoredTable(spark, f"{folder}/rejected")

    def start(self, clients: DataFrame) -> None:
        """Seed the history, if absent, from distinct rows with an id; ``valid_from`` is null."""
        if not self.versions.exists():
            initial_rows = (
                clients.select(CLIENTS.columns).dropna(subset="client_id").distinct()
            )
            validity_columns = {"valid_from": "timestamp", "valid_to": "timestamp"}
            self.versions.replace(
                ensure_columns(initial_rows, change_id="bigint", **validity_columns)
            )

    def merge(self, feed: DataFrame) -> DataFrame:
        """Append new feed records, rebuild the affected clients' versions and return all versions.

        The versions table checkpoints the last processed version of the records table, so the next
        run completes an interrupted one. Record order, batching and replays do not affect the result.
        """
        valid_records = reject_missing_client_ids(feed, self.rejected)
        new_records = materialize(
            get_new_records(self.records, valid_records, CLIENT_FEED)
        )
        if not new_records.isEmpty():
            self.records.append(new_records)
        processed_version = self.versions.last_write_id() or 0
        latest_version = self.records.version()
        if processed_version == latest_version:
            return self.versions.read()
        affected_ids = materialize(
            self.records.read_since(processed_version).select("client_id").distinct()
        )
        stored = self.versions.read()
        rebuilt = build_client_versions(
            stored.filter(col("change_id").isNull()).join(
                affected_ids, "client_id", "left_semi"
            ),
            self.records.read().join(affected_ids, "client_id", "left_semi"),
        )
        unchanged = stored.join(affected_ids, "client_id", "left_anti")
        return self.versions.replace(unchanged.unionByName(rebuilt), latest_version)


def build_client_versions(initial_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Build client versions from distinct initial rows and all feed records for their ids.

    Ties on ``recorded_at`` are resolved by the highest ``change_id``. A record closes all current
    versions of its id, unless there is only one and its text fields are identical.
    """
    attributes = struct(*CLIENT_TEXTS)
    deduplicated = first_per_group(
        records, ["client_id", "recorded_at"], [desc("change_id")]
    )
    single_row_ids = (
        initial_rows.groupBy("client_id")
        .count()
        .filter("count = 1")
        .select("client_id")
    )
    # An id's only initial row precedes its records, so an identical first record is a no-op.
    timeline = deduplicated.unionByName(
        spread_join(initial_rows.select(CLIENTS.columns), single_row_ids, "client_id"),
        allowMissingColumns=True,
    )
    window_args = {
        "group": "client_id",
        "period": LEDGER_DAY_COLUMN,
        "order": "recorded_at",
    }
    changes = materialize(
        with_adjacent_value(timeline, "previous", attributes, -1, **window_args)
        .filter(col("change_id").isNotNull() & ~attributes.eqNullSafe(col("previous")))
        .drop("previous")
    )
    intervals = with_adjacent_value(
        changes, "valid_to", col("recorded_at"), 1, **window_args
    )
    first_changes = changes.groupBy("client_id").agg(
        F.min("recorded_at").alias("valid_to")
    )
    initial_versions = spread_join(
        initial_rows.select(CLIENTS.columns), first_changes, "client_id", "left"
    )
    feed_versions = intervals.withColumnRenamed("recorded_at", "valid_from")
    return feed_versions.unionByName(initial_versions, allowMissingColumns=True).select(
        *COLUMNS
    )
