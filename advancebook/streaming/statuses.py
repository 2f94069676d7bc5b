"""Client statuses updated incrementally from a disbursement stream."""

from pyspark.sql import DataFrame, SparkSession

from advancebook.functions.credit import INACTIVE, client_status
from advancebook.operators.rollups import (
    client_ids,
    credit_counts,
    aggregate_by_borrower,
)
from advancebook.streaming.job import StreamJob


class ClientStatuses(StreamJob):
    """Maintains each client's status, disbursement count and write-off count.

    The streaming state is two counters per person, partially aggregated before the shuffle. All
    persons are tracked, so anyone who is registered as a client later already has a history.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, clients: DataFrame):
        super().__init__(spark, folder)
        self.clients = clients
        self.statuses = self.table(
            "statuses",
            key=["client_id"],
            columns="client_id bigint, status string, disbursements bigint, writeoffs bigint",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        """Aggregate the stream into running disbursement and write-off counts per person."""
        return aggregate_by_borrower(source, *credit_counts())

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the persons whose counts changed."""
        status = client_status("disbursements", "writeoffs").alias("status")
        updates = batch.select("client_id", status, "disbursements", "writeoffs")
        # No write id: state is saved only if the batch is computed, and upserts are idempotent.
        self.statuses.append(updates)

    def result(self) -> DataFrame:
        """Return one row per client id; clients with no disbursements are inactive."""
        return (
            client_ids(self.clients)
            .join(self.statuses.read(), "client_id", "left")
            .fillna({"status": INACTIVE, "disbursements": 0, "writeoffs": 0})
        )
