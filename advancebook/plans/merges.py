"""Merge the feeds into the stored tables.

Feed records can arrive late, out of order and more than once. Each changed row tracks the record
that last updated it, so the result is the same however the feeds are batched or replayed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, named_struct, struct, when, xxhash64

from advancebook.functions.credit import (
    BLOCKED,
    client_status,
    group_key,
    parse_writeoff_date,
)
from advancebook.functions.dates import is_in_dates
from advancebook.functions.money import sum_amounts
from advancebook.operators.enrichment import (
    enrich_disbursements,
    ensure_columns,
    with_opened_month,
    with_status,
)
from advancebook.operators.grouping import union_all
from advancebook.operators.joins import prefilter_by_ids, spread_join
from advancebook.operators.ledger import (
    LEDGER_DAY_COLUMN,
    append_new_records,
    collect_distinct_dates,
    get_new_records,
)
from advancebook.operators.ranking import first_per_group
from advancebook.operators.rollups import (
    client_ids,
    credit_counts,
    aggregate_by_borrower,
)
from advancebook.operators.sieve import KeySieve
from advancebook.operators.sizing import is_broadcast, is_small_input
from advancebook.schemas import (
    ADVANCE_KEY,
    CLIENT_FEED,
    CLIENTS,
    DISBURSEMENT_FEED,
    WRITEOFF_NOTICES,
    FeedSpec,
)
from advancebook.sources.scratch import materialize
from advancebook.sources.stored import StoredTable, WriteId

_NOTICE_COLUMNS = {"notice_id": "bigint", "noticed_at": "timestamp"}


def store_history(
    table: StoredTable, disbursements: DataFrame, write_id: WriteId = None
) -> DataFrame:
    """Initialize a ``disbursement_table`` with the enriched rows that predate the feeds."""
    enriched = with_opened_month(enrich_disbursements(disbursements))
    rows = ensure_columns(
        enriched, feed_id="bigint", recorded_at="timestamp", **_NOTICE_COLUMNS
    )
    if (ledger := get_feed_ledger(table)).exists():
        ledger.update(lambda ids: ids.limit(0))
    return table.replace(rows, write_id)


def get_feed_ledger(table: StoredTable) -> StoredTable:
    """Return the ledger of feed record ids and timestamps for a disbursements table."""
    return StoredTable(
        table.spark, f"{table.path}/feed_ids", partition_by=LEDGER_DAY_COLUMN
    )


def append_disbursements(table: StoredTable, feed: DataFrame) -> DataFrame:
    """Enrich, append and return the feed records that are not yet in the table.

    Records are deduplicated against the ledger from ``get_feed_ledger``. The ledger is populated
    from the table and checkpoints the last processed table version, so a failure between the two
    writes loses nothing.
    """
    ledger = get_feed_ledger(table)

    def update_ledger() -> None:
        processed_version = ledger.last_write_id() or 0
        latest_version = table.version()
        if processed_version != latest_version:
            feed_rows = table.read_since(processed_version).filter(
                col("feed_id").isNotNull()
            )
            append_new_records(
                ledger,
                feed_rows.select("feed_id", "recorded_at"),
                DISBURSEMENT_FEED,
                latest_version,
            )

    update_ledger()
    new_records = get_new_records(ledger, feed, DISBURSEMENT_FEED).drop(
        LEDGER_DAY_COLUMN
    )
    enriched = materialize(with_opened_month(enrich_disbursements(new_records)))
    if not enriched.isEmpty():
        table.append(enriched)
        update_ledger()
    return enriched


def compute_monthly_control_totals(enriched: DataFrame) -> DataFrame:
    """Compute control totals per opening month, including the count of rows added by the feed."""
    return enriched.groupBy("opened_month").agg(
        count("*").alias("disbursements"),
        count("feed_id").alias("appended"),
        sum_amounts("amount").alias("amount"),
        sum_amounts("commission").alias("commission"),
    )


def merge_writeoff_notices(
    table: StoredTable, notices: DataFrame, unmatched: StoredTable
) -> DataFrame:
    """Apply each row's latest write-off notice to a ``store_history`` table and return all rows.

    Reads only the opening months referenced by the notices, and rewrites only those in which a
    notice is newer than the row's ``notice_id`` and ``noticed_at``. Notices with no match are
    quarantined in ``unmatched`` and retried by the next merge, since their advance may arrive late.

    If the notices are too large to broadcast, only the rows that may match them are shuffled.
    """
    pending = _union_with_quarantined(notices, unmatched, WRITEOFF_NOTICES)
    pending = with_opened_month(pending).withColumn("group_key", group_key())
    notice = struct(
        col("recorded_at").alias("noticed_at"),
        "notice_id",
        "writeoff_text",
        "writeoff_amount",
    )
    latest_notices = materialize(
        pending.groupBy(*ADVANCE_KEY).agg(F.max(notice).alias("notice"))
    )
    is_newer = _feed_order_key(
        "notice.noticed_at", "notice.notice_id"
    ) > _feed_order_key("noticed_at", "notice_id")

    stored = table.read_partitions(collect_distinct_dates(pending, "opened_month"))
    candidates, non_candidates = _split_by_notices(
        stored.withColumn("group_key", group_key()), latest_notices
    )
    prefiltered = prefilter_by_ids(candidates, latest_notices.select("person_id"))
    matched = materialize(
        spread_join(prefiltered, latest_notices, ADVANCE_KEY)
        .groupBy(*ADVANCE_KEY, "opened_month")
        .agg(F.max(is_newer).alias("is_outdated"))
    )
    if outdated_months := collect_distinct_dates(
        matched.filter("is_outdated"), "opened_month"
    ):
        notice_values = {
            name: col("notice")[name]
            for name in latest_notices.schema["notice"].dataType.names
        }
        notice_values["writeoff_date"] = parse_writeoff_date("notice.writeoff_text")
        updates = {
            name: when(is_newer, value).otherwise(col(name))
            for name, value in notice_values.items()
        }
        month_filter = is_in_dates("opened_month", outdated_months)
        joined = spread_join(
            candidates.filter(month_filter), latest_notices, ADVANCE_KEY, "left"
        )
        updated = joined.withColumns(updates).select(stored.columns)
        unchanged = non_candidates.filter(month_filter).select(stored.columns)
        rows = unchanged.union(updated.hint("rebalance", "opened_month"))
        table.replace_partitions(rows, balance=False)

    unmatched_notices = spread_join(
        pending, matched.select(*ADVANCE_KEY), ADVANCE_KEY, "left_anti"
    )
    _write_quarantine(
        unmatched, unmatched_notices.select(WRITEOFF_NOTICES.schema.names)
    )
    return table.read()


def upsert_clients(
    table: StoredTable, feed: DataFrame, rejected: StoredTable
) -> DataFrame:
    """Upsert the feed's changes into the client register and return the updated register."""
    return table.update(
        lambda rows: apply_client_changes(
            rows, get_client_changes(rows, feed, rejected)
        )
    )


def reject_missing_client_ids(feed: DataFrame, rejected: StoredTable) -> DataFrame:
    """Return the feed records that have a client id and quarantine the rest in ``rejected``."""
    has_id = col("client_id").isNotNull()
    _write_quarantine(
        rejected, _union_with_quarantined(feed.filter(~has_id), rejected, CLIENT_FEED)
    )
    return feed.filter(has_id)


def get_client_changes(
    clients: DataFrame, feed: DataFrame, rejected: StoredTable
) -> DataFrame:
    """Return the latest feed record and its ``action`` for each new or outdated client."""
    order_key = _feed_order_key("recorded_at", "change_id")
    latest_records = first_per_group(
        reject_missing_client_ids(feed, rejected), ["client_id"], [order_key.desc()]
    )
    stored = ensure_columns(clients, change_id="bigint", recorded_at="timestamp")
    # An id written by the feed has exactly one row, so both maxima come from the same record.
    applied_order_key = _feed_order_key(F.max("recorded_at"), F.max("change_id"))
    existing_clients = stored.groupBy("client_id").agg(
        applied_order_key.alias("applied")
    )
    client_exists = col("applied").isNotNull()
    return materialize(
        latest_records.join(existing_clients, "client_id", "left")
        .filter(~client_exists | (order_key > col("applied")))
        .withColumn("action", when(client_exists, "updated").otherwise("inserted"))
        .select(*CLIENTS.columns, "change_id", "recorded_at", "action")
    )


def apply_client_changes(clients: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace all rows of each changed client with its single row from ``get_client_changes``.

    ``action`` records the outcome for each row, and ``change_id`` and ``recorded_at`` identify the
    record that set it. Any other stored column, such as the status, is null in a changed row.
    """
    unchanged = spread_join(
        clients, changes.select("client_id"), "client_id", "left_anti"
    )
    return union_all([unchanged.withColumn("action", lit("kept")), changes])


def store_statuses(
    statuses: StoredTable, clients: DataFrame, disbursements: DataFrame
) -> DataFrame:
    """Overwrite a table keyed by ``client_id`` with statuses computed from the full history."""
    return statuses.replace(with_status(client_ids(clients), disbursements))


def refresh_statuses(statuses: StoredTable, new_disbursements: DataFrame) -> DataFrame:
    """Incrementally update the stored statuses from new disbursements and return the changes.

    Status transitions are one-way, so the history is not needed. Only changed rows are written.
    """
    if list(statuses.key) != ["client_id"]:
        raise ValueError("the status table must be keyed by client_id")
    previous = statuses.read().select("client_id", col("status").alias("old_status"))
    old_status = col("old_status")
    new_status = client_status("disbursements", "writeoffs")
    changed = statuses.append(
        previous.join(
            aggregate_by_borrower(new_disbursements, *credit_counts()), "client_id"
        )
        .filter((old_status != BLOCKED) & (old_status != new_status))
        .select("client_id", new_status.alias("status"))
    )
    return previous.join(changed.withColumnRenamed("status", "new_status"), "client_id")


def _feed_order_key(timestamp: Column | str, record_id: Column | str) -> Column:
    """Build the feed sort key: timestamp, then id. A key with both fields null sorts first."""
    return named_struct(lit("time"), timestamp, lit("id"), record_id)


def _split_by_notices(
    rows: DataFrame, notices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into join candidates and rows that match no notice and can skip the shuffle."""
    if is_small_input(rows) or is_broadcast(notices):
        return rows, rows.limit(0)
    # Leave the company code to the join: normalizing it would cost more than the Bloom filter.
    key_fields = [notices.schema[name] for name in ADVANCE_KEY if name != "group_key"]
    key_hash = xxhash64(*(col(f.name).try_cast(f.dataType) for f in key_fields)).alias(
        "advance"
    )
    bloom_filter = KeySieve.of(notices.select(key_hash), "advance")
    flagged = bloom_filter.mark(rows.select("*", key_hash), "advance", "passes")
    candidates = flagged.filter("passes")
    non_candidates = flagged.filter("NOT passes")
    return materialize(candidates.select(rows.columns)), non_candidates.select(
        rows.columns
    )


def _union_with_quarantined(
    records: DataFrame, quarantine: StoredTable, spec: FeedSpec
) -> DataFrame:
    records = records.select(spec.schema.names)
    return records.unionByName(quarantine.read()) if quarantine.exists() else records


def _write_quarantine(table: StoredTable, records: DataFrame) -> None:
    """Overwrite the table with the deduplicated records, skipping the write if nothing changed."""
    if not table.exists():
        table.replace(records.distinct())
        return
    deduplicated = materialize(records.distinct())
    stored = table.read()
    if (
        deduplicated.count() != stored.count()
        or not deduplicated.subtract(stored).isEmpty()
    ):
        table.replace(deduplicated)
