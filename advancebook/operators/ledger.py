"""Exactly-once appends of feed records that may be redelivered or arrive arbitrarily late.

No watermark can bound the delay, so processed ids are kept in a ledger table partitioned by booking
date rather than in memory or streaming state. A redelivered record is an exact duplicate with the
same booking time, so only the incoming records' partitions are read, regardless of history size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from advancebook.functions.dates import utc_day
from advancebook.operators.joins import anti_join_aggregated
from advancebook.schemas import FeedSpec
from advancebook.sources.stored import StoredTable, WriteId

LEDGER_DAY_COLUMN = "recorded_day"


def get_new_records(
    ledger: StoredTable, records: DataFrame, feed: FeedSpec
) -> DataFrame:
    """Return deduplicated records whose id is not in the ledger, with ``recorded_day`` added."""
    if ledger.partition_by != LEDGER_DAY_COLUMN:
        raise ValueError(f"a ledger must be partitioned by {LEDGER_DAY_COLUMN}")
    incoming = records.withColumn(LEDGER_DAY_COLUMN, utc_day("recorded_at"))
    if not ledger.exists():
        return incoming.distinct()
    existing_ids = ledger.read_partitions(
        collect_distinct_dates(incoming, LEDGER_DAY_COLUMN)
    ).select(feed.id_column)
    return anti_join_aggregated(incoming.distinct(), existing_ids)


def append_new_records(
    ledger: StoredTable, records: DataFrame, feed: FeedSpec, write_id: WriteId = None
) -> DataFrame:
    """Append the result of ``get_new_records`` to the ledger and return the stored rows."""
    return ledger.append(get_new_records(ledger, records, feed), write_id)


def collect_distinct_dates(df: DataFrame, column: str) -> set[str | None]:
    """Collect a column's distinct dates as strings. Dates have low cardinality, so this is safe."""
    return {
        date_str
        for (date_str,) in df.select(col(column).cast("string")).distinct().collect()
    }
