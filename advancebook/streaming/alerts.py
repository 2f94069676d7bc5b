"""Streaming alerts for disbursements to blocked persons and for early write-offs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    unix_micros,
)

from advancebook.functions.credit import group_key, has_writeoff
from advancebook.functions.dates import SECONDS_PER_DAY
from advancebook.functions.money import sum_amounts
from advancebook.operators.grouping import union_all
from advancebook.operators.joins import spread_join
from advancebook.operators.ledger import (
    LEDGER_DAY_COLUMN,
    append_new_records,
    collect_distinct_dates,
)
from advancebook.schemas import (
    ADVANCE_KEY,
    DISBURSEMENT_FEED,
    WRITEOFF_NOTICES,
    FeedSpec,
)
from advancebook.sources.scratch import materialize
from advancebook.sources.stored import StoredTable
from advancebook.streaming.job import StreamJob

MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


class BlockedPersonAlerts(StreamJob):
    """Appends one alert per feed record whose person has a write-off in the stored history."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        # Aggregate once up front to avoid rescanning the history in every micro-batch.
        self.blocked = materialize(
            history.filter(has_writeoff())
            .groupBy("person_id")
            .agg(
                count("*").alias("earlier_writeoffs"),
                sum_amounts("writeoff_amount").alias("earlier_loss"),
            )
        )
        self.alerts = self.table(
            "alerts",
            partition_by=LEDGER_DAY_COLUMN,
            columns="feed_id bigint, person_id bigint, group_code string, amount decimal(15,2), "
            "earlier_writeoffs bigint, earlier_loss decimal(25,2)",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the alerts that are not already in the table."""
        records = batch.select(
            "feed_id", "person_id", "group_code", "amount", "recorded_at"
        )
        batch_alerts = spread_join(records, self.blocked, "person_id").select(
            *records.columns, "earlier_writeoffs", "earlier_loss"
        )
        append_new_records(self.alerts, batch_alerts, DISBURSEMENT_FEED, batch_id)

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read().drop("recorded_at", "recorded_day")


class EarlyWriteoffs(StreamJob):
    """Appends each pair of a new advance and a write-off notice recorded up to ``days`` later.

    Either side may arrive first and arbitrarily late, so a stream-stream join could never evict
    state. Both sides are stored in tables instead, and each micro-batch reads only the date
    partitions within its match window.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 60):
        super().__init__(spark, folder)
        self.days = days
        self.advances = self.table("advances", partition_by=LEDGER_DAY_COLUMN)
        self.notices = self.table("notices", partition_by=LEDGER_DAY_COLUMN)
        self.matches = self.table(
            "matches",
            columns="feed_id bigint, notice_id bigint, person_id bigint, amount decimal(15,2), "
            "writeoff_amount decimal(15,2), days_between int",
        )

    @staticmethod
    def source(feed: DataFrame, notices: DataFrame) -> DataFrame:
        """Union the disbursement feed and the write-off notices into the job's input stream."""
        return union_all([feed, notices.filter(has_writeoff())])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Match new advances to all notices, and new notices to advances from prior batches."""
        records = batch.withColumns(
            {"group_key": group_key(), "batch_id": lit(batch_id)}
        )
        new_advances = _ingest_new_records(
            self.advances, records, DISBURSEMENT_FEED, batch_id
        )
        new_notices = _ingest_new_records(
            self.notices, records, WRITEOFF_NOTICES, batch_id
        )
        is_prior_batch = col("batch_id") < batch_id
        new_matches = [
            self._match(new_advances, self._near(self.notices, new_advances)),
            self._match(
                self._near(self.advances, new_notices).filter(is_prior_batch),
                new_notices,
            ),
        ]
        self.matches.append(union_all(new_matches), batch_id)

    def result(self) -> DataFrame:
        """Return all matches found so far."""
        return self.matches.read()

    def _near(self, ledger: StoredTable, records: DataFrame) -> DataFrame:
        """Read the ledger partitions within ``days`` of any of the given records."""
        day = col(LEDGER_DAY_COLUMN)
        epoch_day = explode(
            sequence(unix_date(day) - self.days, unix_date(day) + self.days)
        )
        window_days = records.select(day).distinct().select(epoch_day.alias("number"))
        dates = window_days.select(
            date_from_unix_date("number").alias(LEDGER_DAY_COLUMN)
        )
        return ledger.read_partitions(collect_distinct_dates(dates, LEDGER_DAY_COLUMN))

    def _match(self, advances: DataFrame, notices: DataFrame) -> DataFrame:
        """Join on the advance key and a time bucket to avoid pairing records far apart in time."""
        time_bucket = floor(unix_date("recorded_day") / (self.days + 1))
        recorded_micros = unix_micros("recorded_at")
        bucketed_advances = advances.select(
            *ADVANCE_KEY,
            time_bucket.alias("stretch"),
            "feed_id",
            recorded_micros.alias("paid_at"),
        )
        bucketed_notices = notices.select(
            *ADVANCE_KEY,
            explode(array(time_bucket - 1, time_bucket)).alias("stretch"),
            "notice_id",
            "writeoff_amount",
            recorded_micros.alias("noticed_at"),
        )
        elapsed_micros = col("noticed_at") - col("paid_at")
        days_between = (
            floor(elapsed_micros / MICROS_PER_DAY).cast("int").alias("days_between")
        )
        return (
            spread_join(bucketed_advances, bucketed_notices, [*ADVANCE_KEY, "stretch"])
            .filter(elapsed_micros.between(0, self.days * MICROS_PER_DAY))
            .select(
                "feed_id",
                "notice_id",
                "person_id",
                "amount",
                "writeoff_amount",
                days_between,
            )
        )


def _ingest_new_records(
    table: StoredTable, records: DataFrame, feed: FeedSpec, batch_id: int
) -> DataFrame:
    feed_records = records.filter(col(feed.id_column).isNotNull()).select(
        feed.id_column, "recorded_at", *ADVANCE_KEY, "writeoff_amount", "batch_id"
    )
    return append_new_records(table, feed_records, feed, batch_id)
