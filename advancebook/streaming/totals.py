"""Running totals and rankings of the disbursement feed; late records update earlier periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from advancebook.functions.credit import group_key
from advancebook.functions.dates import is_in_dates
from advancebook.functions.money import sum_amounts
from advancebook.operators.enrichment import ensure_opened_date
from advancebook.operators.joins import prefilter_by_ids
from advancebook.operators.ledger import (
    LEDGER_DAY_COLUMN,
    append_new_records,
    collect_distinct_dates,
)
from advancebook.operators.ranking import top_n_per_group
from advancebook.operators.rollups import get_company_names
from advancebook.reports.companies import monthly_commissions
from advancebook.schemas import DISBURSEMENT_FEED
from advancebook.sources.stored import StoredTable
from advancebook.streaming.job import StreamJob


class DailyCompanyTotals(StreamJob):
    """Maintains disbursement count, amount and late bookings per company and UTC booking day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = self.table("records", partition_by=LEDGER_DAY_COLUMN)
        self.totals = self.table(
            "totals",
            key=["recorded_day", "group_key"],
            columns="recorded_day date, group_key string, disbursements bigint, "
            "amount decimal(25,2), booked_late bigint",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch against the ledger and add new records to the daily totals."""
        new_records = append_new_records(
            self.records, batch, DISBURSEMENT_FEED, batch_id
        )
        increments = (
            ensure_opened_date(new_records)
            .groupBy("recorded_day", group_key())
            .agg(
                count("*").alias("disbursements"),
                sum_amounts("amount").alias("amount"),
                count_if(col("opened_date") < col("recorded_day")).alias("booked_late"),
            )
        )
        _upsert_totals(self.totals, increments, "recorded_day", batch_id)

    def result(self) -> DataFrame:
        """Return the current totals."""
        return self.totals.read()


class MonthlyTopCompanies(StreamJob):
    """Maintains the top ``n`` company codes by commission for each opening month."""

    def __init__(
        self, spark: SparkSession, folder: str, companies: DataFrame, n: int = 2
    ):
        super().__init__(spark, folder)
        self.companies = companies.withColumn("group_key", group_key())
        self.n = n
        self.records = self.table("records", partition_by=LEDGER_DAY_COLUMN)
        self.totals = self.table("totals", key=["opened_month", "group_key"])
        self.ranking = self.table(
            "ranking",
            columns="opened_month date, rank int, group_key string, company_name string, "
            "commission decimal(25,2)",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add previously unseen records to the totals and recompute the ranking.

        Totals only increase, so the only candidates are the previous top ``n`` and updated totals.
        """
        new_records = append_new_records(
            self.records, batch, DISBURSEMENT_FEED, batch_id
        )
        updates = _upsert_totals(
            self.totals, monthly_commissions(new_records), "opened_month", batch_id
        )
        previous_ranking = self.ranking.read()
        candidates = (
            updates.unionByName(previous_ranking.select(updates.columns))
            .groupBy("opened_month", "group_key")
            .agg(F.max("commission").alias("commission"))
        )
        order_by = [desc("commission"), "group_key"]
        top_n = top_n_per_group(candidates, ["opened_month"], order_by, self.n)
        names = get_company_names(
            prefilter_by_ids(self.companies, top_n.select("group_key"))
        )
        new_ranking = top_n.join(names, "group_key", "left")
        self.ranking.replace(new_ranking.select(previous_ranking.columns), batch_id)

    def result(self) -> DataFrame:
        """Return the current ranking."""
        return self.ranking.read()


def _upsert_totals(
    totals: StoredTable, increments: DataFrame, period_col: str, batch_id: int
) -> DataFrame:
    """Add increments (one row per key) to a keyed totals table and return the upserted rows."""
    if totals.exists():
        key_cols = list(totals.key)
        period_totals = totals.read().filter(
            is_in_dates(period_col, collect_distinct_dates(increments, period_col))
        )
        metric_dtypes = increments.drop(*key_cols).dtypes
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in metric_dtypes
        ]
        matched_totals = period_totals.join(increments, key_cols, "left_semi")
        increments = (
            increments.unionByName(matched_totals).groupBy(key_cols).agg(*sum_exprs)
        )
    return totals.append(increments, batch_id)
