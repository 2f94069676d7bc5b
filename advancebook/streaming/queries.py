"""Run each streaming job over a folder's available data, using a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from advancebook.schemas import DISBURSEMENT_FEED, DISBURSEMENTS, WRITEOFF_NOTICES
from advancebook.sources.folder import DataFolder
from advancebook.sources.scratch import new_scratch_path
from advancebook.streaming.alerts import BlockedPersonAlerts, EarlyWriteoffs
from advancebook.streaming.loading import DisbursementLoader
from advancebook.streaming.statuses import ClientStatuses
from advancebook.streaming.totals import DailyCompanyTotals, MonthlyTopCompanies


def stream_load_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming disbursement files into the enriched table and return per-file totals."""
    job = DisbursementLoader(spark, new_scratch_path(spark, "loader"))
    return job.catch_up(DataFolder(spark, data_dir).stream_lines(DISBURSEMENTS))


def stream_daily_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per company from the disbursement feed."""
    job = DailyCompanyTotals(spark, new_scratch_path(spark, "daily_totals"))
    return job.catch_up(DataFolder(spark, data_dir).stream(DISBURSEMENT_FEED))


def stream_monthly_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each month's top two companies by commission from the disbursement feed."""
    data = DataFolder(spark, data_dir)
    job = MonthlyTopCompanies(
        spark, new_scratch_path(spark, "top_companies"), data.companies
    )
    return job.catch_up(data.stream(DISBURSEMENT_FEED))


def stream_client_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each client's status from the disbursement stream."""
    data = DataFolder(spark, data_dir)
    job = ClientStatuses(spark, new_scratch_path(spark, "statuses"), data.clients)
    return job.catch_up(data.stream(DISBURSEMENTS))


def stream_blocked_person_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each new disbursement to a person with a stored write-off."""
    data = DataFolder(spark, data_dir)
    job = BlockedPersonAlerts(
        spark, new_scratch_path(spark, "alerts"), data.disbursements
    )
    return job.catch_up(data.stream(DISBURSEMENT_FEED))


def stream_early_writeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new disbursements that receive a write-off notice within 60 days."""
    data = DataFolder(spark, data_dir)
    job = EarlyWriteoffs(spark, new_scratch_path(spark, "early_writeoffs"))
    return job.catch_up(
        job.source(data.stream(DISBURSEMENT_FEED), data.stream(WRITEOFF_NOTICES))
    )
