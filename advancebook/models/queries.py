"""Queries that train and apply the models with default settings on a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from advancebook.functions.credit import writeoff_flag
from advancebook.models.anomalies import score_disbursements
from advancebook.models.forecast import forecast_company_volumes
from advancebook.models.provisions import LossTiming, compute_loss_provisions
from advancebook.models.risk import RiskModel
from advancebook.models.segments import segment_borrowers
from advancebook.models.severity import SeverityModel, compute_loss_shares
from advancebook.operators.enrichment import filter_valid_opened_date
from advancebook.sources.folder import DataFolder
from advancebook.sources.scratch import new_scratch_path

# The loss models are trained on disbursements opened before this date and applied to the rest.
TRAINING_END = date(2021, 8, 1)
FORECAST_START = date(2022, 1, 1)
BALANCE_DATE = date(2022, 3, 31)


def writeoff_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the write-off model, and score the disbursements after its training period."""
    disbursements = DataFolder(spark, data_dir).disbursements
    model = RiskModel.train(
        disbursements, TRAINING_END, new_scratch_path(spark, "risk_model")
    )
    holdout = filter_valid_opened_date(disbursements).filter(
        col("opened_date") >= TRAINING_END
    )
    label = writeoff_flag().alias("written_off")
    return model.score(
        holdout.select("group_code", "person_id", "opened_date", "amount", label)
    )


def loss_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the severity model and predict loss shares for write-offs after the training period."""
    losses = compute_loss_shares(DataFolder(spark, data_dir).disbursements)
    is_training = col("opened_date") < TRAINING_END
    return SeverityModel.train(losses.filter(is_training)).predict(
        losses.filter(~is_training)
    )


def expected_loss_provisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected losses and provisions per company and month after the training period."""
    disbursements = DataFolder(spark, data_dir).disbursements
    is_training = col("opened_date") < TRAINING_END
    return compute_loss_provisions(
        filter_valid_opened_date(disbursements).filter(~is_training),
        RiskModel.train(
            disbursements, TRAINING_END, new_scratch_path(spark, "risk_model")
        ),
        SeverityModel.train(compute_loss_shares(disbursements).filter(is_training)),
        LossTiming.train(filter_valid_opened_date(disbursements).filter(is_training)),
        BALANCE_DATE,
    )


def borrower_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster borrowers into five segments by borrowing frequency, amount and write-off rate."""
    return segment_borrowers(DataFolder(spark, data_dir).disbursements)


def company_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's forecast and actual disbursement counts over three months."""
    return forecast_company_volumes(
        DataFolder(spark, data_dir).disbursements, FORECAST_START
    )


def unusual_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every disbursement for anomalies in its amount and timing."""
    return score_disbursements(DataFolder(spark, data_dir).disbursements)
