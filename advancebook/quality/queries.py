"""Query entry points that run the quality checks against a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from advancebook.quality import bookings, keys, notices, profile
from advancebook.schemas import DISBURSEMENT_FEED, TABLES, WRITEOFF_NOTICES
from advancebook.sources.folder import DataFolder


def control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in the three main tables."""
    data = DataFolder(spark, data_dir)
    return profile.control_counts(data.disbursements, data.clients, data.companies)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum string length per stored column."""
    data = DataFolder(spark, data_dir)
    return profile.profile_columns({spec.name: data.read(spec) for spec in TABLES})


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person ids and company codes that have disbursements but no dimension row."""
    data = DataFolder(spark, data_dir)
    return keys.find_orphan_keys(data.disbursements, data.clients, data.companies)


def repeated_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate client ids and company codes, and measure how much they inflate totals."""
    data = DataFolder(spark, data_dir)
    return keys.compute_duplicate_key_fanout(
        data.disbursements, data.clients, data.companies
    )


def tax_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missing, malformed and shared company tax ids."""
    return keys.audit_tax_ids(DataFolder(spark, data_dir).companies)


def repeated_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate disbursements."""
    return bookings.find_duplicate_disbursements(
        DataFolder(spark, data_dir).disbursements
    )


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to the advances they cancel and flag those without a match."""
    return bookings.match_reversals(DataFolder(spark, data_dir).disbursements)


def unmatched_writeoff_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices that a merge would quarantine, each with the reason."""
    data = DataFolder(spark, data_dir)
    return notices.unmatched_notices(
        data.read(WRITEOFF_NOTICES), data.disbursements, data.read(DISBURSEMENT_FEED)
    )


def writeoff_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disbursements whose write-off fields conflict with each other or with the advance."""
    return bookings.find_writeoff_inconsistencies(
        DataFolder(spark, data_dir).disbursements
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of five disbursements per company and write-off status."""
    return bookings.draw_audit_sample(DataFolder(spark, data_dir).disbursements)
