"""Spark jobs for a lender's cash advance portfolio: ingestion, maintenance, reports and models."""

__version__ = "0.1.0"
