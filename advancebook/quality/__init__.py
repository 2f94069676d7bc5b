"""Data quality checks for stored tables: counts, column profiles, key integrity and anomalies."""
