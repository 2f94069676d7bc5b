"""Integrity checks for unenforced keys, measuring the amounts that joins drop or double-count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from advancebook.functions.credit import clean_tax_id, group_key
from advancebook.functions.money import coalesce_zero
from advancebook.functions.text import fold
from advancebook.operators.grouping import union_all
from advancebook.operators.joins import spread_join, anti_join_aggregated
from advancebook.operators.rollups import (
    client_ids,
    lending_totals,
    aggregate_by_borrower,
)
from advancebook.schemas import CLIENT_TEXTS, MONEY_TOTAL

# Mexican tax id (RFC): three or four letters from the name, a six-digit date and a check code.
TAX_ID_PATTERN = r"\A[A-Z&]{3,4}[0-9]{6}[A-Z0-9]{3}\z"


def find_orphan_keys(
    disbursements: DataFrame, clients: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return disbursement totals for person ids and company codes with no dimension row."""

    def find_orphans(kind: str, key: Column, dimension_keys: DataFrame) -> DataFrame:
        totals_by_key = disbursements.groupBy(key).agg(*lending_totals())
        return anti_join_aggregated(totals_by_key, dimension_keys).withColumn(
            "kind", lit(kind)
        )

    orphan_persons = find_orphans(
        "person", col("person_id"), client_ids(clients).toDF("person_id")
    )
    orphan_companies = find_orphans(
        "company", group_key(), companies.select(group_key()).distinct()
    )
    return union_all([orphan_persons, orphan_companies]).select(
        "kind", "person_id", "group_key", "disbursements", "amount", "writeoff_amount"
    )


def compute_duplicate_key_fanout(
    disbursements: DataFrame, clients: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return duplicate client ids and company codes with the excess amount from join fan-out.

    ``variants`` is the number of distinct rows per key after text normalization.
    """
    company_text_cols = ("company_status", "company_name", "tax_id")
    duplicate_ids = _find_duplicate_keys(clients, col("client_id"), CLIENT_TEXTS).join(
        aggregate_by_borrower(disbursements, *lending_totals()), "client_id", "left"
    )
    duplicate_codes = _find_duplicate_keys(
        companies, group_key(), company_text_cols
    ).join(
        disbursements.groupBy(group_key()).agg(*lending_totals()), "group_key", "left"
    )
    duplicates = [
        duplicate_ids.withColumn("kind", lit("client")),
        duplicate_codes.withColumn("kind", lit("company")),
    ]
    excess_amount = coalesce_zero("amount") * (col("copies") - 1)
    return union_all(duplicates).select(
        "kind",
        "client_id",
        "group_key",
        "copies",
        "variants",
        coalesce_zero("disbursements").alias("disbursements"),
        excess_amount.cast(MONEY_TOTAL).alias("excess_amount"),
    )


def audit_tax_ids(companies: DataFrame) -> DataFrame:
    """Validate each cleaned tax id (``verdict``) and count the company codes sharing a valid id."""
    cleaned = col("tax_id_clean")
    verdict = (
        when(cleaned.isNull() | (cleaned == ""), "missing")
        .when(col("tax_key").rlike(TAX_ID_PATTERN), "ok")
        .otherwise("malformed")
    )
    validated = (
        companies.select("group_code", clean_tax_id("tax_id").alias("tax_id_clean"))
        .withColumn("tax_key", fold(cleaned))
        .withColumn("verdict", verdict)
    )
    codes_per_tax_id = (
        validated.filter(col("verdict") == "ok")
        .groupBy("tax_key")
        .agg(count_distinct(fold("group_code")).alias("codes_sharing"))
    )
    return spread_join(validated, codes_per_tax_id, "tax_key", "left").drop("tax_key")


def _find_duplicate_keys(
    df: DataFrame, key: Column, text_cols: tuple[str, ...]
) -> DataFrame:
    variants = df.groupBy(
        key, *(fold(column).alias(column) for column in text_cols)
    ).count()
    key_name = variants.columns[0]
    return (
        variants.groupBy(key_name)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col(key_name).isNotNull() & (col("copies") > 1))
    )
