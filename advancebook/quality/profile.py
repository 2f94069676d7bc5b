"""Control counts and column profiles for validating a load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType, StringType

from advancebook.functions.money import coalesce_zero
from advancebook.functions.text import fold
from advancebook.operators.grouping import union_all

_ROW_COUNTS = ("row_count", "null_count", "empty_count")


def control_counts(
    disbursements: DataFrame, clients: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count non-null keys in the three main tables and distinct codes in use, as a single row."""
    per_table = [
        disbursements.agg(
            count("group_code").alias("disbursement_codes"),
            count_distinct(fold("group_code")).alias("distinct_codes"),
            count("person_id").alias("person_ids"),
        ),
        clients.agg(count("client_id").alias("client_ids")),
        companies.agg(count("group_code").alias("company_codes")),
    ]
    counts = union_all(per_table)
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty and distinct counts and the maximum string length for each column.

    Each table is scanned once and aggregated by column and value, so only distinct values are
    normalized and measured. Distinct counts are exact and compare normalized text. All tables share
    one shuffle, which balances the values across tasks even when table sizes differ.
    """
    fields, unpivoted_dfs = [], []
    for name, table in tables.items():
        unpivoted_dfs.append(_unpivot_columns(table, first_id=len(fields)))
        fields += [(name, field) for field in table.schema]
    field_index = col("id").cast("int")
    value = col("value")
    value_count = col("count")

    def has_type(data_type: type) -> Column:
        return field_index.isin(
            [i for i, (_, f) in enumerate(fields) if isinstance(f.dataType, data_type)]
        )

    # Distinct numbers stay distinct after normalization, so count them without regrouping by value.
    distinct_count = when(has_type(NumericType), F.sum("spellings")).otherwise(
        count("folded")
    )
    column_stats = (
        union_all(unpivoted_dfs)
        .groupBy("id", "value")
        .count()
        .groupBy("id", when(~has_type(NumericType), fold(value)).alias("folded"))
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(value.isNull(), value_count)).alias("null_count"),
            F.sum(when(value == "", value_count)).alias("empty_count"),
            count(value).alias("spellings"),
            F.max(length(value)).alias("length"),
        )
        .groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in _ROW_COUNTS),
            distinct_count.alias("distinct_count"),
            F.max("length").alias("length"),
        )
    )
    column_ids = column_stats.sparkSession.range(len(fields), numPartitions=1)
    return column_ids.join(column_stats, "id", "left").select(
        get(lit([name for name, _ in fields]), field_index).alias("table_name"),
        get(lit([field.name for _, field in fields]), field_index).alias("column_name"),
        *(coalesce_zero(name).alias(name) for name in (*_ROW_COUNTS, "distinct_count")),
        when(has_type(StringType), col("length")).alias("max_length"),
    )


def _unpivot_columns(df: DataFrame, first_id: int) -> DataFrame:
    """Unpivot to one row per cell, with the column ``id`` and the ``value`` cast to string."""
    values = array(*(df[column].cast("string") for column in df.columns))
    unpivoted = df.select(posexplode(values).alias("id", "value"))
    return unpivoted.withColumn("id", col("id") + first_id)
