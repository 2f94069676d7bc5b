"""Helpers for grouping by normalized text, labelling subtotals and labelling rows by condition."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get, grouping_id, lit, when

from advancebook.functions.columns import ColumnOrName
from advancebook.functions.text import fold, key_column_name


def sum_by_normalized_text(
    df: DataFrame,
    text_cols: Sequence[str],
    measures: Mapping[str, ColumnOrName],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures``, grouping by normalized ``text_cols`` and exact ``group_cols`` values.

    Each text column holds the group's minimum raw value, and ``<column>_key`` its normalized form.
    Rows are pre-aggregated by raw value, so normalization and the sort needed to pick the minimum
    only process distinct values.
    """
    partial_sums = df.groupBy(*group_cols, *text_cols).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    return partial_sums.groupBy(
        *group_cols, *(fold(col).alias(key_column_name(col)) for col in text_cols)
    ).agg(
        *(F.min(col).alias(col) for col in text_cols),
        *(F.sum(name).alias(name) for name in measures),
    )


def get_distinct_normalized_texts(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate and sort a column by normalized text, keeping the minimum raw value of each."""
    groups = sum_by_normalized_text(df, [column], {"rows": lit(1)})
    return groups.orderBy(key_column_name(column)).select(column)


def cube_level(first_label: str, second_label: str) -> Column:
    """Return an aggregate naming each row's level in a two-column cube, using the given labels."""
    level_names = [f"{first_label}_{second_label}", first_label, second_label, "total"]
    return get(lit(level_names), grouping_id().cast("int")).alias("level")


def label_rows(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's label in ``label_col``."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return df.withColumn(label_col, explode(labels)).filter(
        F.col(label_col).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, True), dfs)
