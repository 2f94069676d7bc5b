"""Ranking and row numbering without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from advancebook.functions.columns import ColumnOrName
from advancebook.operators.joins import spread_join
from advancebook.sources.scratch import materialize


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``name``.

    For ``n`` below 1,000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= n)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, group, order, 1, "place_in_group").drop(
        "place_in_group"
    )


def with_adjacent_value(
    rows: DataFrame,
    name: str,
    value: Column,
    step: int,
    group: str,
    period: str,
    order: str,
) -> DataFrame:
    """Add the lag (``step`` -1) or lead (1) of ``value`` within each group, or null if none.

    Rows are ordered by ``period``, then ``order``. A group can be very large, so its rows are first
    sorted within each period; only a period's first and last rows are then sorted across periods.
    """
    period_window = Window.partitionBy(group, period).orderBy(order)
    has_neighbour = {
        offset: lead(lit(True), offset, False).over(period_window) for offset in (-1, 1)
    }
    boundary_window = Window.partitionBy(group, "inner_period").orderBy(period, order)
    annotated = rows.withColumns(
        {
            "near": when(
                has_neighbour[step],
                struct(lead(value, step).over(period_window).alias("value")),
            ),
            "inner_period": when(has_neighbour[-1] & has_neighbour[1], struct(period)),
        }
    )
    boundary_value = when(col("near").isNull(), lead(value, step).over(boundary_window))
    return annotated.select(
        *rows.columns, boundary_value.otherwise(col("near.value")).alias(name)
    )


def with_global_row_number(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 1-based global row number as ``position``, and the total ``row_count``.

    Range partitions are sorted in parallel and materialized to fix their boundaries. The running
    total then processes only one row per range, and there are as many ranges as shuffle partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"range": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("range").agg(
        count("*").alias("rows"), F.max("position").alias("last")
    )
    running_window = Window.orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        "range",
        (F.sum("rows").over(running_window) - col("last")).alias("shift"),
        F.sum("rows").over(full_window).alias("row_count"),
    )
    return partitioned.join(broadcast(offsets), "range").select(
        *rows.columns, (col("position") + col("shift")).alias("position"), "row_count"
    )


def with_rank(rows: DataFrame, group: str, value_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher value.

    The window runs over each group's distinct values instead of its rows, which suits values with
    many ties, such as sums of flat fees. Neither column may be null.
    """
    window = Window.partitionBy(group).orderBy(desc(value_col))
    rank = F.sum("count").over(window) - col("count") + 1
    ranks = (
        rows.groupBy(group, value_col)
        .count()
        .select(group, value_col, rank.cast("int").alias("rank"))
    )
    return spread_join(rows, ranks, [group, value_col], "left").select(
        *rows.columns, "rank"
    )
