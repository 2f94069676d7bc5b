"""Deterministic stratified sampling that depends on the data and seed, not the physical layout."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from advancebook.operators.ranking import top_n_per_group


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per group, or all if it has fewer, numbered from 1 in ``draw``.

    Rows are sampled uniformly without replacement, including exact duplicates. Each row gets an
    exponentially distributed arrival time and the earliest are kept. Duplicates are
    indistinguishable, so they share one sequence of inter-arrival times: with ``c`` copies left,
    the next interval is divided by ``c``. Only the first ``sample_size`` arrivals of a sequence are
    needed, regardless of the number of duplicates.
    """
    num_copies = col("count")
    intervals = [
        when(
            num_copies > num_drawn,
            _exponential_variate(col("row_hash"), num_drawn) / (num_copies - num_drawn),
        )
        for num_drawn in range(sample_size)
    ]
    arrivals = (
        df.groupBy(df.columns)
        .count()
        .withColumn("row_hash", xxhash64(lit(seed), *df.columns))
        .select(*df.columns, explode(array(*accumulate(intervals))).alias("arrival"))
        .filter(col("arrival").isNotNull())
    )
    return top_n_per_group(
        arrivals, group_cols, ["arrival", *df.columns], sample_size, "draw"
    ).drop("arrival")


def _exponential_variate(row_hash: Column, draw_index: int) -> Column:
    """Generate a standard exponential variate from the top 52 bits of a hash."""
    bits = shiftrightunsigned(xxhash64(row_hash, lit(draw_index)), 12)
    return -log((bits + 0.5) / 2**52)
